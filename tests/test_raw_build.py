"""The build from downloaded files agrees with plain Python over the files' bytes."""

from __future__ import annotations

import html
import re

import pandas as pd
import pytest

import brute
from helpers import assert_same_rows
from termsmith import jobs

TARGETS = {"PROPERTY_VALUE", "SEMANTIC_TAG", "PROPERTY_TYPE"}


def _lines(data: bytes) -> list[bytes]:
    parts = re.split(rb"\r\n|\r|\n", data)
    if parts and parts[-1] == b"":
        parts.pop()
    return parts


def _file_rows(raw: pd.DataFrame, with_download: bool = False):
    """(file_name, header names, duplicate, data rows as dicts) per downloaded file."""
    files = {}
    for r in raw.sort_values(["download_id", "file_name", "line_no"]).itertuples():
        files.setdefault((r.download_id, r.file_name), bytearray()).extend(bytes(r.content))
    for (download, name), data in files.items():
        if with_download:
            name = (download, name)
        lines = _lines(bytes(data))
        header = lines[0].decode("utf-8", "replace").removeprefix("\ufeff")
        delim = "\t" if "\t" in header else ","
        names = header.split(delim)
        rows = []
        for line in lines[1:]:
            text = line.decode("utf-8", "replace")
            if text:
                cells = text.split(delim)
                rows.append({n: (cells[i] if i < len(cells) else "") for i, n in enumerate(names)})
        yield name, names, len(set(names)) != len(names), rows


def _expected(spark, folder) -> pd.DataFrame:
    specs = spark.read.parquet(f"{folder}/source_specs.parquet").toPandas()
    prefixes = spark.read.parquet(f"{folder}/prefixes.parquet").toPandas()
    by_file = {s.import_url.split("/")[-1].split("?")[0]: s for s in specs.itertuples()}
    per_source: dict[str, list] = {}
    failed = set()
    for name, names, dup, rows in _file_rows(spark.read.parquet(f"{folder}/raw_lines.parquet").toPandas()):
        spec = by_file.get(name)
        if spec is None:
            continue
        custom = spec.column_map_from is not None and len(spec.column_map_from) > 0
        cmap = {t: raw for raw, t in zip(spec.column_map_from, spec.column_map_to) if t in TARGETS} if custom else {}
        required = list(cmap.values()) if custom else ["PROPERTY_VALUE", "SEMANTIC_TAG"]
        if dup or any(c not in names for c in required):
            failed.add(spec.name)
            continue
        per_source.setdefault(spec.name, []).extend((spec, cmap, names, r) for r in rows)
    groups: dict[tuple, list] = {}
    seen = set()
    for source, items in per_source.items():
        if source in failed:
            continue
        for spec, cmap, names, row in items:
            def opt(col):
                return row[col].strip(brute.WHITE_SPACE) if col in names else None

            if cmap:
                label, tag = brute.clean(row[cmap["PROPERTY_VALUE"]]), brute.clean(row[cmap["SEMANTIC_TAG"]])
                category = brute.clean(row[cmap["PROPERTY_TYPE"]]) if "PROPERTY_TYPE" in cmap else None
                olc = spec.object_label_column
                olabel = html.unescape(brute.clean(row[olc])) if olc and olc in names else None
                author = date = None
            else:
                label, tag = brute.clean(row["PROPERTY_VALUE"]), brute.clean(row["SEMANTIC_TAG"])
                category, olabel, author = opt("PROPERTY_TYPE"), None, opt("ANNOTATOR")
                date = opt("ANNOTATION_DATE")
                if date is not None:
                    date = brute.iso_or_raw(date, spec.date_format)
            if not label or not tag:
                continue
            label = html.unescape(label)
            for piece in brute.pieces(tag):
                res = brute.resolve(piece, prefixes)
                if res is None:
                    continue
                key = (source, label, category, olabel, res[0])
                if cmap:
                    seen.add(key)
                    continue
                g = groups.setdefault(key, [[], []])
                g[0].append(author)
                g[1].append(date)
    out = []
    for (s, label, cat, ol, oid), (authors, dates) in groups.items():
        a = None if all(x is None for x in authors) else ";".join(sorted({x for x in authors if x}))
        d = None if all(x is None for x in dates) else min([x for x in dates if x] or [""])
        out.append((s, label, cat, "skos:closeMatch", oid, ol, "semapv:ManualMappingCuration", a, d))
    for s, label, cat, ol, oid in seen:
        out.append((s, label, cat, "skos:closeMatch", oid, ol, "semapv:ManualMappingCuration", None, None))
    cols = ["mapping_set", "subject_label", "subject_category", "predicate_id", "object_id", "object_label",
            "mapping_justification", "author_label", "mapping_date"]
    return pd.DataFrame(out, columns=cols)


def _expected_parsed(spark, folder) -> pd.DataFrame:
    """Parsed rows of each standard file whose own header has the required columns."""
    specs = spark.read.parquet(f"{folder}/source_specs.parquet").toPandas()
    by_file = {
        s.import_url.split("/")[-1].split("?")[0]: s
        for s in specs.itertuples()
        if s.column_map_from is None or len(s.column_map_from) == 0
    }
    out = []
    raw = spark.read.parquet(f"{folder}/raw_lines.parquet").toPandas()
    for (download, name), names, dup, rows in _file_rows(raw, with_download=True):
        spec = by_file.get(name)
        if spec is None or dup or "PROPERTY_VALUE" not in names or "SEMANTIC_TAG" not in names:
            continue
        for row_no, row in enumerate(rows, start=1):
            def opt(col):
                return row[col].strip(brute.WHITE_SPACE) if col in names else None

            label, tag = brute.clean(row["PROPERTY_VALUE"]), brute.clean(row["SEMANTIC_TAG"])
            if not label or not tag:
                continue
            date = opt("ANNOTATION_DATE")
            date = brute.iso_or_raw(date, spec.date_format) if date is not None else None
            for piece in brute.pieces(tag):
                out.append((spec.name, download, row_no, html.unescape(label), opt("PROPERTY_TYPE"), piece,
                            opt("STUDY"), opt("BIOENTITY"), opt("ANNOTATOR"), date))
    cols = ["source", "download_id", "row_no", "subject_label", "subject_category", "semantic_tag", "study",
            "bioentity", "author_label", "mapping_date"]
    return pd.DataFrame(out, columns=cols)


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_stream_raw_ingest_matches_python(spark, sf0001, tmp_path):
    got = jobs.stream_raw_file_ingest(spark, sf0001, root=str(tmp_path / "ingest"))
    assert_same_rows(got, _expected_parsed(spark, sf0001))


def test_build_from_raw_files_matches_python(spark, folder, tmp_path):
    rows = jobs.build_from_raw_files(spark, folder, out_root=str(tmp_path / "release"))
    got = rows.drop("file", "row_no")
    assert_same_rows(got, _expected(spark, folder))
    numbered = rows.groupBy("file").agg({"row_no": "max", "*": "count"}).collect()
    assert all(r["max(row_no)"] == r["count(1)"] for r in numbered)
