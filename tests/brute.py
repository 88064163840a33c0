"""Brute-force, single-process versions of the build's rules, used as test oracles.

They follow the rules literally with the Python standard library (str.strip
over the White_Space set, html.unescape, datetime.strptime) on small inputs
pulled into pandas, so the Spark plans can be checked row for row.
"""

from __future__ import annotations

import hashlib
import html
from datetime import datetime

import pandas as pd

from termsmith.functions.text import WHITE_SPACE


def clean(v) -> str:
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return ""
    return str(v).strip(WHITE_SPACE)


def strict_date(value: str, fmt: str) -> str | None:
    """The day that datetime.strptime reads, if it reads the value."""
    try:
        d = datetime.strptime(value, fmt)
    except ValueError:
        return None
    return f"{d.year:04d}-{d.month:02d}-{d.day:02d}"


def iso_or_raw(value: str, fmt: str | None) -> str:
    if not fmt or value == "":
        return value
    out = strict_date(value, fmt)
    return value if out is None else out


def pieces(tag: str) -> list[str]:
    return [p.strip(WHITE_SPACE) for p in tag.split("|") if p.strip(WHITE_SPACE) != ""]


def parse_annotations(curations: pd.DataFrame, specs: pd.DataFrame) -> pd.DataFrame:
    fmts = {r.name: r.date_format for r in specs.itertuples()}
    out = []
    for r in curations.itertuples(index=False):
        label, tag = clean(r.PROPERTY_VALUE), clean(r.SEMANTIC_TAG)
        if label == "" or tag == "":
            continue
        label = html.unescape(label)
        date = iso_or_raw(clean(r.ANNOTATION_DATE), fmts.get(r.source))
        for p in pieces(tag):
            out.append(
                (r.source, label, clean(r.PROPERTY_TYPE), p, clean(r.STUDY), clean(r.BIOENTITY), clean(r.ANNOTATOR), date)
            )
    return pd.DataFrame(
        out,
        columns=["source", "subject_label", "subject_category", "semantic_tag", "study", "bioentity", "author_label", "mapping_date"],
    )


def parse_traits(trait_rows: pd.DataFrame, specs: pd.DataFrame) -> pd.DataFrame:
    out = []
    for s in specs.itertuples():
        if s.column_map_from is None or len(s.column_map_from) == 0:
            continue
        cmap = {}
        for raw, target in zip(s.column_map_from, s.column_map_to):
            if target in ("PROPERTY_VALUE", "SEMANTIC_TAG", "PROPERTY_TYPE"):
                cmap[target] = raw.lower().replace(" ", "_")
        if any(c not in trait_rows.columns for c in cmap.values()):
            continue
        olc = s.object_label_column.lower().replace(" ", "_") if s.object_label_column else None
        for r in trait_rows[trait_rows.source == s.name].to_dict("records"):
            label, tag = clean(r[cmap["PROPERTY_VALUE"]]), clean(r[cmap["SEMANTIC_TAG"]])
            if label == "" or tag == "":
                continue
            cat = clean(r[cmap["PROPERTY_TYPE"]]) if "PROPERTY_TYPE" in cmap else None
            ol = html.unescape(clean(r[olc])) if olc and olc in trait_rows.columns else None
            for p in pieces(tag):
                out.append((s.name, html.unescape(label), cat, ol, p))
    return pd.DataFrame(out, columns=["source", "subject_label", "subject_category", "object_label", "semantic_tag"])


def resolve(uri: str, prefixes: pd.DataFrame):
    best = None
    for r in prefixes.drop_duplicates().itertuples():
        if uri.startswith(r.uri_prefix) and len(uri) > len(r.uri_prefix):
            key = (-len(r.uri_prefix), not r.is_canonical, r.prefix)
            if best is None or key < best[0]:
                best = (key, r)
    if best is None:
        return None
    r = best[1]
    cp = r.preferred_prefix if r.preferred_prefix is not None else r.prefix
    return cp + ":" + uri[len(r.uri_prefix):], cp, r.uri_prefix


def convert(parsed: pd.DataFrame, traits: pd.DataFrame, prefixes: pd.DataFrame) -> pd.DataFrame:
    cache: dict[str, object] = {}

    def res(u):
        if u not in cache:
            cache[u] = resolve(u, prefixes)
        return cache[u]

    groups: dict[tuple, list] = {}
    for r in parsed.itertuples(index=False):
        x = res(r.semantic_tag)
        if x is None:
            continue
        key = (r.source, r.subject_label, r.subject_category, None, x[0])
        g = groups.setdefault(key, [set(), []])
        if r.author_label:
            g[0].add(r.author_label)
        if r.mapping_date:
            g[1].append(r.mapping_date)
    rows = []
    for (ms, sl, sc, ol, oid), (authors, dates) in groups.items():
        rows.append((ms, sl, sc, "skos:closeMatch", oid, ol, "semapv:ManualMappingCuration", ";".join(sorted(authors)), min(dates) if dates else ""))
    seen = set()
    for r in traits.itertuples(index=False):
        x = res(r.semantic_tag)
        if x is None:
            continue
        key = (r.source, r.subject_label, r.subject_category, r.object_label, x[0])
        if key in seen:
            continue
        seen.add(key)
        rows.append((r.source, r.subject_label, r.subject_category, "skos:closeMatch", x[0], r.object_label, "semapv:ManualMappingCuration", None, None))
    return pd.DataFrame(
        rows,
        columns=["mapping_set", "subject_label", "subject_category", "predicate_id", "object_id", "object_label", "mapping_justification", "author_label", "mapping_date"],
    )


def sha1_bucket(label: str, object_id: str, n: int) -> int:
    digest = hashlib.sha1((label + "\t" + object_id).encode("utf-8")).digest()
    return int.from_bytes(digest[:8], "little") % n
