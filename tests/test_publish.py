"""Published files: headers, row order, quoting, shards and the manifest, read back from disk."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

import brute
from termsmith import jobs

BASE = "https://example.org/sets"


@pytest.fixture(scope="module")
def release(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("release"))
    rows = jobs.build_all_mapping_sets(spark, sf0001, base=BASE, out_root=root).toPandas()
    return Path(root), rows


def _read(path: Path) -> list[str]:
    return path.read_bytes().decode("utf-8").split("\n")[:-1]


def test_every_file_has_header_then_body_matching_rows(release):
    root, rows = release
    for file, group in rows.groupby("file"):
        lines = _read(root / "mappings" / file)
        header = [x for x in lines if x.startswith("#")]
        body = lines[len(header):]
        assert header[-2 if header[-1].startswith("#subject_source") else -1].startswith("#subject_type: rdfs literal")
        assert any(x == f"#mapping_set_id: {BASE}/{file}" for x in header)
        assert len(body) == len(group) + 1
        columns = body[0].split("\t")
        assert columns[0] == "subject_label" and "object_id" in columns
        group = group.sort_values("row_no")
        assert list(group.row_no) == list(range(1, len(group) + 1))
        for line, (_, r) in zip(body[1:], group.iterrows()):
            cells = line.split("\t")
            assert len(cells) == len(columns)
            for name, cell in zip(columns, cells):
                v = r[name] if r[name] is not None else ""
                expected = v if v != "" and not any(ch in v for ch in '\t"\r\n') else '"' + v.replace('"', '""') + '"'
                assert cell == expected


def _amp_flags(spark, folder):
    """Per source: (a kept raw label has '&', a kept raw object label has '&')."""
    cur = spark.read.parquet(f"{folder}/curations.parquet").toPandas()
    flags = {}
    for r in cur.itertuples():
        label, tag = brute.clean(r.PROPERTY_VALUE), brute.clean(r.SEMANTIC_TAG)
        if label and tag and "&" in label:
            flags[r.source] = (True, False)
    traits = spark.read.parquet(f"{folder}/trait_rows.parquet").toPandas()
    for r in traits.itertuples():
        label, tag = brute.clean(r.trait_label), brute.clean(r.term_uri)
        if label and tag:
            a, b = flags.get(r.source, (False, False))
            flags[r.source] = (a or "&" in label, b or "&" in brute.clean(r.term_label))
    return flags


def _order(columns, label_amp, object_label_amp):
    order = [c for c in ("subject_label", "subject_category", "object_label", "object_id") if c in columns]
    for moved, flag in (("subject_label", label_amp), ("object_label", object_label_amp)):
        if flag and moved in order:
            order.remove(moved)
            order.insert(order.index("object_id"), moved)
    return order


def test_row_order_follows_the_published_rule(spark, sf0001, release):
    root, rows = release
    amp = _amp_flags(spark, sf0001)
    specs = {r.name: r for r in spark.read.parquet(f"{sf0001}/source_specs.parquet").collect()}
    for file, group in rows.groupby("file"):
        group = group.sort_values("row_no")
        source = group.mapping_set.iloc[0]
        columns = _read(root / "mappings" / file)[-len(group) - 1].split("\t")
        if specs[source].split:
            order = ["subject_label", "object_id", "author_label", "mapping_date", "subject_category", "object_label"]
        else:
            order = _order(columns, *amp.get(source, (False, False)))
        keys = [tuple((r[c] or "").encode("utf-8") for c in order) for _, r in group.iterrows()]
        assert keys == sorted(keys), file


def test_shards_are_disjoint_hash_buckets_of_the_set(spark, sf0001, release):
    root, rows = release
    mappings = jobs.convert_mappings(spark, sf0001).toPandas()
    for source in ["varclin", "samplehub"]:
        shard_rows = rows[rows.mapping_set == source]
        n = 16 if source == "varclin" else 8
        for r in shard_rows.itertuples():
            assert r.file == f"{source}/{source}-{brute.sha1_bucket(r.subject_label, r.object_id, n) + 1:02d}.sssom.tsv"
        keys = ["subject_label", "subject_category", "object_id"]
        assert len(shard_rows) == len(mappings[mappings.mapping_set == source])
        assert not shard_rows.duplicated(keys).any()
        files = os.listdir(root / "mappings" / source)
        assert sorted(files) == sorted(f.split("/")[1] for f in shard_rows.file.unique())


def test_manifest_lists_files_in_source_order(spark, sf0001, release):
    root, _ = release
    text = (root / "mappings.yml").read_text()
    assert text.startswith("mapping_registry_id: ")
    names = [line.split(": ", 1)[1] for line in text.splitlines() if line.startswith("  local_name: ")]
    specs = {r.name: r.source_pos for r in spark.read.parquet(f"{sf0001}/source_specs.parquet").collect()}

    def owner(path):
        rest = path[len("mappings/"):]
        return rest.split("/")[0] if "/" in rest else rest[: -len(".sssom.tsv")]

    positions = [(specs[owner(p)], p.encode()) for p in names]
    assert positions == sorted(positions)
    assert "mappings/cellscreen.sssom.tsv" in names
    assert not any(p.endswith(".bak") or "Exprbank" in p or "retired" in p for p in names)


def test_status_table_reports_every_source(spark, release):
    root, _ = release
    status = {r.source: r.status for r in spark.read.parquet(str(root / "status")).collect()}
    assert status["microphen"] == "missing"
    assert status["legacyonto"] == "empty"
    assert status["exprbank"] == "built"
    assert set(status.values()) <= {"built", "empty", "missing", "failed"}


def test_one_source_alone_publishes_the_same_rows(spark, sf0001, release, tmp_path):
    _, rows = release
    alone = jobs.build_source_mapping_set(spark, sf0001, base=BASE, out_root=str(tmp_path)).toPandas()
    source = alone.mapping_set.iloc[0]
    expected = rows[rows.mapping_set == source]
    columns = ["file", "row_no", "subject_label", "object_id"]
    assert sorted(map(tuple, alone[columns].values)) == sorted(map(tuple, expected[columns].values))
    assert (tmp_path / "mappings" / f"{source}.sssom.tsv").read_bytes() == (release[0] / "mappings" / f"{source}.sssom.tsv").read_bytes()
