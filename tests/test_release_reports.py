"""Reports about a release: stale files in the output folder and the object-id round trip."""

from __future__ import annotations

import re

import pandas as pd
import pytest

import brute
from termsmith import jobs


@pytest.fixture(scope="module")
def today(spark, sf0001):
    rows = jobs.build_all_mapping_sets(spark, sf0001).select("mapping_set", "file").distinct().toPandas()
    return rows


def _reason(path, specs, written, active):
    rest = path[len("mappings/"):] if path.startswith("mappings/") else path
    parts = rest.split("/")
    if rest in written:
        return None, None
    owner = parts[0][: -len(".sssom.tsv")] if len(parts) == 1 else parts[0]
    spec = specs.get(owner)
    if spec is None:
        return None, "unconfigured"
    if not spec.split and len(parts) != 1:
        return owner, "layout"
    if spec.split:
        m = re.fullmatch(r"(.+)-[0-9]{2,}\.sssom\.tsv", parts[-1]) if len(parts) == 2 else None
        if m is None or m.group(1) != owner:
            return owner, "layout"
        return owner, "empty_shard" if owner in active else "no_mappings"
    return owner, "no_mappings"


def test_stale_output_files_follow_the_rules(spark, sf0001, today):
    specs = {r.name: r for r in spark.read.parquet(f"{sf0001}/source_specs.parquet").collect()}
    listing = [r.path for r in spark.read.parquet(f"{sf0001}/output_listing.parquet").collect()]
    written, active = set(today.file), set(today.mapping_set)
    expected = {}
    for path in listing:
        if not path.endswith(".sssom.tsv"):
            continue
        source, reason = _reason(path, specs, written, active)
        if reason is not None:
            expected[path] = (source, reason)
    got = {r.path: (r.source, r.reason) for r in jobs.stale_output_files(spark, sf0001).collect()}
    assert got == expected
    assert "unconfigured" in {v[1] for v in got.values()} and "empty_shard" in {v[1] for v in got.values()}


def test_run_counts_and_shard_balance(spark, sf0001):
    def pdf(name):
        return spark.read.parquet(f"{sf0001}/{name}.parquet").toPandas()

    specs = pdf("source_specs")
    parsed = brute.parse_annotations(pdf("curations"), specs)
    traits = brute.parse_traits(pdf("trait_rows"), specs)
    mappings = brute.convert(parsed, traits, pdf("prefixes"))
    counts = {r.source: r for r in jobs.run_counts(spark, sf0001).collect()}
    balance = {(r.mapping_set, r.shard): r for r in jobs.shard_balance(spark, sf0001).collect()}
    n_input = pdf("curations").source.value_counts().to_dict() | pdf("trait_rows").source.value_counts().to_dict()
    for s in specs.itertuples():
        r = counts[s.name]
        rows = mappings[mappings.mapping_set == s.name]
        n_parsed = int((parsed.source == s.name).sum() + (traits.source == s.name).sum())
        assert (r.parsed_rows, r.mappings) == (n_parsed, len(rows)), s.name
        status = "missing" if not n_input.get(s.name) else ("empty" if rows.empty else "built")
        assert r.status == status, s.name
        if status != "built":
            assert (r.files, r.max_file_rows) == (0, 0)
        elif not s.split:
            assert (r.files, r.max_file_rows) == (1, len(rows))
        else:
            n = 16 if pd.isna(s.split_count) else int(s.split_count)
            sizes = rows.apply(lambda m: brute.sha1_bucket(m.subject_label, m.object_id, n), axis=1).value_counts()
            assert (r.files, r.max_file_rows) == (len(sizes), int(sizes.max()))
            for shard in range(1, n + 1):
                b = balance[(s.name, shard)]
                size = int(sizes.get(shard - 1, 0))
                assert b.n_rows == size and (b.file is None) == (size == 0)
                assert abs(b.share - size / len(rows)) < 1e-12


def test_expanded_ids_resolve_back(spark, sf0001):
    prefixes = spark.read.parquet(f"{sf0001}/prefixes.parquet").toPandas()
    stems = set(prefixes.uri_prefix)
    rows = jobs.expand_object_ids(spark, sf0001).collect()
    cmap = {(r.file, r.prefix): r.expansion for r in jobs.curie_map(spark, sf0001).collect()}
    checked = 0
    for r in rows:
        prefix = r.object_id.split(":", 1)[0]
        expansion = cmap.get((r.file, prefix))
        if r.object_uri is None:
            assert expansion is None
            continue
        assert r.object_uri == expansion + r.object_id.split(":", 1)[1]
        if expansion in stems:
            back = brute.resolve(r.object_uri, prefixes)
            assert back is not None and back[0] == r.object_id
            checked += 1
    assert checked > 0
