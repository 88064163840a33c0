"""Reports over merged mappings agree with direct pandas computations of their rules."""

from __future__ import annotations

import collections
import re

import pytest

from termsmith import jobs
from termsmith.operators import similarity


@pytest.fixture(scope="module")
def mappings(spark, sf001):
    return jobs.convert_mappings(spark, sf001).toPandas()


def test_label_term_conflicts(spark, sf001, mappings):
    got = {(r.mapping_set, r.subject_label): list(r.object_ids) for r in jobs.label_term_conflicts(spark, sf001).collect()}
    groups = mappings.groupby(["mapping_set", "subject_label"]).object_id.apply(lambda s: sorted(set(s)))
    expected = {k: v for k, v in groups.items() if len(v) >= 2}
    assert got == expected


def test_set_overlap_pairs(spark, sf001, mappings):
    pairs = mappings[["mapping_set", "subject_label", "object_id"]].drop_duplicates()
    per_set = {s: set(zip(g.subject_label, g.object_id)) for s, g in pairs.groupby("mapping_set")}
    expected = {}
    names = sorted(per_set)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            shared = len(per_set[a] & per_set[b])
            if shared:
                expected[(a, b)] = (shared, len(per_set[a]), len(per_set[b]))
    got = {(r.set_a, r.set_b): (r.n_shared, r.n_a, r.n_b) for r in jobs.set_overlap_pairs(spark, sf001).collect()}
    assert got == expected


def test_components_laws(spark, sf001, mappings):
    rows = jobs.label_term_components(spark, sf001).toPandas()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in mappings[["subject_label", "object_id"]].drop_duplicates().itertuples():
        a, b = find(("label", r.subject_label)), find(("object", r.object_id))
        if a != b:
            parent[a] = b
    members = collections.defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for nodes in members.values():
        comp = min(n[1] for n in nodes if n[0] == "object")
        n_l = sum(1 for n in nodes if n[0] == "label")
        for n in nodes:
            expected[n] = (comp, n_l, len(nodes) - n_l)
    got = {(r.kind, r.node): (r.component, r.n_labels, r.n_objects) for r in rows.itertuples()}
    assert got == expected


def _one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a[i:] == b[i + 1:]


def test_similar_label_pairs_match_brute_force(spark, sf001, mappings):
    got = {(r.mapping_set, r.label_a, r.label_b): r.same_object for r in jobs.similar_label_pairs(spark, sf001).collect()}
    expected = {}
    for s, g in mappings.groupby("mapping_set"):
        objs = g.groupby("subject_label").object_id.apply(set).to_dict()
        by_len = collections.defaultdict(list)
        for label in objs:
            by_len[len(label)].append(label)
        for n, labels in by_len.items():
            for x in labels:
                for y in labels + by_len.get(n + 1, []):
                    if x != y and _one_edit(x, y):
                        a, b = min(x, y), max(x, y)
                        expected[(s, a, b)] = bool(objs[a] & objs[b])
    assert got == expected


def test_deletion_hashes_agree_with_deleting():
    for text in ["", "a", "ab", "banana", "café ©", "x" * 50]:
        full, dels = similarity._hashes(text)
        assert len(dels) == len(text)
        for i in range(len(text)):
            assert dels[i] == similarity._hashes(text[:i] + text[i + 1:])[0]


def test_near_duplicate_labels(spark, sf001, mappings):
    def fold(s):
        return "".join(ch for ch in s.casefold() if ch.isalpha() or ch.isdecimal())

    got = {r.folded: list(r.labels) for r in jobs.near_duplicate_labels(spark, sf001).collect()}
    groups = collections.defaultdict(set)
    for label in mappings.subject_label.unique():
        if fold(label):
            groups[fold(label)].add(label)
    expected = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    assert got == expected


def test_top_terms_and_consolidated(spark, sf001, mappings):
    per = mappings.groupby("object_id").agg(n_labels=("subject_label", "nunique"), n_sets=("mapping_set", "nunique"))
    per = per.reset_index().sort_values(["n_labels", "object_id"], ascending=[False, True]).head(20)
    got = [(r.object_id, r.n_labels, r.n_sets) for r in jobs.top_terms_by_label_count(spark, sf001).orderBy("rank").collect()]
    assert got == list(zip(per.object_id, per.n_labels, per.n_sets))
    cons = {(r.subject_label, r.object_id): r for r in jobs.consolidated_mappings(spark, sf001).collect()}
    for (label, oid), g in mappings.groupby(["subject_label", "object_id"]):
        r = cons[(label, oid)]
        names = sorted({n for a in g.author_label.dropna() for n in a.split(";") if n})
        assert r.author_label == ";".join(names)
        assert list(r.sets) == sorted(set(g.mapping_set))
        iso = [d for d in g.mapping_date.dropna() if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d)]
        assert (str(r.first_date) if r.first_date else None) == (min(iso) if iso else None)


ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def _names(cell):
    return [n for n in (cell or "").split(";") if n]


def test_set_stats_and_curators(spark, sf001, mappings):
    stats = {r.mapping_set: r for r in jobs.mapping_set_stats(spark, sf001).collect()}
    for s, g in mappings.groupby("mapping_set"):
        r = stats[s]
        dates = [d for d in g.mapping_date.dropna() if ISO.fullmatch(d)]
        assert (r.n_mappings, r.n_labels, r.n_objects) == (len(g), g.subject_label.nunique(), g.object_id.nunique())
        assert r.n_authors == len({n for a in g.author_label for n in _names(a)})
        assert r.n_no_author == sum(1 for a in g.author_label if not a)
        assert r.n_no_date == sum(1 for d in g.mapping_date if not d)
        assert r.n_raw_dates == sum(1 for d in g.mapping_date if d and not ISO.fullmatch(d))
        assert (str(r.min_date) if r.min_date else None) == (min(dates) if dates else None)
        assert (str(r.max_date) if r.max_date else None) == (max(dates) if dates else None)
    standard = mappings[mappings.object_label.isna() & mappings.author_label.notna()]
    credits = collections.defaultdict(list)
    for row in standard.itertuples():
        for n in set(_names(row.author_label)):
            credits[(row.mapping_set, n)].append(row.mapping_date)
    got = {(r.mapping_set, r.author): r for r in jobs.author_contributions(spark, sf001).collect()}
    assert set(got) == set(credits)
    for key, dates in credits.items():
        iso = [d for d in dates if ISO.fullmatch(d)]
        assert got[key].n_mappings == len(dates)
        assert (str(got[key].first_date) if got[key].first_date else None) == (min(iso) if iso else None)


def test_timeline_and_prefix_tables(spark, sf001, mappings):
    standard = mappings[mappings.author_label.notna()]
    expected = collections.Counter()
    for row in standard.itertuples():
        d = row.mapping_date
        if d == "":
            expected[(row.mapping_set, "none", None)] += 1
        elif ISO.fullmatch(d):
            expected[(row.mapping_set, "dated", d[:7] + "-01")] += 1
        else:
            expected[(row.mapping_set, "raw", None)] += 1
    got = {(r.mapping_set, r.kind, str(r.month) if r.month else None): r.n_mappings for r in jobs.curation_timeline(spark, sf001).collect()}
    assert got == dict(expected)
    prefix = mappings.object_id.str.split(":", n=1).str[0]
    usage = {(r.mapping_set, r.prefix): (r.n_mappings, r.n_labels) for r in jobs.prefix_usage_by_set(spark, sf001).collect()}
    grouped = mappings.assign(prefix=prefix).groupby(["mapping_set", "prefix"]).agg(n=("object_id", "size"), l=("subject_label", "nunique"))
    assert usage == {k: (int(v.n), int(v.l)) for k, v in grouped.iterrows()}
    matrix = {(r.category, r.prefix): (r.n_mappings, r.n_sets) for r in jobs.category_prefix_matrix(spark, sf001).collect()}
    std = standard.assign(prefix=prefix[standard.index])
    cells = std.groupby(["subject_category", "prefix"]).agg(n=("object_id", "size"), s=("mapping_set", "nunique"))
    assert matrix == {k: (int(v.n), int(v.s)) for k, v in cells.iterrows()}


def test_sketch_error_bounds(spark, sf001):
    cur = spark.read.parquet(f"{sf001}/curations.parquet").toPandas()
    from brute import clean

    cur["label"] = cur.PROPERTY_VALUE.map(clean)
    labelled = cur[cur.label != ""]
    exact = labelled.groupby("source").label.nunique()
    for r in jobs.approx_distinct_labels_per_source(spark, sf001).collect():
        assert abs(r.n_labels_est - exact[r.source]) <= 0.05 * exact[r.source]
        assert r.n_rows == (cur.source == r.source).sum()
    counts = labelled.label.value_counts()
    total = len(labelled)
    top = jobs.approx_top_labels(spark, sf001).orderBy("rank").collect()
    kth = counts.sort_values(ascending=False).iloc[19]
    for r in top:
        assert abs(r.est_count - counts[r.label]) <= 0.001 * total
        assert counts[r.label] >= kth - 0.002 * total
    big = {lab for lab, n in counts.head(20).items() if n >= 0.01 * total}
    assert big <= {r.label for r in top}
