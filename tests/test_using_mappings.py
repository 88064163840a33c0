"""Jobs that use and look after the mappings, against plain Python on the same tables."""

from __future__ import annotations

import collections
import itertools
import re
import time
import unicodedata
from dataclasses import replace

import brute
import pytest
from helpers import assert_same_rows
from pyspark.sql import functions as F

from termsmith import jobs
from termsmith.operators.agreement import curator_agreement
from termsmith.operators.onboarding import DATE_ORDERS, date_format_candidates, registry_gaps
from termsmith.operators.similarity import one_edit_pairs
from termsmith.plans.build import MappingBuild
from termsmith.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, sf0001, odd):
    return {"sf0.001": sf0001, "odd": odd}[request.param]


@pytest.fixture(scope="module")
def parsed(spark, folder):
    """Parsed rows of both layouts and the prefix registry, as pandas tables."""
    t = Tables(spark, folder)
    specs = t.source_specs.toPandas()
    return brute.parse_annotations(t.curations.toPandas(), specs), brute.parse_traits(t.trait_rows.toPandas(), specs), t.prefixes.toPandas()


def words_of(text: str) -> list[str]:
    return "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in text.casefold()).split()


def test_annotate_free_text(spark, folder, parsed):
    entries = collections.defaultdict(set)
    for r in Tables(spark, folder).published_mappings.select("subject_label", "object_id").collect():
        if words := words_of(r.subject_label):
            entries[tuple(words)].add(r.object_id)
    longest = max(map(len, entries))
    expected = {}
    for text in {*parsed[0].subject_label, *parsed[1].subject_label}:
        words, at = words_of(text), 0
        while at < len(words):
            n = next((n for n in range(min(longest, len(words) - at), 0, -1) if tuple(words[at : at + n]) in entries), 0)
            if n:
                expected[text, at + 1] = (n, " ".join(words[at : at + n]), sorted(entries[tuple(words[at : at + n])]))
            at += n or 1
    found = {(r.subject_label, r.position): (r.n_words, r.phrase, r.object_ids) for r in jobs.annotate_free_text(spark, folder).collect()}
    assert found == expected and len(found) > 50


def test_consensus_term_per_label(spark, folder, parsed):
    standard, traits, prefixes = parsed
    ids = {u: (brute.resolve(u, prefixes) or [None])[0] for u in {*standard.semantic_tag, *traits.semantic_tag}}
    rows = {tuple(r) for table in parsed[:2] for r in table.astype(object).where(table.notna(), None).assign(object_id=table.semantic_tag.map(ids))[[*table.columns, "object_id"]].itertuples(index=False) if r.object_id}
    counts = collections.Counter((r[0], r[1], r[-1]) for r in rows)
    totals = collections.Counter((r[0], r[1]) for r in rows)
    by_label = collections.defaultdict(list)
    for (source, label, term), n in counts.items():
        by_label[label].append((source, term, n / totals[source, label]))
    weights = {source: 1.0 for source, _ in totals}
    for _ in range(10):
        outcome, gained = {}, collections.Counter()
        for label, votes in by_label.items():
            support = collections.Counter()
            for source, term, share in votes:
                support[term] += weights[source] * share
            value, term = min((-round(v, 9), t) for t, v in support.items())
            outcome[label] = term, -value
            gained.update({s: share for s, t, share in votes if t == term})
        weights = {s: gained[s] / sum(1 for source, _ in totals if source == s) for s in weights}
    found = {r.subject_label: r for r in jobs.consensus_term_per_label(spark, folder).collect()}
    assert found.keys() == by_label.keys()
    for label, row in found.items():
        assert row.support == pytest.approx(outcome[label][1], abs=2e-9) and row.object_id == outcome[label][0]
        assert (row.n_sources, row.n_objects) == (len({s for s, *_ in by_label[label]}), len({t for _, t, _ in by_label[label]}))


def plain_agreement(rows) -> dict[tuple, list[int]]:
    terms = collections.defaultdict(lambda: collections.defaultdict(set))
    for r in rows:
        for author in filter(None, (r.author_label or "").split(";")):
            terms[r.subject_label][author, r.mapping_set].add(r.object_id)
    found = collections.defaultdict(lambda: [0, 0, 0, 0])
    for own in terms.values():
        for ((a, s), x), ((b, t), y) in itertools.combinations(sorted(own.items()), 2):
            if a != b:
                found[a, b][2 * (s != t) + (not x & y)] += 1
    return found


def test_curator_agreement(spark, folder):
    expected = plain_agreement(MappingBuild(Tables(spark, folder)).standard_mappings.collect())
    found = {(r[0], r[1]): list(r)[2:] for r in jobs.curator_agreement(spark, folder).collect()}
    assert found == expected


def test_a_label_with_many_curators(spark):
    rows = [("normal", "x" if i % 2 else "y", f"T:{i % 3}", f"c{i};c{i + 1}") for i in range(200)] + [("rare", "x", "T:1", "c1"), ("none", "x", "T:1", None)]
    mappings = spark.createDataFrame(rows, "subject_label string, mapping_set string, object_id string, author_label string")
    assert {(r[0], r[1]): list(r)[2:] for r in curator_agreement(mappings).collect()} == plain_agreement(mappings.collect())


def test_a_label_with_very_many_terms(spark):
    began = time.monotonic()
    mappings = spark.range(200_000).selectExpr("'normal' AS subject_label", "'x' AS mapping_set", "concat('T:', id) AS object_id", "if(id = 7, 'a;b', if(id % 2 = 0, 'a', 'b')) AS author_label")
    assert [tuple(r) for r in curator_agreement(mappings).collect()] == [("a", "b", 1, 0, 0, 0)]
    assert time.monotonic() - began < 60  # in proportion to the terms, not to their square


def counted(spark, column):
    """The column, and a counter of the rows for which it was worked out."""
    seen = spark.sparkContext.accumulator(0)

    def look(value):
        seen.add(1)
        return value

    return F.udf(look, "string")(column), seen


def test_input_is_worked_out_once(spark):
    rows = spark.createDataFrame([("x", f"http://a.example/{i}", f"label {i}") for i in range(50)], "mapping_set string, tag string, label string")
    tag, seen = counted(spark, "tag")
    assert [r.n_rows for r in registry_gaps(rows.select(tag.alias("semantic_tag"), F.col("mapping_set").alias("source"))).collect()] == [50]
    assert seen.value == 50
    label, seen = counted(spark, "label")
    assert one_edit_pairs(rows.select("mapping_set", label.alias("subject_label"), F.col("tag").alias("object_id"))).count() > 0
    assert seen.value == 50


def plain_gaps(rows: list[tuple[str, str]], share: float) -> set[tuple]:
    prefixes = {tag: [tag[: i + 1] for i, c in enumerate(tag[:-1]) if c in "/#_" and i + 1 > (tag.find("://") + 3 if "://" in tag else 0)] for _, tag in rows}
    taken, found = {}, set()
    for prefix in sorted({p for own in prefixes.values() for p in own}, key=lambda p: (-len(p), p)):
        have = [i for i, (_, tag) in enumerate(rows) if prefix in prefixes[tag]]
        free = [i for i in have if i not in taken]
        if len(free) >= share * len(rows):
            taken |= dict.fromkeys(free, prefix)
            found.add((prefix, len(free), len({rows[i][1] for i in free}), len({rows[i][0] for i in free}), len(have) - len(free)))
    return found


def test_registry_gaps(spark, folder):
    rows = [(r.source, r.semantic_tag) for r in MappingBuild(Tables(spark, folder)).unresolved.collect()]
    assert {tuple(r) for r in jobs.registry_gap_prefixes(spark, folder).collect()} == plain_gaps(rows, 0.01)


def test_registry_gaps_at_several_depths(spark):
    tags = ["http://a/b/c_1", "http://a/b/c_2", "http://a/b/d#3", "http://a/x_4", "http://", "x/y/z", "x/y/", "plain", "http://a/b/c_1", "", "http://q"]
    rows = [(f"s{i % 3}", tag) for i, tag in enumerate(tags)]
    found = registry_gaps(spark.createDataFrame(rows, "source string, semantic_tag string"), 0.18)
    assert {tuple(r) for r in found.collect()} == plain_gaps(rows, 0.18)
    assert registry_gaps(spark.createDataFrame([], "source string, semantic_tag string")).collect() == []


def plain_formats(values: set[str]) -> dict[str, int]:
    formats = [sep.join(order) + time for order in DATE_ORDERS for sep in "-/." for time in ("", " %H:%M", " %H:%M:%S")]
    counts = {f: sum(brute.strict_date(v, f) is not None for v in values) for f in formats}
    return {f: n for f, n in counts.items() if n and n == max(counts.values())}


def test_infer_date_formats(spark, folder):
    values = collections.defaultdict(set)
    for r in Tables(spark, folder).curations.select("source", "ANNOTATION_DATE").collect():
        if value := brute.clean(r.ANNOTATION_DATE):
            values[r.source].add(value)
    expected = {(s, f, n, len(own)) for s, own in values.items() for f, n in (plain_formats(own) or {None: 0}).items()}
    assert {tuple(r) for r in jobs.infer_date_formats(spark, folder).collect()} == expected


def test_date_formats_that_stay_open(spark):
    rows = [("a", "01/02/03"), ("a", " 1/ 2/03"), ("b", "1-2.2003"), ("b", "soon"), ("c", "13.1.2003  4:05"), ("c", "1.13.2003 4:05"), ("d", " "), ("d", None), ("e", "2١-2-2003 1٢:30")]
    found = collections.defaultdict(set)
    for r in date_format_candidates(spark.createDataFrame(rows, "source string, ANNOTATION_DATE string")).collect():
        found[r.source].add((r.date_format, r.n_matching, r.n_values))
    for source in "abce":
        values = {brute.clean(v) for s, v in rows if s == source}
        assert found[source] == {(f, n, len(values)) for f, n in (plain_formats(values) or {None: 0}).items()}
    assert "d" not in found


def test_load_mapping_files(spark, folder):
    columns = ["file", "row_no", "subject_label", "subject_category", "predicate_id", "object_id", "object_label", "mapping_justification", "author_label", "mapping_date"]
    found = jobs.load_mapping_files(spark, folder).toPandas()
    assert_same_rows(found, jobs.build_all_mapping_sets(spark, folder), columns)
    uris = {(r.file, r.object_id): r.object_uri for r in jobs.expand_object_ids(spark, folder).collect()}
    assert {(r.file, r.object_id): r.object_uri for r in found.itertuples()} == uris
    specs = {s.name: s for s in Tables(spark, folder).specs}
    for r in found.drop_duplicates("file").itertuples():
        spec = specs[re.split(r"[/.]", r.file)[0]]
        assert r.mapping_set_id.endswith(r.file) and (r.description, r.subject_source) == (spec.description or None, spec.subject_source or None)


def test_preview_of_a_changed_date_format(spark, sf0001):
    tables = Tables(spark, sf0001)
    old = tables.specs
    source = next(s.name for s in old if s.date_format and not s.is_custom)
    edited = [replace(s, date_format=None) if s.name == source else s for s in old]
    broken = next(s.name for s in old if not s.is_custom and s.name != source)
    edited = [replace(s, date_format="%Q") if s.name == broken else s for s in edited]
    found = {r.source: tuple(r)[1:] for r in jobs.preview_source_changes(spark, sf0001, edited).collect()}
    assert found.keys() == {s.name for s in old}
    now, then = (MappingBuild(tables, specs=specs).mappings.where(F.col("mapping_set") == source).collect() for specs in (old, edited))
    changed = len({tuple(r) for r in now} - {tuple(r) for r in then})
    assert found[source] == ("built", "built", 0, 0, changed) and changed
    assert found[broken] == ("built", "failed", 0, 0, 0)
    assert all(counts[2:] == (0, 0, 0) for name, counts in found.items() if name != source)


def test_a_failing_source_changes_no_other_result(spark, sf0001):
    tables = Tables(spark, sf0001)
    source = next(s.name for s in tables.specs if s.date_format and not s.is_custom)
    broken = MappingBuild(tables, specs=[replace(s, date_format="%Q") if s.name == source else s for s in tables.specs])
    build = MappingBuild(tables)
    assert_same_rows(broken.uri_dictionary, build.uri_dictionary)
    assert_same_rows(broken.unresolved, build.unresolved.where(F.col("source") != source))
    assert source not in {r.source for r in broken.observed_expansions.collect()}
