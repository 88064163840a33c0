"""Upsert, diff and partition publishing on small made-up tables."""

from __future__ import annotations

from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from termsmith.plans import tables
from termsmith.sources.versioned import VersionedTable

COLS = (
    "mapping_set string, subject_label string, subject_category string, predicate_id string, object_id string, "
    "object_label string, mapping_justification string, author_label string, mapping_date string"
)
P, J = "skos:closeMatch", "semapv:ManualMappingCuration"
OLD_TIME = datetime(2026, 1, 1)
RUN = datetime(2026, 12, 31, 3, 0)


def _old(spark):
    rows = [
        ("s", "a", "x", P, "T:1", None, J, "B;A", "2001-01-01", OLD_TIME),
        ("s", "b", "x", P, "T:2", None, J, "", "", OLD_TIME),
        ("s", "c", "x", P, "T:3", None, J, "C", "1999-09-09", OLD_TIME),
        ("g", "t", None, P, "T:9", "term", J, None, None, OLD_TIME),
    ]
    return spark.createDataFrame(rows, COLS + ", published_at timestamp")


def _new(spark):
    rows = [
        ("s", "a", "x", P, "T:1", None, J, "A;C", "2000-05-05"),
        ("s", "c", "x", P, "T:3", None, J, "C", "1999-09-09"),
        ("s", "d", "x", P, "T:4", None, J, "D", "2010-10-10"),
        ("g", "t", None, P, "T:9", "term", J, None, None),
    ]
    return spark.createDataFrame(rows, COLS)


def test_upsert_merges_and_is_idempotent(spark):
    once = tables.upsert(_old(spark), _new(spark), F.lit(RUN))
    got = {r.subject_label: r for r in once.collect()}
    assert got["a"].author_label == "A;B;C" and got["a"].mapping_date == "2000-05-05" and got["a"].published_at == RUN
    assert got["b"].published_at == OLD_TIME and got["b"].author_label == ""
    assert got["c"].published_at == OLD_TIME
    assert got["d"].published_at == RUN and got["d"].author_label == "D"
    assert got["t"].author_label is None and got["t"].published_at == OLD_TIME
    twice = tables.upsert(once, _new(spark), F.lit(datetime(2027, 1, 1)))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_diff_reports_added_removed_changed(spark):
    d = {r.subject_label: r.change for r in tables.diff(_old(spark), _new(spark)).collect()}
    assert d == {"a": "changed", "b": "removed", "d": "added"}


def test_change_summary_counts_the_diff(spark):
    got = {(r.mapping_set, r.change): (r.n_mappings, r.n_labels) for r in tables.change_summary(tables.diff(_old(spark), _new(spark))).collect()}
    assert got == {("s", "changed"): (1, 1), ("s", "removed"): (1, 1), ("s", "added"): (1, 1)}


def test_publish_replaces_only_built_partitions(spark, tmp_path):
    path = str(tmp_path / "table")
    first = tables.publish_partitions(_new(spark), ["s"], path, initial=_old(spark).drop("published_at")).collect()
    got = {(r.mapping_set, r.subject_label) for r in first}
    assert got == {("s", "a"), ("s", "c"), ("s", "d"), ("g", "t")}
    again = tables.publish_partitions(_new(spark), ["s"], path).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))


def test_upsert_in_place_changes_nothing_the_second_time(spark, tmp_path):
    path, old = str(tmp_path / "table"), _old(spark)
    retired = old.limit(1).withColumn("mapping_set", F.lit("retired: é/100%"))
    initial = old.union(retired)
    once = tables.upsert_table(_new(spark), ["s", "g"], F.lit(RUN), path, initial).collect()
    expected = tables.upsert(initial, _new(spark), F.lit(RUN)).collect()
    assert sorted(map(str, once)) == sorted(map(str, expected))
    twice = tables.upsert_table(_new(spark), ["s", "g"], F.lit(datetime(2027, 1, 1)), path, initial).collect()
    assert sorted(map(str, twice)) == sorted(map(str, once))


def test_readers_see_whole_versions_only(spark, tmp_path):
    rows = spark.createDataFrame([("a/b=c", 1), ("7", 2)], "name string, n int")
    table = VersionedTable(spark, str(tmp_path / "table"), rows.schema)
    assert table.read().count() == 0
    table.replace_partitions(rows, "name", [])
    before, started = table.current(), table.read()
    waiting = table.write(rows.withColumn("n", F.lit(9)), "name")  # as if a writer stopped here
    assert sorted(map(tuple, table.read().collect())) == [("7", 2), ("a/b=c", 1)]
    table.replace_partitions(rows.where("n = 1").withColumn("n", F.lit(5)), "name", ["a/b=c", "7"])
    assert table.read().collect() == [("a/b=c", 5)]
    assert sorted(map(tuple, started.collect())) == [("7", 2), ("a/b=c", 1)]
    with pytest.raises(Py4JJavaError, match="AlreadyExists"):  # a second writer that began from the same version
        table.switch(before, waiting)
    assert table.read().collect() == [("a/b=c", 5)]
