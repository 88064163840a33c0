"""Parsing and merging agree with the brute-force rules on real and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import brute
from helpers import assert_same_rows
from termsmith import jobs
from termsmith.plans.build import MappingBuild
from termsmith.sources.tables import Tables


def _pandas(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").toPandas()


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_parse_annotations_matches_rules(spark, folder):
    cur = _pandas(spark, folder, "curations")
    specs = _pandas(spark, folder, "source_specs")
    expected = brute.parse_annotations(cur, specs)
    assert_same_rows(jobs.parse_annotations(spark, folder), expected)


def test_parse_trait_mappings_matches_rules(spark, folder):
    traits = _pandas(spark, folder, "trait_rows")
    specs = _pandas(spark, folder, "source_specs")
    assert_same_rows(jobs.parse_trait_mappings(spark, folder), brute.parse_traits(traits, specs))


def test_convert_mappings_matches_rules(spark, folder):
    cur = _pandas(spark, folder, "curations")
    specs = _pandas(spark, folder, "source_specs")
    traits = _pandas(spark, folder, "trait_rows")
    prefixes = _pandas(spark, folder, "prefixes")
    expected = brute.convert(brute.parse_annotations(cur, specs), brute.parse_traits(traits, specs), prefixes)
    actual = jobs.convert_mappings(spark, folder)
    assert_same_rows(actual, expected)
    keys = ["mapping_set", "subject_label", "subject_category", "object_label", "object_id"]
    assert actual.groupBy(keys).count().where("count > 1").count() == 0


def test_resolve_uris_matches_rules(spark, folder):
    prefixes = _pandas(spark, folder, "prefixes")
    d = jobs.resolve_uris(spark, folder).toPandas()
    assert d.semantic_tag.is_unique
    for r in d.itertuples():
        x = brute.resolve(r.semantic_tag, prefixes)
        if x is None:
            assert r.object_id is None and r.curie_prefix is None and r.uri_prefix is None
        else:
            assert (r.object_id, r.curie_prefix, r.uri_prefix) == x


def test_rows_of_one_uri_are_resolved_by_many_tasks(spark, sf0001):
    tables = Tables(spark, sf0001)
    uri = F.lit(tables.prefixes.first().uri_prefix + "1")
    # Made up for the test: every row carries the same URI.
    rows = tables.curations.withColumn("SEMANTIC_TAG", uri).withColumn("PROPERTY_VALUE", F.lit("label")).repartition(8)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        resolved = MappingBuild(tables, curations=rows).resolved_annotations
        tasks = resolved.groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(tasks) >= 8
