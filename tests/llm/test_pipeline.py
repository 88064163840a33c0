"""Stages of the corpus pipeline on small made-up documents, odd rows included."""

from __future__ import annotations

import random

import pytest

pytest.importorskip("numpy")

import corpus_pipeline
from termsmith.llm.quality import score_quality, train_quality_model

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Made-up tables: prose that is labelled good, adverts that are labelled bad, and one benchmark item."""
    rng = random.Random(8)
    good = [" ".join(rng.choices(["river", "stone", "walks", "under", "green", "hill", "old", "bridge"], k=40)) for _ in range(60)]
    bad = ["!! ".join(rng.choices(["BUY", "NOW", "FREE"], k=40)) for _ in range(60)]
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "xy"[i % 2], len(t)) for i, t in enumerate(good + bad)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, good[3])], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_one_row_of_each_group_stays(spark):
    text = "one two three four five six seven eight nine ten"
    other = "a text that has nothing in common with any of the rest"
    rows = [
        (1, text), (1, text), (1, other),  # an id that repeats, with a copy and with another text
        (2, text + " eleven"), (3, None), (3, None), (4, ""), (None, text), (None, "only here and without any id at all"),
    ]
    docs = spark.createDataFrame([(i, t, "en", "x", 0) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [(1, other), (1, text), (3, None), (4, ""), (None, "only here and without any id at all")]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(expected, key=str)


def test_stages_keep_columns_whatever_their_names(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr(
        "*", "0.5D AS quality_score", "7 AS copies", "'u' AS uses", "1 AS row", "'g' AS document", "3L AS size", "2L AS taken"
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns, name
        assert {(r.quality_score, r.copies, r.uses, r.row, r.document) for r in found.collect()} == {(0.5, 7, "u", 1, "g")}, name


def test_a_score_replaces_an_older_one(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    again = score_quality(score_quality(docs, model), model)
    assert again.columns == [*docs.columns, "quality_score"]


def test_decisions_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = {r.doc_id for r in corpus_pipeline.keep_good_quality(spark, docs, folder).collect()}
    assert good == set(range(60))
    clean = {r.doc_id for r in corpus_pipeline.remove_benchmark_leaks(spark, docs, folder).collect()}
    assert clean == set(range(120)) - {3}
    shards = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "shard", "slot"} <= set(shards.columns) and {r.doc_id for r in shards.collect()} <= good - {3}


def test_stages_accept_an_empty_table(spark, folder):
    empty = spark.createDataFrame([], SCHEMA)
    assert [stage(spark, empty, folder).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
