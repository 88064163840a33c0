"""Suggesting a term for a free-text label from curated mappings.

Labels are reduced to their case-folded words (runs of letters and digits),
so case, spacing, punctuation and decoded entities do not matter.  Training
records, per word sequence, the best supported of its curated terms.  A new
label is matched through its whole word sequence and every leading and
trailing run of its words, so qualifiers added before or after a known label
('... (early onset)', 'age at onset of ...') still find it; the longest match
wins and its share of the label's words is the score.

Everything is a join between the label's word runs and the trained dictionary.  Runs
are joined by a 128-bit digest, so a label of n words costs 2n small rows and not 2n
copies of itself.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BinaryType, StructType

from termsmith.functions.hashing import text_bucket
from termsmith.session import durable

_WORD = re.compile(r"[^\W_]+")


def _digests(words: list[str], side: bytes) -> list[bytes]:
    """A digest of the first word, of the first two, and so on."""
    run, found = blake2b(digest_size=16, person=side), []
    for word in words:
        run.update(word.encode() + b" ")
        found.append(run.digest())
    return found


_RUNS_TYPE = StructType().add("leading", ArrayType(BinaryType())).add("trailing", ArrayType(BinaryType()))


@pandas_udf(_RUNS_TYPE)
def word_runs(values: pd.Series) -> pd.DataFrame:
    """Digests of each text's leading and of its trailing runs of case-folded words, shortest first."""
    words = [_WORD.findall(v.casefold()) for v in values.fillna("")]
    return pd.DataFrame({"leading": [_digests(w, b"leading") for w in words], "trailing": [_digests(w[::-1], b"trailing") for w in words]})


def split_train_test(mappings: DataFrame, n: int = 10, test_bucket: int = 0) -> tuple[DataFrame, DataFrame]:
    """Rows of training and of test labels; no label is on both sides."""
    bucket = text_bucket(F.col("subject_label"), n)
    return mappings.where(bucket != test_bucket), mappings.where(bucket == test_bucket)


def train(counts: DataFrame) -> DataFrame:
    """(key, object_id, support): the term with most mappings for each word sequence of ``counts(subject_label, object_id, n)``.

    A sequence has two keys, as it may match leading or trailing words.  Of equally supported terms the smallest is taken.
    """
    runs = counts.select("subject_label").distinct().withColumn("runs", word_runs("subject_label"))
    keys = runs.where(F.size("runs.leading") > 0).select("subject_label", F.array(F.element_at("runs.leading", -1), F.element_at("runs.trailing", -1)).alias("keys"))
    support = counts.join(keys, "subject_label").groupBy("keys", "object_id").agg(F.sum("n").alias("support"))
    best = support.groupBy("keys").agg(F.min(F.struct((-F.col("support")).alias("against"), "object_id")).alias("best"))
    return best.select(F.explode("keys").alias("key"), "best.object_id", (-F.col("best.against")).alias("support"))


def suggest(labels: DataFrame, model: DataFrame, fallback_object: str | None) -> DataFrame:
    """(subject_label, predicted_object_id, score) for each distinct label.

    A term's support for a word run is the number of training mappings with
    that run that carry it; a label that is already curated gets its own term.
    """
    distinct = labels.select("subject_label").distinct().withColumn("runs", word_runs("subject_label"))
    known = durable(distinct.withColumn("label", F.monotonically_increasing_id()))
    sides = (known.select("label", F.size(side).alias("w"), F.posexplode(side).alias("at", "key")) for side in ("runs.leading", "runs.trailing"))
    leading, trailing = sides
    hits = leading.unionByName(trailing).join(model, "key")
    best = hits.groupBy("label").agg(
        F.min(F.struct((-(F.col("at") + 1) / F.col("w")).alias("c"), (-F.col("support")).alias("s"), "object_id")).alias("b")
    )
    return known.join(best, "label", "left").select(
        "subject_label",
        F.coalesce("b.object_id", F.lit(fallback_object)).alias("predicted_object_id"),
        F.coalesce(-F.col("b.c"), F.lit(0.0)).cast("double").alias("score"),
    )


def suggest_for_held_out(mappings: DataFrame, n: int = 10, test_bucket: int = 0) -> DataFrame:
    counts = durable(mappings.groupBy("subject_label", "object_id").agg(F.count("*").alias("n")))
    train_rows, test_rows = split_train_test(counts, n, test_bucket)
    top = train_rows.groupBy("object_id").agg(F.sum("n").alias("n")).orderBy(F.col("n").desc(), "object_id").limit(1).collect()
    fallback = top[0]["object_id"] if top else None
    return suggest(test_rows, train(train_rows), fallback)
