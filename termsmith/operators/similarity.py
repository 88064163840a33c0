"""Label pairs one character edit apart, without comparing all pairs.

Two labels are one edit apart exactly when

* they have the same length and agree after deleting the same position
  (a substitution), or
* the shorter equals the longer with one position deleted (an insertion).

Every label emits a 64-bit hash of each of its one-deletion variants, tagged
with the position; candidate pairs meet on equal keys through equi-joins.
Deletion rows carry only hashes (never the label text), so a label of n code
points costs n small rows, not n copies of itself.  Candidates are joined back
to their texts and confirmed with a bounded Levenshtein distance, which also
removes hash collisions.  A key shared by many labels means those labels
really are pairwise one edit apart, so the join output is bounded by the answer.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from termsmith.session import durable

# Polynomial string hashing modulo the Mersenne prime 2^61 - 1.
_MOD = (1 << 61) - 1
_BASE = 1_000_003


def _hashes(text: str) -> tuple[int, list[int]]:
    """Hash of ``text`` and of each one-code-point deletion, in O(len) time.

    With prefix hashes P and suffix hashes S, deleting position i gives
    P[i] * BASE^(n-1-i) + S[i+1].
    """
    codes = [ord(c) for c in text]
    n = len(codes)
    prefix = [0] * (n + 1)
    for i, c in enumerate(codes):
        prefix[i + 1] = (prefix[i] * _BASE + c) % _MOD
    suffix = [0] * (n + 1)
    power = 1
    for i in range(n - 1, -1, -1):
        suffix[i] = (codes[i] * power + suffix[i + 1]) % _MOD
        power = power * _BASE % _MOD
    powers = [1] * (n + 1)
    for i in range(1, n + 1):
        powers[i] = powers[i - 1] * _BASE % _MOD
    dels = [(prefix[i] * powers[n - 1 - i] + suffix[i + 1]) % _MOD for i in range(n)]
    return prefix[n], dels


_HASHES_TYPE = StructType([StructField("full", LongType()), StructField("dels", ArrayType(LongType()))])


@pandas_udf(_HASHES_TYPE)
def label_hashes(labels: pd.Series) -> pd.DataFrame:
    pairs = [_hashes(t) for t in labels]
    return pd.DataFrame({"full": [p[0] for p in pairs], "dels": [p[1] for p in pairs]})


def _labels(mappings: DataFrame) -> DataFrame:
    """(mapping_set, subject_label, lh, n, dels): distinct labels with their hashes."""
    labels = mappings.select("mapping_set", "subject_label").distinct()
    hashed = labels.select("mapping_set", "subject_label", label_hashes("subject_label").alias("hs"))
    return durable(hashed).select(
        "mapping_set",
        "subject_label",
        F.col("hs.full").alias("lh"),
        F.char_length("subject_label").alias("n"),
        F.col("hs.dels").alias("dels"),
    )


def _deletions(labels: DataFrame) -> DataFrame:
    """(mapping_set, lh, n, pos, h): a hash per one-code-point deletion of each label."""
    return labels.select("mapping_set", "lh", "n", F.posexplode("dels").alias("pos", "h"))


def one_edit_pairs(mappings: DataFrame) -> DataFrame:
    """(mapping_set, label_a, label_b, same_object) for labels one edit apart in a set."""
    objects = durable(mappings.groupBy("mapping_set", "subject_label").agg(F.collect_set("object_id").alias("objs")))
    labels = _labels(objects)
    dels = _deletions(labels)
    a, b = dels.alias("a"), dels.alias("b")
    substitutions = a.join(
        b,
        (F.col("a.mapping_set") == F.col("b.mapping_set"))
        & (F.col("a.pos") == F.col("b.pos"))
        & (F.col("a.h") == F.col("b.h"))
        & (F.col("a.n") == F.col("b.n"))
        & (F.col("a.lh") < F.col("b.lh")),
    ).select(F.col("a.mapping_set").alias("mapping_set"), F.col("a.lh").alias("xh"), F.col("b.lh").alias("yh"))
    shorter = labels.select(F.col("mapping_set").alias("s_set"), F.col("lh").alias("s_h"), F.col("n").alias("s_n"))
    insertions = dels.join(
        shorter,
        (dels["mapping_set"] == shorter["s_set"]) & (dels["h"] == shorter["s_h"]) & (dels["n"] == shorter["s_n"] + 1),
    ).select("mapping_set", F.col("lh").alias("xh"), F.col("s_h").alias("yh"))
    candidates = substitutions.unionByName(insertions).distinct()
    tx = labels.select("mapping_set", F.col("lh").alias("xh"), F.col("subject_label").alias("x"))
    ty = labels.select("mapping_set", F.col("lh").alias("yh"), F.col("subject_label").alias("y"))
    texts = candidates.join(tx, ["mapping_set", "xh"]).join(ty, ["mapping_set", "yh"])
    confirmed = (
        texts.where(F.levenshtein("x", "y", 1) == 1)
        .select("mapping_set", F.least("x", "y").alias("label_a"), F.greatest("x", "y").alias("label_b"))
        .distinct()
    )
    oa = objects.select("mapping_set", F.col("subject_label").alias("label_a"), F.col("objs").alias("objs_a"))
    ob = objects.select("mapping_set", F.col("subject_label").alias("label_b"), F.col("objs").alias("objs_b"))
    return (
        confirmed.join(oa, ["mapping_set", "label_a"])
        .join(ob, ["mapping_set", "label_b"])
        .select("mapping_set", "label_a", "label_b", F.arrays_overlap("objs_a", "objs_b").alias("same_object"))
    )
