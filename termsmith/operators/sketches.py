"""One-pass label statistics for monitoring: distinct counts and heavy hitters.

Distinct labels use HyperLogLog++ (``approx_count_distinct``) and frequent labels the
frequent-items sketch of ``approx_top_k``.  Both merge partial results of a fixed size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsmith.functions.text import clean_cell

TRACKED_LABELS = 10_000  # counters of the sketch; keeps counts within about 0.02% of all rows


def raw_labels(curations: DataFrame) -> DataFrame:
    """(source, label): trimmed PROPERTY_VALUE, '' and null removed."""
    return curations.select("source", clean_cell("PROPERTY_VALUE").alias("label")).where(F.col("label") != "")


def distinct_labels_per_source(curations: DataFrame, rsd: float = 0.01) -> DataFrame:
    label = F.nullif(clean_cell("PROPERTY_VALUE"), F.lit(""))
    return (
        curations.groupBy("source")
        .agg(
            F.approx_count_distinct(label, rsd).cast("double").alias("n_labels_est"),
            F.count(label).alias("_with_label"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("_with_label") > 0)
        .select("source", "n_labels_est", "n_rows")
    )


def top_labels(labels: DataFrame, k: int = 20, tracked: int = TRACKED_LABELS) -> DataFrame:
    """(rank, label, est_count, share_est) for the k most frequent labels."""
    found = labels.agg(F.expr(f"approx_top_k(label, {k}, {max(k, tracked)})").alias("top"), F.count("label").alias("total"))
    ordered = F.array_sort(F.transform("top", lambda t: F.struct((-t["count"]).alias("below"), t["item"].alias("label"))))
    return found.select("total", F.posexplode(ordered).alias("place", "t")).select(
        (F.col("place") + 1).alias("rank"),
        "t.label",
        (-F.col("t.below")).alias("est_count"),
        (-F.col("t.below") / F.col("total")).alias("share_est"),
    )
