"""What each release of the mapping sets changed, from their full contents.

A set's releases are numbered in time order.  Within one mapping, a gap in those
numbers is a removal and a return; neighbouring numbers are compared in place, so
no release is joined with another one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsmith.config import MAPPING_KEY

CONTENT = ("author_label", "mapping_date")


def _releases(history: DataFrame) -> DataFrame:
    """(mapping_set, published_at, release, next_release_at), numbered from 1 in each set."""
    order = Window.partitionBy("mapping_set").orderBy("published_at")
    return history.select("mapping_set", "published_at").distinct().select(
        "mapping_set", "published_at", F.row_number().over(order).alias("release"), F.lead("published_at").over(order).alias("next_release_at")
    )


def _followed(history: DataFrame) -> DataFrame:
    """Every row with its release, and whether the mapping is new there or differs from the release before."""
    order = Window.partitionBy(*MAPPING_KEY).orderBy("release")
    same = F.lit(True)
    for name in CONTENT:
        same = same & F.col(name).eqNullSafe(F.lag(name).over(order))
    return (
        history.join(_releases(history), ["mapping_set", "published_at"])
        .withColumn("added", ~F.coalesce(F.lag("release").over(order) == F.col("release") - 1, F.lit(False)))
        .withColumn("changed", ~F.col("added") & ~same)
        .withColumn("gone", ~F.coalesce(F.lead("release").over(order) == F.col("release") + 1, F.lit(False)) & F.col("next_release_at").isNotNull())
    )


def release_day_counts(history: DataFrame) -> DataFrame:
    """Per set and UTC day with a release: mappings added, removed, changed, and held after the last one."""
    rows = _followed(history)
    totals = {"n_added": F.count_if("added"), "n_changed": F.count_if("changed"), "n_mappings": F.count("*")}
    own = rows.groupBy("mapping_set", "published_at").agg(*(v.alias(k) for k, v in totals.items()))
    gone = rows.where("gone").groupBy("mapping_set", F.col("next_release_at").alias("published_at")).agg(F.count("*").alias("n_removed"))
    day = F.to_date(F.to_utc_timestamp("published_at", F.current_timezone()))
    return (
        own.join(gone, ["mapping_set", "published_at"], "left")
        .groupBy("mapping_set", day.alias("release_day"))
        .agg(
            F.count("*").alias("n_releases"),
            F.sum("n_added").alias("n_added"),
            F.coalesce(F.sum("n_removed"), F.lit(0)).alias("n_removed"),
            F.sum("n_changed").alias("n_changed"),
            F.max_by("n_mappings", "published_at").alias("n_mappings"),
        )
    )


def validity_periods(history: DataFrame) -> DataFrame:
    """Each mapping's unbroken runs of releases with the same content: valid from, and to (null: still)."""
    order = Window.partitionBy(*MAPPING_KEY).orderBy("release").rowsBetween(Window.unboundedPreceding, 0)
    runs = _followed(history).withColumn("run", F.sum((F.col("added") | F.col("changed")).cast("int")).over(order))
    return (
        runs.groupBy(*MAPPING_KEY, *CONTENT, "run")
        .agg(F.min("published_at").alias("valid_from"), F.max_by("next_release_at", "release").alias("valid_to"))
        .select("mapping_set", "subject_label", "subject_category", "object_label", "object_id", *CONTENT, "valid_from", "valid_to")
    )
