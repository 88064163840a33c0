"""Merging resolved annotation rows into mappings.

One output row per mapping key.  Authors are the distinct non-empty cells of
the group in code-point order joined by ';' (a cell 'A;B' stays one author);
the date is the smallest non-empty text, by code-point order.  The aggregate
is partial before the shuffle, so a hot key (one label can hold a tenth of all
rows) reaches its reducer as one small partial set per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsmith.config import MAPPING_COLUMNS, MAPPING_JUSTIFICATION, PREDICATE_ID


def merged_authors(c: Column) -> Column:
    """Null only when the group has no author column at all (every value null)."""
    return F.when(F.count(c) > 0, F.array_join(F.array_sort(F.collect_set(F.nullif(c, F.lit("")))), ";"))


def earliest_date(c: Column) -> Column:
    return F.when(F.count(c) > 0, F.coalesce(F.min(F.nullif(c, F.lit(""))), F.lit("")))


def with_constants(df: DataFrame) -> DataFrame:
    return df.withColumn("predicate_id", F.lit(PREDICATE_ID)).withColumn(
        "mapping_justification", F.lit(MAPPING_JUSTIFICATION)
    )


def merge_standard(resolved: DataFrame) -> DataFrame:
    """Resolved standard-layout rows -> mappings with authors and earliest date."""
    merged = resolved.groupBy(
        F.col("source").alias("mapping_set"), "subject_label", "subject_category", "object_id"
    ).agg(merged_authors(F.col("author_label")).alias("author_label"), earliest_date(F.col("mapping_date")).alias("mapping_date"))
    return with_constants(merged.withColumn("object_label", F.lit(None).cast("string"))).select(MAPPING_COLUMNS)


def merge_custom(resolved: DataFrame) -> DataFrame:
    """Resolved custom-layout rows -> distinct mappings; no author or date."""
    merged = resolved.select(
        F.col("source").alias("mapping_set"), "subject_label", "subject_category", "object_label", "object_id"
    ).distinct()
    return with_constants(
        merged.withColumn("author_label", F.lit(None).cast("string")).withColumn(
            "mapping_date", F.lit(None).cast("string")
        )
    ).select(MAPPING_COLUMNS)


def split_authors(c: Column) -> Column:
    """Names of an author cell: split on ';', empty pieces dropped."""
    return F.filter(F.split(F.coalesce(c, F.lit("")), ";", -1), lambda a: a != "")
