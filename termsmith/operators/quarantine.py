"""Input rows that yield no mapping, with the first reason that applies.

Reasons are checked in order after nulls become '' and cells are trimmed:
an empty label, an empty tag, a tag whose '|' pieces are all blank, and a tag
none of whose pieces resolves.  Resolution is decided once per distinct tag
cell (a small dictionary), and rows join that dictionary, so repeated rows
stay separate rows and nothing needs a row id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsmith.functions.text import clean_cell
from termsmith.operators.parse import TraitLayout, tag_pieces


def raw_label_tag_rows(curations: DataFrame, standard_sources: list[str], trait_rows: DataFrame, layouts: list[TraitLayout]):
    """(source, raw_label, raw_tag) of every input row of the sources that build."""
    rows = curations.where(F.col("source").isin(standard_sources)).select(
        "source", F.col("PROPERTY_VALUE").alias("raw_label"), F.col("SEMANTIC_TAG").alias("raw_tag")
    )
    for lay in layouts:
        if lay.error is None:
            rows = rows.unionByName(
                trait_rows.where(F.col("source") == lay.spec.name).select(
                    "source",
                    F.col(lay.columns["subject_label"]).alias("raw_label"),
                    F.col(lay.columns["semantic_tag"]).alias("raw_tag"),
                )
            )
    return rows


def rejected_rows(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(source, raw_label, raw_tag, reason) for the rows that contribute no mapping."""
    checked = rows.select("*", clean_cell("raw_label").alias("_label"), clean_cell("raw_tag").alias("_tag"))
    early = (
        F.when(F.col("_label") == "", "empty_label")
        .when(F.col("_tag") == "", "empty_tag")
        .when(F.size(tag_pieces(F.col("_tag"))) == 0, "no_uri")
    )
    checked = checked.withColumn("_early", early)
    tags = checked.where(F.col("_early").isNull()).select("_tag").distinct()
    resolved = dictionary.where(F.col("object_id").isNotNull()).select(F.col("semantic_tag").alias("_uri"))
    pieces = tags.select("_tag", F.explode(tag_pieces(F.col("_tag"))).alias("_uri"))
    any_resolved = pieces.join(resolved, "_uri", "left_semi").select("_tag").distinct().withColumn("_ok", F.lit(True))
    late = checked.where(F.col("_early").isNull()).join(any_resolved, "_tag", "left").where(F.col("_ok").isNull())
    return (
        checked.where(F.col("_early").isNotNull())
        .select("source", "raw_label", "raw_tag", F.col("_early").alias("reason"))
        .unionByName(late.select("source", "raw_label", "raw_tag", F.lit("unresolved").alias("reason")))
    )
