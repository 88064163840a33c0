"""What an edited source configuration would change, without publishing anything."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsmith.config import MAPPING_KEY, SourceSpec
from termsmith.plans import release
from termsmith.plans.build import MappingBuild
from termsmith.sources.tables import Tables


def source_status(build: MappingBuild) -> DataFrame:
    """(source, status): whether each configured source is missing, failed, empty or built."""
    table = [(s.name, build.failed_sources.get(s.name)) for s in build.specs]
    sources = build.spark.createDataFrame(table, "source string, error string")
    resolved = build.mappings.select(F.col("mapping_set").alias("source"), F.lit(True).alias("resolved")).distinct()
    joined = sources.join(release.input_counts(build), "source", "left").join(resolved, "source", "left")
    return joined.select("source", release.status_of(F.col("n_input"), F.col("error"), F.col("resolved")).alias("status"))


def preview_changes(tables: Tables, edited: list[SourceSpec]) -> DataFrame:
    """(source, status_now, status_edited, n_added, n_removed, n_changed) for each source of the ``edited`` configuration.

    Mappings are counted by their key; changed ones have other authors or another date.  Nothing
    is counted for a source that fails before or after the edit.  Only sources whose
    configuration differs are compared.
    """
    now, then = (MappingBuild(tables, specs=specs).isolate() for specs in (tables.specs, edited))
    status = source_status(now).select("source", F.col("status").alias("status_now")).join(
        source_status(then).select("source", F.col("status").alias("status_edited")), "source", "right"
    )
    present = {s.name: s for s in tables.specs}
    touched = [s.name for s in edited if s != present.get(s.name)]
    values = F.struct("author_label", "mapping_date")
    old, new = (b.mappings.where(F.col("mapping_set").isin(touched)).select(*MAPPING_KEY, values.alias(side)) for b, side in ((now, "old"), (then, "new")))
    same = [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in MAPPING_KEY]
    both = old.alias("o").join(new.alias("n"), same, "full")
    changes = both.groupBy(F.coalesce("o.mapping_set", "n.mapping_set").alias("source")).agg(
        F.count_if(F.col("o.mapping_set").isNull()).alias("n_added"),
        F.count_if(F.col("n.mapping_set").isNull()).alias("n_removed"),
        F.count_if(F.col("o.mapping_set").isNotNull() & F.col("n.mapping_set").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("n_changed"),
    )
    sound = (F.coalesce("status_now", F.lit("")) != "failed") & (F.col("status_edited") != "failed")
    counts = [F.when(sound, F.coalesce(c, F.lit(0))).otherwise(0).cast("long").alias(c) for c in ("n_added", "n_removed", "n_changed")]
    return status.join(changes, "source", "left").select("source", "status_now", "status_edited", *counts)
