"""Keeping a published mapping table in step with today's build.

* ``publish_partitions`` replaces, in a table partitioned by mapping_set, exactly
  the partitions of the sets built today; other sets keep their rows.
* ``upsert`` merges today's mappings into a published table: new keys are
  inserted, keys on both sides get their authors unioned and the earlier date,
  keys only in the table stay.  ``upsert_table`` does so in place.
* ``diff`` lists added, removed and changed keys.

Both write versioned tables, whose readers see a publication whole or not at all.
Keys compare null-safely (a custom set's category or object label is null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termsmith.config import MAPPING_COLUMNS, MAPPING_KEY
from termsmith.operators.merge import split_authors
from termsmith.sources.versioned import VersionedTable

FILES_PER_SET = 16


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _spread(rows: DataFrame) -> DataFrame:
    """Rows by mapping set, each over several tasks and files, so that no task writes a large set alone."""
    return rows.repartition("mapping_set", F.pmod(F.xxhash64("subject_label"), F.lit(FILES_PER_SET)))


def publish_partitions(
    today: DataFrame, built_sets: list[str], table_path: str, initial: DataFrame | None = None
) -> DataFrame:
    """Replace the partitions of ``built_sets`` in the table at ``table_path``; return the table.

    A table that does not exist yet starts from ``initial`` (the last
    publication).  All sets change at once.
    """
    rows = today.where(F.col("mapping_set").isin(built_sets)).select(MAPPING_COLUMNS)
    table = VersionedTable(today.sparkSession, table_path, rows.schema)
    if initial is not None and not table.current().number:
        rows = rows.unionByName(initial.where(~F.col("mapping_set").isin(built_sets)).select(MAPPING_COLUMNS))
    table.replace_partitions(_spread(rows), "mapping_set", built_sets)
    return table.read()


def upsert_table(today: DataFrame, sets: list[str], run_time: Column, table_path: str, initial: DataFrame) -> DataFrame:
    """Merge today's mappings, all of them in ``sets``, into the table at ``table_path``; return the table.

    A table that does not exist yet starts from ``initial``.  Sets that are not built
    any more are neither read nor written.
    """
    table = VersionedTable(today.sparkSession, table_path, initial.select(*MAPPING_COLUMNS, "published_at").schema)
    old = table.read().where(F.col("mapping_set").isin(sets)) if table.current().number else initial
    table.replace_partitions(_spread(upsert(old, today, run_time)), "mapping_set", sets)
    return table.read()


def _key_join(old: DataFrame, new: DataFrame, how: str) -> DataFrame:
    cond = None
    for k in MAPPING_KEY:
        c = F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}"))
        cond = c if cond is None else cond & c
    return old.alias("o").join(new.alias("n"), cond, how)


def _side(c: str) -> tuple[Column, Column]:
    return F.col(f"o.{c}"), F.col(f"n.{c}")


def merged_author_label(a: Column, b: Column) -> Column:
    names = F.array_sort(F.array_distinct(F.concat(split_authors(a), split_authors(b))))
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.array_join(names, ";"))


def merged_date(a: Column, b: Column) -> Column:
    smaller = F.least(F.nullif(a, F.lit("")), F.nullif(b, F.lit("")))
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(smaller, F.lit("")))


def upsert(target: DataFrame, today: DataFrame, run_time: Column) -> DataFrame:
    """The whole target after merging today's mappings into it."""
    j = _key_join(target, today.select(MAPPING_COLUMNS), "full")
    in_old = F.col("o.mapping_set").isNotNull()
    in_new = F.col("n.mapping_set").isNotNull()
    oa, na = _side("author_label")
    od, nd = _side("mapping_date")
    author = F.when(in_old & in_new, merged_author_label(oa, na)).when(in_old, oa).otherwise(na)
    date = F.when(in_old & in_new, merged_date(od, nd)).when(in_old, od).otherwise(nd)
    changed = ~author.eqNullSafe(oa) | ~date.eqNullSafe(od)
    published = (
        F.when(~in_old, run_time).when(in_new & changed, run_time).otherwise(F.col("o.published_at"))
    )
    cols = []
    for c in MAPPING_COLUMNS:
        if c == "author_label":
            cols.append(author.alias(c))
        elif c == "mapping_date":
            cols.append(date.alias(c))
        else:
            o, n = _side(c)
            cols.append(F.when(in_old, o).otherwise(n).alias(c))
    return j.select(*cols, published.cast("timestamp").alias("published_at"))


def change_summary(changes: DataFrame) -> DataFrame:
    """(mapping_set, change, n_mappings, n_labels): how a release changes each set."""
    return changes.groupBy("mapping_set", "change").agg(
        F.count(F.lit(1)).alias("n_mappings"), F.countDistinct("subject_label").alias("n_labels")
    )


def diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys added, removed or changed (author or date, null differs from '') between tables."""
    j = _key_join(old.select(MAPPING_COLUMNS), new.select(MAPPING_COLUMNS), "full")
    in_old = F.col("o.mapping_set").isNotNull()
    in_new = F.col("n.mapping_set").isNotNull()
    oa, na = _side("author_label")
    od, nd = _side("mapping_date")
    change = (
        F.when(~in_old, "added")
        .when(~in_new, "removed")
        .when(~oa.eqNullSafe(na) | ~od.eqNullSafe(nd), "changed")
    )
    keys = [F.when(in_old, F.col(f"o.{k}")).otherwise(F.col(f"n.{k}")).alias(k) for k in MAPPING_KEY]
    return j.select(
        *keys,
        change.alias("change"),
        oa.alias("old_author_label"),
        na.alias("new_author_label"),
        od.alias("old_mapping_date"),
        nd.alias("new_mapping_date"),
    ).where(F.col("change").isNotNull())
