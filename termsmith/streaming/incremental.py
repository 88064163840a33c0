"""Streaming jobs over curations and downloaded file lines.

Every stream has a checkpoint location, so a stopped query restarts at the
first unfinished micro-batch.  Three patterns are used:

* The merged mappings are a versioned table of partial results (author sets, minimum
  dates).  Each micro-batch adds one folder, and every ``MERGED_BATCHES`` batches all
  folders are merged into one with a row per mapping, so reads never go through all
  history.  A version names its last batch; a batch replayed after a restart is skipped
  if it is in, and else was never visible.  The table belongs to its checkpoint: to start
  anew, take new folders for both.

* ``foreachBatch`` with writes keyed by the batch id: each micro-batch runs
  the same batch plan as the full build and writes its partial result to the
  ``batch_id=N`` partition of a log table, replacing that partition.  A batch
  replayed after a restart rewrites its own partition, so no input is lost or
  counted twice.  Partial results are mergeable (author sets, minimum dates,
  counts), so the current answer is one aggregation over the log and late rows
  merge like any other.
* Spark's own streaming state for a plain grouped count (daily counts), whose
  update-mode output is logged the same way; the latest value of a key wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from termsmith.config import MAPPING_COLUMNS, PARSED_COLUMNS
from termsmith.functions.text import clean_cell
from termsmith.operators import merge, resolve
from termsmith.operators.parse import parse_annotations
from termsmith.operators.reports import utc_day
from termsmith.plans.build import MappingBuild
from termsmith.plans.raw_build import RawInputs
from termsmith.plans.tables import path_exists
from termsmith.sources.tables import Tables
from termsmith.sources.versioned import VersionedTable

STANDARD_KEY = ["mapping_set", "subject_label", "subject_category", "object_id"]
MERGED_BATCHES = 16  # micro-batches that may wait to be merged
PARTIAL_SCHEMA = StructType(
    [*(StructField(c, StringType()) for c in STANDARD_KEY), StructField("authors", ArrayType(StringType())), StructField("first_date", StringType())]
)


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its log table."""

    checkpoint: str
    log: str


def _read_stream(spark: SparkSession, tables: Tables, name: str, max_files: int | None = None) -> DataFrame:
    """Stream a table's files as they arrive: a folder of files, or a single file."""
    reader = spark.readStream.schema(tables.read(name).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{tables.folder.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables.folder)


def _write_partition(df: DataFrame, log: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy("batch_id")
        .parquet(log)
    )


def _read_log(spark: SparkSession, log: str, schema: str) -> DataFrame:
    """The log table, or an empty one when no micro-batch has written yet."""
    if path_exists(spark, log):
        return spark.read.parquet(log)
    return spark.createDataFrame([], schema + ", batch_id int")


# ---------------------------------------------------------------------------
# merged mappings


def partial_mappings(batch: DataFrame, tables: Tables) -> DataFrame:
    """A micro-batch's standard mappings with author sets kept as arrays (mergeable)."""
    b = MappingBuild(tables, curations=batch)
    rows = b.resolved_annotations
    return rows.groupBy(F.col("source").alias("mapping_set"), "subject_label", "subject_category", "object_id").agg(
        F.collect_set(F.nullif(F.col("author_label"), F.lit(""))).alias("authors"),
        F.min(F.nullif(F.col("mapping_date"), F.lit(""))).alias("first_date"),
    )


def merged_partials(partials: DataFrame) -> DataFrame:
    """Partial results merged into one row per mapping, authors in code-point order."""
    names = partials.select(*STANDARD_KEY, F.explode_outer("authors").alias("author"), "first_date")
    return names.groupBy(*STANDARD_KEY).agg(
        F.array_sort(F.collect_set("author")).alias("authors"), F.min("first_date").alias("first_date")
    )


def start_incremental_build(
    spark: SparkSession, data_dir: str, paths: StreamPaths, max_files: int | None = None, merged_batches: int = MERGED_BATCHES
) -> StreamingQuery:
    tables = Tables(spark, data_dir)
    stream = _read_stream(spark, tables, "curations", max_files)
    table = VersionedTable(spark, paths.log, PARTIAL_SCHEMA)

    def each(batch: DataFrame, batch_id: int) -> None:
        old = table.current()
        if batch_id <= old.batch:
            return
        folders = old.folders + table.write(partial_mappings(batch, tables))
        if len(folders) > merged_batches:
            folders = table.write(merged_partials(table.read(folders)))
        table.switch(old, folders, batch_id)

    return stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(each).start()


def merged_from_log(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    """The merged mapping table: the stored partial mappings merged, plus the custom sets."""
    merged = merged_partials(VersionedTable(spark, log, PARTIAL_SCHEMA).read())
    standard = merged.select(
        *STANDARD_KEY,
        F.array_join("authors", ";").alias("author_label"),
        F.coalesce("first_date", F.lit("")).alias("mapping_date"),
    )
    standard = merge.with_constants(standard.withColumn("object_label", F.lit(None).cast("string")))
    custom = MappingBuild(Tables(spark, data_dir)).custom_mappings
    return standard.select(MAPPING_COLUMNS).unionByName(custom.select(MAPPING_COLUMNS))


# ---------------------------------------------------------------------------
# unresolved counts


def start_unresolved_counts(spark: SparkSession, data_dir: str, paths: StreamPaths, max_files: int | None = None):
    tables = Tables(spark, data_dir)
    stream = _read_stream(spark, tables, "curations", max_files)

    def each(batch: DataFrame, batch_id: int) -> None:
        b = MappingBuild(tables, curations=batch)
        lost = resolve.unresolved_rows(b.configured_annotations.select("source", "semantic_tag"), tables.prefixes)
        _write_partition(lost.groupBy("source", "semantic_tag").agg(F.count(F.lit(1)).alias("n")), paths.log, batch_id)

    return stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(each).start()


def unresolved_from_log(spark: SparkSession, log: str) -> DataFrame:
    deltas = _read_log(spark, log, "source string, semantic_tag string, n bigint")
    per_tag = deltas.groupBy("source", "semantic_tag").agg(F.sum("n").alias("n"))
    return per_tag.groupBy("source").agg(
        F.sum("n").cast("long").alias("unresolved_rows"), F.count(F.lit(1)).alias("distinct_uris")
    )


# ---------------------------------------------------------------------------
# daily counts (Spark streaming state)


def start_daily_counts(spark: SparkSession, data_dir: str, paths: StreamPaths, max_files: int | None = None):
    """Running (source, day, label) counts in Spark's state store; no watermark, so nothing is dropped."""
    tables = Tables(spark, data_dir)
    stream = _read_stream(spark, tables, "curations", max_files)
    counted = (
        stream.select("source", utc_day(F.col("fetched_at")).alias("day"), clean_cell("PROPERTY_VALUE").alias("label"))
        .groupBy("source", "day", "label")
        .count()
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        _write_partition(batch, paths.log, batch_id)

    return (
        counted.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(each)
        .start()
    )


def daily_from_log(spark: SparkSession, log: str) -> DataFrame:
    updates = _read_log(spark, log, "source string, day date, label string, count bigint")
    current = updates.groupBy("source", "day", "label").agg(F.max_by("count", "batch_id").alias("count"))
    return current.groupBy("source", "day").agg(
        F.sum("count").cast("long").alias("n_rows"), F.count_if(F.col("label") != "").alias("n_labels")
    )


# ---------------------------------------------------------------------------
# raw file lines


def start_raw_ingest(spark: SparkSession, data_dir: str, paths: StreamPaths, max_files: int | None = None):
    """Durably log every arriving raw line, once, keyed by micro-batch."""
    tables = Tables(spark, data_dir)
    stream = _read_stream(spark, tables, "raw_lines", max_files)

    def each(batch: DataFrame, batch_id: int) -> None:
        _write_partition(batch.select("download_id", "file_name", "line_no", "content"), paths.log, batch_id)

    return stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(each).start()


def parsed_from_raw_log(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    """Parsed rows of every configured standard file whose header and earlier lines have arrived."""
    lines = _read_log(spark, log, "download_id bigint, file_name string, line_no bigint, content binary").drop("batch_id")
    lines = lines.dropDuplicates(["download_id", "file_name", "line_no"])
    nxt = lines.select("download_id", "file_name", (F.col("line_no") + 1).alias("line_no"))
    nxt = nxt.union(lines.select("download_id", "file_name", F.lit(1)).distinct())  # the header has to be there too
    gaps = nxt.join(lines.select("download_id", "file_name", "line_no"), ["download_id", "file_name", "line_no"], "left_anti")
    first_gap = gaps.groupBy("download_id", "file_name").agg(F.min("line_no").alias("_gap"))
    ready = lines.join(first_gap, ["download_id", "file_name"]).where(F.col("line_no") < F.col("_gap")).drop("_gap")
    inputs = RawInputs(Tables(spark, data_dir), raw_lines=ready)
    rows = inputs.standard_rows(require_columns=True)
    parsed = parse_annotations(rows, inputs.tables.specs, keep=("download_id", "row_no"), absent_as_null=True)
    return parsed.select("source", "download_id", "row_no", *[c for c in PARSED_COLUMNS if c != "source"])
