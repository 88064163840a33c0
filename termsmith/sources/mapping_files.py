"""Reading published mapping set files back into rows.

A file starts with '#' lines of metadata, then has a line of column names and one record per
mapping.  A quoted cell may hold line breaks, so a record can span lines.  Files are
read in blocks like any text; a line opens a record when the quotes before it,
from the end of the header on, are even in number.  Quotes are summed within each block and then
over the few blocks of a file, so a large file is read by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsmith.config import MAPPING_SLOTS
from termsmith.session import durable

HEADER_VALUES = {"mapping_set_id": "mapping_set_id", "mapping_set_description": "description", "subject_source": "subject_source"}
# A cell, quoted or plain, at the start of the record or after a tab.
CELL = r'(?:\A|\t)("[^"]*+(?:""[^"]*+)*+"|[^\t]*+)'


def _unquoted_value(value: Column) -> Column:
    """A header value without its quotes; a backslash escapes a backslash, a quote, n or r."""
    inner = F.expr("substring(value, 2, length(value) - 2)")
    pieces = F.transform(
        F.split(inner, r"\\\\", -1),
        lambda p: F.replace(F.replace(F.replace(p, F.lit('\\"'), F.lit('"')), F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")),
    )
    return F.when(value.startswith('"'), F.array_join(pieces, "\\")).otherwise(value)


def _cells(record: Column) -> Column:
    """The cells of a record, their quoting undone."""
    return F.transform(
        F.regexp_extract_all(record, F.lit(CELL), F.lit(1)),
        lambda c: F.when(c.startswith('"'), F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))).otherwise(c),
    )


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file, block, at, value): every line of the folder's files; block and at give their order."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.sssom.tsv").text(folder)
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    root = "/" + folder.split("://", 1)[-1].strip("/") + "/"
    if folder.split(":", 1)[0] not in ("file", folder):
        root = root[root.index("/", 1) :]  # without the host
    file = F.expr("substring(path, locate(root, path) + length(root))")
    return (
        lines.select("value", path.alias("path"), F.lit(root).alias("root"), F.col("_metadata.file_block_start").alias("block"))
        .withColumn("at", F.monotonically_increasing_id())
        .select(file.alias("file"), "block", "at", "value")
    )


def _earlier_blocks(lines: DataFrame, n: Column) -> DataFrame:
    """(file, block, before): the sum of ``n`` over the earlier blocks of each file."""
    blocks = lines.groupBy("file", "block").agg(F.sum(n).alias("n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))


def _records(body: DataFrame) -> DataFrame:
    """(file, record, text): the records of each file, numbered from 0."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    body = body.withColumn("quotes", quotes)
    within = Window.partitionBy("file", "block").orderBy("at")
    before = F.col("before") + F.coalesce(F.sum("quotes").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    opened = durable(body.join(_earlier_blocks(body, F.col("quotes")), ["file", "block"]).select("file", "block", "at", "value", (before % 2 == 0).cast("int").alias("opens")))
    number = F.col("before") + F.sum("opens").over(within.rowsBetween(Window.unboundedPreceding, 0)) - 1
    numbered = opened.join(_earlier_blocks(opened, F.col("opens")), ["file", "block"]).select("file", number.alias("record"), F.struct("block", "at", "value").alias("line"))
    return numbered.groupBy("file", "record").agg(F.array_join(F.array_sort(F.collect_list("line"))["value"], "\n").alias("text"))


def read_mapping_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per mapping of every set and shard file under ``folder``, with its file's metadata and its full term URI.

    A column that a file lacks is null and an empty cell is ''.  ``row_no`` counts the
    mappings of a file from 1.
    """
    lines = durable(_lines(spark, folder))
    first = lines.where(~F.col("value").startswith("#")).groupBy("file").agg(F.min(F.struct("block", "at")).alias("first"))
    placed = lines.join(first, "file", "left")
    in_header = F.coalesce(F.struct("block", "at") < F.col("first"), F.lit(True))

    header = placed.where(in_header)
    entry = header.select("file", F.regexp_extract("value", r"\A#(  )?([^:]*): ?(.*)\z", 1).alias("indent"), F.regexp_extract("value", r"\A#(  )?([^:]*): ?(.*)\z", 2).alias("name"), F.regexp_extract("value", r"(?s)\A#(?:  )?[^:]*: ?(.*)\z", 1).alias("value"))
    entry = entry.withColumn("value", F.when(F.col("name") == "mapping_set_id", F.col("value")).otherwise(_unquoted_value(F.col("value"))))
    top = F.col("indent") == ""
    metadata = entry.groupBy("file").agg(
        *(F.max(F.when(top & (F.col("name") == name), F.col("value"))).alias(column) for name, column in HEADER_VALUES.items()),
        F.map_from_entries(F.collect_list(F.when(~top, F.struct("name", "value")))).alias("expansions"),
    )

    records = durable(_records(placed.where(~in_header).select("file", "block", "at", "value")))
    columns = records.where("record = 0").select("file", F.split("text", "\t").alias("columns"))
    cells = records.where("record > 0").select("file", F.col("record").alias("row_no"), _cells(F.col("text")).alias("cells"))
    slot = {s: F.when(F.array_contains("columns", s), F.get("cells", F.array_position("columns", F.lit(s)).cast("int") - 1)).alias(s) for s in MAPPING_SLOTS}
    rows = cells.join(columns, "file").select("file", "row_no", *slot.values()).join(metadata, "file", "left")
    prefix = F.substring_index("object_id", ":", 1)
    uri = F.concat(F.try_element_at("expansions", prefix), F.expr("substring(object_id, length(substring_index(object_id, ':', 1)) + 2)"))
    return rows.select("file", "row_no", *HEADER_VALUES.values(), *MAPPING_SLOTS, uri.alias("object_uri"))
