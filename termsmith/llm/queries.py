"""Jobs that apply the operators to the tables of a folder and return a digest per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsmith.llm.context_trees import score_texts
from termsmith.llm.decontaminate import benchmark_matches
from termsmith.llm.extraction import extract_main_text
from termsmith.llm.jaccard_join import near_duplicate_groups
from termsmith.llm.mixing import mix_sources
from termsmith.llm.quality import CUT, score_quality, train_quality_model
from termsmith.llm.repeats import remove_repeats
from termsmith.llm.sharding import shard_documents
from termsmith.llm.warc import digest_column, read_archive, write_archive
from termsmith.session import scratch_path

HELD_OUT = "coalesce(crc32(cast(cast(doc_id AS string) AS binary)) % 5 = 0, false)"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    texts = extract_main_text(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score per document, learned from four fifths of the labels."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    scored = score_quality(docs, train_quality_model(docs, labels.where(f"NOT {HELD_OUT}")))
    score = F.col("quality_score")
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), score.alias("score"), (score >= CUT).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with their number of changed words."""
    return benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read the records back; digests are taken from what was read."""
    path = scratch_path(spark, "warc")
    write_archive(_table(spark, folder, "pages"), path)
    number = F.regexp_extract(F.col("record_id"), r"(-?\d+)$", 1).cast("long")
    return read_archive(spark, path).select(
        number.alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(digest_column("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        F.regexp_extract("refers_to", r"(-?\d+)$", 1).cast("long").alias("refers_to"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mix_sources(_table(spark, folder, "documents"))[1].select("doc_id", "size", "source_size", "target", "taken")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without passages that occur elsewhere."""
    return remove_repeats(_table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document, with row counts even between shards."""
    placed = shard_documents(_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each document under a byte model and under word frequencies, both learned from nine tenths of the documents."""
    scored = score_texts(_table(spark, folder, "documents"), "crc32(cast(cast(doc_id AS string) AS binary)) % 10 <> 0")
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "n_bytes")
