"""Prepare a training corpus from the table ``documents`` in five stages.

Each stage takes (spark, docs, folder of tables) and works on all that the one
before it kept.  Its result is written as Parquet in the shared checkpoint folder and
read again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsmith.llm.decontaminate import without_benchmarks
from termsmith.llm.jaccard_join import near_duplicate_groups
from termsmith.llm.mixing import mix_sources
from termsmith.llm.quality import train_quality_model, without_poor_texts
from termsmith.llm.sharding import shard_documents
from termsmith.session import durable, scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, fitted on ``labels``, does not reject."""
    model = train_quality_model(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return without_poor_texts(docs, model)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group, those without an id last.

    Rows are told apart by all their columns, so an id may repeat or be null; of rows that
    repeat as a whole, one stays.
    """
    row = F.xxhash64(*(docs[c] for c in docs.columns))
    named = docs.select(row.alias("row"), docs["doc_id"].alias("id"), docs["text"].alias("text"))
    groups = near_duplicate_groups(named, "row").select(F.col("doc_id").alias("row"), F.col("component_id").alias("group")).distinct()
    rows = named.groupBy("row").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    placed = durable(groups.join(rows, "row").select("group", "copies", F.struct(F.col("id").isNull().alias("unnamed"), "id", "row").alias("document")))
    first = placed.groupBy("group").agg(F.min("document").alias("first"))
    others = placed.join(first, "group").where("document.row <> first.row").select("document.row")
    repeated = placed.where("copies > 1").select("document.row")
    gone = others.union(repeated).distinct()
    again = repeated.join(others, "row", "left_anti")
    once = docs.join(again, row == again["row"], "left_semi").distinct()
    return docs.join(gone, row == gone["row"], "left_anti").union(once)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which no item of ``benchmark`` is found."""
    return without_benchmarks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it; a part of a document counts by chance, drawn from its id.

    Documents without an id share the use of their source, and their chance is drawn from the text.
    """
    taken = mix_sources(docs)[1].where("taken > 0").groupBy("doc_id", "source").agg((F.sum("taken") / F.sum("size")).alias("uses"))
    name = F.when(docs["doc_id"].isNull(), F.xxhash64(docs["text"], F.lit("part"))).otherwise(F.xxhash64(docs["doc_id"], F.lit("part")))
    copies = F.floor(taken["uses"] + F.pmod(name, F.lit(1 << 20)) / (1 << 20)).cast("int")
    same = docs["doc_id"].eqNullSafe(taken["doc_id"]) & docs["source"].eqNullSafe(taken["source"])
    document = F.struct(*(docs[c] for c in docs.columns)).alias("document")
    used = docs.join(taken, same).select(document, copies.alias("copies")).where("copies > 0")
    return used.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The shard of each document and its slot there."""
    return shard_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mix", mix_by_source),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
