"""Mix documents of several sources to target weights by a low-discrepancy schedule.

Slots of equal word counts are dealt to sources by golden-ratio points mapped
through the cumulative target shares, so every stretch of the mix keeps the
shares.  The n-th slot of a source takes the n-th block of its shuffled words,
starting over when the source is used up.  Only DataFrame functions run here.

A running sum or rank over a whole source would put a large source into one task.
Both are taken in two steps instead: over parts of a source, then within each part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsmith.session import durable

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)  # of the sources in order of their names, repeating
MAX_REPEATS = 3  # how often a source, and so any document, may be used
BLOCK_WORDS = 64
PARTS = 4096  # parts of a source's shuffled order
SLOTS_PER_PART = 1 << 16
BINS = 1024  # of the unit interval, to find the source of a point by equality
GOLDEN = 0.6180339887498949


def source_targets(sized: DataFrame) -> DataFrame:
    """(source, source_no, source_size, target, low, high) of each source in ``sized(source, size)``.

    Sources ordered by code point, null last, share the words of all documents by
    ``WEIGHTS``.  A target stops at ``MAX_REPEATS`` times its source's size; the
    excess is shared again by weight.  ``low`` and ``high`` bound its share of [0, 1).
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before, rest = Window.unboundedPreceding, Window.unboundedFollowing
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_no", F.row_number().over(by_name))
    weights = F.array(*(F.lit(float(w)) for w in WEIGHTS))
    weighted = sources.withColumn("weight", weights[(F.col("source_no") - 1) % len(WEIGHTS)]).withColumn(
        "limit", F.col("source_size") * float(MAX_REPEATS)
    )
    # Filling up sources by rising limit, the level per unit of weight peaks where the first one stays below its limit.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(by_limit.rowsBetween(before, -1)), F.lit(0.0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(by_limit.rowsBetween(0, rest)))
    filled = levels.withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
    upto = F.sum("target").over(by_name.rowsBetween(before, 0)) / F.greatest(F.sum("target").over(everything), F.lit(1e-9))
    return (
        filled.withColumn("high", upto)
        .withColumn("low", F.coalesce(F.lag("high").over(by_name), F.lit(0.0)))
        .select("source", "source_no", "source_size", "target", "low", "high")
    )


def _before(df: DataFrame, group: str, part: str, amount: Column) -> DataFrame:
    """(group, part, before): the amount in all earlier parts of the group."""
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(group, part).agg(F.sum(amount).alias("amount"))
    return sums.select(group, part, F.coalesce(F.sum("amount").over(earlier), F.lit(0)).alias("before"))


def schedule(sources: DataFrame, total_words: int) -> DataFrame:
    """(slot, source_no, turn): the source of each slot, and how many of its slots came before."""
    spark = sources.sparkSession
    points = spark.range(-(-total_words // BLOCK_WORDS)).select(
        F.col("id").alias("slot"), (F.col("id") * GOLDEN % 1).alias("point"), F.floor(F.col("id") / SLOTS_PER_PART).alias("part")
    )
    bins = F.sequence(F.floor(F.col("low") * BINS), F.floor(F.col("high") * BINS))
    shares = sources.where("high > low").select("source_no", "low", "high", F.explode(bins).alias("bin"))
    dealt = (
        points.withColumn("bin", F.floor(F.col("point") * BINS))
        .join(shares, "bin")
        .where("point >= low AND point < high")
        .select("slot", "source_no", "part")
    )
    rank = F.row_number().over(Window.partitionBy("source_no", "part").orderBy("slot")) - 1
    return dealt.join(_before(dealt, "source_no", "part", F.lit(1)), ["source_no", "part"]).select(
        "slot", "source_no", (F.col("before") + rank).alias("turn")
    )


def shuffled_blocks(docs: DataFrame) -> DataFrame:
    """Places of ``docs(row columns, source_no, size, shuffle)`` in their source's shuffled words.

    One row per document and block it reaches into; ``block_words`` of its words lie
    there, from word ``first_word`` on.  A document without words has one row with a null block.
    """
    parts = docs.withColumn("part", F.pmod("shuffle", F.lit(PARTS)))
    order = Window.partitionBy("source_no", "part").orderBy("shuffle", "doc_id", "size")
    within = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = (
        parts.withColumn("row_no", F.row_number().over(order))
        .withColumn("within", within)
        .join(_before(parts, "source_no", "part", F.col("size")), ["source_no", "part"])
        .withColumn("start", F.col("before") + F.col("within"))
    )
    first, last = F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)
    cut = placed.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(first, last))))
    low = F.greatest(F.col("start"), F.col("block") * BLOCK_WORDS)
    high = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS)
    return cut.withColumn("first_word", low - F.col("start")).withColumn("block_words", high - low).drop("within", "before", "start")


def mix_sources(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs(doc_id, text, source)``: its pieces, and the documents with what it takes.

    Pieces are (slot, source_no, doc_id, first_word, block_words) in the order of
    ``slot``.  Documents are (doc_id, source, size, source_size, target, taken), one row
    per input row: ``taken`` counts the words in the mix, repeats included, and is at most
    ``MAX_REPEATS`` times ``size``.  A null text has no words and takes no part; null
    sources are one source; repeated rows are separate documents.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = durable(docs.select("doc_id", "source", words.alias("size"), F.xxhash64("doc_id", F.lit("mix")).alias("shuffle")))
    sources = durable(source_targets(sized))
    total = sized.agg(F.sum("size")).first()[0] or 0
    numbered = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    blocks = durable(shuffled_blocks(numbered.drop("low", "high")))
    count = F.ceil(F.col("source_size") / BLOCK_WORDS)
    turns = (
        schedule(sources, total)
        .join(sources.select("source_no", count.alias("blocks")), "source_no")
        .where(F.col("turn") < F.col("blocks") * MAX_REPEATS)
        .select("slot", "source_no", (F.col("turn") % F.col("blocks")).alias("block"))
    )
    pieces = turns.join(blocks.where("size > 0"), ["source_no", "block"]).select("slot", "source_no", "doc_id", "first_word", "block_words")
    uses = turns.groupBy("source_no", "block").agg(F.count("*").alias("uses"))
    taken = (
        blocks.join(uses, ["source_no", "block"], "left")
        .groupBy("source_no", "part", "row_no")
        .agg(
            *(F.first(c).alias(c) for c in ("doc_id", "source", "size", "source_size", "target")),
            F.coalesce(F.sum(F.col("block_words") * F.col("uses")), F.lit(0)).cast("long").alias("taken"),
        )
    )
    return pieces, taken.select("doc_id", "source", "size", "source_size", "target", "taken")
