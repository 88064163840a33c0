"""Shard documents on a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many points of the ring, and a document belongs to the next point
clockwise.  A shard takes at most its even share of the rows: what exceeds it goes on
clockwise to the next points with room.  All other documents stay where the plain ring puts
them, so a change of the shard count moves few of them.

The overflow is settled on a table of the ring's points, whose size depends on
the shard count alone: the n-th surplus row takes the n-th free place behind it.
Documents then only look up their place.  Only DataFrame functions run here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsmith.session import durable

POINTS = 64  # of each shard on the ring
RING = 1 << 32
CELLS = 4096  # of the ring, to find a position's point by equality
ROW_BYTES = 16  # what a row takes besides its text


def ring_points(spark: SparkSession, shards: int) -> DataFrame:
    """(point, shard, at): the points in clockwise order from the ring's start."""
    shard = F.floor(F.col("id") / POINTS).cast("int")
    at = F.pmod(F.xxhash64(F.lit("point"), shard, F.col("id") % POINTS), F.lit(RING))
    points = spark.range(shards * POINTS).select("id", shard.alias("shard"), at.alias("at"))
    return points.select((F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("at", "id")) - 1).alias("point"), "shard", "at")


def _arcs(points: DataFrame) -> DataFrame:
    """(cell, point, low, high): positions above ``low`` up to ``high`` belong to the point."""
    order = Window.partitionBy(F.lit(0)).orderBy("point")
    arcs = points.select("point", F.coalesce(F.lag("at").over(order), F.lit(-1)).alias("low"), F.col("at").alias("high"))
    last = points.agg(F.max("at").alias("low")).select(F.lit(0).alias("point"), "low", F.lit(RING - 1).alias("high"))
    width = RING // CELLS
    cells = F.sequence(F.floor(F.greatest("low", F.lit(0)) / width), F.floor(F.col("high") / width))
    return arcs.union(last).where("high > low").withColumn("cell", F.explode(cells))


def places(points: DataFrame, loads: DataFrame, shards: int) -> DataFrame:
    """Where each point's rows go: (point, low, high, shard, slot).

    Rows ``low`` to ``high`` - 1 of the point get the slots from ``slot`` on in the shard.
    """
    whole = Window.partitionBy(F.lit(0))
    ring = whole.orderBy("point").rowsBetween(Window.unboundedPreceding, 0)
    own = Window.partitionBy("shard")
    own_upto = own.orderBy("point").rowsBetween(Window.unboundedPreceding, 0)
    loaded = points.join(loads, "point", "left").select("point", "shard", F.coalesce("load", F.lit(0)).alias("load"))
    # A shard's room is shared among its points by their load (evenly if there is none).
    room = (
        loaded.withColumn("total", F.sum("load").over(whole))
        .withColumn("quota", F.floor(F.col("total") / shards) + F.when(F.col("shard") < F.col("total") % shards, 1).otherwise(0))
        .withColumn("part", F.when(F.sum("load").over(own) > 0, F.col("load")).otherwise(1))
        .withColumn("upto", F.floor(F.col("quota").cast("decimal(19,0)") * F.sum("part").over(own_upto) / F.sum("part").over(own)).cast("long"))
        .withColumn("room", F.col("upto") - F.coalesce(F.lag("upto").over(own.orderBy("point")), F.lit(0)))
        .withColumn("kept", F.least("load", "room"))
        .withColumn("balance", F.sum(F.col("load") - F.col("room")).over(ring))
    )
    # Counted from behind the lowest balance, no place is free before a surplus row needs it.
    start = F.max_by("point", F.struct(-F.col("balance"), F.col("point"))).over(whole)
    turned = room.withColumn("turn", F.pmod(F.col("point") - start - 1, F.lit(shards * POINTS)))
    upto = whole.orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    flows = turned.withColumn("surplus", F.coalesce(F.sum(F.col("load") - F.col("kept")).over(upto), F.lit(0))).withColumn(
        "free", F.coalesce(F.sum(F.col("room") - F.col("kept")).over(upto), F.lit(0))
    )
    # Cut the row of surplus rows wherever its point or the point with room changes.
    nothing = F.lit(None)
    leave = flows.where("load > kept").select(F.col("surplus").alias("n"), F.struct("point", "surplus", "kept", "load").alias("source"), nothing.alias("target"))
    enter = flows.where("room > kept").select(F.col("free").alias("n"), nothing.alias("source"), F.col("shard").alias("target"))
    cuts = leave.unionByName(enter).groupBy("n").agg(F.max("source").alias("source"), F.max("target").alias("target"))
    seen = whole.orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    moved = cuts.select(
        "n",
        F.lead("n").over(whole.orderBy("n")).alias("next"),
        F.last("source", ignorenulls=True).over(seen).alias("source"),
        F.last("target", ignorenulls=True).over(seen).alias("shard"),
    )
    low = F.col("n") - F.col("source.surplus") + F.col("source.kept")
    high = F.coalesce(F.col("next") - F.col("source.surplus") + F.col("source.kept"), F.col("source.load"))
    pieces = moved.select(F.col("source.point").alias("point"), low.alias("low"), high.alias("high"), "shard").unionByName(
        flows.where("kept > 0").select("point", F.lit(0).alias("low"), F.col("kept").alias("high"), "shard")
    )
    earlier = own.orderBy("point", "low").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.withColumn("slot", F.coalesce(F.sum(F.col("high") - F.col("low")).over(earlier), F.lit(0)))


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row of ``docs(doc_id, text)``.

    Shards are numbered from 0, and their row counts differ by one at most; slots
    count a shard's rows from 0 without gaps.  ``size`` is the text's UTF-8 length plus
    ``ROW_BYTES``.  A null text counts as empty; rows with a null id or a
    repeated one are placed like any other.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    slim = docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    located = slim.withColumn("at", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(RING))).withColumn(
        "cell", F.floor(F.col("at") / (RING // CELLS))
    )
    points = durable(ring_points(spark, shards))
    # Both broadcast tables have a few rows for each point and cell of the ring.
    rows = durable(
        located.join(F.broadcast(_arcs(points)), "cell").where("at > low AND at <= high").select("doc_id", "size", "text_crc32", "at", "point")
    )
    plan = durable(places(points, rows.groupBy("point").agg(F.count("*").alias("load")), shards))
    rank = F.row_number().over(Window.partitionBy("point").orderBy("at", "doc_id", "text_crc32")) - 1
    return (
        rows.withColumn("rank", rank)
        .join(F.broadcast(plan), "point")
        .where("rank >= low AND rank < high")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("low")).cast("long").alias("slot"))
    )
