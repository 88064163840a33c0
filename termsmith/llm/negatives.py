"""Hard negatives for anchor vectors, found by scanning vectors dimension by dimension.

Vectors lie in blocks, column by column, with the least and the greatest value of each
column.  For an anchor, the columns are read in the order in which the anchor's own
components fall in magnitude.  After each few, the partial score and the most and least
that the unread columns can still add bound the score of every row, and rows that cannot
fall into a wanted window of scores, or not among its best, leave the bitmap.  What is left
after the last column has its exact score.

Anchors are packed too, and every block of rows meets every pack of anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsmith.session import durable

BLOCK_ROWS = 8192
PACK_ANCHORS = 128
BROADCAST_PACKS = 64  # packs sent whole to every task; more are shuffled
STRIDE = 16  # columns read between two looks at the bounds
ANY_SCORE = (-(1 << 62), 1 << 62)


def vertical_scan(columns: np.ndarray, bounds: np.ndarray, anchor: np.ndarray, alive: np.ndarray, windows: list[tuple[int, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the block, and their scores, that may be among the ``k`` best of a window (both ends included).

    ``columns[d]`` holds component d of all rows, ``bounds`` its least and greatest value,
    and ``alive`` the rows to look at.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(anchor * bounds, axis=0)[:, order]  # the least and the most that each column adds
    rest = np.zeros((2, len(order) + 1), np.int64)
    rest[:, :-1] = np.cumsum(ends[:, ::-1], axis=1)[:, ::-1]
    rows, scores = np.flatnonzero(alive), np.zeros(int(alive.sum()), np.int64)
    for read, d in enumerate(order, 1):
        scores += anchor[d] * (columns[d] if len(rows) == columns.shape[1] else columns[d][rows])
        if read % STRIDE and read < len(order):
            continue
        least, most = scores + rest[0, read], scores + rest[1, read]
        kept = np.zeros(len(rows), bool)
        for low, high in windows:
            fits = (most >= low) & (least <= high)
            inside = least[(least >= low) & (most <= high)]
            if len(inside) > k:
                fits &= most >= np.partition(inside, len(inside) - k)[len(inside) - k]
            kept |= fits
        rows, scores = rows[kept], scores[kept]
    return rows, scores


def _blocks(rows: DataFrame, scale: int) -> DataFrame:
    """(dims, ids, labels, kind, columns): the vectors in blocks, components as floor(scale * x)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, vectors, dims = (batch.column(i) for i in range(4))
            sizes = dims.to_numpy()
            at = np.append(0, np.cumsum(sizes))
            flat = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
            found = []
            for size in np.unique(sizes).tolist():
                same = np.flatnonzero(sizes == size)
                for own in (same[i : i + BLOCK_ROWS] for i in range(0, len(same), BLOCK_ROWS)):
                    columns = flat[at[own][:, None] + np.arange(size)].T
                    kind = np.int64 if np.abs(columns).max() >= 1 << 15 else np.int16
                    cells = (x.take(pa.array(own)).to_numpy().astype(np.int64).tobytes() for x in (ids, labels))
                    found.append((size, *cells, np.dtype(kind).str, np.ascontiguousarray(columns, kind).tobytes()))
            kinds = (pa.int32(), pa.binary(), pa.binary(), pa.string(), pa.binary())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), kinds)], ["dims", "ids", "labels", "kind", "columns"])

    return rows.mapInArrow(pack, "dims int, ids binary, labels binary, kind string, columns binary")


def _best(blocks: DataFrame, anchors: DataFrame, packs: int, scale: int, k: int, same_label: bool, floor: tuple[int, int]) -> DataFrame:
    """(anchor_id, top, vec_id, score, rank): the ``k`` best rows of every anchor and window.

    ``anchors`` has the highest score ``top`` of each window of an anchor in ``tops``; a window goes down
    to ``floor[0] / floor[1]`` of it.  Null ``tops`` stand for one window of all scores.
    """
    packed = (
        anchors.withColumn("pack", F.pmod(F.xxhash64("vec_id"), F.lit(packs)).cast("int"))
        .groupBy("dims", "pack")
        .agg(F.collect_list(F.struct("vec_id", "label", "vector", "tops")).alias("anchors"))
    )
    packed = F.broadcast(packed) if packs <= BROADCAST_PACKS else packed

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((4, 0), np.int64)]
            for row in range(batch.num_rows):
                dims, ids, labels, kind, columns, pack = (batch.column(i)[row] for i in range(6))
                ids, labels = (np.frombuffer(x.as_py(), np.int64) for x in (ids, labels))
                columns = np.frombuffer(columns.as_py(), kind.as_py()).reshape(dims.as_py(), -1)
                bounds = np.array([columns.min(axis=1), columns.max(axis=1)], np.int64)
                for anchor in pack.as_py():
                    values = np.floor(scale * np.array(anchor["vector"], np.float64)).astype(np.int64)
                    tops = anchor["tops"] or [ANY_SCORE[1]]
                    windows = [(-(-floor[0] * top // floor[1]), top) for top in tops] if anchor["tops"] else [ANY_SCORE]
                    alive = (labels == anchor["label"]) == same_label
                    rows, scores = vertical_scan(columns, bounds, values, alive & (ids != anchor["vec_id"]), windows, k)
                    for top, (low, high) in zip(tops, windows):
                        inside = np.flatnonzero((scores >= low) & (scores <= high))
                        inside = inside[np.lexsort((ids[rows[inside]], -scores[inside]))[:k]]
                        n = len(inside)
                        found.append(np.array([np.full(n, anchor["vec_id"]), np.full(n, top), ids[rows[inside]], scores[inside]]))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], ["anchor_id", "top", "vec_id", "score"])

    pairs = blocks.withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1)))).join(packed, ["dims", "pack"])
    best = pairs.select("dims", "ids", "labels", "kind", "columns", "anchors").mapInArrow(scan, "anchor_id long, top long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "top").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: str, k: int = 5, scale: int = 256, floor: tuple[int, int] = (80, 100)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors of ``vectors(vec_id, label, embedding)``.

    ``is_anchor`` is an SQL condition on the rows.  A score is the inner product of two
    vectors whose components were scaled and rounded down to integers.  An anchor's positives are the
    ``k`` best other rows of its label; the negatives of a positive are the ``k`` best rows of other labels that
    score no more than it and at least ``floor`` of it.  Equal scores come in the order of ids.

    Rows with a null id, label or vector, or with a null, infinite or NaN component take no
    part.  Vectors of another length than an anchor's are not compared with it; empty ones are left out.  Where an id
    repeats, each row counts, but never as its own anchor's partner, and the smallest is
    the anchor.  Scores must fit 64 bits.
    """
    sound = "vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))"
    rows = vectors.where(sound)
    blocks = durable(_blocks(rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", F.size("embedding").alias("dims")), scale))
    smallest = F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"))).alias("row")
    anchors = durable(rows.where(is_anchor).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(smallest).select("vec_id", "row.*", F.size("row.vector").alias("dims")))
    packs = max(1, -(-anchors.count() // PACK_ANCHORS))

    positives = durable(_best(blocks, anchors.withColumn("tops", F.lit(None).cast("array<long>")), packs, scale, k, True, floor))
    # A score of 0 or less leaves no room below it, but for 0 itself.
    tops = positives.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("tops"))
    negatives = _best(blocks, anchors.join(tops, "vec_id"), packs, scale, k, False, floor)
    pairs = positives.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("top"))
    return pairs.join(negatives, ["anchor_id", "top"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"), F.col("top").alias("positive_score"), F.col("score").alias("negative_score")
    )
