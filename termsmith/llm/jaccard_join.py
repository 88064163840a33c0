"""Exact similarity join of texts by the Jaccard distance of their word shingles.

1 - |A n B| / |A u B| is a metric, so pivots can cut the join into regions:

* Texts with equal shingle sets are one *node*; only nodes are compared.
* Unrelated texts share no shingle and lie at distance 1 from each other, where
  pivots chosen at random tell them nothing.  The first pivots are therefore found
  through shingles.  In one global order, rare shingles first, two sets within the
  radius share ``k`` of their first ``n - ceil(t * n) + k`` shingles, for any ``k`` up to
  their overlap.  The smallest node with such a shingle is the pivot of all others that have it, and a
  node joins the region of each of its pivots, so every link lies inside a region.
  ``k`` grows with ``n``, and a node that shares fewer than its smallest possible partner's ``k`` has no link.
* A large region is split again: each node goes to its nearest pivot and,
  when it lies within twice the radius of the boundary (triangle inequality),
  to the neighbouring ones too.  The parts are joined in the same way until
  they are small, then by exact intersection counts.
* A region above ``REGION_NODES`` is dealt to tasks as pairs of blocks, so that
  no task has to hold it whole.

The order of shingles comes from counts over all texts in a table of fixed size;
it only decides how many candidates arise, never which links are found.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsmith.llm.components import components
from termsmith.llm.words import shingle_sets
from termsmith.session import durable

THRESHOLD = (75, 100)  # two sets link at |A n B| / |A u B| >= 75 / 100
SHINGLE_WORDS = 5
COUNTERS = 1 << 22  # shingle counters, one byte each once summed up
CHUNK = 1 << 16
SHARED_PART = 8  # one in so many shingles is added to the first ones
REGION_NODES = 4096
LEAF_NODES = 256


def _shingle_counts(docs: DataFrame) -> np.ndarray:
    """How often shingles occur in ``docs``, as a level per hash bucket (0: not above average)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for grams in shingle_sets(batch.column(0), SHINGLE_WORDS):
                np.add.at(total, (grams % np.uint64(COUNTERS)).astype(np.int64), 1)
        parts = [zlib.compress(x.tobytes(), 1) for x in total.reshape(-1, CHUNK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["chunk", "counts"])

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(CHUNK, np.uint64)
        for x in part["counts"]:
            total += np.frombuffer(zlib.decompress(x), np.uint32)
        return pd.DataFrame({"chunk": part["chunk"][:1], "counts": [zlib.compress(total.tobytes(), 1)]})

    parts = docs.select("text").mapInArrow(count, "chunk int, counts binary")
    rows = parts.groupBy("chunk").applyInPandas(add, "chunk int, counts binary").collect()  # COUNTERS values in all
    total = np.zeros(COUNTERS, np.uint64)
    for row in rows:
        total[row.chunk * CHUNK : (row.chunk + 1) * CHUNK] = np.frombuffer(zlib.decompress(row.counts), np.uint64)
    return np.ceil(np.log2(1 + total // max(1, 2 * int(total.mean())))).astype(np.uint8)


def _set_id(grams: np.ndarray) -> int:
    """A 64-bit id of a sorted shingle set."""
    mixed = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return int((mixed.sum(dtype=np.uint64, keepdims=True) * np.uint64(2 * len(grams) + 1)).astype(np.int64)[0])


def _nodes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, node) of every document; equal sets share a node, empty ones have none."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(x), _set_id(x) if len(x) else None) for x in shingle_sets(batch.column(1), SHINGLE_WORDS)]
            sizes, nodes = zip(*sets) if sets else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())], ["doc_id", "n_shingles", "node"]
            )

    return docs.mapInArrow(measure, "doc_id long, n_shingles long, node long")


def _first_shingles(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """(shingle, node, least): the shingles of each node of which a linked node must share some.

    ``least`` is how many of them it shares with any linked node at least.  The other's set has at
    least ``t * n`` shingles, and both sides have room for as many shared ones as a set of that size.
    """
    table = docs.sparkSession.sparkContext.broadcast(levels)  # COUNTERS bytes
    num, den = THRESHOLD

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            shingles, nodes, sizes, least = [np.zeros(0, np.uint64)], [], [], []
            for grams in shingle_sets(batch.column(0), SHINGLE_WORDS):
                if not len(grams) or (node := _set_id(grams)) in done:
                    continue
                done.add(node)
                level = table.value[(grams % np.uint64(COUNTERS)).astype(np.int64)]
                overlap = -(-num * len(grams) // den)
                keep = len(grams) - overlap + 1 + len(grams) // SHARED_PART
                shingles.append(grams[np.argsort(level, kind="stable")[:keep]])
                nodes.append(node)
                sizes.append(keep)
                least.append(1 + overlap // SHARED_PART)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(shingles).astype(np.int64)),
                    pa.array(np.repeat(np.array(nodes, np.int64), sizes)),
                    pa.array(np.repeat(np.array(least, np.int32), sizes)),
                ],
                ["shingle", "node", "least"],
            )

    return docs.select("text").mapInArrow(pick, "shingle long, node long, least int")


def _regions(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """(pivot, node): the regions of each node that shares a first shingle with another one."""
    same = "OVER (PARTITION BY shingle)"
    shared = (
        _first_shingles(docs, levels)
        .select("node", "least", F.expr(f"min(node) {same}").alias("pivot"), F.expr(f"max(node) {same}").alias("last"))
        .where("pivot <> last")
    )
    found = durable(shared.groupBy("node", "pivot").agg(F.count("*").alias("shared"), F.max("least").alias("least")))
    enough = found.groupBy("node").agg(F.sum("shared").alias("shared"), F.max("least").alias("least")).where("shared >= least")
    return durable(found.select("node", "pivot").join(enough.select("node"), "node"))


def _intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left with every right set."""
    sizes = [np.array([len(x) for x in side]) for side in (left, right)]
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    if not len(shared):
        return np.zeros((len(left), len(right)), np.int64)
    rows = []
    for side, n in zip((left, right), sizes):
        flat = np.concatenate(side)
        at = np.minimum(np.searchsorted(shared, flat), len(shared) - 1)
        hit = shared[at] == flat
        rows.append((np.repeat(np.arange(len(side)), n)[hit], at[hit]))
    out = np.zeros((len(left), len(right)), np.float32)
    width = max(1, (1 << 22) // max(len(left), len(right)))
    for lo in range(0, len(shared), width):
        dense = []
        for side, (row, col) in zip((left, right), rows):
            part = (col >= lo) & (col < lo + width)
            block = np.zeros((len(side), min(width, len(shared) - lo)), np.float32)
            block[row[part], col[part] - lo] = 1
            dense.append(block)
        out += dense[0] @ dense[1].T
    return out.astype(np.int64)


def join_region(sets: list[np.ndarray]) -> np.ndarray:
    """The group of each set of a region: the position of the first set that links reach from it."""
    num, den = THRESHOLD
    radius = 1 - num / den
    sizes = np.array([len(x) for x in sets])
    groups = np.arange(len(sets))

    def compare(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        both = _intersections([sets[i] for i in a], [sets[i] for i in b])
        union = sizes[a][:, None] + sizes[b][None, :] - both
        for i, row in zip(a, den * both >= num * union):
            found = np.unique(groups[np.append(b[row], i)])
            if len(found) > 1:
                groups[np.isin(groups, found)] = found[0]
        return 1 - both / union

    todo = [groups.copy()]
    while todo:
        region = todo.pop()
        if len(region) <= LEAF_NODES:
            compare(region, region)
            continue
        blocks = [region[i : i + LEAF_NODES] for i in range(0, len(region), LEAF_NODES)]
        pivots = region[:: len(region) // 16]
        far = np.concatenate([compare(block, pivots) for block in blocks])
        near = far <= far.min(axis=1, keepdims=True) + 2 * radius + 1e-9
        parts = [region[near[:, j]] for j in np.unique(far.argmin(axis=1))]
        if sum(len(x) ** 2 for x in parts) < 0.7 * len(region) ** 2:
            todo += parts
            continue
        for i, block in enumerate(blocks):  # too dense for pivots: every pair of blocks
            for other in blocks[i:]:
                compare(block, other)
    return groups


def _links(docs: DataFrame, nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """(a, b): a link from each linked node to the smallest of its group within each task's region."""
    num, den = THRESHOLD
    one = nodes.where("node IS NOT NULL AND doc_id IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n"))
    # A node can only link with one whose set is about as large.
    by_size = Window.partitionBy("pivot").orderBy("n")
    close = [F.coalesce(den * F.least("n", x) >= num * F.greatest("n", x), F.lit(False)) for x in (F.lag("n").over(by_size), F.lead("n").over(by_size))]
    wanted = durable(one.join(regions, "node").withColumn("close", close[0] | close[1]).where("close").select("node", "doc_id", "pivot"))
    sizes = wanted.groupBy("pivot").agg(F.ceil(F.count("*") / REGION_NODES).alias("blocks"))
    wanted = wanted.join(sizes, "pivot")
    texts = docs.join(wanted.groupBy("doc_id", "node").agg(F.collect_list(F.struct("pivot", "blocks")).alias("regions")), "doc_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(2), SHINGLE_WORDS))
            own = [len(x) > 0 and _set_id(x) == node for x, node in zip(sets, batch.column(0).to_pylist())]  # ids may repeat
            packed = pa.array([zlib.compress((x.as_py() or "").encode(), 1) for x in batch.column(2)], pa.binary())
            found = pa.RecordBatch.from_arrays([*batch.columns[:2], packed], ["node", "regions", "packed"])
            yield found.filter(pa.array(own, pa.bool_()))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive region by region, which may go on in the next batch."""
        region, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            groups = join_region(sets) if len(sets) > 1 else np.zeros(len(sets), np.int64)
            linked = groups != np.arange(len(sets))
            nodes = np.array(ids, np.int64)
            return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[groups[linked]])], ["a", "b"])

        for batch in batches:
            texts = pa.array((zlib.decompress(x.as_py()) for x in batch.column(4)), pa.binary()).cast(pa.string())
            keys = zip(*(batch.column(i).to_pylist() for i in range(4)))
            for (*key, node), grams in zip(keys, shingle_sets(texts, SHINGLE_WORDS)):
                if key != region:
                    yield links()
                    region, ids, sets = key, [], []
                ids.append(node)
                sets.append(grams)
        yield links()

    found = "array<struct<pivot:long,blocks:long>>"
    sets = texts.select("node", "regions", "text").mapInArrow(read, f"node long, regions {found}, packed binary")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = (
        sets.select("node", "packed", F.inline("regions"))
        .withColumn("own", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("pivot", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "packed")
    )
    region = ["pivot", "i", "j"]
    return dealt.repartition(*region).sortWithinPartitions(*region, "node").mapInArrow(join, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Two documents link when their sets of five-word shingles (letters A-Z in
    lower case) have a Jaccard similarity of at least 0.75; ``component_id`` is
    the smallest id reachable by links.  A document with fewer words is one
    shingle; one without words, or with a null text, has none and links with
    nothing.  Ids must be integers; a row without an id takes no part in links and
    has no component.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    nodes = durable(_nodes(docs))
    named = docs.where("doc_id IS NOT NULL")
    regions = _regions(named, _shingle_counts(named))
    groups = components(durable(_links(named, nodes, regions)))
    placed = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.where("node IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )
