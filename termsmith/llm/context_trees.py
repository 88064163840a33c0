"""Probability of texts under a language model of bytes: context-tree weighting.

A text is read as its words in lower case, a blank after each and a line feed at the end.
Each byte is eight yes-or-no decisions, and each decision has a tree of contexts: its root
knows nothing, a child one more of the bytes before.  A node predicts by the Krichevsky-Trofimov estimate from its
counts, and a tree mixes the estimates of all its depths by how well each
explains the training texts.  The product over all decisions is the probability of the text.

How it runs on Spark:

* Documents are dealt into parts of about ``PART_BYTES``.  A part gathers the different
  strings of ``DEPTH + 1`` bytes in it with their training counts; counts are summed over all parts.
* The trees are worked out in groups that hold whole branches of two bytes of context.  Only the two top
  levels (less than 2**16 nodes) meet in the driver.
* Each part is sent the probabilities of its own strings, and nothing else of the model.
  So the model grows with the corpus, and no task ever holds more than its part needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsmith.llm.words import slices, text_bytes, words_of
from termsmith.session import durable, scratch_path

DEPTH = 5  # bytes of context
PART_BYTES = 3 << 23
GROUP_KEYS = 1 << 18  # strings whose trees are worked out together, where those of one branch are fewer
PIECE_ROWS = 128
WORD = 1 << 62  # names from here on are words, those below are contexts with the byte that follows
PAD = b"\n" * DEPTH
BYTE = np.uint64(8)


def context_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text, its context (last byte first) and itself as one number; and where each text begins."""
    raw, at = text_bytes(column)
    raw = raw.tobytes()
    texts = [b" ".join([*raw[a:b].lower().split(), b"\n"]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
    data = np.frombuffer(PAD + PAD.join(texts), np.uint8).astype(np.uint64)
    keys = data[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        keys |= data[DEPTH - back : -back] << np.uint64(8 * (DEPTH + 1 - back))
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + DEPTH) - sizes - DEPTH
    padding = (starts[1:, None] - np.arange(1, DEPTH + 1)).ravel()
    return np.delete(keys, padding), np.append(0, np.cumsum(sizes))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x > 0."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return series - np.log(np.prod([x + i for i in range(8)], axis=0))


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


class Level:
    """The nodes of one depth: counts, log probability of what they saw, and the weight of their own estimate."""

    def __init__(self, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        self.zeros, self.ones = zeros, ones
        own = _log_estimate(zeros, ones)
        self.seen = own if below is None else np.logaddexp(own, below) - np.log(2)
        self.weight = np.ones(len(own)) if below is None else np.exp(own - np.log(2) - self.seen)

    def mix(self, node: np.ndarray, bit: np.ndarray, deeper: np.ndarray | float) -> np.ndarray:
        """Probability of each bit at its node, given what the deeper levels say."""
        own = (np.where(bit, self.ones[node], self.zeros[node]) + 0.5) / (self.zeros[node] + self.ones[node] + 1)
        return self.weight[node] * own + (1 - self.weight[node]) * deeper


def _decisions(keys: np.ndarray):
    """(decisions before it in the byte, bit) for each of the eight decisions on the last byte of each key."""
    last = keys & np.uint64(255)
    for i in range(8):
        yield np.uint64(1 << i) | last >> np.uint64(8 - i), (last >> np.uint64(7 - i) & np.uint64(1)).astype(np.int64)


def _climb(keys: np.ndarray, counts: np.ndarray, top: int):
    """For each decision: its bits, their probability at depth ``top`` and below, and the nodes at ``top``."""
    for path, bit in _decisions(keys):
        nodes, at = np.unique(keys >> BYTE << BYTE | path, return_inverse=True)
        level = Level(np.bincount(at, counts * (1 - bit), len(nodes)), np.bincount(at, counts * bit, len(nodes)), None)
        likely = level.mix(at, bit, 0.0)
        for _ in range(DEPTH - top):
            nodes, up = np.unique(nodes >> np.uint64(16) << BYTE | nodes & np.uint64(255), return_inverse=True)
            level = Level(*(np.bincount(up, x, len(nodes)) for x in (level.zeros, level.ones, level.seen)))
            at = up[at]
            likely = level.mix(at, bit, likely)
        yield bit, likely, nodes, level


def _top_levels(roots: DataFrame) -> tuple[Level, Level]:
    """The levels of one and of no byte of context, from what the level below them saw.  Node: byte before * 256 + decisions before."""
    zeros, ones, seen = np.zeros((3, 1 << 16))
    for row in roots.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "seen"))).collect():  # at most 2**16
        zeros[row.node], ones[row.node], seen[row.node] = row.zeros, row.ones, row.seen
    first = Level(zeros, ones, seen)
    return first, Level(*(x.reshape(256, 256).sum(axis=0) for x in (zeros, ones, first.seen)))


def byte_probabilities(contexts: DataFrame) -> DataFrame:
    """(name, value): log10 probability of the last byte of each key in ``contexts(name, n)`` after the bytes before it.

    ``n`` is how often the key occurs in the training texts, 0 for those that only need a probability.
    A group holds different strings of bytes, however often each occurs.
    """
    groups = max(1, -(-contexts.count() // GROUP_KEYS))
    branch = F.pmod(F.xxhash64(F.shiftright("name", 8 * (DEPTH - 1))), F.lit(groups))
    grouped = contexts.withColumn("branches", branch).groupBy("branches")

    def arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return table["name"].to_numpy().astype(np.uint64), table["n"].to_numpy().astype(np.float64)

    def summarize(table: pa.Table) -> pa.Table:
        found = [(nodes >> np.uint64(16) << BYTE | nodes & np.uint64(255), level) for *_, nodes, level in _climb(*arrays(table), 2)]
        columns = [np.concatenate([n for n, _ in found]).astype(np.int64)]
        columns += [np.concatenate([getattr(level, c) for _, level in found]) for c in ("zeros", "ones", "seen")]
        return pa.table(dict(zip(("node", "zeros", "ones", "seen"), columns)))

    first, root = _top_levels(grouped.applyInArrow(summarize, "node long, zeros double, ones double, seen double"))

    def predict(table: pa.Table) -> pa.Table:
        keys, counts = arrays(table)
        before, total = (keys >> np.uint64(8 * DEPTH)).astype(np.int64), np.zeros(len(keys))
        for (path, _), (bit, likely, *_) in zip(_decisions(keys), _climb(keys, counts, 2)):
            path = path.astype(np.int64)
            total += np.log10(root.mix(path, bit, first.mix(before << 8 | path, bit, likely)))
        return pa.table({"name": table["name"], "value": total})

    return grouped.applyInArrow(predict, "name long, value double")


def _names(part: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Names of all bytes and of all words of some texts, and where those of each text begin."""
    keys, at = context_keys(part)
    words = words_of(part, lower=True)
    return keys, at, words.hashes >> np.uint64(2) | np.uint64(WORD), words.first


def _pieces(table: pa.Table, column: str) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The texts of a part and their values of ``column``, a few megabytes at a time."""
    for start in range(0, len(table), PIECE_ROWS):
        piece = table.slice(start, PIECE_ROWS)
        values = piece[column].to_numpy()
        for row, texts in slices(piece["text"]):
            yield texts, values[row : row + len(texts)]


def _summed(names: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The different names, sorted, and the sum of the counts of each."""
    every = np.concatenate(names)
    order = np.argsort(every)
    every = every[order]
    first = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
    return [every[first]], [np.add.reduceat(np.concatenate(counts)[order], first)]


def _gather(table: pa.Table) -> pa.Table:
    """The different names in a part, and how often each occurs in training texts."""
    kinds = [([np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]) for _ in range(2)]
    for texts, own in _pieces(table, "trained"):
        keys, at, words, first = _names(texts)
        for i, found, starts in ((0, keys, at), (1, words, first)):
            names, counts = kinds[i]
            # The lowest bit tells training texts apart; no name loses it, as the highest bit is free.
            both, n = np.unique(found << np.uint64(1) | np.repeat(own, np.diff(starts)).astype(np.uint64), return_counts=True)
            names.append(both >> np.uint64(1))
            counts.append(n.astype(np.uint64) * (both & np.uint64(1)))
            if sum(map(len, names[1:])) > GROUP_KEYS:
                kinds[i] = _summed(names, counts)
    kinds = [_summed(*kind) for kind in kinds if sum(map(len, kind[0]))]
    found, n = (np.concatenate([kind[i][0] for kind in kinds]) for i in range(2))
    part = pa.array(np.full(len(found), table["part"][0].as_py(), np.int32))
    return pa.table({"part": part, "name": found.astype(np.int64), "n": n.astype(np.int64)})


def score_texts(docs: DataFrame, trained: str) -> DataFrame:
    """Language-model scores of every row of ``docs(doc_id, text)``, learned from the rows for which ``trained`` holds.

    Returns doc_id, trained, n_tokens (words and the end of the text), n_known (those that occur in training texts),
    train_tokens, n_bytes (as the model reads the text), base_score and score.  Both scores are log10
    probabilities of the text: ``base_score`` by smoothed word frequencies alone, ``score`` by the
    context trees; ``-score / log10(2) / n_bytes`` is the code length in bits per byte.

    A null text is empty: it has one token, its end.  A condition that is null counts as false.  Rows
    are scored one by one, so repeated rows and ids are fine, and a null id is kept.  Other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.expr(trained), F.lit(False)).alias("trained"))
    size, ends = rows.agg(F.sum(F.octet_length("text").cast("long") + 1), F.count_if("trained")).first()
    parts = max(1, -(-(size or 0) // PART_BYTES))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 64)), F.lit(parts)).cast("int"))

    path = scratch_path(docs.sparkSession, "names")
    dealt.select("part", "text", "trained").groupBy("part").applyInArrow(_gather, "part int, name long, n long").write.parquet(path)
    gathered = docs.sparkSession.read.parquet(path)
    counts = durable(gathered.groupBy("name").agg(F.sum("n").alias("n")))
    words = counts.where(F.col("name") >= WORD)
    occurring, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    total, different = occurring + ends, different + (ends > 0)
    below = total + 0.1 * (different + 1)  # of the base estimate

    by_count = words.select("name", F.log10((F.col("n") + 0.1) / F.lit(below)).alias("value"), (F.col("n") > 0).alias("known"))
    by_tree = byte_probabilities(counts.where(F.col("name") < WORD)).withColumn("known", F.lit(False))
    values = gathered.select("part", "name").join(by_tree.unionByName(by_count), "name")
    end_score = float(np.log10((ends + 0.1) / below))

    def score(texts: pa.Table, model: pa.Table) -> pa.Table:
        names = model["name"].to_numpy()
        order = np.argsort(names)
        names, value, known = names[order].astype(np.uint64), model["value"].to_numpy()[order], model["known"].to_numpy()[order]
        sums = []
        for piece, _ in _pieces(texts, "trained"):
            keys, at, words, first = _names(piece)
            here = np.searchsorted(names, words)
            add = lambda x, starts: np.diff(np.append(0, np.cumsum(x))[starts])
            sums.append([np.diff(first) + 1, add(known[here], first) + (ends > 0), np.diff(at), add(value[here], first) + end_score, add(value[np.searchsorted(names, keys)], at)])
        columns = [np.concatenate(x) for x in zip(*sums)]
        out = {"doc_id": texts["doc_id"], "trained": texts["trained"], "train_tokens": pa.array(np.full(len(texts), total, np.int64))}
        return pa.table(out | dict(zip(("n_tokens", "n_known", "n_bytes", "base_score", "score"), columns)))

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, trained boolean, train_tokens long, n_tokens long, n_known long, n_bytes long, base_score double, score double"
    return dealt.groupBy("part").cogroup(values.groupBy("part")).applyInArrow(score, schema)
