"""Remove passages that occur more than once in a corpus, found by recompression.

Recompression shortens a text in rounds: a run of equal symbols becomes one symbol,
then each pair of a left and a right symbol does.  Names are hashes of what they
stand for, and sides are a bit of the name, so equal passages get equal symbols
everywhere but at their ends, without any exchange between tasks.

Each symbol has a *context*: the words that alone decide it.  Every window of
``WINDOW`` words is represented by one symbol whose context it contains, so
equal windows have equal representatives.  Only representatives are shuffled.
Where one occurs in several texts, the windows themselves are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsmith.llm.storage import stored
from termsmith.llm.words import Words, mix, runs_of, slices, words_of
from termsmith.session import durable

WINDOW = 35
ROUNDS = 3
LONG_SYMBOL = 4  # words; shorter symbols, which repeat by chance, only stand in where there is no longer one


def _shorten(
    names: np.ndarray, size: np.ndarray, low: np.ndarray, high: np.ndarray, text: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One round: runs, then pairs.  ``size`` counts a symbol's words, ``low`` and ``high`` bound its context."""
    for step in ("runs", "pairs"):
        n = len(names)
        first = np.ones(n, bool)
        first[1:] = text[1:] != text[:-1]
        last = np.append(first[1:], True)
        # Contexts reach into the neighbours; beyond the end of a text there is none to contain.
        before = np.where(first, -1, np.roll(low, 1))
        after = np.where(last, np.iinfo(np.int64).max, np.roll(high, -1))
        if step == "runs":
            start = np.ones(n, bool)
            start[1:] = first[1:] | (names[1:] != names[:-1])
            begin = np.flatnonzero(start)
            end = np.append(begin[1:], n) - 1
            length = (end - begin + 1).astype(np.uint64)
            named = np.where(length > 1, mix(names[begin] + length * np.uint64(0x632BE59BD9B4E019)), names[begin])
            names, size, low, high, text = named, np.add.reduceat(size, begin) if n else size, before[begin], after[end], text[begin]
        else:
            right = (mix(names + np.uint64(seed)) & np.uint64(1)).astype(bool)
            opens = np.zeros(n, bool)
            opens[:-1] = ~right[:-1] & right[1:] & ~last[:-1]
            closes = np.append(False, opens[:-1])
            low, high = np.where(right & ~closes, before, low), np.where(right | opens, high, after)
            joined = mix(names * np.uint64(0x9E3779B97F4A7C15) + np.roll(names, -1))
            names = np.where(opens, joined, names)
            high = np.where(opens, np.roll(high, -1), high)
            size = np.where(opens, size + np.roll(size, -1), size)
            names, size, low, high, text = (x[~closes] for x in (names, size, low, high, text))
    return names, size, low, high, text


def representatives(words: Words) -> np.ndarray:
    """For each word, a name of the window that starts there (0 where none fits in the text).

    Windows of equal words have equal names; few neighbouring windows differ in theirs.
    """
    n = len(words.hashes)
    text = np.repeat(np.arange(len(words.first) - 1), words.counts)
    final = words.first[1:][text] - WINDOW  # the last window start of each word's text
    best = [np.zeros(n, np.uint64) for _ in range(WINDOW.bit_length())]
    names, size, low, high, owner = words.hashes, np.ones(n, np.int64), np.arange(n), np.arange(n) + 1, text
    for level in range(1, ROUNDS + 1):
        names, size, low, high, owner = _shorten(names, size, low, high, owner, level)
        fits = (low >= 0) & (high <= n) & (high - low <= WINDOW)
        a = np.maximum(high[fits] - WINDOW, words.first[owner[fits]])
        b = np.minimum(low[fits], words.first[owner[fits] + 1] - WINDOW)
        value = (names[fits] >> np.uint64(4)) | ((size[fits] >= LONG_SYMBOL).astype(np.uint64) + np.uint64(1)) << np.uint64(60)
        some = a <= b
        a, b, value = a[some], b[some], value[some]
        power = np.log2(b - a + 1).astype(np.int64)
        for k in np.unique(power).tolist():  # cover each range of starts by two power-of-two ranges
            at = power == k
            np.maximum.at(best[k], a[at], value[at])
            np.maximum.at(best[k], b[at] + 1 - (1 << k), value[at])
    for k in range(len(best) - 1, 0, -1):
        half = 1 << (k - 1)
        np.maximum(best[k - 1], best[k], out=best[k - 1])
        np.maximum(best[k - 1][half:], best[k][:-half], out=best[k - 1][half:])
    windows = np.zeros(n, np.uint64)
    windows[: max(0, n - WINDOW + 1)] = runs_of(words.hashes, WINDOW) >> np.uint64(4)
    return np.where(np.arange(n) > final, np.uint64(0), np.where(best[0] > 0, best[0], windows))


def _kept(text: bytes, starts: np.ndarray, n: int) -> tuple[int, str]:
    """(words removed, SHA-256 of the rest) when the windows at ``starts`` go."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    gone = np.cumsum(change[:n]) > 0
    parts = text.split() if len(starts) == 0 else [w for w, g in zip(text.split(), gone.tolist()) if not g]
    return int(gone.sum()), hashlib.sha256(b" ".join(parts)).hexdigest()


def _node(text: bytes) -> int:
    """A 64-bit name of a whole text."""
    return int.from_bytes(hashlib.sha256(text).digest()[:8], "little", signed=True)


def _repeated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _texts(column: pa.Array) -> Iterator[tuple[bytes, int, np.ndarray, np.ndarray]]:
    """(bytes, number of words, window hashes, representatives) of each text."""
    for _, part in slices(column):
        words = words_of(part)
        windows, names = runs_of(words.hashes, WINDOW), representatives(words)
        for text, a, b in zip(part.cast(pa.large_binary()).fill_null(b"").to_pylist(), words.first[:-1].tolist(), words.first[1:].tolist()):
            stop = max(a, b - WINDOW + 1)
            yield text, b - a, windows[a:stop], names[a:stop]


def _scan(docs: DataFrame) -> DataFrame:
    """Each document with what its own repeats remove, and the names of its windows.

    Names are listed for the first of equal texts in a task only.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            rows = []
            for text, n, windows, names in _texts(batch.column(1)):
                node = _node(text)
                removed, kept = _kept(text, np.flatnonzero(_repeated(windows)), n)
                rows.append((node, n, removed, kept, [] if node in done else np.unique(names).astype(np.int64)))
                done.add(node)
            columns = list(zip(*rows)) if rows else [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "node", "n_words", "n_removed", "kept_sha256", "names"],
            )

    return docs.mapInArrow(read, "doc_id long, node long, n_words long, n_removed long, kept_sha256 string, names array<long>")


def _shared_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, window): windows of ``(node, copies, text, found)`` whose name is in ``found``."""
    for batch in batches:
        nodes, found = batch.column(0).to_pylist(), batch.column(3)
        kept = [np.zeros(0, np.uint64)]
        sizes = []
        for i, (text, _, windows, names) in enumerate(_texts(batch.column(2))):
            hits = np.isin(names, found[i].values.to_numpy().astype(np.uint64)) if _node(text) == nodes[i] else np.zeros(len(names), bool)
            kept.append(np.unique(windows[hits]))
            sizes.append(len(kept[-1]))
        owner = np.repeat(np.array(nodes, np.int64), sizes)
        yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(np.concatenate(kept).astype(np.int64))], ["node", "window"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, removed, kept) of ``(node, text, found)``: windows in ``found`` or repeated in the text go."""
    for batch in batches:
        nodes, rows = batch.column(0).to_pylist(), []
        for i, (text, n, windows, _) in enumerate(_texts(batch.column(1))):
            if _node(text) == nodes[i]:
                gone = np.isin(windows, batch.column(2)[i].values.to_numpy().astype(np.uint64)) | _repeated(windows)
                rows.append((nodes[i], *_kept(text, np.flatnonzero(gone), n)))
        columns = list(zip(*rows)) if rows else [()] * 3
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["node", "removed", "kept"]
        )


def _in_several(pairs: DataFrame, value: str) -> DataFrame:
    """(node, found): for each node, its values that some other node has too."""
    same = f"OVER (PARTITION BY {value})"
    ends = pairs.select("node", value, F.expr(f"min(node) {same}").alias("low"), F.expr(f"max(node) {same}").alias("high"))
    return ends.where("low <> high").groupBy("node").agg(F.collect_set(value).alias("found"))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) of every document.

    A word goes when a window of ``WINDOW`` consecutive words covers it whose words
    also start anywhere else in the corpus, the same document included.  All such windows go, the
    first one too.  ``kept_sha256`` is that of the remaining words joined by one space.
    Null texts have no words; repeated rows repeat each other.  A row without an id
    loses only what it repeats itself, and takes no part in the comparison.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    scanned = durable(_scan(docs))
    named = scanned.where("doc_id IS NOT NULL")
    copies = named.groupBy("node").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"))
    shared = _in_several(named.select("node", F.explode("names").alias("name")), "name")
    texts = stored(docs.join(copies.join(shared, "node"), "doc_id").select("node", "copies", "text", "found"), "repeats")
    repeated = _in_several(texts.mapInArrow(_shared_windows, "node long, window long"), "window")
    # Of equal texts every word goes, given a full window; only texts without a copy are cut word by word.
    cut = texts.where("copies = 1").drop("found").join(repeated, "node").select("node", "text", "found")
    edited = cut.mapInArrow(_cut, "node long, removed long, kept string")
    outcome = copies.select("node", "copies").join(edited, "node", "left")
    copied = (F.col("copies") > 1) & (F.col("n_words") >= WINDOW)
    results = scanned.withColumn("node", F.when(F.col("doc_id").isNotNull(), F.col("node"))).join(outcome, "node", "left")
    return results.select(
        "doc_id",
        "n_words",
        F.when(copied, F.col("n_words")).otherwise(F.coalesce("removed", "n_removed")).alias("n_removed"),
        F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept", "kept_sha256")).alias("kept_sha256"),
    )
