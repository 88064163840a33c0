"""Find benchmark items in documents, allowing for edited words.

An item of m words may differ by ``ERROR_RATE * m`` words.  Cut into one piece
more than that, at least one piece of every match is unchanged, so exact hits of
pieces give all candidates.  Myers' bit-parallel algorithm then measures the
edit distance between the item and the words around each hit.  Case (A-Z) and white
space never count as edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsmith.llm.words import Words, runs_of, slices, words_of

ERROR_RATE = 0.2
BLOCK_BYTES = 4 << 20  # benchmark text that is searched for, and sent to the tasks, at once


@dataclass
class Pieces:
    """Pieces of a block of items: for each piece length, sorted hashes with the item's position and offset."""

    ids: list[int | None] = field(default_factory=list)
    words: dict[int, list[int]] = field(default_factory=dict)
    budget: dict[int, int] = field(default_factory=dict)
    tables: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)


def cut_items(items: list[tuple[int | None, str]]) -> Pieces:
    block, found = Pieces([item_id for item_id, _ in items]), {}
    words = words_of(pa.array([text for _, text in items], pa.string()), lower=True)
    for item, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        if a == b:
            continue
        hashes = words.hashes[a:b]
        budget = int(ERROR_RATE * (b - a))
        block.words[item], block.budget[item] = hashes.tolist(), budget
        cuts = np.linspace(0, b - a, budget + 2).astype(int).tolist()
        for low, high in zip(cuts, cuts[1:]):
            found.setdefault(high - low, []).append((int(runs_of(hashes[low:high], high - low)[0]), item, low))
    for size, rows in found.items():
        rows.sort()
        block.tables[size] = np.array([r[0] for r in rows], np.uint64), np.array([r[1:] for r in rows], np.int64)
    return block


def best_match(item: list[int], text: list[int]) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to any run of words of ``text``, and the first end of such a run."""
    masks: dict[int, int] = {}
    for i, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, score = full, 0, len(item)
    best = (score, 0)
    for end, word in enumerate(text, 1):
        match = masks.get(word, 0)
        diagonal = (((match & plus) + plus) ^ plus) | match | minus
        up, down = minus | (full & ~(diagonal | plus)), plus & diagonal
        score += bool(up & top) - bool(down & top)
        up, down = up << 1, down << 1
        plus, minus = (down | (full & ~(diagonal | up))) & full, up & diagonal & full
        if score < best[0]:
            best = (score, end)
    return best


def matches(words: Words, block: Pieces) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, distance, end word) of the best match of each item found in each text."""
    spans: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for size, (table, owners) in block.tables.items():
        grams = runs_of(words.hashes, size)
        at = np.minimum(np.searchsorted(table, grams), len(table) - 1)
        hits = np.flatnonzero(table[at] == grams)
        texts = np.searchsorted(words.first, hits, side="right") - 1
        inside = hits + size <= words.first[texts + 1]
        for hit, text, row in zip(hits[inside].tolist(), texts[inside].tolist(), at[hits[inside]].tolist()):
            while row < len(table) and table[row] == grams[hit]:
                item, offset = owners[row].tolist()
                spare = block.budget[item]
                span = hit - offset - spare, hit - offset + len(block.words[item]) + spare
                spans.setdefault((text, item), []).append(span)
                row += 1
    for (text, item), found in spans.items():
        first, last = int(words.first[text]), int(words.first[text + 1])
        best, low, high = None, None, None
        for a, b in [*sorted(set(found)), (1 << 62, 0)]:
            if high is not None and a > high:  # hits whose surroundings overlap are measured together
                low, high = max(low, first), min(high, last)
                distance, end = best_match(block.words[item], words.hashes[low:high].tolist())
                best = min(best or (distance, low + end - first), (distance, low + end - first))
                low = high = None
            low, high = (a, b) if low is None else (low, max(high, b))
        if best[0] <= block.budget[item]:
            yield text, item, *best


def _blocks(items: DataFrame) -> Iterator[Pieces]:
    block, size = [], 0
    for row in items.where("text IS NOT NULL").select("item_id", "text").distinct().toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK_BYTES:
            yield cut_items(block)
            block, size = [], 0
    yield cut_items(block)


def benchmark_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, distance, end_word): each item of ``items(item_id, text)`` found in a document.

    ``distance`` is the smallest number of changed, added or missing words, and
    ``end_word`` counts the document's words up to the end of that match.  Null or empty
    texts match nothing.  Each text of an item id that repeats is an item of its own, as are
    texts without an id; rows that repeat as a whole count once.
    """
    found = None
    for block in _blocks(items):
        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for start, part in slices(batch.column(1)):
                    rows += [(start + text, block.ids[item], *rest) for text, item, *rest in matches(words_of(part, lower=True), block)]
                texts, *rest = zip(*rows) if rows else ((), (), (), ())
                ids = batch.column(0).take(pa.array(texts, pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(x, pa.int64()) for x in rest)], ["doc_id", "item_id", "distance", "end_word"])

        part = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, "doc_id long, item_id long, distance long, end_word long")
        found = part if found is None else found.union(part)
    return found


def without_benchmarks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents in which an item is found; rows and columns are otherwise unchanged."""
    for block in _blocks(items):
        def drop(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for start, part in slices(batch.column(batch.schema.get_field_index("text"))):
                    for text, *_ in matches(words_of(part, lower=True), block):
                        clean[start + text] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(drop, docs.schema)
    return docs
