"""Document fingerprints from spot signatures.

Common words are anchors.  Each one, with the next content words that follow it,
is a signature, and the set of a text's signatures is its fingerprint.  Navigation
and lists have few common words and hardly count, while running text has many.
Where a stretch has no anchor, at the start of a text or ``REACH`` words after the last
one, its words are anchors themselves, so every text has a fingerprint.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termsmith.llm.words import mix, runs_of, slices, words_of

# Common words of English, French, German and Spanish.
ANCHORS = """
a an and are as at be by for from in is it of on or that the this to was with
au aux ce dans de des du en est et la le les par pas pour que qui sur un une
auf das dem den der des die ein eine für im ist mit nicht sich und von zu
con de del el en es la las lo los no para por que se su un una y
"""
CHAIN = 2  # content words of a signature
REACH = 8


def text_signatures(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct 32-bit signatures of each text; none without words."""
    common = np.unique(words_of(pa.array([ANCHORS]), lower=True).hashes)
    for _, part in slices(column):
        words = words_of(part, lower=True)
        stop = np.isin(words.hashes, common)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            hashes, anchor = words.hashes[a:b], stop[a:b]
            if b - a <= CHAIN:
                yield (runs_of(hashes, b - a) >> np.uint64(32)).astype(np.uint32) if b > a else np.zeros(0, np.uint32)
                continue
            at = np.arange(b - a)
            since = at - np.maximum.accumulate(np.where(anchor, at, -REACH))
            content = np.append(np.flatnonzero(~anchor), [b - a] * CHAIN)
            starts = np.flatnonzero(anchor | (since >= REACH))
            after = np.searchsorted(content, starts, side="right")
            whole = content[after + CHAIN - 1] < b - a if len(starts) else np.zeros(0, bool)
            starts, after = starts[whole], after[whole]
            name = hashes[starts]
            for i in range(CHAIN):
                name = mix(name * np.uint64(0x9E3779B97F4A7C15) + hashes[content[after + i]])
            found = np.unique((name >> np.uint64(32)).astype(np.uint32))
            yield found if len(found) else (runs_of(hashes, b - a) >> np.uint64(32)).astype(np.uint32)


def fingerprint_text(signatures: np.ndarray) -> str:
    return b64encode(signatures.astype("<u4").tobytes()).decode()


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two sorted signature sets, or 0 where their sizes rule out ``least``."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def add_fingerprints(df: DataFrame, columns: dict[str, str], compare: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """``df`` with fingerprints of text columns in place of the texts.

    ``columns`` maps each text column to its fingerprint's name; ``compare`` maps names of
    further columns to two text columns, whose likeness from 0 to 1 they get.  A null text
    counts as empty; two empty texts are alike, an empty and another one are not.
    """
    compare = compare or {}
    rest = [f for f in df.schema.fields if f.name not in columns]
    names = [f.name for f in rest] + [*columns.values(), *compare]
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest]
    kinds += [f"`{n}` string" for n in columns.values()] + [f"`{n}` double" for n in compare]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {c: list(text_signatures(batch.column(batch.schema.get_field_index(c)))) for c in columns}
            texts = [pa.array([fingerprint_text(x) for x in found], pa.string()) for found in sets.values()]
            alike = [pa.array([likeness(x, y) for x, y in zip(sets[a], sets[b])], pa.float64()) for a, b in compare.values()]
            kept = [batch.column(batch.schema.get_field_index(f.name)) for f in rest]
            yield pa.RecordBatch.from_arrays([*kept, *texts, *alike], names)

    return df.mapInArrow(read, ", ".join(kinds))


def read_fingerprint(text: str) -> np.ndarray:
    return np.frombuffer(b64decode(text), "<u4")
