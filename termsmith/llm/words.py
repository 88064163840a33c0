"""Words of whole text batches as 64-bit hashes, computed with numpy.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return.  Those separators are single bytes in UTF-8, so a
batch is cut and hashed on its raw bytes without decoding or a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21  # text handled at once; longer texts get a slice of their own

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D


class Tables(dict):
    """Tables made once in each process; functions sent to tasks leave them behind."""

    def __reduce__(self) -> tuple:
        return Tables, ()


_TABLES = Tables()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _letters(lower: bool) -> np.ndarray:
    """A random 64-bit value per byte; A-Z share those of a-z when ``lower``."""
    key = "lower" if lower else "exact"
    if key not in _TABLES:
        code = np.arange(256, dtype=np.uint64)
        if lower:
            code[65:91] += np.uint64(32)
        _TABLES[key] = mix((code + np.uint64(1)) * _ODD)
    return _TABLES[key]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n."""
    if len(_TABLES.get("power", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("power", _BASE), ("inverse", pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _TABLES[name] = np.cumprod(factors, dtype=np.uint64)
    return _TABLES["power"][:n], _TABLES["inverse"][:n]


@dataclass
class Words:
    """Words of consecutive texts: byte spans, hashes and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # first[i]:first[i + 1] are the words of text i
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offset of each; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, part of the column) with at most ``limit`` bytes or a single text each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, at = text_bytes(column)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + limit, side="right")) - 1)
        yield row, column.slice(row, stop - row)
        row = stop


def words_of(column: pa.Array, lower: bool = False) -> Words:
    data, at = text_bytes(column)
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.ones(len(data) + 1, bool)  # True where a word cannot run on from the byte before
    edge[1:-1] = gap[:-1]
    edge[at] = True
    starts = np.flatnonzero(~gap & edge[:-1])
    stop = np.ones(len(data), bool)
    stop[:-1] = gap[1:]
    inner = at[(at > 0) & (at <= len(data))] - 1
    stop[inner] = True
    ends = np.flatnonzero(~gap & stop) + 1
    power, inverse = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_letters(lower)[data] * power[:-1], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64) * _ODD)
    return Words(data, starts, ends, np.searchsorted(starts, at), hashes)


def runs_of(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive entries, by its first entry (texts not kept apart)."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + hashes[i : i + n]
    return mix(out)


def shingle_sets(column: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct word shingles of each text; a shorter text is one shingle, an empty one none."""
    for _, part in slices(column):
        words = words_of(part, lower=True)
        grams = runs_of(words.hashes, size)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if b - a >= size:
                yield np.unique(grams[a : b - size + 1])
            elif b > a:
                yield runs_of(words.hashes[a:b], b - a)
            else:
                yield np.zeros(0, np.uint64)
