"""Texts of an Arrow column as NumPy arrays: bytes, words and word hashes.

The text operators read an Arrow string column without making Python strings:
a chunk of rows is one byte array with row offsets, words are found and hashed
for the whole chunk at once.  A word is a run of bytes other than space, tab,
line feed, vertical tab, form feed and carriage return, which equals splitting
the text at those characters.  Hashes are 64 bits wide and the same in every
process.

A null text is an empty one.  Working memory is about 40 bytes per byte of a
chunk; a chunk holds at least one text, so the longest text sets the most.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

#: Bytes of words: all but white space; or letters only, where other scripts' bytes count as letters.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True

_BYTE_HASH = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_HASH_LOWER = _BYTE_HASH.copy()
_BYTE_HASH_LOWER[65:91] = _BYTE_HASH[97:123]
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Chunk(NamedTuple):
    """Rows ``first`` to ``first + len(offsets) - 1`` of a column, as UTF-8 bytes."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a chunk: where they start and end, and each row's slice of them."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    sums: np.ndarray

    def prefixes(self, size: int, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Hashes of the first ``size`` bytes of the words ``at``; shorter words whole."""
        starts = self.starts[at]
        return self.spans(starts, np.minimum(starts + size, self.ends[at]))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of any spans of bytes."""
        return mix((self.sums[ends] - self.sums[starts]) * _powers[1][starts])


def chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Split a string column into chunks of about ``most`` bytes and 4096 rows at most, whole texts each."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), first + 4096, len(column))
        yield Chunk(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def words(chunk: Chunk, lower: bool = False, kind: np.ndarray = NOT_SPACE) -> Words:
    """Find and hash the words of a chunk; ``lower`` hashes A-Z as a-z; ``kind`` tells which bytes form words."""
    data, offsets = chunk.data, chunk.offsets
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[1:-1][heads]
    stops[heads[1:] - 1] = inside[1:-1][heads[1:] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTE_HASH_LOWER if lower else _BYTE_HASH)[data] * power[:len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), total)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on, for every position that has them."""
    out = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n):
        out = mix(out + hashes[i:i + len(out)]) if i else mix(hashes[:len(out)] + np.uint64(n))
    return out
