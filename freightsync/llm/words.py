"""Words and substring hashes of many texts at once, in numpy.

A column of texts reaches a task as one run of UTF-8 bytes with offsets.  A
prefix sum of hashed bytes then gives the hash of any word, line or window in
constant time, without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
LOWER_HASH = BYTE_HASH.copy()
LOWER_HASH[65:91] = BYTE_HASH[97:123]

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


class Block:
    """Consecutive texts: their bytes, and where each begins and ends."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data, self.offsets, self.lower = data, offsets, lower
        self.rows = len(offsets) - 1

    @cached_property
    def _prefix(self) -> np.ndarray:
        out = np.zeros(len(self.data) + 1, np.uint64)
        table = LOWER_HASH if self.lower else BYTE_HASH
        np.cumsum(table[self.data] * powers(BASE, len(self.data)), out=out[1:])
        return out

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the bytes in [start, end)."""
        back = powers(pow(BASE, -1, 1 << 64), len(self.data) + 1)
        return mix((self._prefix[ends] - self._prefix[starts]) * back[starts])

    @cached_property
    def in_word(self) -> np.ndarray:
        return ~SPACES[self.data]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of every run of characters other than ASCII white space."""
        inside = self.in_word
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        full = self.offsets[:-1] < self.offsets[1:]
        edge = self.offsets[:-1][full]
        first[edge] = inside[edge]
        edge = self.offsets[1:][full] - 1
        last[edge] = inside[edge]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, np.searchsorted(self.offsets, starts, "right") - 1

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text carry a flag."""
        total = np.zeros(len(flags) + 1, np.int32)
        np.cumsum(flags, out=total[1:])
        return (total[self.offsets[1:]] - total[self.offsets[:-1]]).astype(np.int64)


def blocks(column: pa.Array, lower: bool = False) -> Iterator[Block]:
    """Cut a column of texts (null: empty) into blocks of about half a megabyte.

    Texts are never cut, so a longer text forms a block of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + BLOCK_BYTES, "right")) - 1)
        yield Block(data[at[row] : at[stop]], at[row : stop + 1] - at[row], lower)
        row = stop


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is made of a batch stays small too."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def windows(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of n consecutive words of one row, and the index of each first word."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, np.uint64)
    for k, factor in enumerate(powers(BASE, n + 1)[1:]):
        out += hashes[k : k + size] * factor
    whole = np.flatnonzero(rows[:size] == rows[n - 1 : n - 1 + size])
    return mix(out[whole]), whole


def same(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: the first item with the same row and hash, and their number."""
    key = mix(hashes + rows.astype(np.uint64) * np.uint64(BASE))
    order = np.argsort(key)
    if not len(order):
        return order, order
    ranked = key[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    sizes = np.diff(np.append(starts, len(order)))
    first, count = np.empty_like(order), np.empty_like(order)
    first[order] = np.repeat(np.minimum.reduceat(order, starts), sizes)
    count[order] = np.repeat(sizes, sizes)
    return first, count
