"""Vectorised hashing of the words of many texts at once.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return. All work is done on the UTF-8 bytes of an Arrow
string column with NumPy: the hash of a word is a polynomial over random byte
values, taken as a difference of running sums modulo 2**64, so no Python object
is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAX_BYTES = 1 << 21  # bytes hashed at once; a longer text is taken whole
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
STEP = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """Words of the rows ``first`` to ``last`` (exclusive) of a batch."""

    first: int
    last: int
    hashes: np.ndarray  # one uint64 per word
    bounds: np.ndarray  # words of row first + i: bounds[i] to bounds[i + 1]
    starts: np.ndarray  # byte offsets of the words in data
    ends: np.ndarray
    data: np.ndarray  # bytes of the rows


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def byte_values(lower: bool) -> np.ndarray:
    """A fixed random value for each byte; with ``lower``, A-Z count as a-z."""
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * STEP)


def separators(chars: bytes = b"\t\n\x0b\x0c\r ") -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


class WordHasher:
    """Cuts texts at separator bytes and hashes the pieces."""

    def __init__(self, lower: bool = False, cut: bytes = b"\t\n\x0b\x0c\r ", max_bytes: int = MAX_BYTES):
        self.values, self.is_cut, self.max_bytes = byte_values(lower), separators(cut), max_bytes
        self.up, self.down = powers(BASE, 0), powers(INVERSE, 0)

    def of(self, texts: pa.Array) -> Iterator[Words]:
        """The words of each text, for slices of whole rows; null has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        n = len(texts)
        if not n:
            return
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + n + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < n:
            last = int(np.searchsorted(offsets, offsets[first] + self.max_bytes, "right")) - 1
            last = min(max(last, first + 1), n)
            rows = offsets[first: last + 1]
            yield self._hash(first, last, data[rows[0]: rows[-1]], rows - rows[0])
            first = last

    def _hash(self, first: int, last: int, data: np.ndarray, rows: np.ndarray) -> Words:
        inside = ~self.is_cut[data]
        new = np.ones(len(data) + 1, bool)  # a row's first byte, and one past the end
        new[1:-1] = False
        new[rows] = True
        begin, end = inside.copy(), inside.copy()
        begin[1:] &= ~inside[:-1] | new[1:-1]
        end[:-1] &= ~inside[1:] | new[1:-1]
        starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
        return Words(first, last, self.spans(data, starts, ends), np.searchsorted(starts, rows), starts, ends, data)

    def spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash for each span of bytes."""
        if len(data) > len(self.up):
            self.up, self.down = powers(BASE, len(data) * 5 // 4), powers(INVERSE, len(data) * 5 // 4)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts])


def sequences(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` neighbours in order; the last n - 1 places have none."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * STEP + hashes[k: k + count]
    return mix(total)
