"""Identifiers of substrings, computed for whole Arrow batches of text at once.

A text column is one byte buffer with offsets.  A running sum of weighted bytes
over that buffer gives a 64-bit identifier of any substring in constant time:
equal bytes give equal identifiers wherever they stand.  All arithmetic is
modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


_WEIGHT = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = 1 << max(16, (n - 1).bit_length())
        known = np.ones(size, np.uint64)
        k = 1
        while k < size:
            known[k:2 * k] = known[:k] * np.uint64(pow(base, k, 1 << 64))
            k *= 2
        _powers[base] = known
    return known[:n]


class Substrings:
    """Identifiers of the substrings of one byte buffer."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_WEIGHT[data] * _powers_of(_BASE, n), out=self.sums[1:])
        self.back = _powers_of(pow(_BASE, -1, 1 << 64), n + 1)

    def ids(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])

    def grams(self, k: int) -> np.ndarray:
        """Identifier of the k bytes from every position."""
        return mix((self.sums[k:] - self.sums[:-k]) * self.back[:len(self.sums) - k])


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offsets of its rows
    (a null is empty)."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges holding at most ``limit`` bytes each, or a single longer row."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All integers of the ranges [start, start + length), one range after another."""
    length = np.asarray(length, np.int64)
    before = np.cumsum(length) - length
    return np.repeat(np.asarray(start, np.int64) - before, length) + np.arange(int(length.sum()))


# Space, tab, line feed, vertical tab, form feed and carriage return part words.
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


class Words:
    """The words of a slice of texts: runs of bytes that are not blank."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        inked = np.zeros(len(data) + 2, bool)
        inked[1:-1] = ~_BLANK[data]
        # Neighbouring texts may touch, so their words are parted at the offsets.
        edge = inked[1:] != inked[:-1]
        start, end = edge & inked[1:], edge & inked[:-1]
        bounds = offsets[1:-1]
        touching = bounds[inked[bounds] & inked[bounds + 1]] if len(data) else bounds
        start[touching] = end[touching] = True
        self.start, self.end = np.flatnonzero(start), np.flatnonzero(end)
        self.row = np.searchsorted(offsets, self.start, side="right") - 1
        self.rows = len(offsets) - 1
        self.count = np.bincount(self.row, minlength=self.rows)

    def windows(self, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Identifiers of ``size`` successive words, and the word each starts at;
        windows never leave their text."""
        n = len(ids) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        total = np.zeros(n, np.uint64)
        for i in range(size):
            total = total * np.uint64(0xD1342543DE82EF95) + ids[i:i + n]
        at = np.flatnonzero(self.row[:n] == self.row[size - 1:])
        return mix(total[at]), at
