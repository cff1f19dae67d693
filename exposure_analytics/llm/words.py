"""Words of many texts at once, as NumPy arrays.

A word is a run of bytes other than space and the control characters 9 to 13
(``[^\\x20\\x09-\\x0D]+`` over the UTF-8 text).  Texts arrive as Arrow columns;
they are cut into blocks of about a megabyte so that the temporary arrays stay
small whatever the batch, and a single longer text makes a block of its own.
Words and word sequences are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.default_rng(20200604).integers(1, 2**63, 256).astype(np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_BASE = 0x9E3779B97F4A7C15 | 3
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0, base ** 1 ... modulo 2 ** 64, at least n of them."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        size = max(n, BLOCK_BYTES + 1)
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(factors)
    return known[:n]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (an invertible finaliser)."""
    keys = keys ^ (keys >> np.uint64(32))
    keys *= np.uint64(0xD6E8FEB86659FD93)
    keys ^= keys >> np.uint64(32)
    keys *= np.uint64(0xD6E8FEB86659FD93)
    keys ^= keys >> np.uint64(32)
    return keys


@dataclass
class Words:
    """The words of rows ``low`` to ``high`` of a batch.  Row ``i`` of the
    block has words ``first[i]`` to ``first[i + 1]``; word ``j`` is the bytes
    ``start[j]`` to ``end[j]`` of ``data`` and has the hash ``key[j]``."""

    low: int
    high: int
    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray

    def text(self, j: int) -> bytes:
        return self.data[self.start[j]:self.end[j]].tobytes()


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple]:
    """Cut a text column into (first row, end row, bytes, row offsets)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    rows = len(column)
    if not rows:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + rows + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    low = 0
    while low < rows:
        high = int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1
        high = min(max(high, low + 1), rows)
        yield (low, high, data[offsets[low]:offsets[high]],
               offsets[low:high + 1] - offsets[low])
        low = high


def word_blocks(column: pa.Array, lower: bool = False, hashed: bool = True) -> Iterator[Words]:
    """The words of a text column, block by block.  ``lower`` hashes A-Z as
    a-z; null texts have no words."""
    codes = _LOWER_CODES if lower else _CODES
    for low, high, data, offsets in text_blocks(column):
        n = len(data)
        inside = np.zeros(n + 2, bool)
        np.logical_not(_SPACE[data], out=inside[1:-1])
        cut = np.zeros(n + 1, bool)  # a text ends here, whatever follows
        cut[offsets] = True
        start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        if hashed and n:
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum(codes[data] * _powers(_BASE, n), out=sums[1:])
            key = mix((sums[end] - sums[start]) * _powers(_BASE_INVERSE, n)[start]
                      + (end - start).astype(np.uint64))
        else:
            key = np.zeros(len(start), np.uint64)
        yield Words(low, high, data, np.searchsorted(start, offsets), start, end, key)


def sequence_keys(key: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive words, by the first one's index.
    Sequences run over row ends; callers leave those out."""
    count = max(len(key) - length + 1, 0)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total *= np.uint64(_BASE)
        total += key[i:i + count]
    return mix(total)
