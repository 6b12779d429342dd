"""Whole texts as byte buffers: words and substring digests for many rows at once.

A batch's texts lie back to back in one Arrow buffer. Words, hashes of words
and hashes of any substring come from a few NumPy passes over that buffer
instead of a Python loop over words. Buffers are cut into slices of about
``SLICE_BYTES``, so memory depends on the longest text, not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 256 << 10
BASE = 0x9E3779B97F4A7C13                      # odd, so that it has an inverse mod 2**64
INVERSE = pow(BASE, -1, 1 << 64)
WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = tuple(mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(k)) for k in (3, 5))


def slices(batch: pa.RecordBatch, *columns: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the named text columns hold about SLICE_BYTES each time."""
    sizes = sum(pc.fill_null(pc.binary_length(batch[c]), 0).to_numpy(zero_copy_only=False)
                .astype(np.int64) for c in columns)
    ends = np.cumsum(sizes)
    row = 0
    while row < batch.num_rows:
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(row, stop - row)
        row = stop


def buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each row starts; null is empty."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of the first word of each row.

    Words are runs of bytes other than space and 0x09..0x0D.
    """
    if not len(data):
        none = np.empty(0, np.int64)
        return none, none, np.zeros(len(rows), np.int64)
    ink = ~WHITE[data]
    first, last = ink.copy(), ink.copy()
    first[1:] &= ~ink[:-1]
    last[:-1] &= ~ink[1:]
    edges = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(data))]
    first[edges] = ink[edges]
    last[edges - 1] = ink[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, rows)


class Digests:
    """64-bit digests of any substring of a buffer, from one pass over its bytes."""

    _powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def __init__(self, data: np.ndarray, codes: int = 0):
        self.inverse = self._grown(1, INVERSE, len(data) + 1)
        terms = BYTE_CODES[codes][data] * self._grown(0, BASE, len(data) + 1)[:len(data)]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self.sums[1:])

    @classmethod
    def _grown(cls, which: int, base: int, size: int) -> np.ndarray:
        have = cls._powers[which]
        while len(have) < size:
            step = np.uint64(pow(base, len(have), 1 << 64))
            have = np.concatenate([have, have * step])
        if len(have) <= 4 * SLICE_BYTES:
            cls._powers[which] = have
        return have

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Digests of the substrings [start, end); equal bytes give equal digests."""
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts]
                   + (ends - starts).astype(np.uint64))
