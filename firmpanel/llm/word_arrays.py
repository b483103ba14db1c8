"""Words of many documents as NumPy arrays, straight from the UTF-8 bytes of an Arrow column.

A word is a run of bytes other than the ASCII white space characters (space, tab, line feed,
vertical tab, form feed, carriage return). Documents are handled in blocks of about ``BLOCK_BYTES``
so that the arrays stay in the processor's cache and memory does not depend on the batch size; a
longer document is a block of its own. Hashes are polynomials modulo 2**64, so the hash of any run
of bytes or words comes from two prefix sums, and every machine computes the same value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * BLOCK_BYTES)
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b & _MASK, np.uint64)])
                                  for b in (self.base, self.inverse))
        return self.up, self.down


_bytes, _words = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Block:
    """Documents ``first`` to ``first + len(offsets) - 2`` of a column: their bytes and words."""

    first: int
    data: np.ndarray      # the documents' bytes, one after another
    offsets: np.ndarray   # where each document starts in data, and the end
    starts: np.ndarray    # where each word starts in data
    ends: np.ndarray
    bounds: np.ndarray    # the first word of each document, and the number of words

    def word_hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` reads A-Z as a-z."""
        data = self.data
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        up, down = _bytes.upto(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts])


def run_hashes(hashes: np.ndarray, begin: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """A hash of each run of ``length`` word hashes that starts at an index in ``begin``."""
    up, down = _words.upto(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=sums[1:])
    return mix((sums[begin + length] - sums[begin]) * down[begin])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; a null is an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The documents of a string column in order, block by block; a null is an empty text."""
    if not len(column):
        return
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        own = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        space = WHITE_SPACE[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[own] = True
        starts = np.flatnonzero(~space & (np.r_[True, space[:-1]] | edge[:-1])) if len(part) else np.zeros(0, np.int64)
        ends = np.flatnonzero(~space & (np.r_[space[1:], True] | edge[1:])) + 1 if len(part) else starts
        yield Block(first, part, own, starts, ends, np.searchsorted(starts, own))
        first = last
