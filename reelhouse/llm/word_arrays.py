"""Words of many texts as NumPy arrays: one 64-bit hash per word, no Python loop over words.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
BLOCK_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of whole texts of about ``limit`` bytes.

    Yields the first row, the UTF-8 bytes, and the offsets of the texts in them.  A null is an empty text.
    """
    column = column.fill_null("") if column.null_count else column
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Finds and hashes the words of a block; ``lower`` reads A-Z as a-z.  Blocks of up to ``room`` bytes share one table."""

    def __init__(self, lower: bool = False, room: int = BLOCK_BYTES):
        self.space = np.zeros(256, bool)
        self.space[list(SPACES)] = True
        self.value = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
        self.value[self.space] = 0
        if lower:
            self.value[65:91] = self.value[97:123]
        self._grow(room)

    def _grow(self, size: int) -> None:
        self.up, self.down = (np.full(size + 1, base, np.uint64) for base in (_BASE, _INVERSE))
        for powers in (self.up, self.down):
            powers[0] = 1
            np.cumprod(powers, out=powers)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash and first byte of each word, and each text's first word (one more entry than texts)."""
        if len(data) >= len(self.up):
            self._grow(len(data))
        solid = ~self.space[data]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        begins[edges] = solid[edges]
        starts = np.flatnonzero(begins)
        if not len(starts):
            return np.zeros(0, np.uint64), starts, np.zeros(len(offsets), np.int64)
        # A word's hash is a polynomial in its bytes: weigh bytes by position, sum, divide by the start's weight.
        sums = np.add.reduceat(self.value[data] * self.up[: len(data)], starts)
        return mix(sums * self.down[starts]), starts, np.searchsorted(starts, offsets)


def word_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The byte after each word."""
    space = np.zeros(256, bool)
    space[list(SPACES)] = True
    solid = ~space[data]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    edges = offsets[1:][offsets[1:] > 0] - 1
    ends[edges] = solid[edges]
    return np.flatnonzero(ends) + 1


def window_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and the index of each run's first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + n]
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = np.flatnonzero(text[:n] == text[size - 1 :])
    return mix(total[inside]), inside
