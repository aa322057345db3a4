"""Words of Arrow text columns, found and hashed for many rows at once with numpy.

A word is a run of bytes other than ASCII white space. Texts are handled in
slices of whole rows, so memory follows the slice size or the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 512 << 10
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_BYTE_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE[~_IS_WORD] = 0


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of the public SplitMix64 generator)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(SLICE_BYTES * 2, 1 << int(n).bit_length())
    return _powers(_BASE, size), _powers(_INVERSE, size)


@dataclass
class WordSlice:
    """The words of consecutive rows: ``first[r]`` to ``first[r + 1]`` are those of row ``row + r``."""

    row: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.first) - 1

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.start):
            return np.zeros(0, dtype=np.uint64)
        up, down = _power_tables(len(self.data))
        terms = _BYTE_VALUE[self.data] * up[: len(self.data)]
        return mix(np.add.reduceat(terms, self.start) * down[self.start])


class RunHashes:
    """Hashes of runs of any length, wherever they start; equal runs of two texts have equal ones."""

    def __init__(self, hashes: np.ndarray):
        up, self._down = _power_tables(len(hashes) + 1)
        self._total = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.cumsum(hashes * up[: len(hashes)], out=self._total[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self._total[start + length] - self._total[start]) * self._down[start]


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` consecutive values."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    return mix(RunHashes(hashes).of(np.arange(n), length) + np.uint64(length))


def word_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[WordSlice]:
    """The words of each row of a string column, in slices of about ``SLICE_BYTES``; a null has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        after = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        bounds = offsets[row : after + 1] - offsets[row]
        part = data[offsets[row] : offsets[after]]
        inside = _IS_WORD[part]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        cuts = bounds[(bounds > 0) & (bounds < len(part))]
        opens[cuts] = inside[cuts]
        closes = np.zeros(len(part) + 1, dtype=bool)
        closes[1:-1] = inside[:-1] & ~inside[1:]
        closes[cuts] |= inside[cuts - 1]
        if len(part):
            closes[-1] = inside[-1]
        start = np.flatnonzero(opens)
        yield WordSlice(row, part, start, np.flatnonzero(closes), np.searchsorted(start, bounds))
        if len(part) > 2 * SLICE_BYTES:  # tables as long as a very long text are not kept for the next one
            _powers.cache_clear()
        row = after
