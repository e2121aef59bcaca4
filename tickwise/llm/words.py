"""Word boundaries and hashes of many texts at once, as numpy arrays.

Tasks that look at every word of a corpus work on slices of about a megabyte
of text: boundaries come from byte classes, and the hash of any span (a word,
a line, a window) is a difference of running sums, so no Python loop touches
single words. A text is never split; one longer than a slice is a slice of
its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

# Byte classes: ASCII white space; everything but digits, letters and non-ASCII; A-Z to a-z.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NON_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _MULTIPLIER, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class TextSlice:
    """The texts of rows ``first`` to ``last`` (exclusive) as one run of bytes."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def __post_init__(self) -> None:
        self._sums: np.ndarray | None = None

    def spans(self, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every maximal run without separator bytes."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~separators[self.data]
        starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        inner = self.offsets[1:-1]
        joined = inner[inside[inner] & inside[inner + 1]]  # a run that goes on into the next text
        starts[joined] = ends[joined] = True
        s, e = np.flatnonzero(starts), np.flatnonzero(ends)
        return s, e, np.repeat(np.arange(self.last - self.first), np.diff(np.searchsorted(s, self.offsets)))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span of bytes; equal bytes give equal hashes."""
        size = max(SLICE_BYTES * 2, 1 << int(len(self.data) + 1).bit_length())
        up, down = _powers(size)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[self.data] * up[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])


def text_slices(texts: pa.Array, lower: bool = False, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a column of texts (null: empty) into slices of whole texts."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        part = data[offsets[first] : offsets[last]]
        yield TextSlice(first, last, LOWER[part] if lower else part, offsets[first : last + 1] - offsets[first])
        first = last


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[offsets])
