"""Vectorized word handling for Arrow batches of text.

Texts of a batch are read straight from the Arrow buffers in slices of a few MB, so a
worker's memory is bounded by the slice and the longest single text. Words are runs of
bytes other than space and U+0009 to U+000D. Hashes are 64-bit and do not depend on the
process, so they can be compared across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_TEXTS = 2000
_HASH_SPAN = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_BASE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the result."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
_CODES_FOLDED = _CODES.copy()
_CODES_FOLDED[65:91] = _CODES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base), dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(int(_BASE), _HASH_SPAN)
_DOWN = _powers(pow(int(_BASE), -1, 1 << 64), _HASH_SPAN)


@dataclass
class Slice:
    """Consecutive texts of a batch: their bytes and where each begins and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words of a slice: byte ranges, and for each text the range of its words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES,
           max_texts: int = SLICE_TEXTS) -> Iterator[Slice]:
    """Cut a text column into slices; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    n = len(column)
    if n == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + n + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
        end = min(max(end, at + 1), at + max_texts, n)
        yield Slice(at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
        at = end


def find_words(part: Slice) -> Words:
    """Word boundaries of a slice; a word never spans two texts."""
    inside = ~_SPACE[part.data]
    n = len(inside)
    before = np.zeros(n + 1, dtype=bool)
    before[1:] = inside
    after = np.zeros(n + 1, dtype=bool)
    after[:-1] = inside
    cuts = part.bounds
    begins = after & ~before
    stops = before & ~after
    begins[cuts] |= after[cuts]
    stops[cuts] |= before[cuts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(starts, ends, np.searchsorted(starts, cuts))


def hash_words(data: np.ndarray, words: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; with ``fold_case`` A-Z count as a-z."""
    codes = _CODES_FOLDED if fold_case else _CODES
    out = np.empty(len(words.starts), dtype=np.uint64)
    at, n = 0, len(out)
    while at < n:
        low = words.starts[at]
        end = max(at + 1, int(np.searchsorted(words.ends, low + _HASH_SPAN, side="right")))
        span = int(words.ends[end - 1] - low)
        up, down = (_UP, _DOWN) if span <= _HASH_SPAN else (
            _powers(int(_BASE), span), _powers(pow(int(_BASE), -1, 1 << 64), span))
        sums = np.zeros(span + 1, dtype=np.uint64)
        np.cumsum(codes[data[low:low + span]] * up[:span], out=sums[1:])
        s, e = words.starts[at:end] - low, words.ends[at:end] - low
        out[at:end] = (sums[e] - sums[s]) * down[s]
        at = end
    return mix(out)


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive entries, at the run's first position.

    Runs that cross from one text to the next are included; the caller leaves them out.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total, have = None, 0
    block, width = hashes, 1
    while True:
        if size & width:
            part = block[have:have + n] if total is not None else block[:n]
            shift = np.uint64(pow(_WINDOW_BASE, have, 1 << 64))
            total = part * shift if total is None else total + part * shift
            have += width
        if have == size:
            return mix(total)
        step = np.uint64(pow(_WINDOW_BASE, width, 1 << 64))
        block = block[:-width] + block[width:] * step
        width *= 2


def hash_bytes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` bytes."""
    return hash_windows(_CODES[data], size)


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Positions at which a window of ``size`` words lies within one text."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    total = int(counts.sum())
    offset = np.repeat(bounds[:-1] - (np.cumsum(counts) - counts), counts)
    return np.arange(total) + offset


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a window of ``size`` that begins at one of ``starts``."""
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, n), -1)
    return np.cumsum(change[:n]) > 0


def pack(values: np.ndarray) -> bytes:
    """Bytes of an array of 64-bit values for a binary column."""
    return np.ascontiguousarray(values).tobytes()
