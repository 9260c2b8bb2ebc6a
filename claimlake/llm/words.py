"""Words of whole texts as arrays of 64-bit hashes, computed for many documents at once.

A word is a run of characters other than space, tab and the line breaks U+000A to U+000D.
Texts are read as UTF-8 bytes; NULL texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = (9, 10, 11, 12, 13, 32)
#: Bytes of text handled in one step; a longer document is a step of its own.
STEP_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit value for each 64-bit value, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        up, down = np.full(n, _BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
        up[0] = down[0] = 1
        _powers = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    return _powers


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    lo = 0
    while lo < len(starts):
        at = int(starts[lo])
        hi = max(lo + 1, int(np.searchsorted(ends, at + STEP_BYTES, side="right")))
        piece = data[at : int(ends[hi - 1])]
        up, down = _power_tables(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * up[: len(piece)], out=sums[1:])
        s, e = starts[lo:hi] - at, ends[lo:hi] - at
        out[lo:hi] = (sums[e] - sums[s]) * down[s]
        lo = hi
    return mix(out)


@dataclass
class Words:
    """Words of the documents ``first`` to ``last`` (exclusive) of a column."""

    first: int
    last: int
    data: np.ndarray  # the documents' bytes
    bounds: np.ndarray  # document first + i is data[bounds[i] : bounds[i + 1]]
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    offsets: np.ndarray  # the words of document first + i are offsets[i] to offsets[i + 1]

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def document_ends(self) -> np.ndarray:
        """For each word, where the words of its document end."""
        return np.repeat(self.offsets[1:], self.counts())


def words_of(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of ``texts`` in steps of bounded size; ``lower`` maps A-Z to a-z."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, positions, values = texts.buffers()
    at = np.frombuffer(positions, np.int64, len(texts) + 1, texts.offset * 8)
    everything = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + STEP_BYTES, side="right")) - 1)
        data = everything[at[first] : at[last]]
        if lower:
            data = _LOWER[data]
        bounds = at[first : last + 1] - at[first]
        # A document's border separates words like a space does.
        inside = np.zeros(len(data) + 1, dtype=bool)
        inside[:-1] = ~_IS_SPACE[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[bounds] = inside[bounds]
        stops = ~inside
        stops[bounds] = True
        stops[1:] &= inside[:-1]
        stops[0] = False
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        yield Words(first, last, data, bounds, starts, ends, np.searchsorted(starts, bounds))
        first = last


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive words, also across documents' borders."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out = out * np.uint64(_BASE) + hashes[j : j + n]
    return mix(out)
