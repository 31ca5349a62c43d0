"""Vectorised hashing of words, shingles and byte ranges inside Arrow batches.

Texts are hashed straight from Arrow's UTF-8 buffers, a few megabytes at a
time, so no Python object is made per word. All hashes are 64-bit, fixed by
the constants below, and therefore equal on every executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SYMBOLS = np.random.Generator(np.random.PCG64(20011)).integers(1, 1 << 64, 256, np.uint64) | np.uint64(1)
_LETTERS = _SYMBOLS.copy()
_LETTERS[65:91] = _SYMBOLS[97:123]
#: Bytes outside words when punctuation is no part of them: ASCII signs and controls.
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers_to(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    return _powers_to(base, 1 << max(16, int(n).bit_length()))[:n]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the bounds of each value; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), bounds


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole values of about ``size`` bytes.

    Yields the first row, the bytes and the bounds inside them.
    """
    if not len(column):
        return
    data, bounds = utf8(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        end = min(end, len(column))
        yield row, data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


def word_hashes(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash each word, A-Z in lower case, between ``breaks`` (ASCII white space).

    Returns the hashes, the first byte of each word, and each text's word bounds.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    space = breaks[data]
    first = ~space
    first[1:] &= space[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    first[edges] = ~space[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, np.zeros(len(bounds), np.int64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = np.where(space[starts[0] :], np.uint64(0), _LETTERS[data[starts[0] :]] * powers(_BASE, int(lengths.max()))[place])
    return mix(np.add.reduceat(values, starts - starts[0])), starts, np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words of each text, and the bounds per text.

    A text with fewer words has one shingle, its whole sequence; without words, none.
    """
    count = np.diff(bounds)
    made = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    out_bounds = np.concatenate([[0], np.cumsum(made)])
    out = np.zeros(out_bounds[-1], np.uint64)
    chain = mix(words + np.uint64(1))
    for k in range(1, width + 1):
        if k > 1:
            chain = mix(chain[: max(0, len(words) - k + 1)] * np.uint64(_BASE) + words[k - 1 :])
        if k < width:
            short = np.flatnonzero(count == k)
            out[out_bounds[short]] = chain[bounds[short]]
    full = np.flatnonzero(count >= width)
    place = np.arange(made[full].sum()) - np.repeat(np.cumsum(made[full]) - made[full], made[full])
    out[np.repeat(out_bounds[full], made[full]) + place] = chain[np.repeat(bounds[full], made[full]) + place]
    return out, out_bounds


class RangeHash:
    """Hashes of any range of a sequence, from one running sum."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * powers(_BASE, n), out=self.sums[1:])
        self.shift = powers(_BASE_INVERSE, n + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of each range of ``length``, one for each start."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.shift[:n]) if n > 0 else np.zeros(0, np.uint64)


def byte_symbols(data: np.ndarray) -> np.ndarray:
    return _SYMBOLS[data]
