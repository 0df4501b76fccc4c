"""Words of whole texts as arrays: boundaries, 64-bit names and n-gram names.

A word is a maximal run of bytes other than space and \\t \\n \\v \\f \\r. All functions take the texts of
an Arrow column and work on its UTF-8 bytes with numpy, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text whose words are held as arrays at a time; a longer text is still taken whole.
CHUNK_BYTES = 1 << 20

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit names over all bits (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values(lower: bool, breaks: bytes) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    values[np.frombuffer(breaks, bool)] = 0
    return values

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest table made so far is kept."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(n, CHUNK_BYTES + 1)
        table = np.empty(size, np.uint64)
        table[0] = 1
        table[1:] = base & (1 << 64) - 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table[:n]


@dataclass
class Words:
    """Words of consecutive texts. ``bounds[i]:bounds[i+1]`` are the words of text i."""

    data: np.ndarray  # bytes of all texts
    texts: np.ndarray  # where each text starts in data, and the end
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    bounds: np.ndarray
    values: np.ndarray  # what each byte adds to a name

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def names(self) -> np.ndarray:
        """A 64-bit name for each word, the same wherever the word stands."""
        if not len(self):
            return np.zeros(0, np.uint64)
        terms = self.values[self.data] * powers(_BASE, len(self.data))
        # Breaks add nothing, so the sum up to the next word is that of the word alone.
        sums = np.add.reduceat(terms, self.starts)
        return mix(sums * powers(_INVERSE, len(self.data))[self.starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each starts in them; a null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def find_words(texts: pa.Array, lower: bool = False, breaks: np.ndarray = SPACES) -> Words:
    """Find the words of all texts; ``lower`` gives A-Z the names of a-z, ``breaks`` says which bytes end a word."""
    data, at = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(breaks[data], out=inside[1:-1])
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return Words(data, at, starts, ends, np.searchsorted(starts, at), _byte_values(lower, breaks.tobytes()))


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes each, at least one text."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    total, start = np.cumsum(lengths), 0
    while start < len(texts):
        done = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, done + size, "right")))
        yield start, stop
        start = stop


def ngram_names(names: np.ndarray, n: int) -> np.ndarray:
    """Name of the n words from each position on; the last n - 1 positions have none."""
    if len(names) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(names) - n + 1, np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + names[i : i + len(out)]
    return mix(out)


def prefix_sums(names: np.ndarray) -> np.ndarray:
    """Sums from which ``span_names`` names any span of words at once."""
    out = np.zeros(len(names) + 1, np.uint64)
    np.cumsum(names * powers(_BASE, len(names)), out=out[1:])
    return out


def span_names(sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Names of the word spans ``start:stop``, equal for equal words wherever they stand."""
    return mix((sums[stop] - sums[start]) * powers(_INVERSE, len(sums))[start])
