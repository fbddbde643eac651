"""Words of many texts at once, as 64-bit hashes in numpy arrays.

The jobs that look at every word of a corpus work on an Arrow column's bytes
directly: word borders come from a table of separator bytes, and a word's hash
from running sums, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# True for the bytes that part words.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

_MIX = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15
_BLOCK_WORDS = 1 << 17
# Sums modulo 2**64 can't tell some patterns of about 1,000 letters apart, so words this long are hashed on their own.
_LONG_WORD = 256


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= _MIX[0]
    x ^= x >> np.uint64(27)
    x *= _MIX[1]
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd number modulo 2**64, as many as were asked for so far."""

    def __init__(self, base: int):
        self.base, self.values = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            values = np.full(max(n, 2 * len(self.values)), self.base & (2**64 - 1), np.uint64)
            values[0] = 1
            self.values = np.multiply.accumulate(values)
        return self.values[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(pow(_BASE, -1, 2**64))
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _BYTES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of ``values[start[i]:end[i]]`` for each i, wherever it stands."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _UP.upto(len(values)), out=sums[1:])
    return mixed((sums[end] - sums[start]) * _DOWN.upto(len(values) + 1)[start])


def ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... for size[0] numbers, then the same for the next ones."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


def byte_alphabet() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable
    ones for themselves, the others for letters from 256 on."""
    plain = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - {*plain}))}


class Words(NamedTuple):
    """The words of some texts, in order; text i has words first[i] to first[i + 1]."""

    data: np.ndarray   # the texts' UTF-8 bytes, one after the other
    hash: np.ndarray
    start: np.ndarray  # of each word in data
    end: np.ndarray
    first: np.ndarray
    at: np.ndarray     # where each text begins in data, and the last one ends

    def text(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words_of(texts: pa.Array, separators: np.ndarray, fold_case: bool = False) -> Words:
    """Split texts (NULL: no words) at ``separators``; ``fold_case`` hashes A-Z as a-z."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[at[0]:at[-1]] if raw is not None else np.empty(0, np.uint8)
    at = at - at[0]
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separators[data], out=inside[1:-1])
    border = np.zeros(len(data) + 1, bool)
    border[at] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | border[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | border[1:])) + 1
    table, found = _FOLDED if fold_case else _BYTES, np.empty(len(start), np.uint64)
    for i in range(0, len(start), _BLOCK_WORDS):
        s, e = start[i:i + _BLOCK_WORDS], end[i:i + _BLOCK_WORDS]
        found[i:i + _BLOCK_WORDS] = range_hashes(table[data[s[0]:e[-1]]], s - s[0], e - s[0])
    for i in np.flatnonzero(end - start >= _LONG_WORD):
        word = data[start[i]:end[i]].tobytes()
        found[i] = xxhash.xxh3_64_intdigest(word.lower() if fold_case else word)
    return Words(data, found, start, end, np.searchsorted(start, at), at)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``most`` bytes in each, one row at least."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(size) // most
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(size)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
