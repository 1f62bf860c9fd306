"""Whole-batch text routines: texts as bytes, words and their hashes as numpy arrays.

The operators of this package read texts in Arrow batches. Working on a batch
as one byte array keeps the cost at a few array passes per byte, however many
documents the batch holds. Documents stay apart: no word spans two of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer document is handled alone.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


@dataclass(frozen=True)
class Texts:
    """UTF-8 bytes of consecutive documents; document i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def raw(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


@dataclass(frozen=True)
class Words:
    """Words of a batch in order: byte ranges, 64-bit hashes, and each document's range of words."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    offsets: np.ndarray

    def doc(self) -> np.ndarray:
        """Index of the document of every word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def as_texts(column: pa.Array | pa.ChunkedArray) -> Texts:
    """Bytes of a string column; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    size = int(offsets[-1])
    data = np.frombuffer(data, np.uint8, size) if size else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] :], offsets - offsets[0])


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cuts Arrow batches so that each piece holds about `limit` bytes of text, one row at least."""
    for batch in batches:
        texts = as_texts(batch.column(column))
        first = 0
        while first < len(texts):
            after = int(np.searchsorted(texts.offsets, texts.offsets[first] + limit, "right")) - 1
            after = max(after, first + 1)
            a, b = texts.offsets[first], texts.offsets[after]
            yield batch.slice(first, after - first), Texts(texts.data[a:b], texts.offsets[first : after + 1] - a)
            first = after


def word_bytes(separators: Iterable[int]) -> np.ndarray:
    """Boolean table over byte values: True where the byte belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Words between white space.
SPACED = word_bytes([0x20, *range(0x09, 0x0E)])
#: Runs of letters; every byte outside ASCII counts as a letter.
LETTERS = word_bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
LETTERS[ord("A") : ord("Z") + 1] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


@lru_cache(1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64, and of its inverse.

    Only the last ones are kept, so those of a long text go with the next short one.
    """
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.ones(1, np.uint64)
        while len(p) < 1 << bits:
            p = np.concatenate([p, p * np.uint64(pow(base, len(p), 1 << 64))])
        out.append(p)
    return out[0], out[1]


@lru_cache(2)
def _values(lower: bool) -> np.ndarray:
    """A fixed random 64-bit value for every byte; A-Z take those of a-z where lower is set."""
    values = np.random.default_rng(20).integers(1, _MASK, 256, np.uint64)
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


class RangeHash:
    """Hashes of any byte ranges of one array, from prefix sums: equal bytes, equal hash."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        bits = max(20, int(len(data)).bit_length())
        self.power, self.inverse = _powers(bits)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_values(lower)[data] * self.power[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def _word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of words in order, taken over about CHUNK_BYTES at once: prefix sums need many times the memory of their text."""
    out = np.zeros(len(start), np.uint64)
    first = 0
    while first < len(start):
        after = max(int(np.searchsorted(end, start[first] + CHUNK_BYTES)), first + 1)
        a, b = start[first], end[after - 1]
        out[first:after] = RangeHash(data[a:b], lower=True)(start[first:after] - a, end[first:after] - a)
        first = after
    return out


def words(texts: Texts, table: np.ndarray = SPACED) -> Words:
    """Words of every document, with A-Z read as a-z."""
    inside = np.zeros(len(texts.data) + 1, bool)
    inside[:-1] = table[texts.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    bounds = texts.offsets[:-1]
    begins[bounds] |= inside[bounds]
    start = np.flatnonzero(begins)
    # A word ends at the first byte outside, or where the next document begins.
    stops = ~inside
    stops[1:] &= inside[:-1]
    stops[0] = False
    cut = bounds[(bounds > 0)]
    stops[cut] |= inside[cut - 1]
    end = np.flatnonzero(stops)
    return Words(start, end, _word_hashes(texts.data, start, end), np.searchsorted(start, texts.offsets))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` words, and the index of its document.

    A document of fewer words, but not none, has one run: the whole sequence.
    """
    n = np.diff(found.offsets)
    runs = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    doc = np.repeat(np.arange(len(n)), runs)
    at = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + found.offsets[:-1][doc]
    length = np.minimum(n, size)[doc]
    out = length.astype(np.uint64)
    padded = np.concatenate([found.hash, np.zeros(size, np.uint64)])
    for k in range(size):
        word = np.where(k < length, padded[at + k], np.uint64(0))
        out = mix(out * np.uint64(_BASE) + word)
    return out, doc
