"""Hashed text features of documents, and linear models over them.

A document's features are the words it holds (A-Z read as a-z), their first
four and five bytes, which inflected words share, and how much of it has a
certain shape: words that end or begin alike in letters, capitals,
digits or signs, and how often its words repeat. Each is a number below 2^BITS;
a feature is there or not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.text import LETTERS, SPACED, RangeHash, Texts, chunks, mix, words

BITS = 20

_SHAPE = np.arange(256, dtype=np.uint64)
_SHAPE[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = ord("a")
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class Features:
    """Feature numbers of consecutive documents; document i has index[offsets[i]:offsets[i + 1]]."""

    index: np.ndarray
    offsets: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the weights of each document's features."""
        total = np.concatenate([[0.0], np.cumsum(weights[self.index])])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def spread(self, values: np.ndarray, size: int) -> np.ndarray:
        """For each feature, the sum of `values` over the documents that have it."""
        return np.bincount(self.index, np.repeat(values, np.diff(self.offsets)), size)

    def take(self, rows: np.ndarray) -> Features:
        parts = [self.index[self.offsets[i] : self.offsets[i + 1]] for i in rows]
        return Features(np.concatenate([np.zeros(0, self.index.dtype), *parts]), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64))

    def only(self, known: np.ndarray) -> Features:
        """The features among `known` (sorted), as their places there."""
        place = np.minimum(np.searchsorted(known, self.index), max(len(known) - 1, 0))
        kept = known[place] == self.index if len(known) else np.zeros(len(self.index), bool)
        return Features(place[kept], np.concatenate([[0], np.cumsum(kept)])[self.offsets])


def _distinct(doc: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (document, value) pairs and their counts; values are below 2^40."""
    key = np.sort(doc.astype(np.uint64) << np.uint64(40) | value)
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    key, count = key[first], np.diff(np.append(first, len(key)))
    return (key >> np.uint64(40)).astype(np.int64), key & np.uint64((1 << 40) - 1), count


def features(texts: Texts) -> Features:
    """Features of every document of a batch; an empty text has none."""
    letters = words(texts, LETTERS)
    doc, word, _ = _distinct(letters.doc(), letters.hash >> np.uint64(24))
    digest, owners, stems = RangeHash(texts.data, lower=True), [], []
    for size in (4, 5):
        longer = np.flatnonzero(letters.end - letters.start > size)
        owners.append(letters.doc()[longer])
        stems.append(mix(digest(letters.start[longer], letters.start[longer] + size) + np.uint64(size)))
    spaced = words(texts, SPACED)
    total = np.maximum(np.diff(spaced.offsets), 1)
    tail = _SHAPE[texts.data[np.maximum(spaced.end - 2, spaced.start)]] << np.uint64(8) | _SHAPE[texts.data[spaced.end - 1]]
    owner, shape, count = _distinct(spaced.doc(), _SHAPE[texts.data[spaced.start]] << np.uint64(16) | tail)
    # The share of words with a shape counts in steps of a factor of two.
    level = np.floor(np.log2(count / total[owner]) + 8).clip(0).astype(np.uint64)
    filled = np.flatnonzero(np.diff(letters.offsets))
    fresh = np.bincount(doc, minlength=len(texts))[filled] / np.diff(letters.offsets)[filled]
    step = np.floor(fresh * 10).astype(np.uint64)
    everything = np.concatenate([*stems, mix(word), mix(shape << np.uint64(8) | level | np.uint64(1 << 41)), mix(step | np.uint64(1 << 42))]) >> np.uint64(64 - BITS)
    docs, index, _ = _distinct(np.concatenate([*owners, doc, owner, filled]), everything)
    return Features(index.astype(np.int32), np.searchsorted(docs, np.arange(len(texts) + 1)))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of all documents, kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def first_by_hash(rows: DataFrame, size: int) -> DataFrame:
    """A fixed random sample of rows with distinct doc_ids, `size` or all if fewer: those with the lowest hashes.

    Hashes are spread evenly, so nearly all rows are above the last one taken
    and stay where they are; only a little over `size` rows are sorted.
    """
    digest = F.xxhash64("doc_id", F.lit(7))
    # The count is within a few percent; twice the size leaves room for that and for chance.
    share = (2 * size + 100) / max(rows.agg(F.approx_count_distinct("doc_id")).first()[0], 1)
    if share < 1:
        rows = rows.where(digest < F.lit(int((share - 0.5) * 2**64)))
    return rows.where("doc_id IS NOT NULL").orderBy(digest, "doc_id").limit(size)


def gathered(documents: DataFrame, chosen: DataFrame) -> tuple[Features, np.ndarray]:
    """Features and mark of the chosen documents (doc_id, mark), on the driver.

    `chosen` is a sample of bounded size, and so is what comes back.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            found = features(texts)
            rows = [found.index[a:b].tobytes() for a, b in zip(found.offsets[:-1], found.offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("mark"), pa.array(rows, pa.binary())], ["doc_id", "mark", "found"])

    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "mark", "text")
    # Sorted, so that training sees one order whatever the partitions are.
    table = rows.mapInArrow(run, "doc_id long, mark int, found binary").toArrow().sort_by([("doc_id", "ascending"), ("mark", "ascending")])
    parts = [np.frombuffer(x, np.int32) for x in table.column("found").to_pylist()]
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    return Features(np.concatenate([np.zeros(0, np.int32), *parts]), offsets), np.asarray(table.column("mark").combine_chunks()).astype(np.int64)


def scored(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Sum of feature weights of every document: doc_id, total. NULL counts as empty."""
    sent = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(features(texts).sums(sent.value.astype(np.float64)))], ["doc_id", "total"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, total double")


class Adam:
    """Step sizes of gradient descent, per parameter."""

    def __init__(self, size: int, rate: float):
        self.rate, self.step = rate, 0
        self.mean, self.square = np.zeros(size), np.zeros(size)

    def __call__(self, gradient: np.ndarray) -> np.ndarray:
        self.step += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient**2 - self.square)
        return self.rate * (self.mean / (1 - 0.9**self.step)) / (np.sqrt(self.square / (1 - 0.99**self.step)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
