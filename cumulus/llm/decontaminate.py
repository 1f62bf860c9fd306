"""Finds passages of test items in documents and cuts them out.

An item's windows of ten consecutive words are the phrases looked for; an item
of fewer words is one phrase. Each batch of documents becomes an FM-index over
its words, in which all phrases are searched at once. Stretches that hold
words foreign to the items cannot match and stay out of the index.

The items are sent to the tasks as compressed text, in blocks of bounded size.
Phrases take some fifteen times as much memory as the text that they come from,
so a task derives those of one block at a time and searches them in all of its
documents at hand before it turns to the next.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm import spans as sp
from cumulus.llm.fm_index import FMIndex
from cumulus.llm.text import LETTERS, Texts, Words, as_texts, chunks, words

#: Words of a phrase.
WINDOW = 10
#: Bytes of item text searched at once.
BLOCK_BYTES = 8 << 20
#: Bytes of documents in one index.
SHARD_BYTES = 4 << 20


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases: word hashes at the right of each row, lengths, and the items that hold each."""

    hashes: np.ndarray
    lengths: np.ndarray
    item_of: np.ndarray
    items_from: np.ndarray
    items: list[str]


def phrases_of(ids: list[str], texts: list[str | None]) -> Phrases | None:
    """Phrases of some items; None if they have no words."""
    found = words(as_texts(pa.array(texts, pa.string())), LETTERS)
    names = sorted(set(ids))
    number = {name: i for i, name in enumerate(names)}
    rows, lengths, owner = [], [], []
    for i, name in enumerate(ids):
        own = found.hash[found.offsets[i] : found.offsets[i + 1]]
        size = min(WINDOW, len(own))
        if size:
            part = np.lib.stride_tricks.sliding_window_view(own, size)
            rows.append(np.pad(part, ((0, 0), (WINDOW - size, 0))))
            lengths.append(np.full(len(part), size))
            owner.append(np.full(len(part), number[name]))
    if not rows:
        return None
    table = np.column_stack([np.concatenate(lengths).astype(np.uint64), np.concatenate(rows)])
    distinct, which = np.unique(table, axis=0, return_inverse=True)
    pairs = np.unique(np.column_stack([which.ravel(), np.concatenate(owner)]), axis=0)
    return Phrases(distinct[:, 1:], distinct[:, 0].astype(np.int64), pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)), names)


@lru_cache(1)
def _phrases_in(block: bytes) -> Phrases | None:
    """Phrases of a sent block. The last ones are kept: with a single block, a worker derives them once."""
    return phrases_of(*pickle.loads(zlib.decompress(block)))


def _each(blocks: list[Broadcast]) -> Iterator[Phrases]:
    for block in blocks:
        if (phrases := _phrases_in(block.value)) is not None:
            yield phrases


def broadcast_items(items: DataFrame) -> list[Broadcast]:
    """All items, compressed, in blocks of about BLOCK_BYTES of text each.

    An item without an id takes part under the empty name.
    """
    context = items.sparkSession.sparkContext
    out: list[Broadcast] = []
    ids: list[str] = []
    texts: list[str] = []
    held = 0

    def send() -> None:
        if ids:
            out.append(context.broadcast(zlib.compress(pickle.dumps((ids, texts)), 1)))

    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    for row in rows.toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        held += len(row.text)
        if held >= BLOCK_BYTES:
            send()
            ids, texts, held = [], [], 0
    send()
    return out


def _occurrences(found: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Phrase number and first word of every occurrence in the documents."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    known = np.unique(phrases.hashes[np.arange(WINDOW) >= WINDOW - phrases.lengths[:, None]])
    at = np.minimum(np.searchsorted(known, found.hash), len(known) - 1)
    member = known[at] == found.hash
    # Runs of known words within a document; 1 parts the runs, symbols begin at 2.
    doc = found.doc()
    breaks = np.flatnonzero(np.concatenate([[True], ~member[1:] | ~member[:-1] | (doc[1:] != doc[:-1])]))
    size = np.diff(np.append(breaks, len(member)))
    keep = member[breaks] & (size >= phrases.lengths.min())
    breaks, size = breaks[keep], size[keep]
    if not len(breaks):
        return none
    offset = np.cumsum(size + 1) - (size + 1)
    position = np.arange(int((size + 1).sum())) - np.repeat(offset, size + 1) + np.repeat(breaks, size + 1)
    symbols = at[np.minimum(position, len(at) - 1)] + 2
    symbols[offset + size] = 1
    index = FMIndex(symbols, len(known) + 2)
    which, low, high = index.search(np.searchsorted(known, phrases.hashes) + 2, phrases.lengths)
    count = high - low
    rows = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    return np.repeat(which, count), position[index.locate(rows)]


def hits(texts: Texts, blocks: Iterable[Phrases]) -> tuple[Words, np.ndarray, list[set[str]]]:
    """Words of the documents, which of them are hit, and the items that occur in each document."""
    found = words(texts, LETTERS)
    change = np.zeros(len(found.hash) + 1, np.int64)
    items: list[set[str]] = [set() for _ in range(len(texts))]
    for phrases in blocks if len(found.hash) else []:
        which, first = _occurrences(found, phrases)
        np.add.at(change, first, 1)
        np.add.at(change, first + phrases.lengths[which], -1)
        pairs = np.unique(np.column_stack([np.searchsorted(found.offsets, first, "right") - 1, which]), axis=0)
        for doc, phrase in pairs.tolist():
            items[doc].update(phrases.items[i] for i in phrases.item_of[phrases.items_from[phrase] : phrases.items_from[phrase + 1]])
    return found, np.cumsum(change[:-1]) > 0, items


def overlap(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside an occurrence) and item_ids (sorted as strings).

    Words are runs of letters, A-Z read as a-z. NULL and empty texts have none.
    Items that repeat an id count as one item; items without words never occur.
    """
    blocks = broadcast_items(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, limit=SHARD_BYTES):
            found, hit, items_in = hits(texts, _each(blocks))
            total = np.concatenate([[0], np.cumsum(hit)])
            columns = [batch.column("doc_id"), pa.array(np.diff(found.offsets)), pa.array(np.diff(total[found.offsets])), pa.array([sorted(x) for x in items_in], pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_hit", "item_ids"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_hit long, item_ids array<string>")


def without_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents with every occurrence of an item's phrase cut from `text`.

    Overlapping occurrences are removed as one span, from the first letter of
    its first word to the last of its last. All rows and columns stay; `n_chars`,
    if there is one, is counted anew, and a NULL text stays NULL.
    """
    blocks = broadcast_items(items)
    names = documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, limit=SHARD_BYTES):
            found, hit, _ = hits(texts, _each(blocks))
            total = np.concatenate([[0], np.cumsum(hit)])
            clean = batch.column("text").to_pylist()
            for i in np.flatnonzero(np.diff(total[found.offsets])):
                own = slice(found.offsets[i], found.offsets[i + 1])
                base = texts.offsets[i]
                # A hit word's span reaches to the next word if that is hit too.
                following = np.append(hit[own][1:], False)
                end = np.where(following, np.append(found.start[own][1:], 0), found.end[own])
                a, b = sp.merged(found.start[own][hit[own]] - base, end[hit[own]] - base)
                clean[i] = sp.without(texts.raw(i), a, b).decode()
            new = {"text": pa.array(clean, pa.large_string())}
            if "n_chars" in names:
                new["n_chars"] = pa.array([None if t is None else len(t) for t in clean], pa.int64())
            yield sp.replaced(batch, new)

    return documents.mapInArrow(run, documents.schema)
