"""Finds every byte covered by a long string that occurs more than once in the corpus.

Suffix arrays need all occurrences of a string in one shard. Each window of
`length` bytes is therefore filed under its anchor: the smallest of the hashes
of its 32-byte runs. Equal windows have equal anchors, so each shard can be
searched alone and nothing is missed. Neighbouring windows mostly share their
anchor and travel as one piece.

1. Every document lists its pieces as hashes, without text.
2. Pieces whose anchor occurs once hold no repeated window and are dropped.
3. Pieces that occur twice as a whole are repeated from end to end.
4. Only the others, where copies begin, end or differ, are fetched as text,
   dealt out by anchor, sorted by induced sorting and compared with their
   neighbours by common prefixes.
5. An anchor with more text than one task should sort, such as a notice that
   many documents go on from in their own way, is not sorted: its windows are
   counted by hash, over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm import spans as sp
from cumulus.llm.keys import with_keys
from cumulus.llm.suffixes import common_prefixes, suffix_array
from cumulus.llm.text import RangeHash, Texts, as_texts, chunks

#: Length of the runs that serve as anchors; longer than most stock phrases, which many documents share.
ANCHOR = 64
#: Bytes of text sorted at once; the pieces of one anchor stay together.
SHARD_BYTES = 1 << 20
#: Anchors with more bytes of different pieces than this are searched by window.
SORTED_BYTES = 1 << 22


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def pieces_of(texts, length: int) -> tuple[np.ndarray, ...]:
    """Document, start, end, anchor hash and content hash of every piece of a batch.

    A piece is the text under consecutive windows with the same anchor position.
    """
    size = len(texts.data)
    none = np.zeros(0, np.int64)
    if size < length:
        return none, none, none, none, none
    digest = RangeHash(texts.data)
    at = np.arange(size - ANCHOR + 1)
    bits = np.uint64(int(size).bit_length())
    # The position in the low bits makes the leftmost of equal hashes win.
    runs = (digest(at, at + ANCHOR) >> bits << bits) | at.astype(np.uint64)
    anchor = _sliding_minimum(runs, length - ANCHOR + 1)
    doc_end = np.repeat(texts.offsets[1:], np.diff(texts.offsets))
    window = np.arange(len(anchor))
    inside = window + length <= doc_end[: len(anchor)]
    window, anchor = window[inside], (anchor & ((np.uint64(1) << bits) - np.uint64(1)))[inside].astype(np.int64)
    if not len(window):
        return none, none, none, none, none
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1] + 1)])
    first = np.flatnonzero(new)
    start = window[first]
    end = window[np.append(first[1:], len(window)) - 1] + length
    anchor = anchor[first]
    doc = np.searchsorted(texts.offsets, start, "right") - 1
    base = texts.offsets[doc]
    return doc, start - base, end - base, digest(anchor, anchor + ANCHOR).view(np.int64), digest(start, end).view(np.int64)


def _pieces(documents: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            doc, start, end, anchor, content = pieces_of(texts, length)
            ids = batch.column("doc_id").take(pa.array(doc))
            yield pa.RecordBatch.from_arrays([ids, pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(anchor), pa.array(content)], ["doc_id", "start", "end", "anchor", "content"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, start int, end int, anchor long, content long")


def repeated_in(pieces: list[bytes], length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each piece, the spans covered by strings of `length` bytes that start twice among all pieces."""
    # 0xFF occurs in no UTF-8 text; a window that would reach over it is no window.
    text = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8)
    shared = common_prefixes(text, suffix_array(text), length, length)
    out, at = [], 0
    for piece in pieces:
        hits = np.flatnonzero(shared[at : at + max(len(piece) - length + 1, 0)] >= length)
        out.append(sp.merged(hits, hits + length))
        at += len(piece) + 1
    return out


def repeated_spans(documents: DataFrame, length: int = 200) -> DataFrame:
    """Spans (doc_id, start, end in UTF-8 bytes) covered by strings of `length` bytes that start elsewhere too.

    "Elsewhere" is any other position of any document, the same one included;
    matches do not cross documents. Spans of one document may overlap. NULL and
    shorter texts have none. `doc_id` is the only other column read.
    """
    documents = documents.select("doc_id", "text")
    pieces = _pieces(documents, length)
    common = pieces.groupBy("anchor").count().where("count > 1").select("anchor")
    close = pieces.join(common, "anchor").checkpoint()
    counted = close.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "end")).alias("one"))
    whole = close.join(counted.where("copies > 1").select("anchor", "content"), ["anchor", "content"]).select("doc_id", "start", "end")
    # One copy of every distinct piece, where an anchor has several.
    size = F.sum(F.col("one.end") - F.col("one.start"))
    several = counted.groupBy("anchor").agg(F.count("*").alias("pieces"), (size > SORTED_BYTES).alias("large")).where("pieces > 1").select("anchor", "large")
    piece = F.struct("one.start", "one.end", "anchor", F.expr("copies > 1").alias("known")).alias("piece")
    distinct = counted.join(several, "anchor").select("one.doc_id", "large", piece).checkpoint()
    fetched = _fetched(documents, distinct.where("NOT large"))
    partial = fetched.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(lambda b: _search(b, length), sp.SPAN)
    found = whole.unionByName(partial)
    large = distinct.where("large")
    return found if large.isEmpty() else found.unionByName(_by_window(_fetched(documents, large), length))


def _fetched(documents: DataFrame, distinct: DataFrame) -> DataFrame:
    """The text of pieces: anchor, doc_id, start, known, piece."""
    wanted = distinct.groupBy("doc_id").agg(F.collect_list("piece").alias("pieces"))
    return documents.join(wanted, "doc_id", "left").select("doc_id", "text", "pieces").mapInArrow(_fetch, "anchor long, doc_id long, start int, known boolean, piece binary")


def _by_window(fetched: DataFrame, length: int) -> DataFrame:
    """Spans of the windows of `length` bytes that occur twice among all pieces, by their hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Pieces may begin and end within a character.
            pieces = batch.column("piece").to_pylist()
            texts = Texts(np.frombuffer(b"".join(pieces), np.uint8), np.cumsum([0, *map(len, pieces)]))
            windows = np.maximum(np.diff(texts.offsets) - length + 1, 0)
            row = np.repeat(np.arange(len(texts)), windows)
            inner = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            at = texts.offsets[row] + inner
            start = np.asarray(batch.column("start"))[row] + inner
            hashes = RangeHash(texts.data)(at, at + length).view(np.int64)
            doc, known = (batch.column(name).take(pa.array(row)) for name in ("doc_id", "known"))
            yield pa.RecordBatch.from_arrays([pa.array(hashes), doc, pa.array(start.astype(np.int32)), known], ["window", "doc_id", "start", "known"])

    windows = fetched.mapInArrow(run, "window long, doc_id long, start int, known boolean")
    repeated = windows.groupBy("window").count().where("count > 1").select("window")
    return with_keys(windows.where("NOT known"), repeated, "window").select("doc_id", "start", (F.col("start") + length).cast("int").alias("end"))


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wanted = batch.column("pieces")
        rows = np.flatnonzero(np.asarray(wanted.is_valid()))
        if not len(rows):
            continue
        part = batch.take(pa.array(rows))
        texts = as_texts(part.column("text"))
        out = []
        for i, (doc, pieces) in enumerate(zip(part.column("doc_id").to_pylist(), part.column("pieces").to_pylist())):
            raw = texts.raw(i)
            out += [(p["anchor"], doc, p["start"], p["known"], raw[p["start"] : p["end"]]) for p in pieces]
        columns = list(zip(*out))
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "doc_id", "start", "known", "piece"])


def _search(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Collects whole anchors into shards of about SHARD_BYTES and searches each."""
    rows: list[tuple] = []
    held = 0

    def found() -> pa.RecordBatch:
        doc, start, end = [], [], []
        for (_, d, at, known, _), (a, b) in zip(rows, repeated_in([r[4] for r in rows], length)):
            if not known:
                doc += [d] * len(a)
                start.append(a + at)
                end.append(b + at)
        join = lambda x: np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(join(start)), pa.array(join(end))], ["doc_id", "start", "end"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if held >= SHARD_BYTES and row[0] != rows[-1][0]:
                yield found()
                rows, held = [], 0
            rows.append(row)
            held += len(row[4])
    if rows:
        yield found()


def remaining(documents: DataFrame, length: int = 200) -> DataFrame:
    """Per document: size in bytes, bytes and runs removed, and the SHA-256 of what remains.

    Columns: doc_id, n_bytes, n_removed, n_spans, kept_sha256. NULL counts as empty.
    """
    joined = sp.with_spans(documents.select("doc_id", "text"), repeated_spans(documents, length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = as_texts(batch.column("text")), sp.span_arrays(batch.column("spans"))
            out = []
            for i in range(len(texts)):
                raw = texts.raw(i)
                start, end = sp.merged(*found(i))
                out.append((len(raw), int((end - start).sum()), len(start), hashlib.sha256(sp.without(raw, start, end)).hexdigest()))
            n, removed, runs, digest = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(digest, pa.string())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return joined.select("doc_id", "text", "spans").mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
