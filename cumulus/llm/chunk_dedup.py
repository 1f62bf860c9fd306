"""Removes repeated passages: texts are cut where their own content says so, and equal chunks lead to equal passages.

A gear rolling hash over the last 16 bytes picks the cuts: the lowest hash of
its surroundings, between words where there are any. A cut depends on nearby
bytes of its document alone, so text before a passage moves its chunks but does
not change them. The first copy of a chunk (smallest doc_id, then position)
stays. Later copies are extended byte by byte as far as the text around them
agrees with that around the first copy, and go where they form a run of at least
`MIN_BYTES`, so that a chance repetition of a phrase stays in place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm import spans as sp
from cumulus.llm.keys import with_keys
from cumulus.llm.text import Texts, as_texts, chunks

#: Bytes that the hash at a cut covers.
HASHED = 16
#: A cut has the lowest hash of this many bytes on either side: chunks are about twice as long.
REACH = 28
#: After this many bytes without white space, cuts may lie between any two characters.
GAPLESS = 32
#: Later copies are removed where they form a run of this many bytes.
MIN_BYTES = 100

_GEAR = np.random.default_rng(64).integers(0, 1 << 32, 256, np.uint64).astype(np.uint32)
_GAP = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def gear_hash(data: np.ndarray) -> np.ndarray:
    """Gear hash h = 2h + gear[byte] over the last 16 bytes, at every byte."""
    h = _GEAR[data]
    for span in (1, 2, 4, 8):
        h[span:] = h[span:] + (h[:-span] << np.uint32(span))
    return h


def cuts(texts: Texts) -> np.ndarray:
    """Positions where a chunk begins, the first byte of every document that is not empty included.

    Texts below MIN_BYTES are one chunk.
    """
    size = np.diff(texts.offsets)
    at = np.arange(1, len(texts.data))
    gap = _GAP[texts.data]
    seen = np.concatenate([[0], np.cumsum(gap)])
    between = (texts.data[1:] & 0xC0) != 0x80
    at = at[gap[:-1] | between & (seen[at] == seen[np.maximum(at - GAPLESS, 0)])]
    doc = np.searchsorted(texts.offsets, at, "right") - 1
    # What the hash and the search for gaps cover lies within the document.
    inside = (at - texts.offsets[doc] >= np.where(gap[at - 1], HASHED, GAPLESS)) & (size[doc] >= MIN_BYTES)
    at, doc = at[inside], doc[inside]
    value = gear_hash(texts.data)[at - 1]
    # Documents lie too far apart here to see each other.
    place = at + doc * (REACH + 1)
    lowest = np.ones(len(at), bool)
    for k in range(1, REACH + 1):
        near = place[k:] - place[:-k] <= REACH
        if not near.any():
            break
        lowest[k:] &= ~near | (value[k:] < value[:-k])
        lowest[:-k] &= ~near | (value[:-k] <= value[k:])
    return np.union1d(at[lowest], texts.offsets[:-1][size > 0])


def text_chunks(documents: DataFrame) -> DataFrame:
    """Every chunk as doc_id, start, end (bytes), the lengths of the chunks before and after it, and a 128-bit digest in two columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            start = cuts(texts)
            end = np.append(start[1:], len(texts.data))[: len(start)]
            doc = np.searchsorted(texts.offsets, start, "right") - 1
            raw = texts.data.tobytes()
            # A short text is equal to other whole texts only, not to a part of one.
            kind = np.where(np.diff(texts.offsets)[doc] < MIN_BYTES, b"whole", b"part").tolist()
            digest = b"".join(hashlib.blake2b(raw[a:b], digest_size=16, person=k).digest() for a, b, k in zip(start.tolist(), end.tolist(), kind))
            high, low = np.frombuffer(digest, np.int64).reshape(-1, 2).T if len(start) else (np.zeros(0, np.int64),) * 2
            same = doc[1:] == doc[:-1]
            before, after = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
            before[1:], after[:-1] = (end - start)[:-1] * same, (end - start)[1:] * same
            base = texts.offsets[doc]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), *(pa.array(x.astype(np.int32)) for x in (start - base, end - base, before, after)), pa.array(high), pa.array(low)],
                ["doc_id", "start", "end", "before", "after", "high", "low"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, start int, end int, before int, after int, high long, low long")


def later_copies(documents: DataFrame) -> DataFrame:
    """Chunks that stand earlier in the corpus as well, with the text around their first copy.

    Columns: doc_id, start, end, and left and right: the bytes next to the first
    copy, as many as may agree. They are NULL where the next chunk is a later
    copy itself.
    """
    found = text_chunks(documents)
    first = found.groupBy("high", "low").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    later = F.struct("doc_id", "start") > F.col("first")
    copies = found.join(first.drop("copies"), ["high", "low"]).where(later)
    earlier, further = (Window.partitionBy("doc_id").orderBy(o).rangeBetween(Window.unboundedPreceding, -1) for o in (F.asc("start"), F.desc("start")))
    # Text that agrees beyond the next chunk and what its cut depends on would make that chunk a copy.
    reach = lambda size, touches: F.when((F.col(size) > 0) & ~F.coalesce(touches, F.lit(False)), F.col(size) + REACH + GAPLESS + HASHED).otherwise(0)
    copies = copies.select(
        "doc_id", "start", "end",
        F.col("first.doc_id").alias("source"), F.col("first.start").alias("at"),
        reach("before", F.max("end").over(earlier) >= F.col("start")).alias("before"),
        reach("after", F.min("start").over(further) <= F.col("end")).alias("after"),
    ).checkpoint()
    open_ended = (F.col("before") > 0) | (F.col("after") > 0)
    asked = copies.where(open_ended).groupBy("source", "at").agg(F.max(F.col("end") - F.col("start")).alias("size"), F.max("before").alias("before"), F.max("after").alias("after"))
    asked = asked.groupBy(F.col("source").alias("doc_id")).agg(F.collect_list(F.struct("at", "size", "before", "after")).alias("asked"))
    sources = with_keys(documents.select("doc_id", "text"), copies.where(open_ended).select(F.col("source").alias("doc_id")).distinct(), "doc_id")
    around = sources.join(asked, "doc_id").mapInArrow(_surroundings, "source long, at int, left binary, right binary")
    extended = copies.where(open_ended).join(around, ["source", "at"]).select("doc_id", "start", "end", "left", "right")
    return copies.where(~open_ended).select("doc_id", "start", "end", F.lit(None).cast("binary").alias("left"), F.lit(None).cast("binary").alias("right")).unionByName(extended)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes before and after the chunks that are asked for."""
    for batch in batches:
        texts, out = as_texts(batch.column("text")), []
        for i, (doc, asked) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("asked").to_pylist())):
            raw = texts.raw(i)
            for p in asked:
                end = p["at"] + p["size"]
                out.append((doc, p["at"], raw[max(p["at"] - p["before"], 0) : p["at"]], raw[end : end + p["after"]]))
        columns = list(zip(*out)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.binary(), pa.binary()))], ["source", "at", "left", "right"])


def _agreeing(a: bytes, b: bytes) -> int:
    """Length of the common beginning."""
    size = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)) if size else ()
    return int(differ[0]) if len(differ) else size


def extended(raw: bytes, start: int, end: int, left: bytes | None, right: bytes | None) -> tuple[int, int]:
    """The span with what agrees with `left` and `right` on its sides, in whole words or, where gaps are rare, characters."""
    if left:
        first = start - _agreeing(raw[max(start - len(left), 0) : start][::-1], left[::-1])
        near = range(first, min(first + GAPLESS, start) + 1)
        character = next(i for i in range(first, start + 1) if raw[i] & 0xC0 != 0x80)
        start = next((i for i in near if i == 0 or _GAP[raw[i - 1]]), character)
    if right:
        last = end + _agreeing(raw[end : end + len(right)], right)
        near = range(last, max(last - GAPLESS, end) - 1, -1)
        bound = lambda i: i == len(raw) or _GAP[raw[i - 1]] or _GAP[raw[i]]
        character = next(i for i in range(last, end - 1, -1) if i == len(raw) or raw[i] & 0xC0 != 0x80)
        end = next((i for i in near if bound(i)), character)
    return start, end


def _shortened(text: str, copies: list[dict]) -> str:
    """The text without the runs of later copies that are long enough; a short text is a copy as a whole."""
    raw = text.encode()
    start, end = sp.merged(*np.array([extended(raw, *(c[k] for k in ("start", "end", "left", "right"))) for c in copies]).T)
    long = end - start >= min(MIN_BYTES, len(raw))
    return sp.without(raw, start[long], end[long]).decode()


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents with later copies of passages cut from `text`.

    One row comes back for each row that went in, with the same columns;
    `n_chars`, if there is one, is counted anew. A whole copy of an earlier
    document becomes an empty text; a NULL text stays NULL. Rows that repeat a
    doc_id count as one document.
    """
    schema = documents.schema
    # No column of the documents is as long as all their names together.
    spans = "copies_" + "".join(schema.names)
    copies = later_copies(documents).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "left", "right")).alias(spans))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in chunks(batches):
            pairs = zip(batch.column("text").to_pylist(), batch.column(spans).to_pylist())
            texts = [_shortened(text, found) if text and found else text for text, found in pairs]
            new = {"text": pa.array(texts, pa.large_string())}
            if "n_chars" in schema.names:
                new["n_chars"] = pa.array([None if t is None else len(t) for t in texts], pa.int64())
            yield sp.replaced(batch.select(schema.names), new)

    return documents.join(copies, "doc_id", "left").select(*schema.names, spans).mapInArrow(run, schema)
