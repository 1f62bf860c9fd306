"""Quartile bucket digests: short fingerprints whose difference follows the difference of the texts.

Byte triplets within four neighbouring bytes are hashed into 256 buckets. Each
bucket is written as the quartile its count falls into, after a logarithmic
code for the length. Two digests differ by a bounded score.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.text import CHUNK_BYTES

BUCKETS = 256
#: Offsets of the bytes of a triplet after its first.
TRIPLETS = ((1, 2), (1, 3), (2, 3))
#: Mean score of a bucket between unrelated digests; likeness is 0 from there on.
UNRELATED = 1.625

_TABLES = np.random.default_rng(256).integers(0, 1 << 32, (len(TRIPLETS), 3, 256), np.uint64).astype(np.uint32)


def codes(texts: list[bytes]) -> np.ndarray:
    """One row per text: the length code, then the quartile (0-3) of every bucket."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.repeat(np.cumsum(lengths), lengths)
    counts = np.zeros(len(texts) * BUCKETS, np.int64)
    base = np.repeat(np.arange(len(texts)) * BUCKETS, lengths)
    for (second, third), (a, b, c) in zip(TRIPLETS, _TABLES):
        size = len(data) - third
        if size <= 0:
            continue
        bucket = (a[data[:size]] ^ b[data[second : second + size]] ^ c[data[third:]]) * np.uint32(0x9E3779B1) >> np.uint32(24)
        inside = np.arange(third, third + size) < ends[:size]
        counts += np.bincount((base[:size] + bucket)[inside], minlength=len(counts))
    counts = counts.reshape(-1, BUCKETS)
    ordered = np.sort(counts, axis=1)
    quartiles = ordered[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    code = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2)
    return np.column_stack([np.minimum(np.round(8 * np.log2(lengths + 1)), 255), code]).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal digests, 0 for those as different as chance makes them."""
    apart = np.abs(a[:, 1:].astype(np.int64) - b[:, 1:])
    buckets = np.where(apart == 3, 6, apart).sum(axis=1)
    # A doubling of the length counts as much as four buckets out of place.
    length = np.minimum(np.abs(a[:, 0].astype(np.int64) - b[:, 0]) // 2, BUCKETS // 4)
    return np.clip(1 - (buckets + length) / (BUCKETS * UNRELATED), 0, 1)


def as_text(code: np.ndarray) -> list[str]:
    """Digests as hexadecimal text: two digits of length, then two bits a bucket."""
    four = code[:, 1:].reshape(len(code), -1, 4)
    packed = four[:, :, 0] << 6 | four[:, :, 1] << 4 | four[:, :, 2] << 2 | four[:, :, 3]
    return [bytes(row).hex() for row in np.column_stack([code[:, 0], packed])]


_RESULT = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_SCHEMA = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, edge string"


def _compared(ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
    """Fingerprints of documents, of their edited texts, and of the documents that follow."""
    edited = [t[: len(t) - len(t) // 2] + f[: len(t) // 2] for t, f in zip(texts, following)]
    raw = [t.encode() for t in edited]
    own, changed, after = (codes(x) for x in ([t.encode() for t in texts], raw, [f.encode() for f in following]))
    columns = [
        pa.array(ids, pa.int64()),
        pa.array([len(t) for t in texts], pa.int64()),
        pa.array([hashlib.sha256(x).hexdigest() for x in raw], pa.string()),
        pa.array(as_text(own), pa.string()),
        pa.array(as_text(changed), pa.string()),
        pa.array(likeness(own, changed), pa.float64()),
        pa.array(likeness(own, after), pa.float64()),
        pa.nulls(len(ids), pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, [*_RESULT, "edge"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares every row of a sorted partition with the next; its first and last text go out as edges."""
    edge = lambda i, text: pa.RecordBatch.from_arrays([pa.array([i], pa.int64()), *(pa.nulls(1, k) for k in (pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())), pa.array([text], pa.string())], [*_RESULT, "edge"])
    ids: list = []
    texts: list[str] = []
    held, began = 0, False
    for batch in batches:
        for i, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            text = text or ""
            if not began:
                yield edge(i, text)
                began = True
            ids.append(i)
            texts.append(text)
            held += len(text)
            if held >= CHUNK_BYTES and len(ids) > 1:
                yield _compared(ids[:-1], texts[:-1], texts[1:])
                ids, texts, held = ids[-1:], texts[-1:], len(text)
    if len(ids) > 1:
        yield _compared(ids[:-1], texts[:-1], texts[1:])
    if began:
        yield edge(ids[-1], texts[-1])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last document of each partition with the first of the next; after the last comes the first."""
    rows = [row for batch in batches for row in zip(batch.column("doc_id").to_pylist(), batch.column("edge").to_pylist())]
    for k in range(1, len(rows), 2):
        yield _compared([rows[k][0]], [rows[k][1]], [rows[(k + 1) % len(rows)][1]])


def fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint of every text, of its edited text, and how near both and the next document are.

    The edited text has its second half (in code points, rounded down) replaced
    by the beginning of the next document in doc_id order; the first follows the
    last. Columns: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next. NULL counts as empty; equal
    texts have equal fingerprints.

    Documents are dealt out in ranges of doc_id and compared inside them. Only
    two texts per range, its ends, are brought together in one task.
    """
    ordered = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    done = ordered.mapInArrow(_neighbours, _SCHEMA).checkpoint()
    # A partition of one document sends it out twice, as first and as last.
    edges = done.where("edge IS NOT NULL").select("doc_id", "edge").repartition(1).sortWithinPartitions("doc_id", "edge")
    return done.where("edge IS NULL").unionByName(edges.mapInArrow(_edges, _SCHEMA)).drop("edge")
