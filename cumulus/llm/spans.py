"""Byte spans of documents: joining them to the texts and taking them out."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of spans as disjoint runs in order; touching spans join."""
    if not len(start):
        return start, end
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.concatenate([[True], start[1:] > end[:-1]])
    first = np.flatnonzero(new)
    return start[first], end[np.append(first[1:], len(start)) - 1]


def without(data: bytes, start: Iterable[int], end: Iterable[int]) -> bytes:
    """The bytes outside the given disjoint, ordered spans."""
    kept, at = [], 0
    for a, b in zip(start, end):
        kept.append(data[at:a])
        at = b
    kept.append(data[at:])
    return b"".join(kept)


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Adds column `spans` (array of start, end; NULL if none) to documents, joined on doc_id.

    `spans` has one row per span; a document's spans are bounded by its text.
    """
    per_document = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return documents.join(per_document, "doc_id", "left")


def span_arrays(column: pa.Array) -> Callable[[int], tuple[np.ndarray, np.ndarray]]:
    """Reads an array column of (start, end) structs: row number to two arrays."""
    values = column.flatten()
    start, end = (np.asarray(values.field(k)) for k in (0, 1))
    lengths = np.asarray(column.value_lengths().fill_null(0))
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return lambda i: (start[offsets[i] : offsets[i + 1]], end[offsets[i] : offsets[i + 1]])


def replaced(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with the named columns exchanged, in their place and type."""
    arrays = [columns[n].cast(batch.schema.field(n).type) if n in columns else batch.column(n) for n in batch.schema.names]
    return pa.RecordBatch.from_arrays(arrays, schema=batch.schema)


SPAN = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
