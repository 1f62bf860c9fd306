"""Exact answers to a stated set of queries from all vectors of a table.

Vectors are dealt to shards of bounded size, queries to parts of bounded size,
and each shard meets each part in one task. A query first searches one shard.
The score of its last answer there travels with it to all shards, so these
return only what can still be among the best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most vectors of a shard, about, and most queries that meet it at once.
SHARD_ROWS = PART_QUERIES = 1 << 17
#: Fewest vectors for which a shard is worth while.
LEAST_ROWS = 1 << 11
#: No score lies outside these bounds.
LOWEST, HIGHEST = -(1 << 62), 1 << 62


def whole_components(column: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors take part, and their components times `scale`, rounded down.

    NULL vectors, those with a NULL or non-finite component and those so long
    that a score would not fit into 64 bits take no part. Shorter vectors
    continue with zeros.
    """
    n = np.asarray(column.value_lengths().fill_null(0)).astype(np.int64)
    values = np.floor(scale * column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False))
    row = np.repeat(np.arange(len(n)), n)
    length = np.bincount(row, np.square(np.where(np.isfinite(values), values, np.inf)), len(n))
    valid = np.asarray(column.is_valid()) & (length < HIGHEST)
    place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    out = np.zeros((len(n), n[valid].max(initial=0)), np.int64)
    used = valid[row]
    out[row[used], place[used]] = values[used]
    return valid, out[valid]


@dataclass(frozen=True)
class Vectors:
    """Vectors of whole numbers: rows of shard, vec_id, label and packed components."""

    rows: DataFrame
    shards: int
    dims: int
    width: str


def whole_vectors(table: DataFrame, scale: int, label: str | None = None) -> Vectors:
    """The vectors of a table (vec_id, embedding) as whole numbers; with `label`, rows without one take no part."""
    held = table.select(F.col("vec_id").cast("long"), (F.col(label) if label else F.lit(0)).cast("long").alias("label"), "embedding").where("vec_id IS NOT NULL AND label IS NOT NULL")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            valid, components = whole_components(batch.column("embedding"), scale)
            reach = max(abs(int(components.min(initial=0))), int(components.max(initial=0)))
            yield pa.RecordBatch.from_pydict({"n": [int(valid.sum())], "dims": [components.shape[1]], "reach": [reach]})

    n, dims, reach = held.mapInArrow(measure, "n long, dims long, reach long").agg(F.sum("n"), F.max("dims"), F.max("reach")).first()
    n, dims, reach = n or 0, dims or 0, reach or 0
    width = next(w for w in ("int16", "int32", "int64") if reach <= np.iinfo(w).max)
    parallel = table.sparkSession.sparkContext.defaultParallelism
    shards = max(1, -(-n // SHARD_ROWS), min(parallel, n // LEAST_ROWS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            valid, components = whole_components(batch.column("embedding"), scale)
            padded = np.zeros((len(components), dims), width)
            padded[:, : components.shape[1]] = components
            kept = batch.select(["vec_id", "label"]).filter(pa.array(valid))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array([v.tobytes() for v in padded], pa.binary())], ["vec_id", "label", "vector"])

    packed = held.mapInArrow(pack, "vec_id long, label long, vector binary")
    return Vectors(packed.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")), shards, dims, width)


def queries(vectors: Vectors, chosen: Column) -> DataFrame:
    """The chosen vectors as queries: query_id, label, vector. Of rows that repeat a vec_id, the greatest counts."""
    found = vectors.rows.where(chosen).groupBy("vec_id").agg(F.max(F.struct("vector", "label")).alias("v"))
    return found.select(F.col("vec_id").alias("query_id"), "v.label", "v.vector")


@dataclass(frozen=True)
class Shard:
    """Vectors that meet in one task."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


@dataclass(frozen=True)
class Asked:
    """Queries of one task: each asks for the vectors with scores from `low` to `high`."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


#: Finds the best vectors of a shard for each query: index of the query, vec_id, score.
Search = Callable[[Shard, Asked], tuple[np.ndarray, np.ndarray, np.ndarray]]


def exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest number type in which all inner products of rows of `a` and `b` are exact."""
    length = [float(np.sqrt(np.square(x.astype(np.float64)).sum(axis=1).max(initial=0))) for x in (a, b)]
    reach = 1.01 * length[0] * length[1]
    return np.float32 if reach < 1 << 24 else np.float64 if reach < 1 << 53 else np.int64


def first_of_each(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores of each query, ties by smaller id; sorted by query."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], ids[kept], scores[kept]


def best(vectors: Vectors, asked: DataFrame, search: Search, k: int) -> DataFrame:
    """The k highest scores of every query: query_id, slot, rank (from 1), vec_id, score.

    `asked` has query_id, slot (tells several questions of one query apart),
    label, vector, low and high.
    """

    dims, width = vectors.dims, vectors.width

    def unpacked(table: pa.Table, *names: str) -> Iterator[np.ndarray]:
        for name in names:
            column = table.column(name)
            yield np.frombuffer(b"".join(column.to_pylist()), width).reshape(len(column), dims) if name == "vector" else column.to_numpy()

    def meet(rows: pa.Table, questions: pa.Table) -> pa.Table:
        shard = Shard(*unpacked(rows, "vec_id", "label", "vector"))
        wanted = Asked(*unpacked(questions, "query_id", "label", "vector", "low", "high"))
        query, ids, scores = search(shard, wanted) if len(rows) and len(questions) else np.zeros((3, 0), np.int64)
        found = questions.select(["query_id", "slot"]).take(pa.array(query, pa.int64()))
        return found.append_column("vec_id", pa.array(ids, pa.int64())).append_column("score", pa.array(scores, pa.int64()))

    n = asked.agg(F.count("*")).first()[0]
    parts = max(1, -(-n // PART_QUERIES))

    def met(questions: DataFrame, parts: int) -> DataFrame:
        rows = vectors.rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        dealt = questions.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int"))
        return rows.groupBy("shard", "part").cogroup(dealt.groupBy("shard", "part")).applyInArrow(meet, "query_id long, slot int, vec_id long, score long")

    first = met(asked.withColumn("shard", F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(vectors.shards)).cast("int")), 1)
    least = first.groupBy("query_id", "slot").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    raised = asked.join(least, ["query_id", "slot"], "left").withColumn("low", F.greatest("low", "least")).drop("least")
    every = met(raised.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(vectors.shards - 1)))), parts)
    order = Window.partitionBy("query_id", "slot").orderBy(F.desc("score"), "vec_id")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "slot", "rank", "vec_id", "score")
