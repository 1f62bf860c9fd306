"""Exact nearest vectors by inner product, with a KD-tree in every shard.

Median splits cut a shard into leaves with tight bounding boxes. The corner of
a box bounds the score of all vectors in it, so leaves are visited from the
highest bound down, and those that can't beat a query's k-th score are passed
over. That score goes from leaf to leaf and, with the query, from shard to shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.vector_search import HIGHEST, LOWEST, Asked, Shard, best, exact_type, first_of_each, queries, whole_vectors

#: Most vectors of a leaf, and queries that go through a tree together.
LEAF, BLOCK = 512, 256


class KdTree:
    """Order of the vectors by leaf, ends of the leaves, and the boxes of all nodes from the root down."""

    def __init__(self, vectors: np.ndarray, leaf: int = LEAF):
        self.order = np.arange(len(vectors))
        ends = np.array([0, len(vectors)])
        while np.diff(ends).max() > leaf:
            middle = (ends[:-1] + ends[1:]) // 2
            for a, m, b in zip(ends[:-1], middle, ends[1:]):
                own = self.order[a:b]
                held = vectors[own]
                widest = (held.max(axis=0).astype(np.float64) - held.min(axis=0)).argmax()
                self.order[a:b] = own[np.argpartition(held[:, widest], m - a)]
            ends = np.sort(np.concatenate([ends, middle]))
        self.ends = ends
        low = np.array([vectors[self.order[a:b]].min(axis=0) for a, b in zip(ends[:-1], ends[1:])], np.float64)
        high = np.array([vectors[self.order[a:b]].max(axis=0) for a, b in zip(ends[:-1], ends[1:])], np.float64)
        self.levels = [(low, high)]
        while len(low) > 1:
            low, high = np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2])
            self.levels.insert(0, (low, high))

    def bounds(self, points: np.ndarray, least: np.ndarray) -> np.ndarray:
        """For every query and leaf, a score that no vector of the leaf exceeds; -inf below nodes that can't reach `least`."""
        up, down = np.maximum(points, 0.0), np.minimum(points, 0.0)
        nodes = np.zeros(1, np.int64)
        for low, high in self.levels:
            bound = up @ high[nodes].T + down @ low[nodes].T
            bound += 1e-9 * np.abs(bound) + 0.5
            open_ = (bound >= least[:, None]).any(axis=0)
            kept, bound = nodes[open_], bound[:, open_]
            nodes = np.ravel(np.column_stack([2 * kept, 2 * kept + 1]))
        out = np.full((len(points), len(self.ends) - 1), -np.inf)
        out[:, kept] = bound
        return out


def search(k: int):
    """The k highest scores of each query in a shard, its own row left out."""

    def run(shard: Shard, asked: Asked) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tree, found = KdTree(shard.vectors), []
        kind = exact_type(shard.vectors, asked.vectors)
        vectors, ids = shard.vectors[tree.order].astype(kind), shard.ids[tree.order]
        near = KdTree(asked.vectors, BLOCK)
        for first, after in zip(near.ends[:-1], near.ends[1:]):
            own = near.order[first:after]
            points, least = asked.vectors[own].astype(kind), asked.low[own].copy()
            bounds = tree.bounds(points.astype(np.float64), least)
            held = tuple(np.zeros((3, 0), np.int64))
            for leaf in np.argsort(-bounds.max(axis=0)):
                open_ = np.flatnonzero(bounds[:, leaf] >= least)
                if not len(open_):
                    continue
                a, b = tree.ends[leaf : leaf + 2]
                scores = points[open_] @ vectors[a:b].T
                floor = least[open_]
                if b - a > k + 1:
                    # One more than k, as the query itself may be among them.
                    floor = np.maximum(floor, np.partition(scores, b - a - k - 1, axis=1)[:, b - a - k - 1])
                query, row = np.nonzero(scores >= floor[:, None])
                score, query, row = scores[query, row].astype(np.int64), open_[query], ids[a:b][row]
                other = row != asked.ids[own[query]]
                held = first_of_each(*(np.concatenate([x, y[other]]) for x, y in zip(held, (query, row, score))), k)
                full = np.flatnonzero(np.bincount(held[0], minlength=len(own)) == k)
                least[full] = np.maximum(least[full], held[2][np.searchsorted(held[0], full, "right") - 1])
            found.append((own[held[0]], *held[1:]))
        return tuple(map(np.concatenate, zip(*found)))

    return run


def nearest(table: DataFrame, chosen: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The k vectors with the highest inner product for every chosen vector.

    `table` has vec_id and embedding. Components are multiplied by `scale` and
    rounded down, so scores are whole numbers and exact. A vector isn't its own
    neighbour; ties go to the smaller vec_id. Vectors that are NULL or hold a
    NULL or non-finite component take no part. Rows that repeat a vec_id count
    as often as they come, but are one query.

    Columns: query_id, rank (from 1), vec_id, score.
    """
    vectors = whole_vectors(table, scale)
    asked = queries(vectors, chosen).select("*", F.lit(0).alias("slot"), F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high"))
    return best(vectors, asked, search(k), k).select("query_id", "rank", "vec_id", "score")
