"""Hard negatives: vectors of another label that score nearly as high as a positive.

Both searches, for positives and for negatives, are threshold joins. Vectors
are indexed dimension by dimension. The last dimensions of a vector are left
out where their norm alone can't reach the threshold. Partial scores add up
over the index, and pairs that can't reach the threshold with the norms of what
remains are dropped; only the others are scored in full. Thresholds start near
the top of each query's window and are lowered until the window is filled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.vector_search import HIGHEST, LOWEST, Asked, Shard, best, exact_type, first_of_each, queries, whole_vectors

#: Vectors and anchors that are compared at once, and dimensions that are added up at once.
ROWS, ANCHORS, STEP = 8192, 128, 8
#: How far down its window a threshold lies, in turn.
DEPTHS = (0.25, 0.5, 1.0)


def _tails(vectors: np.ndarray) -> np.ndarray:
    """Norm of what follows each dimension."""
    squares = np.square(vectors.astype(np.float64))[:, ::-1]
    return np.sqrt(np.concatenate([np.zeros((len(vectors), 1)), np.cumsum(squares, axis=1)], axis=1))[:, ::-1]


def reaching(anchors: np.ndarray, vectors: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of an anchor and a vector whose score is at least the anchor's threshold: their indexes and scores."""
    tail, rest = _tails(vectors), _tails(anchors)
    norm, dims = rest[:, 0], vectors.shape[1]
    need = (least / np.maximum(norm, 1e-300)).min() * (1 - 1e-9)
    # Dimensions of each vector in the index; what follows them can't reach any threshold.
    depth = np.minimum(-(-(tail[:, :-1] >= need).sum(axis=1) // STEP) * STEP, dims)
    order = np.argsort(-depth, kind="stable")
    depth, index = depth[order], vectors[order].T
    partial = np.zeros((len(anchors), len(vectors)), vectors.dtype)
    for d in range(0, dims, STEP):
        held = int(np.searchsorted(-depth, -d, "left"))
        partial[:, :held] += anchors[:, d : d + STEP] @ index[d : d + STEP, :held]
    most = partial + rest[:, depth] * tail[order, depth] * (1 + 1e-9)
    anchor, row = np.nonzero(most >= least[:, None])
    for a in range(0, len(anchor), 1 << 17):
        i, j = anchor[a : a + (1 << 17)], row[a : a + (1 << 17)]
        score = partial[i, j].astype(np.int64)
        cut = np.flatnonzero(depth[j] < dims)
        score[cut] = (anchors[i[cut]] * vectors[order[j[cut]]]).sum(axis=1)
        kept = score >= least[i]
        yield i[kept], order[j[kept]], score[kept]


def _filled(shard: Shard, vectors: np.ndarray, anchors: Asked, owner: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores in every window: its index, vec_id, score. Windows of one anchor (`owner`) stand together."""
    per_anchor = np.bincount(owner, minlength=len(anchors.ids))
    start = np.cumsum(per_anchor) - per_anchor
    done, open_ = np.zeros((3, 0), np.int64), low <= high
    for share in DEPTHS:
        least = np.where(open_, high - (share * (high - low)).astype(np.int64) if share < 1 else low, HIGHEST)
        found = np.zeros((3, 0), np.int64)
        for first in range(0, len(vectors), ROWS):
            lowest = np.full(len(anchors.ids), HIGHEST)
            np.minimum.at(lowest, owner, least)
            for anchor, row, score in reaching(anchors.vectors, vectors[first : first + ROWS], lowest):
                row += first
                fits = ((shard.labels[row] == anchors.labels[anchor]) == same_label) & (shard.ids[row] != anchors.ids[anchor])
                times = per_anchor[anchor] * fits
                pair = np.repeat(np.arange(len(anchor)), times)
                window = start[anchor[pair]] + np.arange(len(pair)) - np.repeat(np.cumsum(times) - times, times)
                inside = (score[pair] >= least[window]) & (score[pair] <= high[window])
                new = np.stack([window, shard.ids[row[pair]], score[pair]])[:, inside]
                found = np.stack(first_of_each(*np.concatenate([found, new], axis=1), k))
            # A filled window needs nothing below its last score.
            full = np.flatnonzero(np.bincount(found[0], minlength=len(owner)) == k)
            least[full] = np.maximum(least[full], found[2][np.searchsorted(found[0], full, "right") - 1])
        closed = open_ & ((np.bincount(found[0], minlength=len(owner)) == k) | (share == 1))
        done = np.concatenate([done, found[:, closed[found[0]]]], axis=1)
        open_ &= ~closed
        if not open_.any():
            break
    return tuple(done)


def search(k: int, same_label: bool):
    """The k highest scores within each query's window, among other vectors of the same label or of different ones."""

    def run(shard: Shard, asked: Asked) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        kind = exact_type(shard.vectors, asked.vectors)
        vectors = shard.vectors.astype(kind)
        order = np.argsort(asked.ids, kind="stable")
        first = np.unique(asked.ids[order], return_index=True)[1]
        ends, longest, found = np.append(first, len(order)), _tails(vectors)[:, 0].max(), []
        for a in range(0, len(first), ANCHORS):
            block = order[first[a : a + ANCHORS]]
            windows = order[ends[a] : ends[min(a + ANCHORS, len(first))]]
            anchors = Asked(asked.ids[block], asked.labels[block], asked.vectors[block].astype(kind), asked.low[block], asked.high[block])
            owner = np.searchsorted(anchors.ids, asked.ids[windows])
            # No score lies beyond the product of the norms.
            reach = np.ceil(_tails(anchors.vectors)[:, 0] * longest * (1 + 1e-9)).astype(np.int64)[owner]
            window, ids, scores = _filled(shard, vectors, anchors, owner, np.maximum(asked.low[windows], -reach), np.minimum(asked.high[windows], reach), k, same_label)
            found.append((windows[window], ids, scores))
        return tuple(map(np.concatenate, zip(*found)))

    return run


def mined(table: DataFrame, chosen: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Hard negatives for the chosen vectors, the anchors.

    `table` has vec_id, embedding and label. An anchor's positives are the
    vectors of its label with the highest inner products. For each, the negatives
    are the vectors of other labels that score highest within `percent` of its
    score. Components are multiplied by `scale` and rounded down, so scores are
    whole numbers and exact. Ties go to the smaller vec_id.

    Rows without a label, and vectors that are NULL or hold a NULL or non-finite component,
    take no part. A positive with a score below 0 has no negatives. Rows that repeat a vec_id
    count as often as they come, but are one anchor.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    vectors = whole_vectors(table, scale, "label")
    anchors = queries(vectors, chosen).checkpoint()
    alike = anchors.select("*", F.lit(0).alias("slot"), F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high"))
    found = best(vectors, alike, search(positives, True), positives)
    pairs = found.select("query_id", F.col("rank").alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    # The least and the greatest whole number within the percentages of the score.
    low = F.expr(f"({percent[0]} * positive_score + 99) div 100")
    high = F.expr(f"{percent[1]} * positive_score div 100")
    windows = pairs.where("positive_score >= 0").join(anchors, "query_id").select("query_id", "slot", "label", "vector", low.alias("low"), high.alias("high"))
    mined = best(vectors, windows, search(negatives, False), negatives).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    return mined.join(pairs, ["query_id", "slot"]).select(F.col("query_id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
