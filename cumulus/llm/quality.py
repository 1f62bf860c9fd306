"""Grades documents by ordinal regression on hashed text features.

One set of feature weights places a text on a line, and ordered thresholds cut
the line into grades (cumulative links). So a text between two grades is told
apart from one that could be either extreme, and the model needs one weight
per feature however many grades there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.features import BITS, Adam, Features, first_by_hash, gathered, held_out, scored, sigmoid

#: Rated documents to learn from, at most.
RATED = 12_000
STEPS = 300
#: A feature must occur in so many rated documents to get a weight.
LEAST_DOCUMENTS = 10
DECAY = 1e-4


def train(rated: Features, grade: np.ndarray, grades: int, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and the ascending thresholds between `grades` grades, by maximum likelihood."""
    size, n = 1 << BITS, len(grade)
    known = np.flatnonzero(np.bincount(rated.index, minlength=size) >= min(LEAST_DOCUMENTS, max(n // 100, 2)))
    x = rated.only(known)
    share = np.cumsum(np.bincount(grade, minlength=grades))[:-1] + 1
    start = np.log(share / (n + grades - share))
    start[1:] = np.log(np.maximum(np.diff(start), 1e-2))
    # Thresholds are kept in order as a first one and the logarithms of the steps after it.
    free, weights = start, np.zeros(len(known))
    move_free, move = Adam(grades - 1, 0.05), Adam(len(known), 0.02)
    for _ in range(steps):
        thresholds = np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))
        edge = np.concatenate([[-np.inf], thresholds, [np.inf]])
        at = x.sums(weights)
        upper, lower = sigmoid(edge[grade + 1] - at), sigmoid(edge[grade] - at)
        inside = np.maximum(upper - lower, 1e-12)
        by_upper, by_lower = upper * (1 - upper) / inside, lower * (1 - lower) / inside
        slope = (by_upper - by_lower) / n
        by_threshold = np.bincount(grade, -by_upper / n, grades)[:-1] + np.bincount(grade, by_lower / n, grades)[1:]
        tail = np.cumsum(by_threshold[::-1])[::-1]
        free = free - move_free(np.concatenate([tail[:1], tail[1:] * np.exp(free[1:])]))
        weights -= move(x.spread(slope, len(known)) + DECAY * weights)
    out = np.zeros(size)
    out[known] = weights
    return out, np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))


def grades(documents: DataFrame, ratings: DataFrame, top: int) -> DataFrame:
    """Grade of every document as the text suggests it.

    `ratings` has doc_id and grade, from 0 to `top`; those of a fixed fifth of
    all documents (`held_out`) are not learned from, and at most RATED others
    are, chosen by a hash of doc_id. Columns: doc_id, held_out, expected_grade,
    tail_probability (of a grade above 0) and selected (that is 0.5 or more).
    Without ratings every document gets grade `top`, so nothing is lost; a NULL
    text is graded as an empty one.
    """
    usable = ratings.where(~held_out() & F.col("grade").between(0, top)).groupBy("doc_id").agg(F.min("grade").cast("int").alias("mark"))
    found, mark = gathered(documents, first_by_hash(usable, RATED))
    result = [F.col("doc_id"), held_out().alias("held_out")]
    if not len(mark):
        return documents.select(*result, F.lit(float(top)).alias("expected_grade"), F.lit(1.0).alias("tail_probability"), F.lit(True).alias("selected"))
    weights, thresholds = train(found, mark, top + 1)
    above: list[Column] = [1 / (1 + F.exp(F.lit(float(t)) - F.col("total"))) for t in thresholds]
    return scored(documents, weights).select(*result, sum(above[1:], above[0]).alias("expected_grade"), above[0].alias("tail_probability"), (above[0] >= 0.5).alias("selected"))


def ratings(labels: DataFrame) -> DataFrame:
    """Grades from two labels: 0 for low quality, 1 for good but toxic text, 2 for good text. NULL labels give none."""
    grade = F.when(F.col("quality") == 0, 0).when((F.col("quality") == 1) & (F.col("toxic") == 1), 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    return labels.select("doc_id", grade.alias("grade")).where("grade IS NOT NULL")
