"""Scores documents for toxicity, learned from confirmed toxic examples and unlabelled text.

Unlabelled text holds toxic documents too, so it is no set of clean examples.
With the share of toxic documents known (the class prior), the risk of calling
a clean document toxic can still be written as the risk over unlabelled text
less the part that toxic documents have in it. That difference cannot be below
zero; where the model drives it there by learning examples by heart, it is
stepped back (non-negative risk).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.features import BITS, Adam, Features, first_by_hash, gathered, held_out, scored, sigmoid
from cumulus.llm.keys import without_keys

#: Confirmed examples and unlabelled documents to learn from, at most.
POSITIVES = 4000
UNLABELLED = 10_000
STEPS = 300
#: A feature gets a weight if confirmed examples have it twice as often as other text at least,
#: and so many standard errors more often. Common words, which long texts have, do not.
LEAST_EVIDENCE = 5
DECAY = 2e-4


def train(positive: Features, unlabelled: Features, prior: float, steps: int = STEPS) -> tuple[np.ndarray, float]:
    """Feature weights and offset that minimise the non-negative risk under logistic loss."""
    size = 1 << BITS
    n_p, n_u = len(positive.offsets) - 1, len(unlabelled.offsets) - 1
    in_p, in_u = np.bincount(positive.index, minlength=size) / n_p, (np.bincount(unlabelled.index, minlength=size) + 1) / (n_u + 2)
    known = np.flatnonzero((in_p >= 2 * in_u) & (in_p - in_u >= LEAST_EVIDENCE * np.sqrt(in_u * (1 - in_u) / n_p + 1 / n_p**2)))
    p, u = positive.only(known), unlabelled.only(known)
    # The last parameter is the offset.
    weights, move = np.zeros(len(known) + 1), Adam(len(known) + 1, 0.05)
    weights[-1] = np.log(prior / (1 - prior))

    def gradient(x: Features, slope: np.ndarray) -> np.ndarray:
        return np.append(x.spread(slope, len(known)), slope.sum())

    for _ in range(steps):
        at_p, at_u = (x.sums(weights[:-1]) + weights[-1] for x in (p, u))
        clean = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        as_clean = gradient(u, sigmoid(at_u) / n_u) - prior * gradient(p, sigmoid(at_p) / n_p)
        if clean >= 0:
            total = as_clean - prior * gradient(p, sigmoid(-at_p) / n_p)
        else:
            total = -as_clean
        total[:-1] += DECAY * weights[:-1]
        weights -= move(total)
    out = np.zeros(size)
    out[known] = weights[:-1]
    return out, float(weights[-1])


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 up).

    Labels (doc_id, toxic) of a fixed fifth of all documents, `held_out`, are
    not learned from. At most POSITIVES toxic examples and UNLABELLED other
    documents are, chosen by a hash of doc_id; the prior is the toxic share of
    all labels in use. Only the text decides a score. Without any toxic example
    every score is 0; a NULL text scores as an empty one.
    """
    usable = labels.where(~held_out() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total, toxic = usable.agg(F.count("*"), F.sum(F.when(F.col("toxic") == 1, 1))).first()
    result = [F.col("doc_id"), held_out().alias("held_out")]
    if not toxic:
        return documents.select(*result, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    confirmed = usable.where("toxic = 1").select("doc_id")
    # Unlabelled text is a sample of all text: its toxic share is the prior.
    others = documents.select("doc_id").where(~held_out()).distinct()
    chosen = first_by_hash(confirmed, POSITIVES).select("doc_id", F.lit(1).alias("mark")).unionByName(first_by_hash(others, UNLABELLED).select("doc_id", F.lit(0).alias("mark")))
    found, mark = gathered(documents, chosen)
    if not mark.any() or mark.all():
        return documents.select(*result, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    weights, offset = train(found.take(np.flatnonzero(mark == 1)), found.take(np.flatnonzero(mark == 0)), min(max(toxic / total, 1e-4), 0.9))
    score = 1 / (1 + F.exp(-(F.col("total") + F.lit(offset))))
    return scored(documents, weights).select(*result, score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted to be toxic, with all their columns."""
    rejected = toxicity(documents, labels).where("predicted = 1").select("doc_id").distinct()
    return without_keys(documents, rejected, "doc_id")
