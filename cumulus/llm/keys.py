"""Choosing rows of large tables by lists of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A list of this many numbers (16 MB) is small enough to send to every task.
SENT_KEYS = 2_000_000


def with_keys(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows whose key is in the list."""
    return rows.join(listed(keys), on, "left_semi")


def without_keys(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows whose key is not in the list, NULL keys included."""
    return rows.join(listed(keys), on, "left_anti")


def listed(keys: DataFrame) -> DataFrame:
    """A stored list of keys, ready to be joined: a short one goes to the rows' tasks, a long one is shuffled."""
    keys = keys.checkpoint()
    return F.broadcast(keys) if keys.count() <= SENT_KEYS else keys
