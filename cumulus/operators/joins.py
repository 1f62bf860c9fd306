"""Joins of panel tables.

Key matching is exact and NULL-safe (``<=>``): NULL keys match each other,
as in a natural join of in-memory tables. Spark still plans ``<=>`` keys as
equi-join keys, so the join stays a hash or sort-merge join. Spark picks a
broadcast only for sides whose measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join
otherwise; no broadcast is forced here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCATION_DAY = ("country", "subregion", "date")


def left_join_measures(left: DataFrame, right: DataFrame,
                       keys: Sequence[str] = LOCATION_DAY) -> DataFrame:
    """Left equi-join on ``keys`` with NULL-safe matching.

    Every left row is kept; a key repeated on either side gives one row per
    matching pair; rows found only on the right are lost. Right-side columns
    other than the keys are appended (their names must not clash).
    """
    renamed = {k: f"__right_{k}" for k in keys}
    r = right.withColumnsRenamed(renamed)
    cond: Column | None = None
    for k in keys:
        c = left[k].eqNullSafe(r[renamed[k]])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*renamed.values())


def semi_join_entities(df: DataFrame, entities: DataFrame, key: str = "country") -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``entities`` (no duplication)."""
    return df.join(entities.select(key), on=key, how="left_semi")


def label_by_lookup(df: DataFrame, mapping: DataFrame, key: str = "country",
                    label: str = "status", default: str = "other") -> DataFrame:
    """Attach ``label`` from a key-to-label table; unmatched keys get ``default``.

    The mapping must hold each key at most once. Matching is exact text.
    """
    m = mapping.select(F.col(key).alias("__lookup_key"), F.col(label).alias("__lookup_label"))
    joined = df.join(m, df[key] == m["__lookup_key"], "left")
    return (joined.withColumn(label, F.coalesce(F.col("__lookup_label"), F.lit(default)))
            .drop("__lookup_key", "__lookup_label"))
