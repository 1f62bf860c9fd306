"""Time-series operators over panels: rollups, lags, growth and rolling means.

A series is the rows of one entity ordered by date; "previous" always means
the previous *row* of the entity, not the previous calendar day, and no gaps
are filled. Windows are always partitioned by the entity keys, so each
entity's series is processed inside one task after a single shuffle on those
keys; sums are strict (NULL if any input is NULL) unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.expressions import growth_percent, guarded_percent, strict_sum

TOTALS = ("confirmed", "deaths", "recovered")
CHANGES = ("new_confirmed", "new_deaths", "new_recovered")


def grouped_sum(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
                skip_nulls: bool = False) -> DataFrame:
    """Sum ``measures`` per group of ``keys``.

    Strict by default: one NULL makes the group's sum NULL. With
    ``skip_nulls`` the NULLs are ignored and the sum is NULL only when every
    value is NULL. Either way Spark aggregates partially before the shuffle,
    so a hot group costs one row per task, not one row per input row.
    """
    agg = F.sum if skip_nulls else strict_sum
    return df.groupBy(*keys).agg(*[agg(m).alias(m) for m in measures])


def _series_window(entity: Sequence[str], order: str, ties: Sequence[str]):
    """An entity's rows by ``order``; values break ties, so equal dates give one result."""
    return Window.partitionBy(*entity).orderBy(*[F.col(c).asc_nulls_first() for c in (order, *ties)])


def lag_delta(df: DataFrame, entity: Sequence[str], measures: Sequence[str],
              order: str = "date", prefix: str = "new_") -> DataFrame:
    """Add ``prefix + m = m - lag(m)`` per entity series; NULL on the first row."""
    w = _series_window(entity, order, measures)
    return df.withColumns({f"{prefix}{m}": F.col(m) - F.lag(m).over(w) for m in measures})


def lag_growth(df: DataFrame, entity: Sequence[str], measures: Sequence[str],
               order: str = "date", suffix: str = "_inc") -> DataFrame:
    """Add ``m + suffix = 100 * (m / lag(m) - 1)`` per entity series, IEEE division."""
    w = _series_window(entity, order, measures)
    return df.withColumns({f"{m}{suffix}": growth_percent(F.col(m), F.lag(m).over(w))
                           for m in measures})


def outcome_percents(df: DataFrame, base: str = "confirmed",
                     parts: Sequence[tuple[str, str]] = (("death_pct", "deaths"),
                                                          ("recovery_pct", "recovered"))
                     ) -> DataFrame:
    """Add guarded percentages ``100 * part / base`` (0 when base <= 0)."""
    return df.withColumns({name: guarded_percent(F.col(part), F.col(base))
                           for name, part in parts})


def rollup_growth(panel: DataFrame, entity: Sequence[str] = ("country",),
                  order: str = "date", totals: Sequence[str] = TOTALS,
                  changes: Sequence[str] = CHANGES) -> DataFrame:
    """Totals and changes summed per entity and date, growth recomputed on the totals.

    Changes are summed, not recomputed from the summed totals. Growth rates
    and outcome percentages are then derived on the entity's own series of
    summed totals. The aggregation shuffles only partial sums; the window
    then runs per entity on one row per date.
    """
    keys = list(entity) + [order]
    summed = grouped_sum(panel, keys, list(totals) + list(changes))
    grown = lag_growth(summed, entity, totals, order)
    return outcome_percents(grown)


def rolling_mean(df: DataFrame, entity: Sequence[str], value: str, k: int = 7,
                 order: str = "date", name: str | None = None) -> DataFrame:
    """Trailing mean of ``value`` over the row and its ``k - 1`` predecessors.

    NULL unless all ``k`` rows exist and hold a value, so a series whose first
    value is NULL gets NULL on its first ``k`` rows.
    """
    frame = _series_window(entity, order, [value]).rowsBetween(1 - k, 0)
    out = name or f"{value}_rollmean_{k}"
    mean = F.sum(value).over(frame) / F.lit(float(k))
    return df.withColumn(out, F.when(F.count(value).over(frame) == k, mean))
