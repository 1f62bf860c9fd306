"""Local-regression trend lines through daily series (LOESS without robustness passes).

For each target day ``t`` of a series, a quadratic ``a + b*d + c*d^2`` in the
day offset ``d = s - t`` is fitted to the points ``s`` with ``|d| < h`` by
weighted least squares, with tricube weights ``(1 - (|d|/h)^3)^3``
(Cleveland, 1979); the trend at ``t`` is the intercept ``a``.

As a Spark plan: every point is copied to each of the ``2h - 1`` target days
it can influence (a bounded explode, so no self-join and no pairs beyond the
band), the weighted moments ``sum(w d^k)`` for k = 0..4 and ``sum(w d^k y)``
for k = 0..2 are aggregated per series and target day (partially per task),
and the 3x3 normal equations are solved in closed form by Cramer's rule in
column expressions. Targets with fewer than three points, or a singular
system, get NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def loess_trend(series: DataFrame, entity: Sequence[str], value: str, date: str = "date",
                bandwidth_days: int = 14, name: str = "trend") -> DataFrame:
    """Add ``name``, the local quadratic trend of ``value`` at each row's date.

    NULL values are skipped as points but their rows still get a trend.
    """
    h = int(bandwidth_days)
    if h < 1:
        raise ValueError("bandwidth_days must be at least 1")
    keys = list(entity)
    points = series.where(F.col(value).isNotNull()).select(
        *keys, F.col(date).alias("__s"), F.col(value).cast("double").alias("__y"))
    offsets = F.sequence(F.lit(-(h - 1)), F.lit(h - 1))
    spread = points.select(*keys, "__s", "__y", F.explode(offsets).alias("__o"))
    # d = s - t, with t = s - o, so d = o.
    spread = spread.select(*keys, F.date_sub(F.col("__s"), F.col("__o")).alias("__t"),
                           F.col("__o").cast("double").alias("__d"), "__y")
    w = F.pow(F.lit(1.0) - F.pow(F.abs(F.col("__d")) / F.lit(float(h)), 3), 3)
    d = F.col("__d")
    y = F.col("__y")
    moments = spread.withColumn("__w", w).groupBy(*keys, "__t").agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.sum(F.col("__w") * F.pow(d, k)).alias(f"__s{k}") for k in range(5)],
        *[F.sum(F.col("__w") * F.pow(d, k) * y).alias(f"__t{k}") for k in range(3)])
    s0, s1, s2, s3, s4 = (F.col(f"__s{k}") for k in range(5))
    t0, t1, t2 = (F.col(f"__t{k}") for k in range(3))
    det = s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)
    det_a = t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)
    fit = moments.select(
        *keys, F.col("__t").alias("__target"),
        F.when((F.col("__n") >= 3) & (det != 0), det_a / det).alias(name))
    renamed = fit.select(*[F.col(k).alias(f"__k_{k}") for k in keys], "__target", name)
    cond = F.col(date) == F.col("__target")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__k_{k}"))
    out = series.join(renamed, cond, "left")
    return out.drop("__target", *[f"__k_{k}" for k in keys])
