"""Profiles of the panel: distinct entities, key counts and summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.operators.profile import (
    exact_quantiles,
    approx_profile_columns,
    count_distinct_rows,
    profile_column,
    profile_columns,
)
from cumulus.operators.series import CHANGES, TOTALS

COORDINATES = ("lat", "long")


def country_list(p: DataFrame) -> DataFrame:
    """Distinct countries, compared exactly."""
    return p.select("country").distinct()


def country_count(p: DataFrame) -> DataFrame:
    return count_distinct_rows(p, ["country"])


def location_list(p: DataFrame) -> DataFrame:
    """Distinct (country, subregion) locations."""
    return p.select("country", "subregion").distinct()


def location_count(p: DataFrame) -> DataFrame:
    return count_distinct_rows(p, ["country", "subregion"])


def date_list(p: DataFrame) -> DataFrame:
    """Distinct dates; a NULL date counts as one value."""
    return p.select("date").distinct()


def date_count(p: DataFrame) -> DataFrame:
    return count_distinct_rows(p, ["date"])


def panel_key_count(p: DataFrame) -> DataFrame:
    """Distinct location-days next to the row count; equal when no key repeats."""
    keys = count_distinct_rows(p, ["country", "subregion", "date"])
    return keys.withColumn("n_rows", p.select(F.count(F.lit(1))).scalar())


def longitude_profile(p: DataFrame) -> DataFrame:
    return profile_column(p, "long")


def latitude_profile(p: DataFrame) -> DataFrame:
    return profile_column(p, "lat")


def coordinate_profile(p: DataFrame) -> DataFrame:
    return profile_columns(p, COORDINATES)


def measure_profile(p: DataFrame) -> DataFrame:
    return profile_columns(p, list(TOTALS) + list(CHANGES), with_distinct=False)


def approx_measure_profile(p: DataFrame) -> DataFrame:
    return approx_profile_columns(p, list(TOTALS) + list(CHANGES))


def approx_location_count(p: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct locations and location-days (HyperLogLog).

    ``rsd`` 0.02 keeps the error within 5% at 95% confidence.
    """
    return p.agg(
        F.approx_count_distinct(F.struct("country", "subregion"), rsd).cast("long")
        .alias("n_locations"),
        F.approx_count_distinct(F.struct("country", "subregion", "date"), rsd).cast("long")
        .alias("n_keys"))


def exact_measure_quantiles(p: DataFrame) -> DataFrame:
    """Exact quartiles of each total and daily change, interpolated; NULL for a column without values."""
    measures = [*TOTALS, *CHANGES]
    stacked = p.select(*[F.col(m).cast("double").alias(m) for m in measures]).unpivot([], measures, "key", "value")
    found = exact_quantiles(stacked, "key", "value", [0.25, 0.5, 0.75], few_keys=True)
    keys = p.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, measures))).alias("key"))
    return keys.join(found, "key", "left").select("key", F.col("q0").alias("q25"), F.col("q1").alias("median"), F.col("q2").alias("q75"))
