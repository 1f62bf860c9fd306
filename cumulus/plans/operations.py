"""Each reusable operator on its own, applied to the whole input.

Every function takes ``(spark, folder)`` like the jobs in
``cumulus.plans.jobs`` and runs one operator of ``cumulus.operators`` or
``cumulus.functions`` over the complete wide tables or the complete
enriched (or merged) panel, so each operator can be run, timed and checked
by itself at any scale. Countries and limits come from
``cumulus.plans.settings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.expressions import (
    binary_label,
    day_text_to_date,
    guarded_percent,
    ieee_percent,
    month_number,
    week_block,
)
from cumulus.operators import selection
from cumulus.operators.joins import label_by_lookup
from cumulus.operators.joins import semi_join_entities as semi_join
from cumulus.operators.profile import QUARTILES, count_distinct_rows as count_distinct
from cumulus.operators.profile import exact_quantiles
from cumulus.operators.reshape import canonical_layout as layout
from cumulus.operators.reshape import quoted, stack_columns, unpivot_days
from cumulus.operators.series import CHANGES, TOTALS, grouped_sum as summed, lag_growth as growth
from cumulus.operators.series import outcome_percents
from cumulus.operators.series import rolling_mean as trailing_mean
from cumulus.operators.series import rollup_growth as rolled_up
from cumulus.plans import settings as S
from cumulus.plans.store import stored_enriched_panel, stored_merged_panel
from cumulus.sources.tables import STATUS_TABLE, read_table, table_path
from cumulus.sources.wide import IDENTIFIERS
from cumulus.sources.wide import standardize_columns as standardized

KEYS = ["country", "subregion", "date"]
CANONICAL = [("country", "asc"), ("subregion", "asc"), ("date", "asc")]
MEASURES = list(TOTALS) + list(CHANGES)


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    return stored_enriched_panel(spark, folder)


def _confirmed_wide(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "confirmed_wide"))


def _stacked(spark: SparkSession, folder: str) -> DataFrame:
    """Totals and changes of every panel row as ``(key, value)`` doubles."""
    p = _panel(spark, folder).select(*[F.col(c).cast("double").alias(c) for c in MEASURES])
    return p.unpivot([], MEASURES, "key", "value")


# Projections and reshaping ---------------------------------------------------------

def standardize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The confirmed wide table with its identifiers under the standard names."""
    return standardized(_confirmed_wide(spark, folder))


def canonical_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The long confirmed table with keys and coordinates first, sorted by key."""
    long = unpivot_days(_confirmed_wide(spark, folder), "confirmed")
    return selection.sort_rows(layout(long), CANONICAL)


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and totals of every panel row."""
    return _panel(spark, folder).select(*KEYS, *TOTALS)


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The merged panel without its coordinates."""
    return stored_merged_panel(spark, folder).drop("lat", "long")


def rename_column(spark: SparkSession, folder: str) -> DataFrame:
    """The merged panel with ``dead`` renamed ``deaths``."""
    return stored_merged_panel(spark, folder).withColumnRenamed("dead", "deaths")


def derive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The merged panel with guarded death and recovery percentages added."""
    merged = stored_merged_panel(spark, folder).withColumnRenamed("dead", "deaths")
    return outcome_percents(merged)


def unpivot_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The confirmed wide table as one row per location and day column, NULLs kept."""
    return unpivot_days(_confirmed_wide(spark, folder), "confirmed")


def stack_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Totals and changes of every panel row stacked into ``key``/``value`` rows."""
    return stack_columns(_panel(spark, folder), KEYS, MEASURES)


# Filters ---------------------------------------------------------------------------

def filter_equal(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows of the focus country."""
    return _panel(spark, folder).where(F.col("country") == S.FOCUS_COUNTRY)


def filter_not_equal(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows of every country but the one left out of the world series."""
    return _panel(spark, folder).where(F.col("country") != S.WORLD_EXCLUDED)


def filter_in_list(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows of the watchlist countries."""
    return _panel(spark, folder).where(F.col("country").isin(list(S.WATCHLIST)))


def filter_any_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows where any total or change is negative."""
    return selection.filter_any_negative(_panel(spark, folder), MEASURES)


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows on the panel's greatest date."""
    return selection.latest_snapshot(_panel(spark, folder))


def latest_in_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Watchlist rows on the greatest date among the watchlist's own rows."""
    return selection.latest_in_subset(_panel(spark, folder),
                                      F.col("country").isin(list(S.WATCHLIST)))


def before_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the compared countries dated before the panel's greatest date."""
    return selection.before_latest(_panel(spark, folder),
                                   F.col("country").isin(list(S.COMPARISON)))


def filter_month(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows of every country in the drill-down month of any year."""
    return selection.filter_month(_panel(spark, folder), S.DRILLDOWN_MONTH)


def semi_join_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows of the countries listed in the status table (no duplication)."""
    return semi_join(_panel(spark, folder), read_table(spark, folder, STATUS_TABLE), "country")


# Aggregations ----------------------------------------------------------------------

def grouped_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Strict country-day sums of totals and changes."""
    return summed(_panel(spark, folder), ["country", "date"], MEASURES)


def ratio_of_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Latest country totals with the unguarded death percentage of the sums."""
    totals = summed(selection.latest_snapshot(_panel(spark, folder)), ["country"], TOTALS)
    return totals.withColumn("pct_deaths", ieee_percent("deaths", "confirmed"))


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct locations with their coordinates."""
    return _panel(spark, folder).select("country", "subregion", "lat", "long").distinct()


def count_distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct country-days."""
    return count_distinct(_panel(spark, folder), ["country", "date"])


def agg_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest value of each total and change."""
    return _stacked(spark, folder).groupBy("key").agg(F.min("value").alias("minimum"),
                                                      F.max("value").alias("maximum"))


def agg_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each total and change, NULLs ignored."""
    return _stacked(spark, folder).groupBy("key").agg(F.avg("value").alias("mean"))


def agg_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact interpolated median of each total and change."""
    q = exact_quantiles(_stacked(spark, folder), "key", "value", [0.5], few_keys=True)
    return q.select("key", F.col("q0").alias("median"))


def agg_stddev(spark: SparkSession, folder: str) -> DataFrame:
    """Sample standard deviation of each total and change."""
    return _stacked(spark, folder).groupBy("key").agg(F.stddev_samp("value").alias("sd"))


def agg_iqr(spark: SparkSession, folder: str) -> DataFrame:
    """Exact interquartile range of each total and change."""
    q = exact_quantiles(_stacked(spark, folder), "key", "value", QUARTILES, few_keys=True)
    return q.select("key", (F.col("q2") - F.col("q0")).alias("IQR"))


def agg_n_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct present values of each total and change."""
    return _stacked(spark, folder).groupBy("key").agg(
        F.count_distinct("value").cast("long").alias("n_distinct"))


# Windows ---------------------------------------------------------------------------

def lag_growth(spark: SparkSession, folder: str) -> DataFrame:
    """The merged panel with growth over each location's previous row."""
    merged = stored_merged_panel(spark, folder).withColumnRenamed("dead", "deaths")
    return growth(merged, ["country", "subregion"], list(TOTALS))


def rollup_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Country-day sums with growth recomputed on the country totals."""
    return rolled_up(_panel(spark, folder))


def rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing mean of daily new cases over each location's last rows."""
    p = _panel(spark, folder).select(*KEYS, "new_confirmed")
    return trailing_mean(p, ["country", "subregion"], "new_confirmed", S.ROLLING_DAYS)


# Sorts and top-k -------------------------------------------------------------------

def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Panel keys and totals sorted by deaths, then confirmed, descending."""
    rows = _panel(spark, folder).select(*KEYS, *TOTALS)
    return selection.sort_rows(rows, [("deaths", "desc"), ("confirmed", "desc")] + CANONICAL)


def head_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first six panel rows in key order."""
    return selection.head_rows(_panel(spark, folder).select(*KEYS, *TOTALS), CANONICAL)


def tail_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The last six panel rows in key order."""
    return selection.tail_rows(_panel(spark, folder).select(*KEYS, *TOTALS), CANONICAL)


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The locations with the most confirmed cases on the panel's greatest date."""
    latest = selection.latest_snapshot(_panel(spark, folder)).select(*KEYS, *TOTALS)
    return selection.top_k(latest, [("confirmed", "desc")] + CANONICAL, S.LEADERBOARD_SIZE)


def top_n_with_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Locations ranked in the large set or better by latest deaths, ties kept."""
    latest = selection.latest_snapshot(_panel(spark, folder)).select(*KEYS, "deaths")
    return selection.top_n_with_ties(latest, "deaths", S.LARGE_SET)


# Scalar functions ------------------------------------------------------------------

def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The confirmed wide table unpivoted with day names as text, each parsed to a date.

    Names that are not a day header give a NULL date. Each name is parsed once,
    in a list as long as the header, and not once per cell.
    """
    wide = _confirmed_wide(spark, folder)
    days = [c for c in wide.columns if c not in IDENTIFIERS]
    names = spark.createDataFrame(list(enumerate(days)), "position int, day string").withColumn("date", day_text_to_date("day"))
    cells = F.expr(f"posexplode(array({', '.join(map(quoted, days))}))").alias("position", "confirmed")
    return wide.select(*IDENTIFIERS, cells).join(F.broadcast(names), "position").select(*IDENTIFIERS, "day", "confirmed", "date")


def month_of_date(spark: SparkSession, folder: str) -> DataFrame:
    """Panel keys with the calendar month of each date."""
    return _panel(spark, folder).select(*KEYS, month_number("date").alias("month"))


def week_of_date(spark: SparkSession, folder: str) -> DataFrame:
    """Panel keys with the 7-day-block week number of each date."""
    return _panel(spark, folder).select(*KEYS, week_block("date").alias("week"))


def ieee_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Unguarded death percentage of every panel row (IEEE division)."""
    return _panel(spark, folder).select(
        *KEYS, ieee_percent("deaths", "confirmed").alias("pct_deaths"))


def guarded_percent_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Guarded death percentage of every panel row (0 when confirmed is not positive)."""
    return _panel(spark, folder).select(
        *KEYS, guarded_percent("deaths", "confirmed").alias("death_pct"))


def binary_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Panel keys labelled inside or outside the cohort country."""
    country = S.COHORT_COUNTRY
    return _panel(spark, folder).select(
        *KEYS, binary_label(F.col("country") == country, country, f"Not {country}")
        .alias("cohort"))


def classify_by_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Latest country totals labelled from the status table ('other' when absent)."""
    totals = summed(selection.latest_snapshot(_panel(spark, folder)), ["country"], TOTALS)
    return label_by_lookup(totals, read_table(spark, folder, STATUS_TABLE), "country",
                           "status", "other")
