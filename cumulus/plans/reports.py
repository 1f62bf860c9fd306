"""Analyses of the enriched panel ``P``.

Each function takes the panel (see ``cumulus.plans.panel.enriched_panel``)
and returns a DataFrame; parameters such as country names and limits are
arguments. Sums are strict (NULL if any input is NULL) unless a function
says otherwise, percentages use IEEE arithmetic, and sorts put NULLs last.

Scale notes. Country- and world-level results aggregate partially inside
each task before shuffling, so one country holding a large share of all
locations costs one partial row per task and date, not one row per location.
"The latest date" is a scalar subquery over the same plan; top-k cuts are
evaluated per task before the final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions.expressions import (
    binary_label,
    ieee_percent,
    strict_sum,
    week_block,
)
from cumulus.operators.joins import label_by_lookup, semi_join_entities
from cumulus.operators.reshape import repeat_rows
from cumulus.operators.selection import (
    before_latest,
    filter_any_negative,
    filter_month,
    latest_in_subset,
    latest_snapshot,
    number_rows,
    sort_spec,
    top_k,
    top_n_with_ties,
)
from cumulus.operators.series import (
    CHANGES,
    TOTALS,
    grouped_sum,
    rolling_mean,
    rollup_growth,
)

LOCATION = ("country", "subregion")
CANONICAL_ORDER = (("country", "asc"), ("subregion", "asc"), ("date", "asc"))


# Rollups --------------------------------------------------------------------

def country_rollup_growth(p: DataFrame) -> DataFrame:
    """Country-day strict totals and changes, growth and outcome ratios
    recomputed per country on the summed totals."""
    out = rollup_growth(p, ("country",))
    return out.select("country", "date", *TOTALS, *CHANGES,
                      "confirmed_inc", "deaths_inc", "recovered_inc", "death_pct", "recovery_pct")


def world_series(p: DataFrame) -> DataFrame:
    """Daily world totals and changes (strict sums over all rows)."""
    return grouped_sum(p, ["date"], list(TOTALS) + list(CHANGES))


def hierarchy_totals(p: DataFrame) -> DataFrame:
    """Strict totals at location, country and world level, in one table.

    One grouping-sets aggregation: Spark expands each row once per level
    and aggregates all levels in a single shuffle.
    """
    g = (p.groupingSets([["country", "subregion", "date"], ["country", "date"], ["date"]],
                        "country", "subregion", "date")
         .agg(*[strict_sum(m).alias(m) for m in TOTALS],
              F.grouping_id().alias("__gid")))
    level = (F.when(F.col("__gid") == 0, "location")
             .when(F.col("__gid") == 2, "country")
             .otherwise("world"))
    return g.select(level.alias("level"), "country", "subregion", "date", *TOTALS)


def country_totals_skip_nulls(p: DataFrame) -> DataFrame:
    """Country-day sums of present values, with the count of incomplete rows."""
    any_null = F.col("confirmed").isNull() | F.col("deaths").isNull() | F.col("recovered").isNull()
    return p.groupBy("country", "date").agg(
        *[F.sum(m).alias(m) for m in TOTALS],
        F.count_if(any_null).cast("long").alias("n_missing"))


def location_rolling_means(p: DataFrame, k: int = 7) -> DataFrame:
    """Trailing k-row means of the three daily changes per location.

    Identical rows (copies of a repeated location) are collapsed first, in a
    partial aggregation, so the window per location runs over its distinct
    rows: one row per date for an ordinary location, whose means are those
    of its own series; a location repeated many times costs no more. The
    copies are then restored, spread over tasks when there are many.
    """
    rows = p.select("country", "subregion", "date", *CHANGES)
    out = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__copies"))
    # Distinct rows of one date follow their changes, so the frames are fixed.
    w = (Window.partitionBy(*LOCATION)
         .orderBy(*[F.col(c).asc_nulls_first() for c in ("date", *CHANGES)])
         .rowsBetween(1 - k, 0))
    out = out.withColumns({
        f"{c}_rollmean_{k}": F.when(F.count(c).over(w) == k, F.sum(c).over(w) / F.lit(float(k)))
        for c in CHANGES})
    out = repeat_rows(out, "__copies", spread_by=LOCATION)
    return out.select("country", "subregion", "date", *[f"{c}_rollmean_{k}" for c in CHANGES])


# Whole-panel views ------------------------------------------------------------

def sorted_panel(p: DataFrame) -> DataFrame:
    """All rows with keys and totals, numbered in (country, subregion, date) order."""
    rows = p.select("country", "subregion", "date", *TOTALS)
    # Identical rows take consecutive positions in any order: collapse them
    # (partial aggregation), number the distinct rows weighted by their
    # copies, then restore the copies, so no location sits in one task.
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__copies"))
    # Totals break ties between rows of one location-day, so positions are
    # fixed by the rows' contents.
    order = [*CANONICAL_ORDER, *[(t, "asc") for t in TOTALS]]
    numbered = number_rows(distinct, order, "__first", weight="__copies", group_keys=2)
    copies = repeat_rows(numbered, "__copies", spread_by=LOCATION, index="__copy")
    return copies.select((F.col("__first") + F.col("__copy")).cast("long").alias("position"),
                         "country", "subregion", "date", *TOTALS)


def panel_tail_rows(p: DataFrame, n: int = 6) -> DataFrame:
    """The last ``n`` rows in canonical order, with their positions."""
    rows = p.select("country", "subregion", "date", *TOTALS)
    total = rows.select(F.count(F.lit(1))).scalar()
    # The order of ``sorted_panel`` from its end, totals as tie-breakers included.
    reverse = [F.col(c).desc_nulls_first() for c in ("country", "subregion", "date", *TOTALS)]
    last = rows.orderBy(*reverse).limit(n)
    from_end = F.row_number().over(Window.orderBy(*reverse))
    out = last.withColumn("position", (total - from_end + 1).cast("long"))
    return out.select("position", "country", "subregion", "date", *TOTALS).orderBy("position")


def latest_snapshot_rows(p: DataFrame) -> DataFrame:
    """Panel rows on the single greatest date of the panel."""
    return latest_snapshot(p).select("country", "subregion", "date", *TOTALS)


def stacked_measures(p: DataFrame) -> DataFrame:
    """Totals and changes stacked into ``key``/``value`` rows, NULLs kept."""
    return p.unpivot(["country", "subregion", "date"], list(TOTALS) + list(CHANGES),
                     "key", "value")


def month_drilldown(p: DataFrame, country: str, month: int) -> DataFrame:
    """One country's rows in one calendar month of any year, not aggregated."""
    rows = filter_month(p.where(F.col("country") == country), month)
    return rows.select("country", "subregion", "date", *TOTALS, *CHANGES)


# Audits -----------------------------------------------------------------------

def negative_totals_audit(p: DataFrame) -> DataFrame:
    """Rows with a negative cumulative total, worst deaths first, ranked."""
    rows = filter_any_negative(p, TOTALS).select("country", "subregion", "date", *TOTALS)
    order = [("deaths", "desc"), ("confirmed", "desc"), *CANONICAL_ORDER]
    out = number_rows(rows, order, "rank")
    return out.select("rank", "country", "subregion", "date", *TOTALS)


def negative_changes_audit(p: DataFrame) -> DataFrame:
    """Downward revisions: rows with a negative daily change, ranked."""
    rows = filter_any_negative(p, CHANGES).select("country", "subregion", "date", *TOTALS, *CHANGES)
    # After the documented keys, the remaining columns break ties, so ranks
    # are fixed by the rows' contents.
    order = [*CANONICAL_ORDER, ("new_deaths", "desc"), ("new_confirmed", "desc"),
             ("new_recovered", "desc"), *[(t, "asc") for t in TOTALS]]
    out = number_rows(rows, order, "rank", group_keys=2)
    return out.select("rank", "country", "subregion", "date", *TOTALS, *CHANGES)


# Latest-date country totals -----------------------------------------------------

def latest_country_totals(p: DataFrame, with_date: bool = False) -> DataFrame:
    """Strict country totals over the rows on the panel's greatest date."""
    keys = ["country", "date"] if with_date else ["country"]
    return grouped_sum(latest_snapshot(p), keys, TOTALS)


def _leaderboard(p: DataFrame, order: Sequence[tuple[str, str]], n: int | None) -> DataFrame:
    totals = latest_country_totals(p, with_date=True).withColumn(
        "pct_deaths", ieee_percent("deaths", "confirmed"))
    full = [*order, ("country", "asc")]
    if n is None:
        ranked = number_rows(totals, full, "rank").withColumn("rank", F.col("rank").cast("int"))
    else:
        ranked = top_k(totals, full, n, "rank")
    return ranked.select("rank", "country", "date", *TOTALS, "pct_deaths")


def leaderboard_confirmed(p: DataFrame, n: int | None = 25) -> DataFrame:
    """Latest country totals ranked by confirmed, then deaths; first ``n``."""
    return _leaderboard(p, [("confirmed", "desc"), ("deaths", "desc")], n)


def leaderboard_deaths(p: DataFrame, n: int | None = 25) -> DataFrame:
    """Latest country totals ranked by deaths, then confirmed; first ``n``."""
    return _leaderboard(p, [("deaths", "desc"), ("confirmed", "desc")], n)


def confirmed_vs_deaths(p: DataFrame) -> DataFrame:
    """One point per country on the latest date: confirmed against deaths."""
    return latest_country_totals(p).select("country", "confirmed", "deaths")


def _bars(p: DataFrame, measure: str, other: str, n: int) -> DataFrame:
    totals = latest_country_totals(p)
    top = top_k(totals, [(measure, "desc"), (other, "desc"), ("country", "asc")], n, rank=None)
    w = Window.orderBy(*sort_spec(order=[(measure, "asc"), ("country", "asc")]))
    return top.withColumn("position", F.row_number().over(w).cast("int")).select(
        "country", *TOTALS, "position")


def top_confirmed_bars(p: DataFrame, n: int = 15) -> DataFrame:
    """Top ``n`` countries by latest confirmed, numbered for a bar axis (ascending)."""
    return _bars(p, "confirmed", "deaths", n)


def top_deaths_bars(p: DataFrame, n: int = 15) -> DataFrame:
    """Top ``n`` countries by latest deaths, numbered for a bar axis (ascending)."""
    return _bars(p, "deaths", "confirmed", n)


def watchlist_snapshot(p: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Latest totals and outcome percentages of listed countries.

    The latest date is that of the listed countries' rows, not of the panel.
    """
    rows = latest_in_subset(p, F.col("country").isin(list(countries)))
    totals = grouped_sum(rows, ["country"], TOTALS).withColumns({
        "pct_deaths": ieee_percent("deaths", "confirmed"),
        "pct_recovered": ieee_percent("recovered", "confirmed"),
    })
    # At most len(countries) rows: a single numbering window is bounded.
    w = Window.orderBy(*sort_spec(order=[("confirmed", "desc"), ("deaths", "desc"),
                                         ("country", "asc")]))
    return totals.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "country", *TOTALS, "pct_deaths", "pct_recovered")


def worst_n(p: DataFrame, n: int) -> DataFrame:
    """Countries ranked ``n`` or better by latest confirmed total; ties kept."""
    totals = grouped_sum(latest_snapshot(p), ["country"], ["confirmed"])
    return top_n_with_ties(totals, "confirmed", n).select("country", "confirmed", "rank")


def worst_n_series(p: DataFrame, n: int) -> DataFrame:
    """Daily new cases of the ``worst_n`` countries over their whole history."""
    rows = semi_join_entities(p, worst_n(p, n), "country")
    return grouped_sum(rows, ["country", "date"], ["new_confirmed"])


def country_days(p: DataFrame, n: int = 25, exclude: str | None = None) -> DataFrame:
    """The ``n`` country-days with the most new deaths, then most new cases."""
    rows = p if exclude is None else p.where(F.col("country") != exclude)
    days = grouped_sum(rows, ["country", "date"], CHANGES)
    order = [("new_deaths", "desc"), ("new_confirmed", "desc"), ("country", "asc"), ("date", "asc")]
    return top_k(days, order, n, "rank").select("rank", "country", "date", *CHANGES)


# Country series ---------------------------------------------------------------------

def country_daily_report(p: DataFrame, country: str, n: int = 15) -> DataFrame:
    """Last ``n`` days of one country, growth recomputed over its whole history."""
    rows = p.where(F.col("country") == country)
    full = country_rollup_growth(rows)
    w = Window.partitionBy("country").orderBy(F.col("date").desc_nulls_last())
    return (full.withColumn("__from_end", F.row_number().over(w))
            .where(F.col("__from_end") <= n).drop("__from_end").orderBy("date"))


def world_series_excluding(p: DataFrame, country: str) -> DataFrame:
    """Daily world totals without one country."""
    return grouped_sum(p.where(F.col("country") != country), ["date"], TOTALS)


def cohort_vs_rest_series(p: DataFrame, country: str) -> DataFrame:
    """Daily totals of one country against all other countries together."""
    cohort = binary_label(F.col("country") == country, country, f"Not {country}")
    return grouped_sum(p.withColumn("cohort", cohort), ["cohort", "date"], TOTALS)


def compare_series(p: DataFrame, countries: Sequence[str], measure: str) -> DataFrame:
    """One measure's country curves for listed countries, the panel's last date left out."""
    rows = before_latest(p, F.col("country").isin(list(countries)))
    return grouped_sum(rows, ["country", "date"], [measure])


def daily_series(p: DataFrame, country: str, change: str) -> DataFrame:
    """One country's daily change tagged with its 7-day-block week number,
    the panel's last date left out."""
    rows = before_latest(p, F.col("country") == country)
    return grouped_sum(rows, ["date"], [change]).withColumn("week", week_block("date"))


def series_ranges(series: DataFrame, entity: str = "country", value: str = "new_confirmed",
                  date: str = "date") -> DataFrame:
    """Date and value range of each entity's series, and the shared value range."""
    per = series.groupBy(entity).agg(
        F.min(date).alias("min_date"), F.max(date).alias("max_date"),
        F.min(value).alias("min_value"), F.max(value).alias("max_value"))
    # The shared range is a scalar subquery on the same series, not a join.
    return per.withColumns({
        "shared_min_value": series.select(F.min(value)).scalar(),
        "shared_max_value": series.select(F.max(value)).scalar(),
    })


def country_status(p: DataFrame, mapping: DataFrame) -> DataFrame:
    """Status label per distinct country from a country-to-status table ('other' if absent)."""
    countries = p.select("country").distinct()
    return label_by_lookup(countries, mapping, "country", "status", "other")


def rolling_means_by_country(p: DataFrame, k: int = 7) -> DataFrame:
    """Trailing k-row means of each country's three summed daily changes, for every country.

    A country's change on a date is NULL if any of its rows lacks it. The window
    runs over one summed row per country and date.
    """
    out = grouped_sum(p, ["country", "date"], CHANGES)
    names = [f"{c}_rollmean_{k}" for c in CHANGES]
    for change, name in zip(CHANGES, names):
        out = rolling_mean(out, ["country"], change, k, name=name)
    return out.select("country", "date", *names)


def rolling_trend_by_status(p: DataFrame, mapping: DataFrame, n: int = 20,
                            k: int = 7) -> DataFrame:
    """Trailing k-row mean of daily new cases for the ``worst_n`` countries, with status."""
    series = worst_n_series(p, n)
    smoothed = rolling_mean(series, ["country"], "new_confirmed", k,
                            name=f"new_confirmed_rollmean_{k}")
    labelled = label_by_lookup(smoothed, mapping, "country", "status", "other")
    return labelled.select("country", "date", "status", "new_confirmed",
                           f"new_confirmed_rollmean_{k}")

