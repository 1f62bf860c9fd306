"""Jobs over a folder of input tables: each takes ``(spark, folder)``.

``folder`` holds the wide tables ``confirmed_wide``, ``deaths_wide`` and
``recovered_wide``, the revision feed ``case_reports`` and the label table
``status_map``, each as Parquet (see ``cumulus.sources.tables``). Every job
builds its plan from those tables and returns a DataFrame; nothing is
collected. The analyses of the enriched panel read it from the Parquet table
that ``cumulus.plans.store`` writes once below the shared folder named by
``spark.checkpoint.dir``; the streaming feed upsert keeps its table and
checkpoint there too.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.curve_models import AHEAD
from cumulus.operators.smooth import loess_trend
from cumulus.plans import audits, curves, feed, nowcast, panel, places, profiles, reports
from cumulus.plans import settings as S
from cumulus.plans.store import (
    input_fingerprint,
    stored_country_totals,
    stored_enriched_panel,
    stored_measures_long,
    stored_merged_panel,
    stored_quarantine,
)
from cumulus.session import run_folder, shared_folder
from cumulus.sources.feed import read_feed
from cumulus.sources.tables import (
    FEED_TABLE,
    INCOMING_TABLE,
    STATUS_TABLE,
    WIDE_TABLES,
    read_table,
    read_wide_tables,
    table_path,
)
from cumulus.streaming.panel_update import run_panel_update
from cumulus.streaming.upsert import (
    latest_reports,
    read_country_days,
    read_location_days,
    run_feed_upsert,
)


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched panel, written once under the shared folder and read back."""
    return stored_enriched_panel(spark, folder)


def _raw_wide(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Wide tables as stored (column order untouched), keyed by table name."""
    return {t: spark.read.parquet(table_path(folder, t)) for t in WIDE_TABLES.values()}


# Ingestion and panel ---------------------------------------------------------------

def ingest_measure_long(spark: SparkSession, folder: str) -> DataFrame:
    """Long measure tables (one folder per measure), written and read back."""
    return stored_measures_long(spark, folder)


def merged_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The merged panel, written and read back."""
    return stored_merged_panel(spark, folder)


def enriched_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched panel, written and read back by every later analysis."""
    return _panel(spark, folder)


def left_join_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The merged panel from long measure tables joined on location and day."""
    return panel.merged_panel_from_long(read_wide_tables(spark, folder))


def lag_delta(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched panel derived from the stored merged panel with one window
    per location (the general form, for any long panel)."""
    return panel.enrich(stored_merged_panel(spark, folder))


def build_panel_tables(spark: SparkSession, folder: str, out: str) -> dict[str, str]:
    """Write the long measures, merged panel, enriched panel, clean panel and
    quarantine as Parquet tables under ``out``; returns their paths."""
    wides = read_wide_tables(spark, folder)
    paths = {name: os.path.join(out, name) for name in
             ("measure_long", "merged_panel", "enriched_panel", "clean_panel", "quarantine")}
    panel.ingest_measures_long(wides).write.partitionBy("measure").parquet(paths["measure_long"])
    panel.merged_panel(wides).write.parquet(paths["merged_panel"])
    panel.enriched_panel(wides).write.parquet(paths["enriched_panel"])
    stored = spark.read.parquet(paths["enriched_panel"])
    audits.write_quarantine(stored, paths["clean_panel"], paths["quarantine"])
    return paths


# Audits ------------------------------------------------------------------------------

def wide_header_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.wide_header_audit(spark, _raw_wide(spark, folder))


def duplicate_locations_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_locations_audit(_raw_wide(spark, folder))


def unmatched_locations(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw_wide(spark, folder)
    return audits.unmatched_locations(raw["confirmed_wide"],
                                      {"deaths_wide": raw["deaths_wide"],
                                       "recovered_wide": raw["recovered_wide"]})


def panel_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows set aside with their reasons; the clean panel is written beside them."""
    return stored_quarantine(spark, folder)[1]


def unusual_days_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Daily changes that don't fit the weeks around them."""
    return audits.unusual_days_audit(_panel(spark, folder))


def negative_totals_audit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.negative_totals_audit(_panel(spark, folder))


def negative_changes_audit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.negative_changes_audit(_panel(spark, folder))


# Rollups and views ---------------------------------------------------------------------

def country_rollup_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_rollup_growth(_panel(spark, folder))


def world_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.world_series(_panel(spark, folder))


def hierarchy_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hierarchy_totals(_panel(spark, folder))


def location_rolling_means(spark: SparkSession, folder: str) -> DataFrame:
    return reports.location_rolling_means(_panel(spark, folder), S.ROLLING_DAYS)


def sorted_panel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sorted_panel(_panel(spark, folder))


def panel_tail_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.panel_tail_rows(_panel(spark, folder))


def latest_snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_snapshot_rows(_panel(spark, folder))


def stacked_measures(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stacked_measures(_panel(spark, folder))


def country_totals_skip_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_totals_skip_nulls(_panel(spark, folder))


def month_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    return reports.month_drilldown(_panel(spark, folder), S.DRILLDOWN_COUNTRY, S.DRILLDOWN_MONTH)


# Profiles ------------------------------------------------------------------------------

def country_list(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.country_list(_panel(spark, folder))


def country_count(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.country_count(_panel(spark, folder))


def location_list(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.location_list(_panel(spark, folder))


def location_count(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.location_count(_panel(spark, folder))


def date_list(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.date_list(_panel(spark, folder))


def date_count(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.date_count(_panel(spark, folder))


def panel_key_count(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.panel_key_count(_panel(spark, folder))


def longitude_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.longitude_profile(_panel(spark, folder))


def latitude_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.latitude_profile(_panel(spark, folder))


def coordinate_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.coordinate_profile(_panel(spark, folder))


def measure_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.measure_profile(_panel(spark, folder))


def approx_measure_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.approx_measure_profile(_panel(spark, folder))


def approx_location_count(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.approx_location_count(_panel(spark, folder))


# Leaderboards and snapshots ---------------------------------------------------------------

def leaderboard_confirmed(spark: SparkSession, folder: str) -> DataFrame:
    return reports.leaderboard_confirmed(_panel(spark, folder), S.LEADERBOARD_SIZE)


def leaderboard_deaths(spark: SparkSession, folder: str) -> DataFrame:
    return reports.leaderboard_deaths(_panel(spark, folder), S.LEADERBOARD_SIZE)


def worst_days(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_days(_panel(spark, folder), S.LEADERBOARD_SIZE)


def worst_days_excluding(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_days(_panel(spark, folder), S.LEADERBOARD_SIZE,
                                exclude=S.WORST_DAYS_EXCLUDED)


def watchlist_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return reports.watchlist_snapshot(_panel(spark, folder), S.WATCHLIST)


def confirmed_vs_deaths(spark: SparkSession, folder: str) -> DataFrame:
    return reports.confirmed_vs_deaths(_panel(spark, folder))


def top_confirmed_bars(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_confirmed_bars(_panel(spark, folder), S.BAR_COUNT)


def top_deaths_bars(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_deaths_bars(_panel(spark, folder), S.BAR_COUNT)


def category_order(spark: SparkSession, folder: str) -> DataFrame:
    from cumulus.operators.selection import category_order as order
    points = reports.confirmed_vs_deaths(_panel(spark, folder))
    return order(points, "country", "confirmed", "position", "median_confirmed")


# Series --------------------------------------------------------------------------------------

def country_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_daily_report(_panel(spark, folder), S.FOCUS_COUNTRY, S.REPORT_DAYS)


def world_series_excluding(spark: SparkSession, folder: str) -> DataFrame:
    return reports.world_series_excluding(_panel(spark, folder), S.WORLD_EXCLUDED)


def cohort_vs_rest_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cohort_vs_rest_series(_panel(spark, folder), S.COHORT_COUNTRY)


def compare_confirmed_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.compare_series(_panel(spark, folder), S.COMPARISON, "confirmed")


def compare_deaths_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.compare_series(_panel(spark, folder), S.COMPARISON, "deaths")


def daily_confirmed_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_series(_panel(spark, folder), S.FOCUS_COUNTRY, "new_confirmed")


def daily_deaths_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_series(_panel(spark, folder), S.FOCUS_COUNTRY, "new_deaths")


def trend_smooth(spark: SparkSession, folder: str) -> DataFrame:
    """Trend lines through the focus country's daily new cases and new deaths,
    stacked with a ``series`` column naming the change."""
    p = _panel(spark, folder)
    parts = []
    for change in ("new_confirmed", "new_deaths"):
        daily = reports.daily_series(p, S.FOCUS_COUNTRY, change)
        tagged = daily.select(F.lit(change).alias("series"), "date", "week",
                              F.col(change).alias("value"))
        parts.append(loess_trend(tagged, ["series"], "value", "date", S.TREND_BANDWIDTH_DAYS))
    return parts[0].unionByName(parts[1]).select("series", "date", "week", "value", "trend")


def worst_12(spark: SparkSession, folder: str) -> DataFrame:
    return reports.worst_n(_panel(spark, folder), S.SMALL_SET)


def worst_12_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.worst_n_series(_panel(spark, folder), S.SMALL_SET)


def worst_20(spark: SparkSession, folder: str) -> DataFrame:
    return reports.worst_n(_panel(spark, folder), S.LARGE_SET)


def worst_20_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.worst_n_series(_panel(spark, folder), S.LARGE_SET)


def series_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return reports.series_ranges(reports.worst_n_series(_panel(spark, folder), S.LARGE_SET))


def country_status(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_status(_panel(spark, folder), read_table(spark, folder, STATUS_TABLE))


def rolling_trend_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rolling_trend_by_status(_panel(spark, folder),
                                           read_table(spark, folder, STATUS_TABLE),
                                           S.LARGE_SET, S.ROLLING_DAYS)


def panel_rolling_means_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day trailing means of the three daily changes of every country."""
    return reports.rolling_means_by_country(_panel(spark, folder), S.ROLLING_DAYS)


def exact_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles of each total and daily change over all panel rows."""
    return profiles.exact_measure_quantiles(_panel(spark, folder))


# Repaired curves ------------------------------------------------------------------------------

def repaired_country_series(spark: SparkSession, folder: str) -> DataFrame:
    """Country totals per day without gaps and dips, from all locations of each table."""
    return curves.repaired_country_series(stored_country_totals(spark, folder))


def _confirmed_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired confirmed totals on the dates of their own table, one row per country."""
    wides = read_wide_tables(spark, folder)
    confirmed = stored_country_totals(spark, folder).where(F.col("measure") == "confirmed")
    return curves.on_dates(confirmed, curves.calendar(wides.values()), curves.calendar([wides["confirmed"]]))


def _confirmed_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired confirmed totals on the dates of their own table, one row per country and date."""
    return curves.daily_totals(_confirmed_curves(spark, folder))


def confirmed_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts for the last 14 dates from the earlier ones, beside what was reported.

    The same forecast for the 14 days after the last date is written to
    ``next`` in a new run folder.
    """
    wide = read_wide_tables(spark, folder)["confirmed"]
    dates = curves.calendar([wide])
    following = [dates[-1] + dt.timedelta(k + 1) for k in range(AHEAD)]
    curves.expected(_confirmed_curves(spark, folder), following).write.parquet(os.path.join(run_folder(spark, "forecast"), "next"))
    held_out = curves.forecasts(wide, dates[:-AHEAD], dates[-AHEAD:])
    reported = _confirmed_totals(spark, folder).select("country", "date", F.col("total").alias("confirmed"))
    return held_out.join(reported, ["country", "date"]).select("country", "date", "confirmed", "steady", "forecast")


def country_curve_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Countries in three groups by the shape of their new-case curve, with their status."""
    return curves.curve_groups(_confirmed_totals(spark, folder), read_table(spark, folder, STATUS_TABLE), S.CURVE_GROUPS)


def curve_phases(spark: SparkSession, folder: str) -> DataFrame:
    """When each wave of a country began to rise, slow down or fall, and how fast."""
    return curves.curve_phases(_confirmed_curves(spark, folder))


def weekday_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Daily new cases of every country as trend, weekday pattern and rest."""
    return curves.weekday_pattern(_confirmed_curves(spark, folder))


def nearest_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every location, with the new cases of the last week on both sides."""
    wide = read_wide_tables(spark, folder)["confirmed"]
    last_week = F.element_at("curve", -1) - F.coalesce(F.try_element_at("curve", F.lit(-8)), F.lit(0.0))
    new = curves.location_curves(wide, curves.calendar([wide])).select("country", "subregion", last_week.alias("new_cases")).checkpoint()
    near_new = new.select(F.col("country").alias("near_country"), F.col("subregion").alias("near_subregion"), F.col("new_cases").alias("near_new_cases"))
    near = places.nearest_locations(places.positions(wide))
    return near.join(new, ["country", "subregion"]).join(near_new, ["near_country", "near_subregion"]).select(
        "country", "subregion", "rank", "near_country", "near_subregion", "km", "new_cases", "near_new_cases")


def death_lag(spark: SparkSession, folder: str) -> DataFrame:
    """By how many days deaths trail cases in every country."""
    return curves.death_lag(stored_country_totals(spark, folder))


# Revision feed -------------------------------------------------------------------------------

def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, table_path(folder, FEED_TABLE))


def _streamed_state(spark: SparkSession, folder: str) -> str:
    """Run the upsert stream over the whole feed into a new run folder."""
    return run_feed_upsert(spark, table_path(folder, FEED_TABLE), run_folder(spark, "feed-upsert"))


def feed_latest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current location-day state after streaming the whole feed."""
    return read_location_days(spark, _streamed_state(spark, folder))


def panel_feed_update(spark: SparkSession, folder: str) -> DataFrame:
    """The panel's totals and changes after the whole feed has streamed into it."""
    return run_panel_update(spark, stored_merged_panel(spark, folder), table_path(folder, FEED_TABLE),
                            run_folder(spark, "panel-update"))


def feed_country_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Country totals per report day kept by the stream, after the whole feed."""
    return read_country_days(spark, _streamed_state(spark, folder))


def feed_daily_changes(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_daily_changes(latest_reports(_feed(spark, folder)))


def feed_late_reports(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_late_reports(_feed(spark, folder))


def feed_redelivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_redelivery_audit(_feed(spark, folder))


def feed_vs_panel_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    merged = stored_merged_panel(spark, folder)
    return feed.feed_vs_panel_reconcile(latest_reports(_feed(spark, folder)), merged)


def feed_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    """Where countries' recent totals will settle, estimated from early reports."""
    return nowcast.feed_nowcast(_feed(spark, folder))


def feed_completeness_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How complete each country's counts of a day were after each delay."""
    return feed.feed_completeness_by_delay(_feed(spark, folder))


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Screen incoming reports: one row per report that fails a check and reason.

    All reports are checked and written once, below a new run folder: those
    that pass as the clean feed (``outcome=clean``), the others with their reasons.
    """
    target = run_folder(spark, "incoming-reports")
    incoming = read_feed(spark, table_path(folder, INCOMING_TABLE))
    checked = feed.checked_reports(incoming).withColumn(
        "outcome", F.when(F.size("reasons") > 0, "quarantine").otherwise("clean"))
    checked.write.partitionBy("outcome").parquet(target)
    return spark.read.schema(checked.schema).parquet(target).where("outcome = 'quarantine'").select(
        "report_id", "country", "subregion", "report_date", "last_update",
        F.explode("reasons").alias("reason"))


# The whole report --------------------------------------------------------------------------

REPORT = (
    country_daily_report, country_list, country_count, location_list, location_count, date_list, date_count,
    panel_key_count, longitude_profile, latitude_profile, coordinate_profile, measure_profile,
    negative_totals_audit, negative_changes_audit, leaderboard_confirmed, leaderboard_deaths, worst_days,
    worst_days_excluding, watchlist_snapshot, confirmed_vs_deaths, top_confirmed_bars, top_deaths_bars,
    world_series_excluding, cohort_vs_rest_series, compare_confirmed_series, compare_deaths_series,
    daily_confirmed_series, daily_deaths_series, worst_12_series, month_drilldown, worst_20_series,
    rolling_trend_by_status,
)


def full_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write every table of the report from one panel, several at a time: table_name, n_rows.

    The tables lie in a folder below the shared one that is named after the
    input, so running the report again replaces them.
    """
    _panel(spark, folder)
    inputs = [table_path(folder, t) for t in (*WIDE_TABLES.values(), STATUS_TABLE)]
    target = os.path.join(shared_folder(spark), f"report-{input_fingerprint(spark, inputs)}")

    def write(table) -> tuple[str, int]:
        path = os.path.join(target, table.__name__)
        table(spark, folder).write.mode("overwrite").parquet(path)
        return table.__name__, spark.read.parquet(path).count()

    with ThreadPoolExecutor(4) as pool:
        written = list(pool.map(write, REPORT))
    return spark.createDataFrame(written, "table_name string, n_rows long")
