"""Analyses of the revision feed and of its current state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.sources.feed import LOCATION_DAY, current_report, feed_location


def feed_daily_changes(state: DataFrame) -> DataFrame:
    """Daily changes per location from current location-day values.

    The previous row is the preceding report day present for the location
    (not the calendar day before); ``gap_days`` is the distance to it.
    """
    w = Window.partitionBy("country", "subregion").orderBy("report_date")
    out = state.withColumns({
        "new_confirmed": F.col("confirmed") - F.lag("confirmed").over(w),
        "new_deaths": F.col("deaths") - F.lag("deaths").over(w),
        "new_recovered": F.col("recovered") - F.lag("recovered").over(w),
        "gap_days": F.datediff(F.col("report_date"), F.lag("report_date").over(w)).cast("int"),
    })
    return out.select(*LOCATION_DAY, "new_confirmed", "new_deaths", "new_recovered", "gap_days")


def feed_late_reports(feed: DataFrame, min_delay_days: int = 3) -> DataFrame:
    """Distinct reports issued ``min_delay_days`` or more after their day began.

    ``superseded`` tells whether the location-day holds a report with a
    greater ``last_update`` (ties: greater ``report_id``).
    """
    reports = feed_location(feed).dropDuplicates(["report_id"])
    day_start = F.col("report_date").cast("timestamp_ntz")
    delay = F.expr("timestampdiff(DAY, CAST(report_date AS TIMESTAMP_NTZ), last_update)").cast("int")
    key = F.struct("last_update", "report_id")
    newest = F.max(key).over(Window.partitionBy(*LOCATION_DAY))
    out = reports.withColumns({"delay_days": delay, "superseded": key < newest})
    late = out.where(F.col("last_update") >= day_start + F.expr(f"INTERVAL {min_delay_days} DAYS"))
    return late.select("report_id", *LOCATION_DAY, "last_update", "delay_days", "superseded")


def feed_redelivery_audit(feed: DataFrame) -> DataFrame:
    """Per report day: rows, distinct reports, copies, locations and revised locations.

    One aggregation per location-day (partial per task), then one per day:
    each report id belongs to one location-day, so distinct ids add up.
    """
    per_key = feed_location(feed).groupBy(*LOCATION_DAY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("report_id").alias("ids"))
    day = per_key.groupBy("report_date").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        F.sum("ids").cast("long").alias("n_reports"),
        F.count(F.lit(1)).cast("long").alias("n_keys"),
        F.count_if(F.col("ids") > 1).cast("long").alias("n_revised"))
    return day.select("report_date", "n_rows", "n_reports",
                      (F.col("n_rows") - F.col("n_reports")).alias("n_copies"),
                      "n_keys", "n_revised")


def feed_vs_panel_reconcile(state: DataFrame, merged: DataFrame) -> DataFrame:
    """Full outer match of current feed values and panel values per location-day.

    Panel rows are limited to report days present in the feed (a semi join
    with the feed's distinct days). ``status`` is ``match``, ``differ``,
    ``feed_only`` or ``panel_only``.
    """
    days = state.select(F.col("report_date").alias("date")).distinct()
    panel = (merged.join(days, "date", "left_semi")
             .select(F.col("country").alias("__pc"), F.col("subregion").alias("__ps"),
                     F.col("date").alias("__pd"),
                     F.col("confirmed").alias("panel_confirmed"),
                     F.col("dead").alias("panel_dead"), F.lit(True).alias("__in_panel")))
    feed = state.select("country", "subregion", F.col("report_date").alias("date"),
                        F.col("confirmed").alias("feed_confirmed"),
                        F.col("deaths").alias("feed_deaths"), F.lit(True).alias("__in_feed"))
    cond = (feed["country"].eqNullSafe(panel["__pc"]) & feed["subregion"].eqNullSafe(panel["__ps"])
            & feed["date"].eqNullSafe(panel["__pd"]))
    j = feed.join(panel, cond, "full_outer")
    both = F.col("__in_feed").isNotNull() & F.col("__in_panel").isNotNull()
    equal = (F.col("feed_confirmed").eqNullSafe(F.col("panel_confirmed"))
             & F.col("feed_deaths").eqNullSafe(F.col("panel_dead")))
    status = (F.when(both & equal, "match").when(both, "differ")
              .when(F.col("__in_feed").isNotNull(), "feed_only").otherwise("panel_only"))
    return j.select(F.coalesce("country", "__pc").alias("country"),
                    F.coalesce("subregion", "__ps").alias("subregion"),
                    F.coalesce("date", "__pd").alias("date"),
                    "feed_confirmed", "panel_confirmed", "feed_deaths", "panel_dead",
                    status.alias("status"))


def feed_completeness_by_delay(feed: DataFrame) -> DataFrame:
    """Per country, report day and delay in days: what its locations had reported by then.

    A longer delay means a later report, so a location's current value at a
    delay is that of its last report up to it. Each location contributes only
    what changed at each delay, and one running total per country and report
    day adds the changes up.
    """
    # Whole days on the stored clock, in whatever time zone the session is.
    delay = F.greatest(F.expr("timestampdiff(DAY, CAST(report_date AS TIMESTAMP_NTZ), last_update)"), F.lit(0)).cast("int")
    reports = (feed.dropDuplicates(["report_id"])
               .select("country", F.coalesce("subregion", F.lit("")).alias("subregion"), "report_date",
                       delay.alias("delay_days"), "last_update", "report_id", "confirmed", "deaths"))
    location_day = ["country", "subregion", "report_date"]
    last = reports.groupBy(*location_day, "delay_days").agg(
        F.max(F.struct("last_update", "report_id", "confirmed", "deaths")).alias("r"))
    before = Window.partitionBy(*location_day).orderBy("delay_days")
    changed = last.select("country", "report_date", "delay_days", *[
        (F.col(f"r.{m}") - F.coalesce(F.lag(f"r.{m}").over(before), F.lit(0))).alias(m)
        for m in ("confirmed", "deaths")], (F.row_number().over(before) == 1).cast("long").alias("n_locations"))
    measures = ["n_locations", "confirmed", "deaths"]
    steps = changed.groupBy("country", "report_date", "delay_days").agg(*[F.sum(m).alias(m) for m in measures])
    so_far = Window.partitionBy("country", "report_date").orderBy("delay_days")
    known = steps.withColumns({m: F.sum(m).over(so_far.rowsBetween(Window.unboundedPreceding, 0)) for m in measures})
    final = F.last("confirmed").over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return known.withColumn("__final", final).select(
        "country", "report_date", "delay_days", *measures,
        F.when(F.col("__final") != 0, 100.0 * F.col("confirmed") / F.col("__final")).alias("pct_confirmed"))


COUNTS = ("confirmed", "deaths", "recovered")


def checked_reports(feed: DataFrame) -> DataFrame:
    """Distinct reports with ``reasons``, the checks that each one fails (empty if none).

    * ``negative_count``: a count is below zero;
    * ``below_previous_day``: a count is below that of the location's preceding
      report day, as its current report gives it, whether that one passes or not;
    * ``dated_after_update``: the report day begins after the report was issued.

    A NULL on either side of a comparison fails no check.
    """
    reports = feed_location(feed).dropDuplicates(["report_id"])
    # One row per location and day, so the window holds as many rows as there are days.
    days = reports.groupBy(*LOCATION_DAY).agg(current_report(*COUNTS).alias("current"))
    by_day = Window.partitionBy("country", "subregion").orderBy("report_date")
    previous = days.select(*LOCATION_DAY, F.lag("current").over(by_day).alias("previous"))

    def any_of(conditions: list[Column]) -> Column:
        return F.greatest(*(F.coalesce(c, F.lit(False)) for c in conditions))

    checks = {
        "negative_count": any_of([F.col(c) < 0 for c in COUNTS]),
        "below_previous_day": any_of([F.col(c) < F.col(f"previous.{c}") for c in COUNTS]),
        "dated_after_update": F.col("report_date").cast("timestamp_ntz") > F.col("last_update"),
    }
    reasons = F.array_compact(F.array(*(F.when(failed, F.lit(name)) for name, failed in checks.items())))
    return reports.join(previous, list(LOCATION_DAY)).withColumn("reasons", reasons).drop("previous")
