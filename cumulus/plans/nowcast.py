"""Estimates where recent totals will settle, from the reports that are in early."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.sources.feed import feed_location
from cumulus.streaming.upsert import latest_reports

LOCATION = ("country", "subregion")


def _last_dates(feed: DataFrame, days: int) -> DataFrame:
    """One row with ``last``, the feed's last ``days`` report dates, ascending."""
    last = feed.select("report_date").distinct().orderBy(F.desc("report_date")).limit(days)
    return F.broadcast(last.agg(F.sort_array(F.array_agg("report_date")).alias("last")))


def _newest(reports: str, condition: Callable[[Column], Column]) -> Column:
    """The greatest report of an array for which the condition holds."""
    return F.array_max(F.transform(F.filter(reports, condition), lambda r: r["report"]))


def _early(feed: DataFrame, last: DataFrame, wait: int, base: int) -> DataFrame:
    """Per location and day, what early reports say: ``known`` and ``expected``.

    A location that hasn't reported a day yet is expected to go on from its
    newest report at the pace since ``base`` days before that day.

    A report counts from some day on: ``since`` as the newest, ``since_old`` as
    the one to take the pace from. Of those that count from the same days only
    the greatest matters, so a location keeps few of them, however many came.
    """

    def first_day(before: int) -> Column:
        return F.get(F.filter("last", lambda day: (F.col("report_date") <= F.date_sub(day, before)) & (
            F.col("last_update") < F.timestamp_add("DAY", F.lit(wait), day.cast("timestamp_ntz")))), F.lit(0))

    reports = feed_location(feed).crossJoin(last).select(
        *LOCATION, first_day(0).alias("since"), first_day(base).alias("since_old"),
        F.struct("report_date", "last_update", "report_id", "confirmed").alias("report")).where("since IS NOT NULL")
    kept = reports.groupBy(*LOCATION, "since", "since_old").agg(F.max("report").alias("report"))
    located = kept.groupBy(*LOCATION).agg(F.collect_list(F.struct("since", "since_old", "report")).alias("reports"))
    day = F.col("day")
    found = located.crossJoin(last).select(*LOCATION, "reports", F.explode("last").alias("day")).select(
        *LOCATION, "day", _newest("reports", lambda r: r["since"] <= day).alias("new"),
        _newest("reports", lambda r: r["since_old"] <= day).alias("old")).where("new IS NOT NULL")
    pace = F.try_divide(F.col("new.confirmed") - F.col("old.confirmed"), F.date_diff("new.report_date", "old.report_date"))
    ahead = F.date_diff("day", "new.report_date") * F.greatest(pace, F.lit(0.0))
    return found.select(*LOCATION, "day", F.col("new.confirmed").alias("known"), (F.col("new.confirmed") + F.coalesce(ahead, F.lit(0.0))).alias("expected"))


def _settled(feed: DataFrame, last: DataFrame) -> DataFrame:
    """Per location and day, the count by all reports; between two report days on the straight line that joins them."""
    current = latest_reports(feed).groupBy(*LOCATION).agg(F.collect_list(F.struct("report_date", "confirmed")).alias("reports"))
    day = F.col("day")
    around = current.crossJoin(last).select(*LOCATION, "reports", F.explode("last").alias("day")).select(
        *LOCATION, "day", F.array_max(F.filter("reports", lambda r: r["report_date"] <= day)).alias("a"),
        F.array_min(F.filter("reports", lambda r: r["report_date"] >= day)).alias("b"))
    share = F.try_divide(F.date_diff("day", "a.report_date"), F.date_diff("b.report_date", "a.report_date"))
    between = F.col("a.confirmed") + F.coalesce(share * (F.col("b.confirmed") - F.col("a.confirmed")), F.lit(0.0))
    return around.select(*LOCATION, "day", F.coalesce(between, F.lit(0.0)).alias("final"))


def feed_nowcast(feed: DataFrame, days: int = 21, wait: int = 2, base: int = 7) -> DataFrame:
    """Countries' confirmed totals on recent days: as known early, as estimated from that, and as settled.

    Early reports are those issued before ``wait`` days after the day began. One
    row per country and each of the last ``days`` report dates. Reports move once,
    not once per day; only a location's few that matter are set against every day.
    Columns: country, report_date, known, estimate, final.
    """
    last = _last_dates(feed, days)
    early = _early(feed, last, wait, base).groupBy("country", "day").agg(F.sum("known").alias("known"), F.sum("expected").alias("expected"))
    settled = _settled(feed, last).groupBy("country", "day").agg(F.sum("final").alias("final"))
    return settled.join(early, ["country", "day"], "left").select(
        "country", F.col("day").alias("report_date"), F.coalesce("known", F.lit(0)).alias("known"),
        F.greatest(F.coalesce("expected", F.lit(0.0)), F.lit(0.0)).alias("estimate"), "final")
