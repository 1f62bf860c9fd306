"""Keep the current count per location and report day as the feed streams in.

The stream groups reports by location-day and keeps, in Spark's state store,
the current report (greatest ``last_update``, ties by ``report_id``) and the
set of report ids seen. Redelivered copies change neither. In ``update``
mode each micro-batch emits only the location-days it changed, with their
full current values, and ``foreachBatch`` upserts them into a table:

* ``<table>/location_day``: the current report of every location and day;
* ``<table>/country_day``: country totals of the report days that a batch
  touched, recomputed from the current location-days.

Both are keyed tables (see ``cumulus.streaming.keyed_table``): a repeated batch
replaces its own output, so together with the checkpoint every report is counted
exactly once and nothing is lost.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cumulus.functions.expressions import strict_sum
from cumulus.sources.feed import LOCATION_DAY, current_report, feed_location, read_feed_stream
from cumulus.streaming.keyed_table import KeyedTable

STATE_COLUMNS = ("country", "subregion", "report_date", "last_update", "report_id",
                 "confirmed", "deaths", "recovered", "n_reports")
COUNTRY_COLUMNS = ("country", "report_date", "confirmed", "deaths", "recovered", "n_locations")


def latest_reports(feed: DataFrame) -> DataFrame:
    """Current report per location-day and the number of distinct reports.

    Works on a batch or a streaming feed. The id set per location-day holds
    that day's revisions only, a handful of ids, never a whole feed.
    """
    g = feed_location(feed).groupBy(*LOCATION_DAY).agg(
        current_report("confirmed", "deaths", "recovered").alias("__cur"),
        F.size(F.collect_set("report_id")).cast("long").alias("n_reports"))
    return g.select(*LOCATION_DAY, "__cur.last_update", "__cur.report_id", "__cur.confirmed",
                    "__cur.deaths", "__cur.recovered", "n_reports")


def country_day_totals(state: DataFrame) -> DataFrame:
    """Strict country totals per report day over current location-day rows."""
    return state.groupBy("country", "report_date").agg(
        strict_sum("confirmed").alias("confirmed"),
        strict_sum("deaths").alias("deaths"),
        strict_sum("recovered").alias("recovered"),
        F.count(F.lit(1)).cast("long").alias("n_locations"))


def location_days(table: str) -> KeyedTable:
    """Current report of every location and report day."""
    return KeyedTable(os.path.join(table, "location_day"), LOCATION_DAY)


def country_days(table: str) -> KeyedTable:
    """Current totals of every country and report day."""
    return KeyedTable(os.path.join(table, "country_day"), ("country", "report_date"))


def read_location_days(spark: SparkSession, table: str) -> DataFrame:
    """Current location-day state of an upsert table."""
    return location_days(table).read(spark).select(*STATE_COLUMNS)


def read_country_days(spark: SparkSession, table: str) -> DataFrame:
    """Current country totals per report day of an upsert table."""
    return country_days(table).read(spark).select(*COUNTRY_COLUMNS)


@dataclass
class FeedUpsert:
    """Writes each micro-batch of changed location-days into ``table``."""

    table: str

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        days = location_days(self.table)
        days.write(changed.select(*STATE_COLUMNS), batch_id)
        # Country totals of the touched report days, from the state as of this batch.
        touched = changed.select("country", "report_date").distinct()
        country_days(self.table).write(country_day_totals(days.before(spark, batch_id + 1, among=touched)), batch_id)


def start_feed_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
                      available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the upsert stream from feed files in ``source`` into ``table``.

    ``checkpoint`` must be a folder on shared storage (under
    ``spark.checkpoint.dir`` on a cluster); restarting with the same
    checkpoint resumes after the last committed batch. With
    ``available_now`` the stream processes what is there and stops.
    """
    feed = read_feed_stream(spark, source, max_files_per_trigger)
    writer = (latest_reports(feed).writeStream
              .outputMode("update")
              .foreachBatch(FeedUpsert(table))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def run_feed_upsert(spark: SparkSession, source: str, folder: str) -> str:
    """Process every available feed file into the upsert table under ``folder``.

    Returns the table path. Calling it again with the same ``folder`` resumes
    from the checkpoint and only applies files that arrived since.
    """
    table = os.path.join(folder, "table")
    query = start_feed_upsert(spark, source, table, os.path.join(folder, "checkpoint"))
    query.awaitTermination()
    return table
