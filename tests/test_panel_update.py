"""The panel kept up to date by the feed: stops, copies, order and late revisions change nothing in the end."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cumulus.plans import jobs

TOTALS = ["confirmed", "deaths", "recovered"]


def expected(merged, feed):
    """The panel with the whole feed applied at once."""
    feed = feed.assign(subregion=feed.subregion.fillna("")).drop_duplicates("report_id").sort_values(["last_update", "report_id"])
    current = feed.groupby(["country", "subregion", "report_date"]).tail(1).rename(columns={"report_date": "date"}).set_index(["country", "subregion", "date"])[TOTALS]
    panel = merged.rename(columns={"dead": "deaths"}).groupby(["country", "subregion", "date"])[TOTALS].max()
    both = current.combine_first(panel).sort_index()
    changes = both.groupby(level=[0, 1]).diff().add_prefix("new_")
    return both.join(changes).assign(from_feed=both.index.isin(current.index)).astype(float)


def same(found, wanted):
    found = found.toPandas().set_index(["country", "subregion", "date"]).sort_index()[wanted.columns].astype(float)
    pd.testing.assert_frame_equal(found, wanted)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_feed(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    merged = jobs.merged_panel(spark, path).where(F.col("country").isNotNull()).toPandas()
    same(jobs.panel_feed_update(spark, path), expected(merged, spark.read.parquet(f"{path}/case_reports.parquet").toPandas()))
