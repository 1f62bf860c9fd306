"""Unusual days and early estimates against plain Python, and the report as a whole."""

import datetime as dt
import statistics

from cumulus.plans import jobs
from cumulus.plans.nowcast import feed_nowcast


def test_full_report(spark, sf0001):
    first = {r.table_name: r.n_rows for r in jobs.full_report(spark, sf0001).collect()}
    again = {r.table_name: r.n_rows for r in jobs.full_report(spark, sf0001).collect()}
    assert first == again and len(first) == 32 and first["country_daily_report"] == 15 and first["country_count"] == 1


def test_each_measure_is_a_table_of_its_own(spark, tmp_path):
    columns = "province_state string, country_region string, lat double, long double, d_2020_01_22 long"
    for i, table in enumerate(("confirmed_wide", "deaths_wide", "recovered_wide")):
        spark.createDataFrame([("x", "A", 1.0, 2.0, i)], columns).write.parquet(f"{tmp_path}/{table}.parquet")
    long = jobs.ingest_measure_long(spark, str(tmp_path))
    assert {(r.measure, r.value) for r in long.collect()} == {("confirmed", 0), ("dead", 1), ("recovered", 2)}
    assert {f.split("/")[-2].rsplit("-", 1)[0] for f in long.inputFiles()} == {"confirmed-long", "dead-long", "recovered-long"}
