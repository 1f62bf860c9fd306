import datetime as dt
import os

import pytest

from cumulus.plans import feed, jobs, panel
from cumulus.sources.wide import read_wide_csv

DAY = dt.date(2020, 12, 11)


def test_completeness_by_delay(spark):
    at = lambda days, hour=0: dt.datetime(2020, 12, 11, hour) + dt.timedelta(days=days)
    rows = [(1, "Velia", None, DAY, at(0, 5), 10, 1), (1, "Velia", None, DAY, at(0, 5), 10, 1),
            (2, "Velia", "", DAY, at(2), 8, 1), (3, "Velia", "North", DAY, at(1, 23), 5, 0),
            (4, "Velia", "North", DAY, at(-1), 4, 0), (5, "Norwind", None, DAY, at(0), 0, 0)]
    reports = spark.createDataFrame(rows, "report_id long, country string, subregion string, "
                                          "report_date date, last_update timestamp_ntz, confirmed long, deaths long")
    got = sorted(tuple(r)[:1] + tuple(r)[2:] for r in feed.feed_completeness_by_delay(reports).collect())
    assert got == [("Norwind", 0, 1, 0, 0, None), ("Velia", 0, 2, 14, 1, 100 * 14 / 13),
                   ("Velia", 1, 2, 15, 1, 100 * 15 / 13), ("Velia", 2, 2, 13, 1, 100.0)]


def test_exact_quantiles_match_pandas(spark, sf0001):
    rows = jobs.enriched_panel(spark, sf0001).toPandas()
    for r in jobs.exact_measure_quantiles(spark, sf0001).collect():
        want = rows[r.key].dropna().astype(float).quantile([0.25, 0.5, 0.75]).tolist()
        assert [r.q25, r.median, r.q75] == pytest.approx(want)


def test_country_means_agree_with_the_largest_countries(spark, sf0001):
    every = jobs.panel_rolling_means_by_country(spark, sf0001)
    some = jobs.rolling_trend_by_status(spark, sf0001).select("country", "date", "new_confirmed_rollmean_7")
    assert some.count() and some.exceptAll(every.select(some.columns)).count() == 0


def test_panel_from_csv_keeps_names(spark, tmp_path):
    name = 'Velia, "the\nwide" '
    quoted = '"' + name.replace('"', '""') + '"'
    head = "Province/State,Country/Region,Lat,Long"
    files = {"c": f"{head},1/1/20,1/2/20\n,{quoted},1.5,2,7,\n", "d": f"Lat,Long,1/1/20,Country/Region,Province/State\n0,0,3,{quoted},\n0,0,4,{quoted},\n",
             "r": f"{head},1/2/20,1/1/20\nNorth,Norwind,0,0,1,2\n"}
    for stem, text in files.items():
        (tmp_path / f"{stem}.csv").write_text(text, encoding="utf-8", newline="")
    rows = panel.panel_from_csv(spark, *(os.path.join(tmp_path, f"{s}.csv") for s in files)).collect()
    assert sorted(map(tuple, rows), key=str) == [
        (name, "", dt.date(2020, 1, 1), 1.5, 2.0, 7, 3, None), (name, "", dt.date(2020, 1, 1), 1.5, 2.0, 7, 4, None),
        (name, "", dt.date(2020, 1, 2), 1.5, 2.0, None, None, None)]


def test_delays_do_not_depend_on_the_time_zone(spark):
    """A made-up report exactly one day after its day began, when clocks went forward."""
    report = [(1, "A", None, dt.date(2020, 3, 8), dt.datetime(2020, 3, 9), 5, 1, None)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        schema = "report_id long, country string, subregion string, report_date date, last_update timestamp_ntz, confirmed long, deaths long, recovered long"
        rows = feed.feed_completeness_by_delay(spark.createDataFrame(report, schema)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.delay_days for r in rows] == [1]


@pytest.mark.parametrize("name, split", [('Sint "Velia", North', True), ("Two\nlines", False)])
def test_csv_files_are_split_where_lines_are_rows(spark, tmp_path, name, split):
    """Made-up names with a comma and quotes, or a line break; both ways of reading give the same rows."""
    quoted = name.replace('"', '""')
    lines = ["Province/State,Country/Region,Lat,Long,1/22/20", *[f'"{quoted}",C{i},1,2,{i}' for i in range(3000)]]
    path = tmp_path / "confirmed.csv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
        wide = read_wide_csv(spark, str(path))
        assert (wide.rdd.getNumPartitions() > 1) == split
        assert {tuple(r) for r in wide.collect()} == {(name, f"C{i}", 1.0, 2.0, i) for i in range(3000)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
