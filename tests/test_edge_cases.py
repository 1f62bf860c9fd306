"""Hand-made wide CSVs exercising missing values, zero bases, joins and ordering.

The dates cross a year end, so text order differs from date order. Every
expected value below was worked out by hand.
"""

import math

import pytest
from pyspark.sql import functions as F

from cumulus.functions.expressions import week_block
from cumulus.operators.selection import before_latest, latest_in_subset, latest_snapshot
from cumulus.operators.series import rolling_mean
from cumulus.plans import panel, profiles, reports
from cumulus.sources.wide import read_wide

HEADER = "Province/State,Country/Region,Lat,Long,12/30/20,12/31/20,1/1/21,1/2/21\n"
CONFIRMED = HEADER + ""","Alpha, South",1.5,10.0,0,0,4,10
North,Beta,2.0,20.0,5,8,7,7
South,Beta,,,1,2,3,3
,Gamma,4.0,-30.0,2,,4,5
"""
# Beta/North has other coordinates here and must still join.
DEAD = HEADER + ""","Alpha, South",1.5,10.0,0,0,0,1
North,Beta,2.1,20.1,0,1,1,2
South,Beta,,,0,0,-1,0
,Gamma,4.0,-30.0,0,0,1,1
"""
# Beta/South is absent; the country-level Beta row matches nothing.
RECOVERED = HEADER + ""","Alpha, South",1.5,10.0,0,1,1,2
North,Beta,2.0,20.0,0,2,3,4
,Beta,3.0,25.0,1,3,5,6
,Gamma,4.0,-30.0,0,1,1,2
"""


@pytest.fixture(scope="module")
def p(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("wide_csv")
    wides, styles = {}, {}
    for measure, text in (("confirmed", CONFIRMED), ("dead", DEAD), ("recovered", RECOVERED)):
        path = folder / f"{measure}.csv"
        path.write_text(text)
        wides[measure] = read_wide(spark, str(path))
        styles[measure] = "csv"
    return panel.enriched_panel(wides, styles).cache()


def _series(p, country, column, subregion=""):
    rows = (p.where((F.col("country") == country) & (F.col("subregion") == subregion))
            .orderBy("date").select(column).collect())
    return [r[0] for r in rows]


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == pytest.approx(b)


def test_shape(p):
    assert p.count() == 16
    assert p.select("country").distinct().count() == 3
    assert p.select("country", "subregion").distinct().count() == 4
    assert p.select("date").distinct().count() == 4


def test_quoted_comma_and_blank_subregion(p):
    assert _series(p, "Alpha, South", "subregion") == ["", "", "", ""]


def test_growth_from_zero_base(p):
    got = _series(p, "Alpha, South", "confirmed_inc")
    want = [None, float("nan"), float("inf"), 150.0]
    assert all(_same(a, b) for a, b in zip(got, want)), got


def test_guarded_percentages(p):
    assert _series(p, "Alpha, South", "death_pct") == [0.0, 0.0, 0.0, 10.0]
    got = _series(p, "Gamma", "death_pct")
    assert all(_same(a, b) for a, b in zip(got, [0.0, None, 25.0, 20.0])), got


def test_change_needs_both_rows(p):
    assert _series(p, "Gamma", "new_confirmed") == [None, None, None, 1]


def test_join_ignores_coordinates_and_keeps_unmatched(p):
    assert _series(p, "Beta", "deaths", "North") == [0, 1, 1, 2]
    assert _series(p, "Beta", "recovered", "South") == [None, None, None, None]
    assert _series(p, "Beta", "lat", "North") == [2.0] * 4


def test_negative_audits(p):
    neg_totals = reports.negative_totals_audit(p).collect()
    assert [(r.country, r.subregion, str(r.date)) for r in neg_totals] == [
        ("Beta", "South", "2021-01-01")]
    neg_changes = reports.negative_changes_audit(p).orderBy("rank").collect()
    assert [(r.subregion, str(r.date)) for r in neg_changes] == [
        ("North", "2021-01-01"), ("South", "2021-01-01")]


def test_leaderboard_strict_sums_and_ratio_of_sums(p):
    rows = reports.leaderboard_confirmed(p, None).orderBy("rank").collect()
    got = [(r.country, r.confirmed, r.deaths, r.recovered, r.pct_deaths) for r in rows]
    assert got == [("Beta", 10, 2, None, 20.0), ("Alpha, South", 10, 1, 2, 10.0),
                   ("Gamma", 5, 1, 2, 20.0)]


def test_top_n_keeps_ties(p):
    rows = reports.worst_n(p, 1).collect()
    assert sorted(r.country for r in rows) == ["Alpha, South", "Beta"]


def test_week_blocks_from_first_of_january(spark, p):
    weeks = p.select("date", week_block("date").alias("w")).distinct().orderBy("date").collect()
    assert [r.w for r in weeks] == [53, 53, 1, 1]


def test_latitude_profile(p):
    r = profiles.latitude_profile(p).collect()[0]
    assert (r.minimum, r.maximum, r.mean, r.median) == (1.5, 4.0, 2.5, 2.0)
    assert r.sd == pytest.approx(1.128152, abs=1e-6)
    assert r.IQR == pytest.approx(2.5)
    assert r.n_distinct == 3


def test_country_rolling_mean_needs_full_frame(p):
    beta = reports.grouped_sum(p.where(F.col("country") == "Beta"), ["country", "date"],
                               ["new_confirmed"])
    rolled = rolling_mean(beta, ["country"], "new_confirmed", 2).orderBy("date")
    assert [r.new_confirmed_rollmean_2 for r in rolled.collect()] == [None, None, 2.0, 0.0]


def test_latest_date_rules(p):
    last_day = p.agg(F.max("date")).collect()[0][0]
    without = p.where(~((F.col("country") == "Gamma") & (F.col("date") == last_day)))
    gamma = F.col("country") == "Gamma"
    assert latest_snapshot(without).where(gamma).count() == 0
    assert latest_in_subset(without, gamma).count() == 1
    assert before_latest(without, gamma).count() == 3


def test_month_of_any_year(spark):
    df = spark.createDataFrame(
        [("X", "", "2020-04-03"), ("X", "", "2021-04-30"), ("X", "", "2021-05-01"), ("X", "", None)],
        "country string, subregion string, date string").withColumn("date", F.to_date("date"))
    from cumulus.operators.selection import filter_month
    assert filter_month(df, 4).count() == 2


def test_general_plan_matches_fast_plan(spark, p, tmp_path):
    """A header with a repeated date forces the window-based plan; on a
    repeat-free copy both plans agree."""
    folder = tmp_path
    wides = {}
    for measure, text in (("confirmed", CONFIRMED), ("dead", DEAD), ("recovered", RECOVERED)):
        path = folder / f"{measure}.csv"
        path.write_text(text)
        wides[measure] = read_wide(spark, str(path))
    general = panel.enrich(panel._merged_plain(wides, {m: "csv" for m in wides}))
    assert sorted(map(repr, general.collect())) == sorted(map(repr, p.collect()))
