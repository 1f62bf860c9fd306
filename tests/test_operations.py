"""Single-operator jobs checked against brute force over the collected panel.

The sf0.001 panel is small enough to collect; pandas then recomputes each
operator's result row by row, and the Spark job must give the same rows.
"""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from cumulus.plans import jobs, operations
from cumulus.plans import settings as S
from cumulus.sources.wide import IDENTIFIERS, parse_day_header

MEASURES = ["confirmed", "deaths", "recovered", "new_confirmed", "new_deaths", "new_recovered"]


@pytest.fixture(scope="module")
def panel_pd(spark, sf0001):
    return jobs.enriched_panel(spark, sf0001).toPandas()


def _rows(df):
    def norm(v):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return None
        if isinstance(v, (float, np.floating)):
            return round(float(v), 6)
        if isinstance(v, np.integer):
            return int(v)
        return v
    return Counter(tuple(norm(v) for v in r) for r in df)


def test_statistics_match_pandas(spark, sf0001, panel_pd):
    want = {}
    for m in MEASURES:
        v = panel_pd[m].dropna().astype(float)
        want[m] = {"minimum": v.min(), "maximum": v.max(), "mean": v.mean(),
                   "median": v.quantile(0.5), "sd": v.std(ddof=1),
                   "IQR": v.quantile(0.75) - v.quantile(0.25), "n_distinct": v.nunique()}
    for job, cols in ((operations.agg_min_max, ["minimum", "maximum"]),
                      (operations.agg_mean, ["mean"]), (operations.agg_median, ["median"]),
                      (operations.agg_stddev, ["sd"]), (operations.agg_iqr, ["IQR"]),
                      (operations.agg_n_distinct, ["n_distinct"])):
        got = {r["key"]: r for r in job(spark, sf0001).collect()}
        assert set(got) == set(MEASURES)
        for m in MEASURES:
            for c in cols:
                assert got[m][c] == pytest.approx(want[m][c], rel=1e-9), (job.__name__, m, c)


def test_filters_match_pandas(spark, sf0001, panel_pd):
    p = panel_pd
    last = p["date"].max()
    watch = p[p["country"].isin(S.WATCHLIST)]
    cases = {
        operations.filter_equal: p[p["country"] == S.FOCUS_COUNTRY],
        operations.filter_not_equal: p[p["country"] != S.WORLD_EXCLUDED],
        operations.filter_in_list: watch,
        operations.filter_any_negative: p[(p[MEASURES] < 0).any(axis=1)],
        operations.latest_snapshot: p[p["date"] == last],
        operations.latest_in_subset: watch[watch["date"] == watch["date"].max()],
        operations.before_latest: p[p["country"].isin(S.COMPARISON) & (p["date"] < last)],
        operations.filter_month: p[pd.to_datetime(p["date"]).dt.month == S.DRILLDOWN_MONTH],
    }
    for job, want in cases.items():
        got = job(spark, sf0001)
        assert _rows(got.collect()) == _rows(want[got.columns].itertuples(index=False)), \
            job.__name__


def test_grouped_sum_is_strict(spark, sf0001, panel_pd):
    def strict(s):
        return None if s.isna().any() else s.sum()
    g = panel_pd.groupby(["country", "date"], dropna=False)
    want = g[MEASURES].agg(strict).reset_index()
    got = operations.grouped_sum(spark, sf0001)
    assert _rows(got.collect()) == _rows(want[got.columns].itertuples(index=False))


def test_sorts_and_top_k(spark, sf0001, panel_pd):
    keys = ["country", "subregion", "date"]
    ordered = panel_pd.sort_values(keys, kind="stable")[keys + ["confirmed", "deaths", "recovered"]]
    head = operations.head_rows(spark, sf0001).collect()
    tail = operations.tail_rows(spark, sf0001).collect()
    assert [tuple(r[:3]) for r in head] == [tuple(r) for r in ordered[keys].head(6).values]
    assert [tuple(r[:3]) for r in tail] == [tuple(r) for r in ordered[keys].tail(6).values]
    latest = panel_pd[panel_pd["date"] == panel_pd["date"].max()]
    ties = latest.dropna(subset=["deaths"]).copy()
    ties["rank"] = ties["deaths"].rank(method="min", ascending=False)
    want = ties[ties["rank"] <= S.LARGE_SET]
    got = operations.top_n_with_ties(spark, sf0001).collect()
    assert Counter((r.country, r.subregion, r.rank) for r in got) == Counter(
        zip(want["country"], want["subregion"], want["rank"].astype(int)))
    top = operations.top_k(spark, sf0001).orderBy("rank").collect()
    want_top = latest.sort_values(["confirmed", "country", "subregion"],
                                  ascending=[False, True, True], na_position="last")
    assert [r.confirmed for r in top] == list(want_top["confirmed"].head(S.LEADERBOARD_SIZE))


def test_parse_dates_reads_every_header(spark, sf0001):
    got = operations.parse_dates(spark, sf0001).select("day", "date").distinct().collect()
    for r in got:
        assert r.date == parse_day_header(r.day), r.day
    wide = spark.read.parquet(f"{sf0001}/confirmed_wide.parquet")
    assert {r.day for r in got} == {c for c in wide.columns if c not in IDENTIFIERS}


def test_day_text_forms(spark):
    from pyspark.sql import functions as F
    from cumulus.functions.expressions import day_text_to_date
    texts = ["d_2020_01_22", "1/22/20", "12/31/21", "d_2020_02_30", "13/1/20", "lat", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.d for r in df.select("t", day_text_to_date("t").alias("d")).collect()}
    for t in texts:
        want = None
        if t is not None:
            want = parse_day_header(t, "csv" if "/" in t else "stored")
        assert got[t] == want, t
    assert df.select(day_text_to_date(F.lit("d_2021_03_01"))).first()[0].isoformat() == "2021-03-01"
