"""Models of country curves against brute force on short, made-up series, and their laws on whole tables."""

import itertools

import numpy as np
import pandas as pd
import pytest

from cumulus.functions.curve_models import AHEAD, best_lag, forecast, phases, steady, trend_and_weekday
from cumulus.plans import jobs


def brute_phases(x, y, cost):
    found = []
    for cuts in itertools.product([False, True], repeat=len(y) - 1):
        ends = [0, *[i + 1 for i, cut in enumerate(cuts) if cut], len(y)]
        total = 0.0
        for a, b in itertools.pairwise(ends):
            total += cost
            if b - a > 2:
                total += ((y[a:b] - np.polyval(np.polyfit(x[a:b], y[a:b], 1), x[a:b])) ** 2).sum()
        found.append((total, ends[1:-1]))
    least = min(found)[0]
    return min(starts + [len(y)] for total, starts in found if total <= least + 1e-6)[:-1]


def test_phases():
    rng = np.random.default_rng(2)
    for n in range(1, 10):
        for cost in (0.3, 4.0):
            x = np.cumsum(rng.integers(1, 3, n)).astype(float)
            y = rng.normal(size=n) * 2
            found = phases(x, y, cost)
            assert [a for a, _, _ in found[1:]] == brute_phases(x, y, cost) and found[-1][1] == n - 1
    assert phases(np.arange(50.0), np.zeros(50)) == [(0, 49, 0.0)]


def test_weekday_pattern_is_the_least_split():
    rng = np.random.default_rng(3)
    day = np.arange(90)
    pattern = np.array([0.2, 0.1, 0.0, 0.1, 0.2, -0.3, -0.3])
    y = 3 + day / 40 + pattern[day % 7] + rng.normal(size=90) * 0.02

    def cost(t, w):
        return ((y - t - w) ** 2).sum() + 1000 * (np.diff(t, 2) ** 2).sum() + 10 * ((w[7:] - w[:-7]) ** 2).sum() + 10 * (np.convolve(w, np.ones(7), "valid") ** 2).sum()

    trend, weekday = (part[0] for part in trend_and_weekday(y[None]))
    least = cost(trend, weekday)
    assert all(cost(trend + a, weekday + b) > least for a, b in rng.normal(size=(50, 2, 90)) * 1e-3)
    assert np.abs(weekday - pattern[day % 7]).max() < 0.06


def test_lag_of_deaths():
    rng = np.random.default_rng(4)
    new = rng.integers(0, 100, 120).astype(float)
    cases, deaths = np.cumsum(new), np.cumsum(np.concatenate([np.zeros(9), new[:-9]])) * 0.02
    assert best_lag(np.arange(120), cases, deaths) == (9, pytest.approx(1))
    assert best_lag(np.arange(120), cases, deaths * 7)[0] == 9
    assert best_lag(np.arange(120), cases, np.arange(120.0)) is None and best_lag(np.arange(1), cases[:1], deaths[:1]) is None


@pytest.mark.parametrize("curve", [np.zeros(1), np.arange(5.0), np.zeros(60), np.arange(200.0) ** 2, np.cumsum(np.tile([0, 0, 9000, 1, 2, 0, 5], 12))])
def test_forecasts_rise(curve):
    for ahead in (forecast(curve), steady(curve)):
        assert len(ahead) == AHEAD and (np.diff(np.append(curve[-1], ahead)) >= 0).all()


def wide(spark, rows, days):
    names = [f"d_2020_03_{i + 1:02d}" for i in range(days)]
    return spark.createDataFrame(rows, "province_state string, country_region string, lat double, long double, " + ", ".join(f"{n} long" for n in names))


def test_forecast_job(spark, sf001):
    rows = jobs.confirmed_forecast(spark, sf001).toPandas()
    error = lambda name: (rows[name] - rows.confirmed).abs().sum()
    assert error("forecast") <= 0.5 * error("steady") and len(rows) == AHEAD * rows.country.nunique()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_curve_jobs_on_whole_tables(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    series = jobs.repaired_country_series(spark, path).toPandas().sort_values(["country", "date"])
    assert (series.groupby("country").confirmed.diff().dropna() >= -1e-6).all() and not series.duplicated(["country", "date"]).any()
    parts = jobs.weekday_pattern(spark, path).toPandas()
    assert np.allclose(parts.trend * parts.weekday_factor * parts.rest_factor, 1 + parts.new_confirmed)
    split = jobs.curve_phases(spark, path).toPandas()
    days = (pd.to_datetime(split.end_date) - pd.to_datetime(split.start_date)).dt.days + 1
    assert (days.groupby(split.country).sum() == series.date.nunique() - 7).all()
    lags = jobs.death_lag(spark, path).toPandas()
    assert lags.lag_days.dropna().between(0, 28).all() and (lags.lagged_death_pct.fillna(100) >= lags.death_pct - 1e-9).all()
