"""The local-regression trend equals a direct weighted least-squares fit."""

import datetime as dt

import numpy as np
import pytest

from cumulus.operators.smooth import loess_trend


def brute_force(days, values, h):
    out = []
    for t in days:
        pts = [(s - t, y) for s, y in zip(days, values) if y is not None and abs(s - t) < h]
        if len(pts) < 3:
            out.append(None)
            continue
        d = np.array([p[0] for p in pts], dtype=float)
        y = np.array([p[1] for p in pts], dtype=float)
        w = (1 - (np.abs(d) / h) ** 3) ** 3
        X = np.vstack([np.ones_like(d), d, d * d]).T
        W = np.diag(w)
        coef = np.linalg.solve(X.T @ W @ X, X.T @ W @ y)
        out.append(coef[0])
    return out


def test_trend_matches_weighted_fit(spark):
    rng = np.random.default_rng(7)
    days = [i for i in range(60) if i not in (10, 11, 30)]       # gaps in the calendar
    values = [int(v) for v in rng.integers(-5, 500, len(days))]
    values[5] = None                                              # a missing value
    start = dt.date(2020, 12, 1)
    rows = [("s", start + dt.timedelta(days=d), v) for d, v in zip(days, values)]
    df = spark.createDataFrame(rows, "series string, date date, value long")
    got = {r.date: r.trend for r in loess_trend(df, ["series"], "value", "date", 7).collect()}
    want = brute_force(days, values, 7)
    for d, w in zip(days, want):
        g = got[start + dt.timedelta(days=d)]
        if w is None:
            assert g is None
        else:
            assert g == pytest.approx(w, rel=1e-9, abs=1e-9)
