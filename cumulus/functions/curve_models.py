"""Models of one country's curve, as functions of numpy arrays.

A curve is the repaired total on each date. Spark runs these on one array per
country; a country has as many values as there are days, however many
locations it has.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Days ahead that a forecast covers, and days that it is made from.
AHEAD, BASE = 14, 28
#: How far a forecast follows the last weekly growth, and how far its change.
CANDIDATES = ((0.0, 0.0), (0.5, 0.0), (0.8, 0.0), (1.0, 0.0), (1.0, 0.5), (1.0, 1.0))
#: Days before the last one at which the candidates are tried out.
TRIALS = (14, 21, 28)


def _new_counts(curve: np.ndarray, days: int) -> np.ndarray:
    """The last daily changes; days before the first one had none."""
    return np.concatenate([np.zeros(days), np.diff(curve)])[-days:]


def projections(curve: np.ndarray) -> np.ndarray:
    """What each candidate expects to be added on the next days, one row each."""
    weeks = _new_counts(curve, BASE).reshape(-1, 7)
    # A backlog reported on one day says nothing about the pace.
    weeks = np.minimum(weeks, 3 * np.median(weeks, axis=0) + 1)
    pace = weeks.sum(axis=1) + 0.5
    weekday = 7 * weeks.sum(axis=0) / max(weeks.sum(), 1e-9)
    growth = np.diff(np.log(pace))
    bend = np.clip((growth[-1] - growth[0]) / (len(growth) - 1), -0.3, 0.3)
    day = np.arange(AHEAD)
    week = (day + 4) / 7
    rates = [np.clip(follow * growth[-1] * week + turn * bend * week * (week + 1) / 2, -5, week) for follow, turn in CANDIDATES]
    return np.cumsum(np.exp(rates) * pace[-1] / 7 * weekday[day % 7], axis=1)


def forecast(curve: np.ndarray) -> np.ndarray:
    """Totals of the next days by the candidate that would have done best on earlier dates."""
    error = np.zeros(len(CANDIDATES))
    for days in TRIALS:
        if len(curve) > days:
            known, after = curve[:-days], curve[-days:][:AHEAD]
            error += np.abs(known[-1] + projections(known) - after).sum(axis=1)
    return curve[-1] + projections(curve)[error.argmin()]


def steady(curve: np.ndarray) -> np.ndarray:
    """Totals of the next days at the mean pace of the last seven."""
    return curve[-1] + np.arange(1, AHEAD + 1) * _new_counts(curve, 7).mean()


def phases(days: np.ndarray, values: np.ndarray, cost: float = 4.0, tie: float = 1e-6) -> list[tuple[int, int, float | None]]:
    """Splits a series into straight phases: first and last index and slope per day of each.

    A phase costs ``cost`` and the squared distances from its own least-squares
    line; the split with the least total of all is found by dynamic programming
    from the end. Among totals within ``tie``, earlier second, then third phases win.
    """
    n = len(values)
    x, y = days - days.mean(), values - values.mean()
    sums = np.concatenate([np.zeros((1, 5)), np.cumsum(np.stack([x, y, x * x, x * y, y * y], axis=1), axis=0)])
    count = np.arange(1, n + 1)

    def lines(first: int) -> tuple[np.ndarray, np.ndarray]:
        """Slope and squared distances of the phases from ``first`` to each later index."""
        size = count[: n - first]
        sx, sy, sxx, sxy, syy = (sums[first + 1 :] - sums[first]).T
        spread = sxx - sx * sx / size
        slope = np.divide(sxy - sx * sy / size, spread, out=np.zeros(len(size)), where=size > 1)
        rest = syy - sy * sy / size - slope * (sxy - sx * sy / size)
        return slope, np.where(size > 2, np.maximum(rest, 0), 0)

    least = np.zeros(n + 1)
    for first in range(n - 1, -1, -1):
        least[first] = (cost + lines(first)[1] + least[first + 1 :]).min()
    out, first, spare = [], 0, tie
    while first < n:
        slope, rest = lines(first)
        extra = cost + rest + least[first + 1 :] - least[first]
        length = int(np.flatnonzero(extra <= spare)[0])
        spare -= max(extra[length], 0)
        out.append((first, first + length, float(slope[length]) if length else None))
        first += length + 1
    return out


@lru_cache(2)
def _split_matrix(n: int, trend: float, change: float, balance: float) -> np.ndarray:
    """Trend and weekday part of a series of ``n`` values are this matrix times the series."""
    eye = np.eye(n)
    bends = np.diff(eye, 2, axis=0)
    weekly = eye[7:] - eye[:-7]
    week = np.array([eye[i : i + 7].sum(axis=0) for i in range(n - 6)]).reshape(-1, n)
    system = np.block([[eye + trend * bends.T @ bends, eye], [eye, eye + change * weekly.T @ weekly + balance * week.T @ week]])
    return np.linalg.lstsq(system, np.concatenate([eye, eye]), rcond=None)[0]


def trend_and_weekday(values: np.ndarray, trend: float = 1000.0, change: float = 10.0, balance: float = 10.0) -> tuple[np.ndarray, np.ndarray]:
    """Splits each row into a smooth trend, a weekday pattern and a rest.

    The split has the least sum of the squared rest, ``trend`` times the squared
    second differences of the trend, ``change`` times the squared differences of
    the pattern from one week to the next, and ``balance`` times its squared sums
    over seven days.
    """
    n = values.shape[1]
    both = values @ _split_matrix(n, trend, change, balance).T
    return both[:, :n], both[:, n:]


def best_lag(days: np.ndarray, cases: np.ndarray, deaths: np.ndarray, most: int = 28) -> tuple[int, float] | None:
    """The delay in days at which new deaths follow new cases best, and their correlation; None without any.

    ``cases`` and ``deaths`` are totals. Of equally good delays the shortest counts.
    """
    if len(days) < 2:
        return None
    new = np.full((2, int(days[-1] - days[0]) + 1), np.nan)
    new[:, (days[1:] - days[0]).astype(int)] = np.diff([cases, deaths], axis=1)
    found = []
    for lag in range(min(most + 1, new.shape[1])):
        pair = np.stack([new[0, : new.shape[1] - lag], new[1, lag:]])
        pair = pair[:, ~np.isnan(pair).any(axis=0)]
        if pair.shape[1] > 1 and np.ptp(pair, axis=1).min() > 1e-6:
            pair -= pair.mean(axis=1, keepdims=True)
            found.append((lag, float(pair[0] @ pair[1] / np.sqrt((pair[0] @ pair[0]) * (pair[1] @ pair[1])))))
    if not found:
        return None
    top = max(correlation for _, correlation in found)
    return next(f for f in found if f[1] >= top - 1e-9)


def row_medians(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Median of each row without its NaNs, and how many values it is taken from."""
    ordered, n = np.sort(values, axis=1), (~np.isnan(values)).sum(axis=1)
    row, last = np.arange(len(values)), values.shape[1] - 1
    return (ordered[row, np.clip((n - 1) // 2, 0, last)] + ordered[row, np.clip(n // 2, 0, last)]) / 2, n


def surroundings(days: np.ndarray, values: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each day the median of the values up to ``reach`` days around it, the median distance from that, and their number.

    A day's own value is left out, and so are days without one (NaN).
    """
    place = days - days[0] + reach
    calendar = np.full(int(place[-1]) + reach + 1, np.nan)
    calendar[place] = values
    around = np.lib.stride_tricks.sliding_window_view(calendar, 2 * reach + 1)[days - days[0]]
    around = np.delete(around, reach, axis=1)
    usual, n = row_medians(around)
    return usual, row_medians(np.abs(around - usual[:, None]))[0], n
