"""The daily country report reproduces a recorded 15-day report.

Input totals for one country over 16 days (the first day seeds the previous
values); changes must match exactly and rates at three significant digits.
"""

import datetime as dt

import pytest
from pyspark.sql import types as T

from cumulus.plans import panel, reports

TOTALS = [
    ("2021-01-09", 8075998, 202631, 7205410), ("2021-01-10", 8105790, 203100, 7231336),
    ("2021-01-11", 8131612, 203580, 7273237), ("2021-01-12", 8195637, 204690, 7284945),
    ("2021-01-13", 8256536, 205964, 7347080), ("2021-01-14", 8324294, 207095, 7394739),
    ("2021-01-15", 8393492, 208246, 7438075), ("2021-01-16", 8455059, 209296, 7485823),
    ("2021-01-17", 8488099, 209847, 7509009), ("2021-01-18", 8511770, 210299, 7560460),
    ("2021-01-19", 8573864, 211491, 7618080), ("2021-01-20", 8638249, 212831, 7618080),
    ("2021-01-21", 8697368, 214147, 7673092), ("2021-01-22", 8753920, 215243, 7746910),
    ("2021-01-23", 8816254, 216445, 7775928), ("2021-01-24", 8844577, 217037, 7821376),
]
# date, new_confirmed, new_deaths, new_recovered, confirmed_inc, deaths_inc,
# recovered_inc, death_pct, recovery_pct
EXPECTED = [
    ("2021-01-10", 29792, 469, 25926, 0.369, 0.231, 0.360, 2.51, 89.2),
    ("2021-01-11", 25822, 480, 41901, 0.319, 0.236, 0.579, 2.50, 89.4),
    ("2021-01-12", 64025, 1110, 11708, 0.787, 0.545, 0.161, 2.50, 88.9),
    ("2021-01-13", 60899, 1274, 62135, 0.743, 0.622, 0.853, 2.49, 89.0),
    ("2021-01-14", 67758, 1131, 47659, 0.821, 0.549, 0.649, 2.49, 88.8),
    ("2021-01-15", 69198, 1151, 43336, 0.831, 0.556, 0.586, 2.48, 88.6),
    ("2021-01-16", 61567, 1050, 47748, 0.734, 0.504, 0.642, 2.48, 88.5),
    ("2021-01-17", 33040, 551, 23186, 0.391, 0.263, 0.310, 2.47, 88.5),
    ("2021-01-18", 23671, 452, 51451, 0.279, 0.215, 0.685, 2.47, 88.8),
    ("2021-01-19", 62094, 1192, 57620, 0.730, 0.567, 0.762, 2.47, 88.9),
    ("2021-01-20", 64385, 1340, 0, 0.751, 0.634, 0.0, 2.46, 88.2),
    ("2021-01-21", 59119, 1316, 55012, 0.684, 0.618, 0.722, 2.46, 88.2),
    ("2021-01-22", 56552, 1096, 73818, 0.650, 0.512, 0.962, 2.46, 88.5),
    ("2021-01-23", 62334, 1202, 29018, 0.712, 0.558, 0.375, 2.46, 88.2),
    ("2021-01-24", 28323, 592, 45448, 0.321, 0.274, 0.584, 2.45, 88.4),
]


def _wide(spark, column):
    names = ["province_state", "country_region", "lat", "long"]
    values = [None, "Brazil", -14.2, -51.9]
    for d, *counts in TOTALS:
        names.append("d_" + d.replace("-", "_"))
        values.append(counts[column])
    fields = [T.StructField(n, T.StringType()) for n in names[:2]]
    fields += [T.StructField(n, T.DoubleType()) for n in names[2:4]]
    fields += [T.StructField(n, T.LongType()) for n in names[4:]]
    return spark.createDataFrame([tuple(values)], T.StructType(fields))


def _sig3(x):
    return float(f"{x:.3g}") if x else 0.0


def test_country_daily_report_matches_recorded_table(spark):
    wides = {"confirmed": _wide(spark, 0), "dead": _wide(spark, 1), "recovered": _wide(spark, 2)}
    p = panel.enriched_panel(wides)
    rows = reports.country_daily_report(p, "Brazil", 15).orderBy("date").collect()
    assert len(rows) == 15
    for r, e in zip(rows, EXPECTED):
        assert r.date == dt.date.fromisoformat(e[0])
        assert (r.new_confirmed, r.new_deaths, r.new_recovered) == e[1:4]
        got = [r.confirmed_inc, r.deaths_inc, r.recovered_inc, r.death_pct, r.recovery_pct]
        assert [_sig3(g) for g in got] == pytest.approx([_sig3(x) for x in e[4:]]), (e[0], got)
