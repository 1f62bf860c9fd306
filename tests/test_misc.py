"""Classifier labels, header validation, ordering helpers and plan shape."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from cumulus.functions.expressions import label_from_mapping
from cumulus.operators.selection import number_rows
from cumulus.plans import jobs
from cumulus.sources.wide import parse_day_header

# Reference labels of the original country classifier.
# Invented names and labels.
STATUS = {"Norwind": "Steady", "Ostmark Isles": "Rising", "Velia": "Falling"}


def test_label_from_mapping(spark):
    df = spark.createDataFrame([("Norwind",), ("Ostmark Isles",), ("Velia",), ("velia",), (None,)],
                               "country string")
    got = [r.s for r in df.select(label_from_mapping("country", STATUS).alias("s")).collect()]
    assert got == ["Steady", "Rising", "Falling", "other", "other"]


def test_day_headers():
    assert str(parse_day_header("d_2020_01_22")) == "2020-01-22"
    assert parse_day_header("d_2020_02_30") is None
    assert parse_day_header("d_2020_1_22") is None
    assert str(parse_day_header("1/22/20", "csv")) == "2020-01-22"


def test_number_rows_matches_row_number(spark):
    rows = [(c, s, d) for c in ("b", "a", "C") for s in ("", "y", "x") for d in (3, 1, 2, None)]
    df = spark.createDataFrame(rows + rows[:5], "c string, s string, d int")
    order = [("c", "asc"), ("s", "asc"), ("d", "asc")]
    got = number_rows(df, order, "pos").orderBy("pos").select("c", "s", "d").collect()
    w = Window.orderBy(F.col("c").asc_nulls_last(), F.col("s").asc_nulls_last(),
                       F.col("d").asc_nulls_last())
    want = df.withColumn("pos", F.row_number().over(w)).orderBy("pos").select("c", "s", "d").collect()
    assert got == want


def test_panel_plan_stays_in_the_jvm(spark, sf0001):
    plan = jobs.rolling_trend_by_status(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_panel_has_no_window_over_its_rows(spark, sf0001):
    plan = jobs.enriched_panel(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    # The only window runs over joined wide rows, partitioned by location.
    for line in plan.splitlines():
        if "Window [" in line:
            assert "__kc" in line
