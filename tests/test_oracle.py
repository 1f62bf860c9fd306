"""Every job with reference SQL gives the same rows as DuckDB on the same tables.

The reference SQL states every column, including those of locations that
repeat in the wide tables (copies ordered by content, ties broken by the
remaining columns), so the comparison runs on the tables as they are: the
sf0.01 tables and the small odd tables with NULLs, repeated rows and
conflicting copies.
"""

import os

import pytest
from pyspark.sql import functions as F

from cumulus.plans import jobs, operations
from cumulus.plans.oracle import oracle_queries
from oracle_compare import compare


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _job(name):
    """The job named ``name``: an analysis, or a single-operator job."""
    f = getattr(operations, name, None)
    if f is not None and getattr(f, "__module__", None) == operations.__name__:
        return f
    return getattr(jobs, name)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_reference_sql(spark, folder, name):
    sql = oracle_queries()[name]
    df = _job(name)(spark, folder)
    problem = compare(df, folder, sql)
    assert problem is None, problem


def test_sorted_panel_positions_follow_canonical_order(spark, sf001):
    df = jobs.sorted_panel(spark, sf001)
    rows = df.orderBy("position").select("position", "country", "subregion", "date").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.country, r.subregion, r.date) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0].encode("utf-8"), k[1].encode("utf-8"), k[2]))


def test_negative_changes_ranks_are_a_permutation(spark, sf001):
    df = jobs.negative_changes_audit(spark, sf001)
    ranks = sorted(r["rank"] for r in df.select("rank").collect())
    assert ranks == list(range(1, len(ranks) + 1))
    assert df.where(F.col("rank").isNull()).count() == 0
