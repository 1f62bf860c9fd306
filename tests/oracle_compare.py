"""Helpers that run reference SQL in DuckDB and compare its rows with Spark's."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from cumulus.plans.oracle import SHARED_NAMES, shared_definitions

TABLES = ("confirmed_wide", "deaths_wide", "recovered_wide", "case_reports", "incoming_reports", "status_map")


_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def _connection(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection over ``folder``'s tables with the shared
    definitions (long measures, M, P, F, FL) computed once as tables."""
    if folder not in _CONNECTIONS:
        con = duckdb.connect()
        for t in TABLES:
            path = os.path.join(folder, f"{t}.parquet")
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        shared = shared_definitions()
        for name in SHARED_NAMES:
            con.execute(f"CREATE TABLE {name} AS {shared}\nSELECT * FROM {name}")
        _CONNECTIONS[folder] = con
    return _CONNECTIONS[folder]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a statement; one that starts with the shared clause reads the
    shared definitions from tables computed once per folder."""
    shared = shared_definitions()
    if sql.startswith(shared):
        sql = "WITH __shared AS (SELECT 1)\n" + sql[len(shared):]
    rel = _connection(folder).sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def normalize(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if math.isinf(f):
            return "Inf" if f > 0 else "-Inf"
        if f == 0:
            return 0.0
        return float(f"{f:.9g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in r) for r in rows)


def compare(spark_df, folder: str, sql: str) -> str | None:
    """None when equal, else a short description of the first differences."""
    cols, expected = duckdb_rows(folder, sql)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = multiset(spark_df.collect())
    want = multiset(expected)
    if got == want:
        return None
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return (f"{sum((got - want).values())} unexpected, {sum((want - got).values())} missing; "
            f"e.g. unexpected {extra} missing {missing}")
