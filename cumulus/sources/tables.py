"""Locating the input tables of a panel inside one folder.

A folder holds one Parquet file (or folder) per table, named after the table:
``confirmed_wide``, ``deaths_wide``, ``recovered_wide`` for the three wide
measures, ``case_reports`` for the revision feed and ``status_map`` for the
country labels. CSV inputs can be passed by path to the readers directly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cumulus.sources.wide import read_wide

# Wide table of each measure; the measure names are those of the panel.
WIDE_TABLES = {
    "confirmed": "confirmed_wide",
    "dead": "deaths_wide",
    "recovered": "recovered_wide",
}
FEED_TABLE = "case_reports"
INCOMING_TABLE = "incoming_reports"
STATUS_TABLE = "status_map"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_wide_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three standardized wide tables of a folder, keyed by measure."""
    return {measure: read_wide(spark, table_path(folder, table))
            for measure, table in WIDE_TABLES.items()}
