"""The enriched panel written once as a Parquet table and shared by the analyses.

Every analysis starts from the enriched panel. Building it (unpivot, join,
derived columns) is the bulk of their work, so it is written once below the
shared folder named by ``spark.checkpoint.dir`` and read back by each
analysis. Reading it back also cuts the lineage: a lost executor makes
Spark re-read Parquet files, not rebuild the panel.

The merged panel, the long measure tables and the checked
panel are written the same way by their jobs.

The table's folder name is a fingerprint of the input files (path, size and
modification time, listed by Spark) and of the library's code, so changed
inputs or code give a new table and an unchanged folder is reused. A table counts
as present only once its write has committed (``_SUCCESS``).
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from functools import cache, reduce
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cumulus.plans import curves, panel
from cumulus.session import shared_folder
from cumulus.sources.tables import WIDE_TABLES, read_wide_tables, table_path


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths`` (names, sizes and times) and of the library's code.

    Files are listed, not read, and summed up to one row per path in Spark.
    With the code in it, a table built by an older version is not read again.
    """
    marks = [code_digest()]
    for path in paths:
        one = F.xxhash64("path", "length", F.col("modificationTime").cast("string"))
        marks.append(str(spark.read.format("binaryFile").load(path).select(one.alias("h"))
                         .agg(F.count("h"), F.sum(F.col("h").cast("decimal(38, 0)"))).first()))
    return hashlib.sha1(json.dumps(marks).encode("utf-8")).hexdigest()[:20]


@cache
def code_digest() -> str:
    """A digest of the modules that derive the stored tables."""
    root = Path(__file__).parents[1]
    files = [f for part in ("functions", "operators", "plans", "sources")
             for f in sorted((root / part).glob("*.py"))]
    return hashlib.sha1(b"".join(f.read_bytes() for f in files)).hexdigest()


def _committed(spark: SparkSession, folder: str) -> bool:
    try:
        spark.read.text(os.path.join(folder, "_SUCCESS"))
        return True
    except AnalysisException:
        return False


def stored_table(spark: SparkSession, folder: str, name: str,
                 build: Callable[[], DataFrame], partition_by: str | None = None,
                 schema: StructType | None = None) -> DataFrame:
    """Table ``name`` derived from the wide tables in ``folder``: built by
    ``build`` and written once below the shared folder, then read back.

    A partitioned table without rows has no files to tell its ``schema``.
    """
    paths = [table_path(folder, t) for t in WIDE_TABLES.values()]
    target = os.path.join(shared_folder(spark), f"{name}-{input_fingerprint(spark, paths)}")
    if not _committed(spark, target):
        writer = build().write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(target)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(target)


def stored_enriched_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched panel of the wide tables in ``folder``, written once and read back.

    Each task writes its rows by date, so a query of one day reads only the
    pages of that day in every file.
    """
    return stored_table(spark, folder, "enriched-panel",
                        lambda: panel.enriched_panel(read_wide_tables(spark, folder))
                        .sortWithinPartitions("date"))


def stored_merged_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The merged panel of the wide tables in ``folder``, written once and read back."""
    return stored_table(spark, folder, "merged-panel",
                        lambda: panel.merged_panel(read_wide_tables(spark, folder)))


def stored_measures_long(spark: SparkSession, folder: str) -> DataFrame:
    """The long measure tables, each written once and read back.

    Every measure is a write of its own: one write split by measure would first
    sort all rows by it.
    """
    parts = [stored_table(spark, folder, f"{measure}-long", lambda: panel.measure_long(wide, measure))
             for measure, wide in read_wide_tables(spark, folder).items()]
    return reduce(DataFrame.unionByName, parts)


def stored_country_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired totals, one row per measure and country, written once and read back."""
    return stored_table(spark, folder, "country-totals",
                        lambda: curves.repaired_totals(read_wide_tables(spark, folder)))


def stored_quarantine(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Clean panel rows and set-aside rows with reasons, checked and written in one pass."""
    from cumulus.plans.audits import checked_panel, quarantine_split

    checked = checked_panel(stored_enriched_panel(spark, folder))
    return quarantine_split(stored_table(spark, folder, "checked-panel", lambda: checked,
                                         partition_by="outcome", schema=checked.schema))
