"""Wide cumulative-count tables: one row per location, one column per day.

A wide table holds four identifier columns (subregion, country, latitude,
longitude) and any number of day columns whose *names* are dates. Two header
spellings are understood:

* ``d_2020_01_22``: stored tables, ``d_`` then year_month_day;
* ``1/22/20``: the month/day/two-digit-year headers of published CSV files,
  whose identifier columns are ``Province/State``, ``Country/Region``,
  ``Lat`` and ``Long``.

Only the header is read on the driver. Identifier columns are found by name,
never by position, and every other column is a day column whether or not its
name reads as a date (an unreadable name gives a NULL date).
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Standard identifier column names of a stored wide table.
SUBREGION = "province_state"
COUNTRY = "country_region"
LAT = "lat"
LONG = "long"
IDENTIFIERS = (SUBREGION, COUNTRY, LAT, LONG)

# Identifier headers of the published CSV files, mapped to standard names.
CSV_IDENTIFIERS = {
    "Province/State": SUBREGION,
    "Country/Region": COUNTRY,
    "Lat": LAT,
    "Long": LONG,
}

STORED_DAY_HEADER = re.compile(r"d_(\d{4})_(\d{2})_(\d{2})")
CSV_DAY_HEADER = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{2})")


class MissingIdentifierError(ValueError):
    """A wide table lacks one of the four identifier columns."""


def parse_day_header(name: str, style: str = "stored") -> dt.date | None:
    """The date a day column stands for, or None if the name is not a valid date.

    ``style="stored"`` reads ``d_YYYY_MM_DD`` (four-digit year, two-digit
    month and day). ``style="csv"`` reads ``M/D/YY`` as a year in 2000-2099.
    """
    if style == "stored":
        m = STORED_DAY_HEADER.fullmatch(name)
        if not m:
            return None
        year, month, day = (int(g) for g in m.groups())
    elif style == "csv":
        m = CSV_DAY_HEADER.fullmatch(name)
        if not m:
            return None
        month, day, yy = (int(g) for g in m.groups())
        year = 2000 + yy
    else:
        raise ValueError(f"unknown header style {style!r}")
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


@dataclass(frozen=True)
class DayColumn:
    """One day column of a wide table: its position, stored name and date."""

    position: int
    name: str
    date: dt.date | None


def day_columns(df: DataFrame, style: str = "stored") -> list[DayColumn]:
    """Every non-identifier column of a standardized wide table, in stored order."""
    out = []
    for i, name in enumerate(df.columns, start=1):
        if name in IDENTIFIERS:
            continue
        out.append(DayColumn(i, name, parse_day_header(name, style)))
    return out


def require_identifiers(df: DataFrame, table_name: str = "wide table") -> None:
    """Fail when any of the four identifier columns is absent (exact names)."""
    missing = [c for c in IDENTIFIERS if c not in df.columns]
    if missing:
        raise MissingIdentifierError(
            f"{table_name}: identifier column(s) missing: {', '.join(missing)}")


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename published identifier headers to the standard names and put them first.

    Day columns keep their names and order. An identifier that is absent
    stays absent (see ``require_identifiers``).
    """
    renames = {old: new for old, new in CSV_IDENTIFIERS.items() if old in df.columns}
    named = df.withColumnsRenamed(renames) if renames else df
    first = [c for c in IDENTIFIERS if c in named.columns]
    return named.select(*[f"`{c}`" for c in [*first, *[c for c in named.columns if c not in first]]])


def _csv_schema(header: list[str]) -> T.StructType:
    fields = []
    for name in header:
        std = CSV_IDENTIFIERS.get(name, name)
        if std in (SUBREGION, COUNTRY):
            fields.append(T.StructField(name, T.StringType()))
        elif std in (LAT, LONG):
            fields.append(T.StructField(name, T.DoubleType()))
        else:
            fields.append(T.StructField(name, T.LongType()))
    return T.StructType(fields)


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether any line of a CSV file opens a quote and doesn't close it."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a published wide CSV with a schema built from its own header.

    The header is read once (all columns as text, no inference pass); then the
    file is read with identifiers as text and coordinates as doubles and
    counts as longs. Quoted commas, quotes and line breaks in names are kept.
    Only files with line breaks inside quotes are read by one task each; others
    are split. Files with different headers must be read separately: a CSV
    schema applies by position.
    """
    options = {"header": True, "multiLine": _has_quoted_line_breaks(spark, path), "escape": '"', "mode": "PERMISSIVE"}
    header = spark.read.options(**options, inferSchema=False).csv(path).columns
    df = spark.read.options(**options).schema(_csv_schema(header)).csv(path)
    return standardize_columns(df)


def read_wide(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide table stored as Parquet (``*.parquet``) or published CSV."""
    if path.lower().endswith(".csv"):
        return read_wide_csv(spark, path)
    return standardize_columns(spark.read.parquet(path))


def header_style(path: str) -> str:
    """The day-header style used by a wide table stored at ``path``."""
    return "csv" if path.lower().endswith(".csv") else "stored"
