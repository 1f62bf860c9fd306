"""Reshaping: wide day columns to long rows, and stacking measures.

Unpivoting is a narrow transformation: each wide row expands into one row per
day column inside its own task, with no shuffle. The date of a day column is
a constant of the plan (parsed once from the header), so no per-row parsing
happens.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.sources.wide import COUNTRY, LAT, LONG, SUBREGION, DayColumn, day_columns


def location_columns() -> list[Column]:
    """Standard panel identifiers from a wide table's identifier columns.

    ``country`` is kept exactly as stored; a NULL subregion becomes ``''`` so
    that blank and NULL subregions are one location.
    """
    return [
        F.col(COUNTRY).alias("country"),
        F.coalesce(F.col(SUBREGION), F.lit("")).alias("subregion"),
        F.col(LAT).cast("double").alias("lat"),
        F.col(LONG).cast("double").alias("long"),
    ]


def _date_literal(d: dt.date | None) -> Column:
    return F.lit(d).cast("date") if d is not None else F.lit(None).cast("date")


def previous_day_columns(days: Sequence[DayColumn],
                         row_order: Sequence[dt.date]) -> dict[str, str | None]:
    """For each day column, the column holding the value of the previous panel row.

    ``row_order`` is the ascending sequence of dates that define the rows of
    a location (the dates of the table that drives the panel). The previous
    row of date ``d`` is its predecessor in ``row_order``; its value comes from
    this table's column of that date, or is missing if the table has none.
    """
    by_date = {c.date: c.name for c in days if c.date is not None}
    predecessor = {d: (row_order[i - 1] if i > 0 else None) for i, d in enumerate(row_order)}
    out: dict[str, str | None] = {}
    for c in days:
        p = predecessor.get(c.date)
        out[c.name] = by_date.get(p) if p is not None else None
    return out


def quoted(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def date_sql(d: dt.date | None) -> str:
    return f"DATE'{d.isoformat()}'" if d is not None else "CAST(NULL AS DATE)"


def unpivot_days(df: DataFrame, value_name: str, style: str = "stored",
                 row_order: Sequence[dt.date] | None = None,
                 keep: Sequence[str] | None = None) -> DataFrame:
    """One row per input row and day column: identifiers, ``date``, value.

    Missing values are kept. With ``row_order`` given, each row also carries
    ``<value_name>_prev``, the value on the previous panel row of the same
    wide row, so daily changes need no window (and no shuffle) later.
    ``keep`` lists further identifier columns to carry through unchanged.

    The per-day structs are written as one SQL expression, so a header of
    hundreds of days costs one call into the JVM rather than one per day.
    """
    days = day_columns(df, style)
    prev = previous_day_columns(days, row_order) if row_order is not None else None
    elements = []
    for c in days:
        fields = [f"'date', {date_sql(c.date)}",
                  f"'{value_name}', CAST({quoted(c.name)} AS BIGINT)"]
        if prev is not None:
            p = prev[c.name]
            prev_sql = f"CAST({quoted(p)} AS BIGINT)" if p is not None else "CAST(NULL AS BIGINT)"
            fields.append(f"'{value_name}_prev', {prev_sql}")
        elements.append(f"named_struct({', '.join(fields)})")
    ids = location_columns() + [F.col(k) for k in (keep or [])]
    if not elements:
        empty = [F.lit(None).cast("date").alias("date"), F.lit(None).cast("long").alias(value_name)]
        if prev is not None:
            empty.append(F.lit(None).cast("long").alias(f"{value_name}_prev"))
        return df.select(*ids, *empty).where(F.lit(False))
    return df.select(*ids, F.expr(f"inline(array({', '.join(elements)}))"))


def stack_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                  key: str = "key", value: str = "value") -> DataFrame:
    """Stack ``columns`` into ``(key, value)`` rows next to ``ids``; NULLs kept."""
    return df.unpivot(list(ids), list(columns), key, value)


def canonical_layout(df: DataFrame, lead: Sequence[str] = ("country", "subregion", "date",
                                                            "lat", "long")) -> DataFrame:
    """Keys and coordinates first, every other column after, in stored order."""
    first = [c for c in lead if c in df.columns]
    return df.select(*first, *[c for c in df.columns if c not in first])


def repeat_rows(df: DataFrame, count: str, chunk: int = 4096, spread_by: Sequence[str] = (),
                index: str | None = None) -> DataFrame:
    """Each row repeated as often as its ``count`` column says (``count`` dropped).

    Rows are cut into chunks of at most ``chunk`` copies and hash-partitioned
    by ``spread_by`` and the chunk number before the copies are generated,
    so one row standing for a very large group of copies is written by many
    tasks. That shuffle moves one row per chunk, before the expansion. With
    ``index``, each copy gets its 0-based number among the copies of its row.
    """
    n = F.col(count).cast("long")
    chunks = F.sequence(F.lit(0).cast("long"), F.ceil(n / F.lit(chunk)).cast("long") - 1)
    spread = (df.withColumn("__chunk", F.explode(chunks))
              .withColumn(count, F.least(F.lit(chunk).cast("long"),
                                         n - F.col("__chunk") * chunk))
              .repartition(*spread_by, "__chunk"))
    out = spread.withColumn("__j", F.explode(F.sequence(F.lit(0).cast("long"),
                                                        F.col(count) - 1)))
    if index is not None:
        out = out.withColumn(index, F.col("__chunk") * chunk + F.col("__j"))
    return out.drop("__chunk", "__j", count)
