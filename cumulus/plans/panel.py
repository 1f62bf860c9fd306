"""Building the location-by-day panel from three wide cumulative-count tables.

The panel has one row per confirmed-table row and day column, with the dead
and recovered values of the same location and day joined on, exact and
NULL-safe, and every pair of matches kept.

Plan. The three *wide* tables are joined on the location (``country``,
``subregion``): that join moves one row per location instead of one row per
location and day, so it shuffles several times less data than joining long
tables. It is a sort-merge join at any size: Spark estimates a series array as
one value, so it would broadcast tables that are hundreds of times larger than
its threshold. Before the join,
identical copies of a location collapse into one row with a count, in a
partial aggregation inside each task, so a location repeated many times
costs one row per task in every shuffle. The joined rows are then unpivoted
once, in parallel, one generated row per day and copy; a group of more than
``COPY_CHUNK`` copies is cut into chunks spread over tasks first. Since a
wide row holds the whole series of its location, the previous day's values
are columns of the same row: daily changes and growth rates are plain
projections, with no window over panel rows.

Copies of a location. The panel rows of a location on one date are the
product of its confirmed, dead and recovered copies, ordered by confirmed
copy, then dead copy, then recovered copy; copies of one variant (one
distinct row) are adjacent and variants are ordered by content:
coordinates, then which values are NULL, then the values. Each
row's previous row is the one before it in (date, copy) order, so identical
copies after the first change by zero. One window per location runs over
its distinct variant combinations only.

When the confirmed header has an unreadable or repeated date, or another
table has two columns for one date, rows no longer map one-to-one to header
dates; the panel is then built the general way: long tables joined on
``(country, subregion, date)`` and a window per location.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.functions.expressions import growth_percent, guarded_percent
from cumulus.operators.joins import left_join_measures
from cumulus.operators.reshape import (
    date_sql,
    location_columns,
    quoted,
    repeat_rows,
    unpivot_days,
)
from cumulus.operators.series import lag_delta, lag_growth, outcome_percents
from cumulus.sources.wide import read_wide_csv, DayColumn, day_columns

MEASURES = ("confirmed", "dead", "recovered")
KEYS = ("country", "subregion", "date")
MERGED_COLUMNS = ("country", "subregion", "date", "lat", "long", "confirmed", "dead", "recovered")
PANEL_COLUMNS = (
    "country", "subregion", "date", "lat", "long",
    "confirmed", "deaths", "recovered",
    "new_confirmed", "new_deaths", "new_recovered",
    "confirmed_inc", "deaths_inc", "recovered_inc",
    "death_pct", "recovery_pct",
)


def measure_long(wide: DataFrame, measure: str, style: str = "stored") -> DataFrame:
    """One long table: ``measure, country, subregion, date, lat, long, value``.

    One row per input row and day column; repeated input rows repeat.
    """
    long = unpivot_days(wide, "value", style)
    return long.select(F.lit(measure).alias("measure"), "country", "subregion", "date",
                       "lat", "long", "value")


def ingest_measures_long(wides: Mapping[str, DataFrame],
                         styles: Mapping[str, str] | None = None) -> DataFrame:
    """All measures' long tables stacked, tagged with their measure name."""
    out = None
    for measure, wide in wides.items():
        part = measure_long(wide, measure, (styles or {}).get(measure, "stored"))
        out = part if out is None else out.unionByName(part)
    return out


def _row_order(days: list[DayColumn]) -> list[dt.date] | None:
    """Ascending dates of the confirmed header, or None when they do not define
    one row per day (an unreadable or repeated date)."""
    dates = [c.date for c in days]
    if any(d is None for d in dates) or len(set(dates)) != len(dates):
        return None
    return sorted(dates)


def _one_column_per_date(days: list[DayColumn]) -> bool:
    dates = [c.date for c in days if c.date is not None]
    return len(set(dates)) == len(dates)


def _series_array(days: list[DayColumn], order: list[dt.date]) -> Column:
    """The row's values on the dates of ``order`` as one ``array<bigint>``.

    A date this table has no column for holds NULL. Built as one SQL
    expression so a long header costs a single call into the JVM.
    """
    by_date = {c.date: c.name for c in days if c.date is not None}
    items = [f"CAST({quoted(by_date[d])} AS BIGINT)" if d in by_date else "CAST(NULL AS BIGINT)"
             for d in order]
    return F.expr(f"array({', '.join(items)})") if items else F.expr("CAST(array() AS ARRAY<BIGINT>)")


# Copies of one variant combination that a single task emits; a larger
# group of identical copies is cut into chunks of this size, spread over tasks.
COPY_CHUNK = 4096


def _variants(wide: DataFrame, days: list[DayColumn], order: list[dt.date], measure: str,
              coordinates: bool) -> DataFrame:
    """One row per location and distinct series of a wide table, with its copy count.

    Identical copies of a location collapse here, in a partial aggregation
    inside every task before the shuffle, so a group of copies holding a
    large share of the table costs one row per task, not one per copy.
    ``__<measure>_row``, the first input row of the variant, identifies it.
    """
    loc = location_columns() if coordinates else location_columns()[:2]
    ids = ["country", "subregion", "lat", "long"] if coordinates else ["country", "subregion"]
    side = wide.select(*loc, _series_array(days, order).alias(measure),
                       F.monotonically_increasing_id().alias("__row"))
    grouped = side.groupBy(*ids, measure).agg(
        F.count(F.lit(1)).alias(f"__{measure}_n"), F.min("__row").alias(f"__{measure}_row"))
    return grouped.withColumns({"__kc": F.coalesce(F.col("country"), F.lit("")),
                                "__kn": F.col("country").isNull()})


def _joined_wide(wides: Mapping[str, DataFrame], styles: Mapping[str, str]
                 ) -> tuple[DataFrame, list[dt.date]] | None:
    """The three wide tables as distinct location variants, one series array
    per measure aligned on the confirmed dates, joined by location.

    Each joined row is a combination of one confirmed, one dead and one
    recovered variant of a location and stands for the product of their
    copy counts. The location key is ``(coalesce(country, ''), country IS
    NULL, subregion)``: equal exactly when the locations match NULL-safely,
    and never NULL, so the join is a plain equi-join whose hash partitioning
    the per-location window below reuses. None when the headers do not
    allow this plan (see the module notes).
    """
    headers = {m: day_columns(wides[m], styles.get(m, "stored")) for m in MEASURES}
    order = _row_order(headers["confirmed"])
    if order is None:
        return None
    # A day that a table has no column for matches nothing there, so its
    # repeated locations must not multiply on it: the plan on long tables
    # sees to that.
    for m in ("dead", "recovered"):
        if not _one_column_per_date(headers[m]) or not set(order) <= {c.date for c in headers[m]}:
            return None
    left = _variants(wides["confirmed"], headers["confirmed"], order, "confirmed", True)
    for m in ("dead", "recovered"):
        right = _variants(wides[m], headers[m], order, m, False).select(
            F.col("__kc").alias("__rkc"), F.col("__kn").alias("__rkn"),
            F.col("subregion").alias("__rsub"), m, f"__{m}_n", f"__{m}_row")
        cond = ((F.col("__kc") == F.col("__rkc")) & (F.col("__kn") == F.col("__rkn"))
                & (F.col("subregion") == F.col("__rsub")))
        left = left.join(right.hint("merge"), cond, "left").drop("__rkc", "__rkn", "__rsub")
    return left, order


# Location key columns of the wide join; see ``_joined_wide``.
LOCATION_KEY = ("__kc", "__kn", "subregion")

# Kinds of copies within a variant combination, by the row that precedes
# them in the location's order (see ``_copy_kinds``).
FOLLOWS_PREVIOUS, FOLLOWS_ITSELF, FOLLOWS_LAST_RECOVERED, FOLLOWS_LAST_DEAD = 1, 0, 2, 3


def _copy_count() -> Column:
    """Copies a joined row stands for: the product of its variants' counts."""
    return (F.col("__confirmed_n") * F.coalesce(F.col("__dead_n"), F.lit(1))
            * F.coalesce(F.col("__recovered_n"), F.lit(1)))


def _content_order(series: str) -> list[Column]:
    """Sort keys that order distinct series by content: which values are
    NULL, then the values with NULLs read as 0 (a total order, the same in
    any SQL engine). A missing series (no match in the join) sorts first."""
    return [F.transform(series, lambda x: x.isNull()).asc_nulls_first(),
            F.transform(series, lambda x: F.coalesce(x, F.lit(0).cast("long"))).asc_nulls_first()]


def _with_copy_order(joined: DataFrame) -> DataFrame:
    """Columns that give every copy the previous panel row's values.

    A location's panel rows on one date list its copies in a fixed order:
    by confirmed copy, then dead copy, then recovered copy, copies of one
    variant adjacent and distinct variants ordered by content (coordinates,
    then series; see ``_content_order``). The previous row of the first copy
    is the preceding copy on the same date, or the last copy on the previous
    date. This window runs over distinct variant combinations (identical
    copies already collapsed), partitioned by location by the join.
    """
    ordered = Window.partitionBy(*LOCATION_KEY).orderBy(
        F.col("lat").asc_nulls_first(), F.col("long").asc_nulls_first(),
        *_content_order("confirmed"), *_content_order("dead"), *_content_order("recovered"))
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same_confirmed = F.lag("__confirmed_row").over(ordered).eqNullSafe(F.col("__confirmed_row"))
    same_dead = F.lag("__dead_row").over(ordered).eqNullSafe(F.col("__dead_row"))
    cols = {"__first": F.row_number().over(ordered) == 1,
            "__new_pair": ~(same_confirmed & same_dead),
            "__new_confirmed": ~same_confirmed}
    for m in MEASURES:
        cols[f"__{m}_same"] = F.lag(m).over(ordered)
        cols[f"__{m}_last"] = F.last(m).over(whole)
    return joined.withColumns(cols)


def _copy_kinds(joined: DataFrame) -> DataFrame:
    """One row per kind of copy in each joined row, with ``__copies`` of that kind.

    With ``a``, ``b`` and ``c`` copies of the confirmed, dead and recovered
    variants, the ``a*b*c`` copies fall into four kinds by their preceding
    row: the previous variant combination (or, for the location's first
    row, its last one on the previous date); the copy itself (every
    recovered copy but the first); and, when the recovered (and the dead)
    variant is the first of the pair, the same confirmed and dead copies
    with the location's last recovered (and dead) variant.
    """
    a = F.col("__confirmed_n")
    b = F.coalesce(F.col("__dead_n"), F.lit(1))
    c = F.coalesce(F.col("__recovered_n"), F.lit(1))
    zero = F.lit(0).cast("long")
    counts = {
        FOLLOWS_PREVIOUS: F.lit(1) + F.when(~F.col("__new_pair"), a * b - 1)
                                      .when(~F.col("__new_confirmed"), a - 1).otherwise(zero),
        FOLLOWS_ITSELF: a * b * (c - 1),
        FOLLOWS_LAST_RECOVERED: F.when(F.col("__new_pair"), a * (b - 1)).otherwise(zero),
        FOLLOWS_LAST_DEAD: F.when(F.col("__new_confirmed"), a - 1).otherwise(zero),
    }
    kinds = F.array(*[F.struct(F.lit(k).alias("__kind"), n.cast("long").alias("__copies"))
                      for k, n in counts.items()])
    out = joined.select("*", F.inline(kinds))
    return out.where(F.col("__copies") > 0)


def _one_row_per_copy(rows: DataFrame) -> DataFrame:
    """Each joined row repeated ``__copies`` times, before the days are unpivoted.

    Large groups of copies are cut into chunks of ``COPY_CHUNK`` and spread
    over tasks. All rows go the same way, so the join above runs once; one
    wide row per location moves, not one per location and day.
    """
    return repeat_rows(rows, "__copies", COPY_CHUNK, LOCATION_KEY)


def _unpivot_joined(joined: DataFrame, order: list[dt.date], with_previous: bool) -> DataFrame:
    """One row per copy, location and date of ``order`` from the joined series arrays.

    ``posexplode`` walks the confirmed series; the other measures, and the
    previous panel row's values (see ``_copy_kinds``), are read from the
    arrays by position.
    """
    ids = ["country", "subregion", "lat", "long"]
    dates = F.expr("array(" + ", ".join(date_sql(d) for d in order) + ")") \
        if order else F.expr("CAST(array() AS ARRAY<DATE>)")
    carried = []
    if with_previous:
        rows = _copy_kinds(_with_copy_order(joined))
        carried = ["__first", "__kind"] + [f"__{m}_{k}" for m in MEASURES for k in ("same", "last")]
    else:
        rows = joined.withColumn("__copies", _copy_count())
    rows = _one_row_per_copy(rows)
    exploded = rows.select(*ids, *MEASURES, *carried,
                           F.posexplode("confirmed").alias("__pos", "__value"))
    pos = F.col("__pos")
    current = {m: F.col("__value") if m == "confirmed" else F.get(m, pos) for m in MEASURES}
    cols = {"date": F.get(dates, pos)}
    for m in MEASURES:
        cols[m] = current[m]
        if with_previous:
            previous = F.when(F.col("__first"), F.get(f"__{m}_last", pos - 1)
                              ).otherwise(F.get(f"__{m}_same", pos))
            last_today = F.get(f"__{m}_last", pos)
            kind = F.col("__kind")
            prev = F.when(kind == FOLLOWS_PREVIOUS, previous)
            if m == "recovered":
                prev = prev.when(kind != FOLLOWS_ITSELF, last_today)
            elif m == "dead":
                prev = prev.when(kind == FOLLOWS_LAST_DEAD, last_today)
            cols[f"{m}_prev"] = prev.otherwise(current[m])
    return exploded.select(*ids, *[c.alias(n) for n, c in cols.items()])


def _merged_plain(wides: Mapping[str, DataFrame], styles: Mapping[str, str]) -> DataFrame:
    confirmed = unpivot_days(wides["confirmed"], "confirmed", styles.get("confirmed", "stored"))
    dead = unpivot_days(wides["dead"], "dead", styles.get("dead", "stored")).drop("lat", "long")
    recovered = unpivot_days(wides["recovered"], "recovered",
                             styles.get("recovered", "stored")).drop("lat", "long")
    return left_join_measures(left_join_measures(confirmed, dead), recovered)


def merged_panel_from_long(wides: Mapping[str, DataFrame],
                           styles: Mapping[str, str] | None = None) -> DataFrame:
    """The merged panel built the general way: long tables joined on
    ``(country, subregion, date)``, NULL-safe, one shuffle per input."""
    return _merged_plain(wides, styles or {}).select(*MERGED_COLUMNS)


def merged_panel(wides: Mapping[str, DataFrame],
                 styles: Mapping[str, str] | None = None) -> DataFrame:
    """Location-by-day panel of cumulative ``confirmed``, ``dead``, ``recovered``.

    ``wides`` maps ``confirmed``, ``dead`` and ``recovered`` to standardized
    wide tables. Coordinates come from the confirmed table only.
    """
    styles = styles or {}
    aligned = _joined_wide(wides, styles)
    if aligned is None:
        return _merged_plain(wides, styles).select(*MERGED_COLUMNS)
    joined, order = aligned
    return _unpivot_joined(joined, order, with_previous=False).select(*MERGED_COLUMNS)


def panel_from_csv(spark: SparkSession, confirmed: str, dead: str, recovered: str) -> DataFrame:
    """The merged panel of three published CSV files, one path per measure."""
    paths = {"confirmed": confirmed, "dead": dead, "recovered": recovered}
    wides = {m: read_wide_csv(spark, path) for m, path in paths.items()}
    keys = ["country", "subregion", "date", "lat", "long"]
    return merged_panel(wides, dict.fromkeys(paths, "csv")).select(*keys, *MEASURES)


def enrich(merged: DataFrame) -> DataFrame:
    """Derived columns of a merged panel, computed with one window per location.

    The general form for any long panel: ``dead`` is renamed ``deaths``, and
    changes and growth rates compare each row with the previous row of its
    location in date order.
    """
    p = merged.withColumnRenamed("dead", "deaths")
    entity = ("country", "subregion")
    totals = ("confirmed", "deaths", "recovered")
    p = lag_delta(p, entity, totals)
    p = lag_growth(p, entity, totals)
    p = outcome_percents(p)
    return p.select(*PANEL_COLUMNS)


def enriched_panel(wides: Mapping[str, DataFrame],
                   styles: Mapping[str, str] | None = None) -> DataFrame:
    """The analysis panel: merged counts, daily changes, growth and outcome ratios.

    For each location ordered by date: ``new_x = x - prev(x)``,
    ``x_inc = 100 * (x / prev(x) - 1)`` in IEEE arithmetic, and
    ``death_pct``/``recovery_pct`` as guarded percentages of ``confirmed``.
    """
    styles = styles or {}
    aligned = _joined_wide(wides, styles)
    if aligned is None:
        return enrich(_merged_plain(wides, styles))
    m = _unpivot_joined(*aligned, with_previous=True)
    derived = {}
    for src, name in (("confirmed", "confirmed"), ("dead", "deaths"), ("recovered", "recovered")):
        cur, prev = F.col(src), F.col(f"{src}_prev")
        derived[f"new_{name}"] = cur - prev
        derived[f"{name}_inc"] = growth_percent(cur, prev)
    derived["death_pct"] = guarded_percent(F.col("dead"), F.col("confirmed"))
    derived["recovery_pct"] = guarded_percent(F.col("recovered"), F.col("confirmed"))
    return (m.withColumns(derived)
            .withColumnRenamed("dead", "deaths")
            .select(*PANEL_COLUMNS))
