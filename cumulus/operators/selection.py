"""Row selection: snapshots, date cut-offs, anomalies, ordering and top-k.

"The latest date" of a table is one date for everyone: the greatest date of
the whole input, computed as a scalar subquery inside the same plan (no
collect to the driver). A location without a row on that date is simply
absent; its own earlier last date is never used.

Sorting puts NULLs last in both directions and always appends tie-breakers,
so positions and top-k cuts are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_date(df: DataFrame, date: str = "date") -> Column:
    """Scalar subquery: the greatest ``date`` of ``df``."""
    return df.select(F.max(date)).scalar()


def latest_snapshot(df: DataFrame, date: str = "date") -> DataFrame:
    """Rows of ``df`` on the greatest date of all of ``df``."""
    return df.where(F.col(date) == latest_date(df, date))


def latest_in_subset(df: DataFrame, predicate: Column, date: str = "date") -> DataFrame:
    """Apply ``predicate``, then keep the greatest date of the rows that remain."""
    subset = df.where(predicate)
    return latest_snapshot(subset, date)


def before_latest(df: DataFrame, predicate: Column | None = None,
                  date: str = "date") -> DataFrame:
    """Rows matching ``predicate`` dated before the greatest date of *all* of ``df``."""
    cond = F.col(date) < latest_date(df, date)
    if predicate is not None:
        cond = predicate & cond
    return df.where(cond)


def filter_month(df: DataFrame, month: int, date: str = "date") -> DataFrame:
    """Rows dated in calendar month ``month`` of any year; NULL dates dropped."""
    return df.where(F.month(date) == F.lit(month))


def any_below_zero(columns: Sequence[str]) -> Column:
    """True when any column is below zero, even if another is NULL."""
    cond: Column | None = None
    for c in columns:
        t = F.coalesce(F.col(c) < 0, F.lit(False))
        cond = t if cond is None else cond | t
    return cond if cond is not None else F.lit(False)


def filter_any_negative(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where at least one of ``columns`` is negative."""
    return df.where(any_below_zero(columns))


def sort_spec(asc: Sequence[str] = (), desc: Sequence[str] = (),
              order: Sequence[tuple[str, str]] | None = None) -> list[Column]:
    """Sort keys with NULLs last. ``order`` gives ``(column, 'asc'|'desc')`` pairs
    in priority order; otherwise ``desc`` keys come first, then ``asc`` keys."""
    if order is None:
        order = [(c, "desc") for c in desc] + [(c, "asc") for c in asc]
    return [F.col(c).desc_nulls_last() if d == "desc" else F.col(c).asc_nulls_last()
            for c, d in order]


def sort_rows(df: DataFrame, order: Sequence[tuple[str, str]],
              position: str | None = None) -> DataFrame:
    """Sort by ``order`` (NULLs last); with ``position`` also number rows from 1.

    Rows equal in every key get consecutive positions in any order.
    """
    if position is None:
        return df.orderBy(*sort_spec(order=order))
    return number_rows(df, order, position).orderBy(position)


def number_rows(df: DataFrame, order: Sequence[tuple[str, str]],
                position: str = "position", weight: str | None = None,
                group_keys: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order`` without a global window.

    A single ``row_number()`` over the whole table would pull every row into
    one task. Instead the position is built from prefix counts: for each
    leading key, rows are counted per distinct key prefix (small grouped
    tables), those counts are turned into offsets by windows partitioned by
    the shorter prefix, and one window partitioned by all but the last key
    numbers the rows inside each group. Only the first level, one row per
    distinct value of the first key, is numbered in a single task.

    With ``weight``, each row stands for that many rows (identical rows
    collapsed beforehand) and ``position`` is the first of its positions.
    ``group_keys`` sets how many leading keys form the groups (all but the
    last by default); the remaining keys order rows inside a group, which
    keeps the grouped tables small when the trailing keys only break ties.
    """
    keys = [c for c, _ in order]
    if group_keys is not None:
        groups: list[str] = keys[:group_keys]
    elif len(keys) == 1:
        groups = []
    else:
        groups = keys[:-1]
    spec = sort_spec(order=order)
    offsets = None
    # Offsets of each group prefix, level by level.
    for i in range(len(groups)):
        prefix = groups[:i]
        size = F.count(F.lit(1)) if weight is None else F.sum(weight)
        level = df.groupBy(*groups[:i + 1]).agg(size.alias("__n"))
        w = (Window.partitionBy(*prefix).orderBy(spec[i])
             .rowsBetween(Window.unboundedPreceding, -1))
        level = level.withColumn(f"__off{i}", F.coalesce(F.sum("__n").over(w), F.lit(0)))
        level = level.drop("__n")
        if offsets is None:
            offsets = level
        else:
            offsets = _join_null_safe(level, offsets, prefix)
    within = Window.partitionBy(*groups).orderBy(*spec[len(groups):])
    if weight is None:
        numbered = df.withColumn("__row", F.row_number().over(within))
    else:
        upto = F.sum(weight).over(within.rowsBetween(Window.unboundedPreceding,
                                                     Window.currentRow))
        numbered = df.withColumn("__row", upto - F.col(weight) + 1)
    if offsets is None:
        return numbered.withColumnRenamed("__row", position).withColumn(
            position, F.col(position).cast("long"))
    total = sum((F.col(f"__off{i}") for i in range(len(groups))), F.lit(0))
    offsets = offsets.select(*groups, total.alias("__offset"))
    out = _join_null_safe(numbered, offsets, groups)
    out = out.withColumn(position, (F.col("__offset") + F.col("__row")).cast("long"))
    return out.drop("__offset", "__row")


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        raise ValueError("a join needs at least one key")
    renamed = {k: f"__r_{k}" for k in keys}
    r = right.withColumnsRenamed(renamed)
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[renamed[k]])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "inner").drop(*renamed.values())


def head_rows(df: DataFrame, order: Sequence[tuple[str, str]], n: int = 6) -> DataFrame:
    """The first ``n`` rows in ``order``."""
    return df.orderBy(*sort_spec(order=order)).limit(n)


def tail_rows(df: DataFrame, order: Sequence[tuple[str, str]], n: int = 6) -> DataFrame:
    """The last ``n`` rows in ``order``, returned in that (ascending) order.

    Reverses the order, takes ``n`` (a top-k, not a full sort), and sorts the
    ``n`` rows back.
    """
    flipped = [(c, "asc" if d == "desc" else "desc") for c, d in order]
    rev = []
    for c, d in flipped:
        col = F.col(c)
        # NULLs sort last in the forward order, so they come first reversed.
        rev.append(col.desc_nulls_first() if d == "desc" else col.asc_nulls_first())
    return df.orderBy(*rev).limit(n).orderBy(*sort_spec(order=order))


def top_k(df: DataFrame, order: Sequence[tuple[str, str]], k: int,
          rank: str | None = "rank") -> DataFrame:
    """The first ``k`` rows of a total order, with their 1-based ``rank``.

    Spark plans ``orderBy(...).limit(k)`` as a per-task top-k followed by a
    final merge, so only ``k`` rows per task move.
    """
    top = df.orderBy(*sort_spec(order=order)).limit(k)
    if rank is None:
        return top
    # At most k rows remain: numbering them in one window is bounded by k.
    w = Window.orderBy(*sort_spec(order=order))
    return top.withColumn(rank, F.row_number().over(w).cast("int"))


def top_n_with_ties(df: DataFrame, weight: str, n: int, rank: str = "rank") -> DataFrame:
    """Rows whose rank by descending ``weight`` is ``n`` or better; ties kept.

    Rows with a NULL weight are dropped. The rank is 1 plus the number of rows
    with a strictly greater weight, so more than ``n`` rows may return.
    Spark evaluates the global rank with a window group limit, keeping only
    the best ``n`` rows (plus ties) per task before the single final window.
    """
    w = Window.orderBy(F.col(weight).desc())
    return (df.where(F.col(weight).isNotNull())
            .withColumn(rank, F.rank().over(w).cast("int"))
            .where(F.col(rank) <= n))


def category_order(df: DataFrame, category: str, measure: str,
                   position: str = "position",
                   median_name: str | None = None) -> DataFrame:
    """Order categories for a chart axis by the ascending median of ``measure``.

    One row per category with the exact interpolated median; positions run
    from 1 by median ascending, NULL medians last, ties by category.
    """
    from cumulus.operators.profile import exact_quantiles

    med = median_name or f"median_{measure}"
    medians = exact_quantiles(df, category, measure, [0.5]).withColumnRenamed("q0", med)
    w = Window.orderBy(F.col(med).asc_nulls_last(), F.col(category).asc())
    return medians.withColumn(position, F.row_number().over(w).cast("int"))
