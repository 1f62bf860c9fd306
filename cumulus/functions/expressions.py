"""Column expressions for panels of cumulative counters.

Every helper returns a Spark ``Column`` built from built-in functions, so it
stays inside whole-stage code generation and needs no Python at run time.

The arithmetic follows statistical-scripting conventions rather than SQL's:

* a strict sum is NULL as soon as one summed value is missing;
* ratios use IEEE rules, so ``x / 0`` is +-Infinity and ``0 / 0`` is NaN,
  instead of raising (ANSI) or returning NULL (legacy);
* a guarded percentage is 0 when its base is not positive, but NULL when the
  base itself is NULL (a NULL test never falls into the "else" branch).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

POSITIVE_INFINITY = float("inf")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(c: ColumnOrName) -> Column:
    """Aggregate: the sum of a group, or NULL if any value in it is NULL.

    Built from ``count`` and ``sum`` so Spark can still split it into a
    partial (map-side) and a final aggregation.
    """
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def present_sum(c: ColumnOrName) -> Column:
    """Aggregate: the sum of the non-NULL values, NULL only if all are NULL."""
    return F.sum(_col(c))


def ieee_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator`` in IEEE double arithmetic.

    A zero denominator gives +Infinity, -Infinity or NaN (for ``0 / 0``)
    through ``numerator * Infinity``; a NULL operand gives NULL.
    """
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.when(d == 0, n * F.lit(POSITIVE_INFINITY)).otherwise(n / d)


def ieee_percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``100 * part / whole`` evaluated left to right with IEEE division."""
    return ieee_divide(F.lit(100.0) * _col(part).cast("double"), whole)


def growth_percent(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """``100 * (current / previous - 1)``: growth over the previous value.

    A previous value of 0 gives +-Infinity, or NaN when both are 0.
    """
    return F.lit(100.0) * (ieee_divide(current, previous) - F.lit(1.0))


def guarded_percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``100 * part / whole`` when ``whole > 0``, 0 when ``whole <= 0``.

    NULL when ``whole`` is NULL. A non-positive base gives 0 even when
    ``part`` is NULL.
    """
    w = _col(whole)
    value = F.lit(100.0) * _col(part).cast("double") / w.cast("double")
    return F.when(w > 0, value).when(w <= 0, F.lit(0.0))


def week_block(d: ColumnOrName) -> Column:
    """Week number counted in 7-day blocks from 1 January (1 January is week 1).

    Unlike ISO ``weekofyear``, 1 January is always week 1 and 31 December of a
    leap year is week 53.
    """
    return (F.floor((F.dayofyear(_col(d)) - 1) / 7) + 1).cast("int")


def day_text_to_date(c: ColumnOrName) -> Column:
    """The date named by a day-column header kept as text, NULL for anything else.

    Stored headers read ``d_<year>_<month>_<day>`` (``d_2020_01_22``);
    published CSV headers read ``M/d/yy`` with years 2000-2099 (``1/22/20``).
    Impossible dates such as ``d_2020_02_30`` give NULL.
    """
    c = _col(c)
    stored = F.when(c.rlike(r"^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$"), F.try_to_date(c, "'d_'yyyy_MM_dd"))
    csv = F.when(c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"), F.try_to_date(c, "M/d/yy"))
    return F.coalesce(stored, csv)


def month_number(d: ColumnOrName) -> Column:
    """Calendar month, 1 to 12, of a date."""
    return F.month(_col(d))


def binary_label(condition: Column, inside: str, outside: str) -> Column:
    """``inside`` where the condition holds, ``outside`` where it fails.

    NULL where the condition is NULL, unlike ``otherwise``.
    """
    return F.when(condition, F.lit(inside)).when(~condition, F.lit(outside))


def label_from_mapping(c: ColumnOrName, mapping: Mapping[str, str],
                       default: str = "other") -> Column:
    """Map exact text values to labels; anything else, NULL included, gets ``default``.

    For a fixed, small mapping written in code. For a mapping kept as a table,
    join it instead (see ``cumulus.operators.joins.label_by_lookup``).
    """
    c = _col(c)
    by_label: dict[str, list[str]] = {}
    for key, label in mapping.items():
        by_label.setdefault(label, []).append(key)
    expr = None
    for label, keys in by_label.items():
        cond = c.isin(keys)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
