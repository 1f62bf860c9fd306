"""Column-level building blocks: strict sums, IEEE ratios, calendar helpers."""

from cumulus.functions.expressions import (
    binary_label,
    growth_percent,
    guarded_percent,
    ieee_divide,
    ieee_percent,
    label_from_mapping,
    month_number,
    present_sum,
    strict_sum,
    week_block,
)

__all__ = [
    "binary_label",
    "growth_percent",
    "guarded_percent",
    "ieee_divide",
    "ieee_percent",
    "label_from_mapping",
    "month_number",
    "present_sum",
    "strict_sum",
    "week_block",
]
