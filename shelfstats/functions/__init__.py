"""Column-level functions: missing-value rules, percentages, threshold labels."""

from shelfstats.functions.measures import (
    col_of,
    format_whole,
    nan_to_null,
    pct_change,
    qcol,
    sum_or_zero,
    zero_to_null,
)

__all__ = [
    "col_of",
    "format_whole",
    "nan_to_null",
    "pct_change",
    "qcol",
    "sum_or_zero",
    "zero_to_null",
]
