"""Scalar rules for measures.

Missing values follow one convention across the library: NaN in a float
measure means "missing", exactly like NULL, so sums skip it and comparisons
never match it.  Percentages divide by a baseline that keeps its sign and
are NULL when the baseline is zero or missing.  All functions are built-in
Spark expressions, so they stay inside whole-stage code generation and are
safe under both ANSI and legacy arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def qcol(name: str) -> Column:
    """Column by exact name, quoting names that hold spaces, dots or ``$``."""
    return F.col("`" + name.replace("`", "``") + "`")


def col_of(c: str | Column) -> Column:
    return qcol(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def sum_or_zero(c: str | Column, zero: float | int = 0.0) -> Column:
    """Sum that skips missing values and is ``zero`` when nothing remains."""
    return F.coalesce(F.sum(col_of(c)), F.lit(zero))


def zero_to_null(c: str | Column) -> Column:
    """Zero (either sign) and NaN become NULL, so the value cannot be a divisor."""
    return F.nullif(nan_to_null(c), F.lit(0.0))


def pct_change(current: str | Column, baseline: str | Column) -> Column:
    """``(current - baseline) / baseline * 100`` as double.

    NULL when the baseline is zero or missing; the baseline keeps its sign,
    so a move from -100 to 150 is -250 percent.  Not rounded.
    """
    cur = col_of(current).cast("double")
    base = col_of(baseline).cast("double")
    return F.try_divide(cur - base, base) * F.lit(100.0)


def format_whole(c: str | Column) -> Column:
    """Display text: rounded half to even, no decimals, commas between thousands."""
    return F.format_number(col_of(c), 0)
