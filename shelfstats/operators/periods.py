"""Reporting periods: the latest week present and the week before it.

Both are table-wide and found on the cleaned rows.  The prior week is the
previous week *present*, not the latest minus seven days, so a gap in the
data moves it further back.

Reports that keep only the latest (or prior) week resolve both weeks first,
in one small distributed job -- the distinct weeks are a map-side aggregate
and only the top two reach the driver -- and then plan the report with the
weeks as literals.  The fact scan therefore gets the week as a pushed Parquet
filter (row groups of other weeks are skipped) or, on a table partitioned by
week, as a partition filter, and the weeks are computed once per report
rather than once per place they are used.  A scheduler that already knows
the reporting week passes ``ReportingWeeks`` and no job runs at all.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.functions.measures import qcol
from shelfstats.schema import WEEK_END


@dataclass(frozen=True)
class ReportingWeeks:
    """The latest week present and the previous week present (either may be None)."""

    latest: dt.date | None
    prior: dt.date | None


def _top_weeks(clean: DataFrame, week_col: str, n: int = 2) -> DataFrame:
    week = qcol(week_col)
    return clean.where(week.isNotNull()).select(week.alias("week")).distinct().orderBy(F.col("week").desc()).limit(n)


def reporting_weeks(clean: DataFrame, week_col: str = WEEK_END) -> ReportingWeeks:
    """Resolve the latest and prior week in one job; two values reach the driver."""
    weeks = [r["week"] for r in _top_weeks(clean, week_col).collect()]
    return ReportingWeeks(weeks[0] if weeks else None, weeks[1] if len(weeks) > 1 else None)


def latest_weeks(clean: DataFrame, n: int, week_col: str = WEEK_END) -> list:
    """The ``n`` latest weeks present, newest first (all if there are fewer)."""
    return [r["week"] for r in _top_weeks(clean, week_col, n).collect()]


def week_literal(value, data_type: str = "date") -> Column:
    return F.lit(value).cast(data_type) if value is not None else F.lit(None).cast(data_type)


def _weeks(clean: DataFrame, weeks: ReportingWeeks | None, week_col: str) -> ReportingWeeks:
    return weeks if weeks is not None else reporting_weeks(clean, week_col)


def _type_of(clean: DataFrame, week_col: str) -> str:
    return clean.schema[week_col].dataType.simpleString()


def latest_period(clean: DataFrame, week_col: str = WEEK_END) -> DataFrame:
    """One row: the greatest non-null week (NULL for no rows)."""
    return clean.agg(F.max(qcol(week_col)).alias("latest_week"))


def prior_period(clean: DataFrame, week_col: str = WEEK_END) -> DataFrame:
    """One row: the greatest week strictly before the latest one (NULL if none).

    One scan: the two greatest distinct weeks, of which the smaller is the prior.
    """
    top = _top_weeks(clean, week_col)
    return top.agg(F.when(F.count(F.lit(1)) == 2, F.min("week")).alias("prior_week"))


def latest_period_rows(clean: DataFrame, weeks: ReportingWeeks | None = None, week_col: str = WEEK_END) -> DataFrame:
    w = _weeks(clean, weeks, week_col)
    return clean.where(qcol(week_col) == week_literal(w.latest, _type_of(clean, week_col)))


def rows_before_period(clean: DataFrame, weeks: ReportingWeeks | None = None, week_col: str = WEEK_END) -> DataFrame:
    w = _weeks(clean, weeks, week_col)
    return clean.where(qcol(week_col) < week_literal(w.latest, _type_of(clean, week_col)))


def prior_period_rows(clean: DataFrame, weeks: ReportingWeeks | None = None, week_col: str = WEEK_END) -> DataFrame:
    """Rows of the prior week; no rows when there is only one week."""
    w = _weeks(clean, weeks, week_col)
    return clean.where(qcol(week_col) == week_literal(w.prior, _type_of(clean, week_col)))
