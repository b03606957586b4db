"""Data-quality counts for the raw weekly fact extract.

One row per check with the number of raw rows meeting it.  Rows are first
grouped on all columns (a distinct with counts), so a single aggregate over
the distinct rows yields both the per-check counts and the number of exact
repeats.  Identical rows share every check, so summing their counts is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.functions.measures import qcol
from shelfstats.operators.aggregates import dealt_by
from shelfstats.schema import DEPT, FLOAT_MEASURES, ITEM, SKU, WEEK_END, WEEK_START

CHECKS = (
    "total",
    "missing_dept",
    "missing_sku",
    "missing_item",
    "dropped",
    "missing_week_end",
    "week_start_mismatch",
    "nan_measure",
    "repeat",
)


def quality_counts(raw: DataFrame) -> DataFrame:
    """Counts per check: missing keys, dropped rows, week mismatches, NaN measures, repeats."""
    distinct = dealt_by(raw, raw.columns).groupBy(*[qcol(c) for c in raw.columns]).agg(F.count(F.lit(1)).alias("__n"))
    n = F.col("__n")
    dept, sku, item = F.col(DEPT).isNull(), F.col(SKU).isNull(), F.col(ITEM).isNull()
    start, end = F.col(WEEK_START), F.col(WEEK_END)
    mismatch = start.isNotNull() & end.isNotNull() & (start != F.date_sub(end, 6))
    nan_any = None
    for m in FLOAT_MEASURES:
        c = F.coalesce(F.isnan(F.col(m)), F.lit(False))
        nan_any = c if nan_any is None else nan_any | c
    conditions = {
        "missing_dept": dept,
        "missing_sku": sku,
        "missing_item": item,
        "dropped": dept | sku | item,
        "missing_week_end": end.isNull(),
        "week_start_mismatch": mismatch,
        "nan_measure": nan_any,
    }
    total = F.coalesce(F.sum(n), F.lit(0)).cast("long")
    entries = [F.struct(F.lit("total").alias("check"), total.alias("n_rows"))]
    for name, cond in conditions.items():
        entries.append(
            F.struct(F.lit(name).alias("check"), F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long").alias("n_rows"))
        )
    entries.append(F.struct(F.lit("repeat").alias("check"), (total - F.count(F.lit(1))).cast("long").alias("n_rows")))
    return distinct.agg(F.array(*entries).alias("__c")).select(F.inline("__c"))
