"""Aggregates: global and grouped sums, named aggregates, distinct counts.

Group keys that are NULL form no group: grouping operators filter them
before the aggregate, so a row missing its class counts in item reports but
in no category.  Sums skip missing values and are zero when nothing is
left.  Every aggregate is a partial (map-side) aggregate followed by a
shuffle of the partial results, so a key holding a large share of rows is
collapsed before it crosses the network.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.functions.measures import nan_to_null, qcol, sum_or_zero
from shelfstats.schema import CATEGORY, DEMAND, DEMAND_UNITS, NET, NET_LY, SKU


def keys_present(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = qcol(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def global_sum(df: DataFrame, measure: str | Column, name: str = "total", zero: float | int = 0) -> DataFrame:
    """One row: the sum of ``measure`` (zero for no values)."""
    m = qcol(measure) if isinstance(measure, str) else measure
    return df.agg(sum_or_zero(m, zero).alias(name))


def group_sum(df: DataFrame, keys: Sequence[str], measure: str, name: str | None = None,
              zero: float | int = 0.0) -> DataFrame:
    """Sum of one measure per group; groups with a NULL key are dropped."""
    return group_multi_sum(df, keys, {name or measure: measure}, zero)


def group_multi_sum(df: DataFrame, keys: Sequence[str], measures: Mapping[str, str | Column],
                    zero: float | int = 0.0) -> DataFrame:
    """Several sums per group in one aggregate, named by the keys of ``measures``."""
    aggs = [sum_or_zero(qcol(c) if isinstance(c, str) else c, zero).alias(out) for out, c in measures.items()]
    return keys_present(df, keys).groupBy(*[qcol(k) for k in keys]).agg(*aggs)


def category_summary(rows: DataFrame, demand_col: str = DEMAND, keys: Sequence[str] = CATEGORY) -> DataFrame:
    """Per category: net sales, last-year net sales, demand and distinct SKUs.

    ``demand_col`` selects demand in currency (``dtc_gross_demand``) or in
    units (``dtc_gross_demand_units``); the output is named ``dtc_demand``.
    """
    demand = (
        sum_or_zero(nan_to_null(demand_col), 0.0)
        if demand_col != DEMAND_UNITS
        else sum_or_zero(qcol(demand_col), 0)
    )
    return keys_present(rows, keys).groupBy(*keys).agg(
        sum_or_zero(nan_to_null(NET)).alias("dtc_netsales"),
        sum_or_zero(nan_to_null(NET_LY)).alias("dtc_netsales_ly"),
        demand.alias("dtc_demand"),
        F.count_distinct(qcol(SKU)).alias("sku_count"),
    )


def group_count_distinct(rows: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Exact distinct count of non-null ``value`` per group."""
    return keys_present(rows, keys).groupBy(*keys).agg(F.count_distinct(qcol(value)).alias(name))


def approx_count_distinct(rows: DataFrame, keys: Sequence[str], value: str, name: str,
                          lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct count per group from a mergeable HLL sketch.

    With ``lg_config_k=14`` the relative standard error is about 0.8%.
    Small sets are held exactly in the sketch's coupon list, so rounding the
    estimate gives the exact count for them.
    """
    # The sketch skips empty strings, which count as present: a fixed first character keeps them.
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), qcol(value).cast("string")), lg_config_k)
    return keys_present(rows, keys).groupBy(*keys).agg(
        F.round(F.hll_sketch_estimate(sketch)).cast("double").alias(name)
    )


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[qcol(c) for c in columns]).distinct()


def sum_when(cond: Column, value: Column) -> Column:
    """Sum of ``value`` over rows meeting ``cond`` (NULL when none has a value)."""
    return F.sum(F.when(cond, value))


def dealt_by(df: DataFrame, keys: Sequence[str], part_rows: int = 100_000) -> DataFrame:
    """``df`` with equal ``keys`` in one partition, in more partitions the more rows it has.

    A grouping by ``keys`` then keeps a small table of groups per task, where nearly every row is a group of
    its own. Up to 200 partitions, Spark writes rows straight to the partitions' files instead of
    gathering them in memory first, so there are no more than that.
    """
    return df.repartition(min(df.count() // part_rows + 1, 200), *[qcol(k) for k in keys])
