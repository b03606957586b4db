"""Item reports: value classes, missing weeks, and movers between two periods.

Inputs are cleaned fact rows. An item is its SKU, whatever names it carries. Every report first
reduces the facts to one row per SKU (and week), partly before the shuffle, so an SKU that
holds a large share of all rows is no burden later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.functions.measures import nan_to_null, sum_or_zero
from shelfstats.functions.thresholds import threshold_band
from shelfstats.operators.ordering import running_totals, top_k_per_group
from shelfstats.schema import ITEM, NET, SKU, WEEK_END

#: Share of net sales, in percent, that better-selling items may reach for an item to be in the class.
ABC_LIMITS = (("A", 80.0), ("B", 95.0))

Weeks = tuple[dt.date, dt.date]


def abc_classes(clean: DataFrame, limits: tuple[tuple[str, float], ...] = ABC_LIMITS, rest: str = "C") -> DataFrame:
    """Rank of every SKU by net sales, the share of all positive sales above it, and its class.

    An item without positive sales has no share and belongs to ``rest``. Sums are exact to a tenth of a cent, so
    shares do not depend on how Spark divides the work.
    """
    net = F.round(sum_or_zero(nan_to_null(NET)), 3) + F.lit(0.0)
    items = clean.groupBy(SKU).agg(net.alias(NET))
    items = items.withColumn("positive", F.greatest(NET, F.lit(0.0)).cast("decimal(28,3)"))
    ranked = running_totals(items, [F.col(NET).desc(), F.col(SKU).asc()], {"positive": "upto"}, "rank", total_suffix="_all")
    share = F.lit(100.0) * (F.col("upto") - F.col("positive")).cast("double") / F.col("upto_all").cast("double")
    share = F.when(F.col(NET) > 0, share)
    return ranked.select(
        SKU, NET, "rank", share.alias("share_before_pct"), threshold_band(share, [("<", bound, name) for name, bound in limits], rest).alias("abc_class")
    )


def sales_gaps(clean: DataFrame) -> DataFrame:
    """Weeks in which an SKU is missing between two weeks that hold it; only weeks that any SKU has count.

    The calendar has at most one row per date, so it may be numbered in one task and sent to all.
    """
    weeks = clean.where(F.col(WEEK_END).isNotNull()).groupBy(SKU, WEEK_END).agg(sum_or_zero(nan_to_null(NET)).alias("net"))
    dates = clean.where(F.col(WEEK_END).isNotNull()).select(WEEK_END).distinct()
    calendar = dates.withColumn("week_no", F.row_number().over(Window.orderBy(WEEK_END)).cast("long"))
    order = Window.partitionBy(SKU).orderBy(WEEK_END)
    before = F.lag(F.struct(F.col(WEEK_END).alias("week"), "week_no", "net")).over(order)
    steps = weeks.join(F.broadcast(calendar), WEEK_END).withColumn("before", before)
    missing = F.col("week_no") - F.col("before.week_no") - 1
    return steps.where(missing > 0).select(
        SKU,
        F.col("before.week").alias("week_before"),
        F.col(WEEK_END).alias("week_after"),
        missing.alias("weeks_missing"),
        F.col("before.net").alias("net_before"),
        F.col("net").alias("net_after"),
    )


def movers(clean: DataFrame, now: Weeks, before: Weeks, k: int = 10) -> DataFrame:
    """The ``k`` SKUs whose net sales rose most and the ``k`` whose fell most from period ``before`` to period ``now``.

    Periods are first and last week end, both included, and may overlap. Both sums come from one scan, which
    skips all other weeks; each task passes on at most ``k`` SKUs per direction.
    """
    week = F.col(WEEK_END)
    in_now, in_before = (week.between(F.lit(first), F.lit(last)) for first, last in (now, before))
    sums = clean.where(in_now | in_before).groupBy(SKU).agg(
        F.min(ITEM).alias(ITEM),
        sum_or_zero(F.when(in_before, nan_to_null(NET))).alias("net_before"),
        sum_or_zero(F.when(in_now, nan_to_null(NET))).alias("net_now"),
    )
    moved = sums.withColumn("change", F.round(F.col("net_now") - F.col("net_before"), 3)).where("change != 0")
    moved = moved.withColumn("direction", F.when(F.col("change") > 0, "up").otherwise("down"))
    ranked = top_k_per_group(moved, ["direction"], [F.abs("change").desc(), F.col(SKU).asc()], k)
    return ranked.select("direction", "rank", SKU, ITEM, "net_before", "net_now", "change").orderBy(F.desc("direction"), "rank")
