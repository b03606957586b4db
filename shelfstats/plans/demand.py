"""Demand reports: reorder points, the year-over-year bridge of a category, and launch cohorts.

Inputs are cleaned fact rows. Each report scans them once and sums per SKU before anything else, partly ahead
of the shuffle, so an SKU with a large share of all rows is one row per task afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.functions.measures import nan_to_null, sum_or_zero
from shelfstats.operators.aggregates import keys_present
from shelfstats.operators.periods import latest_weeks
from shelfstats.schema import CATEGORY, DEMAND, DEMAND_UNITS, NET, SKU, WEEK_END
from shelfstats.storage import stored

YEAR_DAYS = 364  # 52 whole weeks
COHORT_WEEKS = 52


def reorder_points(clean: DataFrame, history: int = 26, lead_weeks: float = 4, safety: float = 1.65) -> DataFrame:
    """Stock level at which to reorder each SKU, from its demand in the latest ``history`` weeks present.

    A week counts for an SKU from its first row on, and is 0 when it has no row then. The level covers mean demand over the
    lead time and ``safety`` standard deviations of it. Weeks before the history only tell when an SKU began.
    """
    weeks = latest_weeks(clean, history)
    week = F.when(F.col(WEEK_END).isin(weeks), F.col(WEEK_END)) if weeks else F.lit(None).cast("date")
    sums = clean.where(F.col(WEEK_END).isNotNull()).groupBy(SKU, week.alias("week"))
    sums = sums.agg(F.min(WEEK_END).alias("first"), sum_or_zero(DEMAND_UNITS, 0).cast("double").alias("units"))
    in_history = F.col("week").isNotNull()
    items = sums.groupBy(SKU).agg(
        F.min("first").alias("first"),
        F.collect_list(F.when(in_history, F.col("units"))).alias("units"),  # at most one entry per week of the history
    )
    n = sum((F.col("first") <= F.lit(w)).cast("long") for w in weeks) if weeks else F.lit(0).cast("long")
    items = items.where(F.size("units") > 0).withColumn("n_weeks", n)
    items = items.withColumn("mean_units", F.aggregate("units", F.lit(0.0), lambda total, u: total + u) / F.col("n_weeks"))
    mean = F.col("mean_units")
    squares = F.aggregate("units", F.lit(0.0), lambda total, u: total + (u - mean) * (u - mean))
    squares = squares + (F.col("n_weeks") - F.size("units")) * mean * mean
    items = items.withColumn("sd_units", F.when(F.col("n_weeks") > 1, F.sqrt(F.try_divide(squares, F.col("n_weeks") - 1))).otherwise(0.0))
    level = F.lit(float(lead_weeks)) * mean + F.lit(safety * lead_weeks**0.5) * F.col("sd_units")
    return items.select(SKU, "n_weeks", "mean_units", "sd_units", level.alias("reorder_point"))


def demand_bridge(clean: DataFrame) -> DataFrame:
    """Each category's change in demand from the year before to the latest year, split into four effects that add up to it.

    New and dropped SKUs have rows in one year only. For the others, demand before at the new number of units gives the
    effect of units, and the rest is price. Without units in either year there is no price, so all change counts as units.
    """
    latest = latest_weeks(clean, 1)
    last = F.lit(latest[0] if latest else None).cast("date")
    age = F.date_diff(last, F.col(WEEK_END))
    rows = keys_present(clean, CATEGORY).where(F.col(WEEK_END) > F.date_sub(last, 2 * YEAR_DAYS))
    now = age < YEAR_DAYS

    def sums(when, name: str) -> list:
        return [
            F.count(F.when(when, 1)).alias(f"rows_{name}"),
            sum_or_zero(F.when(when, nan_to_null(DEMAND))).alias(f"demand_{name}"),
            sum_or_zero(F.when(when, F.col(DEMAND_UNITS)), 0).cast("double").alias(f"units_{name}"),
        ]

    skus = rows.groupBy(*CATEGORY, SKU).agg(*sums(now, "now"), *sums(~now, "before"))
    is_new, is_dropped = F.col("rows_before") == 0, F.col("rows_now") == 0
    change = F.col("demand_now") - F.col("demand_before")
    by_units = (F.try_divide("units_now", "units_before") - 1) * F.col("demand_before")
    units = F.when((F.col("units_now") == 0) | (F.col("units_before") == 0), change).otherwise(by_units)
    both = ~is_new & ~is_dropped
    effects = {
        "demand_before": F.col("demand_before"),
        "demand_now": F.col("demand_now"),
        "new_items": F.when(is_new, F.col("demand_now")),
        "dropped_items": F.when(is_dropped, -F.col("demand_before")),
        "units_effect": F.when(both, units),
        "price_effect": F.when(both, change - units),
    }
    return skus.groupBy(*CATEGORY).agg(*[(F.round(sum_or_zero(c), 6) + F.lit(0.0)).alias(name) for name, c in effects.items()])


def launch_cohorts(clean: DataFrame, weeks: int = COHORT_WEEKS) -> DataFrame:
    """Sales of new SKUs by quarter of launch and by whole weeks since launch, up to ``weeks``.

    An SKU's launch is its first week; those of the very first week may be older and are left out. An SKU counts at an age
    once the data reach that far. The facts shrink to one row per launch week and age, from which all else follows.
    """
    sold = clean.where(F.col(WEEK_END).isNotNull()).groupBy(SKU, WEEK_END).agg(sum_or_zero(nan_to_null(NET)).alias("net"))
    sold = sold.withColumn("launch", F.min(WEEK_END).over(Window.partitionBy(SKU)))
    age = F.least(F.floor(F.date_diff(WEEK_END, "launch") / 7).cast("int"), F.lit(weeks + 1))
    aged = sold.groupBy("launch", age.alias("age"), SKU).agg(F.sum("net").alias("net"), F.max(WEEK_END).alias("last"))
    aged = aged.groupBy("launch", "age").agg(F.count(F.lit(1)).alias("n_selling"), F.sum("net").alias("net"), F.max("last").alias("last"))
    aged = stored(aged, "launch_ages")  # at most weeks + 2 rows per launch week
    first, last = aged.agg(F.min("launch"), F.max("last")).first()
    aged = aged.where(F.col("launch") > F.lit(first).cast("date")).withColumn("cohort", F.trunc("launch", "quarter"))
    reached = F.least(F.floor(F.date_diff(F.lit(last).cast("date"), "launch") / 7).cast("int"), F.lit(weeks))
    items = aged.where("age = 0").select("cohort", F.col("n_selling").alias("n"), F.explode(F.sequence(F.lit(0), reached)).alias("age"))
    items = items.groupBy("cohort", "age").agg(F.sum("n").alias("n_items"))
    sales = aged.where(F.col("age") <= weeks).groupBy("cohort", "age").agg(F.sum("n_selling").alias("n_selling"), F.sum("net").alias(NET))
    both = items.join(sales, ["cohort", "age"], "left").fillna(0, ["n_selling", NET])
    return both.select("cohort", "age", "n_items", "n_selling", NET, (F.col(NET) / F.col("n_items")).alias("per_item"))
