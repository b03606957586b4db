"""Figures that deliveries reported over time, with the time each was in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.functions.measures import nan_to_null, sum_or_zero
from shelfstats.operators.cleaning import drop_missing_keys
from shelfstats.schema import KEY_COLUMNS, NET, SKU, WEEK_END


def reported_history(versions: DataFrame, rows: DataFrame) -> DataFrame:
    """Net sales that successive versions of a file reported per SKU and week, one row per unbroken run of one figure.

    ``versions`` has ``path`` and ``modified_at`` of every delivery, also of empty ones; ``rows`` are the fact rows of all of
    them with the same two columns. A run ends with the next version that has another figure or none. A later delivery
    fills the open ends of its path and adds rows, and leaves the rest as it was.
    """
    order = Window.partitionBy("path").orderBy("modified_at")
    versions = versions.select("path", "modified_at").distinct()
    versions = versions.withColumns({"version": F.row_number().over(order), "next_at": F.lead("modified_at").over(order)})
    keys = ["path", SKU, WEEK_END]
    figures = drop_missing_keys(rows, (*KEY_COLUMNS, WEEK_END)).groupBy(*keys, "modified_at")
    figures = figures.agg((F.round(sum_or_zero(nan_to_null(NET)), 3) + F.lit(0.0)).alias(NET)).join(versions, ["path", "modified_at"])
    by_time = Window.partitionBy(*keys).orderBy("version")
    before = F.lag(F.struct("version", NET)).over(by_time)
    goes_on = (F.col("before.version") == F.col("version") - 1) & (F.col(f"before.{NET}") == F.col(NET))
    runs = figures.withColumn("before", before).withColumn("begins", F.when(goes_on, 0).otherwise(1))
    runs = runs.withColumn("run", F.sum("begins").over(by_time)).groupBy(*keys, "run", NET)
    runs = runs.agg(F.min("modified_at").alias("valid_from"), F.max_by("next_at", "version").alias("valid_to"))
    return runs.select(*keys, NET, "valid_from", "valid_to")
