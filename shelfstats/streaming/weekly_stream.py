"""Running totals over weekly fact rows that arrive as a stream.

Late rows and restatements of old weeks are never dropped: there is no
watermark, and the aggregation state (one entry per week, or per category
and SKU) lives in the checkpoint, so totals survive restarts without
double counting.  Each trigger emits only the keys it changed (update mode)
and merges them into a versioned keyed table; readers aggregate that table.

The per-category report needs an exact count of distinct SKUs, which a
streaming aggregate cannot keep directly; the state is therefore kept per
``(category, sku)`` with its sums, and the category totals are one small
aggregate over the keyed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.functions.measures import nan_to_null, sum_or_zero
from shelfstats.operators.aggregates import keys_present
from shelfstats.operators.cleaning import clean_weekly_facts
from shelfstats.schema import CATEGORY, DEMAND_UNITS, NET, NET_LY, SKU, WEEK_END, WEEKLY_FACTS_SCHEMA
from shelfstats.streaming.keyed_table import KeyedTable


def read_fact_stream(spark: SparkSession, source: str, file_filter: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Weekly fact rows from Parquet files landing in folder ``source``.

    ``file_filter`` is a file-name glob for folders that hold other tables too.
    """
    reader = spark.readStream.schema(WEEKLY_FACTS_SCHEMA)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(agg: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True):
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(table.upsert)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


def weekly_totals_stream(stream: DataFrame) -> DataFrame:
    """Streaming per-week state: cleaned rows, net and last-year net sums."""
    rows = clean_weekly_facts(stream).where(F.col(WEEK_END).isNotNull())
    return rows.groupBy(WEEK_END).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(nan_to_null(NET)).alias("__net"),
        F.sum(nan_to_null(NET_LY)).alias("__ly"),
    )


def category_sku_stream(stream: DataFrame) -> DataFrame:
    """Streaming per-(category, sku) state with the category measures."""
    rows = keys_present(clean_weekly_facts(stream), CATEGORY)
    return rows.groupBy(*CATEGORY, SKU).agg(
        F.sum(nan_to_null(NET)).alias("__net"),
        F.sum(nan_to_null(NET_LY)).alias("__ly"),
        F.sum(DEMAND_UNITS).alias("__units"),
    )


def run_weekly_totals(spark: SparkSession, source: str, state_dir: str, file_filter: str | None = None,
                      available_now: bool = True):
    """Start (or resume) the per-week totals stream; returns the query when continuous."""
    table = KeyedTable(f"{state_dir}/table", [WEEK_END])
    stream = read_fact_stream(spark, source, file_filter)
    return _run(weekly_totals_stream(stream), table, f"{state_dir}/checkpoint", available_now)


def run_category_totals(spark: SparkSession, source: str, state_dir: str, file_filter: str | None = None,
                        available_now: bool = True):
    """Start (or resume) the per-(category, sku) totals stream."""
    table = KeyedTable(f"{state_dir}/table", [*CATEGORY, SKU])
    stream = read_fact_stream(spark, source, file_filter)
    return _run(category_sku_stream(stream), table, f"{state_dir}/checkpoint", available_now)


def current_weekly_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    latest = KeyedTable(f"{state_dir}/table", [WEEK_END]).latest(spark)
    if latest is None:
        return spark.createDataFrame([], "week_end date, n_rows bigint, dtc_netsales double, dtc_netsales_ly double")
    return latest.select(
        WEEK_END,
        "n_rows",
        F.coalesce("__net", F.lit(0.0)).alias("dtc_netsales"),
        F.coalesce("__ly", F.lit(0.0)).alias("dtc_netsales_ly"),
    )


def weekly_total_changes(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The weeks each micro-batch updated, with their new totals and ``batch_id``."""
    feed = KeyedTable(f"{state_dir}/table", [WEEK_END]).changes(spark)
    if feed is None:
        return None
    return feed.select(
        "batch_id",
        WEEK_END,
        "n_rows",
        F.coalesce("__net", F.lit(0.0)).alias("dtc_netsales"),
        F.coalesce("__ly", F.lit(0.0)).alias("dtc_netsales_ly"),
    )


def current_category_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    latest = KeyedTable(f"{state_dir}/table", [*CATEGORY, SKU]).latest(spark)
    if latest is None:
        return spark.createDataFrame(
            [],
            "dept string, class_name string, subclass_name string, dtc_netsales double, "
            "dtc_netsales_ly double, dtc_demand bigint, sku_count bigint",
        )
    return latest.groupBy(*CATEGORY).agg(
        sum_or_zero("__net").alias("dtc_netsales"),
        sum_or_zero("__ly").alias("dtc_netsales_ly"),
        sum_or_zero("__units", 0).alias("dtc_demand"),
        F.count(SKU).alias("sku_count"),
    )
