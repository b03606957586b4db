"""Jobs over delivered weekly workbooks.

Workbooks are decoded once per delivered version and landed as Parquet;
every later report reads the landed table, so the Python decoding step never
runs twice and the reports get predicate pushdown and column pruning.

The landed week-partitioned table is written as a new version on every run
and readers take the newest committed version, so a rerun replaces the table
without appending and without deleting the old files.

The fact store is append-only.  Every load writes the decoded rows of the
versions it takes into partitions ``(path, load_id)`` and, once they are
committed, records ``(path, modified_at, load_id)`` in a small version
index.  Readers take, per path, the newest ``modified_at`` in the index and
read only the partitions of that load.  A delivery is loaded only when it is
newer than the version already loaded for its path, so applying a delivery
twice changes nothing, an older delivery is ignored, and a newer version
replaces all rows of its path -- including a version that decodes to no
rows.  A load that fails before its index entry is written is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstats.operators.cleaning import clean_weekly_facts
from shelfstats.operators.periods import reporting_weeks
from shelfstats.plans import weekly
from shelfstats.schema import CATEGORY, WEEK_END, WEEKLY_FACTS_SCHEMA
from shelfstats.sources.sinks import read_latest, read_parquet, write_parquet, write_version
from shelfstats.sources.workbooks import decode_workbooks, latest_versions
from shelfstats.storage import is_folder, new_version

_LOAD = "load_id"
_FACT_NAMES = [f.name for f in WEEKLY_FACTS_SCHEMA.fields]
_INDEX_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField(_LOAD, T.StringType()),
    ]
)
_LANDED_SCHEMA = T.StructType(list(WEEKLY_FACTS_SCHEMA.fields) + [T.StructField("path", T.StringType())])


def land_workbook_facts(files: DataFrame, target: str) -> str:
    """Decode the newest version of every workbook path into Parquet partitioned by week.

    Writes a new version of the table at ``target`` and returns its folder.
    """
    rows = decode_workbooks(latest_versions(files), keep=("path",))
    # Rebalance on the week: each week lands in one or a few files, AQE splits a
    # week far larger than the others across tasks, and the decode runs once.
    return write_version(rows.hint("rebalance", WEEK_END), target, partition_by=(WEEK_END,))


def read_landed_workbook_facts(spark: SparkSession, target: str) -> DataFrame:
    return read_latest(spark, target, _LANDED_SCHEMA).select(*_FACT_NAMES, "path")


def _read_part(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table of the store; a store that never loaded anything has none yet."""
    return read_parquet(spark, path, schema) if is_folder(spark, path) else spark.createDataFrame([], schema)


def _read_index(spark: SparkSession, store: str) -> DataFrame:
    return _read_part(spark, f"{store}/versions", _INDEX_SCHEMA).select("path", "modified_at", _LOAD)


def apply_workbook_deliveries(spark: SparkSession, deliveries: DataFrame, store: str) -> None:
    """Load every delivery newer than the loaded version of its path.

    Deliveries apply as if in ``modified_at`` order: per path only the newest
    delivery can win, and only if it is newer than what is loaded.
    """
    load_id = uuid.uuid4().hex
    loaded = _read_index(spark, store).groupBy("path").agg(F.max("modified_at").alias("__loaded"))
    newest = deliveries.groupBy("path").agg(F.max("modified_at").alias("modified_at"))
    fresh = (
        newest.join(loaded, "path", "left")
        .where(F.col("__loaded").isNull() | (F.col("modified_at") > F.col("__loaded")))
        .select("path", "modified_at")
    )
    todo = deliveries.join(fresh, ["path", "modified_at"], "left_semi").dropDuplicates(["path", "modified_at"])
    rows = decode_workbooks(todo.withColumn(_LOAD, F.lit(load_id)), keep=("path", "modified_at", _LOAD))
    rows.write.mode("append").partitionBy("path", _LOAD).parquet(f"{store}/facts")
    # The index entry is written only after the rows of the load are committed;
    # the index is unchanged until then, so ``fresh`` is the same set of versions.
    fresh.withColumn(_LOAD, F.lit(load_id)).write.mode("append").parquet(f"{store}/versions")


def current_workbook_facts(spark: SparkSession, store: str) -> DataFrame:
    """Rows of the newest loaded version of every path, with path and modified_at."""
    newest = Window.partitionBy("path").orderBy(F.col("modified_at").desc(), F.col(_LOAD).desc())
    current = (
        _read_index(spark, store)
        .withColumn("__rank", F.row_number().over(newest))
        .where("__rank = 1")
        .select("path", _LOAD)
    )
    schema = T.StructType(
        list(WEEKLY_FACTS_SCHEMA.fields)
        + [
            T.StructField("modified_at", T.TimestampNTZType()),
            T.StructField("path", T.StringType()),
            T.StructField(_LOAD, T.StringType()),
        ]
    )
    facts = _read_part(spark, f"{store}/facts", schema)
    return facts.join(current, ["path", _LOAD], "left_semi").select(*_FACT_NAMES, "path", "modified_at")


def weekly_reports(clean: DataFrame) -> dict[str, DataFrame]:
    """The weekly category and item reports, sharing one resolution of the reporting weeks."""
    weeks = reporting_weeks(clean)
    return {
        "category_latest_yoy": weekly.category_latest_yoy(clean, weeks),
        "category_overall_yoy": weekly.category_overall_yoy(clean),
        "category_prior_sales": weekly.category_prior_sales(clean, weeks),
        "category_wow": weekly.category_wow(clean, weeks),
        "top_items_latest": weekly.top_items_latest(clean, weeks=weeks),
        "top_items_overall": weekly.top_items_overall(clean),
    }


def weekly_category_analysis(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Decode current workbooks once, clean, and write the weekly category reports.

    Each run writes a new folder under ``out_dir`` holding ``clean`` (the
    landed cleaned facts) and one Parquet table per report; returns the
    week-over-week report read back.
    """
    run = new_version(out_dir)
    decoded = decode_workbooks(latest_versions(files), keep=("path",))
    write_parquet(clean_weekly_facts(decoded.drop("path")), f"{run}/clean")
    clean = read_parquet(spark, f"{run}/clean")
    for name, report in weekly_reports(clean).items():
        write_parquet(report, f"{run}/{name}")
    return read_parquet(spark, f"{run}/category_wow").orderBy(F.desc_nulls_last("dtc_netsales"), *CATEGORY)
