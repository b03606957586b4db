"""Parquet tables by name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def weekly_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "item_week_facts")


def landed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landed_files")


def workbook_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "workbook_files")


def sales_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sales_snapshots")
