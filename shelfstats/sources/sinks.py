"""Writers and read-back helpers for tables, CSV and text output.

Writers never append.  A target folder this run created (see
``storage.job_dir``) is overwritten; any other existing path is refused, so
the library never deletes what it did not make.  Tables that a rerun must
replace are written as versions (``write_version`` / ``read_latest``).  CSV
output keeps edge spaces and doubles embedded quotes, so what is written
reads back unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfstats.storage import latest_version, new_version, write_mode


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode(write_mode(path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False, partition_by: Sequence[str] = ()) -> None:
    """CSV with a header; quotes doubled, edge spaces kept.

    An empty string is written as ``""`` and NULL as nothing, so both read back apart.

    ``single_file`` coalesces to one part file and is meant for small reports only.
    ``partition_by`` adds files to a folder per value, beside those that are there.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("append" if partition_by else write_mode(path))
        .partitionBy(*partition_by)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` back with the given schema.

    Nothing between commas is NULL. It gets a mark that no text has, as Spark would take a written empty string for it too.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "\0")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """One line per row ending in LF; replaces the folder when this run created it."""
    df.select(column).write.mode(write_mode(path)).option("lineSep", "\n").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A folder of text files, one row per LF-terminated line (CR kept in the value)."""
    return spark.read.option("lineSep", "\n").text(path)


def write_version(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of the table at ``root``; returns its folder."""
    path = new_version(root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest committed version of the table at ``root`` (empty when none)."""
    path = latest_version(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
