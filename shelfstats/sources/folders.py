"""Files of a landing folder, read by path with Spark's own file source.

Each file is a row that stays in the task which reads it; small files share tasks. Names
that start with ``_`` or ``.`` are hidden from Spark and count as not delivered. Spark opens no empty
files, so these only appear among the names.
"""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from shelfstats.storage import full_path


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.format("binaryFile").option("recursiveFileLookup", True)


def file_names(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` below the folder of every file at any depth, empty ones included.

    The names come from Spark's own listing, which its driver holds for any read of the folder.
    """
    start = len(urlsplit(full_path(spark, folder)).path) + 1
    names = [(unquote(urlsplit(name).path)[start:],) for name in _reader(spark).load(folder).inputFiles()]
    return spark.createDataFrame(names, "path string")


def folder_files(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """``path`` below the folder, ``modified_at``, ``length`` and ``content`` of every file that is not empty.

    ``pattern`` filters by name, as in ``*.csv``. Without ``content`` no file is opened.
    """
    reader = _reader(spark)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    start = len(full_path(spark, folder)) + 2
    files = reader.load(folder)
    return files.select(F.col("path").substr(F.lit(start), F.length("path")).alias("path"), F.col("modificationTime").alias("modified_at"), "length", "content")


def text_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """``path`` and ``body`` of every matching file, as UTF-8 text."""
    return folder_files(spark, folder, pattern).select("path", F.col("content").cast("string").alias("body"))
