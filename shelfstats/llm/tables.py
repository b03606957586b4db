"""Intermediate tables that several later steps read, written once to the shared folder."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import job_dir


_MADE: set[str] = set()


def written(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` computed once and read back.

    The files lie in the folder all machines share, so a lost executor costs
    no recomputation, and every reader sees the same rows in any case.
    """
    spark, schema = frame.sparkSession, frame.schema
    path = job_dir(spark, name)
    # Executors delete the files of earlier shuffles once the driver has collected the plans that made them.
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    frame.write.parquet(path)
    _MADE.add(path)
    return spark.read.schema(schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Delete a table that ``written`` made in this run and that nothing reads any more."""
    folders = {file.rsplit("/", 1)[0] for file in table.inputFiles()}
    jvm = table.sparkSession.sparkContext._jvm
    for path in [p for p in _MADE if any(f.endswith(p.split(":", 1)[-1].lstrip("/")) for f in folders)]:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        _MADE.remove(path)


def plain_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and text columns, under the names ``id`` and ``text``; a missing text is empty."""
    return docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
