"""A keyed result table maintained from streaming micro-batches.

Each micro-batch appends only the rows it updated, in a folder ``b=<batch id>-<attempt>``, and readers take
the newest row of every key. So a batch costs what it changes, however large the table is and however many
batches came before. A folder counts once Spark has committed it (its ``_SUCCESS`` marker exists); a batch
replayed after a failure is skipped if one of its attempts was committed, and otherwise written as a new
attempt, so nothing is applied twice and no file is ever overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.storage import batch_folders, new_batch


class KeyedTable:
    """Latest value per key, appended to by micro-batch id."""

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def changes(self, spark: SparkSession) -> DataFrame | None:
        """Rows updated by each committed batch, with its ``batch_id``."""
        folders = batch_folders(spark, self.path)
        if not folders:
            return None
        rows = spark.read.option("basePath", self.path).parquet(*folders)
        return rows.withColumn("batch_id", F.split("b", "-")[0].cast("long")).drop("b")

    def latest(self, spark: SparkSession) -> DataFrame | None:
        """The newest row of every key."""
        changes = self.changes(spark)
        if changes is None:
            return None
        values = [c for c in changes.columns if c not in (*self.keys, "batch_id")]
        newest = changes.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch_id").alias("newest"))
        return newest.select(*self.keys, "newest.*")

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` callback: the rows replace those with the same keys."""
        folder = new_batch(updates.sparkSession, self.path, batch_id)
        if folder:
            updates.write.mode("errorifexists").parquet(folder)
