"""Incremental ingest of landed sales files into a typed sales-line table.

The landing table ``(path, body, modified_at)`` is read as a stream: each
trigger picks up the landing table's new Parquet files, oldest first (the
file source orders new files by modification time), and the checkpoint
records which were taken, so a restarted job neither loses nor repeats a
file.  Within a trigger, files are taken by ``modified_at``, which every line keeps.
They are parsed once: a trigger writes one folder
``lines/b=<batch id>-<attempt>`` with valid and invalid lines apart.  Readers take one committed
attempt per batch, and a replayed trigger whose attempt was committed is
skipped, so no line is counted twice and no file is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfstats.sources.landed import parse_sales_lines, rejected_fields
from shelfstats.storage import batch_folders, new_batch

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)
PARSED_SCHEMA = (
    "path string, modified_at timestamp_ntz, line_no bigint, product string, price bigint, quantity bigint, raw_price string, "
    "raw_quantity string, field_count_ok boolean, price_ok boolean, quantity_ok boolean, b string, valid boolean"
)


def ingest_batch(files: DataFrame, batch_id: int, out_dir: str) -> None:
    """``foreachBatch`` callback: parse one trigger's files, earliest first, and write their lines."""
    folder = new_batch(files.sparkSession, f"{out_dir}/lines", batch_id)
    if folder:
        ordered = files.repartitionByRange("modified_at", "path").sortWithinPartitions("modified_at", "path")
        parse_sales_lines(ordered, keep=("modified_at",)).write.mode("errorifexists").partitionBy("valid").parquet(folder)


def run_landed_ingest(spark: SparkSession, source: str, out_dir: str, file_filter: str | None = None,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start (or resume) the ingest of the landing table in folder ``source``."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = (
        stream.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(lambda df, batch_id: ingest_batch(df, batch_id, out_dir))
    )
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.start()


def _parsed_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    folders = batch_folders(spark, f"{out_dir}/lines")
    if not folders:
        return spark.createDataFrame([], PARSED_SCHEMA)
    return spark.read.schema(PARSED_SCHEMA).option("basePath", f"{out_dir}/lines").parquet(*folders)


def ingested_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """All valid lines ingested so far: path, line_no, product, price, quantity."""
    return _parsed_lines(spark, out_dir).where("valid").select("path", "line_no", "product", "price", "quantity")


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every failing field of every invalid line ingested so far."""
    return rejected_fields(_parsed_lines(spark, out_dir))
