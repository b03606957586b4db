"""Token ids as Parquet files that readers can enter at any column, row group or page.

Rows lie in ascending document order. Ids are a list column with a
dictionary, so each takes as many bits as the vocabulary needs; counts and
positions, which grow steadily, are delta-encoded. Small pages with an index let
a reader fetch single documents, and counts can be read without any ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import plain_documents
from .tokens import TextEncoder

_SCHEMA = "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 2,
    row_group_bytes: int = 32 << 20, page_rows: int = 1000,
) -> None:
    """Encode every text, add ``end_id`` and write the ids to the new folder ``path``.

    A missing or empty text gives ``end_id`` alone. Rows without an id come first;
    repeated ids keep a row each. Other columns are not written.
    """
    encoder, end = TextEncoder(tokenizer), np.uint32(end_id).astype("<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in batches:
            encoded = encoder(batch.column(1))
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                ids = [x + end for x in islice(encoded, 500)]
                lengths = np.array([len(x) // 4 for x in ids], np.int64)
                ends = np.cumsum(lengths)
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                lists = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), values)
                columns = [part.column(0), part.column(2), pa.array(start + ends - lengths), pa.array(lengths), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "start_in_part", "n_tokens", "ids"])
                start += int(ends[-1])

    ordered = plain_documents(docs, id_col, text_col).repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered = ordered.withColumn("part", F.spark_partition_id())
    (
        ordered.mapInArrow(encode, _SCHEMA)
        .write.option("compression", "zstd")
        .option("parquet.writer.version", "v2")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.row.count.limit", page_rows)
        .option("parquet.enable.dictionary", "false")
        .option("parquet.enable.dictionary#ids.list.element", "true")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of ``path`` in any order: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    Starts come from one sum per written part; reading only counts touches no ids.
    """
    rows = spark.read.schema(_SCHEMA).parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    # One row per written part, so ids need no shuffle to find their part's start.
    rows = rows.join(F.broadcast(parts.select("part", before.alias("before"))), "part")
    return rows.select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def ids_checksums(rows: DataFrame) -> DataFrame:
    """Replaces ``ids`` by ``ids_crc32``: the checksum of the ids as little-endian unsigned 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b].astype("<i4", copy=False)) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.select("doc_id", "start", "n_tokens", "ids").mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
