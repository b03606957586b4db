"""From raw documents to packed training sequences, one stage after the other.

Each stage works on everything its predecessor kept. Stages take the session, the documents
and the folder of the other tables, and return the documents that stay; the last one
returns the places of all tokens in the training sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfstats.llm.decontamination import without_benchmark
from shelfstats.llm.line_dedup import drop_common_lines
from shelfstats.llm.ngram_join import one_per_group
from shelfstats.llm.packing import pack_documents
from shelfstats.llm.quality import fit_quality, judge_quality
from shelfstats.llm.tables import written
from shelfstats.llm.tokens import tokenizer_path


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge_quality(docs, model).where("kept").select("document.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that many documents share."""
    return drop_common_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_text),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the table ``documents`` of ``folder``, each written out before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
