"""The corpus operators applied to the tables of a folder, each with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import job_dir
from .byte_bpe import decode_ids, encode_texts
from .decontamination import benchmark_matches
from .filter_audit import TEXT_FILTERS, filter_interactions, text_failures
from .lattice_model import lattice_scores
from .line_dedup import line_dedup
from .main_text import extract_main_text
from .ngram_join import similar_groups
from .packing import pack_documents
from .quality import fit_quality, judge_quality
from .secret_scan import KINDS, learn_formats, scan_secrets
from .subwords import Vocabulary
from .token_counts import count_tokens
from .token_files import ids_checksums, read_token_files, write_token_files
from .tokens import tokenizer_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a 3-word Jaccard similarity of 0.9 or more."""
    return similar_groups(_table(spark, folder, "documents"), n=3, percent=90)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 4096 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of each document's ids, read back from the token files written."""
    path = job_dir(spark, "token-ids")
    write_token_files(_table(spark, folder, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    return ids_checksums(read_token_files(spark, path))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_table(spark, folder, "pages")).select("page.page_id", "page.url", "text", "n_chars")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of credentials in every document, with counts per pattern and a digest of the patterns' own."""
    docs = _table(spark, folder, "documents")
    found = scan_secrets(docs, learn_formats(docs))

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = joined(F.filter("spans", lambda s: s["kind"] != KINDS[3]))
    return found.select("document.doc_id", *map(count, KINDS[:3]), F.sha2(base, 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses because others share them, and a digest of what stays."""
    kept = F.sha2(F.coalesce("document.text", F.lit("")), 256)
    return line_dedup(_table(spark, folder, "documents")).select("document.doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    docs = _table(spark, folder, "documents")
    judged = judge_quality(docs, fit_quality(docs, _table(spark, folder, "labels")))
    return judged.select("document.doc_id", *[c for c in judged.columns if c != "document"])


def subword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of subword pieces of every document, with the file's pieces and scores read as a unigram vocabulary.

    The file belongs to a BPE tokenizer, which cuts texts by merges instead; its own counts differ.
    """
    vocabulary = Vocabulary.load(tokenizer_path("piece_bpe_32k.model"))
    return count_tokens(_table(spark, folder, "documents"), vocabulary).select("document.doc_id", "n_tokens")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under word counts and under the subword model."""
    return lattice_scores(_table(spark, folder, "documents"), Vocabulary.load(tokenizer_path("piece_bpe_32k.model")))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the bytes that they stand for."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    rows = decode_ids(encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), ranks), ranks)
    return rows.select(
        "document.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def filter_interaction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each text filter removes from each source, at every place in every order, and how much good text goes with it."""
    failures = text_failures(_table(spark, folder, "documents"))
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = failures.select("document.doc_id", "document.source", *TEXT_FILTERS).join(labels, "doc_id", "left")
    return filter_interactions(rows, list(TEXT_FILTERS), "source", ["good", "toxic"])
