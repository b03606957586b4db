"""Probability of texts under a subword model that sums over all ways to cut each word.

A word is one whole piece, if training has it, or is spelled from the vocabulary's pieces; its
probability is the sum over all these cuts. Whole words take their training counts less a
discount, and what the discounts free is the share of spelled words. Distinct training words,
cut by the vocabulary's own scores, give the probabilities of the pieces, since new words
resemble the many rare words rather than the few frequent ones; a forward recursion then adds
up all cuts. Texts look up their frequent words in a table of bounded size and meet the rare
ones in a join.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .subwords import SPACE, Vocabulary
from .tables import plain_documents, written
from .words import text_slices, word_hashes

_FREQUENT = 300_000
_HELD_WORDS = 300_000
_FOLDS = 10


def held_out(doc_id: int | None) -> bool:
    """Whether a document is kept from training: a tenth of all, by the checksum of the id as text; a missing id is ''."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % _FOLDS == 0


def _word_counts(docs: DataFrame) -> DataFrame:
    """Each distinct word (``word``, A-Z as a-z) with its count ``n`` in training documents, 0 if it is only in others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        train, other = Counter(), set()

        def rows() -> pa.RecordBatch:
            rest = other.difference(train)
            words = pa.array([*train, *rest], pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array([*train.values(), *[0] * len(rest)], pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = text.as_py().encode().lower().split()
                if held_out(doc_id):
                    other.update(words)
                else:
                    train.update(words)
                if len(train) + len(other) > _HELD_WORDS:
                    yield rows()
                    train.clear()
                    other.clear()
        yield rows()

    return docs.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _piece_logs(words: DataFrame, vocabulary: Vocabulary, distinct: int) -> tuple[list[float], float]:
    """Log-probability of each piece, and of the end of a word, from the ``distinct`` training words.

    Pieces that start words share one distribution, the others share one with the end of a word.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocabulary.size, np.int64)
        for batch in batches:
            for word in batch.column(0).to_pylist():
                for k in vocabulary.best_pieces(SPACE + word):
                    totals[k] += 1
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(totals[used])], ["piece", "n"])

    rows = words.where("n > 0").mapInArrow(count, "piece int, n long").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(vocabulary.size + 1, 0.1)
    counts[rows["piece"].to_numpy()] += rows["n"].to_numpy()
    counts[-1] += distinct
    starts = np.zeros(len(counts), bool)
    starts[[k for piece, (k, _) in vocabulary.pieces.items() if piece.startswith(SPACE)]] = True
    logs = np.log(counts / np.where(starts, counts[starts].sum(), counts[~starts].sum()))
    return logs[:-1].tolist(), float(logs[-1])


def _scored_words(words: DataFrame, vocabulary: Vocabulary, logs: list[float], spelled: float, discount: float, total: float) -> DataFrame:
    """``hash`` of each word with its training count and log10-probability.

    ``spelled``: what the log-probability of a spelled word has besides its pieces' ``logs``.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = np.array([vocabulary.log_likelihood(SPACE + w, logs) for w in batch.column(0).to_pylist()], float)
            whole = np.maximum(batch.column(1).to_numpy() - discount, 0) / total
            scores = np.logaddexp(np.log(whole, out=np.full(len(whole), -np.inf), where=whole > 0), pieces + spelled) / math.log(10)
            hashes = [word_hashes(data, offsets)[0] for _, _, data, offsets in text_slices(batch.column(0))]
            hashes = np.concatenate([*hashes, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), batch.column(1), pa.array(scores)], ["hash", "n", "log"])

    return words.mapInArrow(score, "hash long, n long, log double")


def lattice_scores(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with what all training documents (see ``held_out``) teach.

    Returns one row per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that training has), ``train_tokens`` (of the whole training part), ``base_score``
    (log10-probability by smoothed word counts) and ``score`` (log10-probability by the subword model).
    A missing or empty text is its end alone. Repeated rows count and are scored as often as they
    occur. Other columns are ignored.
    """
    docs = plain_documents(docs, id_col, text_col)
    words = written(_word_counts(docs), "word-counts")
    n = F.col("n")
    train_words, distinct, once, twice = words.agg(F.coalesce(F.sum(n), F.lit(0)), F.count_if(n > 0), F.count_if(n == 1), F.count_if(n == 2)).first()

    def count_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([sum(not held_out(i) for i in batch.column(0).to_pylist())], pa.int64())], ["n"])

    ends = docs.select("id").mapInArrow(count_ends, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    tokens = train_words + ends
    whole = math.log10(tokens + 0.1 * (distinct + (ends > 0) + 1))

    # Spelled words and ends of texts count 0.1 more each, so that both are possible whatever training has.
    total = tokens + 0.2
    end_log = math.log10((ends + 0.1) / total)
    discount = once / max(once + 2 * twice, 1)
    logs, word_end = _piece_logs(words, vocabulary, distinct)
    spelled = word_end + math.log((discount * distinct + 0.1) / total)
    scored = written(_scored_words(words, vocabulary, logs, spelled, discount, total), "scored-words")

    # The frequent words are those with a count over a power of two that at most _FREQUENT words exceed.
    sizes = dict(scored.where("n > 0").groupBy(F.floor(F.log2("n")).cast("int")).count().collect())
    power = next(p for p in range(65) if sum(n for k, n in sizes.items() if k >= p) <= _FREQUENT)
    frequent = F.floor(F.log2("n")) >= power
    table = scored.where("n > 0").where(frequent).orderBy("hash").toArrow()
    known = np.append(table["hash"].to_numpy(), np.int64(np.iinfo(np.int64).max))
    base = np.append(np.log10(table["n"].to_numpy() + 0.1) - whole, 0.0)
    model = np.append(table["log"].to_numpy(), 0.0)
    end_base = math.log10(ends + 0.1) - whole

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "held_out", "n_tokens", "known", "base", "model", "rare"]
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                hashes, bounds, _ = word_hashes(data, offsets)
                hashes = hashes.view(np.int64)
                at = np.searchsorted(known[:-1], hashes)
                found = known[at] == hashes
                sums = []
                for values in (found, np.where(found, base[at], 0), np.where(found, model[at], 0)):
                    total = np.concatenate([[0], np.cumsum(values)])
                    sums.append(total[bounds[1:]] - total[bounds[:-1]])
                rare_ends = np.concatenate([[0], np.cumsum(~found)])[bounds].astype(np.int32)
                ids = batch.column(0).slice(first, last - first)
                columns = [
                    ids, pa.array([held_out(i) for i in ids.to_pylist()]), pa.array(np.diff(bounds) + 1), pa.array(sums[0].astype(np.int64) + (ends > 0)),
                    pa.array(sums[1] + end_base), pa.array(sums[2] + end_log), pa.ListArray.from_arrays(rare_ends, hashes[~found]),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, held_out boolean, n_tokens long, known long, base double, model double, rare array<long>"
    rows = written(docs.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = rows.select("row", F.explode("rare").alias("hash")).join(scored.where((F.col("n") == 0) | ~frequent), "hash")
    rare = rare.groupBy("row").agg(
        F.count_if(F.col("n") > 0).alias("rare_known"), F.sum(F.log10(F.col("n") + 0.1) - F.lit(whole)).alias("rare_base"), F.sum("log").alias("rare_model")
    )

    def plus(a: str, b: str) -> Column:
        return F.col(a) + F.coalesce(F.col(b), F.lit(0))

    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", plus("known", "rare_known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        plus("base", "rare_base").alias("base_score"), plus("model", "rare_model").alias("score"),
    )
