"""Find benchmark items that leaked into training documents.

The items form a BM25 index whose scores are shares of an item's score against itself.
Every passage of every document queries it. Items lie in blocks, and the index knows
each word's best score in each block. Most passages cannot reach the threshold in any block
even with all these best scores, which numpy tells for thousands of passages at
once; the rest are searched with block-max WAND. What it finds counts once words and
wording of both question and answer stand within twice the item's own length.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import shingle_set, text_slices, window_hashes, word_hashes

_BLOCK = 4
_MOST_BLOCKS = 64
_WORDS_AT_ONCE = 1 << 14
_GRAM = 3
_SHARD_CHARS = 16 << 20
_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n+")


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return word_hashes(data, np.array([0, len(data)]))[0]


def _grams(words: np.ndarray) -> tuple[int, np.ndarray]:
    n = min(_GRAM, len(words))
    return n, shingle_set(words, window_hashes(words, n), n) if n else np.zeros(0, np.uint64)


def split_item(text: str) -> tuple[str, str]:
    """Question and answer: the last sentences or lines with five words or more are the answer; a single one is both."""
    parts = [p for p in _SENTENCE.split(text) if p.strip()]
    at = len(parts) - 1
    while at > 0 and len(" ".join(parts[at:]).split()) < 5:
        at -= 1
    return (" ".join(parts[:at]), " ".join(parts[at:])) if at > 0 else (text, text)


def _window_sums(values: np.ndarray, wanted: np.ndarray, weights: np.ndarray, step: int) -> np.ndarray:
    """Weights of the distinct ``wanted`` values in each window of two steps, each starting in the middle of the last."""
    count = -(-len(values) // step)
    k = np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)
    places = np.flatnonzero(wanted[k] == values)
    windows = places // step
    pairs = np.unique(np.concatenate([windows, np.maximum(windows - 1, 0)]) * len(wanted) + np.tile(k[places], 2))
    return np.bincount(pairs // len(wanted), weights[pairs % len(wanted)], count)


@dataclass
class WordStatistics:
    """Over all items: their number and mean length in words, and in how many of them each word stands."""

    items: int
    mean_length: float
    words: np.ndarray  # sorted
    holders: np.ndarray

    @classmethod
    def of(cls, items: DataFrame) -> WordStatistics:
        """Counted by Spark over the column ``text``."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [_hashes(text.as_py()) for text in batch.column(0)]
                words = np.concatenate([np.unique(w) for w in found] or [np.zeros(0, np.uint64)])
                words, holders = np.unique(words, return_counts=True)
                # A row without a word has the number of items and of all their words.
                columns = (
                    [*words.view(np.int64).tolist(), None],
                    [*holders.tolist(), sum(len(w) > 0 for w in found)],
                    [*[0] * len(words), sum(map(len, found))],
                )
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["word", "holders", "length"])

        rows = items.select("text").mapInArrow(count, "word long, holders long, length long")
        rows = rows.groupBy("word").agg(F.sum("holders").alias("holders"), F.sum("length").alias("length")).toArrow()
        known = rows.filter(rows["word"].is_valid())
        total = rows.filter(rows["word"].is_null()).to_pylist()
        words, holders = known["word"].to_numpy().view(np.uint64), known["holders"].to_numpy()
        order = np.argsort(words)
        n, length = (total[0]["holders"], total[0]["length"]) if total else (0, 0)
        return cls(n, length / max(1, n), words[order], holders[order])


@dataclass
class ItemIndex:
    """BM25 postings of benchmark items, with each word's highest score per block of ``block`` items."""

    ids: list[int | None]
    words: np.ndarray
    best: np.ndarray  # words x blocks; a last row of zeros stands for unknown words
    block: int
    postings: list[tuple[list[int], list[float]]]
    terms: list[tuple[np.ndarray, np.ndarray]]  # each item's words and their scores
    wording: list[tuple[tuple[int, np.ndarray], tuple[int, np.ndarray]]]
    lengths: list[int]
    longest: int

    @classmethod
    def build(cls, items: list[tuple[int | None, str]], overall: WordStatistics, k1: float = 1.2, b: float = 0.75) -> ItemIndex:
        kept = [(i, text, w) for i, text in items if len(w := _hashes(text))]
        lengths = np.array([len(w) for _, _, w in kept], float)
        terms = [np.unique(w, return_counts=True) for _, _, w in kept]
        words = np.unique(np.concatenate([t for t, _ in terms] or [np.zeros(0, np.uint64)]))
        holders = overall.holders[np.searchsorted(overall.words, words)]
        idf = np.log(1 + (overall.items - holders + 0.5) / (holders + 0.5))
        lists: list[list[tuple[int, float]]] = [[] for _ in words]
        own = []
        for k, (t, n) in enumerate(terms):
            at = np.searchsorted(words, t)
            scores = idf[at] * n * (k1 + 1) / (n + k1 * (1 - b + b * lengths[k] / overall.mean_length))
            own.append((at, scores / scores.sum()))
            for j, score in zip(at.tolist(), own[k][1].tolist()):
                lists[j].append((k, score))
        block = max(_BLOCK, -(-len(kept) // _MOST_BLOCKS))
        best = np.zeros((len(words) + 1, -(-len(kept) // block) or 1), np.float32)
        for j, found in enumerate(lists):
            for k, score in found:
                best[j, k // block] = max(best[j, k // block], score)
        postings = [([k for k, _ in found], [score for _, score in found]) for found in lists]
        wording = [tuple(_grams(_hashes(part)) for part in split_item(text)) for _, text, _ in kept]
        return cls([i for i, _, _ in kept], words, best, block, postings, own, wording, [len(w) for _, _, w in kept], int(lengths.max(initial=0)))

    def search(self, terms: np.ndarray, least: float) -> list[tuple[int, float]]:
        """Items that score ``least`` or more for a passage with these words, by block-max WAND."""
        best = self.best[terms]
        least -= 1e-4  # block scores are rounded
        found = []
        for block in np.flatnonzero(best.sum(axis=0) >= least).tolist():
            first, end = block * self.block, (block + 1) * self.block
            lists = []  # items, scores, best score here, current place
            for k in np.flatnonzero(best[:, block]).tolist():
                items, scores = self.postings[terms[k]]
                lists.append([items, scores, float(best[k, block]), bisect_left(items, first)])
            while lists:
                lists.sort(key=lambda c: c[0][c[3]])
                bound = 0.0
                for c in lists:
                    bound += c[2]
                    if bound >= least:
                        break
                else:
                    break
                item, score = c[0][c[3]], 0.0
                for c in lists:
                    if c[0][c[3]] > item:
                        break
                    c[3] = bisect_left(c[0], item, c[3])
                    if c[3] < len(c[0]) and c[0][c[3]] == item:
                        score += c[1][c[3]]
                        c[3] += 1
                if score >= least:
                    found.append((item, score))
                lists = [c for c in lists if c[3] < len(c[0]) and c[0][c[3]] < end]
        return found

    def fit(self, item: int, terms: np.ndarray, grams: dict[int, np.ndarray], least_score: float, least_overlap: float) -> tuple[float, float, float] | None:
        """Score, and question and answer overlap, in the best window of twice the item's length, if one reaches both limits."""
        step = self.lengths[item]
        count = -(-len(terms) // step)
        enough = np.ones(count, bool)
        shares = []
        for n, wanted in self.wording[item]:
            found = _window_sums(grams[n], wanted, np.full(len(wanted), 1 / len(wanted)), step)
            shares.append(np.pad(found, (0, count - len(found))))
            enough &= shares[-1] >= least_overlap - 1e-9
            if not enough.any():
                return None
        scores = _window_sums(terms, *self.terms[item], step)
        enough &= scores >= least_score - 1e-9
        return max(((float(scores[w]), float(shares[0][w]), float(shares[1][w])) for w in np.flatnonzero(enough)), default=None)

    def matches(self, column: pa.Array, least_score: float, least_overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
        """Row, item, score, and question and answer overlap of each item found in each text, at its best passage."""
        for first_row, _, data, offsets in text_slices(column):
            words, bounds, _ = word_hashes(data, offsets)
            if not len(words) or not len(self.words):
                continue
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            at[self.words[at] != words] = len(self.words)
            # Passages of twice the longest item, each starting in the middle of the last: every item lies whole in one.
            counts = -(-np.diff(bounds) // self.longest)
            texts = np.repeat(np.arange(len(counts)), counts)
            starts = bounds[texts] + self.longest * (np.arange(len(texts)) - np.repeat(np.cumsum(counts) - counts, counts))
            some = max(1, _WORDS_AT_ONCE // self.longest)  # a word's scores take far more room than the word
            parts = np.split(starts, range(some, len(starts), some))
            ends = [*(part[0] for part in parts[1:]), len(at)]
            bound = np.concatenate([np.add.reduceat(self.best[at[part[0] : end]], part - part[0], axis=0) for part, end in zip(parts, ends)])
            bound[:-1] += np.where((texts[1:] == texts[:-1])[:, None], bound[1:], 0)
            best: dict[tuple[int, int], tuple[float, float, float]] = {}
            for k in np.flatnonzero(bound.max(axis=1) >= least_score - 1e-4).tolist():
                lo = int(starts[k])
                hi = min(lo + 2 * self.longest, int(bounds[texts[k] + 1]))
                terms = np.unique(at[lo:hi])
                terms = terms[terms < len(self.words)]
                grams: dict[int, np.ndarray] = {}
                for item, _ in self.search(terms, least_score):
                    for n, _ in self.wording[item]:
                        if n not in grams:
                            grams[n] = window_hashes(words[lo:hi], n)
                    if found := self.fit(item, at[lo:hi], grams, least_score, least_overlap):
                        key = (first_row + int(texts[k]), item)
                        best[key] = max(best.get(key, found), found)
            for (row, item), found in sorted(best.items()):
                yield row, item, *found


def _indexes(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[ItemIndex]:
    """Indexes of bounded size that together hold all items, with scores as in a single one."""
    items = benchmark.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = -(-chars // _SHARD_CHARS)
    overall = WordStatistics.of(items) if shards else None
    for k in range(shards):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(shards)) == k).orderBy("id", "text").toArrow()
        yield ItemIndex.build(list(zip(rows["id"].to_pylist(), rows["text"].to_pylist())), overall)


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
    item_text_col: str = "text", least_score: float = 0.5, least_overlap: float = 0.5,
) -> DataFrame:
    """Each document with each benchmark item whose wording it contains.

    Returns ``doc_id``, ``item_id``, ``score`` (share of the item's own BM25 score),
    ``question_overlap`` and ``answer_overlap`` (shares of their 3-word sequences), of
    the passage of twice the item's length that fits best. Upper and lower case and white space make no difference.
    Missing and empty texts match nothing. Repeated rows each get their matches, and missing
    ids stay missing. A benchmark of more than about 16 million characters is searched
    in several indexes, one after the other.
    """
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)

    def search(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0)
                rows = [(ids[r].as_py(), index.ids[i], *rest) for r, i, *rest in index.matches(batch.column(1), least_score, least_overlap)]
                types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, types)], schema.replace(",", "").split()[::2])

        return run

    for index in _indexes(benchmark, item_id_col, item_text_col):
        found = found.unionByName(texts.mapInArrow(search(index), schema))
    return found


def without_benchmark(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
    least_score: float = 0.5, least_overlap: float = 0.5,
) -> DataFrame:
    """``docs`` in all its columns, without the rows that ``benchmark_matches`` would report."""

    def clean(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[[row for row, *_ in index.matches(batch.column(1), least_score, least_overlap)]] = False
                yield batch.select([0]).filter(pa.array(keep))

        return run

    rows = docs.select(F.struct("*").alias("document"))
    schema = rows.schema
    for index in _indexes(benchmark, item_id_col, item_text_col):
        rows = rows.select("document", F.col(f"document.`{text_col}`").alias("text")).mapInArrow(clean(index), schema)
    return rows.select("document.*")
