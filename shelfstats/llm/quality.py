"""Keep documents that read like good text, judged by statistics of the whole text.

Two plain rules come first: too few words, or too many words in repeated
passages. Boosted trees, fitted to labelled documents, judge the rest. More
symbols, repeated lines or repeated passages can only lower a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .boosting import BoostedTrees, fit_boosted_trees
from .words import SPACES, text_slices, window_hashes, word_hashes

_BLANKS = SPACES.decode()
_WINDOW = 5
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Character classes counted per text, as bytes of UTF-8.
_CLASSES = {
    "symbols": b"#*$%&|<>",
    "capitals": bytes(range(65, 91)),
    "digits": b"0123456789",
    "marks": b".,;:!?'\"()-",
}
#: Direction in which each feature may move the score.
_MONOTONIC = {
    "words": 0, "word_length": 0, "symbols": -1, "repeated_lines": -1, "repeated_words": -1,
    "capitals": 0, "digits": 0, "marks": 0, "distinct_words": 0, "words_per_line": 0,
}


def _repeated_words(windows: np.ndarray) -> int:
    """Words inside windows that occur twice or more."""
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(len(windows) + _WINDOW, np.int64)
    twice[order[1:][same]] = 1
    twice[order[:-1][same]] = 1
    covered = np.cumsum(twice)
    covered[_WINDOW:] -= covered[:-_WINDOW].copy()
    return int((covered[: len(windows) + _WINDOW - 1] > 0).sum())


def text_statistics(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Counts (in the order of ``_COUNTS``) and features (of ``_MONOTONIC``) of each text."""
    counts, features = [np.zeros((0, len(_COUNTS)), np.int64)], [np.zeros((0, len(_MONOTONIC)))]
    for _, _, data, offsets in text_slices(column):
        words, bounds, _ = word_hashes(data, offsets, cased=True)
        full = np.diff(offsets) > 0
        starts = offsets[:-1][full]

        def count(chosen: np.ndarray) -> np.ndarray:
            found = np.zeros(len(full), np.int64)
            if len(starts):
                found[full] = np.add.reduceat(chosen[data], starts, dtype=np.int64)
            return found

        tables = {name: np.isin(np.arange(256), list(chars)) for name, chars in _CLASSES.items()}
        letters = ~np.isin(np.arange(256), list(SPACES)) & (np.arange(256) & 0xC0 != 0x80)  # first bytes of characters
        kinds = {name: count(table) for name, table in tables.items()}
        n_words, chars = np.diff(bounds), count(letters)
        windows = window_hashes(words, _WINDOW)
        repeated, distinct, dup_lines, lines = (np.zeros(len(full), np.int64) for _ in range(4))
        raw = data.tobytes()
        for k, (lo, hi) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            distinct[k] = len(np.unique(words[lo:hi]))
            if hi - lo > _WINDOW:
                repeated[k] = _repeated_words(windows[lo : hi - _WINDOW + 1])
            parts = raw[offsets[k] : offsets[k + 1]].split(b"\n")
            lines[k] = len(parts)
            if len(set(parts)) < len(parts):
                parts = [p for p in parts if p.strip(SPACES)]
                dup_lines[k] = len(parts) - len(set(parts))
        counts.append(np.stack([n_words, chars, kinds["symbols"], dup_lines, repeated], axis=1))
        n, c = np.maximum(n_words, 1), np.maximum(chars, 1)
        shares = [kinds["capitals"] / c, kinds["digits"] / c, kinds["marks"] / c, distinct / n, n_words / lines]
        features.append(np.stack([np.log1p(n_words), chars / n, kinds["symbols"] / c, dup_lines / lines, repeated / n, *shares], axis=1))
    return np.concatenate(counts), np.concatenate(features)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_labelled: int = 20_000) -> BoostedTrees:
    """Fit the trees to at most ``max_labelled`` labelled documents, chosen by the hash of their id."""
    chosen = labels.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("double").alias("label")).dropna()
    chosen = chosen.where("label in (0, 1)").orderBy(F.xxhash64("id"), "label").limit(max_labelled)
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text")).join(F.broadcast(chosen), "id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = text_statistics(batch.column(1))[1]
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in x.T), batch.column(0), batch.column(2)], [*_MONOTONIC, "id", "label"])

    rows = texts.limit(2 * max_labelled).mapInArrow(features, ", ".join(f"{f} double" for f in _MONOTONIC) + ", id long, label double").toArrow()
    x = np.stack([rows[f].to_numpy() for f in _MONOTONIC], axis=1)
    order = np.lexsort([*x.T, rows["id"].to_numpy()])  # the same trees whatever order tasks end in
    return fit_boosted_trees(x[order], rows["label"].to_numpy()[order], list(_MONOTONIC.values()))


def judge_quality(docs: DataFrame, model: BoostedTrees, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Whole rows as ``document`` with their statistics and verdict.

    ``base_failed``: fewer than 10 words, or more than a fifth of them in 5-word
    passages that the text repeats. ``score``: the trees' probability of good quality.
    ``kept``: not ``base_failed`` and a score of at least ``least``. A missing or empty text
    has no words and fails. Each row is judged by itself.
    """
    rows = docs.select(F.struct("*").alias("document"))
    schema = rows.select("document").schema
    for name in _COUNTS:
        schema = schema.add(name, "long")
    schema = schema.add("base_failed", "boolean").add("score", "double").add("kept", "boolean")
    place = docs.columns.index(text_col)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, x = text_statistics(batch.column(0).flatten()[place])
            failed = (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])
            score = model.probability(x)
            columns = [*counts.T, failed, score, ~failed & (score >= least)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in columns)], schema.names)

    return rows.mapInArrow(judge, schema)
