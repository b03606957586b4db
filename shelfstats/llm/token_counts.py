"""Exact token counts of texts under a unigram vocabulary, without making the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .subwords import Vocabulary, chunks

_KNOWN = 500_000


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """Whole rows as ``document`` with ``n_tokens``: pieces on the best path through the text.

    Missing and empty texts have none; each row is counted by itself. Scores are summed exactly
    within each word, however long the text.
    """
    schema = docs.select(F.struct("*").alias("document")).schema.add("n_tokens", "long")
    place = docs.columns.index(text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            totals = []
            for text in batch.column(0).flatten()[place]:
                words = chunks(text.as_py() or "")
                for word in set(words).difference(known):
                    known[word] = vocabulary.count(word)
                totals.append(sum(map(known.__getitem__, words)))
                if len(known) > _KNOWN:
                    known.clear()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64())], ["document", "n_tokens"])

    return docs.select(F.struct("*").alias("document")).mapInArrow(count, schema)
