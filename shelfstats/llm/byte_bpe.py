"""Byte-level BPE by a local rank file with the ``tiktoken`` library: token ids of texts, and bytes of ids.

Long texts are cut where no match of the split pattern can reach across: before white space that follows
other characters. Very long white space, which the library's pattern search cannot hold, is encoded as one match.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The pattern whose matches are encoded one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # white space as Unicode defines it
_CUT = re.compile(f"(?<=[^{_WHITE}])(?=[{_WHITE}])")
_LONG_GAP = re.compile(f"[{_WHITE}]{{10000,}}")
_SLICE = 1 << 20
_ROWS = 500


class ByteBpe:
    """One rank file: a line per token with its bytes in base 64 and its id. Strings of special tokens are ordinary text."""

    def __init__(self, path: str, pattern: str = PATTERN):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._matches = tiktoken.Encoding("matches", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._single = tiktoken.Encoding("single", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self._tokens = np.full(max(ranks.values()) + 1, b"", object)
        for token, rank in ranks.items():
            self._tokens[rank] = token

    def encode(self, text: str) -> np.ndarray:
        if len(text) < _SLICE and (len(text) < 10_000 or not _LONG_GAP.search(text)):
            return self._matches.encode_to_numpy(text, disallowed_special=())
        found, start = [], 0
        for gap in _LONG_GAP.finditer(text):
            # The last white space before other characters belongs to what follows.
            end = gap.end() - (gap.end() < len(text))
            found += [self._matches.encode_to_numpy(t, disallowed_special=()) for t in _slices(text, start, gap.start())]
            found.append(self._single.encode_to_numpy(text[gap.start() : end], disallowed_special=()))
            start = end
        found += [self._matches.encode_to_numpy(t, disallowed_special=()) for t in _slices(text, start, len(text))]
        return np.concatenate(found)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self._tokens[ids].tolist())


def _slices(text: str, start: int, end: int) -> Iterator[str]:
    """``text[start:end]`` in slices of about ``_SLICE`` characters."""
    while end - start > _SLICE:
        cut = _CUT.search(text, start + _SLICE, end)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:end]


def encode_texts(docs: DataFrame, ranks: str, text_col: str = "text") -> DataFrame:
    """Whole rows as ``document`` with the ``ids`` of their text by the rank file ``ranks``.

    A missing or empty text has no ids. Each row is encoded by itself.
    """
    rows = docs.select(F.struct("*").alias("document"))
    schema = rows.select("document").schema.add("ids", T.ArrayType(T.IntegerType()))
    place = docs.columns.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks)
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                part = batch.column(0).slice(first, _ROWS)
                ids = [bpe.encode(text.as_py() or "") for text in part.flatten()[place]]
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part, lists], ["document", "ids"])

    return rows.mapInArrow(encode, schema)


def decode_ids(rows: DataFrame, ranks: str, ids_col: str = "ids") -> DataFrame:
    """``rows`` with ``decoded``: the bytes that the ids of ``ids_col`` stand for.

    They need not be valid UTF-8, as a list may end inside a character. Missing or empty lists give no bytes.
    """
    place = rows.columns.index(ids_col)
    columns = [c for c in rows.columns if c != "decoded"]
    schema = rows.select(*(f"`{c}`" for c in columns)).schema.add("decoded", "binary")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks)
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                part = batch.slice(first, _ROWS)
                lists = part.column(place)
                values = lists.values.to_numpy(zero_copy_only=False)
                starts = lists.offsets.to_numpy()
                texts = [bpe.decode(values[a:b]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
                kept = [part.column(part.schema.get_field_index(c)) for c in columns]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.binary())], schema.names)

    return rows.mapInArrow(decode, schema)
