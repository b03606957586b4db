"""Ids of words put together, numbering of many pieces, and how token files are written; texts are made up for the test."""

import glob
import os
import random
import shutil
import string
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfstats.llm import packing, tokens
from shelfstats.llm.packing import pack_documents
from shelfstats.llm.token_files import read_token_files, write_token_files
from shelfstats.llm.tokens import TextEncoder, tokenizer_path

PARTS = ["word", "Éa", "straße", "it's", "...", "$$$", "'", "-", "_", "1", "²", "ª", "\n", " ", "  ", "\t", "\x1c", "\x85", "　", "日本", "á", "İ", "<|endoftext|>", "ſ", ".", "×", "÷", "\u0338", "\u2028", "12"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(name, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(tokens, "_KEPT", 300)  # so that words are forgotten and met again
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    rng = random.Random(6)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(8000)]
    expected = [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert list(TextEncoder(tokenizer_path(name))(texts)) == expected


def test_a_word_is_encoded_once_whatever_marks_surround_it(tmp_path):
    path = shutil.copy(tokenizer_path("byte_bpe_50k.json"), tmp_path)  # a file of its own, so that nothing is known yet
    words = [a + b + "en" for a in string.ascii_lowercase for b in "aeiou"]
    marks = [a + b for a in ".,;:!?)" for b in ".,;:!?)"]
    list(TextEncoder(path)(f"so {word}{mark} {word}\n{word}{mark}" for word in words for mark in marks))
    (known,) = tokens._worker_state(path).values()
    assert len(known) <= 2 * len(words) + len(marks) + 2  # a word with and without the space before it


def test_texts_without_characters_have_no_ids():
    assert list(TextEncoder(tokenizer_path("byte_bpe_50k.json"))(["", ""])) == [b"", b""]


def test_pieces_of_one_length_are_numbered_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "_RUN", 50)
    docs = spark.createDataFrame([(i, "same words here" if i % 3 else f"other {i}") for i in range(2000)], "doc_id long, text string")
    places = pack_documents(docs, tokenizer_path("word_bpe_49k.json"), capacity=64).collect()
    taken = [(r.sequence_id, k) for r in places for k in range(r.offset, r.offset + r.length)]
    assert len(places) == 2000 and len(set(taken)) == len(taken)


def test_token_files_can_be_read_in_parts(spark):
    path = tempfile.mkdtemp(prefix="tokens-") + "/files"
    rng = random.Random(5)
    texts = [(i, " ".join(rng.choices(["one", "two", "three", "four"], k=200))) for i in range(3000)]
    write_token_files(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), path, tokenizer_path("byte_bpe_50k.json"), row_group_bytes=200_000, page_rows=100)
    groups = 0
    for file in glob.glob(os.path.join(path, "*.parquet")):
        meta = pq.ParquetFile(file).metadata
        groups += meta.num_row_groups
        columns = {meta.row_group(0).column(c).path_in_schema: meta.row_group(0).column(c) for c in range(meta.num_columns)}
        assert any("DICTIONARY" in e for e in columns["ids.list.element"].encodings)
        assert "DELTA_BINARY_PACKED" in columns["n_tokens"].encodings and "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
        assert all(c.has_offset_index and c.has_column_index for c in columns.values())
    assert groups > len(glob.glob(os.path.join(path, "*.parquet")))
    plan = read_token_files(spark, path).select("doc_id", "start", "n_tokens")._jdf.queryExecution().executedPlan().toString()
    assert "ids" not in plan
