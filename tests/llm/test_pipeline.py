"""Every stage of the corpus pipeline on documents whose fate is known, all made up for the test."""

import random

import pytest

import corpus_pipeline

SHARED = "All rights reserved by the editors of this small newsletter."


def _prose(rng, n=None):
    """Invented words, on one line or several."""
    words = ["".join(rng.choices("aeiourstlnm", k=rng.randint(2, 9))) for _ in range(n or rng.randint(40, 250))]
    every = rng.choice([1000, 1000, 30, 60]) if n is None else 1000
    return "\n".join(" ".join(words[k : k + every]) for k in range(0, len(words), every)) + "."


@pytest.fixture(scope="module")
def case(spark, tmp_path_factory):
    rng = random.Random(3)
    folder = str(tmp_path_factory.mktemp("corpus"))
    question = _prose(rng, 30)
    texts = {i: _prose(rng) for i in range(120)}
    texts |= {200 + i: _prose(rng) + " $$$ ### &&& *** " * 12 for i in range(120)}  # junk
    labels = [(i, int(i < 200), 0) for i in texts if i % 2]
    texts[10] = _prose(rng, 80)
    words = texts[10].split()
    special = {
        500: "too short to keep",
        501: " ".join(words[:40] + ["changed"] + words[41:]),  # a near copy of 10
        502: texts[11],
        503: f"{_prose(rng)} {question} {_prose(rng)}",
        504: None,
    }
    special |= {510 + i: f"{_prose(rng)}\n{SHARED}" for i in range(6)}
    texts |= special
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def _stage(spark, case, number, ids):
    """Result of one stage on the documents ``ids``."""
    docs = spark.read.parquet(f"{case[0]}/documents.parquet")
    name, stage = corpus_pipeline.STAGES[number]
    result = stage(spark, docs.where(docs.doc_id.isin(ids)), case[0])
    if number < 4:
        assert result.columns == docs.columns, name
    return result


def test_quality_drops_junk_and_short_texts(spark, case):
    kept = {r.doc_id for r in _stage(spark, case, 0, list(case[1])).collect()}
    assert kept == {i for i in case[1] if i < 200 or i > 500 and i != 504}


def test_shared_lines_stay_in_one_document(spark, case):
    found = {r.doc_id: r.text for r in _stage(spark, case, 1, [1, *range(510, 516)]).collect()}
    assert found == {i: case[1][i].removesuffix("\n" + SHARED) for i in [1, *range(510, 515)]} | {515: case[1][515]}


def test_one_of_each_group_of_near_copies_stays(spark, case):
    assert {r.doc_id for r in _stage(spark, case, 2, [10, 11, 12, 501, 502, 504]).collect()} == {10, 11, 12, 504}


def test_documents_with_benchmark_items_go(spark, case):
    assert {r.doc_id for r in _stage(spark, case, 3, [10, 503, 504]).collect()} == {10, 504}


def test_whole_pipeline_packs_what_is_left(spark, case):
    placed = corpus_pipeline.run(spark, case[0]).collect()
    assert {r.doc_id for r in placed} == {*range(120), *range(510, 516)}
    assert sorted({r.sequence_id for r in placed}) == list(range(len({r.sequence_id for r in placed})))
    assert all(r.offset + r.length <= 4096 for r in placed)
