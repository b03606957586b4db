"""Byte-level BPE, the filter audit and periodic runs against plain versions, on texts made up for the test."""

import collections
import itertools
import random

import pytest

from shelfstats.llm.byte_bpe import PATTERN, decode_ids, encode_texts
from shelfstats.llm.filter_audit import TEXT_FILTERS, filter_interactions, text_failures
from shelfstats.llm.periodic_runs import periodic_runs
from shelfstats.llm.tokens import tokenizer_path

SCHEMA = "doc_id long, text string, runs string, ids string, part string, words int"  # the last four are names that operators use themselves


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, "r", "i", "p", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_byte_bpe_equals_the_library_and_decodes_to_the_text(spark):
    import base64

    import tiktoken

    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = [None, "", " ", "\n\n x", "it's <|endoftext|> 12ab", "naïve café 日本語の文。 \x85 é", "a" * 5000]
    texts += ["".join(rng.choices("ab 'sé1\n\t.", k=rng.randint(1, 60))) for _ in range(200)]
    texts.append("".join(rng.choices(["word", " ", "  ", "\n", "1", "'s", "é", "　"], k=900_000)))  # longer than one slice
    long_gaps = [" " * 12_000 + "x", "y" + "\n" * 30_000, "a" + " \n" * 9000 + "b  c"]
    texts += long_gaps
    rows = decode_ids(encode_texts(_frame(spark, texts), path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.document.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text
    # More white space than the library itself can search.
    row = decode_ids(encode_texts(_frame(spark, ["a" + " " * 1_000_000 + "b"]), path), path).first()
    assert row.ids[-1:] == library.encode_ordinary(" b") and len(row.decoded) == 1_000_002
    assert decode_ids(encode_texts(_frame(spark, []), path), path).count() == 0


def _failures(rows):
    """What each filter says, read word for word."""
    found = []
    for id_, text, _ in rows:
        words = text.replace("\x0b", " ").encode().split()
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": any(other == text and i < id_ for i, other, _ in rows),
        }
        found.append({k for k, v in fails.items() if v})
    return found


def test_filter_interactions_match_filters_applied_in_turn(spark):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(90)] + ["É", "Ab", "ABC"]
    texts = ["", "", None, " \t ", "x # y"] + [" ".join(rng.choices(words[: rng.choice([20, 93])], k=rng.randint(1, 120))) + rng.choice(["", "", "%"]) for _ in range(60)]
    texts += rng.choices(texts, k=40)
    rows = [(i, t or "", rng.choice(["a", "b", ""])) for i, t in enumerate(texts)]
    good = {i: rng.randint(0, 1) for i in range(0, len(rows), 2)}
    docs = spark.createDataFrame([(i, texts[i], part or None, "x") for i, _, part in rows], "doc_id long, text string, source string, id string").repartition(4)
    failures = text_failures(docs)
    fails = _failures(rows)
    assert {r.document.doc_id: {f for f in TEXT_FILTERS if r[f]} for r in failures.collect()} == {i: f for i, f in enumerate(fails)}
    labels = spark.createDataFrame(list(good.items()), "doc_id long, good int")
    result = filter_interactions(failures.select("document.*", *TEXT_FILTERS).join(labels, "doc_id", "left"), list(TEXT_FILTERS), "source", ["good"])
    expected, shapley = {}, collections.Counter()
    for part in ("a", "b", ""):
        members = [i for i, _, p in rows if p == part]
        for order in itertools.permutations("ABCDE"):
            left = set(members)
            for step, f in enumerate(order, 1):
                failing = {i for i in members if f in fails[i]}
                gone = failing & left
                left -= gone
                shapley[part, f] += len(gone)
                unique = sum(fails[i] == {f} for i in members)
                expected[part, "".join(order), step] = (len(left), len(gone), len(failing) - len(gone), unique, f, sum(good.get(i, 0) for i in gone))
    expected = {k: (*v[:4], shapley[k[0], v[4]], v[5]) for k, v in expected.items()}
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in result.collect()} == expected
    assert filter_interactions(text_failures(docs.limit(0)).select("document.*", *TEXT_FILTERS), list(TEXT_FILTERS), "source").count() == 0


def test_filter_failures_of_repeated_and_missing_ids(spark):
    rows = spark.createDataFrame([(3, "t"), (3, "t"), (4, "t"), (None, "t"), (None, "u"), (3, "u")], "doc_id long, text string")
    found = collections.Counter((r.document.doc_id, r.E) for r in text_failures(rows).collect())
    assert found == {(3, False): 3, (4, True): 1, (None, True): 2}


def _runs(words, least=12):
    found = {}
    for q in range(1, len(words)):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(least, 2 * q):
                found.setdefault((start, i + q), q)
            i += i == start
    return sorted((a, b - a, q) for (a, b), q in found.items())


@pytest.mark.parametrize("seed", range(3))
def test_periodic_runs_match_every_period_tried(spark, seed):
    rng = random.Random(seed)
    texts = [None, "", " \n", "one", "a " * 12, "a " * 11, "x\x0by\x85z " * 9]
    for _ in range(60):
        words = []
        size = rng.choice([10, 60, 400])
        while len(words) < size:
            if words and rng.random() < 0.5:
                period = rng.randint(1, min(len(words), 70))
                words += (words[-period:] * rng.randint(1, 6))[: rng.randint(1, 5 * period)]
            else:
                words += [f"É{rng.randrange(rng.choice([1, 2, 40]))}" for _ in range(rng.randint(1, 20))]
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    texts += texts[-2:]
    rows = periodic_runs(_frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = [w.decode() for w in (texts[row.document.doc_id] or "").encode().split()]
        runs = _runs(words)
        assert sorted(map(tuple, row.runs)) == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs(_frame(spark, [])).count() == 0


def test_periodic_runs_in_long_texts(spark):
    words = [f"w{k}" for k in range(977)]
    texts = [" ".join(words * 200), "same " * 300_000, " ".join(words + words[:976])]
    rows = {r.document.doc_id: r for r in periodic_runs(_frame(spark, texts)).collect()}
    assert [list(map(tuple, rows[k].runs)) for k in range(3)] == [[(0, 195_400, 977)], [(0, 300_000, 1)], []]
    assert rows[0].collapsed == " ".join(words) and rows[1].collapsed == "same"
