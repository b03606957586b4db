"""Each corpus operator against a plain version of itself, on small texts made up for the test."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfstats.llm.boosting import fit_boosted_trees
from shelfstats.llm.decontamination import benchmark_matches, without_benchmark
from shelfstats.llm.lattice_model import held_out, lattice_scores
from shelfstats.llm.line_dedup import drop_common_lines, line_dedup
from shelfstats.llm.main_text import extract_main_text, main_text
from shelfstats.llm.ngram_join import one_per_group, similar_groups
from shelfstats.llm.packing import pack_documents, plan_sequences
from shelfstats.llm.quality import fit_quality, judge_quality
from shelfstats.llm.queries import secret_spans
from shelfstats.llm.secret_scan import learn_formats, scan_secrets
from shelfstats.llm.subwords import Vocabulary, chunks
from shelfstats.llm.token_counts import count_tokens
from shelfstats.llm.token_files import ids_checksums, read_token_files, write_token_files
from shelfstats.llm.tokens import TextEncoder, tokenizer_path

SCHEMA = "doc_id long, text string, row long, document string, n_tokens long"  # the last three are names that operators use themselves
ODD = ["", None, " \t\n ", "one", "one two", "É é " * 30, "word\x1cword \x85 a  b\n\n c", "x" * 5000]


def _words(text):
    return (text or "").encode().lower().split()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    shared = ["This line stands in many documents of the test corpus.", "Another common line, long enough to count as such."]
    base = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(6)]
    found = list(ODD)
    for k in range(140):
        words = rng.choice(base).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        found.append("\n".join([" ".join(words), *rng.sample(shared, k % 3)]))
    found += [" ".join(rng.choices(vocabulary, k=rng.randint(5, 900))) + "." for _ in range(60)]
    return found + found[20:24]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, i, "d", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5).cache()


def _empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_groups_match_all_pairs(spark, docs, texts):
    for n, percent in ((3, 90), (5, 80)):
        sets = []
        for t in texts:
            w = _words(t)
            sets.append({tuple(w[k : k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set()))
        root = list(range(len(texts)))

        def find(i, root=root):
            while root[i] != i:
                i = root[i]
            return i

        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                    x, y = sorted((find(i), find(j)))
                    root[y] = x
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, n=n, percent=percent).collect()}
        assert found == {i: (len(s), find(i)) for i, s in enumerate(sets)}
        if n == 5:
            kept = one_per_group(docs)
            assert kept.columns == docs.columns
            assert {r.doc_id for r in kept.collect()} == {find(i) for i in range(len(texts))}
    assert similar_groups(_empty(spark)).count() == 0


def test_similar_groups_with_missing_and_repeated_ids(spark):
    rows = spark.createDataFrame([(None, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f"), (6, "x y z u v w")], "doc_id long, text string")
    assert sorted(map(tuple, similar_groups(rows).collect()), key=repr) == sorted([(None, 2, None), (5, 2, None), (5, 2, None), (6, 2, 6)], key=repr)


def test_packing_places_every_token_once(spark, docs, texts):
    from tokenizers import Tokenizer

    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    sequences, pieces = collections.defaultdict(list), collections.defaultdict(list)
    for r in pack_documents(docs, path, capacity=512).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    total = 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert sorted(pieces[i]) == [(k // 512, k, len(ids[k : k + 512]), zlib.crc32(ids[k : k + 512])) for k in range(0, len(ids), 512)]
        total += len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= 1.05 * total / 512 + 1
    assert pack_documents(_empty(spark), path).count() == 0


def test_plan_fills_sequences():
    rng = random.Random(3)
    counts = collections.Counter(min(4096, int(rng.lognormvariate(6.3, 1.2)) + 1) for _ in range(20_000))
    plan = plan_sequences(dict(counts), 4096)
    assert plan[:, 3].max() + 1 <= 1.01 * sum(n * c for n, c in counts.items()) / 4096 + 1


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_whole_text_encoding(texts, name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    odd = ["a \n b", "  lead", "trail ", "don't  it's\r\n", chr(0xA0) + " a" + chr(0x3000) + "b", "1,234 5\n\n\nz", "<|endoftext|>", "a" + chr(0x180E) + " b"]
    whole = [t or "" for t in texts] + odd
    assert [np.frombuffer(x, "<u4").tolist() for x in TextEncoder(tokenizer_path(name))(whole)] == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in whole
    ]


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    write_token_files(docs, f"{tmp_path}/ids", path)
    rows = read_token_files(spark, f"{tmp_path}/ids")
    sums = {r.doc_id: r.ids_crc32 for r in ids_checksums(rows).collect()}
    for r in rows.orderBy("doc_id").collect():
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.ids) == (start, len(ids), ids)
        assert sums[r.doc_id] == zlib.crc32(np.array(ids, "<u4"))
        start += len(ids)
    write_token_files(_empty(spark), f"{tmp_path}/none", path)
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("partitions", ["3", "40"])
def test_line_dedup_matches_plain_version(spark, docs, texts, partitions):
    def key(line):
        return line.strip(" \t\n\v\f\r").encode().lower()

    holders = collections.defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if len(line.strip(" \t\n\v\f\r")) >= 40:
                holders[key(line)].add(i)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r.document.doc_id: (r.document.text or "", r.n_lines, r.n_dropped) for r in line_dedup(docs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 5 or max(holders[key(x)]) == i]
        assert found[i] == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert drop_common_lines(_empty(spark)).columns == docs.columns


def test_benchmark_items_are_found(spark, docs, texts):
    items = [(1, "What colour has the sky at noon in June? It is a bright and even blue."), (2, texts[-10][:200]), (3, None), (4, ""), (None, "How many legs do nine spiders have? They have seventy-two legs.")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    leaked = spark.createDataFrame(
        [(1000, texts[40] + " " + items[0][1].upper() + " " + texts[41]), (1001, "Some words. " + items[4][1]), (1002, "What colour has the sky?")], "doc_id long, text string"
    )
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(docs.select("doc_id", "text").unionByName(leaked), benchmark).collect()}
    assert {(1000, 1), (1001, None), (len(texts) - 10, 2)} == found
    assert [r.doc_id for r in without_benchmark(leaked, benchmark).collect()] == [1002]
    assert without_benchmark(docs, benchmark.limit(0)).count() == docs.count()


def test_short_items_are_sought_in_short_passages_beside_long_ones(spark):
    rng = random.Random(6)
    filler = [f"word{k}" for k in range(3000)]
    question = "what is one of the most common things in the world that is good for all of us to have"
    tokens = question.split()
    clean = []
    for k in range(len(tokens) - 2):  # every phrase of the question, far from the next one
        clean += tokens[k : k + 3] + rng.choices(filler, k=60)
    long_item = " ".join(rng.choices(filler, k=3000))
    benchmark = spark.createDataFrame([(1, question), (2, long_item)], "item_id long, text string")
    rows = [(1, " ".join(clean)), (2, " ".join([*clean, question, *clean])), (3, " ".join([*clean, long_item]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_matches(docs, benchmark).collect()}
    assert set(found) == {(2, 1), (3, 2)}
    assert all(tuple(r)[2:] == pytest.approx((1, 1, 1)) for r in found.values())
    assert [r.doc_id for r in without_benchmark(docs, benchmark).collect()] == [1]


def test_benchmark_scores_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    from shelfstats.llm import decontamination

    rng = random.Random(8)
    items = [(k, " ".join(f"w{int(rng.paretovariate(0.5)) % 500}" for _ in range(rng.randint(10, 40)))) for k in range(40)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(k, " ".join(t.split()[: 6 + k % 20])) for k, t in items], "doc_id long, text string")
    found = []
    for size in (1 << 24, 1500):
        monkeypatch.setattr(decontamination, "_SHARD_CHARS", size)
        rows = benchmark_matches(docs, benchmark, least_score=0.3, least_overlap=0.2).collect()
        found.append({(r.doc_id, r.item_id): r.score for r in rows})
    assert len(found[0]) > 10 and found[0] == pytest.approx(found[1])


def test_quality_statistics_and_learning(spark, docs, texts):
    labels = [(i, 0 if i % 2 else 1) for i in range(2000, 2300)]
    rng = random.Random(1)
    marked = [(i, " ".join(("#$%" if not good and rng.random() < 0.3 else "") + rng.choice("abcdefgh") * rng.randint(2, 8) for _ in range(80))) for i, good in labels]
    train = spark.createDataFrame(marked, "doc_id long, text string")
    model = fit_quality(train, spark.createDataFrame([*labels, (None, 1), (1, None)], "doc_id long, quality int"))
    judged = judge_quality(train, model)
    assert judged.where((F.col("document.doc_id") % 2 == 0) == F.col("kept")).count() >= 0.97 * len(labels)
    for r in judge_quality(docs, model).collect():
        text = texts[r.document.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = collections.Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert fit_quality(_empty(spark), spark.createDataFrame([], "doc_id long, quality int")).probability(np.zeros((1, 10)))[0] > 0.9


def test_trees_keep_to_monotonic_constraints():
    rng = np.random.default_rng(5)
    x = rng.random((3000, 2))
    y = (np.sin(9 * x[:, 0]) + x[:, 1] > 0.7).astype(float)
    grid = np.stack([np.linspace(0, 1, 200), np.full(200, 0.5)], axis=1)
    assert (np.diff(fit_boosted_trees(x, y, [-1, 0]).probability(grid)) <= 1e-12).all()
    assert ((fit_boosted_trees(x, y, [0, 1]).probability(x) > 0.5) == y).mean() > 0.93


def test_secrets_by_pattern_and_format(spark):
    rng = random.Random(2)
    # Credentials made up for the test.
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(60)]
    rows = [(i, f'Plain words before token = "{k}" and extraordinarily-long-words after') for i, k in enumerate(keys)]
    rows += [(100, "PASSWORD: abc then secret=token:abcdefgh"), (101, None), (102, "AKIA" + "A1" * 8 + " api_key='x1y2z3'"), (103, "é " + keys[0][:22].upper() + "0F")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.document.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in scan_secrets(docs, learn_formats(docs)).collect()}
    assert all(found[i] == [("assign", 19, 68), ("hex", 28, 68)] for i in range(60))
    assert found[100] == [] and found[101] == []
    assert found[102] == [("access", 0, 20), ("assign", 21, 36)]
    assert found[103] == [("format", 2, 26)]
    assert scan_secrets(docs.limit(0), learn_formats(docs.limit(0))).count() == 0


def test_secrets_without_a_keyword_are_found_by_format(spark):
    rng = random.Random(4)
    # Credentials made up for the test.
    known, bare = (["".join(rng.choices("0123456789abcdef", k=20)) for _ in range(n)] for n in (150, 40))
    long_words = ["".join(rng.choice("bcdfghklmnprstvwz") + rng.choice("aeiou") for _ in range(10)) for _ in range(150)]
    rows = [(i, f"api_key={k} {w}") for i, (k, w) in enumerate(zip(known, long_words))]
    rows += [(1000 + i, f"Seen {k} here") for i, k in enumerate(bare)]
    rows += [(2000, "mail3.example.com"), (2001, "covid-19-pandemic-response"), (2002, "THE-SECOND-PART-OF-2024")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.document.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in scan_secrets(docs, learn_formats(docs)).collect()}
    assert all(found[1000 + i] == [("format", 5, 25)] for i in range(40))
    assert found[2000] == found[2001] == found[2002] == []


def test_main_text_leaves_out_everything_else(spark):
    page = """<html><body class="has-sidebar"><header><h1>Site</h1></header><div class="menu"><a href=1>x</a></div><div class="story">
    <h2>Title &amp; more</h2><p>First   paragraph with plenty of plain words, <a href=2>one link</a> in it.<p>Second paragraph,<br>with <b>many plain words
    to read.</p><ul><li>one item<li>two item</ul></div><div class="c"><a href=3>Related one</a><a href=4>Related two</a></div>
    <div id="comments"><p>I liked this article a lot, thanks for it.</p></div><form>Mail <input></form><script>var t="</p>";</script></body></html>"""
    text = "Title & more\nFirst paragraph with plenty of plain words, one link in it.\nSecond paragraph, with many plain words to read.\none item\ntwo item"
    pages = spark.createDataFrame([(1, page, "t"), (2, None, "t"), (3, "", None)], "page_id long, html string, text string")
    assert sorted((r.page.page_id, r.text, r.n_chars) for r in extract_main_text(pages).collect()) == [(1, text, len(text)), (2, "", 0), (3, "", 0)]
    assert main_text("<div>" * 3000 + "deep") == "deep" and main_text("plain") == "plain"


def test_main_text_keeps_what_stands_around_its_densest_part():
    part = "A sentence with plain words that goes on for a while. " * 6
    body = f'<div class="body"><p>{part}</p><p>{part}</p><p>{part}</p></div>'
    links = '<ul><li><a href="1">More of this</a></li><li><a href="2">More of that</a></li></ul>'
    whole = ["Title", "A short lead.", *[part.strip()] * 3, "The end."]
    for tag in ("article", "main"):
        page = f"<body><p>Our shop is open.</p><{tag}><h1>Title</h1><p>A short lead.</p>{body}<p>The end.</p>{links}</{tag}></body>"
        assert main_text(page).split("\n") == whole
    items = [f"Item {k} of a long list, which has many more entries than the text has paragraphs." for k in range(50)]
    paragraphs = [f"{k} {part}{part}".strip() for k in range(5)]
    inner = "".join(f"<p>{p}</p>" for p in paragraphs) + "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>"
    for tag in ("article", "main", "div"):
        assert main_text(f"<body><{tag}>{inner}</{tag}></body>").split("\n") == paragraphs + items


def test_token_counts_equal_the_library(spark, docs, texts, tmp_path):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1  # the same pieces and scores as a unigram model
    for piece in model.pieces:
        piece.score = max(piece.score, -40000.0)  # lower ones drown the others in the library's 32-bit sums
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    vocabulary = Vocabulary.load(str(tmp_path / "unigram.model"))
    words = {w for t in texts for w in (t or "").split(" ") if len(w) < 50} | {"a  b", " ", chr(0x1F600) + "the", "\n\n"}
    assert {w: sum(map(vocabulary.count, chunks(w))) for w in words} == {w: len(library.encode(w)) for w in words}
    counted = {r.document.doc_id: r[1] for r in count_tokens(docs, vocabulary).collect()}
    assert counted == {i: sum(map(vocabulary.count, chunks(t or ""))) for i, t in enumerate(texts)}


def test_lattice_scores(spark, docs, texts, monkeypatch):
    from shelfstats.llm import lattice_model

    vocabulary = Vocabulary.load(tokenizer_path("piece_bpe_32k.model"))
    logs = [-5.0 - k % 7 for k in range(vocabulary.size)]

    def all_cuts(word):
        if not word:
            return 1.0
        return sum(math.exp(logs[vocabulary.pieces[word[:n]][0]]) * all_cuts(word[n:]) for n in range(1, len(word) + 1) if word[:n] in vocabulary.pieces)

    assert vocabulary.log_likelihood("internation", logs) == pytest.approx(math.log(all_cuts("internation")))
    counts, ends = collections.Counter(), 0
    for i, text in enumerate(texts):
        assert held_out(i) == (zlib.crc32(str(i).encode()) % 10 == 0)
        if not held_out(i):
            counts.update(_words(text))
            ends += 1
    total = sum(counts.values()) + ends
    whole = math.log10(total + 0.1 * (len(counts) + 2))
    scores = []
    for frequent in (300_000, 20):  # with all words in the table, and with most of them in the join
        monkeypatch.setattr(lattice_model, "_FREQUENT", frequent)
        rows = {r.doc_id: r for r in lattice_scores(docs, vocabulary).collect()}
        for i, text in enumerate(texts):
            tokens = [counts[w] for w in _words(text)] + [ends]
            assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(tokens), sum(c > 0 for c in tokens), total)
            assert rows[i].base_score == pytest.approx(sum(math.log10(c + 0.1) - whole for c in tokens))
        scores.append([rows[i].score for i in range(len(texts))])
    assert scores[0] == pytest.approx(scores[1])
    assert lattice_scores(_empty(spark), vocabulary).count() == 0


def test_secret_report_counts_each_pattern(spark, tmp_path):
    # Credentials made up for the test.
    text = "password = hunter22 and AKIA" + "Q7" * 10 + " and " + "0a1b" * 8
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    one, two = secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    spans = "assign:0:19,access:24:48,hex:53:85"
    assert tuple(one) == (1, 1, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)
    assert tuple(two) == (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
