"""The benchmark search against scoring every item, and single figures of the quality and language models, on invented words."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from shelfstats.llm.decontamination import ItemIndex, WordStatistics
from shelfstats.llm.lattice_model import held_out, lattice_scores
from shelfstats.llm.quality import text_statistics
from shelfstats.llm.subwords import SPACE, Vocabulary
from shelfstats.llm.tokens import tokenizer_path


def test_search_finds_every_item_above_the_limit(spark):
    rng = random.Random(4)
    vocabulary = [f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(3000)]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.randint(1, 25)))) for k in range(500)]
    statistics = WordStatistics.of(spark.createDataFrame(items, "id long, text string"))
    index = ItemIndex.build(items, statistics)
    for least in (0.1, 0.35, 0.8):
        hits = 0
        for _ in range(60):
            terms = np.array(sorted(rng.sample(range(len(index.words)), rng.randint(1, 150))))
            every = [(k, sum(score for at, score in zip(*map(np.ndarray.tolist, index.terms[k])) if at in set(terms.tolist()))) for k in range(len(items))]
            found = dict(index.search(terms, least))
            assert {k for k, score in every if score >= least} <= set(found)
            assert all(math.isclose(found[k], every[k][1], rel_tol=1e-6) and found[k] >= least - 2e-4 for k in found)
            hits += len(found)
        assert hits


def test_symbols_are_counted_one_by_one():
    texts = ["a # b", "##**$$%%&&||<<>>", "no symbols, é!", "", "#\n\n<"]
    counts, _ = text_statistics(pa.array(texts))
    assert counts[:, 2].tolist() == [sum(t.count(c) for c in "#*$%&|<>") for t in texts] == [1, 16, 0, 0, 2]


def test_a_text_scores_the_sum_of_its_words_and_its_end(spark):
    vocabulary = Vocabulary.load(tokenizer_path("piece_bpe_32k.model"))
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["the", "cat", "catering", "Internation", "zzq"], k=k % 9)) for k in range(60)]
    texts[3] += " once"
    texts[next(i for i in range(60) if held_out(i))] += " unseen"
    counts, ends = Counter(), 0
    for i, text in enumerate(texts):
        if not held_out(i):
            counts.update(text.lower().split())
            ends += 1
    pieces = Counter(piece for word in counts for piece in vocabulary.best_pieces(SPACE + word))
    first = {k for piece, (k, _) in vocabulary.pieces.items() if piece[0] == SPACE}
    of_first = sum(pieces[k] + 0.1 for k in first)
    of_later = sum(pieces[k] + 0.1 for k in range(vocabulary.size) if k not in first) + len(counts) + 0.1
    once, twice = (sum(n == k for n in counts.values()) for k in (1, 2))
    discount, total = once / max(once + 2 * twice, 1), sum(counts.values()) + ends + 0.2
    spelled = (discount * len(counts) + 0.1) / total * (len(counts) + 0.1) / of_later

    def all_cuts(word):
        ways = [1.0] + [0.0] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(end):
                if word[start:end] in vocabulary.pieces:
                    k = vocabulary.pieces[word[start:end]][0]
                    ways[end] += ways[start] * (pieces[k] + 0.1) / (of_first if k in first else of_later)
        return math.log10(max(counts[word[1:]] - discount, 0) / total + spelled * ways[-1])

    found = {r.doc_id: r.score for r in lattice_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary).collect()}
    for i, text in enumerate(texts):
        assert math.isclose(found[i], math.log10((ends + 0.1) / total) + sum(all_cuts(SPACE + w) for w in text.lower().split()), rel_tol=1e-9)


def test_new_texts_of_known_words_score_like_word_counts(spark):
    vocabulary = Vocabulary.load(tokenizer_path("piece_bpe_32k.model"))
    rng = random.Random(8)
    words = ["".join(rng.choices(["th", "er", "on", "an", "re", "ou", "st"], k=rng.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(words[int(rng.paretovariate(0.7)) % 300] for _ in range(80)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = [r for r in lattice_scores(docs, vocabulary).collect() if r.held_out]
    assert rows and all(r.score > 1.05 * r.base_score for r in rows)


def test_scores_are_finite_without_training_texts_and_for_endless_words(spark):
    vocabulary = Vocabulary.load(tokenizer_path("piece_bpe_32k.model"))
    new, old = ([i for i in range(90) if held_out(i) == kept][:3] for kept in (True, False))
    for ids in (new, [*new, *old]):
        docs = spark.createDataFrame(list(zip(ids, ["qx" * 5000, "", "\U0001F600 a", "a a a", "a", "b b b"])), "doc_id long, text string")
        assert all(math.isfinite(r.score) and r.score < 0 for r in lattice_scores(docs, vocabulary).collect())
