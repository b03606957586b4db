"""Near-duplicate groups around one very common text, made up for the test."""

import random

from shelfstats.llm import ngram_join
from shelfstats.llm.ngram_join import shingle_frequencies, similar_groups
from shelfstats.llm.words import shingle_sets


def _edited(words, places, mark):
    return " ".join(f"{w}{mark}{i}" if i in places else w for i, w in enumerate(words))


def test_members_that_do_not_link_to_the_pivot(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "_CELL", 8)
    rng = random.Random(9)
    words = [f"w{k}" for k in range(400)]
    texts = [" ".join(words)]
    texts += [_edited(words, {rng.randrange(400)}, f"a{k}-") for k in range(60)]  # near the common text
    texts += [_edited(words, set(range(0, 30 * k, 30)), "far") for k in range(1, 12)]  # ever further away, each near the one before
    texts += [_edited(words, set(range(5, 400, 9)), f"other{k}-") for k in range(5)]  # like nothing else
    rng.shuffle(texts)
    sets = [{tuple(w[k : k + 3]) for k in range(len(w) - 2)} for w in (t.split() for t in texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 90 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    assert {r.doc_id: r.component_id for r in similar_groups(docs, n=3, percent=90).collect()} == dict(enumerate(group))


def test_common_shingles_rank_above_rare_ones(spark):
    import pyarrow as pa

    texts = ["every text has these words"] * 5000 + [f"only {k} here" for k in range(500)]
    common = shingle_frequencies(spark.createDataFrame([(t,) for t in texts], "text string").repartition(5), 3)
    (often,), (once,) = ({int(common[int(x) % len(common)]) for x in s} for s in shingle_sets(pa.array(["every text has", "only 7 here"]), 3))
    assert often == 128 + 42 and once < 5  # 5000 is 5.29 doublings of 128
