"""Ranked search against scores worked out for every document. All texts are made up."""

import math
import random
import re
from collections import Counter

from shelfwise.llm import lexical_search
from shelfwise.llm.lexical_search import search


def plain_terms(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def brute_force(docs, items, k):
    words = {i: plain_terms(t) for i, t in docs}
    words = {i: w for i, w in words.items() if w}
    total, n = sum(map(len, words.values())), len(words)
    df = Counter(t for w in words.values() for t in set(w))
    out = set()
    for item, text in items:
        scores = []
        for i, w in words.items():
            tf, m = Counter(w), 75 + 25 * len(w) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * m))
                        for t in plain_terms(text) if tf[t])
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def made_up(rng, n):
    vocabulary = [f"{rng.choice('abcXYZéß')}{i}" for i in range(300)]
    texts = [" ".join(vocabulary[min(int(rng.expovariate(0.02)), 299)] for _ in range(rng.randrange(1, 120))) for _ in range(n)]
    texts[3:8] = [None, "", " --\n", texts[0], texts[0]]  # no terms, and ties
    return list(enumerate(texts))


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_equals_brute_force(spark):
    rng = random.Random(5)
    docs, items = made_up(rng, 500), [(i, t) for i, t in made_up(rng, 25)]
    items.append((99, "Nowhere-to be_found"))
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    for k in (1, 20):
        got = search(table, spark.createDataFrame(items, "item_id long, text string"), k)
        assert rows(got) == sorted(brute_force(docs, items, k))


def test_items_beyond_one_pass(spark, monkeypatch):
    rng = random.Random(6)
    docs, items = made_up(rng, 100), made_up(rng, 12)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 1500)
    got = search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert rows(got) == sorted(brute_force(docs, items, 20))


def test_no_accumulators_are_opened_late(spark):
    """A common term alone does not bring in a document once better ones are held."""
    docs = [(i, "rare common") for i in range(3)] + [(10 + i, "common other") for i in range(50)]
    got = search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, "common rare")], "item_id long, text string"), 3)
    assert [r.doc_id for r in got.orderBy("rank").collect()] == [0, 1, 2]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, "a c"), (2, "a c"), (1, "a c"), (3, "d")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "c"), (1, "d"), (None, "d"), (2, None)], "item_id long, text string")
    got = search(docs, items)
    assert sorted((r.item_id or 0, r.rank, r.doc_id) for r in got.collect()) == [(0, 1, 3), (1, 1, 3), (1, 2, 1), (1, 3, 2), (1, 4, 2)]
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
