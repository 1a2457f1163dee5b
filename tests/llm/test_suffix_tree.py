"""Scores of made-up texts: base scores against plain counting, tree scores by held-out accuracy and total probability."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import suffix_tree


def texts(rng, n):
    noun, verb = ["cat", "dog", "bird", "fish"], ["sees", "hears", "likes"]
    return [" ".join(f"the {rng.choice(noun)} {rng.choice(verb)} a {rng.choice(noun)}{rng.randrange(60)} ."
                     for _ in range(rng.randrange(1, 30))) for _ in range(n)]


def test_packed_numbers_come_back():
    for numbers in ([], [0], [0, -1, 1, 2**63 - 1, -2**63], range(5000)):
        numbers = np.array(numbers, np.int64)
        assert np.array_equal(suffix_tree.unpacked(suffix_tree.packed(numbers)), numbers)


def test_scores(spark):
    rows = [(i, t, i % 5 == 1) for i, t in enumerate(texts(random.Random(6), 400))]
    rows += [(1000, None, True), (1001, "", False), (None, "THE Cat É", None), (1002, "unseen words only here", True), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    got = suffix_tree.score_texts(docs, F.col("held")).collect()
    assert len(got) == len(rows)
    tokens = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    c = Counter(w for _, t, held in rows if not held for w in tokens(t))
    n, v = sum(c.values()), len(c)
    want = {i: (len(tokens(t)), sum(w in c for w in tokens(t)), sum(math.log10((c[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens(t)))
            for i, t, _ in rows}
    for r in got:
        assert (r.n_tokens, r.n_known, r.train_tokens) == (*want[r.doc_id][:2], n)
        assert math.isclose(r.base_score, want[r.doc_id][2], rel_tol=1e-9)
    held = [r for r in got if r.held_out and r.doc_id < 1000]
    assert sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)
    assert suffix_tree.score_texts(docs.limit(0), F.col("held")).count() == 0


def plain_scores(rows):
    """Score of each text by counting every context of the training texts in one dictionary."""
    tokens = [[*(t or "").split(), None] for _, t, _ in rows]
    learnt = [t for t, (*_, held) in zip(tokens, rows, strict=True) if not held]
    words = Counter(w for t in learnt for w in t)
    n = sum(words.values())
    own = {w for w, c in words.items() if c >= suffix_tree.MIN_COUNT or w is None}
    symbol = lambda w: w if w in own or w is None else suffix_tree.group_of(w)
    rare, kinds = Counter(), Counter()
    for w in words.keys() - own:
        rare[symbol(w)] += words[w]
        kinds[symbol(w)] += 1
    after = defaultdict(Counter)
    for t in learnt:
        s = [symbol(w) for w in t]
        for i in range(len(s)):
            for k in range(min(i, 3) + 1):
                after[tuple(s[i - k:i])][s[i]] += 1

    def chance(context, x):
        if not context:
            return (after[()][x] + 0.5) / (n + 0.5 * (len(own | {None}) + suffix_tree.GROUPS))
        return (after[context][x] + 20 * chance(context[1:], x)) / (after[context].total() + 20)

    kept = {c for c, f in list(after.items()) if c and f.total() >= suffix_tree.MIN_COUNT and
            sum(m * math.log(m / f.total() / chance(c[1:], x)) for x, m in f.items()) > len(f)}
    symbols = [*own, *range(suffix_tree.GROUPS)]
    assert all(math.isclose(sum(chance(c, x) for x in symbols), 1) for c in list(kept)[:20])
    scores = []
    for t in tokens:
        s, total = [symbol(w) for w in t], 0.0
        for i, w in enumerate(t):
            c = next((c for k in range(min(i, 3), 0, -1) if (c := tuple(s[i - k:i])) in kept), ())
            share = 1 if w in own or w is None else (words[w] + 0.5) / (rare[s[i]] + 0.5 * (kinds[s[i]] + 1))
            total += math.log10(share * chance(c, s[i]))
        scores.append(total)
    return scores, kept


def test_every_context_over_the_minimum_count_is_tried(spark, monkeypatch):
    """Pairs that make up a tiny share of a corpus are states too, whatever the chunks that it is cut into."""
    monkeypatch.setattr(suffix_tree, "CHUNK", 20_000)
    rng = random.Random(8)
    fill = [f"w{k}" for k in range(1500)]
    made = [" ".join(rng.choices(fill, k=400)) for _ in range(500)] + texts(rng, 100) + ["salt and pepper " * 2 + rng.choice(fill) for _ in range(40)]
    rows = [(i, t, i % 7 == 1) for i, t in enumerate(made)]
    want, kept = plain_scores(rows)
    assert ("salt", "and") in kept and 2 * 40 < 5e-4 * sum(len(t.split()) for t in made)
    got = suffix_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held boolean"), F.col("held")).collect()
    assert len(got) == len(rows)
    assert all(math.isclose(r.score, want[r.doc_id], rel_tol=1e-9) for r in got)
