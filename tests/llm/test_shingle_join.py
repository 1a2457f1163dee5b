"""Groups of similar documents against a comparison of all pairs. All texts are made up."""

import random
import re
from itertools import combinations

import numpy as np

from shelfwise.llm import shingle_join
from shelfwise.llm.hashing import U
from shelfwise.llm.shingle_join import join_similar, overlaps, prefix


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def brute_force(rows):
    sets = {i: plain_set(t) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 90 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def changed(rng, text, n):
    words = text.split(" ")
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def made_up(rng):
    word = lambda: rng.choice("abcdefghij") * rng.randrange(1, 4) + str(rng.randrange(60))
    common = " ".join(word() for _ in range(60))
    texts = [None, "", " \n", "one two", "One  two\n", "one two three", "ÉTÉ été", "one"]
    for k in range(60):
        base = " ".join(word() for _ in range(rng.randrange(5, 300)))
        base = base if k % 3 else common + " " + base
        texts += [changed(rng, base, rng.randrange(0, 4)) for _ in range(rng.choice([1, 2, 3, 6]))]
    for length in (150, 90):  # families that share trigrams beyond the lists taken apart in pairs
        large = " ".join(word() for _ in range(length))
        texts += [changed(rng, large, rng.randrange(0, 8)) for _ in range(100)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 32)  # so that groups are compared in blocks
    for seed in (1, 2):
        rows = made_up(random.Random(seed))
        docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n int").repartition(5)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar(docs).collect()}
        assert got == brute_force(rows)


def test_similar_sets_match_within_their_prefixes():
    rng = np.random.default_rng(3)
    frequencies = rng.integers(0, 50, shingle_join.CELLS)
    for _ in range(300):
        n = int(rng.integers(1, 200))
        base = rng.integers(0, 1 << 63, n + 20, dtype=U)
        a, b = (np.unique(base[rng.random(len(base)) < 0.97]) for _ in range(2))
        both = len(np.intersect1d(a, b))
        if both and 100 * both >= 90 * (len(a) + len(b) - both):
            (x, k), (y, m) = prefix(a, frequencies), prefix(b, frequencies)
            assert len(np.intersect1d(x, y)) >= min(k, m)


def test_documents_that_meet_many_others_ask_for_more_matches():
    rare, often = np.zeros(shingle_join.CELLS, np.int64), np.full(shingle_join.CELLS, 500)
    for n, alone in ((20, 1), (100, 3)):  # a long prefix meets some others by chance
        found = np.arange(1, n + 1, dtype=U) << U(44)
        assert prefix(found, rare)[1] == alone < prefix(found, often)[1]
        assert len(prefix(found, often)[0]) == n // 10 + prefix(found, often)[1]


def test_documents_enter_only_lists_where_they_meet_others(spark):
    rows = [(k, 1, level) for k, level in enumerate((3, 9, 20, 40))]  # nobody of similar size
    rows += [(k, 2, level) for k, level in enumerate((3, 3, 7, 8, 30))]
    found = shingle_join._by_size(spark.createDataFrame(rows, "id long, shingle long, level long"))
    assert sorted((r.shingle, r.within, r.id) for r in found.collect()) == [(2, 3, 0), (2, 3, 1), (2, 8, 2), (2, 8, 3)]


def test_overlaps():
    sets = [np.array(s, U) for s in ([1, 2, 3], [3], [9, 10])]
    assert overlaps(sets, sets).tolist() == [[3, 1, 0], [1, 1, 0], [0, 0, 2]]


def test_odd_rows(spark):
    text = " ".join(map(str, range(50)))
    rows = [(4, text), (4, text), (2, text + " x"), (None, text), (7, "other"), (7, text), (9, "other"), (10, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in join_similar(docs).collect())
    assert got == [(0, 0), (2, 2), (4, 2), (4, 2), (7, 2), (7, 2), (9, 2), (10, 10)]
    assert join_similar(docs.limit(0)).count() == 0
