"""Groups of near copies against a brute-force comparison of all pairs. All texts are made up."""

import random
import re
from itertools import combinations

from shelfwise.llm import near_copies
from shelfwise.llm.components import components
from shelfwise.llm.near_copies import drop_near_copies, find_near_copies


def plain_sets(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: plain_sets(t) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def changed(rng, text, n):
    words = text.split(" ")
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def made_up(rng):
    word = lambda: rng.choice("abcdefghij") * rng.randrange(1, 4) + str(rng.randrange(400))
    common = " ".join(word() for _ in range(40))
    texts = [None, "", " \n", "one two", "One  two\n", "one two three four five", "ÉTÉ été"]
    for k in range(60):
        base = " ".join(word() for _ in range(rng.randrange(30, 300)))
        base = base if k % 3 else common + " " + base
        texts += [changed(rng, base, rng.randrange(0, 6)) for _ in range(rng.choice([1, 2, 3]))]
    large = " ".join(word() for _ in range(150))
    texts += [changed(rng, large, rng.randrange(1, 5)) for _ in range(90)]  # more than a leaf holds
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "LEAF", 20)  # so that nodes branch and groups are split in blocks
    monkeypatch.setattr(near_copies, "BLOCK", 32)
    rows = made_up(random.Random(11))
    got = find_near_copies(spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, size int"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == brute_force(rows)


def test_odd_rows(spark):
    text = " ".join(map(str, range(50)))
    rows = [(4, text), (4, text), (2, text + " x"), (None, text), (7, "other"), (7, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in find_near_copies(docs).collect())
    assert got == [(0, 0, True), (2, 2, True), (4, 2, False), (4, 2, False), (7, 2, False), (7, 2, False)] or \
        got == [(0, 0, True), (2, 2, True), (4, 2, False), (4, 2, False), (7, 2, False), (7, 7, True)]
    assert find_near_copies(docs.limit(0)).count() == 0
    assert drop_near_copies(docs.filter("text != 'other'")).count() == 2


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(0, 300)] + [(1000, 1001), (1000, 1002), (5, 5)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000, 1002: 1000}


def test_signature_estimates_similarity():
    rng = random.Random(2)
    a = " ".join(str(rng.randrange(10**6)) for _ in range(3000))
    x, y = (near_copies.shingles(t) for t in (a, changed(rng, a, 60)))
    true = len(set(x) & set(y)) / len(set(x) | set(y))
    assert abs((near_copies.signature(x) == near_copies.signature(y)).mean() - true) < 0.2
