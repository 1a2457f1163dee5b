"""Text statistics against plain counting, and outliers among made-up texts."""

import random
import re
from collections import Counter

from shelfwise.llm.outliers import drop_outliers, statistics

WORDS = "stone river walks under light green paper often seven cloud table makes".split()


def prose(rng, n, mark=""):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(999)) + mark for _ in range(n))


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)


def test_statistics_equal_plain_counts():
    rng = random.Random(3)
    line = prose(rng, 9)
    for text in ["", " \n\t", "é x #", line + "\n" + line, line + "\n\n" + prose(rng, 30) + "\n" + line + " ",
                 "a " * 500, prose(rng, 8), "\n".join(prose(rng, 3) for _ in range(50)) * 2]:
        assert statistics(text) == plain(text)


def test_outliers_go_and_odd_rows_have_a_result(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.randrange(25, 400)), "en", "a" if i % 3 else f"s{i % 40}", 7) for i in range(400)]
    junk = [(1000 + i, prose(rng, 90, rng.choice(["###", "$$$", " |"])), "en", "a", 7) for i in range(60)]
    odd = [(2000, None, "en", "a", 7), (2001, "", None, None, 7), (2002, prose(rng, 60), None, None, 7), (None, prose(rng, 60), "xx", "a", 7),
           (2003, "same words " * 40, "en", "a", 7), (2004, prose(rng, 30_000), "en", "a", 7), rows[5], rows[5]]
    docs = spark.createDataFrame(rows + junk + odd, "doc_id long, text string, lang string, source string, n_words int")
    left = drop_outliers(docs)
    assert left.columns == docs.columns
    got = Counter(r.doc_id for r in left.collect())
    assert got == Counter([r[0] for r in rows] + [2002, None, 2004, 5, 5])


def test_source_with_two_fifths_junk(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, rng.randrange(60, 300), " |" if i % 5 < 2 else ""), "en", "a") for i in range(500)]
    left = drop_outliers(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert sorted(r.doc_id for r in left.collect()) == [i for i in range(500) if i % 5 >= 2]


def test_empty_table(spark):
    assert drop_outliers(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
