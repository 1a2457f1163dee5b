"""Exact copies on small rows with odd cases. All texts are made up."""

from collections import defaultdict

from shelfwise.llm.exact_copies import drop_copies, find_copies


def test_largest_id_of_equal_texts_stays(spark):
    long = "x" * 100_000
    rows = [(1, "same"), (5, "same"), (3, "same"), (2, "Same"), (4, None), (6, ""), (7, long), (8, long), (9, long + "y"),
            (10, "y" * 300 + "a"), (11, "y" * 300 + "b"), (None, "same"), (12, "eins"), (12, "eins")]
    docs = spark.createDataFrame([(i, t, "old", 1) for i, t in rows], "doc_id long, text string, kept string, _length int")
    got = find_copies(docs).collect()
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    want = {(i, t): (max((k for k in groups[t or ""] if k), default=None), len(groups[t or ""])) for i, t in rows}
    assert len(got) == len(rows)
    for r in got:
        keep, size = want[r.doc_id, r.text]
        assert (r.keep_id, r.group_size, r.kept) == (keep, size, r.doc_id == keep)
    left = drop_copies(docs)
    assert left.columns == docs.columns and {r.kept for r in left.collect()} == {"old"}
    assert sorted(r.doc_id for r in left.collect()) == [2, 5, 6, 8, 9, 10, 11, 12]


def test_empty_and_null_only(spark):
    assert find_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    got = find_copies(spark.createDataFrame([(None, None), (None, None)], "doc_id long, text string")).collect()
    assert [(r.keep_id, r.group_size, r.kept) for r in got] == [(None, 2, True)] * 2
