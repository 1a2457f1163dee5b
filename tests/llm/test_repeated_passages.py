"""Removed passages against a brute-force count of all windows. All texts are made up."""

import random
from collections import Counter
from hashlib import sha256

from shelfwise.llm import repeated_passages
from shelfwise.llm.common import map_batches
from shelfwise.llm.repeated_passages import remove_repeats, repeat_report


def brute_force(texts, length):
    datas = [(t or "").encode() for t in texts]
    often = Counter(d[i:i + length] for d in datas for i in range(len(d) - length + 1))
    out = []
    for d in datas:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if often[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        out.append((len(d), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), sha256(kept).hexdigest()))
    return out


def test_report_equals_brute_force(spark):
    rng = random.Random(9)
    text = lambda n, letters="abcdefghé ": "".join(rng.choice(letters) for _ in range(n))
    shared = [text(n) for n in (39, 40, 41, 90, 300)]
    texts = [None, "", "a" * 200, "a" * 39, "ab" * 60, text(40), shared[3], shared[3]]
    for _ in range(120):
        parts = [text(rng.randrange(120))]
        for _ in range(rng.randrange(4)):
            s = rng.choice(shared)
            a = rng.randrange(max(1, len(s) // 2))
            parts += [s[a:] if rng.random() < .5 else s, text(rng.randrange(90))]
        texts.append("".join(parts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    got = {r.doc_id: tuple(r)[1:] for r in repeat_report(docs, length=40).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, 40)
    left = remove_repeats(docs, length=40)
    assert left.columns == docs.columns and left.count() == len(texts)
    assert all(len((r.text or "").encode()) <= got[r.doc_id][0] - got[r.doc_id][1] for r in left.collect())


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "x1" * 30), (1, "x1" * 30), (None, None)], "doc_id long, text string")
    assert sorted((r.n_bytes, r.n_removed) for r in repeat_report(docs, length=40).collect()) == [(0, 0), (60, 60), (60, 60)]
    assert repeat_report(docs.limit(0)).count() == 0


def test_texts_are_cut_in_batches_of_bounded_size(spark, monkeypatch):
    sizes = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(repeated_passages, "BATCH", 1 << 16)

    def counted(df, start, schema, part_bytes=None):
        def begin():
            step = start()

            def of_batch(*columns):
                if "given" in schema:
                    sizes.add(1)
                return step(*columns)
            return of_batch
        return map_batches(df, begin, schema, part_bytes)

    monkeypatch.setattr(repeated_passages, "map_batches", counted)
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, "".join(rng.choices("abcdefgh ", k=2000))) for i in range(400)], "doc_id long, text string").coalesce(1)
    left = remove_repeats(docs)
    assert left.exceptAll(docs).isEmpty() and left.count() == 400
    assert sizes.value >= 400 * 2000 >> 16
