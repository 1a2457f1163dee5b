"""The stages keep the columns of documents and hand odd rows on. All texts are made up."""

import random

from corpus_pipeline import STAGES

from shelfwise.llm.common import stored


def test_stages(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choice("aeinorst") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    base, passage = prose(200), prose(80)
    rows = [(i, prose(60) + " " + passage * (i < 3), "en", "a") for i in range(8)] + [(20, base, "en", "a"), (21, base, "en", None), (22, base + " end", None, "a"),
            (23, None, "en", "a"), (24, "", "en", "a"), (25, "short", "en", "a"), (None, prose(50), "en", "a")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = []
    columns = docs.columns
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, ""))
        left.append(sorted({r.doc_id if r.doc_id is not None else -1 for r in docs.collect()}))
        if len(left) < 5:
            assert docs.columns == columns
        if len(left) == 4:
            assert all(passage not in r.text and r.n_chars == len(r.text) for r in docs.collect())
    first = [-1, *range(8)]
    assert left == [first + [20, 21, 22], first + [21, 22], first + [21], first + [21], first + [21]]
