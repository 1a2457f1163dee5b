"""Alignment of two tokenizers against a comparison of all pairs of their tokens. All texts are made up."""

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from shelfwise.llm import alignment
from shelfwise.llm.alignment import align_documents
from shelfwise.llm.common import tokenizer_file

FOLDER = os.environ["TOKENIZER_DIR"]


def byte_characters():
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def brute_force(texts):
    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    byte = byte_characters()
    piece = lambda p: bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()

    def spans(tokens):
        out, at = [], 0
        for i, content in tokens:
            out.append((i, at, at + len(content)))
            at += len(content)
        return out

    cut = []
    for text in texts:
        whole = b" " + (text or "").encode()
        of_a = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        of_b = [(i, piece(b.id_to_piece(i))) for i in b.encode(text or "")]
        same = text and all(b"".join(c for _, c in tokens) == whole for tokens in (of_a, of_b))
        cut.append((spans(of_a), spans(of_b)) if same else ([], []))
    links = [[(i, j) for i, s, e in x for j, t, f in y if s < f and t < e] for x, y in cut]
    count = Counter(link for found in links for link in found)
    best = defaultdict(int)
    for (_, j), n in count.items():
        best[j] = max(best[j], n)
    out = []
    for (x, y), found in zip(cut, links, strict=True):
        ends, groups, start = sorted({e for *_, e in x} & {e for *_, e in y}), [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (x, y)))
            start = end
        out.append((len(x), len(y), len(groups), len(found), sum(count[k] == best[k[1]] for k in found), sum(count[k] for k in found), ";".join(groups)))
    return out


def made_up(rng):
    words = ["the", "Straße", "tokenizer's", "12345", "naïve", "東京", "🙂", "́x", "<s>", "<|endoftext|>", "<0x41>", " ", "--", "antidisestablish"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "  ", "\n", "", "\t"]) for _ in range(rng.randrange(1, 60))) for _ in range(80)]
    return [None, "", " ", "\n", "a▁b", "ﬁ", "\x00", "A" * 3000, texts[0], *texts]


@pytest.fixture(scope="module")
def files():
    return tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")


@pytest.mark.parametrize("sent", [alignment.PAIRS_SENT, 0])
def test_equals_brute_force(spark, files, monkeypatch, sent):
    monkeypatch.setattr(alignment, "PAIRS_SENT", sent)
    monkeypatch.setattr(alignment, "SLICE", 500)
    texts = made_up(random.Random(8))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string").repartition(3)
    want = brute_force(texts)
    assert [tuple(r)[1:] for r in sorted(align_documents(docs, *files).collect())] == want
    assert sum(n == 0 for n, *_ in want) >= 3
    digests = {r.doc_id: r.groups_sha256 for r in align_documents(docs, *files, digest=True).collect()}
    assert digests == {i: sha256(w[-1].encode()).hexdigest() if w[-1] else "" for i, w in enumerate(want)}


def test_odd_rows(spark, files):
    docs = spark.createDataFrame([(None, "one"), (1, "one"), (1, "one"), (1, None)], "doc_id long, text string")
    got = align_documents(docs, *files)
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in got.collect()) == [(0, 1, 3), (1, 0, 0), (1, 1, 3), (1, 1, 3)]
    assert align_documents(docs.limit(0), *files).count() == 0
