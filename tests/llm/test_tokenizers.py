"""Token ids, counts and packed sequences against the tokenizer libraries. All texts are made up."""

import os
import random
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import byte_bpe, packing, token_counts
from shelfwise.llm.common import tokenizer_file

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "The cat's 2024 report: it's here...", "naïve Straße ΑΣ ΣΑΣ İstanbul été",
    "<|endoftext|> x<|startoftext|>y <|endof", "tab\there\x0bthere\x1cand\x85more  end", "!!!???###" * 50,
    "a" * 5000, "ab" * 3000 + "!", "0123456789" * 30, "漢字かな交じり文 \U0001f600\U0001f600", "\x00\x01 \x7f",
    "word " * 3000, "  two  blanks   \n  three", "don't WE'LL they'RE",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, i) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", 1), (3, "an id again", 2), (3, "an id again", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_counts_equal_the_library(docs, library):
    got = token_counts.count_tokens(docs, tokenizer_file("word_bpe_49k.json"), limit=2000).collect()
    texts = [r.text or "" for r in docs.collect()]
    want = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert [r.n_tokens for r in got] == want
    assert [r.n_bytes for r in got] == [len(t.encode()) for t in texts]
    assert [r.over_limit for r in got] == [n > 2000 for n in want]


def test_packed_pieces_hold_each_id_once(docs, library):
    got = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), capacity=64, group_sequences=8, with_ids=True).collect()
    want = defaultdict(int)
    for r in docs.collect():
        want[tuple(library.encode(r.text or "", add_special_tokens=False).ids) + (1,)] += 1
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.ids) == r.length
        assert r.ids_crc32 == crc32(b"".join(i.to_bytes(4, "little") for i in r.ids))
        of_sequence[r.sequence_id].append((r.offset, r.length))
        if r.doc_id not in (None, 3):
            of_doc[r.doc_id].append(r)
    for spans in of_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 64
    for doc_id, rows in of_doc.items():
        rows.sort(key=lambda r: r.start)
        ids = tuple(i for r in rows for i in r.ids)
        assert ids == tuple(library.encode(ODD_TEXTS[doc_id] or "", add_special_tokens=False).ids) + (1,)
        assert {r.doc_tokens for r in rows} == {len(ids)}
    assert sum(r.length for r in got) == sum(len(k) * n for k, n in want.items())


def test_assignment_balances_cost_and_fills_sequences():
    rng = random.Random(5)
    lengths = [rng.choice([3, 40, 200, 700, 2048, 5000]) for _ in range(400)]
    rows = packing.assign(lengths, 2048)
    filled = defaultdict(int)
    for _, _, n, sequence, _ in rows:
        filled[sequence] += n
    assert len(filled) == -(-sum(n % 2048 for n in lengths) // 2048) + sum(n // 2048 for n in lengths)
    assert sum(filled.values()) == sum(lengths) and max(filled.values()) <= 2048
    mixed = defaultdict(float)
    for _, _, n, sequence, _ in packing.assign([100] * 64 + [800] * 8, 2048):
        mixed[sequence] += packing.cost(n)
    assert max(mixed.values()) < 1.6 * min(mixed.values())


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, docs):
    content = tokenizer_file("byte_bpe_50k.tiktoken")
    want = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(content), special_tokens={})
    texts = [r.text or "" for r in docs.collect()]
    ids = [r.ids for r in byte_bpe.encode_documents(docs, content).collect()]
    assert ids == [want.encode_ordinary(t) for t in texts]
    got = byte_bpe.round_trip_digests(docs, content).collect()
    assert [r.decoded_sha256 for r in got] == [sha256(t.encode()).hexdigest() for t in texts]
    assert [r.ids_sha256 for r in got] == [sha256(" ".join(map(str, i)).encode()).hexdigest() for i in ids]


def test_joined_halves_equal_plain_merging():
    bpe = byte_bpe.ByteBpe(byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    rng = random.Random(7)
    for _ in range(3000):
        alphabet = rng.choice([b"ab", b"thein orsa", b"=-_", bytes(range(256)), "éèçß".encode()])
        data = bytes(rng.choice(alphabet) for _ in range(rng.randrange(1, 80)))
        assert bpe._tree(data) == bpe.merge(data)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    spec = tokenizer_file("word_bpe_49k.json")
    assert token_counts.count_tokens(none, spec).count() == 0
    assert packing.pack(none, spec).count() == 0
    assert byte_bpe.round_trip_digests(none, tokenizer_file("byte_bpe_50k.tiktoken")).filter(F.lit(True)).count() == 0
