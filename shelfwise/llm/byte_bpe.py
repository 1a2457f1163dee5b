"""Byte-level BPE by tree reduction.

A string is encoded by halves. Two encoded neighbours are joined by encoding
again a window of tokens around the seam, which grows until the tokens
outside it are proven to stay.

The proof rests on a property of BPE: a sequence of tokens is the encoding of
its bytes if and only if each pair of neighbours is the encoding of the bytes
of that pair. Inside either half all pairs hold already, so only the two
pairs at the edges of the window need a test.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import regex
from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.common import Memo, map_batches, read_table, text_or_empty, tokenizer_file, type_of

# The split pattern published with this vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from the content of a .tiktoken file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class ByteBpe:
    """Encoder and decoder for one vocabulary of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern)
        self._stays = Memo(lambda pair: self.merge(self.token[pair[0]] + self.token[pair[1]]) == pair)
        self._window = Memo(self.merge)
        self._short = Memo(self._halves)
        self._piece = Memo(lambda piece: self.encode_piece(piece.encode()))

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Join the neighbours of lowest rank, leftmost first, until none can be joined."""
        ranks, n = self.ranks, len(data)
        end = list(range(1, n + 1))  # of the part that begins here; 0 once it is joined to an earlier one
        before = list(range(-1, n))
        queue = [(r, i) for i in range(n - 1) if (r := ranks.get(data[i:i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            r, i = heapq.heappop(queue)
            middle = end[i]
            if not middle or middle == n or ranks.get(data[i:end[middle]]) != r:
                continue
            end[i], end[middle] = end[middle], 0
            if end[i] < n:
                before[end[i]] = i
                if (r := ranks.get(data[i:end[end[i]]])) is not None:
                    heapq.heappush(queue, (r, i))
            if i and (r := ranks.get(data[before[i]:end[i]])) is not None:
                heapq.heappush(queue, (r, before[i]))
        out, i = [], 0
        while i < n:
            out.append(ranks[data[i:end[i]]])
            i = end[i]
        return tuple(out)

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """Encoding of the bytes of both, given the encodings of either."""
        if not left or not right or self._stays[left[-1], right[0]]:
            return left + right
        i = j = 1
        while True:
            data = b"".join(map(self.token.__getitem__, left[-i:] + right[:j]))
            window = self._window[data] if len(data) <= 32 else self.merge(data)
            left_stays = i == len(left) or self._stays[left[-i - 1], window[0]]
            right_stays = j == len(right) or self._stays[window[-1], right[j]]
            if left_stays and right_stays:
                return left[:-i] + window + right[j:]
            i = i if left_stays else min(len(left), 2 * i)
            j = j if right_stays else min(len(right), 2 * j)

    def _halves(self, data: bytes) -> tuple[int, ...]:
        if len(data) == 1:
            return (self.ranks[data],)
        middle = len(data) // 2
        return self.join(self._tree(data[:middle]), self._tree(data[middle:]))

    def _tree(self, data: bytes) -> tuple[int, ...]:
        return self._short[data] if len(data) <= 12 else self._halves(data)

    def encode_piece(self, data: bytes) -> tuple[int, ...]:
        """Encoding of one match of the split pattern. A piece that is a token itself is that token."""
        if data in self.ranks:
            return (self.ranks[data],)
        return self._tree(data)

    def encode(self, text: str) -> list[int]:
        """Ids of a text, each match of the split pattern encoded separately."""
        return list(chain.from_iterable(map(self._piece.__getitem__, self._split.findall(text))))

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of the ids: those of the first half, then those of the second."""
        if len(ids) > 4096:
            return self.decode(ids[:len(ids) // 2]) + self.decode(ids[len(ids) // 2:])
        return b"".join(map(self.token.__getitem__, ids))


@lru_cache(maxsize=1)
def encoder(ranks: bytes, pattern: str) -> ByteBpe:
    """The encoder of a vocabulary file; it lives as long as the Python process and keeps what it has encoded."""
    return ByteBpe(read_ranks(ranks), pattern)


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
                     pattern: str = SPLIT) -> DataFrame:
    """Rows (id, ids): the token ids of every text, given the content of a .tiktoken file.

    A null text counts as empty and has no ids. Rows with a null or repeated id
    are encoded like any other; other columns of docs are not read.
    """
    def start():
        bpe = encoder(ranks, pattern)
        return lambda keys, texts: [keys, [bpe.encode(t) for t in texts.to_pylist()]]

    return map_batches(docs.select(id_col, text_or_empty(text_col).alias(text_col)), start,
                       f"`{id_col}` {type_of(docs, id_col)}, ids array<int>")


def round_trip_digests(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
                       pattern: str = SPLIT) -> DataFrame:
    """Encode and decode every text; rows (id, n_tokens, ids_sha256, decoded_sha256).

    The digests are taken where the ids are made, so no ids leave the task. Odd
    rows are treated as in encode_documents.
    """
    def start():
        bpe = encoder(ranks, pattern)
        decimal = {rank: str(rank) for rank in bpe.token}

        def digests(keys, texts):
            n, of_ids, of_bytes = [], [], []
            for text in texts:
                ids = bpe.encode(text.as_py())
                n.append(len(ids))
                of_ids.append(sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                of_bytes.append(sha256(bpe.decode(ids)).hexdigest())
            return [keys, n, of_ids, of_bytes]

        return digests

    return map_batches(docs.select(id_col, text_or_empty(text_col).alias(text_col)), start,
                       f"`{id_col}` {type_of(docs, id_col)}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the 50k byte-level vocabulary and decoded again."""
    return round_trip_digests(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
