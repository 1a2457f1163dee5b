"""Packing documents into training sequences of balanced cost.

Attention makes a long piece dearer than several short ones of the same total
length. Pieces are therefore assigned in descending order to the sequence
with the lowest estimated cost that still has room.

Packing needs no shuffle: each task packs the documents that it reads, in
groups of a fixed number of tokens, so work and memory per task stay bounded.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.common import arrow_schema, read_table, text_or_empty, to_batch, tokenizer_file, type_of
from shelfwise.llm.word_pieces import id_encoder, words_of
from shelfwise.session import ship_package


def cost(length: int, linear: float = 1.0, quadratic: float = 1 / 1024) -> float:
    """Estimated cost of a piece: feed-forward work per token, attention work per pair of tokens."""
    return linear * length + quadratic * length * length


def assign(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents with the given lengths.

    There are as few sequences as the total needs. Documents over the capacity
    first fill sequences of their own. What is left goes, longest first, to the
    cheapest sequence with room for all of it; a piece that fits nowhere is cut
    over the cheapest sequences with any room.
    """
    out, rest, used = [], [], 0
    for doc, n in enumerate(lengths):
        full = n // capacity
        out += [(doc, k * capacity, capacity, used + k, 0) for k in range(full)]
        used += full
        if n % capacity:
            rest.append((n % capacity, doc, full * capacity))
    open_ = [(0.0, used + k, 0) for k in range(-(-sum(n for n, _, _ in rest) // capacity))]  # (cost, sequence, filled)
    for n, doc, start in sorted(rest, key=lambda x: (-x[0], x[1])):
        passed = []
        while open_ and open_[0][2] + n > capacity:
            passed.append(heapq.heappop(open_))
        if open_:
            c, sequence, filled = heapq.heappop(open_)
            out.append((doc, start, n, sequence, filled))
            if filled + n < capacity:
                heapq.heappush(open_, (c + cost(n), sequence, filled + n))
        else:
            while n:
                c, sequence, filled = passed.pop(0)
                part = min(n, capacity - filled)
                out.append((doc, start, part, sequence, filled))
                n, start = n - part, start + part
                if filled + part < capacity:
                    passed.append((c + cost(part), sequence, filled + part))
        for x in passed:
            heapq.heappush(open_, x)
    return out


def pack(docs: DataFrame, spec: bytes, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
         end_id: int = 1, group_sequences: int = 256, with_ids: bool = False) -> DataFrame:
    """Pack whole documents into sequences of at most `capacity` tokens.

    A document's ids are those of the tokenizers JSON file in spec, followed by
    end_id. Rows: id, start, length, ids_crc32, doc_tokens, sequence_id, offset,
    and with_ids=True also ids. Every id lies in exactly one piece. A task packs
    groups of about group_sequences sequences; each group leaves less than one
    sequence of padding, spread over it.

    A null or empty text is the end_id alone; rows with a null or repeated id
    are packed like any other. docs should be a stored table, so that a task
    that runs again reads the same rows.
    """
    schema = (f"`{id_col}` {type_of(docs, id_col)}, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long" + ", ids array<int>" * with_ids)
    ship_package(docs.sparkSession)
    fields = arrow_schema(docs.sparkSession, schema)
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = id_encoder(spec)
        next_id = TaskContext.get().partitionId() << 33
        keys: list = []
        ids: list[bytes] = []
        size = 0

        def packed() -> pa.RecordBatch:
            nonlocal next_id, size
            rows = assign([len(x) // 4 for x in ids], capacity)
            spans = [ids[d][4 * s:4 * (s + n)] for d, s, n, _, _ in rows]
            columns = [[keys[r[0]] for r in rows], [r[1] for r in rows], [r[2] for r in rows],
                       [crc32(x) for x in spans], [len(ids[r[0]]) // 4 for r in rows], [next_id + r[3] for r in rows],
                       [r[4] for r in rows]]
            if with_ids:
                columns.append([memoryview(x).cast("I").tolist() for x in spans])
            next_id += 1 + max(r[3] for r in rows)
            keys.clear(), ids.clear()
            size = 0
            return to_batch(columns, fields)

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys.append(key)
                ids.append(b"".join(map(encoded.__getitem__, words_of(text.as_py()))) + end)
                size += len(ids[-1]) // 4
                if size >= group_sequences * capacity:
                    yield packed()
        if keys:
            yield packed()

    return docs.select(id_col, text_or_empty(text_col).alias(text_col)).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
