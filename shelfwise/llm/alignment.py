"""Alignment of two tokenizers over the bytes of each text, in Arrow tables.

Both tokenizers cut the same bytes. Each batch of documents becomes two flat
tables of tokens, one row for each, with the byte of its document at which the
token ends. A join on (document, end) finds where both end. Between two
neighbouring ends of either lies one stretch that belongs to one token of
each, which is a link.

Tasks count the id pairs of their links, and Spark adds these counts up.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.byte_bpe import SPLIT, read_ranks
from shelfwise.llm.common import map_batches, read_table, stored, text_or_empty, tokenizer_file, type_of

SLICE = 1 << 20  # bytes of text that are aligned at once; a longer text is aligned alone
PAIRS_SENT = 2_000_000  # most id pairs (17 bytes each) that are sent to every task


class Tokens:
    """A tokenizer and the bytes of each of its tokens."""

    def __init__(self, encode: Callable[[str], list[int]], content: list[bytes]):
        self._encode, self._content = encode, pa.array(content, pa.large_binary())
        self._length = pc.binary_length(self._content).cast(pa.int64())
        self._decimal = pa.array([str(i) for i in range(len(content))])

    def encode(self, texts: list[str], whole: pa.Array) -> pa.Array:
        """Ids of each text; none if their bytes are not those of `whole`."""
        ids = pa.array(map(self._encode, texts), pa.large_list(pa.int32()))
        joined = pc.binary_join(pa.LargeListArray.from_arrays(ids.offsets, self._content.take(ids.values)), pa.scalar(b"", pa.large_binary()))
        return pc.if_else(pc.equal(joined, whole), ids, pa.scalar([], ids.type))

    def table(self, ids: pa.Array, name: str) -> pa.Table:
        """One row for each token: its document, the end within it, and the id under the given name."""
        flat, doc = pc.list_flatten(ids), pc.list_parent_indices(ids).cast(pa.int64())
        total = pc.cumulative_sum(self._length.take(flat))
        # the running total starts again with each document
        lengths = pc.list_value_length(ids).to_numpy(zero_copy_only=False)
        before = np.concatenate(([0], total.to_numpy()))[np.cumsum(lengths) - lengths]
        return pa.table({"doc": doc, "end": pc.subtract(total, pa.array(before).take(doc)), name: flat})

    def groups(self, ids: pa.Array, last: np.ndarray) -> pa.Array:
        """The decimal ids of each group of tokens, joined by commas; last: true for the last token of a group."""
        offsets = np.concatenate(([0], np.flatnonzero(last) + 1))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), self._decimal.take(ids)), ",")


@lru_cache(maxsize=1)
def byte_level(ranks: bytes) -> Tokens:
    """The tokenizer of a .tiktoken file, which sees a text with a blank before it."""
    table = read_ranks(ranks)
    encoding = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
    content = [b""] * (max(table.values()) + 1)
    for token, rank in table.items():
        content[rank] = token
    return Tokens(lambda text: encoding.encode_ordinary(" " + text), content)


@lru_cache(maxsize=1)
def pieces(model: bytes) -> Tokens:
    """The tokenizer of a sentencepiece model, which puts a blank before a text itself."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    return Tokens(processor.encode, [bytes([int(name[3:-1], 16)]) if processor.is_byte(i) else name.replace("▁", " ").encode()
                                     for i, name in enumerate(names)])


def _counts(table: pa.Table, rows: int) -> np.ndarray:
    """How many rows of the table each document has."""
    found = table.select(["doc"]).group_by("doc", use_threads=False).aggregate([([], "count_all")])
    out = np.zeros(rows, np.int64)
    out[found["doc"].to_numpy()] = found["count_all"].to_numpy()
    return out


def _lists(values: pa.ChunkedArray, sizes: np.ndarray) -> pa.Array:
    offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
    return pa.ListArray.from_arrays(offsets, values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values)


def align(texts: pa.Array, a: Tokens, b: Tokens) -> list:
    """Of each text: n_a, n_b, n_groups, n_links, groups, and its id pairs (a << 32 | b) with their numbers of links."""
    rows, plain = len(texts), texts.to_pylist()
    whole = pa.array([b" " + t.encode() if t else b"" for t in plain], pa.large_binary())
    of_a, of_b = a.encode(plain, whole), b.encode(plain, whole)
    both = pc.and_(pc.greater(pc.list_value_length(of_a), 0), pc.greater(pc.list_value_length(of_b), 0))
    of_a, of_b = (pc.if_else(both, ids, pa.scalar([], ids.type)) for ids in (of_a, of_b))

    ends = a.table(of_a, "a").join(b.table(of_b, "b"), ["doc", "end"], join_type="full outer", use_threads=False)
    ends = ends.take(np.lexsort((ends["end"].to_numpy(), ends["doc"].to_numpy())))
    in_a, in_b = (ends[name].is_valid().to_numpy() for name in "ab")
    shared = in_a & in_b
    # the token over a stretch is the next one to end
    links = pa.table({"doc": ends["doc"], "pair": pc.bit_wise_or(
        pc.shift_left(pc.fill_null_backward(ends["a"]).cast(pa.int64()), 32), pc.fill_null_backward(ends["b"]).cast(pa.int64()))})
    pairs = links.group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("doc")

    n_groups = _counts(ends.filter(pa.array(shared)), rows)
    groups = pc.binary_join_element_wise(a.groups(pc.list_flatten(of_a), shared[in_a]), b.groups(pc.list_flatten(of_b), shared[in_b]), "|")
    n_pairs = _counts(pairs, rows)
    return [pc.list_value_length(of_a), pc.list_value_length(of_b), pa.array(n_groups), pa.array(_counts(links, rows)),
            pc.binary_join(_lists(groups, n_groups), ";"), _lists(pairs["pair"], n_pairs), _lists(pairs["count_all"], n_pairs)]


def _slices(texts: pa.Array) -> list[tuple[int, int]]:
    """(start, length) of runs of texts of about SLICE bytes."""
    at = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // SLICE
    starts = np.concatenate(([0], np.flatnonzero(np.diff(at)) + 1))
    return list(zip(starts.tolist(), np.diff(np.append(starts, len(texts))).tolist(), strict=True)) if len(texts) else []


def _add_up(pairs: pa.Array, times: pa.Array) -> list:
    """Total of each id pair over a batch of documents."""
    found = pa.table({"pair": pc.list_flatten(pairs), "n": pc.list_flatten(times)}).group_by("pair", use_threads=False).aggregate([("n", "sum")])
    return [found["pair"].combine_chunks(), found["n_sum"].combine_chunks()]


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Rows (pair, n, best) over all documents; best: no other pair with this id of the second tokenizer has more links."""
    partial = map_batches(aligned.select("pairs", "times"), lambda: _add_up, "pair long, n long")
    second = Window.partitionBy(F.expr("pair & 4294967295"))
    counts = stored(partial.groupBy("pair").agg(F.sum("n").alias("n")))
    return stored(counts.withColumn("best", F.col("n") == F.max("n").over(second)))


def _weigh(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """aligned with n_best and count_sum of each row in place of its pairs."""
    if counts.count() > PAIRS_SENT:
        links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.times", F.col("link.pairs").alias("pair"))
        total = links.join(counts, "pair").groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                                              F.sum(F.col("times") * F.col("n")).alias("count_sum"))
        return aligned.drop("pairs", "times").join(total, "row", "left").fillna(0, ["n_best", "count_sum"])
    known = counts.toArrow()
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]

    def weigh(pairs, times, *others):
        links = pa.table({"at": pc.list_parent_indices(pairs), "pair": pc.list_flatten(pairs), "times": pc.list_flatten(times)})
        links = links.join(known, "pair", join_type="inner", use_threads=False)
        links = pa.table({"at": links["at"], "best": pc.if_else(links["best"], links["times"], 0), "sum": pc.multiply(links["times"], links["n"])})
        total = links.group_by("at", use_threads=False).aggregate([("best", "sum"), ("sum", "sum")])
        out = np.zeros((2, len(pairs)), np.int64)
        out[:, total["at"].to_numpy()] = total["best_sum"].to_numpy(), total["sum_sum"].to_numpy()
        return [*others, *map(pa.array, out)]

    return map_batches(aligned.select("pairs", "times", *kept), lambda: weigh,
                       ", ".join(f"{c} {type_of(aligned, c)}" for c in kept) + ", n_best long, count_sum long")


def align_documents(docs: DataFrame, ranks: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                    digest: bool = False) -> DataFrame:
    """How the tokens of a byte-level vocabulary (a) and of a sentencepiece model (b) correspond in each text.

    Rows (id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups), one for
    each row of docs. A group is a smallest run of bytes at whose ends tokens of
    both end; groups lists the ids of each as `a1,a2|b1`, joined by semicolons,
    or, with digest=True, is replaced by groups_sha256. A link is a token of a
    and one of b that overlap. n_best counts the links whose pair of ids is the
    most frequent one of its second id in all documents, ties included;
    count_sum adds up the frequencies of the pairs over the links.

    A text has no tokens, and zeros and an empty string, if it is null or empty
    or if one tokenizer changes its bytes. Ids may be null or repeated.
    """
    name = "groups_sha256" if digest else "groups"

    def start():
        a, b = byte_level(ranks), pieces(model)

        def of_batch(ids, rows, texts):
            parts = []
            for part in _slices(texts):
                parts.append(align(texts.slice(*part), a, b))
                if digest:
                    parts[-1][4] = pa.array([sha256(x.encode()).hexdigest() if x else "" for x in parts[-1][4].to_pylist()], pa.string())
            columns = list(map(pa.concat_arrays, zip(*parts, strict=True)))
            return [ids, rows, *(c.cast(pa.int64()) for c in columns[:4]), *columns[4:]]
        return of_batch

    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.monotonically_increasing_id().alias("row"), text_or_empty(text_col).alias("text"))
    aligned = stored(map_batches(docs, start, f"id {type_of(docs, 'id')}, row long, n_a long, n_b long, n_groups long, n_links long, "
                                              f"{name} string, pairs array<long>, times array<long>"))
    return _weigh(aligned, pair_counts(aligned)).select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", name)


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """The 50k byte-level vocabulary against the 32k sentencepiece model over all documents."""
    return align_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"),
                           tokenizer_file("piece_bpe_32k.model"), digest=True)
