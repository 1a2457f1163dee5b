"""Long passages that occur more than once, in the same or in different texts.

Every window of 400 bytes is filed under the smallest hash among its 200-byte
parts. Equal windows have equal parts, so they share the file. Neighbouring
windows mostly share one too and travel as one stretch of text, which keeps the
shuffled rows at one for each hundred bytes.

Stretches under a hash that occurs once hold no repeat. A stretch that occurs
twice in full is repeated in full. One example of each stretch that differs from
others of the same hash is filed again under longer parts, and what is then still
open is compared window by window.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import BATCH, attach, discard, map_batches, read_table, stored, text_or_empty
from shelfwise.llm.hashing import SpanHashes, U

LENGTH = 400
PARTS = (0.5, 0.9)  # length of the parts that windows are filed under, as a share of the window's


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each `width` neighbours: of the end of one block and the start of the next."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, ~U(0), U)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def stretches(data: np.ndarray, length: int, part: int) -> tuple[np.ndarray, ...]:
    """File, first and last window start, hash of the whole stretch and whether the part occurs in it again."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 5
    width = length - part + 1
    spans = SpanHashes(data)
    parts = spans.windows(part)
    file = smallest(parts, width)
    first = np.flatnonzero(np.concatenate(([True], file[1:] != file[:-1])))
    last = np.append(first[1:], len(file)) - 1
    # A part was chosen if it equals the largest file of the windows around it.
    edge = np.full(width - 1, ~U(0), U)
    chosen = parts[parts == ~smallest(np.concatenate((edge, ~file, edge)), width)]
    again = np.isin(file[first], chosen[1:][chosen[1:] == chosen[:-1]]).astype(np.int64)
    return file[first].view(np.int64), first, last, spans(first, last + length).view(np.int64), again


def _bytes(text) -> np.ndarray:
    return np.frombuffer(text.as_buffer(), np.uint8) if text.as_py() else np.zeros(0, np.uint8)


def _stretches(texts: DataFrame, length: int, part: int) -> DataFrame:
    """Stretches of the wanted spans of each text (key, text, wanted); weight is the number of times they are known to occur."""
    def start():
        def rows(keys, texts, wanted):
            at, out = [], []
            for i, (text, spans) in enumerate(zip(texts, wanted.to_pylist(), strict=True)):
                data = _bytes(text)
                for span in spans or [{"first": 0, "last": len(data) - length, "weight": 1}]:
                    file, first, last, *rest = stretches(data[span["first"]:span["last"] + length], length, part)
                    at.append(np.full(len(file), i))
                    out.append((file, first + span["first"], last + span["first"], *rest, np.full(len(file), span["weight"])))
            empty = np.zeros(0, np.int64)
            return [keys.take(np.concatenate([empty, *at])), *(np.concatenate([empty, *x]) for x in zip(*out, strict=True))] \
                if out else [keys] * 7
        return rows

    return map_batches(texts, start, "key long, file long, first long, last long, whole long, again long, weight long")


def _windows(texts: DataFrame, length: int) -> DataFrame:
    """Every window of the wanted spans of each text."""
    def start():
        def rows(keys, texts, wanted):
            out = [[np.zeros(0, np.int64)] for _ in range(4)]
            for key, text, spans in zip(keys.to_pylist(), texts, wanted.to_pylist(), strict=True):
                data = _bytes(text)
                for span in spans:
                    codes = SpanHashes(data[span["first"]:span["last"] + length]).windows(length).view(np.int64)
                    for x, y in zip(out, (np.full(len(codes), key), np.arange(span["first"], span["last"] + 1),
                                          np.full(len(codes), span["weight"]), codes), strict=True):
                        x.append(y)
            return [np.concatenate(x) for x in out]
        return rows

    return map_batches(texts, start, "key long, first long, weight long, code long")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Rows (key, spans) for each text (key, text) with repeats.

    spans holds first and last window starts, possibly adjoining; a window that
    starts there also starts somewhere else.
    """
    texts = docs.withColumn("wanted", F.lit(None).cast("array<struct<first:long,last:long,weight:long>>"))
    known, used = [], []
    for share in PARTS:
        pieces = stored(_stretches(texts, length, int(share * length)), BATCH)
        discard(*used)
        whole = pieces.groupBy("file", "whole").agg(
            F.sum("weight").alias("times"), F.max("again").alias("again"),
            F.min(F.struct("key", "first", "last", "weight")).alias("one"))
        files = stored(whole.groupBy("file").agg(F.sum("times").alias("n"), F.count(F.lit(1)).alias("different"), F.max("again").alias("inner"))
                       .filter("n > 1 OR inner > 0"))
        whole = stored(attach(whole, files, "file", "inner"))
        known.append(stored(attach(pieces.filter("weight = 1"), whole.filter("times > 1").select("file", "whole"), ["file", "whole"], "inner")
                            .select("key", "first", "last")))
        wanted = stored(whole.filter("different > 1 OR inner > 0")
                        .select("one.key", F.struct("one.first", "one.last", F.least("times", F.lit(2)).alias("weight")).alias("span"))
                        .groupBy("key").agg(F.collect_list("span").alias("wanted")))
        discard(pieces, files, whole)
        texts, used = attach(docs, wanted, "key", "inner").select("key", "text", "wanted"), [wanted]
    windows = stored(_windows(texts, length), BATCH)
    again = stored(windows.groupBy("code").agg(F.sum("weight").alias("n")).filter("n > 1").select("code"))
    known.append(stored(attach(windows.filter("weight = 1"), again, "code", "inner").selectExpr("key", "first", "first AS last")))
    discard(windows, again, *used)
    return reduce(DataFrame.unionByName, known).groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))


def covered(size: int, spans: list, length: int) -> np.ndarray:
    """Edges of the maximal runs of bytes that windows starting in the spans cover: begin, end, begin, end, ..."""
    change = np.zeros(size + 1, np.int64)
    for span in spans:
        change[span["first"]] += 1
        change[span["last"] + length] -= 1
    inside = np.concatenate(([False], np.cumsum(change[:-1]) > 0, [False]))
    return np.flatnonzero(inside[1:] != inside[:-1])


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text_or_empty(text_col).alias("text"),
                       F.col(f"`{id_col}`").alias("id"))
    return rows.select("row", "text", F.xxhash64("id", "text").alias("key"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """docs without the bytes that repeated windows cover; rows, columns and their order stay.

    A character that loses part of its bytes goes as a whole. A null text stays
    null. Rows that repeat an id and text repeat each other and lose all of
    their text from 400 bytes on.
    """
    keyed = _keyed(docs, id_col, text_col).withColumns({
        "row": F.struct(*[F.col(f"row.`{c}`") for c in docs.columns if c != text_col]), "given": F.col(f"row.`{text_col}`").isNotNull()})
    spans = stored(repeated_spans(keyed.select("key", "text"), length))

    def start():
        def cut(rows, given, texts, spans):
            out = []
            for text, found in zip(texts, spans, strict=True):
                if found.as_py() is None:
                    out.append(text.as_py())
                    continue
                data = text.as_py().encode()
                edges = [0, *covered(len(data), found.as_py(), length).tolist(), len(data)]
                out.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode(errors="ignore"))
            return [rows, given, out]
        return cut

    row = keyed.schema["row"].dataType.simpleString()
    # Stored here, so that the size of the batches does not depend on who writes the result.
    left = stored(map_batches(attach(keyed, spans, "key").select("row", "given", "text", "spans"), start,
                              f"row {row}, given boolean, text string"), BATCH)
    return left.select(*[F.when(F.col("given"), F.col("text")).alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])


def repeat_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Rows (id, n_bytes, n_removed, n_spans, kept_sha256), one for each row of docs; a null text counts as empty."""
    keyed = _keyed(docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")), "id", "text")
    spans = stored(repeated_spans(keyed.select("key", "text"), length))

    def start():
        def report(ids, texts, spans):
            out = []
            for text, found in zip(texts, spans, strict=True):
                data = text.as_py().encode()
                edges = covered(len(data), found.as_py() or [], length).tolist() if found.as_py() else []
                edges = [0, *edges, len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                out.append((len(data), len(data) - len(kept), len(edges) // 2 - 1, sha256(kept).hexdigest()))
            return [ids, *(zip(*out, strict=True) if out else [[]] * 4)]
        return report

    return map_batches(attach(keyed, spans, "key").select("row.id", "text", "spans"), start,
                       f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages of 400 bytes leaves of every document."""
    return repeat_report(read_table(spark, folder, "documents"))
