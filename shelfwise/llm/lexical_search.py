"""Ranked lexical search, term at a time, with a limit on accumulators.

An item's terms are looked up rarest first. The first terms open an
accumulator for every document they occur in. Once the terms still to come
could not lift a new document to the kth best partial score, no more are
opened; those that exist go on to be updated and end with exact scores.

Every task ranks its own part of the documents and keeps its best ones for
each item. Spark merges these.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import nsmallest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import arrow_schema, ascii_lower, map_batches, read_table, stored, text_or_empty, to_batch, type_of

# A term is a run of ASCII letters and digits and of characters beyond ASCII.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
BEST = 20
ITEM_BYTES = 32 << 20  # characters of items that one pass over the documents looks up


def terms(text: str | None) -> list[str]:
    return TERM.findall(ascii_lower(text or ""))


def weight(documents: int, holding: int) -> int:
    """Weight of a term by the number of documents and of those that hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _postings(docs: DataFrame, numbers: dict[str, int]) -> DataFrame:
    """Of each text with a term: id, its number of terms, and the numbers and frequencies of those looked up."""
    def start():
        def look_up(ids, texts):
            length, found, times = [], [], []
            for text in texts:
                words = terms(text.as_py())
                here = Counter(map(numbers.get, words))
                here.pop(None, None)
                length.append(len(words))
                found.append(list(here))
                times.append(list(here.values()))
            return [ids, length, found, times]
        return look_up

    return map_batches(docs, start, f"id {type_of(docs, 'id')}, length long, terms array<int>, times array<int>").filter("length > 0")


class Block:
    """Postings of some documents, which are numbered in the order of their ids."""

    def __init__(self, batch: pa.RecordBatch, documents: int, length: int):
        batch = batch.take(pc.sort_indices(batch["id"]))
        self.ids, self.size = batch["id"], batch.num_rows
        term = pc.list_flatten(batch["terms"]).to_numpy(zero_copy_only=False)
        doc = pc.list_parent_indices(batch["terms"]).to_numpy(zero_copy_only=False)
        times = pc.list_flatten(batch["times"]).to_numpy(zero_copy_only=False).astype(np.int64)
        norm = 75 + 25 * batch["length"].to_numpy(zero_copy_only=False) * documents // length
        order = np.argsort(term, kind="stable")
        self._term, self._doc, times = term[order], doc[order], times[order]
        self._part = 1_000_000_000 * times // (1000 * times + 12 * norm[self._doc])

    def term(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that hold a term, ascending, and what it adds to their scores before weighting."""
        low, high = np.searchsorted(self._term, (number, number + 1))
        return self._doc[low:high], self._part[low:high]

    def best(self, item: list[tuple[int, int]], k: int, floor: int = 0) -> list[tuple[int, object]]:
        """(negative score, id) of the k best documents; scores below the floor may be left out.

        item: number and factor of each term, rarest first.
        """
        lists = [(doc, part * factor) for (doc, part), factor in ((self.term(t), f) for t, f in item) if len(doc) and factor]
        # the most that the terms from each one on can add
        ahead = np.cumsum([0] + [part.max() for _, part in reversed(lists)])[::-1]
        score, open_to_new = np.zeros(self.size, np.int64), True
        for (doc, part), rest in zip(lists, ahead[1:], strict=True):
            if open_to_new:
                score[doc] += part
                held = np.flatnonzero(score)
                least = max(floor, np.partition(score[held], -k)[-k] if len(held) >= k else 0)
                open_to_new = rest >= least
            else:
                at = np.minimum(np.searchsorted(doc, held), len(doc) - 1)
                hit = doc[at] == held
                score[held[hit]] += part[at[hit]]
        held = np.flatnonzero(score)
        if len(held) > k:
            held = held[score[held] >= np.partition(score[held], -k)[-k]]
        held = held[np.argsort(-score[held], kind="stable")][:k]
        return list(zip((-score[held]).tolist(), self.ids.take(held).to_pylist(), strict=True))


def _rank(docs: DataFrame, items: list[tuple], k: int) -> DataFrame:
    """Rows (item, id, score): the best documents of each part of docs, the k best overall among them."""
    wanted = [(item, Counter(terms(text))) for item, text in items]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*(counts for _, counts in wanted))))}
    index = stored(_postings(docs, numbers))
    documents, length = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # at most one row a term
    rarest_first = [sorted(((numbers[t], n * weight(documents, holding[numbers[t]])) for t, n in counts.items() if numbers[t] in holding),
                           key=lambda x: (holding[x[0]], x[0])) for _, counts in wanted]
    schema = f"item int, id {type_of(docs, 'id')}, score long"
    fields = arrow_schema(docs.sparkSession, schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in rarest_first]
        for batch in batches:
            block = Block(batch, documents, length)
            for i, item in enumerate(rarest_first):
                floor = -best[i][-1][0] if len(best[i]) == k else 0
                best[i] = nsmallest(k, best[i] + block.best(item, k, floor))
        rows = [(i, doc, -score) for i, found in enumerate(best) for score, doc in found]
        if rows:
            yield to_batch(list(zip(*rows, strict=True)), fields)

    return index.filter("id IS NOT NULL").mapInArrow(search, schema)


def search(docs: DataFrame, items: DataFrame, k: int = BEST, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Rows (item, rank, id, score): the k documents that score highest for each item, equal scores by id.

    Only scores above 0 count, so an item may have fewer rows, or none if its
    text is null or shares no term with any document. Item rows that share an
    id are one item with the terms of all. Documents that repeat an id are
    ranked one by one; those with a null id count in the statistics but are not
    ranked. Items may be many: each pass over the documents takes a bounded part.
    """
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), text_or_empty(text_col).alias("text"))
    items = items.select(F.col(f"`{item_col}`").alias("item"), text_or_empty(item_text_col).alias("text"))
    size = items.agg(F.sum(F.char_length("text") + 16)).first()[0] or 0
    passes = size // ITEM_BYTES + 1
    parts = []
    for n in range(passes):
        texts: dict = {}
        for item, text in items.filter(F.pmod(F.xxhash64("item"), F.lit(passes)) == n).collect():
            texts[item] = f"{texts[item]} {text}" if item in texts else text
        names = docs.sparkSession.createDataFrame([(i, item) for i, item in enumerate(texts)], f"item int, name {type_of(items, 'item')}")
        best = Window.partitionBy("item").orderBy(F.desc("score"), "id")
        found = stored(_rank(docs, list(texts.items()), k)).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        parts.append(found.join(F.broadcast(names), "item").select(F.col("name").alias(item_col), "rank", F.col("id").alias(id_col), "score"))
    return reduce(DataFrame.unionByName, parts)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents most like each benchmark item, to find those that contain or paraphrase it."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
