"""Similarity join of documents on word trigrams, with adaptive multi-match prefixes.

A document is its set of trigrams, put in one global order, rarest first. Two
sets that are similar enough share a trigram within short prefixes of both,
and k trigrams within prefixes that are k - 1 longer. Each document picks its k
by the candidates that it expects to meet: where many others share its prefix,
a longer prefix and more matches leave fewer of them to compare.

Matches only say which documents to compare. Candidates that are connected
form a group, and full sets are compared within groups: first with one central
document, which settles most of a large group of near copies, and then the
unsettled ones with all of similar size, block by block. No list of all
similar pairs is made, only of links that connect them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import arrow_schema, attach, map_batches, read_table, stored, text_or_empty, to_batch, type_of
from shelfwise.llm.components import components, connecting_links
from shelfwise.llm.hashing import U, word_shingles

SHINGLE = 3
SIMILARITY = 90  # per cent of the union
CELLS = 1 << 20  # of the table that estimates how many documents hold a trigram
CHUNK = 1 << 14
DEEPEST = 8  # most matches that a document asks for
CHANCE = 0.1  # other documents that hold a trigram of no marked frequency, on average
SPLIT = 4  # documents that share a trigram; a longer list is split by size
FEW = 32  # documents in the list of a trigram that is taken apart in pairs; those in a longer one form a group
BLOCK, BLOCK_BYTES = 1024, 4 << 20  # documents, and bytes of their sets, that are compared at once
PART = 4 << 20  # bytes of texts or sets that a task works on at once
BATCH = 4 * PART  # bytes of them that it is sent at once
STEP = 1.12  # ratio of the sizes that one level of sizes spans; similar sets lie in the same or the next level


def _describe(docs: DataFrame) -> DataFrame:
    """Of each text: n_shingles and a digest of the set, null if it is empty."""
    def start():
        def describe(ids, texts):
            sets = [word_shingles(t.as_py(), SHINGLE) for t in texts]
            return [ids, [len(s) for s in sets], [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]]
        return describe

    return map_batches(docs, start, f"id {type_of(docs, 'id')}, n_shingles long, set binary", PART)


def _cell(found: np.ndarray) -> np.ndarray:
    return (found >> U(44)).astype(np.int64)


def _frequencies(docs: DataFrame) -> np.ndarray:
    """By cell: how many documents hold a trigram of that cell, less the average cell. Its size is fixed."""
    schema = "chunk int, counts binary"
    fields = arrow_schema(docs.sparkSession, schema)

    def rows(total: np.ndarray, chunks) -> pa.RecordBatch:
        return to_batch([list(chunks), [part.tobytes() for part in total.reshape(-1, CHUNK)]], fields)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, held = np.zeros(CELLS, np.int64), [], 0
        for batch in batches:
            for text in batch["text"]:
                waiting.append(word_shingles(text.as_py(), SHINGLE))
                held += len(waiting[-1])
                if held > CELLS:
                    total += np.bincount(_cell(np.concatenate(waiting)), minlength=CELLS)
                    waiting, held = [], 0
        if waiting:
            total += np.bincount(_cell(np.concatenate(waiting)), minlength=CELLS)
        yield rows(total, range(CELLS // CHUNK))

    def add(chunk: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CHUNK, np.int64)
        for batch in batches:
            for counts in batch["counts"]:
                total += np.frombuffer(counts.as_buffer(), np.int64)
        yield rows(total, [chunk[0].as_py()])

    chunks = docs.select("text").mapInArrow(count, schema).groupBy("chunk").applyInArrow(add, schema).collect()
    total = np.zeros(CELLS, np.int64)
    for row in chunks:
        total[row.chunk * CHUNK:(row.chunk + 1) * CHUNK] = np.frombuffer(row.counts, np.int64)
    return np.maximum(total - int(total.mean()), 0)


def prefix(found: np.ndarray, frequencies: np.ndarray) -> tuple[np.ndarray, int]:
    """The prefix of a set of trigrams and the number of matches it takes to be a candidate."""
    n = len(found)
    needed = -(-SIMILARITY * n // 100)  # trigrams shared with any similar set, at least
    often = frequencies[_cell(found)]
    order = np.lexsort((found, often))
    matches = np.arange(1, min(DEEPEST, needed) + 1)
    met = np.cumsum(often[order] + CHANCE)[n - needed + matches - 1]
    # reading the lists of the prefix, and comparing those met often enough
    cost = matches + met + met / matches * (1 + n / 16)
    k = int(matches[np.argmin(cost)])
    return found[order[:n - needed + k]], k


def _prefixes(docs: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """Rows (id, size, shingle, matches) for the prefix of each text; size: that of its set."""
    table = docs.sparkSession.sparkContext.broadcast(frequencies.astype(np.int32 if frequencies.max() < 1 << 31 else np.int64))

    def start():
        def prefixes(ids, texts):
            sets = [word_shingles(t.as_py(), SHINGLE) for t in texts]
            parts = [prefix(found, table.value) if len(found) else (found, 0) for found in sets]
            row = np.repeat(np.arange(len(parts)), [len(tokens) for tokens, _ in parts])
            return [ids.take(pa.array(row)), np.array([len(s) for s in sets], np.int32)[row],
                    np.concatenate([tokens for tokens, _ in parts]).view(np.int64), np.array([k for _, k in parts], np.int32)[row]]
        return prefixes

    return map_batches(docs, start, f"id {type_of(docs, 'id')}, size int, shingle long, matches int", PART)


def _level(size: str) -> Column:
    return F.floor(F.log(size) / float(np.log(STEP)))


def _by_size(members: DataFrame) -> DataFrame:
    """members (shingle, level and others) with within: the lists by size into which that of a common trigram is split.

    The list of a level holds the documents of that level and of the one below. A
    document is entered only where it meets one that it does not meet in a lower list.
    """
    levels = members.groupBy("shingle", "level").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle").agg(
        F.collect_list("level").alias("held"), F.collect_list(F.when(F.col("n") > 1, F.col("level"))).alias("several"))
    held = lambda level: F.array_contains("held", level)
    own = F.when(F.array_contains("several", F.col("level")) | held(F.col("level") - 1), F.col("level"))
    above = F.when(held(F.col("level") + 1), F.col("level") + 1)
    return attach(members, stored(levels), "shingle", "inner").withColumn("within", F.explode(F.array_compact(F.array(own, above)))).drop("held", "several")


def _candidates(prefixes: DataFrame) -> DataFrame:
    """Rows (id, component, shared): groups of documents connected by matches, and how many trigrams each shares."""
    lists = stored(prefixes.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    members = stored(attach(prefixes, lists, "shingle", "inner").withColumn("level", _level("size")))
    few = members.filter(F.col("n") <= SPLIT).withColumn("within", F.lit(None).cast("long"))
    many = _by_size(members.filter(F.col("n") > SPLIT))
    split = stored(many.groupBy("shingle", "within").agg(F.count(F.lit(1)).alias("here"), F.min("id").alias("first")).filter("here > 1"))
    many = stored(attach(many, split, ["shingle", "within"], "inner"))
    few = few.unionByName(many.filter(F.col("here") <= FEW).select(*few.columns))
    many = many.filter(F.col("here") > FEW)

    # Matches within the lists that are still long are not counted, so fewer others are asked for.
    uncounted = stored(many.groupBy("id").agg(F.count_distinct("shingle").alias("uncounted")))
    each = members.groupBy("id").agg(F.count(F.lit(1)).alias("shared"), F.max("size").alias("size"), F.max("level").alias("level"), F.max("matches").alias("matches"))
    each = stored(attach(each, uncounted, "id").withColumn("matches", F.greatest(F.col("matches") - F.coalesce("uncounted", F.lit(0)), F.lit(1))))
    few = attach(few.select("id", "shingle", "within"), each, "id")
    # Near copies share many trigrams, so the same list comes up for each of these and is taken apart once.
    few = few.groupBy("shingle", "within").agg(F.sort_array(F.collect_set(F.struct("id", "size", "level", "matches"))).alias("docs"))
    few = few.groupBy("docs", "within").agg(F.count(F.lit(1)).alias("times"))
    pairs = few.select("times", "within", "docs", F.posexplode("docs").alias("at", "b"))
    pairs = pairs.select("times", "within", "b", F.explode(F.slice("docs", F.lit(1), F.col("at"))).alias("a"))
    # two documents of one level meet in two of the split lists and count in one
    pairs = pairs.filter((F.least("a.size", "b.size") * 100 >= F.greatest("a.size", "b.size") * SIMILARITY)
                         & (F.col("within").isNull() | (F.col("within") == F.greatest("a.level", "b.level"))))
    pairs = (pairs.groupBy(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
             .agg(F.sum("times").alias("times"), F.min(F.least("a.matches", "b.matches")).alias("matches")).filter("times >= matches").select("a", "b"))
    long = many.filter(F.col("id") > F.col("first")).select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    return stored(attach(components(stored(pairs.unionByName(long))).drop("size"), each.select("id", "shared"), "id"))


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each left set with each right one."""
    def marks(sets, columns):
        entries, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.minimum(np.searchsorted(columns, entries), len(columns) - 1)
        hit = columns[at] == entries
        out = np.zeros((len(sets), len(columns)), np.float32)
        out[row[hit], at[hit]] = 1
        return out

    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    out = np.zeros((len(left), len(right)), np.float32)
    for k in range(0, len(both), 4096):
        out += marks(left, both[k:k + 4096]) @ marks(right, both[k:k + 4096]).T
    return out.astype(np.int64)


def similar(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Whether each left set is similar enough to each right one."""
    both = overlaps(left, right)
    union = np.array([[len(s)] for s in left]) + np.array([len(s) for s in right]) - both
    return 100 * both >= SIMILARITY * union


def _sets(column) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), U) for x in column]


def _links(groups: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) that connect the similar documents of each group."""
    kind, name = type_of(groups, "id"), type_of(groups, "component")

    def sets():
        def of_batch(ids, component, shared, texts):
            found = [word_shingles(t.as_py(), SHINGLE) for t in texts]
            return [ids, component, shared, [len(f) for f in found], [f.tobytes() for f in found]]
        return of_batch

    full = stored(map_batches(attach(docs, groups, "id", "inner").select("id", "component", "shared", "text"), sets,
                              f"id {kind}, component {name}, shared long, n long, set binary", PART).filter("n > 0"), BATCH)
    central = stored(full.groupBy("component").agg(F.max_by(F.struct("id", "set"), "shared").alias("c")).selectExpr("component", "c.id AS first", "c.set AS like"))

    def with_central():
        def of_batch(ids, component, n, found, first, like):
            return [ids, component, n, found, first, [bool(similar([x], [y])[0, 0]) for x, y in zip(_sets(found), _sets(like), strict=True)]]
        return of_batch

    judged = stored(map_batches(attach(full, central, "component", "inner").select("id", "component", "n", "set", "first", "like"), with_central,
                                f"id {kind}, component {name}, n long, set binary, first {kind}, settled boolean", PART), BATCH)
    star = judged.filter("settled AND id != first").select(F.least("first", "id").alias("a"), F.greatest("first", "id").alias("b"))

    open_groups = stored(judged.filter("NOT settled").select("component").distinct())
    rest = attach(judged, open_groups, "component", "inner").withColumn("level", _level("n"))
    levels = stored(rest.groupBy("component", "level").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n") * 8 / BLOCK_BYTES)).cast("int").alias("blocks")))
    rest = attach(rest, levels, ["component", "level"], "inner").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    block = ["component", "level", "block"]
    every = rest.groupBy(*block).agg(F.collect_list(F.struct("id", "set")).alias("every"))
    few = rest.filter("NOT settled").groupBy(*block).agg(F.collect_list(F.struct("id", "set")).alias("few"))
    # each unsettled block goes to every block of its level and the two beside it
    few = few.select("component", F.explode(F.array(*(F.col("level") + d for d in (-1, 0, 1)))).alias("level"), "few")
    few = attach(few, levels, ["component", "level"], "inner").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def start():
        def compare(left, left_sets, right, right_sets):
            a, b = [], []
            for x, p, y, q in zip(left.to_pylist(), left_sets, right.to_pylist(), right_sets, strict=True):
                hits = similar(_sets(p.values), _sets(q.values))
                for out, found in zip((a, b), connecting_links(x, y, map(np.flatnonzero, hits.T)), strict=True):
                    out += found
            return [a, b]
        return compare

    pairs = every.join(few, block).filter("size(every) > 1 OR size(few) > 1 OR every[0].id != few[0].id").selectExpr("every.id AS p", "every.set AS q", "few.id AS r", "few.set AS s")
    return star.unionByName(map_batches(pairs, start, f"a {kind}, b {kind}", PART))


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, n_shingles, component_id), one for each row of docs.

    Documents are linked if they share at least 90 % of the union of their
    trigrams; component_id is the smallest id that links lead to. A text of one
    or two words has its whole sequence as its only shingle; a null or empty
    one has none and no links. Rows that repeat an id are one document, linked
    by any of its texts. A row with a null id has no links and a null component.
    """
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), text_or_empty(text_col).alias("text"))
    described = stored(_describe(docs), BATCH)
    named = described.filter("id IS NOT NULL AND n_shingles > 0")

    # Equal sets are compared once, as the document with the smallest id.
    equal = stored(named.groupBy("set").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")))
    distinct = attach(docs, stored(equal.select(F.col("first").alias("id")).distinct()), "id", "inner")
    groups = _candidates(stored(_prefixes(distinct, _frequencies(distinct)), BATCH))
    links = stored(_links(groups, docs), batch_bytes=BATCH)

    copies = stored(equal.filter("n > 1").select("set", "first"))
    found = stored(attach(described, copies, "set").select("id", "n_shingles", F.coalesce("first", "id").alias("first")))
    several = found.filter("id IS NOT NULL").groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.collect_set("first").alias("firsts")).filter("n > 1")
    several = several.select(F.col("id").alias("b"), F.explode("firsts").alias("a")).filter("a != b").select("a", "b")
    joined = stored(components(links.unionByName(several)).select(F.col("id").alias("first"), "component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "first"))
    return attach(found, joined, "first").select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document under a trigram similarity of 0.9."""
    return join_similar(read_table(spark, folder, "documents"))
