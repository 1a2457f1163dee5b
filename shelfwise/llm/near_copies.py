"""Near copies by a chosen-path set similarity join.

A document is the set of its five-word shingles. Each of several independent
trees sends it down from the root: a node picks one or two min-wise hash
functions, and the document goes to the child of its smallest shingle under
each. Similar sets keep choosing the same children. Small nodes are compared
exhaustively by signatures; larger ones branch on.

The result is groups of linked documents, so no list of all similar pairs is
ever made. All documents of a node are first compared with one of them, which
settles most of a large group of copies at once. A node counts as small if few
of its documents are unsettled; these are compared with all others, and a
comparison returns only as many links as connect what it found.

The groups found by signatures are a superset of the true ones. Each is then
split by comparing the full sets within it.
"""

from __future__ import annotations

from functools import reduce
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import attach, map_batches, read_table, stored, text_or_empty, type_of
from shelfwise.llm.components import components, connecting_links
from shelfwise.llm.hashing import U, mix, word_shingles

SHINGLE = 5
SIMILARITY = 75  # per cent of the union
TREES = 12
HASHES = 64  # min-wise hash functions to choose from
LEAF = 2048  # most unsettled documents of a node that is compared exhaustively
BLOCK = 512  # documents of a node or group that one comparison takes
LIKELY = 33  # equal values of 64 that make a pair a candidate; at a similarity of 0.75 fewer occur once in 100,000

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=U)) | U(1)


def shingles(text: str) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles; of fewer words, one hash of them all."""
    return word_shingles(text, SHINGLE)


def signature(found: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each hash function."""
    lowest = np.full(HASHES, ~U(0), U)
    for k in range(0, len(found), 4096):
        lowest = np.minimum(lowest, (found[k:k + 4096, None] * _FACTORS).min(0))
    return (lowest >> U(20)).astype(np.uint32)


def _describe(docs: DataFrame) -> DataFrame:
    """Of each text: n_shingles, a digest of the set and its signature (null if the set is empty)."""
    def start():
        def describe(ids, texts):
            n, digests, signatures = [], [], []
            for text in texts:
                found = shingles(text.as_py())
                n.append(len(found))
                digests.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                signatures.append(signature(found).tobytes() if len(found) else None)
            return [ids, n, digests, signatures]
        return describe

    return map_batches(docs, start, f"id {type_of(docs, 'id')}, n_shingles long, set binary, signature binary")


def _matrix(signatures, kind: type = np.uint16) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), kind).reshape(-1, HASHES)


def _choose(node: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and children. The second child of a third of the nodes makes 1/0.75 choices on average."""
    rows = np.arange(len(node))
    first = mix(node + U(1)) % U(HASHES)
    second = (first + U(1) + mix(node + U(2)) % U(HASHES - 1)) % U(HASHES)
    also = mix(node + U(3)) % U(3) == 0
    rows, of = np.concatenate((rows, rows[also])), np.concatenate((first, second[also]))
    return rows, mix(node[rows] * U(3) + mix(of << U(32) | values[rows, of.astype(int)].astype(U)))


def _branch(members: DataFrame, roots: int = 0) -> DataFrame:
    """(node, id, signature) in the children that members (node, id, signature) choose.

    With roots, documents (id, signature) enter as many new trees. Their children
    depend on all 32 bits of a value; from there on signatures have 16.
    """
    def start():
        def branch(*columns):
            ids, signatures = columns[-2:]
            if roots:
                values = _matrix(signatures, np.uint32)
                at = np.repeat(np.arange(len(values)), roots)
                node = np.tile(mix(np.arange(roots, dtype=U) + U(77)), len(values))
            else:
                values = _matrix(signatures)
                at, node = np.arange(len(values)), np.asarray(columns[0]).view(U)
            rows, children = _choose(node, values[at])
            short = [x.tobytes() for x in values.astype(np.uint16)]
            return [children.view(np.int64), ids.take(at[rows]), [short[i] for i in at[rows]]]
        return branch

    return map_batches(members, start, f"node long, id {type_of(members, 'id')}, signature binary")


def _settle(nodes: DataFrame) -> DataFrame:
    """Members of nodes of two or more, with the node's first document, and settled, true if they are like it.

    Most nodes hold one document. They are found by counting node numbers alone,
    so the signatures in them are never dealt out.
    """
    kind = type_of(nodes, "id")
    shared = stored(nodes.groupBy("node").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"))
    nodes = stored(attach(nodes, shared, "node", "inner"))
    firsts = stored(nodes.groupBy("node").agg(F.min(F.struct("id", "signature")).alias("first")).selectExpr("node", "first.id AS first", "first.signature AS like"))

    def start():
        def compare(node, ids, signatures, size, first, like):
            return [node, ids, signatures, size, first, (_matrix(signatures) == _matrix(like)).sum(1) >= LIKELY]
        return compare

    return stored(map_batches(attach(nodes, firsts, "node", "inner").select("node", "id", "signature", "size", "first", "like"),
                              start, f"node long, id {kind}, signature binary, size long, first {kind}, settled boolean"))


def _in_blocks(members: DataFrame, key: str, value: str, similar) -> DataFrame:
    """Links between the unsettled documents of a group and all its documents.

    members: key, id, value, size and settled. similar(values, others) yields
    the indices of values similar to each other.
    """
    kind = type_of(members, "id")
    blocks = members.withColumn("block", F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / BLOCK)))
    # One list keeps ids, values and flags aligned.
    blocks = stored(blocks.groupBy(key, "block").agg(
        F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("id", value, "settled"))).alias("every"))
        .withColumn("few", F.filter("every", lambda x: ~x["settled"])))
    several = blocks.filter(F.col("size") > BLOCK)
    pairs = blocks.filter(F.col("size") <= BLOCK).select("every", "few").unionByName(
        several.select(key, "every").join(several.filter("size(few) > 0").select(key, "few"), key).select("every", "few"))

    def start():
        def compare(ids, values, others, other_values):
            a, b = [], []
            for x, p, y, q in zip(ids.to_pylist(), values, others.to_pylist(), other_values, strict=True):
                for out, found in zip((a, b), connecting_links(x, y, similar(p.values, q.values)), strict=True):
                    out += found
            return [a, b]
        return compare

    return map_batches(pairs.filter("size(few) > 0").selectExpr("every.id AS p", f"every.{value} AS q", "few.id AS r", f"few.{value} AS s"),
                       start, f"a {kind}, b {kind}")


def _similar_signatures(values, others):
    values = _matrix(values)
    for other in _matrix(others):
        yield np.flatnonzero((values == other).sum(1) >= LIKELY)


def _similar_sets(values, others):
    sets = [np.frombuffer(x.as_py(), U) for x in values]
    sizes = np.array([len(x) for x in sets])
    entries, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(entries, kind="stable")
    entries, owner = entries[order], owner[order]
    for other in others:
        other = np.frombuffer(other.as_py(), U)
        low, high = np.searchsorted(entries, other), np.searchsorted(entries, other, "right")
        length = high - low
        at = np.arange(length.sum()) + np.repeat(low - np.cumsum(length) + length, length)
        both = np.bincount(owner[at], minlength=len(sets))
        yield np.flatnonzero(100 * both >= SIMILARITY * (sizes + len(other) - both))


def _likely_links(signatures: DataFrame) -> DataFrame:
    """Links (a, b) that connect all documents (id, signature) whose signatures meet and agree in some tree."""
    links, nodes = [], _branch(signatures, roots=TREES)
    while True:
        members = _settle(nodes)
        links.append(members.filter("settled AND id > first").selectExpr("first AS a", "id AS b"))
        open_nodes = stored(members.filter("NOT settled").groupBy("node").agg(F.count(F.lit(1)).alias("unsettled")))
        members = attach(members, open_nodes, "node", "inner")
        links.append(stored(_in_blocks(members.filter(F.col("unsettled") <= LEAF), "node", "signature", _similar_signatures)))
        large = members.filter(F.col("unsettled") > LEAF)
        if open_nodes.filter(F.col("unsettled") > LEAF).isEmpty():
            return reduce(DataFrame.unionByName, links)
        nodes = _branch(large.select("node", "id", "signature"))


def _confirm(groups: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) that connect the documents (id, component, size) whose full sets are similar enough."""
    kind = type_of(groups, "id")

    def sets():
        return lambda ids, components, size, texts: [ids, components, size, [shingles(t.as_py()).tobytes() for t in texts]]

    full = stored(map_batches(attach(docs, groups, "id", "inner").select("id", "component", "size", "text"), sets,
                              f"id {kind}, component {kind}, size long, set binary").filter("length(set) > 0"))

    def start():
        def with_first(first, ids, x, y):
            near = [bool(len(next(_similar_sets([p], [q])))) for p, q in zip(x, y, strict=True)]
            return [first.filter(near), ids.filter(near)]
        return with_first

    large = full.filter(F.col("size") > BLOCK)
    first = stored(large.filter("id = component").selectExpr("component", "set AS first"))
    star = stored(map_batches(attach(large, first, "component", "inner").select("component", "id", "first", "set"),
                              start, f"a {kind}, b {kind}"))
    full = attach(full, star.select(F.col("b").alias("id"), F.lit(True).alias("settled")).distinct(), "id")
    rest = _in_blocks(full.withColumn("settled", F.coalesce("settled", F.lit(False))), "component", "set", _similar_sets)
    return star.filter("a < b").unionByName(rest)


def find_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, n_shingles, component_id, kept), one for each row of docs.

    Documents are linked if their shingle sets share at least 75 % of their
    union. The component is the smallest id that links lead to; only that
    document is kept. A null or empty text has no shingles and no links. A row
    with a null id has no links either, a null component and is kept. Rows that
    repeat an id are one document, whose links are those of all its texts.
    """
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), text_or_empty(text_col).alias("text"))
    described = stored(_describe(docs))

    # Documents with equal sets enter the trees once, as the one with the smallest id.
    equal = described.filter("id IS NOT NULL AND n_shingles > 0").groupBy("set").agg(
        F.min("id").alias("id"), F.first("signature").alias("signature"), F.count(F.lit(1)).alias("n"))
    equal = stored(equal)
    likely = stored(components(_likely_links(equal.select("id", "signature"))))
    groups = stored(components(_confirm(likely, docs)).drop("size"))

    same = equal.filter("n > 1").select("set", F.col("id").alias("first"))
    found = attach(described.select("id", "n_shingles", "set"), stored(same), "set").withColumn("first", F.coalesce("first", "id"))
    found = attach(found, groups.withColumnRenamed("id", "first"), "first")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "first"))
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of docs that stay when only one document of each group of near copies does."""
    gone = stored(find_near_copies(docs, id_col, text_col).filter("NOT kept").select(F.col(id_col).alias("_gone"), F.lit(True).alias("_drop")).distinct())
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col(f"`{id_col}`").alias("_gone"))
    return attach(rows, gone, "_gone").filter("_drop IS NULL").select("_row.*")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document."""
    return find_near_copies(read_table(spark, folder, "documents"))
