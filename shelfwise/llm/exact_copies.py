"""Exact copies by progressive refinement.

Rows are first grouped by text length, then by a hash of the text's
beginning, and only rows that still share both with another row have their
whole text hashed. Shuffles carry lengths and hashes, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import attach, read_table, stored, text_or_empty

PREFIX = 256  # characters in the second step


def _decided(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each row of docs as the struct _row, with its decision beside it."""
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col(f"`{id_col}`").alias("_id"),
        text_or_empty(text_col).alias("_text"),
    ).withColumns({"_length": F.octet_length("_text"), "_start": F.xxhash64(F.substring("_text", 1, PREFIX))})

    # Both counts come from one pass: rows per length and beginning, then their sums per length.
    starts = rows.groupBy("_length", "_start").agg(F.count(F.lit(1)).alias("_n"))
    lengths = starts.groupBy("_length").agg(F.sum("_n").alias("_of_length")).filter("_of_length > 1")
    shared = stored(starts.filter("_n > 1").join(lengths, "_length", "left_semi")
                    .select("_length", "_start", F.lit(True).alias("_shared")))

    hashed = attach(rows, shared, ["_length", "_start"]).withColumn(
        "_hash", F.when(F.col("_shared"), F.unhex(F.sha2("_text", 256))))
    groups = stored(hashed.filter("_shared").groupBy("_hash")
                    .agg(F.count(F.lit(1)).alias("_size"), F.max("_id").alias("_keep")).filter("_size > 1"))

    single = F.col("_size").isNull()
    return attach(hashed, groups, "_hash").select(
        "_row", "_hash", F.when(single, F.col("_id")).otherwise(F.col("_keep")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        (single | F.col("_id").eqNullSafe(F.col("_keep"))).alias("kept"))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs with keep_id, group_size and kept; of equal texts the row with the largest id stays.

    A null text equals an empty one. Rows that repeat an id and its text are
    one document sent twice: they get the same decision and count separately in
    group_size. Among equal texts a null id counts as smaller than any other.
    Columns of docs with the names of the new ones are replaced.
    """
    new = ["keep_id", "group_size", "kept"]
    return _decided(docs, id_col, text_col).select(*[f"_row.`{c}`" for c in docs.columns if c not in new], *new)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of docs for each different text, that with the largest id, with the columns of docs."""
    kept = _decided(docs, id_col, text_col).filter("kept")
    repeated = kept.filter("group_size > 1").dropDuplicates(["_hash"])  # a row may have been sent twice
    return kept.filter("group_size = 1").unionByName(repeated).select("_row.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: the document that stays of its group of equal texts, and a digest of its text."""
    found = find_copies(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.sha2(text_or_empty("text"), 256).alias("text_sha256"))
