"""Joins of large tables to dimension-sized tables.

A side is broadcast only after its size has been measured: one small
aggregate job counts its rows and sums the byte length of its strings and lists
(other columns count at their fixed width). Under both bounds the side is
broadcast; otherwise the join is left to a shuffle, where adaptive execution
splits partitions of hot keys (spark.sql.adaptive.skewJoin).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper bounds on a side that may be copied to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024

# Rows that a task can sort or group in its share of memory.
ROWS_PER_TASK = 500_000

_sizes: dict[tuple, tuple[int, int]] = {}


def _fixed_width(t: T.DataType) -> int:
    if isinstance(t, (T.BooleanType, T.ByteType)):
        return 1
    if isinstance(t, (T.IntegerType, T.DateType, T.FloatType, T.ShortType)):
        return 4
    if isinstance(t, T.DecimalType):
        return 16
    if isinstance(t, T.StructType):
        return sum(_fixed_width(f.dataType) for f in t)
    return 8


def table_size(df: DataFrame) -> tuple[int, int]:
    """(rows, approximate bytes) of df, measured once per plan within an application."""
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash())
    if key not in _sizes:
        fields = df.schema.fields
        strings = [f.name for f in fields if isinstance(f.dataType, (T.StringType, T.BinaryType))]
        fixed = sum(_fixed_width(f.dataType) for f in fields if f.name not in strings)
        aggs = [F.count(F.lit(1)).alias("rows")]
        aggs += [F.coalesce(F.sum(F.octet_length(F.col(f"`{c}`"))), F.lit(0)).alias(f"s{i}")
                 for i, c in enumerate(strings)]
        lists = [f for f in fields if isinstance(f.dataType, T.ArrayType)]
        aggs += [F.coalesce(F.sum(F.size(F.col(f"`{f.name}`"))), F.lit(0)).alias(f"a{i}") for i, f in enumerate(lists)]
        row = df.agg(*aggs).first()
        rows = row["rows"]
        text = sum(row[f"s{i}"] for i in range(len(strings)))
        text += sum(row[f"a{i}"] * _fixed_width(f.dataType.elementType) for i, f in enumerate(lists))
        _sizes[key] = (rows, rows * (fixed + 8 * len(strings)) + text)
    return _sizes[key]


def row_count(df: DataFrame) -> int:
    """Row count of df, measured once per plan within an application."""
    return table_size(df)[0]


def bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
            max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """df with a broadcast hint if its measured rows and bytes are under the bounds."""
    rows, size = table_size(df)
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Join big to a dimension-sized table, broadcasting it when its measured size allows."""
    return big.join(bounded(small, max_rows, max_bytes), on=on, how=how)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """df dealt out by keys to as many tasks as it takes for each to hold its rows in memory.

    For movements that are sorted or grouped next. The size of files and compressed
    partitions, by which Spark deals out work otherwise, says little about
    rows: a task may get ten million of them and write most to disk while it sorts.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
    return df.repartition(parts, *keys)
