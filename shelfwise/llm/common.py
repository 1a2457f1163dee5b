"""Helpers shared by the text operators: reading tables, storing intermediate results, Arrow batches."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from uuid import uuid4
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import settings, shared_dir, ship_package

# A word is a run of characters other than ASCII white space.
WORD = re.compile(r"[^\x20\x09-\x0D]+")

BATCH = 4 << 20  # bytes of rows that a task sends to Python at once
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_UPPER = {ord("A") + i: ord("a") + i for i in range(26)}


def ascii_lower(text: str) -> str:
    """Lower-case A-Z only; every other character stays as it is."""
    return text.lower() if text.isascii() else text.translate(_UPPER)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file, from the given folder or the one that TOKENIZER_DIR names.

    Jobs send the content along with their functions, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _location(spark: SparkSession, path: str):
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def stored(df: DataFrame, batch_bytes: int = BATCH) -> DataFrame:
    """df written once, as a table in the shared checkpoint folder, and read from there.

    It cuts the lineage on storage that survives lost executors, fixes the rows
    that later steps see and gives the planner their true size. Shuffle files of
    the write go with its end, as nothing reads them again. The table goes
    when the application ends, or earlier by discard(). batch_bytes bounds the
    Arrow batches that Python functions get while it is written: both the JVM and
    the workers hold several copies of a batch.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/text-{uuid4().hex}"
    files, at = _location(spark, path)
    files.deleteOnExit(at)
    with settings(spark, {REMOVE_SHUFFLES: "true", BATCH_BYTES: str(batch_bytes)}):
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _paths[table] = path
    return table


_paths: WeakKeyDictionary = WeakKeyDictionary()


def discard(*tables: DataFrame) -> None:
    """Remove tables that stored() returned; nothing may read them any more."""
    for table in tables:
        files, at = _location(table.sparkSession, _paths.pop(table))
        files.delete(at, True)


def attach(rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "left") -> DataFrame:
    """Join a stored table, or columns and rows of one, to rows of any skew.

    The table is broadcast if its files are under 8 MB. Otherwise both sides are
    shuffled, and adaptive execution splits the partitions of hot keys.
    """
    folders = {f.rpartition("/")[0] for f in table.inputFiles()}
    if len(folders) == 1:
        files, at = _location(table.sparkSession, folders.pop())
        if files.getContentSummary(at).getLength() < 8 << 20:
            table = F.broadcast(table)
    return rows.join(table, on=on, how=how)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))


def arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    return spark.createDataFrame([], schema).toArrow().schema


def to_batch(columns: list, fields: pa.Schema) -> pa.RecordBatch:
    """A record batch of Arrow arrays and plain sequences, each in the type of its field."""
    return pa.RecordBatch.from_arrays(
        [x if isinstance(x, pa.Array) else pa.array(x, type=f.type) for x, f in zip(columns, fields, strict=True)],
        schema=fields)


def map_batches(df: DataFrame, start: Callable[[], Callable[..., list]], schema: str, part_bytes: int | None = None) -> DataFrame:
    """Apply a function to Arrow batches of df.

    start() runs once in each task and returns the function, which takes one
    Arrow array for each input column and returns one array or list for each
    output column. Rows out need not match rows in. With part_bytes, it gets at
    most about that much of a batch at once (one row at least), which bounds the
    memory for rows that are large.
    """
    ship_package(df.sparkSession)
    fields = arrow_schema(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for batch in batches:
            rows = max(1, batch.num_rows * part_bytes // max(1, batch.nbytes)) if part_bytes else max(1, batch.num_rows)
            for at in range(0, max(1, batch.num_rows), rows):
                yield to_batch(step(*batch.slice(at, rows).columns), fields)

    return df.mapInArrow(run, schema)


def type_of(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


class Memo(dict):
    """Cache of a function's values with a bounded number of entries; when full it starts afresh."""

    def __init__(self, of: Callable, limit: int = 300_000):
        super().__init__()
        self._of, self._limit = of, limit

    def __missing__(self, key):
        value = self._of(key)
        if len(self) >= self._limit:
            self.clear()
        self[key] = value
        return value
