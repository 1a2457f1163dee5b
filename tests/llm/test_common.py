"""Intermediate tables: what is stored, and what is left on disk."""

from pathlib import Path

from pyspark.sql import functions as F

from shelfwise.llm.common import BATCH, BATCH_BYTES, REMOVE_SHUFFLES, discard, map_batches, stored


def test_stored_tables_leave_no_shuffle_files_or_settings(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def shuffles():
        return {p.name for folder in folders for p in Path(folder).rglob("shuffle_*.data")}

    before, batch = shuffles(), spark.conf.get(BATCH_BYTES, None)
    table = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), 1 << 20)
    assert shuffles() <= before
    assert spark.conf.get(REMOVE_SHUFFLES, None) is None and spark.conf.get(BATCH_BYTES, None) == batch
    assert table.agg(F.sum("count")).first()[0] == 1000
    path = Path(table.inputFiles()[0].removeprefix("file:")).parent
    discard(table)
    assert not path.exists()


def test_python_gets_batches_of_bounded_size(spark):
    def size():
        return lambda texts: [[texts.nbytes]]

    rows = spark.range(0, 200, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    sizes = [r.n for r in stored(map_batches(rows, size, "n long")).collect()]
    assert sum(sizes) >= 200 * 100_000 and max(sizes) <= BATCH + 200_000
