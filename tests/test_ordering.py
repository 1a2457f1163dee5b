"""The range-partitioned numbering and running totals equal the single-task windows."""

from decimal import Decimal as D

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators.ordering import number_rows, running_total_desc


def test_numbering_paths_agree(spark):
    df = spark.createDataFrame([(f"id{i % 97:03d}", i) for i in range(500)], "k string, v int")
    order = [F.col("k"), F.col("v")]
    one = number_rows(df, order, "n")
    many = number_rows(df, order, "n", single_task_rows=0, rows_per_partition=37)
    assert many.exceptAll(one).count() == 0 and one.exceptAll(many).count() == 0
    assert sorted(r.n for r in many.collect()) == list(range(1, 501))


def test_running_total_paths_agree_with_ties(spark):
    # many equal values, including a large block of zeros
    rows = [(i, D(str((i * 37) % 11 if i % 5 else 0))) for i in range(400)]
    df = spark.createDataFrame(rows, "k int, r decimal(28,2)")
    w = Window.orderBy(F.desc("r")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    brute = df.withColumn("_cum", F.sum("r").over(w))
    many = running_total_desc(df, "r", single_task_rows=0, rows_per_partition=3)
    assert many.select(brute.columns).exceptAll(brute).count() == 0
    assert brute.exceptAll(many.select(brute.columns)).count() == 0
