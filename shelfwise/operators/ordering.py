"""Global numbering and running totals that do not funnel all rows into one task.

A window with no partition (row_number() over the whole table, or a running
sum over all rows) runs in a single task. That is fine for a few million
rows; beyond a size bound the rows are range-partitioned on the order,
written once to the checkpoint folder so that partition membership is fixed,
and each partition adds an offset: the row count (or value total) of all
partitions before it. The offsets table has one row per partition, so its
broadcast is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.joins import row_count

# Inputs up to this many rows are ordered in one task.
SINGLE_TASK_ROWS = 2_000_000
# Target rows per range partition on the distributed path.
ROWS_PER_PARTITION = 1_000_000


def _ranged(df: DataFrame, order: list[Column], rows: int, rows_per_partition: int) -> DataFrame:
    """df range-partitioned and sorted on `order`, tagged with its partition, written once."""
    parts = max(2, -(-rows // rows_per_partition))
    s = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return s.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)


def _partition_offsets(ranged: DataFrame, measure: Column, name: str) -> DataFrame:
    """Per partition: total of `measure` over all earlier partitions."""
    totals = ranged.groupBy("_part").agg(F.sum(measure).alias("_t"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("_part", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias(name))


def number_rows(df: DataFrame, order: list[Column], name: str,
                single_task_rows: int = SINGLE_TASK_ROWS,
                rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Number rows 1, 2, 3, ... in the total order `order` (which must break all ties)."""
    rows = row_count(df)
    if rows <= single_task_rows:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    ranged = _ranged(df, order, rows, rows_per_partition)
    offsets = _partition_offsets(ranged, F.lit(1), "_before")
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    out = ranged.withColumn("_pos", within).join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_before") + F.col("_pos")).cast("int")).drop("_part", "_pos", "_before")


def running_total_desc(values: DataFrame, value: str, partition: list[str] | None = None,
                       single_task_rows: int = SINGLE_TASK_ROWS,
                       rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Add `_cum` = sum of `value` over rows whose value is >= this row's (ties share one total).

    With `partition` columns the total runs within each group, which is
    already distributed; without, large inputs take the range-partitioned path.
    Equal values always fall into one range partition, so ties stay together.
    """
    w = Window.orderBy(F.desc(value)) if not partition else Window.partitionBy(*partition).orderBy(F.desc(value))
    frame = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    if partition or row_count(values) <= single_task_rows:
        return values.withColumn("_cum", F.sum(value).over(frame))
    # one row per distinct value, then the range-partitioned running sum over those
    per_value = values.groupBy(value).agg(F.sum(value).alias("_vsum"))
    ranged = _ranged(per_value, [F.desc(value)], row_count(per_value), rows_per_partition)
    offsets = _partition_offsets(ranged, F.col("_vsum"), "_before")
    within = F.sum("_vsum").over(Window.partitionBy("_part").orderBy(F.desc(value))
                                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = (ranged.withColumn("_w", within).join(F.broadcast(offsets), "_part")
           .select(value, (F.col("_w") + F.col("_before")).alias("_cum")))
    return values.join(cum, on=value, how="left")
