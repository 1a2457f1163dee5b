"""Broadcast only behind a measured size; otherwise a plain shuffle join."""

import contextlib
import io
import re

from pyspark.sql import functions as F
from helpers import product, raw_tables, supplier, txn, warehouse

from shelfwise.operators import joins, stock
from shelfwise.operators.joins import bounded, join_small, table_size
from shelfwise.operators.silver import latest_versions


def test_table_size_counts_rows_and_text_bytes(spark):
    df = spark.createDataFrame([("ab", 1), ("cdé", 2), (None, 3)], "s string, n int")
    rows, size = table_size(df)
    assert rows == 3 and size == 3 * (4 + 8) + 2 + 4


def test_over_the_bound_is_not_broadcast(spark):
    big = spark.range(1000).withColumn("k", F.col("id") % 10)
    small = spark.range(10).withColumnRenamed("id", "k").withColumn("x", F.lit("y"))
    hinted = big.join(bounded(small, max_rows=100), "k")
    plain = big.join(bounded(small, max_rows=5), "k")
    assert "strategy=broadcast" in _plans(hinted)
    assert "strategy=broadcast" not in _plans(plain)
    assert join_small(big, small, "k", max_bytes=1).count() == 1000


def _plans(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(extended=True)
    return buf.getvalue()


def test_tasks_that_sort_movements_get_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    movements = raw_tables(spark, inventory_transactions=[txn(i, "SKU1", "2025-03-01", qty_out=1) for i in range(200)])["inventory_transactions"]
    latest = latest_versions(movements)
    assert latest.rdd.getNumPartitions() == 20
    assert latest.count() == 200


def test_stock_is_kept_by_product_and_day_whatever_the_slots_and_warehouses(spark):
    w = warehouse(spark, products_bronze=[product("SKU1")], suppliers_bronze=[supplier()], inventory_transactions=[
        txn(1, "SKU1", "2025-03-01", qty_in=5, slot="MORNING"), txn(2, "SKU1", "2025-03-01", qty_out=9, slot="AFTERNOON", wh="WH-02"),
        txn(3, "SKU1", "2025-03-01", qty_in=2, slot="AFTERNOON", wh=None), txn(4, "SKU1", "2025-03-02", qty_out=1)])
    # slots are keyed in order of their names, and movements without a warehouse come first
    days = w.stock_days.orderBy("date_key").select("day_net", "offset", "low", "high", "opening_stock").collect()
    assert [tuple(d) for d in days] == [(-2, 0, -7, 2, 7), (-1, -2, -3, -3, 7)]


def test_no_task_groups_whole_files_of_movements_by_day(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    w = warehouse(spark, products_bronze=[product("SKU1")], suppliers_bronze=[supplier()])
    fact = spark.createDataFrame([(1, 20250301, k % 3, f"WH-{k % 5}", k % 7, 3) for k in range(200)],
                                 "product_key long, date_key int, time_key long, warehouse_id string, inflow_qty int, outflow_qty int")
    for report, times in ((stock.warehouse_daily_flow(fact, w.dim_date), 1), (stock.running_stock_by_warehouse(fact, w.dim_date), 1),
                          (stock.running_stock(fact, w.dim_product, w.dim_date), 2)):
        physical = _plans(report).split("== Physical Plan ==")[1]
        assert len(re.findall(r"hashpartitioning\(.*, 20\), REPARTITION_BY_NUM", physical)) == times
    flows = stock.warehouse_daily_flow(fact, w.dim_date).collect()
    assert sorted((r.warehouse_id, r.total_outflow, r.products_moved, r.movements) for r in flows) == [(f"WH-{k}", 120, 1, 40) for k in range(5)]
