"""Jobs that write: reruns give the same tables, merges are order-free, publishing replaces one period."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from helpers import raw_tables, txn

from shelfwise.operators import silver as S
from shelfwise.plans import jobs as J
from shelfwise.plans.warehouse import Warehouse
from shelfwise.sources.raw import RAW_SCHEMAS, SchemaMismatch, read_raw, read_raw_folder


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_silver_and_gold_refresh_twice_give_same_tables(spark, data_dir):
    root = tempfile.mkdtemp(prefix="run-")
    raw = read_raw_folder(spark, f"{data_dir}/sf0.001")
    c1 = J.silver_refresh(spark, raw, root, "silver_t").collect()
    silver1 = {n: df.collect() for n, df in J.stored_silver(spark, "silver_t").items()}
    c2 = J.silver_refresh(spark, raw, root, "silver_t").collect()
    silver2 = J.stored_silver(spark, "silver_t")
    assert sorted(c1) == sorted(c2)
    for n, rows in silver1.items():
        assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, silver2[n].collect()), key=repr)
    g1 = sorted(J.gold_refresh(spark, silver2, root, "gold_t").collect())
    fact1 = J.stored_gold(spark, "gold_t").fact.collect()
    g2 = sorted(J.gold_refresh(spark, silver2, root, "gold_t").collect())
    gold = J.stored_gold(spark, "gold_t")
    assert g1 == g2
    assert sorted(map(tuple, fact1), key=repr) == sorted(map(tuple, gold.fact.collect()), key=repr)
    counts = dict((r.count_name, r.row_count) for r in g2)
    assert counts["gold_fact_rows"] == gold.fact.count()
    assert spark.table("gold_t.check_foreign_keys").where("orphan_rows > 0").count() == 0


def test_gold_tables_equal_the_lazy_warehouse(spark, data_dir):
    root = tempfile.mkdtemp(prefix="run-")
    w = Warehouse.from_folder(spark, f"{data_dir}/sf0.001")
    J.gold_refresh(spark, w.silver_tables(), root, "gold_lazy_cmp")
    g = J.stored_gold(spark, "gold_lazy_cmp")
    for name in ["dim_supplier", "dim_product", "dim_date", "dim_time", "dim_warehouse"]:
        assert _same(getattr(g, name), getattr(w, name)), name
    assert _same(g.fact, w.fact)


def test_latest_version_merge_is_order_free_and_replay_safe(spark):
    rows = [txn(1, "SKU1", "2025-03-01", qty_out=5, recorded="2025-03-01 10:00:00"),
            txn(1, "SKU1", "2025-03-01", qty_out=7, recorded="2025-03-09 10:00:00"),
            txn(2, "SKU2", "2025-03-02", qty_out=1, recorded="2025-03-02 10:00:00"),
            txn(2, "SKU2", "2025-03-02", qty_out=1, recorded="2025-03-02 10:00:00")]
    early = raw_tables(spark, inventory_transactions=[rows[0], rows[2]])["inventory_transactions"]
    late = raw_tables(spark, inventory_transactions=[rows[1], rows[3]])["inventory_transactions"]
    root = tempfile.mkdtemp(prefix="run-")
    J.merge_latest_versions(spark, late, root, "raw_merge_t")
    J.merge_latest_versions(spark, early, root, "raw_merge_t")
    stored = J.merge_latest_versions(spark, late, root, "raw_merge_t")
    every = raw_tables(spark, inventory_transactions=rows)["inventory_transactions"]
    assert _same(stored, S.latest_versions(every))
    assert {r.txn_id: r.outflow_qty for r in stored.collect()} == {1: 7, 2: 1}


def test_publishing_a_period_keeps_other_periods(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "plans")
    jan = spark.createDataFrame([(1, 5), (2, 0)], "product_key int, order_qty bigint")
    feb = spark.createDataFrame([(1, 9)], "product_key int, order_qty bigint")
    J.publish_reorder_plan(jan, path, "2026-01")
    J.publish_reorder_plan(feb, path, "2026-02")
    again = J.publish_reorder_plan(jan.where("product_key = 1"), path, "2026-01")
    assert sorted((r.product_key, r.order_qty) for r in again.collect()) == [(1, 5)]
    stored = spark.read.parquet(path)
    assert sorted((r.period, r.product_key) for r in stored.collect()) == [("2026-01", 1), ("2026-02", 1)]


def test_csv_ingest_reads_declared_types_and_fails_fast(spark):
    d = tempfile.mkdtemp(prefix="run-")
    good = os.path.join(d, "suppliers.csv")
    with open(good, "w") as fh:
        fh.write("supplier_id,supplier_name,lead_time_days,reliability_flag\nSUP0000001,Larkspur,5,High\n")
    df = read_raw(spark, good, "suppliers_bronze", fmt="csv")
    assert df.schema == RAW_SCHEMAS["suppliers_bronze"] and df.first().lead_time_days == 5
    bad = os.path.join(d, "suppliers_bad.csv")
    with open(bad, "w") as fh:
        fh.write("supplier_id,supplier_name,lead_time_days,reliability_flag\nSUP0000001,Larkspur,five,High\n")
    with pytest.raises(Exception):
        read_raw(spark, bad, "suppliers_bronze", fmt="csv").collect()


def test_parquet_with_wrong_types_is_refused(spark):
    d = os.path.join(tempfile.mkdtemp(prefix="run-"), "suppliers_bronze.parquet")
    spark.createDataFrame([("SUP1", "n", "5", "High")],
                          "supplier_id string, supplier_name string, lead_time_days string, "
                          "reliability_flag string").write.parquet(d)
    with pytest.raises(SchemaMismatch):
        read_raw(spark, d, "suppliers_bronze")


def test_bucketed_merge_over_the_sample_equals_latest_versions(spark, data_dir):
    src = read_raw_folder(spark, f"{data_dir}/sf0.001")["inventory_transactions"]
    first = src.where(F.col("recorded_at") < F.lit("2025-07-01").cast("timestamp"))
    second = src.where(~(F.col("recorded_at") < F.lit("2025-07-01").cast("timestamp")))
    root = tempfile.mkdtemp(prefix="run-")
    J.merge_latest_versions(spark, second, root, "raw_bucket_t", buckets=8)
    J.merge_latest_versions(spark, first, root, "raw_bucket_t", buckets=8)
    stored = J.merge_latest_versions(spark, second, root, "raw_bucket_t", buckets=8)
    assert _same(stored, S.latest_versions(src))
    assert stored.count() == src.select("txn_id").distinct().count()


def test_failed_publish_leaves_previous_version_readable(spark):
    from shelfwise.sources.catalog import publish
    root = tempfile.mkdtemp(prefix="run-")
    good = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    publish(spark, good, "publish_t", "t", root)
    # a write that fails part-way (made up for the test: every row raises)
    broken = good.select("k", F.when(F.col("k") > 0, F.raise_error(F.lit("stop"))).cast("string").alias("v"))
    with pytest.raises(Exception):
        publish(spark, broken, "publish_t", "t", root)
    assert sorted(map(tuple, spark.table("publish_t.t").collect())) == [(1, "a"), (2, "b")]
