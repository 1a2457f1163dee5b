"""Stored layers: months, records that cover all tables, and what a later session finds. All rows are made up."""

import contextlib
import io
import tempfile

import pytest
from helpers import day, product, raw_tables, supplier, txn
from pyspark.sql import functions as F

from shelfwise.operators import stock as ST
from shelfwise.plans import jobs as J
from shelfwise.plans import queries as Q
from shelfwise.plans.warehouse import Warehouse
from shelfwise.sources.catalog import Layers, open_layers, published


def delivery(spark, units):
    return raw_tables(spark, products_bronze=[product("A"), product("B")], suppliers_bronze=[supplier()], inventory_transactions=[
        txn(1, "A", "2025-01-10", qty_in=90), txn(2, "A", "2025-02-10", qty_out=units), txn(3, "B", "2025-02-11", qty_out=1, wh=None)])


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="run-")


def test_whole_load_is_read_by_name_in_a_later_session(spark, root):
    first = rows(J.warehouse_build(spark, delivery(spark, 5), root, "_whole"))
    assert len(first) == 25 and ("gold", "fact_inventory_undated", "table", 3) in first
    assert rows(J.warehouse_build(spark, delivery(spark, 5), root, "_whole")) == first
    later = spark.newSession()
    assert dict(later.sql("SELECT product_name, total_revenue FROM analytics_whole.v_abc_product").collect())["Item A"] == 50
    J.warehouse_build(spark, delivery(spark, 7), root, "_whole")
    open_layers(later, root)
    assert dict(later.sql("SELECT product_name, total_revenue FROM analytics_whole.v_abc_product").collect())["Item A"] == 70


def test_a_forgetful_catalog_is_filled_again(spark, root):
    J.warehouse_build(spark, delivery(spark, 5), root, "_again")
    # what the end of an application does to a catalog in memory
    spark.sql("DROP VIEW analytics_again.v_monthly_turnover")
    for table in ("reports_again.monthly_turnover", "gold_again.fact_inventory_daily"):
        spark.sql(f"DROP TABLE {table}")
    open_layers(spark, root)
    assert spark.table("analytics_again.v_monthly_turnover").count() == 3
    assert spark.table("gold_again.fact_inventory_daily").count() == 3


def test_a_stopped_load_changes_nothing(spark, root):
    J.warehouse_build(spark, delivery(spark, 5), root, "_stop")
    before, fact = published(spark, root), rows(spark.table("gold_stop.fact_inventory_daily"))
    broken = delivery(spark, 9)
    # a delivery that cannot be read to its end, made up for the test
    broken["festivals"] = broken["date_dim"].select(F.col("date").alias("date_value"), F.raise_error(F.lit("stop")).cast("string").alias("festival_name"))
    with pytest.raises(Exception, match="stop"):
        J.warehouse_build(spark, broken, root, "_stop")
    assert published(spark, root) == before
    open_layers(spark, root)
    assert rows(spark.table("gold_stop.fact_inventory_daily")) == fact


def test_reports_on_one_month_read_only_its_files(spark, root):
    w = Warehouse(spark, delivery(spark, 5), Layers(spark, root, "_month"))
    report = ST.product_month_flow(w.fact_by_month, w.dim_product, w.dim_date, "Item A", 2025, "February")
    assert rows(report) == [(0, 5)]
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        report.explain()
    assert "dynamicpruning" in text.getvalue()
    files = w.fact_by_month.filter("month = 202502").select(F.input_file_name().alias("f")).distinct().collect()
    assert files and all("month=202502" in r.f for r in files)


def test_plan_follows_a_changed_delivery(spark, tmp_path):
    def deliver(units):
        for name, df in delivery(spark, units).items():
            df.write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        sold = Q.daily_master(spark, str(tmp_path)).filter(F.col("date_value") == F.lit(day("2025-02-10")))
        return sold.agg(F.max("demand")).first()[0], {r.product_key for r in Q.reorder_plan(spark, str(tmp_path)).collect()}

    assert deliver(1) == (1, {1, 2})
    assert deliver(50) == (50, {1, 2})
