"""Properties over the sample data: brute-force equivalents, bounds and invariances."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators import abc as A
from shelfwise.operators import forecast as FC
from shelfwise.operators import sketches as SK
from shelfwise.operators import stock as ST
from shelfwise.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return Warehouse.from_folder(spark, f"{data_dir}/sf0.001")


def test_running_stock_equals_single_window(wh):
    fact = wh.fact
    w = (Window.partitionBy("product_key")
         .orderBy(F.col("date_key"), F.col("time_key"), F.col("warehouse_id").asc_nulls_first(),
                  F.col("inflow_qty").desc(), F.col("outflow_qty"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    brute = fact.select("product_key", "date_key", "outflow_qty", "inflow_qty",
                        F.sum(F.col("inflow_qty") - F.col("outflow_qty")).over(w).cast("bigint").alias("raw_running_stock"))
    ours = ST.running_stock(fact, wh.dim_product, wh.dim_date).select(brute.columns)
    assert ours.exceptAll(brute).count() == 0 and brute.exceptAll(ours).count() == 0


def test_adjusted_stock_never_negative(wh):
    adj = ST.adjusted_stock(wh.fact, wh.dim_product, wh.dim_date)
    assert adj.where("adjusted_running_stock < 0").count() == 0


def test_results_survive_repartitioning(wh):
    a = A.abc_classification(wh.fact, wh.dim_product)
    b = A.abc_classification(wh.fact.repartition(7, "date_key"), wh.dim_product)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_trailing_stats_equal_window_values(wh):
    master = FC.daily_master(wh.fact, wh.dim_product, wh.dim_date, "2025-12-31")
    at = FC.trailing_stats_at(master, "2025-12-31")
    ma = FC.moving_average_demand(master).where("date_value = DATE'2025-12-31'")
    sd = (FC.demand_variability(master).where("date_value = DATE'2025-12-31'")
          .select("product_key", F.col("demand_std").alias("window_std")))
    joined = at.join(ma.drop("date_value"), "product_key").join(sd, "product_key")
    bad = joined.where((F.abs(F.col("base_demand") - F.col("moving_avg_demand")) > 1e-9)
                       | (F.abs(F.col("demand_std") - F.col("window_std")) > 1e-9))
    assert bad.count() == 0 and at.count() == wh.dim_product.count()


def test_quantiles_within_rank_bounds(wh):
    master = FC.daily_master(wh.fact, wh.dim_product, wh.dim_date, "2025-12-31")
    q = SK.approx_daily_demand_quantiles(master)
    j = master.join(q, "product_key")
    for col, p in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
        counts = j.groupBy("product_key", "day_count").agg(
            F.count(F.when(F.col("demand") <= F.col(col), 1)).alias("le"),
            F.count(F.when(F.col("demand") < F.col(col), 1)).alias("lt"))
        bad = counts.where((F.col("le") < (p - 0.01) * F.col("day_count"))
                           | (F.col("lt") > (p + 0.01) * F.col("day_count")))
        assert bad.count() == 0, col


def test_distinct_products_within_five_percent(wh):
    approx = SK.approx_distinct_products_per_warehouse(wh.fact, wh.dim_date)
    exact = (wh.fact.join(wh.dim_date.select("date_key", "month_number"), "date_key")
             .groupBy("warehouse_id", "month_number").agg(F.count_distinct("product_key").alias("exact")))
    # movements without a warehouse form their own group; compare it too
    approx = approx.fillna("-", subset=["warehouse_id"])
    exact = exact.fillna("-", subset=["warehouse_id"])
    j = approx.join(exact, ["warehouse_id", "month_number"], "full")
    assert j.where(F.col("exact").isNull() | F.col("approx_products").isNull()).count() == 0
    assert j.where(F.abs(F.col("approx_products") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_heavy_hitters_bounds(wh):
    hot = SK.approx_top_products(wh.fact, phi=0.01, eps=0.002)
    per = wh.fact.groupBy("product_key").agg(F.sum("outflow_qty").alias("units"))
    n = wh.fact.agg(F.sum("outflow_qty")).first()[0]
    must = {r.product_key for r in per.where(F.col("units") >= 0.01 * n).collect()}
    never = {r.product_key for r in per.where(F.col("units") < 0.008 * n).collect()}
    got = {r.product_key for r in hot.collect()}
    assert must <= got and not (got & never)


def test_revenue_totals_agree_across_reports(wh):
    from shelfwise.operators import promotions as P
    total = wh.fact.agg(F.sum("revenue")).first()[0]
    abc = A.abc_classification(wh.fact, wh.dim_product).agg(F.sum("total_revenue")).first()[0]
    daily = P.daily_product_sales(wh.fact, wh.dim_date).agg(F.sum("daily_revenue")).first()[0]
    assert total == abc == daily


def test_fact_rows_equal_resolved_transactions_times_matches(wh):
    """Each resolvable transaction yields (product versions) x max(1, covering promotions) rows."""
    t = wh.silver_transactions
    versions = wh.dim_product.groupBy("product_id").agg(F.count(F.lit(1)).alias("nv"))
    dates = wh.dim_date.select(F.col("date_value").alias("transaction_date"))
    slots = wh.dim_time.select("time_slot")
    ok = t.join(versions, "product_id").join(dates, "transaction_date").join(slots, "time_slot")
    d = wh.silver_discounts
    cover = ok.alias("t").join(
        d.alias("d"), (F.col("t.product_id") == F.col("d.product_id"))
        & F.col("t.transaction_date").between(F.col("d.discount_start_date"), F.col("d.discount_end_date")), "left")
    per_txn = cover.groupBy("t.txn_id", "t.nv").agg(F.count("d.discount_pct").alias("np"))
    expected = per_txn.agg(F.sum(F.col("nv") * F.greatest(F.col("np"), F.lit(1)))).first()[0]
    assert wh.fact.count() == expected


def test_stock_laws(wh):
    adj = ST.adjusted_stock(wh.fact, wh.dim_product, wh.dim_date)
    low = adj.groupBy("product_key", "opening_stock").agg(F.min("adjusted_running_stock").alias("m"))
    assert low.where("opening_stock > 0 AND m <> 0").count() == 0
    snap = ST.daily_stock_snapshot(wh.fact, wh.dim_date, "2025-12-31")
    assert snap.where("closing_stock < 0").count() == 0
