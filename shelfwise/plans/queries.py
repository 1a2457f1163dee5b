"""Named queries: each takes (spark, folder of raw inputs) and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Read-only
analytics assemble silver and gold lazily from the raw folder; jobs that
publish tables write under the session's shared folder (spark.checkpoint.dir),
in namespaces named after the input folder so two inputs never mix.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import abc as A
from shelfwise.operators import counting as CO
from shelfwise.operators import elasticity as EL
from shelfwise.operators import forecast as FC
from shelfwise.operators import promotions as P
from shelfwise.operators import purchasing as PU
from shelfwise.operators import quality as Q
from shelfwise.operators import reconciliation as RC
from shelfwise.operators import replenishment as R
from shelfwise.operators import reports as RP
from shelfwise.operators import sketches as SK
from shelfwise.operators import stock as ST
from shelfwise.plans import jobs as J
from shelfwise.plans.replenish import DEFAULT_AS_OF, Replenishment
from shelfwise.plans.warehouse import Warehouse
from shelfwise.session import shared_dir
from shelfwise.sources.catalog import Layers
from shelfwise.sources.raw import delivery_state, raw_path, read_raw_folder

_warehouses: dict[tuple, tuple[tuple, Warehouse]] = {}


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The assembled warehouse of a raw folder, built anew when a file in the folder has changed.

    Each table is stored on first use, movements by month, so the queries of one
    application share one deduplication and pricing pass and read only the
    columns and months they need.
    """
    key, state = (spark.sparkContext.applicationId, folder.rstrip("/")), delivery_state(spark, folder)
    if key not in _warehouses or _warehouses[key][0] != state:
        root, tag = workspace(spark, folder)
        _warehouses[key] = state, Warehouse.from_folder(spark, folder, Layers(spark, root, f"_{tag}"))
    return _warehouses[key][1]


def _tag(folder: str) -> str:
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:10]


def workspace(spark: SparkSession, folder: str) -> tuple[str, str]:
    """(root folder, namespace suffix) for tables written from this input folder."""
    tag = _tag(folder)
    return f"{shared_dir(spark)}/shelfwise/{tag}", tag


def _published(spark: SparkSession, folder: str, attribute: str, layer: str, table: str) -> DataFrame:
    """A table of the warehouse, which SQL users can read by name from then on."""
    w = warehouse(spark, folder)
    df = getattr(w, attribute)
    w.layers.publish_table(layer, table)
    return df


# ----------------------------------------------------------- raw and silver

def raw_ingest(spark: SparkSession, folder: str) -> DataFrame:
    root, tag = workspace(spark, folder)
    return J.raw_ingest(spark, folder, root, f"raw_{tag}")


def transaction_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    root, tag = workspace(spark, folder)
    raw = read_raw_folder(spark, folder)["inventory_transactions"]
    return J.merge_latest_versions(spark, raw, root, f"raw_{tag}")


def silver_suppliers(spark, folder):
    return _published(spark, folder, "silver_suppliers", "silver", "suppliers")


def supplier_rejects(spark, folder):
    return _published(spark, folder, "supplier_rejects", "silver", "supplier_rejects")


def silver_products(spark, folder):
    return _published(spark, folder, "silver_products", "silver", "products")


def silver_discounts(spark, folder):
    return _published(spark, folder, "silver_discounts", "silver", "discounts")


def discount_rejects(spark, folder):
    return _published(spark, folder, "discount_rejects", "silver", "discount_rejects")


def silver_calendar(spark, folder):
    return _published(spark, folder, "silver_calendar", "silver", "calendar")


def silver_transactions(spark, folder):
    return _published(spark, folder, "silver_transactions", "silver", "transactions")


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    root, tag = workspace(spark, folder)
    return J.silver_refresh(spark, read_raw_folder(spark, folder), root, f"silver_{tag}")


# --------------------------------------------------------------------- gold

def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    root, tag = workspace(spark, folder)
    silver = warehouse(spark, folder).silver_tables()
    return J.gold_refresh(spark, silver, root, f"gold_{tag}")


def dim_supplier(spark, folder):
    return _published(spark, folder, "dim_supplier", "gold", "dim_supplier")


def dim_product(spark, folder):
    return _published(spark, folder, "dim_product", "gold", "dim_product")


def dim_date(spark, folder):
    return _published(spark, folder, "dim_date", "gold", "dim_date")


def dim_time(spark, folder):
    return _published(spark, folder, "dim_time", "gold", "dim_time")


def dim_warehouse(spark, folder):
    return _published(spark, folder, "dim_warehouse", "gold", "dim_warehouse")


def fact_inventory_daily(spark, folder):
    return _published(spark, folder, "fact", "gold", "fact_inventory_daily")


def fact_inventory_undated(spark, folder):
    return _published(spark, folder, "fact_undated", "gold", "fact_inventory_undated")


def fact_load_rejects(spark, folder):
    return _published(spark, folder, "fact_load_rejects", "gold", "fact_load_rejects")


# ------------------------------------------------------------------ quality

def check_primary_keys(spark, folder):
    w = warehouse(spark, folder)
    return Q.check_primary_keys({n: getattr(w, n) for n in Q.PRIMARY_KEYS})


def check_foreign_keys(spark, folder):
    w = warehouse(spark, folder)
    return Q.check_foreign_keys(w.dim_supplier, w.dim_product, w.dim_date, w.dim_time, w.fact)


def check_columns(spark, folder):
    w = warehouse(spark, folder)
    return Q.check_columns({"dim_supplier": w.dim_supplier, "dim_product": w.dim_product,
                            "dim_date": w.dim_date, "dim_time": w.dim_time, "fact_inventory_daily": w.fact})


def id_conflicts(spark, folder):
    w = warehouse(spark, folder)
    return Q.id_conflicts(w.silver_products, w.silver_suppliers)


def overlapping_promotions(spark, folder):
    return Q.overlapping_promotions(warehouse(spark, folder).silver_discounts)


def late_transactions(spark, folder):
    return Q.late_transactions(warehouse(spark, folder).latest_transactions, late_after_days=1)


def transaction_corrections(spark, folder):
    return Q.transaction_corrections(warehouse(spark, folder).raw["inventory_transactions"])


def raw_duplicate_report(spark, folder):
    return Q.raw_duplicate_report(warehouse(spark, folder).raw)


def load_reconciliation(spark, folder):
    w = warehouse(spark, folder)
    return RC.load_reconciliation(w.raw["inventory_transactions"], w.silver_transactions, w.dim_product, w.dim_date, w.dim_time, w.fact)


def month_close_restatement(spark, folder):
    w = warehouse(spark, folder)
    return RC.month_close_restatement(w.raw["inventory_transactions"], w.silver_products, w.silver_discounts)


# ---------------------------------------------------------------- analytics

def abc_classification(spark, folder):
    w = warehouse(spark, folder)
    return A.abc_classification(w.fact, w.dim_product)


def abc_by_category(spark, folder):
    w = warehouse(spark, folder)
    return A.abc_by_category(w.fact, w.dim_product)


def top_products_per_category(spark, folder):
    w = warehouse(spark, folder)
    return A.top_products_per_category(w.fact, w.dim_product, k=10)


def daily_product_sales(spark, folder):
    w = warehouse(spark, folder)
    return w.daily_sales


def discount_leakage(spark, folder):
    w = warehouse(spark, folder)
    return P.discount_leakage(w.daily_sales, w.dim_product)


def discount_leakage_exact(spark, folder):
    w = warehouse(spark, folder)
    return P.discount_leakage(w.daily_sales, w.dim_product, exact=True)


def promotion_impact(spark, folder):
    w = warehouse(spark, folder)
    return P.promotion_impact(w.daily_sales, w.dim_product)


def promotion_impact_exact(spark, folder):
    w = warehouse(spark, folder)
    return P.promotion_impact(w.daily_sales, w.dim_product, exact=True)


def promotion_performance_by_promo(spark, folder):
    w = warehouse(spark, folder)
    return P.promotion_performance_by_promo(w.fact, w.daily_sales)


def discount_revenue_forgone(spark, folder):
    w = warehouse(spark, folder)
    return P.discount_revenue_forgone(w.fact, w.dim_product, w.dim_date)


def category_monthly_revenue(spark, folder):
    w = warehouse(spark, folder)
    return RP.category_monthly_revenue(w.fact, w.dim_product, w.dim_date)


def revenue_cube(spark, folder):
    w = warehouse(spark, folder)
    return RP.revenue_cube(w.fact, w.dim_product, w.dim_date)


def time_slot_mix(spark, folder):
    w = warehouse(spark, folder)
    return RP.time_slot_mix(w.fact, w.dim_product, w.dim_time)


def analytics_views(spark, folder):
    w = warehouse(spark, folder)
    return J.analytics_views(spark, w, w.layers)


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    root, tag = workspace(spark, folder)
    return J.warehouse_build(spark, read_raw_folder(spark, folder), f"{root}/whole", f"_whole_{tag}")


def price_elasticity(spark, folder):
    w = warehouse(spark, folder)
    return EL.price_elasticity(w.silver_transactions, w.silver_products, w.silver_discounts, w.silver_calendar, DEFAULT_AS_OF,
                               keep=lambda df: w.keep(df, "reports", "price_levels"))


# --------------------------------------------------------------- purchasing

def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(PU.ORDER_SCHEMA).parquet(raw_path(folder, "purchase_orders"))


def silver_purchase_orders(spark, folder):
    w, orders = warehouse(spark, folder), _orders(spark, folder)
    w.keep(PU.purchase_order_rejects(orders), "silver", "purchase_order_rejects")
    lines = w.keep(PU.silver_purchase_orders(orders), "silver", "purchase_orders")
    for table in ("purchase_order_rejects", "purchase_orders"):
        w.layers.publish_table("silver", table)
    return lines


def supplier_delivery_performance(spark, folder):
    lines = PU.silver_purchase_orders(_orders(spark, folder))
    return PU.supplier_delivery_performance(lines, warehouse(spark, folder).silver_suppliers, DEFAULT_AS_OF)


def goods_receipt_matching(spark, folder):
    return PU.match_receipts(PU.silver_purchase_orders(_orders(spark, folder)), warehouse(spark, folder).silver_transactions)


# ------------------------------------------------------------- stock counts

def _counts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(CO.COUNT_SCHEMA).parquet(raw_path(folder, "stock_counts"))


def silver_stock_counts(spark, folder):
    w, counts = warehouse(spark, folder), _counts(spark, folder)
    w.keep(CO.stock_count_rejects(counts), "silver", "stock_count_rejects")
    kept = w.keep(CO.silver_stock_counts(counts), "silver", "stock_counts")
    for table in ("stock_count_rejects", "stock_counts"):
        w.layers.publish_table("silver", table)
    return kept


def warehouse_stock_on_hand(spark, folder):
    return CO.warehouse_stock_on_hand(CO.silver_stock_counts(_counts(spark, folder)), warehouse(spark, folder).silver_transactions, DEFAULT_AS_OF)


def stock_transfer_plan(spark, folder):
    return CO.plan_transfers(warehouse_stock_on_hand(spark, folder), warehouse(spark, folder).silver_transactions, DEFAULT_AS_OF)


def stock_loss_audit(spark, folder):
    w = warehouse(spark, folder)
    return CO.stock_loss_audit(CO.silver_stock_counts(_counts(spark, folder)), w.silver_transactions, w.silver_products)


# -------------------------------------------------------------------- stock

def running_stock(spark, folder):
    w = warehouse(spark, folder)
    return ST.running_stock(w.fact, w.dim_product, w.dim_date)


def opening_stock(spark, folder):
    w = warehouse(spark, folder)
    return ST.opening_stock(w.fact, days=w.stock_days)


def adjusted_stock(spark, folder):
    w = warehouse(spark, folder)
    return ST.adjusted_stock(w.fact, w.dim_product, w.dim_date, days=w.stock_days)


def monthly_turnover(spark, folder):
    w = warehouse(spark, folder)
    return ST.monthly_turnover(w.fact, w.dim_product, w.dim_date, days=w.stock_days)


# Spot-check parameters: the busiest product's catalog name and a summer month.
SPOT_CHECK = {"product_name": "Hollow Oak AA Batteries 500g", "year": 2025, "month_name": "June"}


def product_month_flow(spark, folder):
    w = warehouse(spark, folder)
    return ST.product_month_flow(w.fact_by_month, w.dim_product, w.dim_date, **SPOT_CHECK)


def current_stock(spark, folder):
    w = warehouse(spark, folder)
    return ST.current_stock(w.fact, w.dim_product, DEFAULT_AS_OF, days=w.stock_days)


def daily_stock_snapshot(spark, folder):
    w = warehouse(spark, folder)
    return ST.daily_stock_snapshot(w.fact, w.dim_date, DEFAULT_AS_OF, days=w.stock_days)


def stockout_days(spark, folder):
    return ST.stockout_days(daily_stock_snapshot(spark, folder))


def running_stock_by_warehouse(spark, folder):
    w = warehouse(spark, folder)
    return ST.running_stock_by_warehouse(w.fact, w.dim_date)


def dead_stock(spark, folder):
    w = warehouse(spark, folder)
    return ST.dead_stock(w.fact, w.dim_product, w.dim_date, DEFAULT_AS_OF, idle_days=90, days=w.stock_days)


def stock_value_at_cost(spark, folder):
    w = warehouse(spark, folder)
    return ST.stock_value_at_cost(w.fact, w.dim_product, DEFAULT_AS_OF, days=w.stock_days)


def warehouse_daily_flow(spark, folder):
    w = warehouse(spark, folder)
    return ST.warehouse_daily_flow(w.fact, w.dim_date)


# ----------------------------------------------------------------- forecast

def _plan(spark, folder) -> Replenishment:
    """The plan that belongs to the current delivery; it lives as long as that delivery's warehouse."""
    w = warehouse(spark, folder)
    if not hasattr(w, "replenishment"):
        w.replenishment = Replenishment(w, DEFAULT_AS_OF)
    return w.replenishment


def daily_master(spark, folder):
    return _plan(spark, folder).master


def seasonality_index(spark, folder):
    return FC.seasonality_index(_plan(spark, folder).master)


def festival_multiplier(spark, folder):
    return FC.festival_multiplier(_plan(spark, folder).master)


def weekend_multiplier(spark, folder):
    return FC.weekend_multiplier(_plan(spark, folder).master)


def moving_average_demand(spark, folder):
    return FC.moving_average_demand(_plan(spark, folder).master)


def demand_variability(spark, folder):
    return FC.demand_variability(_plan(spark, folder).master)


def demand_forecast(spark, folder):
    return _plan(spark, folder).forecast


def festival_uplift_by_category(spark, folder):
    return RP.festival_uplift_by_category(_plan(spark, folder).master)


def abc_priority(spark, folder):
    return _plan(spark, folder).priority


def reorder_cadence(spark, folder):
    return _plan(spark, folder).cadence


def adjusted_demand(spark, folder):
    return _plan(spark, folder).adjusted


def reorder_plan(spark, folder):
    return _plan(spark, folder).plan


def replenishment_simulation(spark, folder):
    p = _plan(spark, folder)
    return R.simulate_replenishment(p.forecast, p.adjusted, p.plan)


def days_of_cover(spark, folder):
    p = _plan(spark, folder)
    return R.days_of_cover(p.current_stock, p.trailing)


def forecast_backtest(spark, folder):
    w = warehouse(spark, folder)
    return FC.forecast_backtest(w.fact, w.dim_product, w.dim_date, as_of="2025-11-30")


def reorder_plan_publish(spark, folder):
    root, _ = workspace(spark, folder)
    return J.publish_reorder_plan(_plan(spark, folder).plan, f"{root}/reorder_plan", period="2026-01")


def approx_daily_demand_quantiles(spark, folder):
    return SK.approx_daily_demand_quantiles(_plan(spark, folder).master)


def approx_distinct_products_per_warehouse(spark, folder):
    w = warehouse(spark, folder)
    return SK.approx_distinct_products_per_warehouse(w.fact, w.dim_date)


def approx_top_products(spark, folder):
    return SK.approx_top_products(warehouse(spark, folder).fact, phi=0.01, eps=0.002)


def abc_xyz_classification(spark, folder):
    p = _plan(spark, folder)
    return R.abc_xyz_classification(p.master, p.priority)
