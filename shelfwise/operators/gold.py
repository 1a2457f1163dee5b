"""The gold star schema: keyed dimensions and the transaction-grain fact.

Surrogate keys number distinct dimension rows from 1 in the order of their
natural columns, so a rebuild on the same silver data gives the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.joins import join_small
from shelfwise.operators.ordering import number_rows
from shelfwise.operators.silver import promotions_by_product, promotions_on


def surrogate_keys(df: DataFrame, order_by: list[Column], name: str) -> DataFrame:
    """Number rows 1, 2, 3, ... in the given total order.

    Dimension-sized input is numbered in one task; larger input is range
    partitioned and numbered with per-partition offsets (see ordering.py).
    """
    return number_rows(df, order_by, name)


def dim_supplier(silver_suppliers: DataFrame) -> DataFrame:
    """Distinct suppliers keyed in order of id, name, lead time and flag (nulls first)."""
    cols = ["supplier_id", "supplier_name", "lead_time_days", "reliability_flag"]
    d = silver_suppliers.select(*cols).distinct()
    d = surrogate_keys(d, [F.col(c).asc_nulls_first() for c in cols], "supplier_key")
    return d.select("supplier_key", *cols)


PRODUCT_COLUMNS = ["product_id", "product_name", "category", "status", "purchase_price",
                   "sell_price", "unit_margin", "margin_percentage", "supplier_key"]


def dim_product(silver_products: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """Products paired with every supplier version of their supplier id; unknown suppliers drop out."""
    sup = dim_supplier.select("supplier_id", "supplier_key")
    d = join_small(silver_products, sup, on="supplier_id", how="inner")
    d = d.select(*PRODUCT_COLUMNS).distinct()
    order = ["product_id", "supplier_key", "sell_price", "purchase_price", "product_name",
             "category", "status"]
    d = surrogate_keys(d, [F.col(c).asc_nulls_first() for c in order], "product_key")
    return d.select("product_key", *PRODUCT_COLUMNS)


def dim_date(silver_calendar: DataFrame) -> DataFrame:
    """Calendar rows keyed by yyyymmdd as an integer."""
    d = F.col("date_value")
    key = (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
    return silver_calendar.distinct().select(
        key.alias("date_key"), "date_value", "year", "month_number", "month_name",
        "day_of_week", "is_weekend", "is_festival", "festival_name")


def dim_time(silver_txns: DataFrame) -> DataFrame:
    """Distinct non-null time slots, keyed in slot order."""
    d = silver_txns.select("time_slot").where(F.col("time_slot").isNotNull()).distinct()
    return surrogate_keys(d, [F.col("time_slot")], "time_key").select("time_key", "time_slot")


def dim_warehouse(silver_txns: DataFrame) -> DataFrame:
    """Distinct non-null warehouses, keyed in id order."""
    d = silver_txns.select("warehouse_id").where(F.col("warehouse_id").isNotNull()).distinct()
    return surrogate_keys(d, [F.col("warehouse_id")], "warehouse_key").select("warehouse_key", "warehouse_id")


FACT_COLUMNS = ["product_key", "supplier_key", "date_key", "time_key", "warehouse_id",
                "inflow_qty", "outflow_qty", "revenue", "cost", "gross_profit", "discount_pct",
                "discount_start_date", "discount_end_date", "discount_duration_days"]


def _resolved(silver_txns: DataFrame, dim_product: DataFrame, dim_date: DataFrame,
              dim_time: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Transactions with product, supplier, date and time keys; unresolvable ones drop out."""
    t = silver_txns.select(
        "product_id", "transaction_date", "time_slot", "warehouse_id", "inflow_qty",
        "outflow_qty", "revenue", "cost", "gross_profit", *(keep or []))
    t = join_small(t, dim_product.select("product_id", "product_key", "supplier_key"), on="product_id")
    dates = dim_date.select(F.col("date_value").alias("transaction_date"), "date_key")
    t = join_small(t, dates, on="transaction_date")
    return join_small(t, dim_time.select("time_slot", "time_key"), on="time_slot")


def fact_inventory(silver_txns: DataFrame, dim_product: DataFrame, dim_date: DataFrame,
                   dim_time: DataFrame, silver_discounts: DataFrame,
                   keep: list[str] | None = None) -> DataFrame:
    """Transaction-grain fact with the promotions active on the day attached.

    One row per transaction, product version and promotion covering the
    date (0% and null promotion columns when none). Each transaction gets the
    promotions of its product by an equi-join and keeps those of its day.
    """
    t = _resolved(silver_txns, dim_product, dim_date, dim_time, keep)
    t = join_small(t, promotions_by_product(silver_discounts), on="product_id", how="left")
    f = t.withColumn("promotion", F.explode_outer(promotions_on("transaction_date"))).select("*", "promotion.*")
    f = f.withColumn("discount_pct", F.coalesce("discount_pct", F.lit(0).cast("decimal(5,2)")))
    return f.select(*FACT_COLUMNS, *(keep or []))


def fact_inventory_undated(silver_txns: DataFrame, dim_product: DataFrame, dim_date: DataFrame,
                           dim_time: DataFrame, silver_discounts: DataFrame) -> DataFrame:
    """Strict variant: every promotion of a product is attached on every date."""
    t = _resolved(silver_txns, dim_product, dim_date, dim_time)
    promos = silver_discounts.select("product_id", "discount_pct")
    f = join_small(t, promos, on="product_id", how="left")
    f = f.withColumn("discount_pct", F.coalesce("discount_pct", F.lit(0).cast("decimal(5,2)")))
    return f.select(*FACT_COLUMNS[:11])


def fact_load_rejects(silver_txns: DataFrame, dim_product: DataFrame, dim_date: DataFrame,
                      dim_time: DataFrame) -> DataFrame:
    """Silver transactions that produce no fact row, with the first reason."""
    known_products = dim_product.select("product_id").distinct().withColumn("_p", F.lit(True))
    known_dates = dim_date.select(F.col("date_value").alias("transaction_date")).distinct().withColumn("_d", F.lit(True))
    known_slots = dim_time.select("time_slot").distinct().withColumn("_t", F.lit(True))
    t = silver_txns.select("txn_id", "product_id", "transaction_date", "time_slot", "warehouse_id", "outflow_qty")
    t = join_small(t, known_products, on="product_id", how="left")
    t = join_small(t, known_dates, on="transaction_date", how="left")
    t = join_small(t, known_slots, on="time_slot", how="left")
    reason = (F.when(F.col("_p").isNull(), "UNKNOWN_PRODUCT")
              .when(F.col("_d").isNull(), "DATE_OUTSIDE_CALENDAR")
              .when(F.col("_t").isNull(), "NULL_TIME_SLOT"))
    return (t.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("txn_id", "product_id", "transaction_date", "time_slot", "warehouse_id",
                    "outflow_qty", "reason"))
