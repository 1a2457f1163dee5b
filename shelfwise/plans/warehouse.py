"""Assembly of the silver and gold layers from raw inputs.

A Warehouse holds the raw DataFrames and derives every silver and gold
table from them on first use. With a place to store them, each table is written
there once, movements by month, and read from there by all that follows, so
queries prune columns and months and nothing is computed twice. Without one,
nothing is computed until an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from shelfwise.operators import gold as G
from shelfwise.operators import promotions as P
from shelfwise.operators import silver as S
from shelfwise.operators import stock as ST
from shelfwise.sources.catalog import Layers, month_of, month_of_key
from shelfwise.sources.raw import read_raw_folder


class Warehouse:
    """Silver and gold tables derived from a dict of raw DataFrames, stored in layers if these are given."""

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], layers: Layers | None = None):
        self.spark = spark
        self.raw = raw
        self.layers = layers

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, layers: Layers | None = None) -> "Warehouse":
        return cls(spark, read_raw_folder(spark, folder), layers)

    def keep(self, df: DataFrame, layer: str, table: str, month: Column | None = None) -> DataFrame:
        """df, or a scan of it once it is stored; that has a month column if the table is stored by month."""
        if self.layers is not None:
            return self.layers.write(df, layer, table, month)
        return df if month is None else df.withColumn("month", month.cast("int"))

    # silver
    @cached_property
    def silver_suppliers(self) -> DataFrame:
        return self.keep(S.silver_suppliers(self.raw["suppliers_bronze"]), "silver", "suppliers")

    @cached_property
    def supplier_rejects(self) -> DataFrame:
        return self.keep(S.supplier_rejects(self.raw["suppliers_bronze"]), "silver", "supplier_rejects")

    @cached_property
    def silver_products(self) -> DataFrame:
        return self.keep(S.silver_products(self.raw["products_bronze"], self.raw["category_map"]), "silver", "products")

    @cached_property
    def silver_discounts(self) -> DataFrame:
        return self.keep(S.silver_discounts(self.raw["discounts_bronze"]), "silver", "discounts")

    @cached_property
    def discount_rejects(self) -> DataFrame:
        return self.keep(S.discount_rejects(self.raw["discounts_bronze"]), "silver", "discount_rejects")

    @cached_property
    def silver_calendar(self) -> DataFrame:
        return self.keep(S.silver_calendar(self.raw["date_dim"], self.raw["festivals"]), "silver", "calendar")

    @cached_property
    def latest_transactions(self) -> DataFrame:
        return S.latest_versions(self.raw["inventory_transactions"])

    @cached_property
    def silver_transactions(self) -> DataFrame:
        t = S.silver_transactions(self.raw["inventory_transactions"], self.silver_products, self.silver_discounts)
        return self.keep(t, "silver", "transactions", month_of("transaction_date")).select(*t.columns)

    def silver_tables(self) -> dict[str, DataFrame]:
        return {
            "suppliers": self.silver_suppliers,
            "supplier_rejects": self.supplier_rejects,
            "products": self.silver_products,
            "discounts": self.silver_discounts,
            "discount_rejects": self.discount_rejects,
            "calendar": self.silver_calendar,
            "transactions": self.silver_transactions,
        }

    # gold
    @cached_property
    def dim_supplier(self) -> DataFrame:
        return self.keep(G.dim_supplier(self.silver_suppliers), "gold", "dim_supplier")

    @cached_property
    def dim_product(self) -> DataFrame:
        return self.keep(G.dim_product(self.silver_products, self.dim_supplier), "gold", "dim_product")

    @cached_property
    def dim_date(self) -> DataFrame:
        return self.keep(G.dim_date(self.silver_calendar), "gold", "dim_date")

    @cached_property
    def dim_time(self) -> DataFrame:
        return self.keep(G.dim_time(self.silver_transactions), "gold", "dim_time")

    @cached_property
    def dim_warehouse(self) -> DataFrame:
        return self.keep(G.dim_warehouse(self.silver_transactions), "gold", "dim_warehouse")

    @cached_property
    def fact_by_month(self) -> DataFrame:
        """The fact with the month of each row; reports on single months filter or join on it."""
        f = G.fact_inventory(self.silver_transactions, self.dim_product, self.dim_date, self.dim_time, self.silver_discounts)
        return self.keep(f, "gold", "fact_inventory_daily", month_of_key("date_key"))

    @cached_property
    def fact(self) -> DataFrame:
        return self.fact_by_month.select(*G.FACT_COLUMNS)

    @cached_property
    def daily_sales(self) -> DataFrame:
        """The rollup of the fact by product and day that the promotion reports share."""
        return self.keep(P.daily_product_sales(self.fact, self.dim_date), "reports", "daily_product_sales")

    @cached_property
    def stock_days(self) -> DataFrame:
        """Balances of each product and day, shared by the stock reports."""
        return self.keep(ST.stock_days(self.fact), "reports", "stock_days")

    @cached_property
    def fact_undated(self) -> DataFrame:
        f = G.fact_inventory_undated(self.silver_transactions, self.dim_product, self.dim_date, self.dim_time, self.silver_discounts)
        return self.keep(f, "gold", "fact_inventory_undated")

    @cached_property
    def fact_load_rejects(self) -> DataFrame:
        f = G.fact_load_rejects(self.silver_transactions, self.dim_product, self.dim_date, self.dim_time)
        return self.keep(f, "gold", "fact_load_rejects")

    def gold_tables(self) -> dict[str, DataFrame]:
        return {
            "dim_supplier": self.dim_supplier,
            "dim_product": self.dim_product,
            "dim_date": self.dim_date,
            "dim_time": self.dim_time,
            "dim_warehouse": self.dim_warehouse,
            "fact_inventory_daily": self.fact,
        }


class GoldTables:
    """Gold tables read from a published gold namespace, with the same attribute names."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame]):
        self.spark = spark
        self.dim_supplier = tables["dim_supplier"]
        self.dim_product = tables["dim_product"]
        self.dim_date = tables["dim_date"]
        self.dim_time = tables["dim_time"]
        self.dim_warehouse = tables["dim_warehouse"]
        self.fact_by_month = tables["fact_inventory_daily"]
        self.fact = self.fact_by_month.select(*G.FACT_COLUMNS)
        self.daily_sales = P.daily_product_sales(self.fact, self.dim_date)
        self.stock_days = None
