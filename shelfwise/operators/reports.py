"""Revenue and demand reports by category, supplier, month and time slot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import ratio_round
from shelfwise.operators.joins import join_small

MONEY = "decimal(28,2)"


def category_monthly_revenue(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, cost, profit, units, products and margin per category and month."""
    f = fact.groupBy("product_key", "date_key").agg(
        F.sum("revenue").alias("r"), F.sum("cost").alias("c"), F.sum("gross_profit").alias("p"),
        F.sum("outflow_qty").alias("u"))
    f = join_small(f, dim_product.select("product_key", "category"), on="product_key")
    f = join_small(f, dim_date.select("date_key", "year", "month_number"), on="date_key")
    g = f.groupBy("category", "year", "month_number").agg(
        F.sum("r").cast(MONEY).alias("revenue"), F.sum("c").cast(MONEY).alias("cost"),
        F.sum("p").cast(MONEY).alias("gross_profit"), F.sum("u").cast("bigint").alias("units_sold"),
        F.count_distinct("product_key").alias("products"))
    return g.withColumn("margin_pct", ratio_round("gross_profit", "revenue", times=100, out_type="decimal(10,2)"))


def revenue_cube(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue and units for all 8 groupings of category, supplier and month.

    The fact is first reduced to one row per (category, supplier, month),
    so the cube's row expansion applies to that small table only.
    """
    f = fact.groupBy("product_key", "supplier_key", "date_key").agg(
        F.sum("revenue").alias("r"), F.sum("outflow_qty").alias("u"))
    f = join_small(f, dim_product.select("product_key", "category"), on="product_key")
    f = join_small(f, dim_date.select("date_key", "month_number"), on="date_key")
    base = f.groupBy("category", "supplier_key", "month_number").agg(F.sum("r").alias("r"), F.sum("u").alias("u"))
    c = base.cube("category", "supplier_key", "month_number").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        F.sum("r").cast(MONEY).alias("revenue"), F.sum("u").cast("bigint").alias("units_sold"))
    return c.select("category", "supplier_key", "month_number", "grouping_id", "revenue", "units_sold")


def time_slot_mix(fact: DataFrame, dim_product: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Share of a category's units sold falling in each time slot."""
    f = fact.groupBy("product_key", "time_key").agg(F.sum("outflow_qty").alias("u"))
    f = join_small(f, dim_product.select("product_key", "category"), on="product_key")
    f = join_small(f, dim_time.select("time_key", "time_slot"), on="time_key")
    g = f.groupBy("category", "time_slot").agg(F.sum("u").cast("bigint").alias("units_sold"))
    total = F.sum("units_sold").over(Window.partitionBy("category"))
    share = F.when(total != 0, F.col("units_sold") / total)
    return g.select("category", "time_slot", "units_sold", share.alias("slot_share"))


def festival_uplift_by_category(master: DataFrame) -> DataFrame:
    """Mean daily product demand on festival days over other days, per category."""
    d = F.col("demand").cast("double")
    g = master.groupBy("category").agg(
        F.avg(F.when(F.col("is_festival"), d)).alias("festival_mean"),
        F.avg(F.when(~F.col("is_festival"), d)).alias("normal_mean"))
    uplift = F.when(F.col("normal_mean") != 0, F.col("festival_mean") / F.col("normal_mean"))
    return g.select("category", "festival_mean", "normal_mean", uplift.alias("uplift"))
