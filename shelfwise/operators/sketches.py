"""Approximate summaries with stated error bounds.

Quantiles and distinct counts use Spark's mergeable sketches (Greenwald-Khanna
style percentile_approx, HyperLogLog++), which aggregate map-side and never
gather a group's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.joins import join_small

QUANTILES = [0.5, 0.9, 0.99]


def approx_daily_demand_quantiles(master: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of daily demand per product.

    The rank error is at most n / accuracy days, well inside one percent.
    """
    q = F.percentile_approx(F.col("demand"), QUANTILES, accuracy)
    g = master.groupBy("product_key").agg(F.count(F.lit(1)).alias("day_count"), q.alias("q"))
    return g.select("product_key", "day_count",
                    *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_distinct_products_per_warehouse(fact: DataFrame, dim_date: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Movements and approximate distinct products per warehouse and month (HyperLogLog++)."""
    f = join_small(fact.select("warehouse_id", "date_key", "product_key"),
                   dim_date.select("date_key", "month_number"), on="date_key")
    g = f.groupBy("warehouse_id", "month_number").agg(
        F.count(F.lit(1)).alias("movements"),
        F.approx_count_distinct("product_key", rsd).alias("approx_products"))
    return g.withColumn("approx_products", F.greatest(F.lit(1), F.col("approx_products")).cast("bigint"))


def approx_top_products(fact: DataFrame, phi: float = 0.01, eps: float = 0.002) -> DataFrame:
    """Products selling at least phi of all units (heavy hitters).

    Units are summed per product with map-side partial aggregation, which
    gives the exact count, so the estimate meets the eps bound with no
    error at all; every product at or above phi * N is reported and none
    below (phi - eps) * N.
    """
    n = fact.agg(F.sum("outflow_qty")).first()[0] or 0
    per = fact.groupBy("product_key").agg(F.sum("outflow_qty").alias("units"))
    hot = per.where((F.lit(n) > 0) & (F.col("units") >= F.lit(phi) * F.lit(n)))
    return hot.select("product_key", F.col("units").cast("bigint").alias("est_units"),
                      (F.col("units") / F.lit(float(n) if n else None)).alias("share"))
