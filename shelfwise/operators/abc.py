"""ABC classification of products by cumulative revenue share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import frac_cmp, ratio_round
from shelfwise.operators.joins import join_small
from shelfwise.operators.ordering import running_total_desc


def product_revenue(fact: DataFrame) -> DataFrame:
    """Total fact revenue per product_key (nulls ignored, 0 when all are null)."""
    return fact.groupBy("product_key").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("total_revenue"))


def _classify(rev: DataFrame, partition: list[str], a: float, b: float) -> DataFrame:
    """Share = 100 * revenue of products earning at least as much / total, within partition.

    A RANGE frame over revenue descending gives equal revenues one value.
    """
    r = running_total_desc(rev, "total_revenue", partition)
    if partition:
        r = r.withColumn("_tot", F.sum("total_revenue").over(Window.partitionBy(*partition)))
    else:
        total = rev.agg(F.sum("total_revenue")).first()[0]
        r = r.withColumn("_tot", F.lit(total).cast("decimal(28,2)"))
    share = ratio_round("_cum", "_tot", out_scale=2, times=100).cast("decimal(6,2)")
    cls = (F.when(frac_cmp(F.col("_cum") * 100, "_tot", "<=", a), "A")
           .when(frac_cmp(F.col("_cum") * 100, "_tot", "<=", b), "B")
           .otherwise("C"))
    return r.withColumns({"cumulative_percentage": share, "abc_category": cls}).drop("_cum", "_tot")


def abc_classification(fact: DataFrame, dim_product: DataFrame, a: float = 70, b: float = 90) -> DataFrame:
    """Class A up to a% cumulative revenue share, B up to b%, C beyond.

    Ties share a class; a zero grand total gives a null share and class C.
    The running share is over one row per product; large catalogs take the
    range-partitioned path of ordering.running_total_desc.
    """
    rev = product_revenue(fact)
    out = _classify(rev, [], a, b)
    out = join_small(out, dim_product.select("product_key", "product_name"), on="product_key")
    return out.select("product_key", "product_name", "total_revenue", "cumulative_percentage", "abc_category")


def abc_by_category(fact: DataFrame, dim_product: DataFrame, a: float = 70, b: float = 90) -> DataFrame:
    """ABC classes computed within each product category."""
    rev = product_revenue(fact)
    rev = join_small(rev, dim_product.select("product_key", "category"), on="product_key")
    out = _classify(rev, ["category"], a, b)
    return out.select("category", "product_key", "total_revenue", "cumulative_percentage", "abc_category")


def top_products_per_category(fact: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-revenue products of each category; ties at the boundary are all kept."""
    rev = product_revenue(fact)
    rev = join_small(rev, dim_product.select("product_key", "category"), on="product_key")
    w = Window.partitionBy("category").orderBy(F.desc("total_revenue"))
    ranked = rev.withColumn("revenue_rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("revenue_rank") <= k).select(
        "category", "product_key", "total_revenue", "revenue_rank")
