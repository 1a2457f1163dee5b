"""Promotion effectiveness: daily sales, discount leakage and promotion impact.

A day is a promo day when its deepest discount is above 0 and a normal day
when it is 0. Promo and normal figures come from one conditional aggregate
per product instead of two aggregates joined together.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import frac_cmp, idiv, ratio_round
from shelfwise.operators.joins import join_small

MONEY = "decimal(28,2)"


def daily_product_sales(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Units, money and deepest discount per product and day with fact rows."""
    d = fact.groupBy("product_key", "date_key").agg(
        F.sum("outflow_qty").cast("bigint").alias("daily_units"),
        F.sum("revenue").cast(MONEY).alias("daily_revenue"),
        F.sum("cost").cast(MONEY).alias("daily_cost"),
        F.sum("gross_profit").cast(MONEY).alias("daily_profit"),
        F.max("discount_pct").alias("discount_pct"))
    d = join_small(d, dim_date.select("date_key", "date_value"), on="date_key")
    return d.select("product_key", "date_value", "daily_units", "daily_revenue", "daily_cost",
                    "daily_profit", "discount_pct")


def _promo_split(daily: DataFrame) -> DataFrame:
    promo = F.col("discount_pct") > 0
    normal = F.col("discount_pct") == 0
    s = daily.groupBy("product_key").agg(
        F.max("discount_pct").alias("discount_pct"),
        F.count(F.when(promo, 1)).alias("promo_days"),
        F.count(F.when(normal, 1)).alias("normal_days"),
        F.sum(F.when(promo, F.col("daily_units"))).cast("bigint").alias("promo_units"),
        F.sum(F.when(normal, F.col("daily_units"))).cast("bigint").alias("normal_units"),
        F.sum(F.when(promo, F.col("daily_revenue"))).cast(MONEY).alias("promo_revenue"),
        F.sum(F.when(promo, F.col("daily_cost"))).cast(MONEY).alias("promo_cost"),
        F.sum(F.when(promo, F.col("daily_profit"))).cast(MONEY).alias("promo_profit"))
    return s.where((F.col("promo_days") > 0) & (F.col("normal_days") > 0))


def _lift(exact: bool):
    """(lift column, unrounded comparator for the lift) for the chosen arithmetic."""
    up, np_, un, nn = (F.col(c) for c in ("promo_units", "promo_days", "normal_units", "normal_days"))
    if exact:
        num, den = up * nn, np_ * un
        lift = ratio_round(num, den, out_scale=2, in_scale=0)

        def cmp(op, k):
            return frac_cmp(num, den, op, k)
    else:
        mean_p, mean_n = idiv(up, np_), idiv(un, nn)
        lift = idiv(mean_p, mean_n)

        def cmp(op, k):
            k = F.lit(Decimal(k))
            return {"<": lift < k, "<=": lift <= k, ">=": lift >= k, ">": lift > k}[op]
    return lift, cmp


def discount_leakage(daily: DataFrame, dim_product: DataFrame, exact: bool = False) -> DataFrame:
    """Promo versus normal sales per product with a leakage label.

    Labels, first match: Loss-Making Promo (promo profit < 0); Deep Discount,
    Weak Lift (discount >= 25, lift < 1.20); Low Margin Product Discounted
    (product margin < 20%, discount > 10); Effective Promotion (lift >= 1.20,
    profit > 0); Monitor. With exact=False means and lift are truncated to
    integers as integer arithmetic would.
    """
    s = _promo_split(daily)
    prod = dim_product.select("product_key", "product_name", "category", "margin_percentage")
    s = join_small(s, prod, on="product_key")
    lift, cmp = _lift(exact)
    profit, disc = F.col("promo_profit"), F.col("discount_pct")
    label = (F.when(profit < 0, "Loss-Making Promo")
             .when((disc >= 25) & cmp("<", "1.20"), "Deep Discount, Weak Lift")
             .when((F.col("margin_percentage") < 20) & (disc > 10), "Low Margin Product Discounted")
             .when(cmp(">=", "1.20") & (profit > 0), "Effective Promotion")
             .otherwise("Monitor"))
    if exact:
        avg_p = ratio_round("promo_units", "promo_days", in_scale=0, out_type="decimal(18,2)")
        avg_n = ratio_round("normal_units", "normal_days", in_scale=0, out_type="decimal(18,2)")
    else:
        avg_p = idiv("promo_units", "promo_days").cast("bigint")
        avg_n = idiv("normal_units", "normal_days").cast("bigint")
    return s.select(
        "product_key", "product_name", "category", "discount_pct",
        avg_p.alias("avg_daily_units_promo"), avg_n.alias("avg_daily_units_normal"),
        lift.cast("decimal(10,2)").alias("sales_lift_ratio"),
        F.col("promo_revenue").alias("total_promo_revenue"),
        F.col("promo_cost").alias("total_promo_cost"),
        F.col("promo_profit").alias("total_promo_profit"),
        ratio_round("promo_profit", "promo_cost", times=100, out_type="decimal(10,2)").alias("promo_profit_margin_pct"),
        label.alias("leakage_flag"))


def promotion_impact(daily: DataFrame, dim_product: DataFrame, exact: bool = False) -> DataFrame:
    """Promo volume and lift per product with an impact label.

    Labels, first match: Loss-Making Promotion (promo profit < 0); Weak
    Promotion (lift < 1.05); Moderate Impact (1.05 <= lift <= 1.20); High
    Impact Promotion (also when the lift is null).
    """
    s = _promo_split(daily)
    s = join_small(s, dim_product.select("product_key", "product_name", "category"), on="product_key")
    lift, cmp = _lift(exact)
    label = (F.when(F.col("promo_profit") < 0, "Loss-Making Promotion")
             .when(cmp("<", "1.05"), "Weak Promotion")
             .when(cmp(">=", "1.05") & cmp("<=", "1.20"), "Moderate Impact")
             .otherwise("High Impact Promotion"))
    if exact:
        avg_n = ratio_round("normal_units", "normal_days", in_scale=0, out_type="decimal(18,2)")
    else:
        avg_n = idiv("normal_units", "normal_days").cast("bigint")
    return s.select(
        "product_key", "product_name", "category", "discount_pct",
        F.col("promo_units").alias("units_sold_promo"), "promo_revenue", "promo_cost", "promo_profit",
        avg_n.alias("avg_daily_units_normal"),
        lift.cast("decimal(10,2)").alias("sales_lift_ratio"),
        label.alias("promotion_flag"))


def promotion_performance_by_promo(fact: DataFrame, daily: DataFrame) -> DataFrame:
    """Per individual promotion: units, money and lift against the product's normal days."""
    keys = ["product_key", "discount_pct", "discount_start_date", "discount_end_date"]
    p = (fact.where(F.col("discount_start_date").isNotNull())
         .groupBy(*keys).agg(
             F.sum("outflow_qty").cast("bigint").alias("promo_units"),
             F.sum("revenue").cast(MONEY).alias("promo_revenue"),
             F.sum("gross_profit").cast(MONEY).alias("promo_profit"),
             F.max("discount_duration_days").alias("_days")))
    base = daily.where(F.col("discount_pct") == 0).groupBy("product_key").agg(
        F.avg(F.col("daily_units").cast("double")).alias("baseline_daily_units"))
    p = p.join(base, on="product_key", how="left")
    promo_daily = F.col("promo_units") / F.col("_days")
    lift = F.when(F.col("baseline_daily_units") != 0, promo_daily / F.col("baseline_daily_units"))
    return p.select(*keys, "promo_units", "promo_revenue", "promo_profit",
                    promo_daily.alias("promo_daily_units"), "baseline_daily_units", lift.alias("lift"))


def discount_revenue_forgone(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    """List-price value of discounted units minus revenue booked, per product and month."""
    f = fact.where((F.col("discount_pct") > 0) & F.col("revenue").isNotNull())
    per_day = f.groupBy("product_key", "date_key").agg(
        F.sum("outflow_qty").alias("units"), F.sum("revenue").alias("net"))
    per_day = join_small(per_day, dim_product.select("product_key", "sell_price"), on="product_key")
    per_day = join_small(per_day, dim_date.select("date_key", "year", "month_number"), on="date_key")
    out = per_day.groupBy("product_key", "year", "month_number").agg(
        F.sum(F.col("units") * F.col("sell_price")).cast(MONEY).alias("list_revenue"),
        F.sum("net").cast(MONEY).alias("net_revenue"))
    return out.withColumn("forgone_revenue", (F.col("list_revenue") - F.col("net_revenue")).cast(MONEY))
