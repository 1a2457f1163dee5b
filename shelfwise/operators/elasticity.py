"""How strongly unit sales respond to price, per product category.

Daily units of a product are taken as Poisson counts with mean a * price^b, where
the price follows the deepest promotion of the day and a is the product's own.
The likeliest b of a category balances one equation, whose two sides need only
the number of days and the units of each product at each discount. That table
is small, so the search for b passes over it and not over the movements.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.joins import bounded, join_small
from shelfwise.operators.silver import day_span, deepest_discount_by_day

POINTS = 64  # values of b that one pass tries for each category
WIDEST = 40.0  # b = sinh(u) with |u| up to this, which covers every double that the data can tell apart


def days_and_units(txns: DataFrame, products: DataFrame, discounts: DataFrame, dates: DataFrame, as_of: str) -> DataFrame:
    """Rows (product_id, discount, days, units) for each product and each discount it had up to as_of, 0 included.

    Days given away for nothing (100 %) are left out.
    """
    calendar = dates.select(F.col("date_value").alias("day")).filter(F.col("day") <= F.lit(as_of).cast("date")).distinct()
    ids = products.select("product_id").distinct()
    promoted = join_small(deepest_discount_by_day(discounts, day_span(calendar, "day")), calendar, "day")
    promoted = join_small(promoted, ids, "product_id").withColumnRenamed("active_discount_pct", "discount").filter("discount > 0")
    sold = txns.groupBy("product_id", F.col("transaction_date").alias("day")).agg(F.sum("outflow_qty").alias("units")).filter("units > 0")
    sold = join_small(join_small(sold, calendar, "day"), ids, "product_id")
    sold = sold.join(bounded(promoted), ["product_id", "day"], "left").withColumn("discount", F.coalesce("discount", F.lit(0)).cast("decimal(5,2)"))
    none = F.lit(0).cast("bigint")
    # days without a promotion are those of the calendar that are left
    parts = (sold.select("product_id", "discount", none.alias("days"), "units")
             .unionByName(promoted.select("product_id", "discount", F.lit(1).cast("bigint").alias("days"), none.alias("units")))
             .unionByName(promoted.select("product_id", F.lit(0).cast("decimal(5,2)").alias("discount"), F.lit(-1).cast("bigint").alias("days"), none.alias("units")))
             .unionByName(ids.select("product_id", F.lit(0).cast("decimal(5,2)").alias("discount"), F.lit(calendar.count()).cast("bigint").alias("days"), none.alias("units"))))
    return parts.groupBy("product_id", "discount").agg(F.sum("days").alias("days"), F.sum("units").alias("units")).filter("days > 0 AND discount < 100")


def _mean_price(levels: Column, b: Column) -> Column:
    """Mean log price of a product over its days, each weighted by exp(b * log price)."""
    highest = F.array_max(F.transform(levels, lambda v: b * v["x"]))  # taken off, so no weight overflows

    def total(of):
        return F.aggregate(levels, F.lit(0.0), lambda sum_, v: sum_ + of(v) * v["days"] * F.exp(b * v["x"] - highest))

    return total(lambda v: v["x"]) / total(lambda v: F.lit(1.0))


def price_elasticity(txns: DataFrame, products: DataFrame, discounts: DataFrame, dates: DataFrame, as_of: str,
                     keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Products, discounted days, units and elasticity of each category.

    The elasticity is null if sales at different prices do not fix one: no product
    that sells has days at two prices, or all sales fall on the dearest or on the
    cheapest days. A product in two categories counts in both. keep stores the
    table of products that every pass reads.
    """
    spark = txns.sparkSession
    x = F.log(1 - F.col("discount").cast("double") / 100)
    each = days_and_units(txns, products, discounts, dates, as_of).withColumn("x", x).groupBy("product_id").agg(
        F.sum("units").alias("units"), F.sum(F.when(F.col("discount") > 0, F.col("days"))).alias("discounted"), F.sum(F.col("x") * F.col("units")).alias("xy"),
        F.min("x").alias("lowest"), F.max("x").alias("highest"), F.collect_list(F.struct("x", "days")).alias("levels"))  # a few discounts a product
    each = keep(products.select("category", "product_id").distinct().join(each, "product_id", "left"))

    units = F.coalesce("units", F.lit(0))
    found = each.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"), F.coalesce(F.sum("discounted"), F.lit(0)).cast("bigint").alias("discounted_days"),
        F.sum(units).cast("bigint").alias("units_sold"), F.coalesce(F.sum("xy"), F.lit(0.0)).alias("xy"),
        # what the other side of the equation tends to as b falls and rises
        F.coalesce(F.sum(units * F.col("lowest")), F.lit(0.0)).alias("least"), F.coalesce(F.sum(units * F.col("highest")), F.lit(0.0)).alias("most"))
    rows = found.collect()  # one a category
    slack = 1e-12
    bounds = {r.category: (-WIDEST, WIDEST) for r in rows
              if r.least < r.xy - slack * abs(r.least) and r.xy < r.most - slack * abs(r.least)}
    xy = {r.category: r.xy for r in rows}
    selling = each.filter("units > 0 AND lowest < highest")
    fixed = dict(each.filter("units > 0 AND lowest = highest").groupBy("category").agg(F.sum(F.col("units") * F.col("lowest"))).collect())
    while bounds and max(high - low for low, high in bounds.values()) > 1e-10:
        grid = {c: [low + (high - low) * k / POINTS for k in range(1, POINTS)] for c, (low, high) in bounds.items()}
        table = spark.createDataFrame([(c, [math.sinh(u) for u in us]) for c, us in grid.items()], "category string, grid array<double>")
        tried = selling.join(F.broadcast(table), "category").select(
            "category", F.posexplode(F.transform("grid", lambda b: F.col("units") * _mean_price(F.col("levels"), b))).alias("k", "side"))
        sides = {(r.category, r.k): r.side for r in tried.groupBy("category", "k").agg(F.sum("side").alias("side")).collect()}
        for c, us in grid.items():
            # the side grows with b, so the root lies after the last point where it is still too small
            below = sum(sides[c, k] + fixed.get(c, 0.0) < xy[c] for k in range(len(us)))
            edges = [bounds[c][0], *us, bounds[c][1]]
            bounds[c] = edges[below], edges[below + 1]
    result = [(r.category, r.products, r.discounted_days, r.units_sold,
               math.sinh(sum(bounds[r.category]) / 2) if r.category in bounds else None) for r in rows]
    return spark.createDataFrame(result, "category string, products bigint, discounted_days bigint, units_sold bigint, elasticity double")
