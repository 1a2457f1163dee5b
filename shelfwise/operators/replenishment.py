"""Replenishment: priorities, reorder cadence, adjusted demand and the reorder plan.

Constants below are parameters of the plan: service factors per ABC class,
cadence bounds and reliability factors. They are defaults, not laws.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import clean_id
from shelfwise.operators.joins import join_small

# Replenishment priority and service-level z factor per ABC class.
ABC_PRIORITY = {"A": (1, 2.05), "B": (2, 1.65), "C": (3, 1.28)}

# Demand inflation for supplier reliability; any other flag uses OTHER_RELIABILITY.
RELIABILITY_FACTOR = {"HIGH": 1.00, "MEDIUM": 1.10}
OTHER_RELIABILITY = 1.25


def abc_priority(dim_product: DataFrame, abc: DataFrame) -> DataFrame:
    """ABC class (C when unclassified) with its priority and service factor, per product."""
    p = dim_product.select("product_key").join(abc.select("product_key", "abc_category"), "product_key", "left")
    cls = F.coalesce("abc_category", F.lit("C"))
    prio = F.lit(None)
    z = F.lit(None)
    for k, (pr, zz) in ABC_PRIORITY.items():
        prio = F.when(cls == k, F.lit(pr)).otherwise(prio)
        z = F.when(cls == k, F.lit(zz)).otherwise(z)
    return p.select("product_key", cls.alias("abc_category"), prio.cast("int").alias("priority"),
                    z.cast("double").alias("service_z"))


def reorder_cadence(base: DataFrame, fast_min: float = 16, slow_max: float = 12) -> DataFrame:
    """Fast-moving (every 3 days), Weekly (7) or Slow-moving (30) by base demand rounded to 6 places."""
    b = F.round(F.coalesce("base_demand", F.lit(0.0)), 6)
    cadence = F.when(b >= fast_min, "Fast-moving").when(b < slow_max, "Slow-moving").otherwise("Weekly")
    days = F.when(b >= fast_min, 3).when(b < slow_max, 30).otherwise(7)
    return base.select("product_key", F.coalesce("base_demand", F.lit(0.0)).alias("base_demand"),
                       cadence.alias("cadence"), days.cast("int").alias("cadence_days"))


def adjusted_demand(forecast: DataFrame, cadence: DataFrame, dim_product: DataFrame,
                    dim_supplier: DataFrame) -> DataFrame:
    """Mean daily forecast times cover days (lead time + cadence) times the reliability factor."""
    mean_fc = forecast.groupBy("product_key").agg(F.avg("forecast_demand").alias("forecast_demand"))
    p = dim_product.select("product_key", "supplier_key")
    p = join_small(p, dim_supplier.select("supplier_key", "lead_time_days", "reliability_flag"),
                   on="supplier_key", how="left")
    p = p.join(mean_fc, "product_key", "left").join(cadence.select("product_key", "cadence_days"),
                                                    "product_key", "left")
    flag = clean_id("reliability_flag")
    factor = F.lit(OTHER_RELIABILITY)
    for k, v in RELIABILITY_FACTOR.items():
        factor = F.when(flag == k, F.lit(v)).otherwise(factor)
    cover = (F.col("lead_time_days") + F.col("cadence_days")).cast("int")
    p = p.withColumns({"cover_days": cover, "reliability_factor": factor.cast("double")})
    adj = F.col("forecast_demand") * F.col("cover_days") * F.col("reliability_factor")
    return p.select("product_key", "forecast_demand", "lead_time_days", "cadence_days", "cover_days",
                    "reliability_factor", adj.alias("adjusted_demand"))


def reorder_plan(adjusted: DataFrame, stock: DataFrame, sigma: DataFrame, priority: DataFrame) -> DataFrame:
    """Order quantity with safety stock and a YES/NO decision per product.

    safety_stock = z * sigma * sqrt(cover_days);
    order_qty = max(0, ceil(round(adjusted + safety - stock, 6))).
    """
    p = (adjusted.join(stock, "product_key", "left")
         .join(sigma.select("product_key", "demand_std"), "product_key", "left")
         .join(priority.select("product_key", "service_z"), "product_key", "left"))
    stock_c = F.coalesce("current_stock", F.lit(0)).cast("bigint")
    safety = F.col("service_z") * F.coalesce("demand_std", F.lit(0.0)) * F.sqrt(F.col("cover_days"))
    p = p.withColumns({"current_stock": stock_c, "safety_stock": safety})
    need = F.round(F.col("adjusted_demand") + F.col("safety_stock") - F.col("current_stock"), 6)
    qty = F.greatest(F.lit(0), F.ceil(need)).cast("bigint")
    p = p.withColumn("order_qty", F.coalesce(qty, F.lit(0)).cast("bigint"))
    return p.select("product_key", "forecast_demand", "adjusted_demand", "current_stock", "safety_stock",
                    "order_qty", F.when(F.col("order_qty") > 0, "YES").otherwise("NO").alias("reorder"))


def simulate_replenishment(forecast: DataFrame, adjusted: DataFrame, plan: DataFrame) -> DataFrame:
    """Stock of each product through the forecast days if it is reordered up to its target at every cadence.

    A day begins with deliveries, then sells what stock allows; unmet demand is
    lost. On the first day and every cadence_days after it, what stock and open orders
    lack of the target is ordered, and arrives after the lead time, on the next day at the
    earliest. The target covers adjusted demand and safety stock; a product without
    one is never ordered. Stock is counted in thousandths, so nothing is lost to rounding.
    """
    demand = F.greatest(F.coalesce(F.round("forecast_demand", 3), F.lit(0.0)), F.lit(0.0)).cast("decimal(18,3)")
    days = forecast.groupBy("product_key").agg(
        F.sort_array(F.collect_list(F.struct("date_value", (demand * 1000).cast("bigint").alias("demand")))).alias("days"))
    start = plan.select("product_key", (F.greatest("current_stock", F.lit(0)) * 1000).cast("bigint").alias("stock"),
                        F.ceil(F.round(F.col("adjusted_demand") + F.col("safety_stock"), 6)).alias("target"))
    terms = adjusted.select("product_key", F.greatest("lead_time_days", F.lit(1)).alias("lead"), "cadence_days")

    received = "coalesce(get(q.days, size(q.days) - lead).ordered_qty, 0L)"
    stock = f"(q.rest + 1000 * {received})"
    rest = f"greatest({stock} - d.demand, 0L)"
    ordered = f"if(size(q.days) % cadence_days = 0, greatest(target - {rest} div 1000 - (q.due - {received}), 0L), 0L)"
    simulated = days.join(start, "product_key").join(terms, "product_key").select("product_key", F.expr(f"""
        inline(aggregate(days, named_struct('rest', stock, 'due', 0L, 'days', CAST(array() AS
                array<struct<date_value: date, received: bigint, demand: bigint, stock: bigint, ordered_qty: bigint>>)),
            (q, d) -> named_struct('rest', {rest}, 'due', q.due - {received} + {ordered}, 'days', concat(q.days, array(named_struct(
                'date_value', d.date_value, 'received', {received}, 'demand', d.demand, 'stock', {stock}, 'ordered_qty', {ordered})))),
            q -> q.days))"""))

    sold = F.least("stock", "demand")
    units = {"demand": F.col("demand"), "sold": sold, "lost": F.col("demand") - sold, "closing_stock": F.col("stock") - sold}
    return simulated.select("product_key", "date_value", "received", *[(c.cast("decimal(18,0)") / 1000).cast("decimal(18,3)").alias(name)
                                                                       for name, c in units.items()], "ordered_qty")


def days_of_cover(stock: DataFrame, base: DataFrame) -> DataFrame:
    """Days current stock lasts at base demand; null when base demand is 0."""
    b = base.select("product_key", F.coalesce("base_demand", F.lit(0.0)).alias("base_demand"))
    s = stock.join(b, "product_key", "left").withColumn("base_demand", F.coalesce("base_demand", F.lit(0.0)))
    cover = F.when(F.col("base_demand") != 0, F.col("current_stock") / F.col("base_demand"))
    return s.select("product_key", "current_stock", "base_demand", cover.alias("days_of_cover"))


# Coefficient-of-variation bounds of the XYZ demand classes: steady, variable, erratic.
XYZ_X_MAX = 0.5
XYZ_Y_MAX = 1.0


def abc_xyz_classification(master: DataFrame, priority: DataFrame,
                           x_max: float = XYZ_X_MAX, y_max: float = XYZ_Y_MAX) -> DataFrame:
    """Revenue class (ABC) crossed with demand variability class (XYZ) per product.

    demand_cv = sample standard deviation / mean of daily demand over the
    dense daily series. X: cv <= x_max (steady), Y: cv <= y_max (variable),
    Z: more erratic, or no demand at all. The nine segments drive different
    stocking policies (AX: tight automatic replenishment, CZ: order on demand).
    """
    d = F.col("demand").cast("double")
    stats = master.groupBy("product_key").agg(
        F.avg(d).alias("mean_daily_demand"),
        F.coalesce(F.stddev_samp(d), F.lit(0.0)).alias("_sd"))
    cv = F.when(F.col("mean_daily_demand") > 0, F.col("_sd") / F.col("mean_daily_demand"))
    stats = stats.withColumn("demand_cv", cv)
    xyz = (F.when(F.round("demand_cv", 6) <= x_max, "X")
           .when(F.round("demand_cv", 6) <= y_max, "Y").otherwise("Z"))
    out = priority.select("product_key", "abc_category").join(stats, "product_key", "left")
    out = out.withColumn("xyz_category", xyz)
    return out.select("product_key", "abc_category", "mean_daily_demand", "demand_cv", "xyz_category",
                      F.concat("abc_category", "xyz_category").alias("segment"))
