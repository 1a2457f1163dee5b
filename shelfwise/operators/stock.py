"""Running stock, opening stock, turnover and stock-on-hand reports.

A product's movements are ordered by date, time slot, warehouse, inflow
descending and outflow. The running balance is computed in two levels so a
very busy product never lands in one task: a prefix sum within each day of the
product, plus an offset equal to its net movement on earlier days. The offsets come
from a table of product-days, and day- and month-level stock figures are derived
from it alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import ratio_round
from shelfwise.operators.joins import join_small, spread


def date_key_of(day: dt.date | str) -> int:
    """The yyyymmdd integer key of a date."""
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return d.year * 10000 + d.month * 100 + d.day


DAY = ["product_key", "date_key"]


def movement_rows(fact: DataFrame) -> DataFrame:
    """Fact movements with net flow and the product's running balance within their day."""
    w = (Window.partitionBy(*DAY)
         .orderBy(F.col("time_key"), F.col("warehouse_id").asc_nulls_first(),
                  F.col("inflow_qty").desc_nulls_last(), F.col("outflow_qty").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = spread(fact.select(*DAY, "time_key", "warehouse_id", "inflow_qty", "outflow_qty"), *DAY)
    rows = rows.withColumn("net", (F.col("inflow_qty") - F.col("outflow_qty")).cast("bigint"))
    return rows.withColumn("day_prefix", F.sum("net").over(w))


def _earlier_days(net: str) -> Column:
    """The product's net movement before a day, from rows that are one day each."""
    days = Window.partitionBy("product_key").orderBy("date_key").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(net).over(days), F.lit(0)).cast("bigint")


def stock_days(fact: DataFrame) -> DataFrame:
    """One row per product-day: net flow, units in and out, balance before it, lowest and highest balance, opening stock.

    offset = net movement on all earlier days of the product; the day's lowest and
    highest running balance are offset + min/max prefix. opening_stock is the
    smallest starting stock keeping every balance of the product >= 0.
    """
    days = movement_rows(fact).groupBy(*DAY).agg(
        F.sum("net").alias("day_net"),
        F.min("day_prefix").alias("min_prefix"),
        F.max("day_prefix").alias("max_prefix"),
        F.sum("outflow_qty").cast("bigint").alias("day_outflow"),
        F.sum("inflow_qty").cast("bigint").alias("day_inflow"),
        F.max("outflow_qty").alias("max_outflow"))
    days = days.withColumn("offset", _earlier_days("day_net"))
    days = days.withColumns({"low": F.col("offset") + F.col("min_prefix"),
                             "high": F.col("offset") + F.col("max_prefix")}).drop("min_prefix", "max_prefix")
    lowest = F.min("low").over(Window.partitionBy("product_key"))
    return days.withColumn("opening_stock", F.greatest(F.lit(0), -lowest).cast("bigint"))


def days_of(fact: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """The product-days of a fact, or those already built for it."""
    return days if days is not None else stock_days(fact)


def running_stock(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame,
                  adjusted: bool = False, days: DataFrame | None = None) -> DataFrame:
    """Per fact row, the product's cumulative net movement (never reset).

    With adjusted=True the product's opening stock is added, giving a
    balance that is never negative.
    """
    if adjusted or days is not None:
        days = days_of(fact, days).select(*DAY, "offset", "opening_stock")
    else:  # net movements add up in any order, so these days need no sorted movements
        net = (F.col("inflow_qty") - F.col("outflow_qty")).alias("net")
        days = spread(fact.select(*DAY, net), *DAY).groupBy(*DAY).agg(F.sum("net").alias("day_net"))
        days = days.select(*DAY, _earlier_days("day_net").alias("offset"))
    # movements are dealt out by day once, for the prefix sums and for this join
    r = movement_rows(fact).join(days, on=DAY)
    r = r.withColumn("raw_running_stock", (F.col("day_prefix") + F.col("offset")).cast("bigint"))
    r = join_small(r, dim_product.select("product_key", "product_name"), on="product_key")
    r = join_small(r, dim_date.select("date_key", "year", "month_number", "month_name"), on="date_key")
    cols = ["product_key", "product_name", "year", "month_number", "month_name", "date_key",
            "outflow_qty", "inflow_qty"]
    if adjusted:
        adj = (F.col("raw_running_stock") + F.col("opening_stock")).cast("bigint")
        return r.select(*cols, "opening_stock", adj.alias("adjusted_running_stock"))
    return r.select(*cols, "raw_running_stock")


def adjusted_stock(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame,
                   days: DataFrame | None = None) -> DataFrame:
    """Running stock shifted by the product's opening stock."""
    return running_stock(fact, dim_product, dim_date, adjusted=True, days=days)


def opening_stock(fact: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Per product: max(0, -lowest running balance)."""
    return (days_of(fact, days).groupBy("product_key").agg(F.min("low").alias("_low"))
            .select("product_key", F.greatest(F.lit(0), -F.col("_low")).cast("bigint").alias("opening_stock")))


def monthly_turnover(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame,
                     days: DataFrame | None = None) -> DataFrame:
    """Outflow over the midpoint of the month's lowest and highest adjusted stock.

    "Opening" and "closing" stock are the month's minimum and maximum
    adjusted balance. Turnover is 0 when the midpoint is 0.
    """
    days = days_of(fact, days)
    days = join_small(days, dim_date.select("date_key", "year", "month_number", "month_name"), on="date_key")
    m = days.groupBy("product_key", "year", "month_number", "month_name").agg(
        F.sum("day_outflow").cast("bigint").alias("total_outflow"),
        F.min(F.col("low") + F.col("opening_stock")).cast("bigint").alias("month_opening_stock"),
        F.max(F.col("high") + F.col("opening_stock")).cast("bigint").alias("month_closing_stock"))
    both = F.col("month_opening_stock") + F.col("month_closing_stock")
    m = m.withColumns({
        "avg_inventory": (both.cast("decimal(20,0)") / F.lit(2)).cast("decimal(18,2)"),
        "monthly_turnover": F.when(both == 0, F.lit(0)).otherwise(
            _ratio(F.col("total_outflow") * 2, both)).cast("decimal(10,2)"),
    })
    m = join_small(m, dim_product.select("product_key", "product_name"), on="product_key")
    return m.select("product_key", "product_name", "year", "month_number", "month_name",
                    "total_outflow", "month_opening_stock", "month_closing_stock",
                    "avg_inventory", "monthly_turnover")


def _ratio(n, d):
    return ratio_round(n, d, out_scale=2, in_scale=0)


def product_month_flow(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame,
                       product_name: str, year: int, month_name: str) -> DataFrame:
    """Total inflow and outflow of one product name in one month; one row, nulls if nothing matches.

    fact has the month of each row, such as 202506. The calendar tells the wanted
    one, and only that month's files are read.
    """
    prods = dim_product.where(F.col("product_name") == F.lit(product_name)).select("product_key")
    days = dim_date.where((F.col("year") == year) & (F.col("month_name") == month_name)).select(
        "date_key", (F.col("year") * 100 + F.col("month_number")).alias("month"))
    f = join_small(fact.select("product_key", "date_key", "month", "inflow_qty", "outflow_qty"), days, on=["date_key", "month"])
    f = join_small(f, prods, on="product_key")
    return f.agg(F.sum("inflow_qty").cast("bigint").alias("total_inflow"),
                 F.sum("outflow_qty").cast("bigint").alias("total_outflow"))


def current_stock(fact: DataFrame, dim_product: DataFrame, as_of: str,
                  days: DataFrame | None = None) -> DataFrame:
    """Opening stock plus net movement up to as_of, per dim_product product (0 without movements)."""
    days = days_of(fact, days)
    upto = F.col("date_key") <= date_key_of(as_of)
    s = days.groupBy("product_key").agg(
        (F.max("opening_stock") + F.coalesce(F.sum(F.when(upto, F.col("day_net"))), F.lit(0))).alias("cs"))
    out = dim_product.select("product_key").join(s, on="product_key", how="left")
    return out.select("product_key", F.coalesce("cs", F.lit(0)).cast("bigint").alias("current_stock"))


def _stock_at(days: DataFrame, as_of: str) -> DataFrame:
    """Per product with movements: stock on hand and last sale date key, both at as_of.

    A product that first moves later holds its opening stock.
    """
    upto = F.col("date_key") <= date_key_of(as_of)
    return (days.groupBy("product_key").agg(
        (F.max("opening_stock") + F.coalesce(F.sum(F.when(upto, F.col("day_net"))), F.lit(0))).cast("bigint").alias("current_stock"),
        F.max(F.when(upto & (F.col("max_outflow") > 0), F.col("date_key"))).alias("last_sale_key")))


def dead_stock(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame,
               as_of: str, idle_days: int = 90, days: DataFrame | None = None) -> DataFrame:
    """Products with stock on hand at as_of and no sale in the idle_days before it."""
    days = days_of(fact, days)
    s = _stock_at(days, as_of)
    cutoff = date_key_of(dt.date.fromisoformat(as_of) - dt.timedelta(days=idle_days))
    s = s.where((F.col("current_stock") > 0) &
                (F.col("last_sale_key").isNull() | (F.col("last_sale_key") <= cutoff)))
    s = join_small(s, dim_product.select("product_key", "product_name"), on="product_key")
    dates = dim_date.select(F.col("date_key").alias("last_sale_key"), F.col("date_value").alias("last_sale_date"))
    s = join_small(s, dates, on="last_sale_key", how="left")
    return s.select("product_key", "product_name", "current_stock", "last_sale_date")


def stock_value_at_cost(fact: DataFrame, dim_product: DataFrame, as_of: str,
                        days: DataFrame | None = None) -> DataFrame:
    """Stock on hand at as_of valued at purchase price, per product with movements."""
    days = days_of(fact, days)
    upto = F.col("date_key") <= date_key_of(as_of)
    s = days.groupBy("product_key").agg(
        (F.max("opening_stock") + F.coalesce(F.sum(F.when(upto, F.col("day_net"))), F.lit(0)))
        .cast("bigint").alias("current_stock"))
    s = join_small(s, dim_product.select("product_key", "supplier_key", "purchase_price"), on="product_key")
    value = (F.col("current_stock").cast("decimal(20,0)") * F.col("purchase_price")).cast("decimal(28,2)")
    return s.select("product_key", "supplier_key", "current_stock", "purchase_price", value.alias("stock_value"))


def daily_stock_snapshot(fact: DataFrame, dim_date: DataFrame, as_of: str,
                         days: DataFrame | None = None) -> DataFrame:
    """End-of-day stock per product for every day from its first movement to as_of."""
    days = days_of(fact, days)
    as_key = date_key_of(as_of)
    days = days.where(F.col("date_key") <= as_key)
    cal = dim_date.select("date_key", "date_value")
    days = join_small(days, cal, on="date_key")
    first = days.groupBy("product_key").agg(F.min("date_value").alias("first_day"),
                                             F.max("opening_stock").alias("opening_stock"))
    grid = first.select("product_key", "opening_stock",
                        F.explode(F.sequence("first_day", F.lit(as_of).cast("date"))).alias("date_value"))
    grid = join_small(grid, cal, on="date_value")
    flows = days.select("product_key", "date_key", "day_net")
    g = grid.join(flows, on=["product_key", "date_key"], how="left")
    g = g.withColumn("net_flow", F.coalesce("day_net", F.lit(0)).cast("bigint"))
    w = (Window.partitionBy("product_key").orderBy("date_value")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    closing = (F.col("opening_stock") + F.sum("net_flow").over(w)).cast("bigint")
    return g.select("product_key", "date_value", "net_flow", closing.alias("closing_stock"))


def stockout_days(snapshot: DataFrame) -> DataFrame:
    """Snapshot days and days ending at zero stock, per product and month."""
    d = F.col("date_value")
    return (snapshot.groupBy("product_key", F.year(d).alias("year"), F.month(d).alias("month_number"))
            .agg(F.count(F.lit(1)).alias("snapshot_days"),
                 F.count(F.when(F.col("closing_stock") <= 0, 1)).alias("stockout_days")))


def running_stock_by_warehouse(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Daily and cumulative net movement per product and warehouse (no opening stock)."""
    moved = ["product_key", "warehouse_id", "date_key"]
    d = spread(fact.select(*moved, "inflow_qty", "outflow_qty"), *moved).groupBy(*moved).agg(
        F.sum("inflow_qty").cast("bigint").alias("day_inflow"),
        F.sum("outflow_qty").cast("bigint").alias("day_outflow"))
    d = d.withColumn("net_flow", F.col("day_inflow") - F.col("day_outflow"))
    w = (Window.partitionBy("product_key", "warehouse_id").orderBy("date_key")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("cumulative_net_flow", F.sum("net_flow").over(w).cast("bigint"))
    d = join_small(d, dim_date.select("date_key", "date_value"), on="date_key")
    return d.select("product_key", "warehouse_id", "date_value", "day_inflow", "day_outflow",
                    "net_flow", "cumulative_net_flow")


def warehouse_daily_flow(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Units in and out, distinct products and movement count per warehouse and day."""
    # Dealt out first: most movements are the only one of their product, warehouse and day, so files can't be summed up on their own.
    moved = ["warehouse_id", "date_key", "product_key"]
    d = spread(fact.select(*moved, "inflow_qty", "outflow_qty"), *moved).groupBy("warehouse_id", "date_key").agg(
        F.sum("inflow_qty").cast("bigint").alias("total_inflow"),
        F.sum("outflow_qty").cast("bigint").alias("total_outflow"),
        F.count_distinct("product_key").alias("products_moved"),
        F.count(F.lit(1)).alias("movements"))
    d = join_small(d, dim_date.select("date_key", "date_value"), on="date_key")
    return d.select("warehouse_id", "date_value", "total_inflow", "total_outflow",
                    (F.col("total_inflow") - F.col("total_outflow")).alias("net_flow"),
                    "products_moved", "movements")
