"""Daily demand series, seasonal indexes, moving averages and the demand forecast.

The forecast is a moving average scaled by indexes learned from the same
history: a month-of-year index, a festival-day index and a weekend index,
each a product's mean demand on those days over its overall mean. All
products are forecast at once as table operations; a product's series has
one row per calendar day, so windows over it are bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.joins import join_small

DEFAULT_WINDOW_DAYS = 30


def _calendar_span(cal: DataFrame):
    """(first, last) date of a calendar-sized table; a two-value action."""
    row = cal.agg(F.min("date_value").alias("a"), F.max("date_value").alias("b")).first()
    return (row["a"], row["b"]) if row and row["a"] is not None else (None, None)


def _product_days(products: DataFrame, cal: DataFrame) -> DataFrame:
    """Every product on every day of cal (cal is calendar-sized)."""
    first, last = _calendar_span(cal)
    if first is None:
        # a null key matches no calendar row: an empty grid of the right shape
        return join_small(products.withColumn("date_value", F.lit(None).cast("date")), cal, on="date_value")
    days = F.explode(F.sequence(F.lit(first), F.lit(last)))
    grid = products.withColumn("date_value", days)
    return join_small(grid, cal, on="date_value")


def daily_master(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame, as_of: str) -> DataFrame:
    """One row per product and calendar day up to as_of; demand = outflow, 0 on idle days.

    Only days with movements are shuffled. A product's idle days are filled in
    where its other days are gathered, at most one for each day of the calendar.
    """
    cal = dim_date.where(F.col("date_value") <= F.lit(as_of).cast("date")).select(
        "date_key", "date_value", "month_number", "is_weekend", "is_festival")
    moved = fact.where("date_key IS NOT NULL").groupBy("product_key", "date_key").agg(
        F.coalesce(F.sum("outflow_qty"), F.lit(0)).cast("bigint").alias("demand"))
    moved = moved.groupBy("product_key").agg(F.collect_list(F.struct("date_key", "demand")).alias("moved"))
    m = dim_product.select("product_key", "supplier_key", "category").join(moved, on="product_key", how="left")
    m = m.withColumn("moved", F.coalesce("moved", F.array()))
    m = m.withColumn("idle", F.array_except(cal.agg(F.collect_set("date_key")).scalar(), F.col("moved.date_key")))
    idle = F.transform("idle", lambda day: F.struct(day.alias("date_key"), F.lit(0).cast("bigint").alias("demand")))
    m = m.select("product_key", "supplier_key", "category", F.inline(F.concat("moved", idle)))
    return join_small(m, cal, on="date_key").select("product_key", "date_value", "month_number", "is_weekend", "is_festival",
                                                    "supplier_key", "category", "demand")


def _relative_index(master: DataFrame, key: str, name: str) -> DataFrame:
    """Per product and key value: mean demand on those days / mean demand on all days (1 at mean 0)."""
    g = master.groupBy("product_key", key).agg(F.sum("demand").alias("s"), F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("product_key")
    tot_s, tot_c = F.sum("s").over(w), F.sum("c").over(w)
    num = F.col("s").cast("double") * tot_c.cast("double")
    den = F.col("c").cast("double") * tot_s.cast("double")
    idx = F.when(tot_s == 0, F.lit(1.0)).otherwise(num / den)
    return g.select("product_key", key, idx.alias(name))


def seasonality_index(master: DataFrame) -> DataFrame:
    """Month-of-year demand index per product."""
    return _relative_index(master, "month_number", "seasonality_index")


def festival_multiplier(master: DataFrame) -> DataFrame:
    """Festival-day and other-day demand index per product."""
    return _relative_index(master, "is_festival", "festival_index")


def weekend_multiplier(master: DataFrame) -> DataFrame:
    """Weekend and weekday demand index per product."""
    return _relative_index(master, "is_weekend", "weekend_index")


def _trailing(days: int):
    day = F.unix_date("date_value")
    return Window.partitionBy("product_key").orderBy(day).rangeBetween(-(days - 1), 0)


def moving_average_demand(master: DataFrame, days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Trailing mean demand over the last `days` calendar days (fewer at the start)."""
    return master.select("product_key", "date_value",
                         F.avg(F.col("demand").cast("double")).over(_trailing(days)).alias("moving_avg_demand"))


def demand_variability(master: DataFrame, days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Trailing sample standard deviation of demand; 0 for a one-row frame."""
    sd = F.coalesce(F.stddev_samp(F.col("demand").cast("double")).over(_trailing(days)), F.lit(0.0))
    return master.select("product_key", "date_value", sd.alias("demand_std"))


def trailing_stats_at(master: DataFrame, as_of: str, days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """base_demand and demand_std of the trailing frame ending on as_of, per product.

    Equal to the window values on as_of, computed with one grouped aggregate
    over the frame's rows instead of a window over the whole history.
    """
    end = dt.date.fromisoformat(as_of)
    start = end - dt.timedelta(days=days - 1)
    frame = master.where(F.col("date_value").between(F.lit(start), F.lit(end)))
    d = F.col("demand").cast("double")
    stats = frame.groupBy("product_key").agg(
        F.avg(d).alias("base_demand"),
        F.coalesce(F.stddev_samp(d), F.lit(0.0)).alias("demand_std"))
    on_day = master.where(F.col("date_value") == F.lit(end)).select("product_key")
    return on_day.join(stats, on="product_key", how="left")


def demand_forecast(master: DataFrame, dim_date: DataFrame, as_of: str,
                    horizon_end: str | None = None, days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Forecast per product and horizon day (calendar days after as_of, up to horizon_end).

    forecast = base * S[day month] / S[as_of month] * festival index * weekend index.
    The month ratio is 1 when either index is missing or the as_of one is 0;
    a missing festival or weekend index is 1.
    """
    base = trailing_stats_at(master, as_of, days).select("product_key", "base_demand")
    season = seasonality_index(master)
    as_of_month = dt.date.fromisoformat(as_of).month
    s_now = season.where(F.col("month_number") == as_of_month).select(
        "product_key", F.col("seasonality_index").alias("s_now"))
    horizon = dim_date.where(F.col("date_value") > F.lit(as_of).cast("date"))
    if horizon_end:
        horizon = horizon.where(F.col("date_value") <= F.lit(horizon_end).cast("date"))
    horizon = horizon.select("date_value", "month_number", "is_festival", "is_weekend")
    grid = _product_days(base, horizon)
    g = (grid.join(season, on=["product_key", "month_number"], how="left")
         .join(s_now, on="product_key", how="left")
         .join(festival_multiplier(master), on=["product_key", "is_festival"], how="left")
         .join(weekend_multiplier(master), on=["product_key", "is_weekend"], how="left"))
    ratio = F.when(F.col("seasonality_index").isNull() | F.col("s_now").isNull() | (F.col("s_now") == 0),
                   F.lit(1.0)).otherwise(F.col("seasonality_index") / F.col("s_now"))
    fc = (F.col("base_demand") * ratio * F.coalesce("festival_index", F.lit(1.0))
          * F.coalesce("weekend_index", F.lit(1.0)))
    return g.select("product_key", "date_value", fc.alias("forecast_demand"))


def month_after_end(as_of: str) -> str:
    """Last day of the calendar month following as_of's day."""
    nxt = dt.date.fromisoformat(as_of) + dt.timedelta(days=1)
    first_after = (nxt.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return (first_after - dt.timedelta(days=1)).isoformat()


def forecast_backtest(fact: DataFrame, dim_product: DataFrame, dim_date: DataFrame,
                      as_of: str = "2025-11-30", days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """Forecast the month after as_of from history up to as_of and compare with actual demand."""
    end = month_after_end(as_of)
    history = daily_master(fact, dim_product, dim_date, as_of)
    fc = demand_forecast(history, dim_date, as_of, horizon_end=end, days=days)
    predicted = fc.groupBy("product_key").agg(F.sum("forecast_demand").alias("forecast_total"))
    actual_master = daily_master(fact, dim_product, dim_date, end)
    actual = (actual_master.where(F.col("date_value") > F.lit(as_of).cast("date"))
              .groupBy("product_key").agg(F.sum("demand").cast("bigint").alias("actual_total")))
    out = dim_product.select("product_key").join(predicted, "product_key", "left").join(actual, "product_key", "left")
    out = out.withColumns({
        "forecast_total": F.coalesce("forecast_total", F.lit(0.0)),
        "actual_total": F.coalesce("actual_total", F.lit(0)).cast("bigint"),
    })
    return out.withColumn("abs_error", F.abs(F.col("forecast_total") - F.col("actual_total")))
