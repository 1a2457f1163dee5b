"""Reports that reconcile the movement feed with the fact, and closed months with later corrections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.functions import utc_date
from shelfwise.operators.joins import join_small
from shelfwise.operators.silver import clean_transactions, transaction_financials

AMOUNT = "decimal(28,2)"


def _versions(txns: DataFrame) -> DataFrame:
    """One row per recorded version of a source record, with its copies and when the next one was recorded.

    Dealing out by txn_id once serves both the grouping and the window.
    """
    others = [c for c in txns.columns if c not in ("txn_id", "recorded_at")]
    each = (txns.repartition("txn_id").groupBy("txn_id", "recorded_at")
            .agg(F.count(F.lit(1)).alias("copies"), F.max(F.struct(*others)).alias("v")))
    following = F.lead("recorded_at").over(Window.partitionBy("txn_id").orderBy("recorded_at"))
    return each.withColumn("replaced_at", following).select("txn_id", "recorded_at", "v.*", "copies", "replaced_at")


def _totals(rows: DataFrame, stages: dict[str, Column]) -> DataFrame:
    """Per stage, totals of rows, each counted as many times as the stage says."""
    def total(times: Column, column: Column, kind: str) -> Column:
        return F.coalesce(F.sum(times.cast("int") * column), F.lit(0)).cast(kind)

    money = "revenue" in rows.columns
    return rows.agg(F.array(*[F.struct(
        F.lit(stage).alias("stage"), total(times, F.lit(1), "bigint").alias("row_count"),
        *[total(times, F.coalesce(c, F.lit(0)).cast("bigint"), "bigint").alias(c) for c in ("inflow_qty", "outflow_qty")],
        (total(times, F.col("revenue"), AMOUNT) if money else F.lit(None).cast(AMOUNT)).alias("revenue"),
    ) for stage, times in stages.items()]).alias("stages")).select(F.inline("stages"))


def load_reconciliation(raw_txns: DataFrame, silver_txns: DataFrame, dim_product: DataFrame, dim_date: DataFrame,
                        dim_time: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows, units and revenue at each stage between the raw feed and the fact, always nine rows.

    raw - resends - superseded = silver; silver - rejected = loaded;
    loaded + product_copies + promotion_copies = fact.
    """
    one = F.lit(1)
    raw = _totals(_versions(raw_txns.select("txn_id", "recorded_at", "inflow_qty", "outflow_qty")), {
        "raw": F.col("copies"), "resends": F.col("copies") - 1, "superseded": F.col("replaced_at").isNotNull()})

    t = silver_txns.select("product_id", "transaction_date", "time_slot", "inflow_qty", "outflow_qty", "revenue")
    t = join_small(t, dim_product.groupBy("product_id").agg(F.count(one).alias("in_catalog")), on="product_id", how="left")
    dates = dim_date.select(F.col("date_value").alias("transaction_date"), F.lit(True).alias("dated")).distinct()
    t = join_small(t, dates, on="transaction_date", how="left")
    t = join_small(t, dim_time.select("time_slot", F.lit(True).alias("timed")).distinct(), on="time_slot", how="left")
    t = t.withColumn("n", F.when(F.col("dated") & F.col("timed"), F.coalesce("in_catalog", F.lit(0))).otherwise(0))
    n = F.col("n")
    silver = _totals(t, {"silver": one, "rejected": n == 0, "loaded": n > 0, "product_copies": F.greatest(n - 1, F.lit(0)),
                         "promotion_copies": -n})
    loaded = _totals(fact.select("inflow_qty", "outflow_qty", "revenue"), {"fact": one, "promotion_copies": one})
    return reduce(DataFrame.unionByName, [raw, silver, loaded]).groupBy("stage").agg(
        *[F.sum(c).alias(c) for c in ("row_count", "inflow_qty", "outflow_qty")], F.sum("revenue").cast(AMOUNT).alias("revenue"))


def month_close_restatement(raw_txns: DataFrame, products: DataFrame, discounts: DataFrame, close_days: int = 3) -> DataFrame:
    """Sales per month and warehouse as known when the month closed, and as known now.

    A month closes at 00:00 UTC, close_days days after the first of the next
    month. A version of a record counts as reported if it was the latest one
    when the month of its own date closed, so a correction that moves a record
    lowers one group and raises the other. Each version is priced once.
    """
    close = F.date_add(F.add_months(F.trunc("transaction_date", "month"), 1), close_days)
    v = _versions(raw_txns).withColumns({
        "current": F.col("replaced_at").isNull(),
        "reported": (utc_date("recorded_at") < close) & (F.col("replaced_at").isNull() | (utc_date("replaced_at") >= close))})
    v = v.filter("current OR reported")
    clean = clean_transactions(v, "current", "reported")
    priced = transaction_financials(clean, products, discounts)

    def total(column: str, when: str, kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(when), F.col(column))), F.lit(0)).cast(kind)

    return priced.groupBy(F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month_number"), "warehouse_id").agg(
        total("outflow_qty", "reported", "bigint").alias("reported_units"), total("outflow_qty", "current", "bigint").alias("current_units"),
        total("revenue", "reported", AMOUNT).alias("reported_revenue"), total("revenue", "current", AMOUNT).alias("current_revenue"),
    ).withColumn("restated_revenue", (F.col("current_revenue") - F.col("reported_revenue")).cast(AMOUNT))
