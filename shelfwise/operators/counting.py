"""Physical stock counts: cleaning, stock on hand per warehouse, transfers between warehouses, and losses between counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import clean_id
from shelfwise.operators.joins import join_small
from shelfwise.operators.silver import product_prices

COUNT_SCHEMA = T.StructType([
    T.StructField("count_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("count_date", T.DateType()),
    T.StructField("counted_qty", T.IntegerType()),
    T.StructField("counted_at", T.TimestampType()),
])
PLACE = ["product_id", "warehouse_id"]


def validate_counts(counts: DataFrame) -> DataFrame:
    """Every count with cleaned ids and the first reason to reject it, if any."""
    reason = (F.when(F.col("product_id").isNull(), "NO_PRODUCT")
              .when(F.col("warehouse_id").isNull(), "NO_WAREHOUSE")
              .when(F.col("counted_qty").isNull(), "UNREADABLE")
              .when(F.col("counted_qty") < 0, "NEGATIVE"))
    return counts.withColumns({c: clean_id(c) for c in PLACE}).select(*COUNT_SCHEMA.names, reason.alias("reject_reason"))


def silver_stock_counts(counts: DataFrame) -> DataFrame:
    """The last valid count of each product, warehouse and day. A recount that can't be read replaces nothing."""
    last = F.max(F.struct("counted_at", "count_id", "counted_qty")).alias("last")
    return (validate_counts(counts).filter("reject_reason IS NULL").groupBy(*PLACE, "count_date").agg(last)
            .select(*PLACE, "count_date", "last.counted_qty", "last.counted_at", "last.count_id"))


def stock_count_rejects(counts: DataFrame) -> DataFrame:
    """Rejected counts with the first reason, resent ones once."""
    return validate_counts(counts).filter("reject_reason IS NOT NULL").distinct()


def _days(counts: DataFrame, txns: DataFrame) -> DataFrame:
    """Rows (product_id, warehouse_id, day, counted_qty, moved) for each day with a count or a movement.

    moved is the net movement of the place up to the end of that day. Movements
    are added up by day before they are put in order, so the busiest product has
    no more rows in one task than its days.
    """
    moves = txns.select(*PLACE, F.col("transaction_date").alias("day"), (F.col("inflow_qty") - F.col("outflow_qty")).cast("bigint").alias("net"),
                        F.lit(None).cast("int").alias("counted_qty"))
    sheets = counts.select(*PLACE, F.col("count_date").alias("day"), F.lit(0).cast("bigint").alias("net"), "counted_qty")
    days = moves.unionByName(sheets).dropna(subset=PLACE).groupBy(*PLACE, "day").agg(F.sum("net").alias("net"), F.max("counted_qty").alias("counted_qty"))
    return days.select(*PLACE, "day", "counted_qty", F.sum("net").over(Window.partitionBy(*PLACE).orderBy("day")).alias("moved"))


def warehouse_stock_on_hand(counts: DataFrame, txns: DataFrame, as_of: str) -> DataFrame:
    """Per product and warehouse: the last count up to as_of and the movements after its day.

    A place that was never counted has its whole net flow and no stock on hand.
    """
    day = F.lit(as_of).cast("date")
    days = _days(counts.where(F.col("count_date") <= day), txns.where(F.col("transaction_date") <= day))
    places = days.groupBy(*PLACE).agg(F.max(F.when(F.col("counted_qty").isNotNull(), F.struct("day", "counted_qty", "moved"))).alias("count"),
                                      F.max(F.struct("day", "moved")).alias("last"))
    flow = F.col("last.moved") - F.coalesce("count.moved", F.lit(0))
    return places.select(*PLACE, F.col("count.day").alias("last_count_date"), "count.counted_qty", flow.alias("net_flow"),
                         (F.col("count.counted_qty") + flow).alias("stock_on_hand"))


def plan_transfers(on_hand: DataFrame, txns: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Units of each product to send between warehouses, so that surplus stock covers what others will miss.

    A warehouse needs what left it in the last `days` days. The greatest surplus
    serves the greatest shortage first, unit by unit. Surplus and missing units are
    two lines of the same scale; every piece between neighbouring ends on
    either line has one sender and one receiver, so no pairs are tried. Places that
    were never counted take no part.
    """
    day = F.lit(as_of).cast("date")
    sold = txns.where((F.col("transaction_date") > F.date_sub(day, days)) & (F.col("transaction_date") <= day)) \
        .groupBy(*PLACE).agg(F.sum("outflow_qty").cast("bigint").alias("need"))
    stock = on_hand.where(F.col("stock_on_hand").isNotNull()).join(sold, PLACE, "left")
    spare = F.greatest("stock_on_hand", F.lit(0)) - F.greatest(F.coalesce("need", F.lit(0)), F.lit(0))
    places = stock.select(*PLACE, spare.alias("spare")).where("spare <> 0").withColumn("sends", F.col("spare") > 0)

    line = Window.partitionBy("product_id", "sends").orderBy(F.abs("spare").desc(), "warehouse_id")
    ends = places.withColumn("end", F.sum(F.abs("spare")).over(line))
    order = Window.partitionBy("product_id").orderBy("end", "sends")
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    pieces = ends.select(
        "product_id", F.first(F.when(F.col("sends"), F.col("warehouse_id")), ignorenulls=True).over(onward).alias("from_warehouse_id"),
        F.first(F.when(~F.col("sends"), F.col("warehouse_id")), ignorenulls=True).over(onward).alias("to_warehouse_id"),
        (F.col("end") - F.coalesce(F.lag("end").over(order), F.lit(0))).alias("units"))
    return pieces.where("units > 0").dropna()


def stock_loss_audit(counts: DataFrame, txns: DataFrame, products: DataFrame) -> DataFrame:
    """Per count with an earlier one: the stock that the books expect, and what is lost in units and at purchase price.

    Found stock counts as a negative loss. The value is null where the product is
    not in the catalog or has no purchase price.
    """
    before = Window.partitionBy(*PLACE).orderBy("day")
    counted = _days(counts, txns).where(F.col("counted_qty").isNotNull()).withColumn("before", F.lag(F.struct("day", "counted_qty", "moved")).over(before))
    counted = counted.where(F.col("before").isNotNull()).withColumn("book_qty", F.col("before.counted_qty") + F.col("moved") - F.col("before.moved"))
    counted = join_small(counted.withColumn("lost_units", F.col("book_qty") - F.col("counted_qty")), product_prices(products), "product_id", "left")
    value = (F.col("lost_units").cast("decimal(18,0)") * F.col("purchase_price")).cast("decimal(28,2)")
    return counted.select(*PLACE, F.col("day").alias("count_date"), F.col("before.day").alias("previous_count_date"), "book_qty", "counted_qty",
                          "lost_units", value.alias("lost_value"))
