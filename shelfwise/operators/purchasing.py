"""Purchase order lines: cleaning and validation, how suppliers deliver, and whether deliveries reach the stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import clean_id, ratio_round
from shelfwise.operators.joins import join_small

ORDER_SCHEMA = T.StructType([
    T.StructField("po_line_id", T.LongType()),
    T.StructField("supplier_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("promised_date", T.DateType()),
    T.StructField("receipt_date", T.DateType()),
    T.StructField("ordered_qty", T.IntegerType()),
    T.StructField("received_qty", T.IntegerType()),
    T.StructField("recorded_at", T.TimestampType()),
])


def validate_orders(orders: DataFrame) -> DataFrame:
    """The latest version of every line, with cleaned ids and the first reason to reject it, if any."""
    others = [c for c in ORDER_SCHEMA.names if c not in ("po_line_id", "recorded_at")]
    latest = orders.groupBy("po_line_id").agg(F.max(F.struct("recorded_at", *others)).alias("v")).select("po_line_id", "v.*")
    latest = latest.withColumns({c: clean_id(c) for c in ("supplier_id", "product_id", "warehouse_id")})
    reason = (F.when(F.col("supplier_id").isNull(), "NO_SUPPLIER")
              .when(F.col("product_id").isNull(), "NO_PRODUCT")
              .when(F.col("ordered_qty").isNull() | (F.col("ordered_qty") <= 0), "BAD_ORDERED_QTY")
              .when(F.col("received_qty") < 0, "BAD_RECEIVED_QTY")
              .when(F.col("receipt_date").isNull() != F.col("received_qty").isNull(), "HALF_A_RECEIPT")
              .when(F.col("receipt_date") < F.col("order_date"), "RECEIVED_BEFORE_ORDER"))
    return latest.select(*ORDER_SCHEMA.names, reason.alias("reject_reason"))


def silver_purchase_orders(orders: DataFrame) -> DataFrame:
    """Valid lines, one row each. A rejected correction does not bring an earlier version back."""
    return validate_orders(orders).filter("reject_reason IS NULL").drop("reject_reason")


def purchase_order_rejects(orders: DataFrame) -> DataFrame:
    """Rejected lines with the first reason."""
    return validate_orders(orders).filter("reject_reason IS NOT NULL")


def supplier_delivery_performance(lines: DataFrame, suppliers: DataFrame, as_of: str) -> DataFrame:
    """Real lead times, punctuality and fill rate per supplier, beside the lead time it declares.

    Lead times are exact percentiles over counts per day, so a supplier with a
    third of all lines takes no more memory than any other. Lines promised after
    as_of or without a promise are not due and count in neither rate.
    """
    due = F.coalesce(F.col("promised_date") <= F.lit(as_of).cast("date"), F.lit(False))
    by_lead = lines.groupBy("supplier_id", F.datediff("receipt_date", "order_date").alias("lead")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(due, 1)).alias("due"),
        F.count(F.when(due & (F.col("receipt_date") <= F.col("promised_date")), 1)).alias("on_time"),
        F.sum(F.when(due, F.col("ordered_qty").cast("bigint"))).alias("ordered"),
        F.sum(F.when(due, F.least(F.coalesce("received_qty", F.lit(0)), "ordered_qty").cast("bigint"))).alias("received"))

    # a row for each day of lead time stands for n lines
    days = by_lead.filter("lead IS NOT NULL").withColumn("upto", F.expr("sum(n) OVER (PARTITION BY supplier_id ORDER BY lead)"))
    total = F.expr("sum(n) OVER (PARTITION BY supplier_id)")
    days = days.withColumn("all", total).groupBy("supplier_id").agg(
        F.min(F.when(F.col("upto") * 2 >= F.col("all"), F.col("lead"))).alias("median_lead_days"),
        F.min(F.when(F.col("upto") * 10 >= F.col("all") * 9, F.col("lead"))).alias("p90_lead_days"))

    def per_cent(part: str, whole: str):
        return F.when(F.col(whole) > 0, ratio_round(F.coalesce(part, F.lit(0)) * 100, F.col(whole), out_scale=2, in_scale=0)).cast("decimal(5,2)")

    each = by_lead.groupBy("supplier_id").agg(
        F.sum("n").alias("order_lines"), F.coalesce(F.sum(F.when(F.col("lead").isNotNull(), F.col("n"))), F.lit(0)).alias("delivered_lines"),
        *[F.sum(c).alias(c) for c in ("due", "on_time", "ordered", "received")])
    declared = suppliers.groupBy("supplier_id").agg(F.max("lead_time_days").alias("declared_lead_days"))
    each = join_small(join_small(each, days, "supplier_id", "left"), declared, "supplier_id", "left")
    return each.select("supplier_id", "order_lines", "delivered_lines", "median_lead_days", "p90_lead_days", "declared_lead_days",
                       per_cent("on_time", "due").alias("on_time_pct"), per_cent("received", "ordered").alias("fill_rate_pct"))


GOODS = ["product_id", "warehouse_id", "units"]  # what a delivery and its booking have in common


def match_receipts(lines: DataFrame, txns: DataFrame, booking_days: int = 3) -> DataFrame:
    """Deliveries matched one to one with bookings of the same goods, and what is left over on either side.

    In order of receipt, each delivery takes the earliest free booking from its day
    up to booking_days later. So both sides are queues, and the nth booking of a day
    takes the nth delivery still waiting then. How many deliveries are taken or
    too old follows from counts per day; only these are put in one row for each
    kind of goods. Rows then find each other by their numbers, however many a
    product has. Rows without a product, warehouse or day match nothing.
    """
    delivered = lines.where("received_qty > 0").select("po_line_id", "supplier_id", "product_id", "warehouse_id", "receipt_date",
                                                       F.col("received_qty").alias("units"), F.col("receipt_date").alias("day"))
    booked = txns.where("inflow_qty > 0").select("txn_id", "product_id", "warehouse_id", F.col("transaction_date").alias("booking_date"),
                                                 F.col("inflow_qty").cast("int").alias("units"), F.col("transaction_date").alias("day"))

    each = [df.dropna(subset=[*GOODS, "day"]).select(*GOODS, "day", F.lit(d).alias("d"), F.lit(b).alias("b"))
            for df, d, b in ((delivered, 1, 0), (booked, 0, 1))]
    days = each[0].unionByName(each[1]).groupBy(*GOODS, "day").agg(F.sum("d").alias("d"), F.sum("b").alias("b"))
    number = F.unix_date("day")
    until = Window.partitionBy(*GOODS).orderBy(number)
    days = days.select(*GOODS, F.struct(
        "day", "b", (F.sum("d").over(until) - F.col("d")).alias("before"), F.sum("d").over(until).alias("upto"),
        F.coalesce(F.sum("d").over(until.rangeBetween(Window.unboundedPreceding, -booking_days - 1)), F.lit(0)).alias("expired")).alias("at"))
    queue = days.groupBy(*GOODS).agg(F.sort_array(F.collect_list("at")).alias("days")).select(*GOODS, F.expr("""
        inline(aggregate(days, named_struct('gone', 0L, 'days', CAST(array() AS array<struct<day: date, before: bigint, upto: bigint, gone: bigint>>)),
            (q, at) -> named_struct(
                'gone', least(at.upto, greatest(q.gone, at.expired) + at.b),
                'days', concat(q.days, array(named_struct('day', at.day, 'before', at.before, 'upto', at.upto, 'gone', greatest(q.gone, at.expired))))),
            q -> q.days))"""))

    def numbered(rows: DataFrame, by: str, start: str) -> DataFrame:
        nth = F.row_number().over(Window.partitionBy(*GOODS, "day").orderBy(by))
        return rows.withColumn("nth", nth).join(queue, [*GOODS, "day"], "left").withColumn("n", F.col(start) + F.col("nth"))

    delivered = numbered(delivered, "po_line_id", "before").select("po_line_id", "supplier_id", "receipt_date", *GOODS, "n")
    booked = numbered(booked, "txn_id", "gone").select("txn_id", "booking_date", *GOODS, F.when(F.col("n") <= F.col("upto"), F.col("n")).alias("n"))
    status = F.when(F.col("txn_id").isNull(), "NOT_BOOKED").when(F.col("po_line_id").isNull(), "NO_DELIVERY").otherwise("MATCHED")
    return delivered.join(booked, [*GOODS, "n"], "full").select(
        "po_line_id", "txn_id", status.alias("status"), "supplier_id", "product_id", "warehouse_id", "receipt_date", "booking_date", "units")
