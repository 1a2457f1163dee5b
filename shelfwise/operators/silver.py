"""Cleaning, validation and enrichment of raw inputs into the silver layer.

Ids, codes and flags are trimmed of blanks and tabs and upper-cased so that
they match across tables. Rows failing validation go to reject tables with a
reason instead of vanishing. Exact repeats collapse; conflicting versions of
one id are kept, because only the source can say which one is right.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import clean_id, clean_text, ratio_round
from shelfwise.operators.joins import join_small, spread

UNKNOWN = "UNKNOWN"

# Validation bounds; lead times in days, discounts in percent.
LEAD_TIME_MIN, LEAD_TIME_MAX = 0, 365
DISCOUNT_MIN, DISCOUNT_MAX = 0, 100


# ---------------------------------------------------------------- suppliers

def _normalised_suppliers(raw: DataFrame) -> DataFrame:
    return raw.select(
        clean_id("supplier_id").alias("supplier_id"),
        clean_text("supplier_name").alias("supplier_name"),
        F.col("lead_time_days"),
        clean_id("reliability_flag").alias("reliability_flag"),
    )


def validate_lead_time(suppliers: DataFrame, lo: int = LEAD_TIME_MIN, hi: int = LEAD_TIME_MAX) -> DataFrame:
    """Add reject_reason: NULL_LEAD_TIME, LEAD_TIME_OUT_OF_RANGE, or null for a valid lead time."""
    reason = (F.when(F.col("lead_time_days").isNull(), "NULL_LEAD_TIME")
              .when(~F.col("lead_time_days").between(lo, hi), "LEAD_TIME_OUT_OF_RANGE"))
    return suppliers.withColumn("reject_reason", reason)


def silver_suppliers(raw: DataFrame, lo: int = LEAD_TIME_MIN, hi: int = LEAD_TIME_MAX) -> DataFrame:
    """Distinct cleaned suppliers with a lead time in [lo, hi]; null name or flag become UNKNOWN."""
    s = validate_lead_time(_normalised_suppliers(raw), lo, hi).filter(F.col("reject_reason").isNull())
    return s.select(
        "supplier_id",
        F.coalesce("supplier_name", F.lit(UNKNOWN)).alias("supplier_name"),
        "lead_time_days",
        F.coalesce("reliability_flag", F.lit(UNKNOWN)).alias("reliability_flag"),
    ).distinct()


def supplier_rejects(raw: DataFrame, lo: int = LEAD_TIME_MIN, hi: int = LEAD_TIME_MAX) -> DataFrame:
    """Raw supplier rows with a missing or out-of-range lead time, with the reason."""
    return validate_lead_time(_normalised_suppliers(raw), lo, hi).filter(F.col("reject_reason").isNotNull())


# ----------------------------------------------------------------- products

def product_margins(products: DataFrame) -> DataFrame:
    """unit_margin = sell - purchase; margin_percentage = 100 * margin / sell (0 at sell 0).

    Both are null when the purchase price is missing, and each is when it does not fit its type.
    """
    margin = (F.col("sell_price") - F.col("purchase_price")).try_cast("decimal(10,2)")
    pct = F.when(F.col("purchase_price").isNull(), F.lit(None)).when(
        F.col("sell_price") == 0, F.lit(0)).otherwise(
        ratio_round(margin, F.col("sell_price"), out_scale=2, times=100))
    return products.withColumns({
        "unit_margin": margin,
        "margin_percentage": pct.try_cast("decimal(5,2)"),
    })


def silver_products(raw: DataFrame, category_map: DataFrame) -> DataFrame:
    """Cleaned products with margins and the category's display name, exact repeats collapsed."""
    p = raw.select(
        clean_id("product_id").alias("product_id"),
        F.coalesce(clean_text("product_name"), F.lit(UNKNOWN)).alias("product_name"),
        F.coalesce(clean_id("category"), F.lit(UNKNOWN)).alias("category"),
        clean_id("status").alias("status"),
        "purchase_price", "sell_price", "base_price",
        clean_id("supplier_id").alias("supplier_id"),
    )
    p = product_margins(p)
    names = category_map.select("category", "category_name")
    p = join_small(p, names, on="category", how="left")
    return p.select(
        "product_id", "product_name", "category", "category_name", "status",
        "purchase_price", "sell_price", "base_price", "unit_margin", "margin_percentage",
        "supplier_id",
    ).distinct()


# ---------------------------------------------------------------- discounts

def _normalised_discounts(raw: DataFrame) -> DataFrame:
    return raw.select(
        clean_id("product_id").alias("product_id"),
        "discount_pct", "discount_start_date", "discount_end_date",
    )


def _discount_reason(lo: int, hi: int):
    pct, s, e = F.col("discount_pct"), F.col("discount_start_date"), F.col("discount_end_date")
    return (F.when(pct.isNull(), "NULL_PCT")
            .when((pct < lo) | (pct > hi), "PCT_OUT_OF_RANGE")
            .when(s.isNull() | e.isNull(), "MISSING_DATE")
            .when(s > e, "REVERSED_DATES"))


def validate_discounts(discounts: DataFrame, lo: int = DISCOUNT_MIN, hi: int = DISCOUNT_MAX) -> DataFrame:
    """Add reject_reason: the first failing test, or null for a valid promotion."""
    return discounts.withColumn("reject_reason", _discount_reason(lo, hi))


def discount_duration(discounts: DataFrame) -> DataFrame:
    """Days a promotion covers, both ends included, in line with the inclusive date match."""
    return discounts.withColumn(
        "discount_duration_days",
        (F.datediff("discount_end_date", "discount_start_date") + 1).cast("int"))


def silver_discounts(raw: DataFrame, lo: int = DISCOUNT_MIN, hi: int = DISCOUNT_MAX) -> DataFrame:
    """Valid promotions, distinct, with their inclusive length in days."""
    d = validate_discounts(_normalised_discounts(raw), lo, hi)
    d = d.filter(F.col("reject_reason").isNull()).drop("reject_reason").distinct()
    return discount_duration(d)


def discount_rejects(raw: DataFrame, lo: int = DISCOUNT_MIN, hi: int = DISCOUNT_MAX) -> DataFrame:
    """Invalid promotions, one row per raw row, with the first failing reason."""
    return validate_discounts(_normalised_discounts(raw), lo, hi).filter(F.col("reject_reason").isNotNull())


def day_span(dated: DataFrame, column: str) -> DataFrame:
    """One row: the first and last date in a column."""
    return dated.agg(F.min(column).alias("first_day"), F.max(column).alias("last_day"))


def promotion_days(discounts: DataFrame, span: DataFrame) -> DataFrame:
    """One row per promotion and day it covers (inclusive range) within the span.

    The span, one row of day_span(), keeps an open-ended promotion from covering
    days that no movement can have.

    Joining facts to this on (product_id, date) replaces a range join with an
    equi-join whose key also spreads a busy product over its days.
    """
    first, last = span.select("first_day").scalar(), span.select("last_day").scalar()
    within = discounts.withColumns({"first_day": F.greatest("discount_start_date", first), "last_day": F.least("discount_end_date", last)})
    return within.filter("first_day <= last_day").withColumn("day", F.explode(F.sequence("first_day", "last_day"))).drop("first_day", "last_day")


def promotions_by_product(discounts: DataFrame) -> DataFrame:
    """One row per product with the list of its promotions.

    A product has few promotions but each covers many days. So this stays small
    enough to go to every task, where promotion_days() would not, and movements
    find the promotions of their day without being moved themselves.
    """
    promotion = F.struct("discount_pct", "discount_start_date", "discount_end_date", "discount_duration_days")
    return discounts.groupBy("product_id").agg(F.collect_list(promotion).alias("promotions"))


def promotions_on(day: str) -> Column:
    """Those of the promotions column that cover a day; null without any promotions."""
    return F.filter("promotions", lambda p: F.col(day).between(p.discount_start_date, p.discount_end_date))


def deepest_discount_by_day(discounts: DataFrame, span: DataFrame) -> DataFrame:
    """Greatest discount_pct per product and day among the promotions covering it."""
    return (promotion_days(discounts, span)
            .groupBy("product_id", "day")
            .agg(F.max("discount_pct").alias("active_discount_pct")))


# ----------------------------------------------------------------- calendar

def enrich_calendar(dates: DataFrame) -> DataFrame:
    """Calendar with year, month number and full English month name."""
    d = F.col("date_value")
    return dates.withColumns({
        "year": F.year(d),
        "month_number": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
    })


def tag_festivals(calendar: DataFrame, festivals: DataFrame) -> DataFrame:
    """Add is_festival and festival_name; repeated festival rows count once."""
    fest = festivals.select("date_value", "festival_name").distinct()
    out = join_small(calendar, fest, on="date_value", how="left")
    return out.withColumn("is_festival", F.col("festival_name").isNotNull())


def silver_calendar(date_dim: DataFrame, festivals: DataFrame) -> DataFrame:
    """One row per calendar day with month attributes and festival flags."""
    cal = enrich_calendar(date_dim.withColumnRenamed("date", "date_value"))
    cal = tag_festivals(cal, festivals)
    return cal.select(
        "date_value",
        F.col("year").cast("int"), F.col("month_number").cast("int"), "month_name",
        "day_of_week", "is_weekend", "is_festival", "festival_name")


# ------------------------------------------------------------- transactions

TXN_COLUMNS = ["txn_id", "product_id", "transaction_date", "time_slot", "warehouse_id",
               "inflow_qty", "outflow_qty", "recorded_at"]


def latest_versions(txns: DataFrame) -> DataFrame:
    """The latest recorded version of every source record (one row per txn_id).

    Rows equal in txn_id and recorded_at are copies, so taking the greatest
    (recorded_at, other columns) struct per txn_id is deterministic. Few records
    come twice, so rows are dealt out before they are sorted, not sorted on both sides.
    """
    others = [c for c in TXN_COLUMNS if c not in ("txn_id", "recorded_at")]
    latest = F.max(F.struct("recorded_at", *others)).alias("v")
    return (spread(txns.select(*TXN_COLUMNS), "txn_id").groupBy("txn_id").agg(latest)
            .select("txn_id", *[F.col(f"v.{c}").alias(c) for c in others], F.col("v.recorded_at").alias("recorded_at")))


def product_prices(products: DataFrame) -> DataFrame:
    """One price per product id: the version with the highest sell, then purchase price."""
    best = F.max(F.struct("sell_price", "purchase_price")).alias("p")
    return (products.groupBy("product_id").agg(best)
            .select("product_id", F.col("p.sell_price").alias("sell_price"),
                    F.col("p.purchase_price").alias("purchase_price")))


def transaction_financials(txns: DataFrame, products: DataFrame, discounts: DataFrame) -> DataFrame:
    """Price movements: revenue net of the deepest active promotion, cost and gross profit.

    revenue = outflow * sell * (100 - d) / 100 rounded to cents (halves away
    from zero); cost = outflow * purchase; gross_profit = revenue - cost.
    Money is null for unknown products; cost and profit for unknown cost.
    """
    priced = join_small(txns, product_prices(products), on="product_id", how="left")
    priced = join_small(priced, promotions_by_product(discounts), on="product_id", how="left")
    deepest = F.array_max(F.transform(promotions_on("transaction_date"), lambda p: p.discount_pct))
    priced = priced.withColumn("active_discount_pct", deepest).drop("promotions")
    d = F.coalesce("active_discount_pct", F.lit(0).cast("decimal(5,2)"))
    qty = F.col("outflow_qty").cast("decimal(10,0)")
    gross = qty * F.col("sell_price") * (F.lit(100) - d)
    # six places hold the product exactly, and the cast rounds halves away from zero
    revenue = (gross * F.lit(Decimal("0.01"))).cast("decimal(18,2)")
    cost = (qty * F.col("purchase_price")).cast("decimal(18,2)")
    return priced.withColumns({"revenue": revenue, "cost": cost}).withColumn(
        "gross_profit", (F.col("revenue") - F.col("cost")).cast("decimal(18,2)"))


def clean_transactions(latest: DataFrame, *keep: str) -> DataFrame:
    """Ids, slots and warehouses trimmed and upper case; null quantities 0. keep: further columns to carry along."""
    return latest.select(
        "txn_id",
        clean_id("product_id").alias("product_id"),
        "transaction_date",
        clean_id("time_slot").alias("time_slot"),
        clean_id("warehouse_id").alias("warehouse_id"),
        F.coalesce("inflow_qty", F.lit(0)).alias("inflow_qty"),
        F.coalesce("outflow_qty", F.lit(0)).alias("outflow_qty"),
        "recorded_at", *keep,
    )


def silver_transactions(txns: DataFrame, products: DataFrame, discounts: DataFrame) -> DataFrame:
    """Latest versions, cleaned (ids trimmed and upper case, null quantities 0) and priced."""
    priced = transaction_financials(clean_transactions(latest_versions(txns)), products, discounts)
    return priced.select(*TXN_COLUMNS, "revenue", "cost", "gross_profit")
