"""Data-quality reports: key and column checks, duplicates, conflicts and audits.

The catalog does not enforce primary keys, foreign keys, NOT NULL or string
lengths, so these reports state every violation as rows a team can act on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import clean_id, utc_date
from shelfwise.operators.joins import spread


def load_counts(counts: dict[str, DataFrame], name_col: str = "count_name") -> DataFrame:
    """One row per named table with its row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(name_col), "row_count")
             for n, df in counts.items()]
    return reduce(DataFrame.unionByName, parts)


# Checked key columns of each gold dimension: surrogate key and natural id.
PRIMARY_KEYS = {
    "dim_supplier": ["supplier_key", "supplier_id"],
    "dim_product": ["product_key", "product_id"],
    "dim_date": ["date_key", "date_value"],
    "dim_time": ["time_key", "time_slot"],
    "dim_warehouse": ["warehouse_key", "warehouse_id"],
}


def check_primary_keys(dims: dict[str, DataFrame]) -> DataFrame:
    """Null or repeated key values per checked column; a clean column gives no row."""
    parts = []
    for table, cols in PRIMARY_KEYS.items():
        for c in cols:
            g = dims[table].groupBy(F.col(c).alias("_v")).agg(F.count(F.lit(1)).alias("row_count"))
            g = g.where(F.col("_v").isNull() | (F.col("row_count") >= 2))
            as_text = F.date_format("_v", "yyyy-MM-dd") if c == "date_value" else F.col("_v").cast("string")
            parts.append(g.select(
                F.lit(table).alias("table_name"), F.lit(c).alias("key_column"),
                F.when(F.col("_v").isNotNull(), as_text).alias("key_value"),
                F.when(F.col("_v").isNull(), "NULL").otherwise("DUPLICATE").alias("problem"),
                "row_count"))
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(dim_supplier: DataFrame, dim_product: DataFrame, dim_date: DataFrame,
                       dim_time: DataFrame, fact: DataFrame) -> DataFrame:
    """Orphan count per declared foreign key; null references are not orphans."""
    def orphans(name, child, col, parent, pcol):
        keys = parent.select(F.col(pcol).alias(col)).distinct()
        # rows per key first, so that only distinct keys are joined, however often one occurs
        o = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n")).join(keys, on=col, how="left_anti")
        return o.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_rows")).select(F.lit(name).alias("fk_name"), "orphan_rows")

    parts = [
        orphans("dim_product.supplier_key", dim_product, "supplier_key", dim_supplier, "supplier_key"),
        orphans("fact.product_key", fact, "product_key", dim_product, "product_key"),
        orphans("fact.supplier_key", fact, "supplier_key", dim_supplier, "supplier_key"),
        orphans("fact.date_key", fact, "date_key", dim_date, "date_key"),
        orphans("fact.time_key", fact, "time_key", dim_time, "time_key"),
    ]
    return reduce(DataFrame.unionByName, parts)


# Declared maximum lengths (characters) of the strict gold schema's strings.
MAX_LENGTHS = {
    "supplier_id": 50, "reliability_flag": 50, "product_id": 50, "status": 50,
    "time_slot": 50, "warehouse_id": 50,
    "supplier_name": 200, "product_name": 200, "festival_name": 200,
    "category": 100,
    "month_name": 20, "day_of_week": 20,
}

# Columns allowed to be null in the strict schema.
NULLABLE = {
    ("dim_date", "festival_name"),
    ("fact_inventory_daily", "discount_start_date"),
    ("fact_inventory_daily", "discount_end_date"),
    ("fact_inventory_daily", "discount_duration_days"),
}


def check_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Null and over-long counts per column, in one aggregate pass per table."""
    parts = []
    for table, df in tables.items():
        aggs, meta = [], []
        for i, f in enumerate(df.schema.fields):
            is_str = isinstance(f.dataType, T.StringType)
            max_len = MAX_LENGTHS.get(f.name) if is_str else None
            aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n{i}"))
            long = F.count_if(F.length(f.name) > max_len) if max_len else F.lit(0).cast("bigint")
            aggs.append(long.alias(f"l{i}"))
            meta.append((f.name, (table, f.name) not in NULLABLE, max_len, i))
        row = df.agg(*aggs)
        entries = [F.struct(F.lit(n).alias("column_name"), F.lit(m).alias("must_fill"),
                            F.lit(ml).cast("int").alias("max_length"),
                            F.col(f"n{i}").alias("null_count"), F.col(f"l{i}").alias("too_long_count"))
                   for n, m, ml, i in meta]
        parts.append(row.select(F.explode(F.array(*entries)).alias("e")).select(
            F.lit(table).alias("table_name"), "e.*"))
    return reduce(DataFrame.unionByName, parts)


def id_conflicts(silver_products: DataFrame, silver_suppliers: DataFrame) -> DataFrame:
    """Ids with two or more distinct cleaned versions, with the spread of price or lead time."""
    dec = "decimal(10,2)"
    p = silver_products.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("sell_price").cast(dec).alias("min_value"), F.max("sell_price").cast(dec).alias("max_value"))
    s = silver_suppliers.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("lead_time_days").cast(dec).alias("min_value"), F.max("lead_time_days").cast(dec).alias("max_value"))
    p = p.select(F.lit("product").alias("entity"), F.col("product_id").alias("natural_id"), "versions",
                 "min_value", "max_value")
    s = s.select(F.lit("supplier").alias("entity"), F.col("supplier_id").alias("natural_id"), "versions",
                 "min_value", "max_value")
    return p.unionByName(s).where(F.col("versions") >= 2)


def overlapping_promotions(silver_discounts: DataFrame) -> DataFrame:
    """Pairs of promotions of one product sharing at least one day, with the shared day count.

    Two ranges overlap exactly when one starts on a day the other covers.
    Each promotion's covered days are matched with the start days of the
    product's promotions, an equi-join on (product, day) that forms each
    overlapping pair once (twice when both start together, then deduplicated)
    and never forms a pair that does not overlap. Days after the last start
    match nothing and are left out.
    """
    last_start = silver_discounts.agg(F.max("discount_start_date")).scalar()
    cols = ["discount_start_date", "discount_end_date", "discount_pct"]
    covered = silver_discounts.withColumn("last_day", F.least("discount_end_date", last_start)).select(
        "product_id", F.struct(*cols).alias("a"), F.explode(F.sequence("discount_start_date", "last_day")).alias("day"))
    starts = silver_discounts.select("product_id", F.struct(*cols).alias("b"),
                                     F.col("discount_start_date").alias("day"))
    pairs = covered.join(starts, on=["product_id", "day"]).where(F.col("a") != F.col("b"))
    pairs = pairs.select("product_id", F.least("a", "b").alias("first"), F.greatest("a", "b").alias("second"))
    pairs = pairs.distinct()
    overlap = F.datediff(F.least("first.discount_end_date", "second.discount_end_date"),
                         F.col("second.discount_start_date")) + 1
    return pairs.select(
        "product_id",
        F.col("first.discount_start_date").alias("first_start"), F.col("first.discount_end_date").alias("first_end"),
        F.col("first.discount_pct").alias("first_pct"),
        F.col("second.discount_start_date").alias("second_start"),
        F.col("second.discount_end_date").alias("second_end"),
        F.col("second.discount_pct").alias("second_pct"), overlap.cast("int").alias("overlap_days"))


def late_transactions(latest: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Latest versions recorded more than late_after_days after their business date (UTC)."""
    days_late = F.datediff(utc_date("recorded_at"), F.col("transaction_date")).cast("int")
    return (latest.select("txn_id", clean_id("product_id").alias("product_id"), "transaction_date",
                          "recorded_at", days_late.alias("days_late"))
            .where(F.col("days_late") > late_after_days))


def transaction_corrections(raw_txns: DataFrame) -> DataFrame:
    """Records with two or more recorded versions: first and last version side by side."""
    g = raw_txns.groupBy("txn_id").agg(
        F.count_distinct("recorded_at").alias("versions"),
        F.min(F.struct("recorded_at", "outflow_qty")).alias("first"),
        F.max(F.struct("recorded_at", "outflow_qty")).alias("last"))
    g = g.where(F.col("versions") >= 2)
    return g.select(
        "txn_id", "versions",
        F.col("first.recorded_at").alias("first_recorded_at"), F.col("last.recorded_at").alias("last_recorded_at"),
        F.col("first.outflow_qty").alias("first_outflow_qty"), F.col("last.outflow_qty").alias("last_outflow_qty"),
        (F.col("last.outflow_qty") - F.col("first.outflow_qty")).alias("outflow_change"))


def raw_duplicate_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and exact repeats per raw table.

    One grouping over all columns (nulls equal to nulls) gives both counts. Most
    rows are distinct, so they are dealt out first and grouped once.
    """
    parts = []
    for name, df in raw.items():
        copies = spread(df, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(copies.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows")).select(
            F.lit(name).alias("table_name"), "row_count", "distinct_rows",
            (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows")))
    return reduce(DataFrame.unionByName, parts)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls, distinct values and, for text, its length in all values together.

    Two copies of a table have equal profiles, so a profile shows whether a load changed any value.
    """
    parts = []
    for name, df in tables.items():
        text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
        # one grouping per column and value counts the rows; the distinct values are then its groups
        each = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
                                             for c in df.columns])).alias("c")).select("c.*")
        each = each.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        length = F.coalesce(F.sum(F.char_length("value") * F.col("n")), F.lit(0))
        found = each.groupBy("column_name").agg(
            F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
            F.count("value").alias("distinct_values"), length.alias("text_length"))
        # an empty table has its columns too
        columns = df.sparkSession.createDataFrame([(name, c, c in text) for c in df.columns], "table_name string, column_name string, is_text boolean")
        parts.append(columns.join(F.broadcast(found), "column_name", "left").select(
            "table_name", "column_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "distinct_values")],
            F.when(F.col("is_text"), F.coalesce("text_length", F.lit(0))).cast("bigint").alias("text_length")))
    return reduce(DataFrame.unionByName, parts)
