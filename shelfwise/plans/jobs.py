"""Batch jobs that write layers: raw ingest, silver and gold refresh, plan publishing.

Jobs publish through shelfwise.sources.catalog, so an interrupted run leaves
the previous tables readable and a rerun gives the same tables.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import abc as A
from shelfwise.operators import gold as G
from shelfwise.operators import promotions as P
from shelfwise.operators import quality as Q
from shelfwise.operators import silver as S
from shelfwise.operators import stock as ST
from shelfwise.operators import suppliers as SU
from shelfwise.plans.warehouse import GoldTables, Warehouse
from shelfwise.sources.catalog import (Layers, ensure_namespace, month_of, month_of_key, open_layers, publish_versions, read_table,
                                       refresh_layer, write_version)
from shelfwise.sources.raw import RAW_SCHEMAS, RAW_TABLES, hadoop_path, ingest_csv, path_exists, read_raw_folder


def raw_ingest(spark: SparkSession, folder: str, root: str, namespace: str = "raw") -> DataFrame:
    """Store every raw input unchanged under `namespace` and report row counts."""
    raw = read_raw_folder(spark, folder)
    stored = refresh_layer(spark, namespace, {t: raw[t] for t in RAW_TABLES}, root)
    return Q.load_counts(stored, name_col="table_name")


def csv_raw_load(spark: SparkSession, folder: str, root: str, namespace: str = "raw") -> DataFrame:
    """Store a delivery of CSV files, TABLE.csv each, under `namespace` and report a profile of every column.

    The previous tables stay in place if any file does not fit its schema.
    """
    return Q.column_profile(refresh_layer(spark, namespace, {t: ingest_csv(spark, f"{folder.rstrip('/')}/{t}.csv", t) for t in RAW_TABLES}, root))


def stored_raw(spark: SparkSession, namespace: str = "raw") -> dict[str, DataFrame]:
    return {t: read_table(spark, namespace, t) for t in RAW_TABLES}


def silver_refresh(spark: SparkSession, raw: dict[str, DataFrame], root: str,
                   namespace: str = "silver") -> DataFrame:
    """Rebuild all silver tables (and reject tables) and report their row counts."""
    stored = refresh_layer(spark, namespace, Warehouse(spark, raw).silver_tables(), root, {"transactions": month_of("transaction_date")})
    return Q.load_counts(stored, name_col="table_name")


def stored_silver(spark: SparkSession, namespace: str = "silver") -> dict[str, DataFrame]:
    names = ["suppliers", "supplier_rejects", "products", "discounts", "discount_rejects", "calendar",
             "transactions"]
    return {n: read_table(spark, namespace, n).drop("month") for n in names}


def gold_refresh(spark: SparkSession, silver: dict[str, DataFrame], root: str,
                 namespace: str = "gold") -> DataFrame:
    """Rebuild the star schema and report six counts.

    All tables are written first, with the key, foreign-key and column checks and
    the fact's reject list beside them. Only then do readers see them, together:
    a run that stops earlier leaves the previous star schema in place.
    """
    versions: dict[str, str] = {}

    def write(name: str, df: DataFrame, month: Column | None = None) -> DataFrame:
        table, versions[name] = write_version(df, namespace, name, root, month)
        return table

    dims = {"dim_supplier": write("dim_supplier", G.dim_supplier(silver["suppliers"]))}
    dims["dim_product"] = write("dim_product", G.dim_product(silver["products"], dims["dim_supplier"]))
    dims["dim_date"] = write("dim_date", G.dim_date(silver["calendar"]))
    dims["dim_time"] = write("dim_time", G.dim_time(silver["transactions"]))
    dims["dim_warehouse"] = write("dim_warehouse", G.dim_warehouse(silver["transactions"]))
    fact = G.fact_inventory(silver["transactions"], dims["dim_product"], dims["dim_date"], dims["dim_time"], silver["discounts"])
    fact = write("fact_inventory_daily", fact, month_of_key("date_key")).select(*G.FACT_COLUMNS)
    write("fact_load_rejects", G.fact_load_rejects(silver["transactions"], dims["dim_product"], dims["dim_date"], dims["dim_time"]))
    write("check_primary_keys", Q.check_primary_keys(dims))
    write("check_foreign_keys", Q.check_foreign_keys(dims["dim_supplier"], dims["dim_product"], dims["dim_date"], dims["dim_time"], fact))
    strict = {k: dims[k] for k in ["dim_supplier", "dim_product", "dim_date", "dim_time"]}
    write("check_columns", Q.check_columns({**strict, "fact_inventory_daily": fact}))
    publish_versions(spark, root, {namespace: versions})
    return Q.load_counts({
        "silver_transactions": silver["transactions"],
        "gold_fact_rows": fact,
        "dim_products": dims["dim_product"],
        "dim_suppliers": dims["dim_supplier"],
        "dim_dates": dims["dim_date"],
        "dim_times": dims["dim_time"],
    })


def stored_gold(spark: SparkSession, namespace: str = "gold") -> GoldTables:
    names = ["dim_supplier", "dim_product", "dim_date", "dim_time", "dim_warehouse", "fact_inventory_daily"]
    return GoldTables(spark, {n: read_table(spark, namespace, n) for n in names})


def analytic_results(gold) -> dict[str, DataFrame]:
    """The four results that SQL users read, by the name of their view."""
    return {
        "v_abc_product": A.abc_classification(gold.fact, gold.dim_product),
        "v_supplier_performance": SU.supplier_scorecard(gold.fact, gold.dim_supplier, gold.dim_product),
        "v_discount_leakage": P.promotion_impact(gold.daily_sales, gold.dim_product),
        "v_monthly_turnover": ST.monthly_turnover(gold.fact, gold.dim_product, gold.dim_date, days=gold.stock_days),
    }


def _write_results(gold, layers: Layers) -> dict[str, dict[str, str]]:
    """Store the four results and return the permanent views over them, by layer."""
    results = analytic_results(gold)
    for view, df in results.items():
        layers.write(df, "reports", view.removeprefix("v_"))
    return {"analytics": {view: f"SELECT * FROM `reports{layers.suffix}`.`{view.removeprefix('v_')}`" for view in results}}


def _sizes(spark: SparkSession, names: list[str]) -> list[int]:
    """Rows that a full select of each table or view returns."""
    return [spark.sql(f"SELECT count(*) FROM {name}").first()[0] for name in names]


def analytics_views(spark: SparkSession, gold, layers: Layers) -> DataFrame:
    """Define the four views and report how many rows a full select of each returns."""
    views = _write_results(gold, layers)
    layers.publish(["reports"], views)
    names = list(views["analytics"])
    rows = _sizes(spark, [f"`analytics{layers.suffix}`.`{v}`" for v in names])
    return spark.createDataFrame(list(zip(names, rows, strict=True)), "view_name string, row_count bigint")


def warehouse_build(spark: SparkSession, raw: dict[str, DataFrame], root: str, suffix: str = "") -> DataFrame:
    """Load a delivery into permanent raw, silver and gold tables and analytic views, and report their sizes.

    Every table is written first, then all become current with one record. A run
    that stops earlier leaves the previous warehouse whole; a rerun replaces it.
    The sizes are read by name in a session of its own, as a later user would.
    """
    layers = Layers(spark, root, suffix)
    w = Warehouse(spark, {t: layers.write(df, "raw", t) for t, df in raw.items()}, layers)
    tables = {"raw": list(raw), "silver": list(w.silver_tables()), "gold": [*w.gold_tables(), "fact_inventory_undated"]}
    assert w.fact_undated is not None and w.fact_load_rejects is not None  # written with the rest
    views = _write_results(w, layers)
    layers.publish(["raw", "silver", "gold", "reports"], views)

    later = spark.newSession()
    open_layers(later, root)
    found = [(layer, name, "table") for layer, names in tables.items() for name in names] + [("analytics", v, "view") for v in views["analytics"]]
    rows = _sizes(later, [f"`{layer}{suffix}`.`{name}`" for layer, name, _ in found])
    return spark.createDataFrame([(*f, n) for f, n in zip(found, rows, strict=True)],
                                 "layer string, object_name string, object_type string, row_count bigint")


# Hash buckets of the stored latest-version table; a merge rewrites only the buckets its batch touches.
LATEST_BUCKETS = 64


def _create_bucketed(spark: SparkSession, name: str, location: str) -> None:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_SCHEMAS["inventory_transactions"])
    spark.sql(f"CREATE TABLE {name} ({cols}, bucket int) USING parquet PARTITIONED BY (bucket) LOCATION '{location}'")


def _recall_buckets(spark: SparkSession, name: str, folder: str) -> None:
    """Enter a stored latest-version table in the catalog if its files exist and the catalog lacks it."""
    if spark.catalog.tableExists(name.replace("`", "")) or not path_exists(spark, folder):
        return
    files, at = hadoop_path(spark, folder)
    newest: dict[str, str] = {}
    for version in sorted(v.getPath().toString() for v in files.listStatus(at)):
        if path_exists(spark, f"{version}/_SUCCESS"):  # a write that was cut short does not count
            newest |= {b.getPath().getName(): b.getPath().toString() for b in files.listStatus(hadoop_path(spark, version)[1]) if b.isDirectory()}
    if newest:
        _create_bucketed(spark, name, min(newest.values()).rpartition("/")[0])
        for bucket, location in newest.items():
            spark.sql(f"ALTER TABLE {name} ADD PARTITION ({bucket}) LOCATION '{location}'")


def merge_latest_versions(spark: SparkSession, batch: DataFrame, root: str, namespace: str = "raw",
                          table: str = "transactions_latest", buckets: int = LATEST_BUCKETS) -> DataFrame:
    """Upsert a batch of raw transaction records into the latest-version table.

    The table is partitioned by a hash bucket of txn_id. A merge reads only
    the buckets the batch touches, keeps the latest version per txn_id over
    stored and new rows, writes those buckets to a fresh folder and points
    each touched partition at it. A stored row is replaced only by a later
    recorded_at; replaying a batch, or merging batches in any order, gives
    the same table. Each record lives in one bucket, so a reader never sees
    half of a merge for any record.

    The catalog may forget the table when the application ends. Its files tell
    which version of each bucket is the newest, so a later application goes on
    from there.
    """
    ensure_namespace(spark, namespace, root)
    name = f"`{namespace}`.`{table}`"
    bucket = F.pmod(F.xxhash64("txn_id"), F.lit(buckets)).cast("int").alias("bucket")
    rows = S.latest_versions(batch.select(*S.TXN_COLUMNS))
    folder = f"{root}/{namespace}.db/{table}"
    version = f"{folder}/v-{time.time_ns():020d}-{uuid.uuid4().hex}"
    _recall_buckets(spark, name, folder)
    if not spark.catalog.tableExists(name.replace("`", "")):
        rows.select(*S.TXN_COLUMNS, bucket).write.partitionBy("bucket").parquet(version)
        _create_bucketed(spark, name, version)
        spark.sql(f"MSCK REPAIR TABLE {name}")
        return read_table(spark, namespace, table).select(*S.TXN_COLUMNS)
    # at most `buckets` values
    touched = sorted(r.bucket for r in rows.select(bucket).distinct().collect())
    if not touched:
        return read_table(spark, namespace, table).select(*S.TXN_COLUMNS)
    stored = read_table(spark, namespace, table).where(F.col("bucket").isin(touched)).select(*S.TXN_COLUMNS)
    merged = S.latest_versions(stored.unionByName(rows))
    merged.select(*S.TXN_COLUMNS, bucket).write.partitionBy("bucket").parquet(version)
    for b in touched:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (bucket={b}) LOCATION '{version}/bucket={b}'")
        spark.sql(f"ALTER TABLE {name} PARTITION (bucket={b}) SET LOCATION '{version}/bucket={b}'")
    spark.sql(f"REFRESH TABLE {name}")
    return read_table(spark, namespace, table).select(*S.TXN_COLUMNS)


def publish_reorder_plan(plan: DataFrame, path: str, period: str) -> DataFrame:
    """Store one period's plan in a period-partitioned table, replacing only that period."""
    spark = plan.sparkSession
    (plan.withColumn("period", F.lit(period)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(path))
    return spark.read.parquet(path).where(F.col("period") == period)
