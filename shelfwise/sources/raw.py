"""Declared schemas of the raw inputs and schema-checked readers.

Raw tables are read with their declared column names and types, never
inferred. A file whose columns are missing or of another type fails the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, T.StructType] = {
    "inventory_transactions": T.StructType([
        T.StructField("txn_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("time_slot", T.StringType()),
        T.StructField("warehouse_id", T.StringType()),
        T.StructField("inflow_qty", T.IntegerType()),
        T.StructField("outflow_qty", T.IntegerType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]),
    "products_bronze": T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("purchase_price", T.DecimalType(10, 2)),
        T.StructField("sell_price", T.DecimalType(10, 2)),
        T.StructField("category", T.StringType()),
        T.StructField("base_price", T.DecimalType(10, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("supplier_id", T.StringType()),
    ]),
    "suppliers_bronze": T.StructType([
        T.StructField("supplier_id", T.StringType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("lead_time_days", T.IntegerType()),
        T.StructField("reliability_flag", T.StringType()),
    ]),
    "discounts_bronze": T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("discount_pct", T.DecimalType(5, 2)),
        T.StructField("discount_start_date", T.DateType()),
        T.StructField("discount_end_date", T.DateType()),
    ]),
    "date_dim": T.StructType([
        T.StructField("date", T.DateType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
    ]),
    "festivals": T.StructType([
        T.StructField("date_value", T.DateType()),
        T.StructField("festival_name", T.StringType()),
    ]),
    "category_map": T.StructType([
        T.StructField("category", T.StringType()),
        T.StructField("category_name", T.StringType()),
    ]),
}

RAW_TABLES = list(RAW_SCHEMAS)


class SchemaMismatch(ValueError):
    """A raw file does not fit its declared schema."""


def _check_parquet_schema(spark: SparkSession, path: str, table: str) -> None:
    # Reads only the file footers.
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in RAW_SCHEMAS[table].fields:
        if field.name not in found:
            raise SchemaMismatch(f"{table}: column {field.name} missing in {path}")
        if found[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{table}: column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")


# The CSV dialect of deliveries: UTF-8 with a header row. Text that holds commas, quotes or line breaks
# is quoted, with inner quotes doubled. An empty field is null and "" is empty text, so null needs a
# mark that no text can be. Times are UTC.
CSV_DIALECT = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "\x00", "emptyValue": "", "timeZone": "UTC",
               "encoding": "UTF-8", "mode": "FAILFAST", "enforceSchema": "false"}


def _csv_header(spark: SparkSession, path: str, table: str) -> list[str]:
    """The column names in the header of a CSV delivery; they must be the declared ones, in order.

    Case does not count, and a blank stands for an underscore ("Category Name").
    """
    names = spark.read.options(**CSV_DIALECT).csv(path).columns
    if [n.strip("\ufeff").lower().replace(" ", "_") for n in names] != RAW_SCHEMAS[table].names:
        raise SchemaMismatch(f"{table}: {path} has the columns {', '.join(names)}, declared are {', '.join(RAW_SCHEMAS[table].names)}")
    return names


def ingest_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A CSV delivery of a raw table, with its declared schema and every value unchanged.

    A file or a folder of files. Another header in any of them, a value of another
    type or a row with too few or too many fields fails the load when it is read.
    """
    declared = RAW_SCHEMAS[table]
    as_named = T.StructType([T.StructField(name, f.dataType) for name, f in zip(_csv_header(spark, path, table), declared, strict=True)])
    return spark.read.schema(as_named).options(**CSV_DIALECT).csv(path).toDF(*declared.names)


def read_raw(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw input with its declared schema. Parquet footers are checked against the schema first."""
    if fmt == "parquet":
        _check_parquet_schema(spark, path, table)
        return spark.read.schema(RAW_SCHEMAS[table]).parquet(path)
    if fmt == "csv":
        return ingest_csv(spark, path, table)
    raise ValueError(f"unsupported raw format {fmt!r}")


def raw_path(folder: str, table: str) -> str:
    """Location of a raw table's Parquet file inside a delivery folder."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def hadoop_path(spark: SparkSession, path: str):
    """(file system, path) of a path in any store that Spark reads."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def path_exists(spark: SparkSession, path: str) -> bool:
    files, at = hadoop_path(spark, path)
    return files.exists(at)


def read_raw_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All seven raw inputs of a delivery folder, as lazy DataFrames.

    An input without a Parquet file is read from TABLE.csv (see ingest_csv).
    """
    found = {}
    for t in RAW_TABLES:
        csv = f"{folder.rstrip('/')}/{t}.csv"
        use_csv = not path_exists(spark, raw_path(folder, t)) and path_exists(spark, csv)
        found[t] = ingest_csv(spark, csv, t) if use_csv else read_raw(spark, raw_path(folder, t), t)
    return found


def delivery_state(spark: SparkSession, folder: str) -> tuple:
    """Names, sizes and times of the files in a delivery folder; it changes when a file does."""
    files, at = hadoop_path(spark, folder)
    found, listing = [], files.listFiles(at, True)
    while listing.hasNext():
        f = listing.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))
