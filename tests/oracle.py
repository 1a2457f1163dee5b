"""Compare a Spark query with reference SQL run by DuckDB over the same raw files."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from shelfwise.sources.raw import RAW_TABLES


def duck_rows(folder: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in [*RAW_TABLES, "stock_counts"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    idx = [cols.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return Decimal(v).normalize()
    return v


def same_rows(spark_df, folder: str, sql: str):
    cols = spark_df.columns
    a = Counter(tuple(_norm(v) for v in r) for r in spark_df.collect())
    b = Counter(tuple(_norm(v) for v in r) for r in duck_rows(folder, sql, cols))
    return a - b, b - a
