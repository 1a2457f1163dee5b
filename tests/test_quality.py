"""Quality reports find faults injected into otherwise clean tables."""

import datetime as dt
from decimal import Decimal as D

from shelfwise.operators import quality as Q


def _dims(spark):
    sup = spark.createDataFrame(
        [(1, "SUP1", "Supplier one", 5, "HIGH"), (2, "SUP1", "x" * 201, 3, None), (2, "SUP3", "s", 1, "LOW")],
        "supplier_key int, supplier_id string, supplier_name string, lead_time_days int, reliability_flag string")
    prod = spark.createDataFrame(
        [(1, "SKU1", "p", "SNK", "ACTIVE", D("1.00"), D("2.00"), D("1.00"), D("50.00"), 1),
         (2, "SKU2", "q", "SNK", "ACTIVE", None, D("2.00"), None, None, 9)],
        "product_key int, product_id string, product_name string, category string, status string, "
        "purchase_price decimal(10,2), sell_price decimal(10,2), unit_margin decimal(10,2), "
        "margin_percentage decimal(5,2), supplier_key int")
    date = spark.createDataFrame(
        [(20250301, dt.date(2025, 3, 1), 2025, 3, "March", "Saturday", True, False, None)],
        "date_key int, date_value date, year int, month_number int, month_name string, day_of_week string, "
        "is_weekend boolean, is_festival boolean, festival_name string")
    time = spark.createDataFrame([(1, "MORNING"), (None, "NIGHT")], "time_key int, time_slot string")
    wh = spark.createDataFrame([(1, "WH-01")], "warehouse_key int, warehouse_id string")
    fact = spark.createDataFrame(
        [(1, 1, 20250301, 1, "WH-01", 0, 1), (3, 1, 20250302, None, None, 0, 1), (2, 9, 20250301, 7, "WH-01", 1, 0)],
        "product_key int, supplier_key int, date_key int, time_key int, warehouse_id string, inflow_qty int, "
        "outflow_qty int")
    return sup, prod, date, time, wh, fact


def test_primary_key_report(spark):
    sup, prod, date, time, wh, _ = _dims(spark)
    rows = Q.check_primary_keys({"dim_supplier": sup, "dim_product": prod, "dim_date": date,
                                 "dim_time": time, "dim_warehouse": wh}).collect()
    got = sorted((r.table_name, r.key_column, r.key_value, r.problem, r.row_count) for r in rows)
    assert got == [("dim_supplier", "supplier_id", "SUP1", "DUPLICATE", 2),
                   ("dim_supplier", "supplier_key", "2", "DUPLICATE", 2),
                   ("dim_time", "time_key", None, "NULL", 1)]


def test_foreign_key_report(spark):
    sup, prod, date, time, _, fact = _dims(spark)
    got = {r.fk_name: r.orphan_rows for r in Q.check_foreign_keys(sup, prod, date, time, fact).collect()}
    assert got == {"dim_product.supplier_key": 1, "fact.product_key": 1, "fact.supplier_key": 1,
                   "fact.date_key": 1, "fact.time_key": 1}


def test_column_report(spark):
    sup, prod, _, _, _, fact = _dims(spark)
    rows = {(r.table_name, r.column_name): r for r in
            Q.check_columns({"dim_supplier": sup, "dim_product": prod, "fact_inventory_daily": fact}).collect()}
    name = rows[("dim_supplier", "supplier_name")]
    assert (name.max_length, name.too_long_count, name.null_count, name.must_fill) == (200, 1, 0, True)
    flag = rows[("dim_supplier", "reliability_flag")]
    assert (flag.max_length, flag.null_count) == (50, 1)
    price = rows[("dim_product", "purchase_price")]
    assert (price.max_length, price.null_count, price.too_long_count) == (None, 1, 0)
    assert rows[("fact_inventory_daily", "warehouse_id")].null_count == 1
    assert len(rows) == len(sup.columns) + len(prod.columns) + len(fact.columns)


def test_duplicate_report_counts_exact_repeats(spark):
    a = spark.createDataFrame([(1, None), (1, None), (1, "x"), (2, "x ")], "k int, v string")
    r = Q.raw_duplicate_report({"t": a}).first()
    assert (r.row_count, r.distinct_rows, r.repeated_rows) == (4, 3, 1)
