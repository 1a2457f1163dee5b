"""CSV deliveries in their own dialect. All rows are made up for the tests."""

import pytest
from helpers import D, calendar_rows

from shelfwise.operators.quality import column_profile
from shelfwise.plans import jobs as J
from shelfwise.sources.raw import RAW_SCHEMAS, SchemaMismatch, ingest_csv

PRODUCTS = "product_id,product_name,purchase_price,sell_price,category,base_price,status,supplier_id\n"


def load(spark, folder, text, table="products_bronze"):
    (folder / f"{table}.csv").write_text(text, encoding="utf-8", newline="")
    return ingest_csv(spark, str(folder / f"{table}.csv"), table)


def test_text_survives_unchanged(spark, tmp_path):
    names = ['5" pipe, grey', "two\nlines", "two\r\nlines", "back\\slash", "  padded\t", "Grün 東京", "", None, '"', "NULL", "#1"]
    lines = "".join(f'P{i},{"" if n is None else chr(34) + n.replace(chr(34), chr(34) * 2) + chr(34)},1.50,,SNK,2.00,Active,S\n' for i, n in enumerate(names))
    got = load(spark, tmp_path, PRODUCTS + lines)
    assert got.schema.simpleString() == RAW_SCHEMAS["products_bronze"].simpleString()
    got = sorted(got.collect(), key=lambda r: int(r.product_id[1:]))
    assert [r.product_name for r in got] == names
    assert {(r.purchase_price, r.sell_price) for r in got} == {(D("1.50"), None)}


@pytest.mark.parametrize("text", [
    PRODUCTS.replace("product_id,product_name", "product_name,product_id") + "n,P1,1,1,c,1,Active,S\n",
    "product_id,product_name\nP1,n\n"])
def test_another_header_fails(spark, tmp_path, text):
    with pytest.raises(SchemaMismatch):
        load(spark, tmp_path, text)


@pytest.mark.parametrize("line", ["P1,n,cheap,1,c,1,Active,S\n", "P1,n,1,1,c,1,Active\n", "P1,n,1,1,c,1,Active,S,more\n"])
def test_rows_that_do_not_fit_fail(spark, tmp_path, line):
    with pytest.raises(Exception):
        load(spark, tmp_path, PRODUCTS + line).collect()


def test_headers_with_blanks_and_flags_and_times(spark, tmp_path):
    assert load(spark, tmp_path, "Category,Category Name\nSNK,Snacks\n", "category_map").first().category_name == "Snacks"
    assert load(spark, tmp_path, "date,day_of_week,is_weekend\n2025-01-04,Saturday,True\n", "date_dim").first().is_weekend is True
    head = "txn_id,product_id,transaction_date,time_slot,warehouse_id,inflow_qty,outflow_qty,recorded_at\n"
    got = load(spark, tmp_path, head + "1,A,2025-01-04,,W,,2,2025-01-04 10:00:00+00:00\n2,A,2025-01-04,,W,,2,2025-01-04 10:00:00\n", "inventory_transactions")
    assert got.select("recorded_at").distinct().count() == 1


def test_profile_of_a_load(spark, tmp_path):
    for table, schema in RAW_SCHEMAS.items():
        (tmp_path / f"{table}.csv").write_text(",".join(schema.names) + "\n")
    (tmp_path / "festivals.csv").write_text('date_value,festival_name\n2025-01-01,"New ""Year"""\n2025-01-01,"New ""Year"""\n2025-05-01,\n2025-05-02,""\n')
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in J.csv_raw_load(spark, str(tmp_path), str(tmp_path / "root"), "raw_csv_t").collect()}
    assert got["festivals", "festival_name"] == (4, 1, 2, 20)
    assert got["festivals", "date_value"] == (4, 0, 3, None)
    assert got["products_bronze", "product_name"] == (0, 0, 0, 0)
    assert len(got) == sum(len(s) for s in RAW_SCHEMAS.values())
    days = spark.createDataFrame(calendar_rows(), RAW_SCHEMAS["date_dim"])
    assert [tuple(r)[2:] for r in column_profile({"d": days}).filter("column_name = 'is_weekend'").collect()] == [(365, 0, 2, None)]
