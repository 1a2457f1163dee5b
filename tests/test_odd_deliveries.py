"""Deliveries with single odd rows, as CSV, changed between queries or merged by separate applications.

All rows are made up for the tests.
"""

from decimal import Decimal as D

from helpers import product, supplier, txn, warehouse

from shelfwise.operators import stock as ST
from shelfwise.plans import jobs as J
from shelfwise.plans import queries as Q
from shelfwise.sources.raw import RAW_SCHEMAS, RAW_TABLES, read_raw_folder


def raw_folder(spark, folder, fmt="parquet", **rows):
    from helpers import raw_tables
    for name, df in raw_tables(spark, **rows).items():
        df.write.mode("overwrite").option("header", True).format(fmt).save(f"{folder}/{name}.{fmt}")
    return str(folder)


def test_a_badly_priced_product_does_not_end_the_load(spark):
    w = warehouse(spark, products_bronze=[product("A", sell="1.00", purchase="20.00"), product("B")], suppliers_bronze=[supplier()])
    assert {r.product_id: r.margin_percentage for r in w.silver_products.collect()} == {"A": None, "B": D("40.00")}


def test_open_ended_promotions_cover_only_days_with_movements(spark):
    import datetime as dt
    promo = ("A", D("10.00"), dt.date(2025, 1, 2), dt.date(9999, 12, 31))
    w = warehouse(spark, products_bronze=[product("A")], suppliers_bronze=[supplier()], discounts_bronze=[promo],
                  inventory_transactions=[txn(1, "A", "2025-01-01", qty_out=1), txn(2, "A", "2025-01-03", qty_out=1)])
    assert {r.txn_id: r.revenue for r in w.silver_transactions.collect()} == {1: D("10.00"), 2: D("9.00")}
    assert sorted(r.discount_pct for r in w.fact.collect()) == [D("0.00"), D("10.00")]


def test_stock_that_first_moves_later_is_dead_stock_too(spark):
    w = warehouse(spark, products_bronze=[product("A")], suppliers_bronze=[supplier()],
                  inventory_transactions=[txn(1, "A", "2025-12-20", qty_out=5)])
    got = ST.dead_stock(w.fact, w.dim_product, w.dim_date, as_of="2025-12-01").collect()
    assert [(r.current_stock, r.last_sale_date) for r in got] == [(5, None)]


def test_csv_deliveries_and_changed_files(spark, tmp_path):
    rows = {"products_bronze": [product("A", name='Tea, "green"')], "suppliers_bronze": [supplier()],
            "inventory_transactions": [txn(1, "A", "2025-01-01", qty_out=1)]}
    folder = raw_folder(spark, tmp_path / "csv", "csv", **rows)
    got = read_raw_folder(spark, folder)
    assert all(got[t].schema.simpleString() == RAW_SCHEMAS[t].simpleString() for t in RAW_TABLES)
    assert [r.total_revenue for r in Q.abc_classification(spark, folder).collect()] == [D("10.00")]
    rows["inventory_transactions"] = [txn(1, "A", "2025-01-01", qty_out=3)]
    raw_folder(spark, tmp_path / "csv", "csv", **rows)
    assert [r.total_revenue for r in Q.abc_classification(spark, folder).collect()] == [D("30.00")]


def test_merges_of_separate_applications_add_up(spark, tmp_path):
    schema, root = RAW_SCHEMAS["inventory_transactions"], str(tmp_path)
    for k in (1, 2, 3):
        batch = spark.createDataFrame([txn(k, "A", "2025-01-01"), txn(9, "A", "2025-01-01", qty_out=k, recorded=f"2025-01-0{k}")], schema)
        stored = J.merge_latest_versions(spark, batch, root, "raw_recall_t", buckets=4)
        assert {r.txn_id: r.outflow_qty for r in stored.collect()} == {**{i: 0 for i in range(1, k + 1)}, 9: k}
        spark.sql("DROP TABLE raw_recall_t.transactions_latest")  # as when the application ends


def test_a_stopped_gold_refresh_leaves_the_old_star_schema(spark, tmp_path, monkeypatch):
    silver = lambda name: warehouse(spark, products_bronze=[product("A", name=name)], suppliers_bronze=[supplier()],
                                    inventory_transactions=[txn(1, "A", "2025-01-01", qty_out=1)]).silver_tables()
    J.gold_refresh(spark, silver("Tea"), str(tmp_path), "gold_stop_t")

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(J.G, "fact_inventory", stop)
    try:
        J.gold_refresh(spark, silver("Soap"), str(tmp_path), "gold_stop_t")
    except RuntimeError:
        pass
    assert [r.product_name for r in J.stored_gold(spark, "gold_stop_t").dim_product.collect()] == ["Tea"]
