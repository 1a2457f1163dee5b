"""Hand-worked cases of the reports that reconcile the feed. All rows are made up for the tests."""

from decimal import Decimal as D

from helpers import day, product, supplier, txn, warehouse

from shelfwise.operators.reconciliation import load_reconciliation, month_close_restatement


def test_every_row_between_feed_and_fact_is_accounted_for(spark):
    promo = ("A", D("10.00"), day("2025-01-01"), day("2025-01-02"))
    other = ("A", D("20.00"), day("2025-01-02"), day("2025-01-03"))
    w = warehouse(
        spark, products_bronze=[product("A"), product("A", name="New name"), product("B")], suppliers_bronze=[supplier()],
        discounts_bronze=[promo, other], inventory_transactions=[
            txn(1, "A", "2025-01-02", qty_out=1), txn(1, "A", "2025-01-02", qty_out=1),  # sent twice; 2 versions, 2 promotions
            txn(2, "B", "2025-01-05", qty_out=7), txn(2, "B", "2025-01-05", qty_out=2, recorded="2025-01-09"),
            txn(3, "unknown", "2025-01-05", qty_out=4), txn(4, "B", "2025-01-05", qty_in=None, qty_out=None)])
    got = load_reconciliation(w.raw["inventory_transactions"], w.silver_transactions, w.dim_product, w.dim_date, w.dim_time, w.fact)
    assert {r.stage: tuple(r)[1:] for r in got.collect()} == {
        "raw": (6, 0, 15, None), "resends": (1, 0, 1, None), "superseded": (1, 0, 7, None),
        "silver": (4, 0, 7, D("28.00")), "rejected": (1, 0, 4, D("0.00")), "loaded": (3, 0, 3, D("28.00")),
        "product_copies": (1, 0, 1, D("8.00")), "promotion_copies": (2, 0, 2, D("16.00")), "fact": (6, 0, 6, D("52.00"))}


def test_an_empty_feed_has_nine_stages_too(spark):
    w = warehouse(spark)
    got = load_reconciliation(w.raw["inventory_transactions"], w.silver_transactions, w.dim_product, w.dim_date, w.dim_time, w.fact)
    assert sorted(r.row_count for r in got.collect()) == [0] * 9


def test_closed_months_are_restated(spark):
    w = warehouse(spark, products_bronze=[product("A")], inventory_transactions=[
        txn(1, "A", "2025-03-05", qty_out=5), txn(1, "A", "2025-03-05", qty_out=5),
        txn(2, "A", "2025-03-31", qty_out=1, recorded="2025-04-03T23:59:59"), txn(3, "A", "2025-03-31", qty_out=2, recorded="2025-04-04"),
        # Corrected to the next month, after March closed and before April did.
        txn(4, "A", "2025-03-30", qty_out=10), txn(4, "A", "2025-04-01", qty_out=10, recorded="2025-04-10"),
        txn(5, "A", "2025-03-30", qty_out=3, wh=None), txn(5, "A", "2025-03-30", qty_out=4, wh=None, recorded="2025-04-01")])
    got = month_close_restatement(w.raw["inventory_transactions"], w.silver_products, w.silver_discounts)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()} == {
        (2025, 3, "WH-01"): (16, 8, D("160.00"), D("80.00"), D("-80.00")),
        (2025, 4, "WH-01"): (10, 10, D("100.00"), D("100.00"), D("0.00")),
        (2025, 3, None): (4, 4, D("40.00"), D("40.00"), D("0.00"))}
