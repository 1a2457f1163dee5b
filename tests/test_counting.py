"""Stock counts against hand-worked figures. All rows are made up."""

import random

from helpers import D, day, product, supplier, ts, txn, warehouse

from shelfwise.operators.counting import COUNT_SCHEMA, plan_transfers, silver_stock_counts, stock_count_rejects, stock_loss_audit, warehouse_stock_on_hand


def sheet(i, date, qty, product_id=" sku1", warehouse_id="wh-01", hour=20):
    return (i, product_id, warehouse_id, day(date), qty, ts(f"{date}T{hour:02}:00:00"))


def test_counts_stock_and_losses(spark):
    rows = [sheet(1, "2024-12-31", 10), sheet(1, "2024-12-31", 10), sheet(2, "2025-03-01", 12), sheet(3, "2025-03-01", 11, hour=21),
            sheet(4, "2025-03-01", None, hour=22), sheet(5, "2025-04-01", -1), sheet(6, "2025-04-01", 5, warehouse_id=None),
            sheet(7, "2025-04-01", 5, product_id=None), sheet(8, "2025-06-01", 9), sheet(9, "2026-01-05", 1), sheet(10, "2025-05-01", 4, product_id="NEW")]
    raw = spark.createDataFrame(rows, COUNT_SCHEMA)
    counts = silver_stock_counts(raw)
    assert sorted((r.count_date, r.count_id) for r in counts.where("product_id = 'SKU1'").collect()) == [
        (day("2024-12-31"), 1), (day("2025-03-01"), 3), (day("2025-06-01"), 8), (day("2026-01-05"), 9)]
    assert {(r.count_id, r.reject_reason) for r in stock_count_rejects(raw).collect()} == {
        (4, "UNREADABLE"), (5, "NEGATIVE"), (6, "NO_WAREHOUSE"), (7, "NO_PRODUCT")}

    moves = [txn(1, "SKU1", "2024-12-31", qty_out=50), txn(2, "SKU1", "2025-01-05", qty_in=6), txn(3, "SKU1", "2025-03-01", qty_out=2),
             txn(4, "SKU1", "2025-06-02", qty_out=3), txn(5, "SKU1", "2025-02-01", qty_in=7, wh="WH-02"), txn(6, "SKU1", "2025-02-01", qty_in=7, wh=None)]
    w = warehouse(spark, products_bronze=[product("SKU1"), product("SKU1", sell="9.00", purchase="1.00")], suppliers_bronze=[supplier()],
                  inventory_transactions=moves)
    got = {tuple(r) for r in warehouse_stock_on_hand(counts, w.silver_transactions, "2025-12-31").collect()}
    assert got == {("SKU1", "WH-01", day("2025-06-01"), 9, -3, 6), ("SKU1", "WH-02", None, None, 7, None), ("NEW", "WH-01", day("2025-05-01"), 4, 0, 4)}
    lost = {r.count_date: tuple(r)[3:] for r in stock_loss_audit(counts, w.silver_transactions, w.silver_products).collect()}
    assert lost == {day("2025-03-01"): (day("2024-12-31"), 14, 11, 3, D("18.00")), day("2025-06-01"): (day("2025-03-01"), 11, 9, 2, D("12.00")),
                    day("2026-01-05"): (day("2025-06-01"), 6, 1, 5, D("30.00"))}


def test_transfers_equal_lines_of_single_units(spark):
    rng = random.Random(8)
    stock = {(f"P{p}", f"W{w}"): rng.choice([None, -3, 0, 4, 4, 9, 20]) for p in range(40) for w in range(6)}
    moves = [(p, w, day(date), rng.choice([0, 2, 5])) for p, w in stock for date in ("2025-12-01", "2025-12-02", "2025-12-31", "2026-01-01") if rng.random() < .7]
    on_hand = spark.createDataFrame([(*k, v) for k, v in stock.items()], "product_id string, warehouse_id string, stock_on_hand long")
    txns = spark.createDataFrame(moves, "product_id string, warehouse_id string, transaction_date date, outflow_qty int")

    want = {}
    for p in {p for p, _ in stock}:
        spare = {w: max(n, 0) - sum(q for a, b, d, q in moves if (a, b) == (p, w) and day("2025-12-02") <= d <= day("2025-12-31"))
                 for (a, w), n in stock.items() if a == p and n is not None}
        lines = [[w for w in sorted(spare, key=lambda w: (-sign * spare[w], w)) for _ in range(sign * spare[w])] for sign in (1, -1)]
        for a, b in zip(*lines):
            want[p, a, b] = want.get((p, a, b), 0) + 1
    got = plan_transfers(on_hand, txns, "2025-12-31").collect()
    assert len(want) > 20 and len(got) == len(want) and {tuple(r)[:3]: r.units for r in got} == want
