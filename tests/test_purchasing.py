"""Purchase orders, supplier delivery and price elasticity against hand-worked and brute-force figures. All rows are made up."""

import datetime as dt
import math
import random

import pytest
from helpers import D, day, product, supplier, ts, txn, warehouse

from shelfwise.operators.elasticity import price_elasticity
from shelfwise.operators.purchasing import ORDER_SCHEMA, match_receipts, purchase_order_rejects, silver_purchase_orders, supplier_delivery_performance


def line(i, ordered="2025-03-01", promised="2025-03-08", received="2025-03-06", qty=10, got=10, supplier_id=" sup1", product_id="A", recorded="2025-04-01 00:00:00"):
    return (i, supplier_id, product_id, None, day(ordered), promised and day(promised), received and day(received), qty, got, ts(recorded))


def test_orders_keep_the_latest_version_and_reasons(spark):
    rows = [line(1, received=None, got=None, recorded="2025-03-01 00:00:00"), line(1), line(1), line(2, supplier_id=None), line(3, product_id=None), line(4, qty=0),
            line(5, got=-1), line(6, got=None), line(7, received="2025-02-01"), line(8), line(8, qty=None, recorded="2025-05-01 00:00:00"), line(9, received=None, got=None)]
    orders = spark.createDataFrame(rows, ORDER_SCHEMA)
    assert {(r.po_line_id, r.supplier_id, r.received_qty) for r in silver_purchase_orders(orders).collect()} == {(1, "SUP1", 10), (9, "SUP1", None)}
    assert {r.po_line_id: r.reject_reason for r in purchase_order_rejects(orders).collect()} == {
        2: "NO_SUPPLIER", 3: "NO_PRODUCT", 4: "BAD_ORDERED_QTY", 5: "BAD_RECEIVED_QTY", 6: "HALF_A_RECEIPT", 7: "RECEIVED_BEFORE_ORDER", 8: "BAD_ORDERED_QTY"}


def test_delivery_performance(spark):
    rows = [line(i, received=f"2025-03-{1 + lead:02}", got=got) for i, (lead, got) in enumerate([(2, 10), (3, 12), (4, 5), (9, 10)])]
    rows += [line(10, received=None, got=None), line(11, promised="2026-02-01"), line(12, promised=None, received=None, got=None, supplier_id="new")]
    lines = silver_purchase_orders(spark.createDataFrame(rows, ORDER_SCHEMA))
    suppliers = spark.createDataFrame([("SUP1", 4), ("SUP1", 6), ("NONE", 1)], "supplier_id string, lead_time_days int")
    got = {r.supplier_id: tuple(r)[1:] for r in supplier_delivery_performance(lines, suppliers, "2025-12-31").collect()}
    # leads 2 3 4 5 9; due: the first four and the open one, of which three on time; 35 of 50 units
    assert got == {"SUP1": (6, 5, 4, 9, 6, D("60.00"), D("70.00")), "NEW": (1, 0, None, None, None, None, None)}


def test_receipts_match_as_if_taken_one_by_one(spark):
    rng, first = random.Random(3), dt.date(2025, 3, 1)
    some = lambda: (rng.choice(["A", "A", "A", "B", None]), rng.choice(["W1", "W1", "W2", None]))
    goods = lambda: (rng.choice([0, 5, 5, 5, 7, None]), first + dt.timedelta(rng.randrange(40)))
    lines = [(i, "S", *some(), *goods()) for i in rng.sample(range(1000), 250)]
    moves = [(i, *some(), *goods()) for i in rng.sample(range(1000), 250)] + [(1001, "A", "W1", 5, None)]
    got = match_receipts(spark.createDataFrame(lines, "po_line_id long, supplier_id string, product_id string, warehouse_id string, received_qty int, receipt_date date"),
                         spark.createDataFrame(moves, "txn_id long, product_id string, warehouse_id string, inflow_qty int, transaction_date date")).collect()

    free, want = sorted((m for m in moves if m[3] and m[4]), key=lambda m: (m[4], m[0])), set()
    for i, _, *place, qty, date in sorted((r for r in lines if r[4]), key=lambda r: (r[5], r[0])):
        found = next((m for m in free if None not in place and [*place, qty] == [*m[1:4]] and 0 <= (m[4] - date).days <= 3), None)
        if found:
            free.remove(found)
        want.add((i, found and found[0], "MATCHED" if found else "NOT_BOOKED", "S", *place, date, found and found[4], qty))
    want |= {(None, m[0], "NO_DELIVERY", None, *m[1:3], None, m[4], m[3]) for m in [*free, moves[-1]]}
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert sum(r.status == "MATCHED" for r in got) > 30


def solve(days):
    """b for rows (product, log price, units), by bisection."""
    total = sum(x * y for _, x, y in days)

    def side(b):
        out = 0
        for p in {p for p, *_ in days}:
            xs = [x for q, x, _ in days if q == p]
            shift = max(b * x for x in xs)
            weights = [math.exp(b * x - shift) for x in xs]
            out += sum(y for q, _, y in days if q == p) * sum(x * w for x, w in zip(xs, weights)) / sum(weights)
        return out

    low, high = -1000.0, 1000.0
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if side(middle) < total else (low, middle)
    return low


def test_elasticity_equals_brute_force(spark):
    rng = random.Random(4)
    first, n = dt.date(2025, 1, 1), 365
    promos = {"A": [(10, 5, 40), (30, 30, 60), (100, 200, 210)], "B": [(20, 100, 150)], "C": [], "E": [(25, 10, 20)]}
    moves, days = [], []
    for p, ranges in promos.items():
        for k in range(n):
            d = max([pct for pct, a, b in ranges if a <= k <= b], default=0)
            units = 0 if p == "E" and not d else rng.randrange(0, 4 + d // 5) if d < 100 else 50
            if units:
                moves.append(txn(len(moves), p, str(first + dt.timedelta(k)), qty_out=units))
            if d < 100:
                days.append((p, math.log(1 - d / 100), units))
    discounts = [(p, D(pct), first + dt.timedelta(a), first + dt.timedelta(b)) for p, ranges in promos.items() for pct, a, b in ranges]
    products = [product("A"), product("B"), product("C"), product("E", category="ONE"), product("F", category="NIL")]
    w = warehouse(spark, products_bronze=products, suppliers_bronze=[supplier()], discounts_bronze=discounts, inventory_transactions=moves)
    got = {r.category: r for r in price_elasticity(w.silver_transactions, w.silver_products, w.silver_discounts, w.silver_calendar, "2025-12-31").collect()}
    snack = [r for r in days if r[0] != "E"]
    assert got["SNK"].elasticity == pytest.approx(solve(snack), rel=1e-6) and got["SNK"].elasticity < 0
    assert tuple(got["SNK"])[1:4] == (3, sum(x < 0 for _, x, _ in snack), sum(y for *_, y in snack))
    assert got["ONE"].elasticity is None  # sells only at its lowest price
    assert tuple(got["NIL"])[1:] == (1, 0, 0, None)
