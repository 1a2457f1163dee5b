"""Small builders of raw inputs for hand-worked cases."""

import datetime as dt
from decimal import Decimal

from shelfwise.plans.warehouse import Warehouse
from shelfwise.sources.raw import RAW_SCHEMAS

D = Decimal


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def calendar_rows(first="2025-01-01", last="2025-12-31"):
    a, b = day(first), day(last)
    out = []
    while a <= b:
        out.append((a, a.strftime("%A"), a.weekday() >= 5))
        a += dt.timedelta(days=1)
    return out


def raw_tables(spark, **rows):
    """Raw DataFrames with declared schemas; tables not given are empty (calendar: all 2025)."""
    rows.setdefault("date_dim", calendar_rows())
    rows.setdefault("category_map", [("SNK", "Snacks")])
    return {t: spark.createDataFrame(rows.get(t, []), RAW_SCHEMAS[t]) for t in RAW_SCHEMAS}


def warehouse(spark, **rows) -> Warehouse:
    return Warehouse(spark, raw_tables(spark, **rows))


def txn(i, product, date, qty_in=0, qty_out=0, slot="MORNING", wh="WH-01", recorded=None):
    rec = ts(recorded) if recorded else dt.datetime.combine(day(date), dt.time(12))
    return (i, product, day(date), slot, wh, qty_in, qty_out, rec)


def product(pid, sell="10.00", purchase="6.00", supplier="SUP0000001", name=None, category="SNK",
            status="Active"):
    return (pid, name or f"Item {pid}", D(purchase) if purchase is not None else None, D(sell),
            category, D(sell), status, supplier)


def supplier(sid="SUP0000001", lead=5, flag="High", name=None):
    return (sid, name or f"Supplier {sid}", lead, flag)
