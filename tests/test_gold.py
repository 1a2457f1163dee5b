from decimal import Decimal as D

from helpers import day, product, supplier, txn, warehouse


def _fact_discounts(w):
    return sorted((r.date_key, r.discount_pct) for r in w.fact.collect())


def test_dated_and_undated_discount_match(spark):
    w = warehouse(
        spark, suppliers_bronze=[supplier()], products_bronze=[product("SKU1")],
        discounts_bronze=[("SKU1", D("10.00"), day("2025-03-10"), day("2025-03-17"))],
        inventory_transactions=[txn(i, "SKU1", d, qty_out=1) for i, d in
                                enumerate(["2025-03-09", "2025-03-10", "2025-03-17", "2025-03-18"])])
    assert [p for _, p in _fact_discounts(w)] == [D("0.00"), D("10.00"), D("10.00"), D("0.00")]
    assert sorted(r.discount_pct for r in w.fact_undated.collect()) == [D("10.00")] * 4


def test_overlapping_promotions_duplicate_rows(spark):
    w = warehouse(
        spark, suppliers_bronze=[supplier()], products_bronze=[product("SKU1")],
        discounts_bronze=[("SKU1", D("10.00"), day("2025-03-10"), day("2025-03-17")),
                          ("SKU1", D("20.00"), day("2025-03-15"), day("2025-03-20"))],
        inventory_transactions=[txn(1, "SKU1", "2025-03-16", qty_out=1)])
    assert len(w.fact.collect()) == 2
    from shelfwise.operators.quality import overlapping_promotions
    pairs = overlapping_promotions(w.silver_discounts).collect()
    assert len(pairs) == 1 and pairs[0].overlap_days == 3 and pairs[0].first_pct == D("10.00")


def test_unresolvable_transactions_are_rejected_with_reason(spark):
    w = warehouse(
        spark, suppliers_bronze=[supplier()],
        products_bronze=[product("SKU1"), product("SKU2", supplier="SUP9999999")],
        inventory_transactions=[
            txn(1, "SKU9", "2025-03-01", qty_out=1), txn(2, "SKU1", "2024-12-01", qty_out=1),
            txn(3, "SKU1", "2025-03-01", qty_out=1, slot=None), txn(4, "SKU2", "2025-03-01", qty_out=1),
            txn(5, "SKU1", "2025-03-01", qty_out=1)])
    assert w.fact.count() == 1
    reasons = sorted((r.txn_id, r.reason) for r in w.fact_load_rejects.collect())
    assert reasons == [(1, "UNKNOWN_PRODUCT"), (2, "DATE_OUTSIDE_CALENDAR"), (3, "NULL_TIME_SLOT"),
                       (4, "UNKNOWN_PRODUCT")]


def test_supplier_versions_and_repeats(spark):
    w = warehouse(
        spark, suppliers_bronze=[supplier("SUP0000001", 5), supplier("SUP0000001", 5),
                                 supplier("SUP0000002", 3), supplier("SUP0000002", 7)],
        products_bronze=[product("SKU1", supplier="SUP0000002")],
        inventory_transactions=[txn(1, "SKU1", "2025-03-01", qty_out=1)])
    keys = [(r.supplier_key, r.supplier_id, r.lead_time_days) for r in w.dim_supplier.orderBy("supplier_key").collect()]
    assert keys == [(1, "SUP0000001", 5), (2, "SUP0000002", 3), (3, "SUP0000002", 7)]
    assert w.dim_product.count() == 2 and w.fact.count() == 2


def test_date_key_and_time_keys(spark):
    w = warehouse(spark, inventory_transactions=[
        txn(1, "SKU1", "2025-03-07", slot="night"), txn(2, "SKU1", "2025-03-07", slot=" MORNING ")])
    assert w.dim_date.where("date_value = DATE'2025-03-07'").first().date_key == 20250307
    assert [(r.time_key, r.time_slot) for r in w.dim_time.orderBy("time_key").collect()] == [
        (1, "MORNING"), (2, "NIGHT")]


def test_overlap_pairs_with_equal_starts_and_nesting(spark):
    from shelfwise.operators.quality import overlapping_promotions
    w = warehouse(spark, discounts_bronze=[
        ("SKU1", D("10.00"), day("2025-03-10"), day("2025-03-17")),
        ("SKU1", D("20.00"), day("2025-03-10"), day("2025-03-17")),
        ("SKU1", D("5.00"), day("2025-03-12"), day("2025-03-13")),
        ("SKU1", D("5.00"), day("2025-03-18"), day("2025-03-20")),
        ("SKU2", D("5.00"), day("2025-03-12"), day("2025-03-13"))])
    got = sorted((str(r.first_start), r.first_pct, str(r.second_start), r.second_pct, r.overlap_days)
                 for r in overlapping_promotions(w.silver_discounts).collect())
    assert got == [("2025-03-10", D("10.00"), "2025-03-10", D("20.00"), 8),
                   ("2025-03-10", D("10.00"), "2025-03-12", D("5.00"), 2),
                   ("2025-03-10", D("20.00"), "2025-03-12", D("5.00"), 2)]
