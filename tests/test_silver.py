from decimal import Decimal as D

from helpers import day, product, raw_tables, ts, txn, warehouse

from shelfwise.operators import silver as S


def test_supplier_cleaning_and_rejects(spark):
    raw = raw_tables(spark, suppliers_bronze=[
        (" sup0000001\t", "  Larkspur ", 5, " high"),
        ("SUP0000001", "Larkspur", 5, "HIGH"),          # same after cleaning: collapses
        ("SUP0000002", "Portavon", 400, "Low"),          # out of range
        ("SUP0000003", "Nullish", None, None),           # missing lead time
        ("SUP0000004", "Flagless", 0, None),
    ])
    silver = S.silver_suppliers(raw["suppliers_bronze"]).collect()
    assert sorted(tuple(r) for r in silver) == [
        ("SUP0000001", "Larkspur", 5, "HIGH"), ("SUP0000004", "Flagless", 0, "UNKNOWN")]
    rej = sorted((r.supplier_id, r.reject_reason) for r in S.supplier_rejects(raw["suppliers_bronze"]).collect())
    assert rej == [("SUP0000002", "LEAD_TIME_OUT_OF_RANGE"), ("SUP0000003", "NULL_LEAD_TIME")]


def test_product_margins_and_category_names(spark):
    raw = raw_tables(spark, products_bronze=[
        product(" sku1 ", sell="3.43", purchase="3.02", category=" snk"),
        product("SKU2", sell="0.00", purchase="1.00", category="XXX"),
        product("SKU3", sell="5.00", purchase=None, category=None),
    ])
    rows = {r.product_id: r for r in S.silver_products(raw["products_bronze"], raw["category_map"]).collect()}
    assert rows["SKU1"].unit_margin == D("0.41") and rows["SKU1"].margin_percentage == D("11.95")
    assert rows["SKU1"].category == "SNK" and rows["SKU1"].category_name == "Snacks"
    assert rows["SKU2"].margin_percentage == D("0.00") and rows["SKU2"].category_name is None
    assert rows["SKU3"].margin_percentage is None and rows["SKU3"].category == "UNKNOWN"


def test_discount_validation_first_reason(spark):
    raw = raw_tables(spark, discounts_bronze=[
        ("sku1", D("10.00"), day("2025-03-10"), day("2025-03-17")),
        ("sku1", D("10.00"), day("2025-03-10"), day("2025-03-17")),   # exact repeat
        ("SKU2", None, None, None),
        ("SKU3", D("150.00"), day("2025-03-10"), None),
        ("SKU4", D("5.00"), day("2025-03-10"), None),
        ("SKU5", D("5.00"), day("2025-03-10"), day("2025-03-01")),
    ])
    valid = S.silver_discounts(raw["discounts_bronze"]).collect()
    assert len(valid) == 1 and valid[0].product_id == "SKU1" and valid[0].discount_duration_days == 8
    reasons = sorted((r.product_id, r.reject_reason) for r in S.discount_rejects(raw["discounts_bronze"]).collect())
    assert reasons == [("SKU2", "NULL_PCT"), ("SKU3", "PCT_OUT_OF_RANGE"), ("SKU4", "MISSING_DATE"),
                       ("SKU5", "REVERSED_DATES")]


def test_latest_version_wins_and_resends_collapse(spark):
    raw = raw_tables(spark, inventory_transactions=[
        txn(1, "SKU1", "2025-03-01", qty_out=5, recorded="2025-03-01 10:00:00"),
        txn(1, "SKU1", "2025-03-01", qty_out=5, recorded="2025-03-01 10:00:00"),
        txn(1, "SKU1", "2025-03-01", qty_out=7, recorded="2025-03-09 10:00:00"),
        txn(2, "SKU1", "2025-03-01", qty_out=1, recorded="2025-03-02 10:00:00"),
    ])
    rows = {r.txn_id: r for r in S.latest_versions(raw["inventory_transactions"]).collect()}
    assert len(rows) == 2 and rows[1].outflow_qty == 7 and rows[1].recorded_at == ts("2025-03-09 10:00:00")


def test_revenue_net_of_deepest_active_discount(spark):
    w = warehouse(
        spark,
        products_bronze=[product("SKU1", sell="9.99", purchase="5.00"),
                         product("SKU1", sell="8.00", purchase="4.00")],
        discounts_bronze=[("SKU1", D("10.00"), day("2025-03-10"), day("2025-03-17")),
                          ("SKU1", D("15.00"), day("2025-03-15"), day("2025-03-20"))],
        inventory_transactions=[
            txn(1, " sku1", "2025-03-09", qty_out=3), txn(2, "SKU1", "2025-03-16", qty_out=3),
            txn(3, "SKU9", "2025-03-16", qty_out=3), txn(4, "SKU1", "2025-03-16", qty_out=None, qty_in=None),
        ])
    rows = {r.txn_id: r for r in w.silver_transactions.collect()}
    # highest sell price wins: 9.99; 3 * 9.99 = 29.97; 15% off gives 25.4745 -> 25.47
    assert rows[1].revenue == D("29.97") and rows[1].cost == D("15.00") and rows[1].gross_profit == D("14.97")
    assert rows[2].revenue == D("25.47")
    assert rows[3].revenue is None and rows[3].cost is None
    assert rows[4].outflow_qty == 0 and rows[4].inflow_qty == 0 and rows[4].revenue == D("0.00")


def test_calendar_months_and_festivals(spark):
    raw = raw_tables(spark, festivals=[(day("2025-02-14"), "Sweethearts Day"), (day("2025-02-14"), "Sweethearts Day"),
                                       (day("2027-01-01"), "Outside")])
    cal = {r.date_value: r for r in S.silver_calendar(raw["date_dim"], raw["festivals"]).collect()}
    assert len(cal) == 365
    r = cal[day("2025-02-14")]
    assert (r.year, r.month_number, r.month_name, r.is_festival, r.festival_name) == (
        2025, 2, "February", True, "Sweethearts Day")
    assert cal[day("2025-02-15")].is_festival is False and cal[day("2025-02-15")].festival_name is None


def test_promotions_of_any_number_of_days_reach_movements_without_a_shuffle(spark, capsys):
    moves = [txn(1, "SKU1", "2025-03-01", qty_out=2), txn(2, "SKU1", "2025-04-01", qty_out=2), txn(3, "SKU2", "2025-03-01", qty_out=2)]
    w = warehouse(spark, products_bronze=[product("SKU1"), product("SKU2")], inventory_transactions=moves, discounts_bronze=[
        ("SKU1", D("10.00"), day("2025-03-01"), day("2025-03-31")), ("SKU1", D("25.00"), day("2025-02-01"), day("2025-03-01"))])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables too large for it
    try:
        priced = S.transaction_financials(S.clean_transactions(w.raw["inventory_transactions"]), w.silver_products, w.silver_discounts)
        priced.explain()
        assert {r.txn_id: r.revenue for r in priced.collect()} == {1: D("15.00"), 2: D("20.00"), 3: D("20.00")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in capsys.readouterr().out
