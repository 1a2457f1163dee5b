from decimal import Decimal as D

import pytest

from shelfwise.operators import abc as A
from shelfwise.operators import promotions as P
from shelfwise.operators import stock as ST


def _abc(spark, revenues):
    fact = spark.createDataFrame([(i + 1, D(str(r))) for i, r in enumerate(revenues)],
                                 "product_key int, revenue decimal(18,2)")
    dims = spark.createDataFrame([(i + 1, f"p{i}") for i in range(len(revenues))],
                                 "product_key int, product_name string")
    out = A.abc_classification(fact, dims).orderBy("product_key").collect()
    return [r.cumulative_percentage for r in out], [r.abc_category for r in out]


@pytest.mark.parametrize("revenues, shares, classes", [
    ([70, 20, 10], ["70.00", "90.00", "100.00"], ["A", "B", "C"]),
    ([50, 20, 20, 10], ["50.00", "90.00", "90.00", "100.00"], ["A", "B", "B", "C"]),
    ([95, 5], ["95.00", "100.00"], ["C", "C"]),
    ([70004, 29996], ["70.00", "100.00"], ["B", "C"]),
])
def test_abc_hand_cases(spark, revenues, shares, classes):
    got_shares, got_classes = _abc(spark, revenues)
    assert got_shares == [D(s) for s in shares] and got_classes == classes


def test_abc_zero_total(spark):
    shares, classes = _abc(spark, [0, 0])
    assert shares == [None, None] and classes == ["C", "C"]


def _stock_fact(spark, moves, same_key=False):
    rows = []
    for i, m in enumerate(moves):
        date_key = 20250301 if same_key else 20250301 + i
        rows.append((1, date_key, 1, "WH-01", max(m, 0), max(-m, 0)))
    return spark.createDataFrame(rows, "product_key int, date_key int, time_key int, warehouse_id string, "
                                       "inflow_qty int, outflow_qty int")


def _dims(spark):
    dp = spark.createDataFrame([(1, "p")], "product_key int, product_name string")
    dd = spark.createDataFrame([(20250300 + d, 2025, 3, "March") for d in range(1, 32)],
                               "date_key int, year int, month_number int, month_name string")
    return dp, dd


@pytest.mark.parametrize("moves, opening, adjusted, avg, turnover", [
    ([-5, 20, -10], 5, [0, 20, 10], "10.00", "1.50"),
    ([10, -3], 0, [10, 7], "8.50", "0.35"),
    ([-4], 4, [0], "0.00", "0.00"),
])
def test_turnover_hand_cases(spark, moves, opening, adjusted, avg, turnover):
    fact = _stock_fact(spark, moves)
    dp, dd = _dims(spark)
    adj = ST.adjusted_stock(fact, dp, dd).orderBy("date_key").collect()
    assert [r.adjusted_running_stock for r in adj] == adjusted and adj[0].opening_stock == opening
    m = ST.monthly_turnover(fact, dp, dd).first()
    assert m.avg_inventory == D(avg) and m.monthly_turnover == D(turnover)
    assert ST.opening_stock(fact).first().opening_stock == opening


@pytest.mark.parametrize("moves", [[10, -10], [-10, 10]])
def test_same_day_ties_broken_by_inflow_first(spark, moves):
    fact = _stock_fact(spark, moves, same_key=True)
    assert ST.opening_stock(fact).first().opening_stock == 0


def _daily(spark, promo_units, normal_units, discount, profit):
    rows = [(1, f"2025-03-{i + 1:02d}", u, D(discount), D(profit)) for i, u in enumerate(promo_units)]
    rows += [(1, f"2025-04-{i + 1:02d}", u, D("0"), D("1")) for i, u in enumerate(normal_units)]
    return spark.createDataFrame(
        [(k, d, u, D(str(u)), D("0"), p, disc) for k, d, u, disc, p in rows],
        "product_key int, date_value string, daily_units bigint, daily_revenue decimal(28,2), "
        "daily_cost decimal(28,2), daily_profit decimal(28,2), discount_pct decimal(5,2)")


@pytest.mark.parametrize("promo, normal, disc, margin, profit, a6, a7, a7x", [
    ([19], [10], "10", "30", "5", "Monitor", "Weak Promotion", "High Impact Promotion"),
    ([11], [10], "25", "30", "5", "Deep Discount, Weak Lift", "Weak Promotion", "Moderate Impact"),
    ([20], [10, 11], "10", "30", "5", "Effective Promotion", "High Impact Promotion", "High Impact Promotion"),
    ([30], [10], "15", "19", "5", "Low Margin Product Discounted", "High Impact Promotion",
     "High Impact Promotion"),
    ([30], [10], "25", "19", "-1", "Loss-Making Promo", "Loss-Making Promotion", "Loss-Making Promotion"),
    ([5], [0, 1], "10", "30", "5", "Monitor", "High Impact Promotion", "High Impact Promotion"),
])
def test_promotion_labels(spark, promo, normal, disc, margin, profit, a6, a7, a7x):
    daily = _daily(spark, promo, normal, disc, profit)
    dp = spark.createDataFrame([(1, "p", "SNK", D(margin))],
                               "product_key int, product_name string, category string, margin_percentage decimal(5,2)")
    assert P.discount_leakage(daily, dp).first().leakage_flag == a6
    assert P.promotion_impact(daily, dp).first().promotion_flag == a7
    assert P.promotion_impact(daily, dp, exact=True).first().promotion_flag == a7x


def test_no_normal_day_gives_no_row(spark):
    daily = _daily(spark, [5], [], "10", "5")
    dp = spark.createDataFrame([(1, "p", "SNK", D("30"))],
                               "product_key int, product_name string, category string, margin_percentage decimal(5,2)")
    assert P.promotion_impact(daily, dp).count() == 0
