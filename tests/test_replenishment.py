"""Forecasting and replenishment on one product whose figures can be worked out by hand. All rows are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal
from math import ceil, floor, sqrt

import pytest
from helpers import day

from shelfwise.operators import forecast as FC
from shelfwise.operators import replenishment as R

MASTER = "product_key long, date_value date, month_number int, is_weekend boolean, is_festival boolean, demand long"
DAYS = "date_value date, month_number int, is_weekend boolean, is_festival boolean"


@pytest.fixture(scope="module")
def master(spark):
    """Four days with a mean demand of 4: 3 in January, 5 in February and at the weekend, 8 on the festival."""
    return spark.createDataFrame([
        (1, day("2025-01-30"), 1, False, False, 2), (1, day("2025-01-31"), 1, False, False, 4),
        (1, day("2025-02-01"), 2, True, True, 8), (1, day("2025-02-02"), 2, True, False, 2)], MASTER)


def by(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_demand_indexes(master):
    assert by(FC.seasonality_index(master), "month_number", "seasonality_index") == {1: 0.75, 2: 1.25}
    assert by(FC.weekend_multiplier(master), "is_weekend", "weekend_index") == {False: 0.75, True: 1.25}
    assert by(FC.festival_multiplier(master), "is_festival", "festival_index") == pytest.approx({False: 2 / 3, True: 2.0})


def test_trailing_mean_and_deviation(master):
    days = [day(d) for d in ("2025-01-30", "2025-01-31", "2025-02-01", "2025-02-02")]
    assert by(FC.moving_average_demand(master, 2), "date_value", "moving_avg_demand") == dict(zip(days, (2, 3, 6, 5), strict=True))
    wanted = dict(zip(days, (0, sqrt(2), 2 * sqrt(2), 3 * sqrt(2)), strict=True))
    assert by(FC.demand_variability(master, 2), "date_value", "demand_std") == pytest.approx(wanted)


def test_forecast_scales_the_trailing_mean(spark, master):
    plain, unseen, festive = day("2025-02-03"), day("2025-03-03"), day("2026-01-03")
    days = spark.createDataFrame([(plain, 2, False, False), (unseen, 3, False, False), (festive, 1, True, True)], DAYS)
    got = by(FC.demand_forecast(master, days, "2025-02-02", days=2), "date_value", "forecast_demand")
    # 5 * 2/3 * 0.75, also in a month without history; 5 * 0.75/1.25 * 2 * 1.25
    assert got == pytest.approx({plain: 2.5, unseen: 2.5, festive: 7.5})


def test_cadence_bounds(spark):
    base = spark.createDataFrame([(1, 16.0), (2, 15.9), (3, 12.0), (4, 11.9), (5, None)], "product_key long, base_demand double")
    assert {r.product_key: (r.cadence, r.cadence_days) for r in R.reorder_cadence(base).collect()} == {
        1: ("Fast-moving", 3), 2: ("Weekly", 7), 3: ("Weekly", 7), 4: ("Slow-moving", 30), 5: ("Slow-moving", 30)}


def test_adjusted_demand_covers_lead_time_and_cadence(spark):
    forecast = spark.createDataFrame([(k, x) for k in (1, 2, 3) for x in (8.0, 12.0)], "product_key long, forecast_demand double")
    cadence = spark.createDataFrame([(1, 3), (2, 7), (3, 30)], "product_key long, cadence_days int")
    products = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "product_key long, supplier_key long")
    suppliers = spark.createDataFrame([(1, 4, "High"), (2, 4, "medium "), (3, 5, "Low")],
                                      "supplier_key long, lead_time_days int, reliability_flag string")
    got = R.adjusted_demand(forecast, cadence, products, suppliers)
    assert by(got, "product_key", "cover_days") == {1: 7, 2: 11, 3: 35}
    assert by(got, "product_key", "adjusted_demand") == pytest.approx({1: 70.0, 2: 121.0, 3: 437.5})


def test_order_quantity_and_priority(spark):
    adjusted = spark.createDataFrame([(1, 10.0, 90.0, 9), (2, 10.0, 90.0, 9)],
                                     "product_key long, forecast_demand double, adjusted_demand double, cover_days int")
    stock = spark.createDataFrame([(1, 100), (2, 98)], "product_key long, current_stock long")
    sigma = spark.createDataFrame([(1, 2.0), (2, 2.0)], "product_key long, demand_std double")
    priority = R.abc_priority(stock, spark.createDataFrame([(1, "A")], "product_key long, abc_category string"))
    assert {r.product_key: tuple(r)[1:] for r in priority.collect()} == {1: ("A", 1, 2.05), 2: ("C", 3, 1.28)}
    got = R.reorder_plan(adjusted, stock, sigma, priority)
    # Safety stock is 2.05 * 2 * 3 = 12.3 and 1.28 * 2 * 3 = 7.68.
    assert by(got, "product_key", "safety_stock") == pytest.approx({1: 12.3, 2: 7.68})
    assert {r.product_key: (r.order_qty, r.reorder) for r in got.collect()} == {1: (3, "YES"), 2: (0, "NO")}


def test_days_of_cover(spark):
    stock = spark.createDataFrame([(1, 30), (2, 5)], "product_key long, current_stock long")
    base = spark.createDataFrame([(1, 4.0), (2, 0.0)], "product_key long, base_demand double")
    assert by(R.days_of_cover(stock, base), "product_key", "days_of_cover") == {1: 7.5, 2: None}


def test_simulation_equals_a_day_by_day_walk(spark):
    rng, first = random.Random(5), day("2026-01-01")
    terms = {k: (rng.choice([None, 0, 1, 3, 9]), rng.choice([3, 7, 30]), rng.choice([None, 0.0, 12.25, 80.0]), rng.choice([0, 3, 50])) for k in range(60)}
    demand = {(k, n): rng.choice([0.0, -1.0, 2.0625, 7.1, 11.0]) for k in terms for n in range(31)}
    forecast = spark.createDataFrame([(k, first + dt.timedelta(n), x) for (k, n), x in demand.items()], "product_key int, date_value date, forecast_demand double")
    adjusted = spark.createDataFrame([(k, *t[:2]) for k, t in terms.items()], "product_key int, lead_time_days int, cadence_days int")
    plan = spark.createDataFrame([(k, t[2], 1.5, t[3]) for k, t in terms.items()], "product_key int, adjusted_demand double, safety_stock double, current_stock long")

    want = {}
    for k, (lead, cadence, need, stock) in terms.items():
        stock, due = Decimal(stock), {}
        for n in range(31):
            got = due.pop(n, 0)
            wanted = max(Decimal(str(demand[k, n])).quantize(Decimal("0.001"), "ROUND_HALF_UP"), Decimal(0))
            sold = min(stock + got, wanted)
            stock += got - sold
            order = 0 if n % cadence or need is None else max(0, ceil(need + 1.5) - floor(stock) - sum(due.values()))
            if order:
                due[n + max(lead or 0, 1)] = order
            want[k, first + dt.timedelta(n)] = got, wanted, sold, wanted - sold, stock, order
    rows = R.simulate_replenishment(forecast, adjusted, plan).collect()
    assert len(rows) == len(want) and {tuple(r)[:2]: tuple(r)[2:] for r in rows} == want
