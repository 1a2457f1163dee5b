"""The replenishment chain from gold tables to a reorder plan."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from shelfwise.operators import abc as A
from shelfwise.operators import forecast as FC
from shelfwise.operators import replenishment as R
from shelfwise.operators import stock as ST

DEFAULT_AS_OF = "2025-12-31"


class Replenishment:
    """Forecast, stock and plan tables for one as-of date over a set of gold tables."""

    def __init__(self, gold, as_of: str = DEFAULT_AS_OF, days: int = FC.DEFAULT_WINDOW_DAYS,
                 fast_min: float = 16, slow_max: float = 12):
        self.gold = gold
        self.as_of = as_of
        self.days = days
        self.fast_min = fast_min
        self.slow_max = slow_max

    @cached_property
    def master(self) -> DataFrame:
        g = self.gold
        m = FC.daily_master(g.fact, g.dim_product, g.dim_date, self.as_of)
        # the dense series feeds every index, the trailing stats and the forecast
        return g.keep(m, "reports", f"daily_master_{self.as_of.replace('-', '')}") if hasattr(g, "keep") else m

    @cached_property
    def trailing(self) -> DataFrame:
        return FC.trailing_stats_at(self.master, self.as_of, self.days)

    @cached_property
    def forecast(self) -> DataFrame:
        return FC.demand_forecast(self.master, self.gold.dim_date, self.as_of, days=self.days)

    @cached_property
    def current_stock(self) -> DataFrame:
        g = self.gold
        return ST.current_stock(g.fact, g.dim_product, self.as_of, days=getattr(g, "stock_days", None))

    @cached_property
    def cadence(self) -> DataFrame:
        return R.reorder_cadence(self.trailing, self.fast_min, self.slow_max)

    @cached_property
    def adjusted(self) -> DataFrame:
        g = self.gold
        return R.adjusted_demand(self.forecast, self.cadence, g.dim_product, g.dim_supplier)

    @cached_property
    def priority(self) -> DataFrame:
        g = self.gold
        return R.abc_priority(g.dim_product, A.abc_classification(g.fact, g.dim_product))

    @cached_property
    def plan(self) -> DataFrame:
        return R.reorder_plan(self.adjusted, self.current_stock, self.trailing, self.priority)
