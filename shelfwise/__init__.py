"""shelfwise: retail stock, supplier and promotion analytics on Apache Spark.

The package loads raw warehouse extracts (products, suppliers, promotions,
calendar, festivals, categories and stock movements), cleans them into a
silver layer, builds a star schema (gold layer) and computes analytics on it:
ABC revenue classes, running stock and turnover, supplier scorecards and risk,
promotion lift and leakage, demand forecasts and reorder plans.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own functions, so Catalyst plans and optimises the whole chain.
"""

__version__ = "0.1.0"
