"""DuckDB SQL stating what the named queries return, over the raw tables as views.

Each constant is one complete query over views named after the raw tables
(inventory_transactions, products_bronze, ...). The tests run them with
DuckDB and compare the results with the Spark queries of the same name.
Ratios use integer arithmetic on unscaled values so that rounding is half
away from zero on both sides.
"""

PAD = "' ' || chr(9)"

# Silver and gold layers as common table expressions.
LAYERS = f"""
sup_n AS (
  SELECT upper(trim(supplier_id, {PAD})) AS supplier_id, trim(supplier_name, {PAD}) AS supplier_name,
         lead_time_days, upper(trim(reliability_flag, {PAD})) AS reliability_flag
  FROM suppliers_bronze),
silver_suppliers AS (
  SELECT DISTINCT supplier_id, coalesce(supplier_name, 'UNKNOWN') AS supplier_name, lead_time_days,
         coalesce(reliability_flag, 'UNKNOWN') AS reliability_flag
  FROM sup_n WHERE lead_time_days BETWEEN 0 AND 365),
prod_n AS (
  SELECT upper(trim(product_id, {PAD})) AS product_id,
         coalesce(trim(product_name, {PAD}), 'UNKNOWN') AS product_name,
         coalesce(upper(trim(category, {PAD})), 'UNKNOWN') AS category,
         upper(trim(status, {PAD})) AS status, purchase_price, sell_price, base_price,
         upper(trim(supplier_id, {PAD})) AS supplier_id,
         CAST((sell_price - purchase_price) * 100 AS HUGEINT) AS m_c, CAST(sell_price * 100 AS HUGEINT) AS s_c
  FROM products_bronze),
silver_products AS (
  SELECT DISTINCT p.product_id, p.product_name, p.category, c.category_name, p.status,
    p.purchase_price, p.sell_price, p.base_price,
    CAST(p.sell_price - p.purchase_price AS DECIMAL(10,2)) AS unit_margin,
    CAST(CASE WHEN p.purchase_price IS NULL THEN NULL WHEN p.sell_price = 0 THEN 0
         ELSE (CASE WHEN (p.m_c < 0) <> (p.s_c < 0) AND p.m_c <> 0 THEN -1 ELSE 1 END)
              * ((20000 * abs(p.m_c) + abs(p.s_c)) // (2 * abs(p.s_c))) * 0.01 END AS DECIMAL(5,2))
      AS margin_percentage,
    p.supplier_id
  FROM prod_n p LEFT JOIN category_map c ON c.category = p.category),
silver_discounts AS (
  SELECT DISTINCT upper(trim(product_id, {PAD})) AS product_id, discount_pct, discount_start_date,
         discount_end_date, CAST(date_diff('day', discount_start_date, discount_end_date) + 1 AS INTEGER)
           AS discount_duration_days
  FROM discounts_bronze
  WHERE discount_pct BETWEEN 0 AND 100 AND discount_start_date IS NOT NULL
    AND discount_end_date IS NOT NULL AND discount_start_date <= discount_end_date),
silver_calendar AS (
  SELECT d.date AS date_value, CAST(year(d.date) AS INTEGER) AS year, CAST(month(d.date) AS INTEGER) AS month_number,
         strftime(d.date, '%B') AS month_name, d.day_of_week, d.is_weekend,
         f.festival_name IS NOT NULL AS is_festival, f.festival_name
  FROM date_dim d LEFT JOIN (SELECT DISTINCT date_value, festival_name FROM festivals) f ON f.date_value = d.date),
latest AS (
  SELECT * FROM inventory_transactions
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY recorded_at DESC) = 1),
tx_n AS (
  SELECT txn_id, upper(trim(product_id, {PAD})) AS product_id, transaction_date,
         upper(trim(time_slot, {PAD})) AS time_slot, upper(trim(warehouse_id, {PAD})) AS warehouse_id,
         coalesce(inflow_qty, 0) AS inflow_qty, coalesce(outflow_qty, 0) AS outflow_qty, recorded_at
  FROM latest),
price AS (
  SELECT product_id, sell_price, purchase_price FROM silver_products
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sell_price DESC NULLS LAST,
                                                         purchase_price DESC NULLS LAST) = 1),
active AS (
  SELECT t.txn_id, max(d.discount_pct) AS pct
  FROM tx_n t JOIN silver_discounts d
    ON d.product_id = t.product_id AND t.transaction_date BETWEEN d.discount_start_date AND d.discount_end_date
  GROUP BY t.txn_id),
priced AS (
  SELECT t.*, p.sell_price, p.purchase_price,
         CAST(t.outflow_qty AS HUGEINT) * CAST(p.sell_price * 100 AS HUGEINT)
           * (10000 - CAST(coalesce(a.pct, 0) * 100 AS HUGEINT)) AS g
  FROM tx_n t LEFT JOIN price p ON p.product_id = t.product_id LEFT JOIN active a ON a.txn_id = t.txn_id),
silver_transactions AS (
  SELECT txn_id, product_id, transaction_date, time_slot, warehouse_id, inflow_qty, outflow_qty, recorded_at,
         CAST((CASE WHEN g < 0 THEN -1 ELSE 1 END) * ((2 * abs(g) + 10000) // 20000) * 0.01 AS DECIMAL(18,2))
           AS revenue,
         CAST(outflow_qty * purchase_price AS DECIMAL(18,2)) AS cost,
         CAST(CAST((CASE WHEN g < 0 THEN -1 ELSE 1 END) * ((2 * abs(g) + 10000) // 20000) * 0.01 AS DECIMAL(18,2))
              - CAST(outflow_qty * purchase_price AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS gross_profit
  FROM priced),
dim_supplier AS (
  SELECT CAST(row_number() OVER (ORDER BY supplier_id NULLS FIRST, supplier_name NULLS FIRST,
         lead_time_days NULLS FIRST, reliability_flag NULLS FIRST) AS INTEGER) AS supplier_key, *
  FROM silver_suppliers),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY product_id NULLS FIRST, supplier_key NULLS FIRST, sell_price NULLS FIRST,
         purchase_price NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST, status NULLS FIRST)
         AS INTEGER) AS product_key, *
  FROM (SELECT DISTINCT p.product_id, p.product_name, p.category, p.status, p.purchase_price, p.sell_price,
               p.unit_margin, p.margin_percentage, s.supplier_key
        FROM silver_products p JOIN dim_supplier s ON s.supplier_id = p.supplier_id)),
dim_date AS (
  SELECT CAST(year(date_value) * 10000 + month(date_value) * 100 + day(date_value) AS INTEGER) AS date_key, *
  FROM silver_calendar),
dim_time AS (
  SELECT CAST(row_number() OVER (ORDER BY time_slot) AS INTEGER) AS time_key, time_slot
  FROM (SELECT DISTINCT time_slot FROM silver_transactions WHERE time_slot IS NOT NULL)),
fact AS (
  SELECT p.product_key, p.supplier_key, d.date_key, tm.time_key, t.warehouse_id, t.inflow_qty, t.outflow_qty,
         t.revenue, t.cost, t.gross_profit, coalesce(sd.discount_pct, 0) AS discount_pct,
         sd.discount_start_date, sd.discount_end_date, sd.discount_duration_days
  FROM silver_transactions t
  JOIN dim_product p ON p.product_id = t.product_id
  JOIN dim_date d ON d.date_value = t.transaction_date
  JOIN dim_time tm ON tm.time_slot = t.time_slot
  LEFT JOIN silver_discounts sd
    ON sd.product_id = t.product_id AND t.transaction_date BETWEEN sd.discount_start_date AND sd.discount_end_date),
daily AS (
  SELECT f.product_key, d.date_value, CAST(sum(outflow_qty) AS BIGINT) AS daily_units,
         CAST(sum(revenue) AS DECIMAL(28,2)) AS daily_revenue, CAST(sum(cost) AS DECIMAL(28,2)) AS daily_cost,
         CAST(sum(gross_profit) AS DECIMAL(28,2)) AS daily_profit, max(discount_pct) AS discount_pct
  FROM fact f JOIN dim_date d USING (date_key) GROUP BY 1, 2),
running AS (
  SELECT f.*, sum(inflow_qty - outflow_qty) OVER (
           PARTITION BY product_key ORDER BY date_key, time_key, warehouse_id NULLS FIRST, inflow_qty DESC,
           outflow_qty ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS raw_running_stock
  FROM fact f),
opening AS (
  SELECT product_key, CAST(greatest(0, -min(raw_running_stock)) AS BIGINT) AS opening_stock
  FROM running GROUP BY 1)
"""


def _hundredths(n: str, d: str, times: int = 1) -> str:
    """SQL for round(times * n / d, 2), halves away from zero; n, d integers."""
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE (CASE WHEN (({n}) < 0) <> (({d}) < 0) AND ({n}) <> 0 THEN -1 "
            f"ELSE 1 END) * ((2 * {100 * times} * abs({n}) + abs({d})) // (2 * abs({d}))) * 0.01 END)")


def _cents(col: str) -> str:
    return f"CAST(({col}) * 100 AS HUGEINT)"


FACT_INVENTORY_DAILY_SQL = f"WITH {LAYERS} SELECT * FROM fact"
SILVER_TRANSACTIONS_SQL = f"WITH {LAYERS} SELECT * FROM silver_transactions"
SILVER_PRODUCTS_SQL = f"WITH {LAYERS} SELECT * FROM silver_products"
SILVER_SUPPLIERS_SQL = f"WITH {LAYERS} SELECT * FROM silver_suppliers"
SILVER_DISCOUNTS_SQL = f"WITH {LAYERS} SELECT * FROM silver_discounts"
SILVER_CALENDAR_SQL = f"WITH {LAYERS} SELECT * FROM silver_calendar"
DIM_PRODUCT_SQL = f"WITH {LAYERS} SELECT * FROM dim_product"
DIM_SUPPLIER_SQL = f"WITH {LAYERS} SELECT * FROM dim_supplier"
DIM_DATE_SQL = f"WITH {LAYERS} SELECT * FROM dim_date"
DIM_TIME_SQL = f"WITH {LAYERS} SELECT * FROM dim_time"
DAILY_PRODUCT_SALES_SQL = f"WITH {LAYERS} SELECT * FROM daily"
OPENING_STOCK_SQL = f"WITH {LAYERS} SELECT * FROM opening"

ABC_CLASSIFICATION_SQL = f"""WITH {LAYERS},
rev AS (SELECT product_key, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS total_revenue FROM fact GROUP BY 1),
cum AS (SELECT r.*, sum(total_revenue) OVER (ORDER BY total_revenue DESC
                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
               sum(total_revenue) OVER () AS t FROM rev r)
SELECT c.product_key, p.product_name, c.total_revenue,
       CAST({_hundredths(_cents('c.c'), _cents('c.t'), 100)} AS DECIMAL(6,2)) AS cumulative_percentage,
       CASE WHEN c.t = 0 THEN 'C' WHEN 100 * c.c <= 70 * c.t THEN 'A' WHEN 100 * c.c <= 90 * c.t THEN 'B'
            ELSE 'C' END AS abc_category
FROM cum c JOIN dim_product p USING (product_key)"""

SUPPLIER_TIER_SQL = f"""WITH {LAYERS},
s AS (SELECT supplier_key, CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue,
             CAST(sum(gross_profit) AS DECIMAL(28,2)) AS total_gross_profit FROM fact GROUP BY 1)
SELECT s.supplier_key, d.supplier_name, s.total_revenue, s.total_gross_profit,
       CAST(CASE WHEN s.total_revenue = 0 THEN 0 ELSE
            {_hundredths(_cents('s.total_gross_profit'), _cents('s.total_revenue'), 100)} END AS DECIMAL(6,2))
         AS profit_margin_pct,
       d.lead_time_days,
       CASE WHEN s.total_revenue > 100000000 AND s.total_revenue > 0 AND 100 * s.total_gross_profit > 20 * s.total_revenue
                 AND d.lead_time_days <= 5 THEN 'Strong Supplier'
            WHEN s.total_revenue > 100000000 AND 100 * s.total_gross_profit < 10 * s.total_revenue
              THEN 'Low Margin Risk'
            WHEN d.lead_time_days > 10 THEN 'Supply Risk' ELSE 'Moderate' END AS supplier_performance
FROM s JOIN dim_supplier d USING (supplier_key)"""

SUPPLIER_RISK_SQL = f"""WITH {LAYERS},
s AS (SELECT supplier_key, CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue,
             CAST(sum(gross_profit) AS DECIMAL(28,2)) AS total_gross_profit,
             CAST(sum(outflow_qty) AS BIGINT) AS total_outflow,
             sum(inflow_qty - outflow_qty) AS net, count(inflow_qty - outflow_qty) AS n FROM fact GROUP BY 1),
m AS (SELECT s.*, CASE WHEN n = 0 THEN NULL ELSE CAST(net AS HUGEINT) // n END AS mean FROM s)
SELECT m.supplier_key, d.supplier_name, d.lead_time_days, d.reliability_flag, m.total_revenue,
       m.total_gross_profit,
       CAST(CASE WHEN m.total_revenue = 0 THEN 0 ELSE
            {_hundredths(_cents('m.total_gross_profit'), _cents('m.total_revenue'), 100)} END AS DECIMAL(6,2))
         AS profit_margin_pct,
       m.total_outflow, CAST(m.mean AS DECIMAL(18,2)) AS avg_inventory_proxy,
       CAST(CASE WHEN m.mean = 0 THEN 0 ELSE m.total_outflow // m.mean END AS DECIMAL(10,2)) AS turnover_proxy,
       CASE WHEN d.lead_time_days > 10 AND upper(trim(d.reliability_flag, {PAD})) = 'LOW' THEN 'High Supply Risk'
            WHEN d.lead_time_days > 7 THEN 'Moderate Lead Time Risk'
            WHEN upper(trim(d.reliability_flag, {PAD})) = 'LOW' THEN 'Reliability Risk'
            ELSE 'Stable Supplier' END AS supplier_risk_category
FROM m JOIN dim_supplier d USING (supplier_key)"""

PROMOTION_IMPACT_SQL = f"""WITH {LAYERS},
s AS (SELECT product_key, max(discount_pct) AS discount_pct,
             count(*) FILTER (WHERE discount_pct > 0) AS np, count(*) FILTER (WHERE discount_pct = 0) AS nn,
             CAST(sum(daily_units) FILTER (WHERE discount_pct > 0) AS BIGINT) AS up,
             CAST(sum(daily_units) FILTER (WHERE discount_pct = 0) AS BIGINT) AS un,
             CAST(sum(daily_revenue) FILTER (WHERE discount_pct > 0) AS DECIMAL(28,2)) AS promo_revenue,
             CAST(sum(daily_cost) FILTER (WHERE discount_pct > 0) AS DECIMAL(28,2)) AS promo_cost,
             CAST(sum(daily_profit) FILTER (WHERE discount_pct > 0) AS DECIMAL(28,2)) AS promo_profit
      FROM daily GROUP BY 1 HAVING np > 0 AND nn > 0),
l AS (SELECT s.*, un // nn AS avg_n, CASE WHEN un // nn = 0 THEN NULL ELSE (up // np) // (un // nn) END AS lift FROM s)
SELECT l.product_key, p.product_name, p.category, l.discount_pct, l.up AS units_sold_promo, l.promo_revenue,
       l.promo_cost, l.promo_profit, CAST(l.avg_n AS BIGINT) AS avg_daily_units_normal,
       CAST(l.lift AS DECIMAL(10,2)) AS sales_lift_ratio,
       CASE WHEN l.promo_profit < 0 THEN 'Loss-Making Promotion' WHEN l.lift < 1.05 THEN 'Weak Promotion'
            WHEN l.lift >= 1.05 AND l.lift <= 1.20 THEN 'Moderate Impact' ELSE 'High Impact Promotion' END
         AS promotion_flag
FROM l JOIN dim_product p USING (product_key)"""

MONTHLY_TURNOVER_SQL = f"""WITH {LAYERS},
adj AS (SELECT r.product_key, r.date_key, r.outflow_qty, r.raw_running_stock + o.opening_stock AS a
        FROM running r JOIN opening o USING (product_key)),
m AS (SELECT a.product_key, d.year, d.month_number, d.month_name, CAST(sum(outflow_qty) AS BIGINT) AS total_outflow,
             CAST(min(a) AS BIGINT) AS month_opening_stock, CAST(max(a) AS BIGINT) AS month_closing_stock
      FROM adj a JOIN dim_date d USING (date_key) GROUP BY 1, 2, 3, 4)
SELECT m.product_key, p.product_name, m.year, m.month_number, m.month_name, m.total_outflow,
       m.month_opening_stock, m.month_closing_stock,
       CAST((m.month_opening_stock + m.month_closing_stock) * 0.5 AS DECIMAL(18,2)) AS avg_inventory,
       CAST(CASE WHEN m.month_opening_stock + m.month_closing_stock = 0 THEN 0 ELSE
            {_hundredths('2 * m.total_outflow', 'm.month_opening_stock + m.month_closing_stock')} END
            AS DECIMAL(10,2)) AS monthly_turnover
FROM m JOIN dim_product p USING (product_key)"""

CURRENT_STOCK_SQL = f"""WITH {LAYERS},
net AS (SELECT product_key, sum(inflow_qty - outflow_qty) AS n FROM fact WHERE date_key <= 20251231 GROUP BY 1)
SELECT p.product_key, CAST(coalesce(o.opening_stock, 0) + coalesce(net.n, 0) AS BIGINT) AS current_stock
FROM dim_product p LEFT JOIN opening o USING (product_key) LEFT JOIN net USING (product_key)"""

SUPPLIER_SCORECARD_SQL = f"""WITH {LAYERS},
s AS (SELECT f.supplier_key, count(DISTINCT f.product_key) AS total_products_supplied,
             CAST(sum(inflow_qty) AS BIGINT) AS total_units_supplied,
             CAST(sum(outflow_qty) AS BIGINT) AS total_units_sold,
             CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue_generated,
             CAST(sum(cost) AS DECIMAL(28,2)) AS total_cost_incurred,
             CAST(sum(gross_profit) AS DECIMAL(28,2)) AS total_gross_profit,
             sum(CAST(p.margin_percentage * 100 AS HUGEINT)) AS m, count(p.margin_percentage) AS mn
      FROM fact f JOIN dim_product p USING (product_key) GROUP BY 1)
SELECT s.supplier_key, d.supplier_id, d.supplier_name, d.lead_time_days, d.reliability_flag,
       s.total_products_supplied, s.total_units_supplied, s.total_units_sold, s.total_revenue_generated,
       s.total_cost_incurred, s.total_gross_profit,
       CAST({_hundredths(_cents('s.total_gross_profit'), _cents('s.total_cost_incurred'), 100)} AS DECIMAL(10,2))
         AS profit_per_rupee_spent_pct,
       CAST(CASE WHEN s.mn = 0 THEN NULL ELSE (CASE WHEN s.m < 0 THEN -1 ELSE 1 END)
            * ((20000 * abs(s.m) + s.mn) // (2 * s.mn)) * 0.000001 END AS DECIMAL(9,6)) AS avg_product_margin_pct
FROM s JOIN dim_supplier d USING (supplier_key)"""

DISCOUNT_LEAKAGE_SQL = f"""WITH {LAYERS},
s AS (SELECT product_key, max(discount_pct) AS discount_pct,
             count(*) FILTER (WHERE discount_pct > 0) AS np, count(*) FILTER (WHERE discount_pct = 0) AS nn,
             CAST(sum(daily_units) FILTER (WHERE discount_pct > 0) AS BIGINT) AS up,
             CAST(sum(daily_units) FILTER (WHERE discount_pct = 0) AS BIGINT) AS un,
             CAST(sum(daily_revenue) FILTER (WHERE discount_pct > 0) AS DECIMAL(28,2)) AS total_promo_revenue,
             CAST(sum(daily_cost) FILTER (WHERE discount_pct > 0) AS DECIMAL(28,2)) AS total_promo_cost,
             CAST(sum(daily_profit) FILTER (WHERE discount_pct > 0) AS DECIMAL(28,2)) AS total_promo_profit
      FROM daily GROUP BY 1 HAVING np > 0 AND nn > 0),
l AS (SELECT s.*, up // np AS avg_p, un // nn AS avg_n,
             CASE WHEN un // nn = 0 THEN NULL ELSE (up // np) // (un // nn) END AS lift FROM s)
SELECT l.product_key, p.product_name, p.category, l.discount_pct, CAST(l.avg_p AS BIGINT) AS avg_daily_units_promo,
       CAST(l.avg_n AS BIGINT) AS avg_daily_units_normal, CAST(l.lift AS DECIMAL(10,2)) AS sales_lift_ratio,
       l.total_promo_revenue, l.total_promo_cost, l.total_promo_profit,
       CAST({_hundredths(_cents('l.total_promo_profit'), _cents('l.total_promo_cost'), 100)} AS DECIMAL(10,2))
         AS promo_profit_margin_pct,
       CASE WHEN l.total_promo_profit < 0 THEN 'Loss-Making Promo'
            WHEN l.discount_pct >= 25 AND l.lift < 1.20 THEN 'Deep Discount, Weak Lift'
            WHEN p.margin_percentage < 20 AND l.discount_pct > 10 THEN 'Low Margin Product Discounted'
            WHEN l.lift >= 1.20 AND l.total_promo_profit > 0 THEN 'Effective Promotion'
            ELSE 'Monitor' END AS leakage_flag
FROM l JOIN dim_product p USING (product_key)"""

# Dense daily demand up to 2025-12-31 and the replenishment chain on top of it.
FORECAST = f"""{LAYERS},
master AS (
  SELECT p.product_key, d.date_value, d.month_number, d.is_weekend, d.is_festival, p.supplier_key, p.category,
         CAST(coalesce(x.dem, 0) AS BIGINT) AS demand
  FROM dim_product p CROSS JOIN (SELECT * FROM dim_date WHERE date_value <= DATE '2025-12-31') d
  LEFT JOIN (SELECT product_key, date_key, sum(outflow_qty) AS dem FROM fact GROUP BY 1, 2) x
    ON x.product_key = p.product_key AND x.date_key = d.date_key),
seas AS (
  SELECT product_key, month_number,
         CASE WHEN sum(sum(demand)) OVER w = 0 THEN 1.0
              ELSE CAST(sum(demand) * sum(count(*)) OVER w AS DOUBLE) / CAST(count(*) * sum(sum(demand)) OVER w AS DOUBLE)
         END AS seasonality_index
  FROM master GROUP BY 1, 2 WINDOW w AS (PARTITION BY product_key)),
fest AS (
  SELECT product_key, is_festival,
         CASE WHEN sum(sum(demand)) OVER w = 0 THEN 1.0
              ELSE CAST(sum(demand) * sum(count(*)) OVER w AS DOUBLE) / CAST(count(*) * sum(sum(demand)) OVER w AS DOUBLE)
         END AS festival_index
  FROM master GROUP BY 1, 2 WINDOW w AS (PARTITION BY product_key)),
wknd AS (
  SELECT product_key, is_weekend,
         CASE WHEN sum(sum(demand)) OVER w = 0 THEN 1.0
              ELSE CAST(sum(demand) * sum(count(*)) OVER w AS DOUBLE) / CAST(count(*) * sum(sum(demand)) OVER w AS DOUBLE)
         END AS weekend_index
  FROM master GROUP BY 1, 2 WINDOW w AS (PARTITION BY product_key)),
trail AS (
  SELECT product_key, date_value,
         avg(CAST(demand AS DOUBLE)) OVER t AS moving_avg_demand,
         coalesce(stddev_samp(CAST(demand AS DOUBLE)) OVER t, 0.0) AS demand_std
  FROM master
  WINDOW t AS (PARTITION BY product_key ORDER BY date_value
               RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)),
base AS (SELECT product_key, moving_avg_demand AS base_demand, demand_std FROM trail
         WHERE date_value = DATE '2025-12-31'),
forecast AS (
  SELECT b.product_key, h.date_value,
         b.base_demand
         * (CASE WHEN s.seasonality_index IS NULL OR s0.seasonality_index IS NULL OR s0.seasonality_index = 0
                 THEN 1.0 ELSE s.seasonality_index / s0.seasonality_index END)
         * coalesce(f.festival_index, 1.0) * coalesce(w.weekend_index, 1.0) AS forecast_demand
  FROM base b CROSS JOIN (SELECT * FROM dim_date WHERE date_value > DATE '2025-12-31') h
  LEFT JOIN seas s ON s.product_key = b.product_key AND s.month_number = h.month_number
  LEFT JOIN seas s0 ON s0.product_key = b.product_key AND s0.month_number = 12
  LEFT JOIN fest f ON f.product_key = b.product_key AND f.is_festival = h.is_festival
  LEFT JOIN wknd w ON w.product_key = b.product_key AND w.is_weekend = h.is_weekend),
cadence AS (
  SELECT product_key, base_demand,
         CASE WHEN round(base_demand, 6) >= 16 THEN 'Fast-moving' WHEN round(base_demand, 6) < 12 THEN 'Slow-moving'
              ELSE 'Weekly' END AS cadence,
         CASE WHEN round(base_demand, 6) >= 16 THEN 3 WHEN round(base_demand, 6) < 12 THEN 30 ELSE 7 END AS cadence_days
  FROM base),
adjusted AS (
  SELECT p.product_key, fc.forecast_demand, s.lead_time_days, c.cadence_days,
         CAST(s.lead_time_days + c.cadence_days AS INTEGER) AS cover_days,
         CAST(CASE upper(trim(s.reliability_flag, {PAD})) WHEN 'HIGH' THEN 1.00 WHEN 'MEDIUM' THEN 1.10 ELSE 1.25 END
              AS DOUBLE) AS reliability_factor
  FROM dim_product p
  LEFT JOIN dim_supplier s USING (supplier_key)
  LEFT JOIN (SELECT product_key, avg(forecast_demand) AS forecast_demand FROM forecast GROUP BY 1) fc USING (product_key)
  LEFT JOIN cadence c USING (product_key)),
abc AS (
  SELECT product_key,
         CASE WHEN t = 0 THEN 'C' WHEN 100 * c <= 70 * t THEN 'A' WHEN 100 * c <= 90 * t THEN 'B' ELSE 'C' END AS cls
  FROM (SELECT product_key, sum(r) OVER (ORDER BY r DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
               sum(r) OVER () AS t
        FROM (SELECT product_key, coalesce(sum(revenue), 0) AS r FROM fact GROUP BY 1))),
priority AS (
  SELECT p.product_key, coalesce(a.cls, 'C') AS abc_category,
         CASE coalesce(a.cls, 'C') WHEN 'A' THEN 1 WHEN 'B' THEN 2 ELSE 3 END AS priority,
         CAST(CASE coalesce(a.cls, 'C') WHEN 'A' THEN 2.05 WHEN 'B' THEN 1.65 ELSE 1.28 END AS DOUBLE) AS service_z
  FROM dim_product p LEFT JOIN abc a USING (product_key)),
stock_now AS (
  SELECT p.product_key, CAST(coalesce(o.opening_stock, 0) + coalesce(n.n, 0) AS BIGINT) AS current_stock
  FROM dim_product p LEFT JOIN opening o USING (product_key)
  LEFT JOIN (SELECT product_key, sum(inflow_qty - outflow_qty) AS n FROM fact WHERE date_key <= 20251231 GROUP BY 1) n
    USING (product_key)),
plan AS (
  SELECT a.product_key, a.forecast_demand,
         a.forecast_demand * a.cover_days * a.reliability_factor AS adjusted_demand,
         st.current_stock, pr.service_z * b.demand_std * sqrt(a.cover_days) AS safety_stock
  FROM adjusted a JOIN stock_now st USING (product_key) JOIN base b USING (product_key) JOIN priority pr USING (product_key))
"""

DAILY_MASTER_SQL = f"WITH {FORECAST} SELECT * FROM master"
SEASONALITY_INDEX_SQL = f"WITH {FORECAST} SELECT * FROM seas"
FESTIVAL_MULTIPLIER_SQL = f"WITH {FORECAST} SELECT * FROM fest"
WEEKEND_MULTIPLIER_SQL = f"WITH {FORECAST} SELECT * FROM wknd"
MOVING_AVERAGE_DEMAND_SQL = f"WITH {FORECAST} SELECT product_key, date_value, moving_avg_demand FROM trail"
DEMAND_VARIABILITY_SQL = f"WITH {FORECAST} SELECT product_key, date_value, demand_std FROM trail"
DEMAND_FORECAST_SQL = f"WITH {FORECAST} SELECT * FROM forecast"
REORDER_CADENCE_SQL = f"WITH {FORECAST} SELECT * FROM cadence"
ABC_PRIORITY_SQL = f"WITH {FORECAST} SELECT * FROM priority"
ADJUSTED_DEMAND_SQL = f"""WITH {FORECAST}
SELECT product_key, forecast_demand, lead_time_days, cadence_days, cover_days, reliability_factor,
       forecast_demand * cover_days * reliability_factor AS adjusted_demand FROM adjusted"""
REORDER_PLAN_SQL = f"""WITH {FORECAST}
SELECT product_key, forecast_demand, adjusted_demand, current_stock, safety_stock,
       CAST(coalesce(greatest(0, ceil(round(adjusted_demand + safety_stock - current_stock, 6))), 0) AS BIGINT)
         AS order_qty,
       CASE WHEN coalesce(greatest(0, ceil(round(adjusted_demand + safety_stock - current_stock, 6))), 0) > 0
            THEN 'YES' ELSE 'NO' END AS reorder
FROM plan"""
DAYS_OF_COVER_SQL = f"""WITH {FORECAST}
SELECT s.product_key, s.current_stock, coalesce(b.base_demand, 0.0) AS base_demand,
       CASE WHEN coalesce(b.base_demand, 0.0) = 0 THEN NULL ELSE s.current_stock / b.base_demand END AS days_of_cover
FROM stock_now s LEFT JOIN base b USING (product_key)"""
FESTIVAL_UPLIFT_BY_CATEGORY_SQL = f"""WITH {FORECAST}
SELECT category, avg(demand) FILTER (WHERE is_festival) AS festival_mean,
       avg(demand) FILTER (WHERE NOT is_festival) AS normal_mean,
       CASE WHEN avg(demand) FILTER (WHERE NOT is_festival) = 0 THEN NULL
            ELSE avg(demand) FILTER (WHERE is_festival) / avg(demand) FILTER (WHERE NOT is_festival) END AS uplift
FROM master GROUP BY 1"""

RUNNING_STOCK_SQL = f"""WITH {LAYERS}
SELECT r.product_key, p.product_name, d.year, d.month_number, d.month_name, r.date_key, r.outflow_qty, r.inflow_qty,
       CAST(r.raw_running_stock AS BIGINT) AS raw_running_stock
FROM running r JOIN dim_product p USING (product_key) JOIN dim_date d USING (date_key)"""
ADJUSTED_STOCK_SQL = f"""WITH {LAYERS}
SELECT r.product_key, p.product_name, d.year, d.month_number, d.month_name, r.date_key, r.outflow_qty, r.inflow_qty,
       o.opening_stock, CAST(r.raw_running_stock + o.opening_stock AS BIGINT) AS adjusted_running_stock
FROM running r JOIN opening o USING (product_key) JOIN dim_product p USING (product_key)
JOIN dim_date d USING (date_key)"""
SNAPSHOT = f"""{LAYERS},
first_day AS (SELECT f.product_key, min(d.date_value) AS first_day FROM fact f JOIN dim_date d USING (date_key)
              WHERE f.date_key <= 20251231 GROUP BY 1),
flows AS (SELECT product_key, date_key, sum(inflow_qty - outflow_qty) AS net FROM fact GROUP BY 1, 2),
snapshot AS (
  SELECT g.product_key, d.date_value, CAST(coalesce(fl.net, 0) AS BIGINT) AS net_flow,
         CAST(o.opening_stock + sum(coalesce(fl.net, 0)) OVER (PARTITION BY g.product_key ORDER BY d.date_value
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS closing_stock
  FROM first_day g JOIN dim_date d ON d.date_value BETWEEN g.first_day AND DATE '2025-12-31'
  JOIN opening o ON o.product_key = g.product_key
  LEFT JOIN flows fl ON fl.product_key = g.product_key AND fl.date_key = d.date_key)
"""
DAILY_STOCK_SNAPSHOT_SQL = f"WITH {SNAPSHOT} SELECT * FROM snapshot"
STOCKOUT_DAYS_SQL = f"""WITH {SNAPSHOT}
SELECT product_key, CAST(year(date_value) AS INTEGER) AS year, CAST(month(date_value) AS INTEGER) AS month_number,
       count(*) AS snapshot_days, count(*) FILTER (WHERE closing_stock <= 0) AS stockout_days
FROM snapshot GROUP BY 1, 2, 3"""
STOCK_AT = f"""{LAYERS},
stock_at AS (
  SELECT f.product_key, CAST(max(o.opening_stock) + sum(f.inflow_qty - f.outflow_qty) FILTER (WHERE f.date_key <= 20251231)
           AS BIGINT) AS cs_upto,
         max(d.date_value) FILTER (WHERE f.date_key <= 20251231 AND f.outflow_qty > 0) AS last_sale_date,
         count(*) FILTER (WHERE f.date_key <= 20251231) AS rows_upto
  FROM fact f JOIN opening o USING (product_key) JOIN dim_date d USING (date_key) GROUP BY 1)
"""
DEAD_STOCK_SQL = f"""WITH {STOCK_AT}
SELECT s.product_key, p.product_name, s.cs_upto AS current_stock, s.last_sale_date
FROM stock_at s JOIN dim_product p USING (product_key)
WHERE s.rows_upto > 0 AND s.cs_upto > 0 AND (s.last_sale_date IS NULL OR s.last_sale_date <= DATE '2025-10-02')"""
STOCK_VALUE_AT_COST_SQL = f"""WITH {STOCK_AT}
SELECT s.product_key, p.supplier_key,
       CAST(coalesce(s.cs_upto, o.opening_stock) AS BIGINT) AS current_stock, p.purchase_price,
       CAST(coalesce(s.cs_upto, o.opening_stock) * p.purchase_price AS DECIMAL(28,2)) AS stock_value
FROM stock_at s JOIN opening o USING (product_key) JOIN dim_product p USING (product_key)"""
RUNNING_STOCK_BY_WAREHOUSE_SQL = f"""WITH {LAYERS}
SELECT product_key, warehouse_id, date_value, day_inflow, day_outflow, day_inflow - day_outflow AS net_flow,
       CAST(sum(day_inflow - day_outflow) OVER (PARTITION BY product_key, warehouse_id ORDER BY date_value
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_net_flow
FROM (SELECT f.product_key, f.warehouse_id, d.date_value, CAST(sum(inflow_qty) AS BIGINT) AS day_inflow,
             CAST(sum(outflow_qty) AS BIGINT) AS day_outflow
      FROM fact f JOIN dim_date d USING (date_key) GROUP BY 1, 2, 3)"""
WAREHOUSE_DAILY_FLOW_SQL = f"""WITH {LAYERS}
SELECT f.warehouse_id, d.date_value, CAST(sum(inflow_qty) AS BIGINT) AS total_inflow,
       CAST(sum(outflow_qty) AS BIGINT) AS total_outflow, CAST(sum(inflow_qty) - sum(outflow_qty) AS BIGINT) AS net_flow,
       count(DISTINCT product_key) AS products_moved, count(*) AS movements
FROM fact f JOIN dim_date d USING (date_key) GROUP BY 1, 2"""

CATEGORY_MONTHLY_REVENUE_SQL = f"""WITH {LAYERS},
g AS (SELECT p.category, d.year, d.month_number, CAST(sum(f.revenue) AS DECIMAL(28,2)) AS revenue,
             CAST(sum(f.cost) AS DECIMAL(28,2)) AS cost, CAST(sum(f.gross_profit) AS DECIMAL(28,2)) AS gross_profit,
             CAST(sum(f.outflow_qty) AS BIGINT) AS units_sold, count(DISTINCT f.product_key) AS products
      FROM fact f JOIN dim_product p USING (product_key) JOIN dim_date d USING (date_key) GROUP BY 1, 2, 3)
SELECT *, CAST({_hundredths(_cents('gross_profit'), _cents('revenue'), 100)} AS DECIMAL(10,2)) AS margin_pct FROM g"""

REVENUE_CUBE_SQL = f"""WITH {LAYERS}
SELECT p.category, f.supplier_key, d.month_number,
       CAST(4 * grouping(p.category) + 2 * grouping(f.supplier_key) + grouping(d.month_number) AS INTEGER) AS grouping_id,
       CAST(sum(f.revenue) AS DECIMAL(28,2)) AS revenue, CAST(sum(f.outflow_qty) AS BIGINT) AS units_sold
FROM fact f JOIN dim_product p USING (product_key) JOIN dim_date d USING (date_key)
GROUP BY CUBE (p.category, f.supplier_key, d.month_number)"""

TIME_SLOT_MIX_SQL = f"""WITH {LAYERS},
g AS (SELECT p.category, t.time_slot, CAST(sum(f.outflow_qty) AS BIGINT) AS units_sold
      FROM fact f JOIN dim_product p USING (product_key) JOIN dim_time t USING (time_key) GROUP BY 1, 2)
SELECT *, CASE WHEN sum(units_sold) OVER (PARTITION BY category) = 0 THEN NULL
               ELSE units_sold / sum(units_sold) OVER (PARTITION BY category) END AS slot_share FROM g"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH {LAYERS},
r AS (SELECT p.category, f.product_key, CAST(coalesce(sum(f.revenue), 0) AS DECIMAL(28,2)) AS total_revenue
      FROM fact f JOIN dim_product p USING (product_key) GROUP BY 1, 2)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank
               FROM r) WHERE revenue_rank <= 10"""

ABC_BY_CATEGORY_SQL = f"""WITH {LAYERS},
r AS (SELECT p.category, f.product_key, CAST(coalesce(sum(f.revenue), 0) AS DECIMAL(28,2)) AS total_revenue
      FROM fact f JOIN dim_product p USING (product_key) GROUP BY 1, 2),
c AS (SELECT r.*, sum(total_revenue) OVER (PARTITION BY category ORDER BY total_revenue DESC
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cu,
             sum(total_revenue) OVER (PARTITION BY category) AS t FROM r)
SELECT category, product_key, total_revenue,
       CAST({_hundredths(_cents('cu'), _cents('t'), 100)} AS DECIMAL(6,2)) AS cumulative_percentage,
       CASE WHEN t = 0 THEN 'C' WHEN 100 * cu <= 70 * t THEN 'A' WHEN 100 * cu <= 90 * t THEN 'B' ELSE 'C' END
         AS abc_category
FROM c"""

PROMOTION_PERFORMANCE_BY_PROMO_SQL = f"""WITH {LAYERS},
p AS (SELECT product_key, discount_pct, discount_start_date, discount_end_date,
             CAST(sum(outflow_qty) AS BIGINT) AS promo_units, CAST(sum(revenue) AS DECIMAL(28,2)) AS promo_revenue,
             CAST(sum(gross_profit) AS DECIMAL(28,2)) AS promo_profit, max(discount_duration_days) AS days
      FROM fact WHERE discount_start_date IS NOT NULL GROUP BY 1, 2, 3, 4),
b AS (SELECT product_key, avg(daily_units) AS baseline_daily_units FROM daily WHERE discount_pct = 0 GROUP BY 1)
SELECT p.product_key, p.discount_pct, p.discount_start_date, p.discount_end_date, p.promo_units, p.promo_revenue,
       p.promo_profit, p.promo_units / p.days AS promo_daily_units, b.baseline_daily_units,
       CASE WHEN b.baseline_daily_units = 0 THEN NULL ELSE (p.promo_units / p.days) / b.baseline_daily_units END AS lift
FROM p LEFT JOIN b USING (product_key)"""

DISCOUNT_REVENUE_FORGONE_SQL = f"""WITH {LAYERS}
SELECT f.product_key, d.year, d.month_number,
       CAST(sum(f.outflow_qty * p.sell_price) AS DECIMAL(28,2)) AS list_revenue,
       CAST(sum(f.revenue) AS DECIMAL(28,2)) AS net_revenue,
       CAST(sum(f.outflow_qty * p.sell_price) - sum(f.revenue) AS DECIMAL(28,2)) AS forgone_revenue
FROM fact f JOIN dim_product p USING (product_key) JOIN dim_date d USING (date_key)
WHERE f.discount_pct > 0 AND f.revenue IS NOT NULL GROUP BY 1, 2, 3"""

SUPPLIER_MONTHLY_PERFORMANCE_SQL = f"""WITH {LAYERS},
g AS (SELECT f.supplier_key, d.year, d.month_number, CAST(sum(f.revenue) AS DECIMAL(28,2)) AS revenue,
             CAST(sum(f.gross_profit) AS DECIMAL(28,2)) AS gross_profit, CAST(sum(f.outflow_qty) AS BIGINT) AS units_sold,
             CAST(sum(f.inflow_qty) AS BIGINT) AS units_received, count(DISTINCT f.product_key) AS products
      FROM fact f JOIN dim_date d USING (date_key) GROUP BY 1, 2, 3)
SELECT *, CAST({_hundredths(_cents('gross_profit'), _cents('revenue'), 100)} AS DECIMAL(10,2)) AS margin_pct FROM g"""

LATE_TRANSACTIONS_SQL = f"""WITH {LAYERS}
SELECT txn_id, upper(trim(product_id, {PAD})) AS product_id, transaction_date, recorded_at,
       CAST(date_diff('day', transaction_date, CAST(recorded_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_late
FROM latest WHERE date_diff('day', transaction_date, CAST(recorded_at AT TIME ZONE 'UTC' AS DATE)) > 1"""

TRANSACTION_CORRECTIONS_SQL = """
SELECT txn_id, count(DISTINCT recorded_at) AS versions, min(recorded_at) AS first_recorded_at,
       max(recorded_at) AS last_recorded_at, arg_min_null(outflow_qty, recorded_at) AS first_outflow_qty,
       arg_max_null(outflow_qty, recorded_at) AS last_outflow_qty,
       arg_max_null(outflow_qty, recorded_at) - arg_min_null(outflow_qty, recorded_at) AS outflow_change
FROM inventory_transactions GROUP BY 1 HAVING count(DISTINCT recorded_at) >= 2"""

RAW_DUPLICATE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in ["inventory_transactions", "products_bronze", "suppliers_bronze", "discounts_bronze", "date_dim",
              "festivals", "category_map"])

ID_CONFLICTS_SQL = f"""WITH {LAYERS}
SELECT 'product' AS entity, product_id AS natural_id, count(*) AS versions,
       CAST(min(sell_price) AS DECIMAL(10,2)) AS min_value, CAST(max(sell_price) AS DECIMAL(10,2)) AS max_value
FROM silver_products GROUP BY product_id HAVING count(*) >= 2
UNION ALL
SELECT 'supplier', supplier_id, count(*), CAST(min(lead_time_days) AS DECIMAL(10,2)),
       CAST(max(lead_time_days) AS DECIMAL(10,2))
FROM silver_suppliers GROUP BY supplier_id HAVING count(*) >= 2"""

OVERLAPPING_PROMOTIONS_SQL = f"""WITH {LAYERS}
SELECT a.product_id, a.discount_start_date AS first_start, a.discount_end_date AS first_end, a.discount_pct AS first_pct,
       b.discount_start_date AS second_start, b.discount_end_date AS second_end, b.discount_pct AS second_pct,
       CAST(date_diff('day', greatest(a.discount_start_date, b.discount_start_date),
                      least(a.discount_end_date, b.discount_end_date)) + 1 AS INTEGER) AS overlap_days
FROM silver_discounts a JOIN silver_discounts b
  ON a.product_id = b.product_id
 AND (a.discount_start_date, a.discount_end_date, a.discount_pct) < (b.discount_start_date, b.discount_end_date, b.discount_pct)
 AND a.discount_start_date <= b.discount_end_date AND b.discount_start_date <= a.discount_end_date"""

CHECK_FOREIGN_KEYS_SQL = f"""WITH {LAYERS}
SELECT 'dim_product.supplier_key' AS fk_name, count(*) AS orphan_rows FROM dim_product c
  WHERE c.supplier_key IS NOT NULL AND c.supplier_key NOT IN (SELECT supplier_key FROM dim_supplier)
UNION ALL SELECT 'fact.product_key', count(*) FROM fact c
  WHERE c.product_key IS NOT NULL AND c.product_key NOT IN (SELECT product_key FROM dim_product)
UNION ALL SELECT 'fact.supplier_key', count(*) FROM fact c
  WHERE c.supplier_key IS NOT NULL AND c.supplier_key NOT IN (SELECT supplier_key FROM dim_supplier)
UNION ALL SELECT 'fact.date_key', count(*) FROM fact c
  WHERE c.date_key IS NOT NULL AND c.date_key NOT IN (SELECT date_key FROM dim_date)
UNION ALL SELECT 'fact.time_key', count(*) FROM fact c
  WHERE c.time_key IS NOT NULL AND c.time_key NOT IN (SELECT time_key FROM dim_time)"""

FACT_INVENTORY_UNDATED_SQL = f"""WITH {LAYERS}
SELECT p.product_key, p.supplier_key, d.date_key, tm.time_key, t.warehouse_id, t.inflow_qty, t.outflow_qty,
       t.revenue, t.cost, t.gross_profit, coalesce(sd.discount_pct, 0) AS discount_pct
FROM silver_transactions t
JOIN dim_product p ON p.product_id = t.product_id
JOIN dim_date d ON d.date_value = t.transaction_date
JOIN dim_time tm ON tm.time_slot = t.time_slot
LEFT JOIN silver_discounts sd ON sd.product_id = t.product_id"""

FACT_LOAD_REJECTS_SQL = f"""WITH {LAYERS}
SELECT * FROM (
  SELECT t.txn_id, t.product_id, t.transaction_date, t.time_slot, t.warehouse_id, t.outflow_qty,
         CASE WHEN t.product_id IS NULL OR t.product_id NOT IN (SELECT product_id FROM dim_product) THEN 'UNKNOWN_PRODUCT'
              WHEN t.transaction_date NOT IN (SELECT date_value FROM dim_date) THEN 'DATE_OUTSIDE_CALENDAR'
              WHEN t.time_slot IS NULL OR t.time_slot NOT IN (SELECT time_slot FROM dim_time) THEN 'NULL_TIME_SLOT'
         END AS reason
  FROM silver_transactions t) WHERE reason IS NOT NULL"""

DISCOUNT_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT upper(trim(product_id, {PAD})) AS product_id, discount_pct, discount_start_date, discount_end_date,
         CASE WHEN discount_pct IS NULL THEN 'NULL_PCT' WHEN discount_pct < 0 OR discount_pct > 100 THEN 'PCT_OUT_OF_RANGE'
              WHEN discount_start_date IS NULL OR discount_end_date IS NULL THEN 'MISSING_DATE'
              WHEN discount_start_date > discount_end_date THEN 'REVERSED_DATES' END AS reject_reason
  FROM discounts_bronze) WHERE reject_reason IS NOT NULL"""

SUPPLIER_REJECTS_SQL = f"""
SELECT upper(trim(supplier_id, {PAD})) AS supplier_id, trim(supplier_name, {PAD}) AS supplier_name, lead_time_days,
       upper(trim(reliability_flag, {PAD})) AS reliability_flag,
       CASE WHEN lead_time_days IS NULL THEN 'NULL_LEAD_TIME' ELSE 'LEAD_TIME_OUT_OF_RANGE' END AS reject_reason
FROM suppliers_bronze WHERE lead_time_days IS NULL OR lead_time_days NOT BETWEEN 0 AND 365"""

DIM_WAREHOUSE_SQL = f"""WITH {LAYERS}
SELECT CAST(row_number() OVER (ORDER BY warehouse_id) AS INTEGER) AS warehouse_key, warehouse_id
FROM (SELECT DISTINCT warehouse_id FROM silver_transactions WHERE warehouse_id IS NOT NULL)"""

TRANSACTION_LATEST_VERSION_SQL = f"WITH {LAYERS} SELECT * FROM latest"

PRODUCT_MONTH_FLOW_SQL = f"""WITH {LAYERS}
SELECT CAST(sum(f.inflow_qty) AS BIGINT) AS total_inflow, CAST(sum(f.outflow_qty) AS BIGINT) AS total_outflow
FROM fact f JOIN dim_product p USING (product_key) JOIN dim_date d USING (date_key)
WHERE p.product_name = 'Hollow Oak AA Batteries 500g' AND d.year = 2025 AND d.month_name = 'June'"""

SUPPLIER_RISK_EXACT_SQL = f"""WITH {LAYERS},
s AS (SELECT supplier_key, CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue,
             CAST(sum(gross_profit) AS DECIMAL(28,2)) AS total_gross_profit,
             CAST(sum(outflow_qty) AS BIGINT) AS total_outflow,
             CAST(sum(inflow_qty - outflow_qty) AS HUGEINT) AS net, count(inflow_qty - outflow_qty) AS n
      FROM fact GROUP BY 1)
SELECT s.supplier_key, d.supplier_name, d.lead_time_days, d.reliability_flag, s.total_revenue, s.total_gross_profit,
       CAST(CASE WHEN s.total_revenue = 0 THEN 0 ELSE
            {_hundredths(_cents('s.total_gross_profit'), _cents('s.total_revenue'), 100)} END AS DECIMAL(6,2))
         AS profit_margin_pct,
       s.total_outflow, CAST({_hundredths('s.net', 's.n')} AS DECIMAL(18,2)) AS avg_inventory_proxy,
       CAST(CASE WHEN s.net = 0 THEN 0 ELSE {_hundredths('s.total_outflow * s.n', 's.net')} END AS DECIMAL(10,2))
         AS turnover_proxy,
       CASE WHEN d.lead_time_days > 10 AND upper(trim(d.reliability_flag, {PAD})) = 'LOW' THEN 'High Supply Risk'
            WHEN d.lead_time_days > 7 THEN 'Moderate Lead Time Risk'
            WHEN upper(trim(d.reliability_flag, {PAD})) = 'LOW' THEN 'Reliability Risk'
            ELSE 'Stable Supplier' END AS supplier_risk_category
FROM s JOIN dim_supplier d USING (supplier_key)"""

PROMO_SPLIT = """s AS (SELECT product_key, max(discount_pct) AS discount_pct,
             count(*) FILTER (WHERE discount_pct > 0) AS np, count(*) FILTER (WHERE discount_pct = 0) AS nn,
             CAST(sum(daily_units) FILTER (WHERE discount_pct > 0) AS BIGINT) AS up,
             CAST(sum(daily_units) FILTER (WHERE discount_pct = 0) AS BIGINT) AS un,
             CAST(sum(daily_revenue) FILTER (WHERE discount_pct > 0) AS DECIMAL(28,2)) AS pr,
             CAST(sum(daily_cost) FILTER (WHERE discount_pct > 0) AS DECIMAL(28,2)) AS pc,
             CAST(sum(daily_profit) FILTER (WHERE discount_pct > 0) AS DECIMAL(28,2)) AS pp
      FROM daily GROUP BY 1 HAVING np > 0 AND nn > 0)"""

DISCOUNT_LEAKAGE_EXACT_SQL = f"""WITH {LAYERS}, {PROMO_SPLIT}
SELECT s.product_key, p.product_name, p.category, s.discount_pct,
       CAST({_hundredths('s.up', 's.np')} AS DECIMAL(18,2)) AS avg_daily_units_promo,
       CAST({_hundredths('s.un', 's.nn')} AS DECIMAL(18,2)) AS avg_daily_units_normal,
       CAST({_hundredths('s.up * s.nn', 's.np * s.un')} AS DECIMAL(10,2)) AS sales_lift_ratio,
       s.pr AS total_promo_revenue, s.pc AS total_promo_cost, s.pp AS total_promo_profit,
       CAST({_hundredths(_cents('s.pp'), _cents('s.pc'), 100)} AS DECIMAL(10,2)) AS promo_profit_margin_pct,
       CASE WHEN s.pp < 0 THEN 'Loss-Making Promo'
            WHEN s.discount_pct >= 25 AND s.un <> 0 AND 100 * s.up * s.nn < 120 * s.np * s.un THEN 'Deep Discount, Weak Lift'
            WHEN p.margin_percentage < 20 AND s.discount_pct > 10 THEN 'Low Margin Product Discounted'
            WHEN s.un <> 0 AND 100 * s.up * s.nn >= 120 * s.np * s.un AND s.pp > 0 THEN 'Effective Promotion'
            ELSE 'Monitor' END AS leakage_flag
FROM s JOIN dim_product p USING (product_key)"""

PROMOTION_IMPACT_EXACT_SQL = f"""WITH {LAYERS}, {PROMO_SPLIT}
SELECT s.product_key, p.product_name, p.category, s.discount_pct, s.up AS units_sold_promo, s.pr AS promo_revenue,
       s.pc AS promo_cost, s.pp AS promo_profit,
       CAST({_hundredths('s.un', 's.nn')} AS DECIMAL(18,2)) AS avg_daily_units_normal,
       CAST({_hundredths('s.up * s.nn', 's.np * s.un')} AS DECIMAL(10,2)) AS sales_lift_ratio,
       CASE WHEN s.pp < 0 THEN 'Loss-Making Promotion'
            WHEN s.un <> 0 AND 100 * s.up * s.nn < 105 * s.np * s.un THEN 'Weak Promotion'
            WHEN s.un <> 0 AND 100 * s.up * s.nn >= 105 * s.np * s.un AND 100 * s.up * s.nn <= 120 * s.np * s.un
              THEN 'Moderate Impact'
            ELSE 'High Impact Promotion' END AS promotion_flag
FROM s JOIN dim_product p USING (product_key)"""

RAW_INGEST_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ["inventory_transactions", "products_bronze", "suppliers_bronze", "discounts_bronze", "date_dim",
              "festivals", "category_map"])

SILVER_REFRESH_SQL = f"""WITH {LAYERS}
SELECT 'suppliers' AS table_name, count(*) AS row_count FROM silver_suppliers
UNION ALL SELECT 'supplier_rejects', count(*) FROM suppliers_bronze
  WHERE lead_time_days IS NULL OR lead_time_days NOT BETWEEN 0 AND 365
UNION ALL SELECT 'products', count(*) FROM silver_products
UNION ALL SELECT 'discounts', count(*) FROM silver_discounts
UNION ALL SELECT 'discount_rejects', count(*) FROM discounts_bronze
  WHERE NOT coalesce(discount_pct BETWEEN 0 AND 100 AND discount_start_date IS NOT NULL
                     AND discount_end_date IS NOT NULL AND discount_start_date <= discount_end_date, FALSE)
UNION ALL SELECT 'calendar', count(*) FROM silver_calendar
UNION ALL SELECT 'transactions', count(*) FROM silver_transactions"""

GOLD_REFRESH_SQL = f"""WITH {LAYERS}
SELECT 'silver_transactions' AS count_name, count(*) AS row_count FROM silver_transactions
UNION ALL SELECT 'gold_fact_rows', count(*) FROM fact
UNION ALL SELECT 'dim_products', count(*) FROM dim_product
UNION ALL SELECT 'dim_suppliers', count(*) FROM dim_supplier
UNION ALL SELECT 'dim_dates', count(*) FROM dim_date
UNION ALL SELECT 'dim_times', count(*) FROM dim_time"""

CHECK_PRIMARY_KEYS_SQL = f"""WITH {LAYERS},
dim_warehouse AS (SELECT row_number() OVER (ORDER BY warehouse_id) AS warehouse_key, warehouse_id
                  FROM (SELECT DISTINCT warehouse_id FROM silver_transactions WHERE warehouse_id IS NOT NULL)),
vals AS (
  SELECT 'dim_supplier' AS table_name, 'supplier_key' AS key_column, CAST(supplier_key AS VARCHAR) AS v FROM dim_supplier
  UNION ALL SELECT 'dim_supplier', 'supplier_id', supplier_id FROM dim_supplier
  UNION ALL SELECT 'dim_product', 'product_key', CAST(product_key AS VARCHAR) FROM dim_product
  UNION ALL SELECT 'dim_product', 'product_id', product_id FROM dim_product
  UNION ALL SELECT 'dim_date', 'date_key', CAST(date_key AS VARCHAR) FROM dim_date
  UNION ALL SELECT 'dim_date', 'date_value', strftime(date_value, '%Y-%m-%d') FROM dim_date
  UNION ALL SELECT 'dim_time', 'time_key', CAST(time_key AS VARCHAR) FROM dim_time
  UNION ALL SELECT 'dim_time', 'time_slot', time_slot FROM dim_time
  UNION ALL SELECT 'dim_warehouse', 'warehouse_key', CAST(warehouse_key AS VARCHAR) FROM dim_warehouse
  UNION ALL SELECT 'dim_warehouse', 'warehouse_id', warehouse_id FROM dim_warehouse)
SELECT table_name, key_column, v AS key_value, CASE WHEN v IS NULL THEN 'NULL' ELSE 'DUPLICATE' END AS problem,
       count(*) AS row_count
FROM vals GROUP BY 1, 2, 3 HAVING v IS NULL OR count(*) >= 2"""

REORDER_PLAN_PUBLISH_SQL = f"""WITH {FORECAST}
SELECT product_key, forecast_demand, adjusted_demand, current_stock, safety_stock,
       CAST(coalesce(greatest(0, ceil(round(adjusted_demand + safety_stock - current_stock, 6))), 0) AS BIGINT)
         AS order_qty,
       CASE WHEN coalesce(greatest(0, ceil(round(adjusted_demand + safety_stock - current_stock, 6))), 0) > 0
            THEN 'YES' ELSE 'NO' END AS reorder,
       '2026-01' AS period
FROM plan"""

ABC_XYZ_CLASSIFICATION_SQL = f"""WITH {FORECAST},
st AS (SELECT product_key, avg(CAST(demand AS DOUBLE)) AS mean_daily_demand,
              coalesce(stddev_samp(CAST(demand AS DOUBLE)), 0.0) AS sd FROM master GROUP BY 1),
cv AS (SELECT *, CASE WHEN mean_daily_demand > 0 THEN sd / mean_daily_demand END AS demand_cv FROM st)
SELECT p.product_key, p.abc_category, c.mean_daily_demand, c.demand_cv,
       CASE WHEN round(c.demand_cv, 6) <= 0.5 THEN 'X' WHEN round(c.demand_cv, 6) <= 1.0 THEN 'Y' ELSE 'Z' END
         AS xyz_category,
       p.abc_category || CASE WHEN round(c.demand_cv, 6) <= 0.5 THEN 'X' WHEN round(c.demand_cv, 6) <= 1.0 THEN 'Y'
                              ELSE 'Z' END AS segment
FROM priority p LEFT JOIN cv c USING (product_key)"""

ANALYTICS_VIEWS_SQL = (
    f"SELECT 'v_abc_product' AS view_name, count(*) AS row_count FROM ({ABC_CLASSIFICATION_SQL}) "
    f"UNION ALL SELECT 'v_supplier_performance', count(*) FROM ({SUPPLIER_SCORECARD_SQL}) "
    f"UNION ALL SELECT 'v_discount_leakage', count(*) FROM ({PROMOTION_IMPACT_SQL}) "
    f"UNION ALL SELECT 'v_monthly_turnover', count(*) FROM ({MONTHLY_TURNOVER_SQL})")

# Strict gold schema: (table, view in LAYERS, [(column, is_string, max_length, must_fill)]).
_STRICT = [
    ("dim_supplier", "dim_supplier", [("supplier_key", 0, None, 1), ("supplier_id", 1, 50, 1),
                                      ("supplier_name", 1, 200, 1), ("lead_time_days", 0, None, 1),
                                      ("reliability_flag", 1, 50, 1)]),
    ("dim_product", "dim_product", [("product_key", 0, None, 1), ("product_id", 1, 50, 1), ("product_name", 1, 200, 1),
                                    ("category", 1, 100, 1), ("status", 1, 50, 1), ("purchase_price", 0, None, 1),
                                    ("sell_price", 0, None, 1), ("unit_margin", 0, None, 1),
                                    ("margin_percentage", 0, None, 1), ("supplier_key", 0, None, 1)]),
    ("dim_date", "dim_date", [("date_key", 0, None, 1), ("date_value", 0, None, 1), ("year", 0, None, 1),
                              ("month_number", 0, None, 1), ("month_name", 1, 20, 1), ("day_of_week", 1, 20, 1),
                              ("is_weekend", 0, None, 1), ("is_festival", 0, None, 1),
                              ("festival_name", 1, 200, 0)]),
    ("dim_time", "dim_time", [("time_key", 0, None, 1), ("time_slot", 1, 50, 1)]),
    ("fact_inventory_daily", "fact", [("product_key", 0, None, 1), ("supplier_key", 0, None, 1),
                                      ("date_key", 0, None, 1), ("time_key", 0, None, 1),
                                      ("warehouse_id", 1, 50, 1), ("inflow_qty", 0, None, 1),
                                      ("outflow_qty", 0, None, 1), ("revenue", 0, None, 1), ("cost", 0, None, 1),
                                      ("gross_profit", 0, None, 1), ("discount_pct", 0, None, 1),
                                      ("discount_start_date", 0, None, 0), ("discount_end_date", 0, None, 0),
                                      ("discount_duration_days", 0, None, 0)]),
]

CHECK_COLUMNS_SQL = f"WITH {LAYERS} " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {'TRUE' if fill else 'FALSE'} AS must_fill, "
    f"CAST({ml if ml else 'NULL'} AS INTEGER) AS max_length, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    + (f"count(*) FILTER (WHERE length({c}) > {ml}) AS too_long_count " if is_str else "CAST(0 AS BIGINT) AS too_long_count ")
    + f"FROM {view}"
    for t, view, cols in _STRICT for c, is_str, ml, fill in cols)


def forecast_ctes(as_of: str, horizon_end: str | None = None) -> str:
    """The dense series, indexes, base demand and forecast for another as-of date."""
    body = FORECAST.replace("DATE '2025-12-31'", f"DATE '{as_of}'")
    body = body.replace("s0.month_number = 12", f"s0.month_number = {int(as_of[5:7])}")
    if horizon_end:
        body = body.replace(f"WHERE date_value > DATE '{as_of}') h",
                            f"WHERE date_value > DATE '{as_of}' AND date_value <= DATE '{horizon_end}') h")
    return body


FORECAST_BACKTEST_SQL = f"""WITH {forecast_ctes("2025-11-30", "2025-12-31")},
predicted AS (SELECT product_key, sum(forecast_demand) AS forecast_total FROM forecast GROUP BY 1),
actual AS (SELECT f.product_key, CAST(sum(f.outflow_qty) AS BIGINT) AS actual_total FROM fact f
           WHERE f.date_key BETWEEN 20251201 AND 20251231 GROUP BY 1)
SELECT p.product_key, coalesce(pr.forecast_total, 0.0) AS forecast_total,
       CAST(coalesce(a.actual_total, 0) AS BIGINT) AS actual_total,
       abs(coalesce(pr.forecast_total, 0.0) - coalesce(a.actual_total, 0)) AS abs_error
FROM dim_product p LEFT JOIN predicted pr USING (product_key) LEFT JOIN actual a USING (product_key)"""

STOCK_COUNTS = f"""
counts AS (
  SELECT upper(trim(product_id, {PAD})) AS product_id, upper(trim(warehouse_id, {PAD})) AS warehouse_id, count_date,
         counted_qty, counted_at, count_id
  FROM stock_counts WHERE counted_qty >= 0 AND product_id IS NOT NULL AND warehouse_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY upper(trim(stock_counts.product_id, {PAD})), upper(trim(stock_counts.warehouse_id, {PAD})), count_date
                             ORDER BY counted_at DESC, count_id DESC) = 1)"""

SILVER_STOCK_COUNTS_SQL = f"WITH {STOCK_COUNTS} SELECT * FROM counts"

WAREHOUSE_STOCK_ON_HAND_SQL = f"""WITH {LAYERS}, {STOCK_COUNTS},
places AS (
  SELECT product_id, warehouse_id FROM counts WHERE count_date <= DATE '2025-12-31'
  UNION SELECT product_id, warehouse_id FROM silver_transactions
  WHERE transaction_date <= DATE '2025-12-31' AND product_id IS NOT NULL AND warehouse_id IS NOT NULL),
last_count AS (
  SELECT product_id, warehouse_id, max(count_date) AS last_count_date, arg_max(counted_qty, count_date) AS counted_qty
  FROM counts WHERE count_date <= DATE '2025-12-31' GROUP BY ALL),
flows AS (
  SELECT p.product_id, p.warehouse_id, c.last_count_date, c.counted_qty,
         CAST(coalesce(sum(t.inflow_qty - t.outflow_qty), 0) AS BIGINT) AS net_flow
  FROM places p LEFT JOIN last_count c USING (product_id, warehouse_id)
  LEFT JOIN silver_transactions t ON t.product_id = p.product_id AND t.warehouse_id = p.warehouse_id
    AND t.transaction_date <= DATE '2025-12-31' AND t.transaction_date > coalesce(c.last_count_date, DATE '0001-01-01')
  GROUP BY ALL)
SELECT *, counted_qty + net_flow AS stock_on_hand FROM flows"""

STOCK_LOSS_AUDIT_SQL = f"""WITH {LAYERS}, {STOCK_COUNTS},
pairs AS (
  SELECT *, lag(count_date) OVER w AS previous_count_date, lag(counted_qty) OVER w AS previous_qty
  FROM counts WINDOW w AS (PARTITION BY product_id, warehouse_id ORDER BY count_date)),
books AS (
  SELECT c.product_id, c.warehouse_id, c.count_date, c.previous_count_date, c.counted_qty,
         c.previous_qty + CAST(coalesce(sum(t.inflow_qty - t.outflow_qty), 0) AS BIGINT) AS book_qty
  FROM pairs c LEFT JOIN silver_transactions t ON t.product_id = c.product_id AND t.warehouse_id = c.warehouse_id
    AND t.transaction_date > c.previous_count_date AND t.transaction_date <= c.count_date
  WHERE c.previous_count_date IS NOT NULL
  GROUP BY c.product_id, c.warehouse_id, c.count_date, c.previous_count_date, c.counted_qty, c.previous_qty)
SELECT b.*, book_qty - counted_qty AS lost_units, (book_qty - counted_qty) * p.purchase_price AS lost_value
FROM books b LEFT JOIN price p USING (product_id)"""

ORACLE_SQL = {
    "silver_stock_counts": SILVER_STOCK_COUNTS_SQL,
    "warehouse_stock_on_hand": WAREHOUSE_STOCK_ON_HAND_SQL,
    "stock_loss_audit": STOCK_LOSS_AUDIT_SQL,
    "fact_inventory_daily": FACT_INVENTORY_DAILY_SQL,
    "silver_transactions": SILVER_TRANSACTIONS_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
    "silver_suppliers": SILVER_SUPPLIERS_SQL,
    "silver_discounts": SILVER_DISCOUNTS_SQL,
    "silver_calendar": SILVER_CALENDAR_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_supplier": DIM_SUPPLIER_SQL,
    "dim_date": DIM_DATE_SQL,
    "dim_time": DIM_TIME_SQL,
    "daily_product_sales": DAILY_PRODUCT_SALES_SQL,
    "opening_stock": OPENING_STOCK_SQL,
    "abc_classification": ABC_CLASSIFICATION_SQL,
    "promotion_impact": PROMOTION_IMPACT_SQL,
    "monthly_turnover": MONTHLY_TURNOVER_SQL,
    "current_stock": CURRENT_STOCK_SQL,
    "discount_leakage": DISCOUNT_LEAKAGE_SQL,
    "daily_master": DAILY_MASTER_SQL,
    "seasonality_index": SEASONALITY_INDEX_SQL,
    "festival_multiplier": FESTIVAL_MULTIPLIER_SQL,
    "weekend_multiplier": WEEKEND_MULTIPLIER_SQL,
    "moving_average_demand": MOVING_AVERAGE_DEMAND_SQL,
    "demand_variability": DEMAND_VARIABILITY_SQL,
    "demand_forecast": DEMAND_FORECAST_SQL,
    "reorder_cadence": REORDER_CADENCE_SQL,
    "abc_priority": ABC_PRIORITY_SQL,
    "adjusted_demand": ADJUSTED_DEMAND_SQL,
    "reorder_plan": REORDER_PLAN_SQL,
    "days_of_cover": DAYS_OF_COVER_SQL,
    "festival_uplift_by_category": FESTIVAL_UPLIFT_BY_CATEGORY_SQL,
    "running_stock": RUNNING_STOCK_SQL,
    "adjusted_stock": ADJUSTED_STOCK_SQL,
    "daily_stock_snapshot": DAILY_STOCK_SNAPSHOT_SQL,
    "stockout_days": STOCKOUT_DAYS_SQL,
    "dead_stock": DEAD_STOCK_SQL,
    "stock_value_at_cost": STOCK_VALUE_AT_COST_SQL,
    "running_stock_by_warehouse": RUNNING_STOCK_BY_WAREHOUSE_SQL,
    "warehouse_daily_flow": WAREHOUSE_DAILY_FLOW_SQL,
    "category_monthly_revenue": CATEGORY_MONTHLY_REVENUE_SQL,
    "revenue_cube": REVENUE_CUBE_SQL,
    "time_slot_mix": TIME_SLOT_MIX_SQL,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY_SQL,
    "abc_by_category": ABC_BY_CATEGORY_SQL,
    "promotion_performance_by_promo": PROMOTION_PERFORMANCE_BY_PROMO_SQL,
    "discount_revenue_forgone": DISCOUNT_REVENUE_FORGONE_SQL,
    "late_transactions": LATE_TRANSACTIONS_SQL,
    "transaction_corrections": TRANSACTION_CORRECTIONS_SQL,
    "raw_duplicate_report": RAW_DUPLICATE_REPORT_SQL,
    "id_conflicts": ID_CONFLICTS_SQL,
    "overlapping_promotions": OVERLAPPING_PROMOTIONS_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "fact_inventory_undated": FACT_INVENTORY_UNDATED_SQL,
    "fact_load_rejects": FACT_LOAD_REJECTS_SQL,
    "discount_rejects": DISCOUNT_REJECTS_SQL,
    "supplier_rejects": SUPPLIER_REJECTS_SQL,
    "dim_warehouse": DIM_WAREHOUSE_SQL,
    "transaction_latest_version": TRANSACTION_LATEST_VERSION_SQL,
    "product_month_flow": PRODUCT_MONTH_FLOW_SQL,
    "discount_leakage_exact": DISCOUNT_LEAKAGE_EXACT_SQL,
    "promotion_impact_exact": PROMOTION_IMPACT_EXACT_SQL,
    "raw_ingest": RAW_INGEST_SQL,
    "silver_refresh": SILVER_REFRESH_SQL,
    "gold_refresh": GOLD_REFRESH_SQL,
    "check_primary_keys": CHECK_PRIMARY_KEYS_SQL,
    "reorder_plan_publish": REORDER_PLAN_PUBLISH_SQL,
    "abc_xyz_classification": ABC_XYZ_CLASSIFICATION_SQL,
    "analytics_views": ANALYTICS_VIEWS_SQL,
    "check_columns": CHECK_COLUMNS_SQL,
    "forecast_backtest": FORECAST_BACKTEST_SQL,
}
