"""Reference SQL (DuckDB dialect) for the sale-line, stock, demand and product reports.

Each constant states, in plain SQL over the raw tables, what one report returns.
The tests run it in DuckDB and compare with the Spark result. Rounding is
half-to-even on the double (``round_even`` on the scaled value), as in numpy.
"""

from __future__ import annotations


def trim_sql(c: str) -> str:
    """Strip leading and trailing white space."""
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def round_sql(expr: str, digits: int) -> str:
    scale = 10**digits
    return f"(round_even(CAST({expr} AS DOUBLE) * {scale}, 0) / {scale})"


def strict_date_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
    )


_LINE_TEXT = [
    "transaction_id", "customer_id", "transaction_date", "transaction_time", "sku",
    "product_name", "category", "currency", "store_type", "payment_method", "store_id",
]

CLEAN_LINE_COLUMNS_SQL = (
    "line_id, shop_id, transaction_id, customer_id, sale_date, transaction_time, product_id, "
    "sku, product_name, category, quantity, unit_price, discount, line_total, currency, "
    "store_type, payment_method, store_id, uploaded_at"
)

# Clean sale lines: trimmed, strictly dated, no returns, first upload per receipt line.
CLEAN_LINES_CTE = f"""
trimmed AS (
  SELECT line_id, shop_id, product_id, quantity, unit_price, discount, line_total, uploaded_at,
    {", ".join(f"{trim_sql(c)} AS {c}" for c in _LINE_TEXT)}
  FROM shop_lines
),
dated AS (
  SELECT *, {strict_date_sql("transaction_date")} AS sale_date FROM trimmed WHERE quantity > 0
),
clean AS (
  SELECT {CLEAN_LINE_COLUMNS_SQL} FROM dated WHERE sale_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY shop_id, transaction_id, product_id
                             ORDER BY uploaded_at, line_id) = 1
),
channeled AS (
  SELECT *, COALESCE(store_type, CASE currency WHEN 'BRL' THEN 'E-Commerce'
                                               WHEN 'GBP' THEN 'Brick-and-Mortar' END) AS channel
  FROM clean
)"""

_STOCK_TEXT = ["sku", "product_name", "category", "supplier", "last_sold_date", "active"]

# Current stock: the latest upload per product.
CURRENT_STOCK_CTE = """
current_stock AS (
  SELECT DISTINCT * FROM stock_levels
  QUALIFY rank() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1
)"""

# Repaired stock: trimmed text, no negative stock, inverted prices repriced.
REPAIRED_STOCK_CTE = f"""{CURRENT_STOCK_CTE},
repaired AS (
  SELECT product_id, shop_id, {trim_sql("sku")} AS sku, {trim_sql("product_name")} AS product_name,
    {trim_sql("category")} AS category, {trim_sql("supplier")} AS supplier, cost_price,
    CASE WHEN retail_price <= cost_price THEN {round_sql("cost_price * 1.5", 2)} ELSE retail_price END
      AS retail_price,
    CASE WHEN current_stock < 0 THEN 0 ELSE current_stock END AS current_stock,
    reorder_level, {trim_sql("last_sold_date")} AS last_sold_date, {trim_sql("active")} AS active,
    updated_at
  FROM current_stock
)"""

REPAIR_SALE_LINES_SQL = f"WITH {CLEAN_LINES_CTE} SELECT * FROM clean"

STOCK_UPSERT_SQL = f"WITH {CURRENT_STOCK_CTE} SELECT * FROM current_stock"

REPAIR_STOCK_SQL = f"WITH {REPAIRED_STOCK_CTE} SELECT * FROM repaired"

CHANNEL_FROM_CURRENCY_SQL = (
    f"WITH {CLEAN_LINES_CTE} SELECT line_id, shop_id, currency, channel FROM channeled"
)

CURRENCY_TO_USD_SQL = f"""
WITH lines AS (SELECT DISTINCT line_id, shop_id, currency, unit_price, quantity, line_total FROM shop_lines),
priced AS (
  SELECT l.*, r.usd_rate, {round_sql("l.unit_price * r.usd_rate", 2)} AS unit_price_usd
  FROM lines l LEFT JOIN currency_rates r ON l.currency = r.currency
)
SELECT line_id, shop_id, currency, usd_rate, unit_price_usd,
  CASE WHEN unit_price IS NOT NULL THEN {round_sql("unit_price_usd * quantity", 2)}
       ELSE {round_sql("line_total * usd_rate", 2)} END AS line_total_usd
FROM priced"""

TENANT_FILTER_SQL = """
SELECT line_id, shop_id, transaction_id, customer_id, transaction_date, product_id, quantity,
  unit_price, line_total, uploaded_at
FROM shop_lines WHERE shop_id = 1"""

FILTERED_SALES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT line_id, shop_id, transaction_id, customer_id, sale_date, product_id, product_name, category,
  quantity, unit_price, line_total, channel
FROM channeled
WHERE shop_id = 1 AND sale_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'"""

DAILY_DEMAND_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT shop_id, product_id, sale_date, CAST(SUM(quantity) AS BIGINT) AS units,
  SUM(line_total) AS revenue, COUNT(*) AS lines
FROM clean GROUP BY ALL"""

SHOP_CALENDAR_CTE = """
calendar AS (
  SELECT shop_id, MIN(sale_date) AS first_day, MAX(sale_date) AS last_day,
    date_diff('day', MIN(sale_date), MAX(sale_date)) + 1 AS total_days
  FROM clean GROUP BY shop_id
)"""

PADDED_DEMAND_SQL = f"""WITH {CLEAN_LINES_CTE}, {CURRENT_STOCK_CTE}, {SHOP_CALENDAR_CTE},
days AS (
  SELECT shop_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM calendar
),
units AS (SELECT shop_id, product_id, sale_date AS day, SUM(quantity) AS units FROM clean GROUP BY ALL)
SELECT s.shop_id, s.product_id, d.day, CAST(COALESCE(u.units, 0) AS BIGINT) AS units
FROM current_stock s JOIN days d ON s.shop_id = d.shop_id
LEFT JOIN units u ON u.shop_id = s.shop_id AND u.product_id = s.product_id AND u.day = d.day"""

# Dense form on purpose: the Spark job never builds the product x day grid.
DEMAND_MAD_CTE = f"""{CLEAN_LINES_CTE}, {REPAIRED_STOCK_CTE}, {SHOP_CALENDAR_CTE},
days AS (
  SELECT shop_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM calendar
),
units AS (SELECT shop_id, product_id, sale_date AS day, SUM(quantity) AS units FROM clean GROUP BY ALL),
dense AS (
  SELECT r.shop_id, r.product_id, d.day, CAST(COALESCE(u.units, 0) AS DOUBLE) AS d
  FROM repaired r JOIN days d ON r.shop_id = d.shop_id
  LEFT JOIN units u ON u.shop_id = r.shop_id AND u.product_id = r.product_id AND u.day = d.day
),
means AS (SELECT shop_id, product_id, AVG(d) AS mean_d FROM dense GROUP BY ALL),
stats AS (
  SELECT x.shop_id, x.product_id, m.mean_d, AVG(ABS(x.d - m.mean_d)) AS mad_raw,
    STDDEV_SAMP(x.d) AS sd, MAX(x.d) AS peak, COUNT(*) FILTER (WHERE x.d > 0) AS sale_days,
    COUNT(*) AS n_days
  FROM dense x JOIN means m USING (shop_id, product_id) GROUP BY ALL
),
mad AS (
  SELECT r.shop_id, r.product_id, r.product_name, r.category,
    {round_sql("COALESCE(s.mean_d, 0)", 3)} AS avg_daily_demand,
    {round_sql("COALESCE(s.mad_raw, 0)", 3)} AS mad,
    {round_sql("s.sd", 3)} AS std_demand,
    CAST(COALESCE(s.peak, 0) AS BIGINT) AS max_daily_demand,
    CAST(COALESCE(s.sale_days, 0) AS INTEGER) AS days_with_sales,
    CAST(COALESCE(s.n_days, 0) AS INTEGER) AS total_days,
    CASE WHEN COALESCE(s.mean_d, 0) = 0 THEN 0.0 ELSE {round_sql("s.mad_raw / s.mean_d", 3)} END
      AS demand_cv
  FROM repaired r LEFT JOIN stats s USING (shop_id, product_id)
)"""

DEMAND_MAD_SQL = f"WITH {DEMAND_MAD_CTE} SELECT * FROM mad"

SAFETY_STOCK_CTE = f"""{DEMAND_MAD_CTE},
ss AS (
  SELECT shop_id, product_id, mad, 7 AS lead_time_days, 1.65::DOUBLE AS service_level_z,
    {round_sql("1.65::DOUBLE * mad * sqrt(7.0)", 1)} AS safety_stock,
    {round_sql("1.28::DOUBLE * mad * sqrt(7.0)", 1)} AS safety_stock_low,
    {round_sql("2.05::DOUBLE * mad * sqrt(7.0)", 1)} AS safety_stock_high
  FROM mad
)"""

SAFETY_STOCK_SQL = f"WITH {SAFETY_STOCK_CTE} SELECT * FROM ss"

REORDER_POINT_CTE = f"""{SAFETY_STOCK_CTE},
rop AS (
  SELECT m.shop_id, m.product_id, m.product_name, m.category, m.avg_daily_demand, m.mad,
    m.std_demand, m.demand_cv, s.safety_stock, s.safety_stock_low, s.safety_stock_high,
    {round_sql("m.avg_daily_demand * 7 + s.safety_stock", 1)} AS rop,
    {round_sql("m.avg_daily_demand * 7 + s.safety_stock_low", 1)} AS rop_low,
    {round_sql("m.avg_daily_demand * 7 + s.safety_stock_high", 1)} AS rop_high,
    s.lead_time_days, s.service_level_z, r.current_stock, r.reorder_level
  FROM mad m JOIN ss s USING (shop_id, product_id)
  LEFT JOIN repaired r USING (shop_id, product_id)
),
rop_flags AS (
  SELECT *, CASE WHEN current_stock <= rop THEN 1 ELSE 0 END AS order_now,
    CASE WHEN current_stock IS NOT NULL
         THEN {round_sql("greatest(rop - current_stock, 0)", 1)} END AS units_below_rop
  FROM rop
)"""

REORDER_POINT_SQL = f"WITH {REORDER_POINT_CTE} SELECT * FROM rop_flags"

DEMAND_EXTREMES_SQL = f"""WITH {DEMAND_MAD_CTE}
SELECT shop_id,
  arg_max(product_id, (mad, -product_id)) AS most_volatile_id,
  arg_max(struct_pack(v := product_name), (mad, -product_id)).v AS most_volatile_name,
  MAX(mad) AS max_mad,
  arg_min(product_id, (mad, product_id)) AS least_volatile_id,
  arg_min(struct_pack(v := product_name), (mad, product_id)).v AS least_volatile_name,
  MIN(mad) AS min_mad
FROM mad GROUP BY shop_id"""

REORDER_SUMMARY_SQL = f"""WITH {REORDER_POINT_CTE}
SELECT shop_id, SUM(order_now) AS order_now_count, SUM(1 - order_now) AS safe_count,
  COUNT(*) AS total_items, COALESCE(SUM(units_below_rop), 0) AS units_below_total
FROM rop_flags GROUP BY shop_id"""

PRODUCT_METRICS_CTE = f"""{CLEAN_LINES_CTE}, {REPAIRED_STOCK_CTE}, {SHOP_CALENDAR_CTE},
sales AS (
  SELECT shop_id, product_id, SUM(quantity) AS units, SUM(line_total) AS revenue,
    COUNT(DISTINCT transaction_id) AS receipts
  FROM clean GROUP BY ALL
),
pm AS (
  SELECT r.shop_id, r.product_id, r.product_name, r.category, r.cost_price, r.retail_price,
    CASE WHEN r.retail_price IS NOT NULL AND r.retail_price <> 0
         THEN {round_sql("(r.retail_price - r.cost_price) / r.retail_price * 100", 1)} END
      AS gross_margin_pct,
    CASE WHEN r.retail_price IS NOT NULL THEN {round_sql("r.retail_price - r.cost_price", 2)} END
      AS gross_profit_per_unit,
    CAST(COALESCE(r.current_stock, 0) AS INTEGER) AS current_stock,
    CAST(COALESCE(s.units, 0) AS BIGINT) AS total_units_sold,
    COALESCE(s.revenue, 0.0) AS total_revenue,
    COALESCE({round_sql("COALESCE(s.revenue, 0.0) / c.total_days", 2)}, 0.0) AS revenue_per_day,
    COALESCE({round_sql("COALESCE(s.units, 0) / c.total_days", 2)}, 0.0) AS units_per_day,
    CASE WHEN COALESCE(s.units, 0) + COALESCE(r.current_stock, 0) = 0 THEN 0.0
         ELSE {round_sql("COALESCE(s.units, 0) / (COALESCE(s.units, 0) + COALESCE(r.current_stock, 0)) * 100", 1)}
    END AS sell_through_pct,
    CAST(COALESCE(s.receipts, 0) AS BIGINT) AS num_transactions
  FROM repaired r LEFT JOIN sales s USING (shop_id, product_id)
  LEFT JOIN calendar c ON c.shop_id = r.shop_id
)"""

PRODUCT_METRICS_SQL = f"WITH {PRODUCT_METRICS_CTE} SELECT * FROM pm"

PRODUCT_LEADERS_SQL = f"""WITH {PRODUCT_METRICS_CTE}
SELECT shop_id,
  arg_max(product_id, (gross_margin_pct, -product_id)) FILTER (WHERE gross_margin_pct IS NOT NULL)
    AS best_margin_id,
  (arg_max(struct_pack(v := product_name), (gross_margin_pct, -product_id))
    FILTER (WHERE gross_margin_pct IS NOT NULL)).v AS best_margin_name,
  MAX(gross_margin_pct) AS best_margin_pct,
  arg_max(product_id, (total_revenue, -product_id)) AS best_revenue_id,
  arg_max(struct_pack(v := product_name), (total_revenue, -product_id)).v AS best_revenue_name,
  MAX(total_revenue) AS best_revenue
FROM pm GROUP BY shop_id"""

MARGIN_BANDS_SQL = f"""WITH {PRODUCT_METRICS_CTE}
SELECT shop_id, product_id, product_name, gross_margin_pct,
  CAST(row_number() OVER (PARTITION BY shop_id ORDER BY gross_margin_pct DESC, product_id) AS INTEGER)
    AS margin_rank,
  CASE WHEN gross_margin_pct >= 40 THEN 'high' WHEN gross_margin_pct >= 20 THEN 'medium'
       ELSE 'low' END AS band
FROM pm WHERE gross_margin_pct IS NOT NULL"""

DEAD_STOCK_SQL = f"""WITH {PRODUCT_METRICS_CTE},
dead AS (
  SELECT shop_id, product_id, product_name, current_stock, cost_price, sell_through_pct,
    {round_sql("current_stock * cost_price", 2)} AS capital_tied
  FROM pm WHERE sell_through_pct < 10
)
SELECT *, SUM(capital_tied) OVER (PARTITION BY shop_id) AS shop_capital FROM dead"""

MARGIN_SUMMARY_SQL = f"""WITH {PRODUCT_METRICS_CTE}
SELECT shop_id, AVG(gross_margin_pct) AS avg_margin_pct, MAX(gross_margin_pct) AS best_margin_pct,
  arg_max(product_id, (gross_margin_pct, -product_id)) AS best_product_id,
  arg_max(struct_pack(v := product_name), (gross_margin_pct, -product_id)).v AS best_product_name,
  COUNT(*) AS items
FROM pm WHERE gross_margin_pct IS NOT NULL GROUP BY shop_id"""

PRICE_WHAT_IF_SQL = f"""WITH {REPAIRED_STOCK_CTE},
grid AS (SELECT 2.0 + i * 0.25 AS new_price FROM range(33) t(i))
SELECT r.shop_id, r.product_id, CAST(g.new_price AS DOUBLE) AS new_price, r.cost_price, r.retail_price,
  {round_sql("(g.new_price - r.cost_price) / g.new_price * 100", 1)} AS new_margin_pct,
  {round_sql("g.new_price / r.retail_price * 100 - 100", 0)} AS price_change_pct
FROM repaired r, grid g WHERE r.retail_price IS NOT NULL AND r.retail_price > 0"""

PRODUCT_METRICS_FILTERED_SQL = f"""WITH {CLEAN_LINES_CTE}, {REPAIRED_STOCK_CTE},
working AS (
  SELECT * FROM channeled
  WHERE shop_id = 1 AND sale_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
),
sales AS (SELECT product_id, SUM(quantity) AS units, SUM(line_total) AS revenue FROM working GROUP BY ALL),
span AS (
  SELECT greatest(1, COALESCE(date_diff('day', MIN(sale_date), MAX(sale_date)) + 1, 1)) AS days
  FROM working
)
SELECT r.shop_id, r.product_id, r.product_name, r.category, r.cost_price, r.retail_price,
  CASE WHEN r.retail_price IS NOT NULL THEN
    {round_sql("(r.retail_price - r.cost_price) / CASE WHEN r.retail_price = 0 THEN 1 ELSE r.retail_price END * 100", 1)}
  END AS gross_margin_pct,
  CAST(COALESCE(r.current_stock, 0) AS INTEGER) AS current_stock,
  CAST(COALESCE(s.units, 0) AS BIGINT) AS total_units_sold,
  COALESCE(s.revenue, 0.0) AS total_revenue,
  {round_sql("COALESCE(s.revenue, 0.0) / p.days", 2)} AS revenue_per_day,
  CASE WHEN COALESCE(s.units, 0) + COALESCE(r.current_stock, 0) = 0 THEN 0.0
       ELSE {round_sql("COALESCE(s.units, 0) / (COALESCE(s.units, 0) + COALESCE(r.current_stock, 0)) * 100", 1)}
  END AS sell_through_pct
FROM repaired r LEFT JOIN sales s USING (product_id), span p
WHERE r.shop_id = 1"""

TOP_PRODUCTS_SQL = f"""WITH {CLEAN_LINES_CTE},
per_product AS (
  SELECT shop_id, product_id, SUM(line_total) AS revenue, MIN(product_name) AS product_name
  FROM clean GROUP BY ALL
)
SELECT shop_id, CAST(rk AS INTEGER) AS rank, product_id, product_name, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY revenue DESC, product_id) AS rk
  FROM per_product
) WHERE rk <= 10"""

SHOP_KPIS_SQL = f"""WITH {CLEAN_LINES_CTE},
receipts AS (SELECT shop_id, transaction_id, SUM(line_total) AS total FROM clean GROUP BY ALL)
SELECT shop_id, SUM(total) AS total_revenue, COUNT(*) AS orders, AVG(total) AS avg_order_value
FROM receipts GROUP BY shop_id"""

REVENUE_BY_CHANNEL_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT shop_id, channel, SUM(line_total) AS revenue, COUNT(*) AS lines,
  COUNT(DISTINCT transaction_id) AS orders
FROM channeled GROUP BY ALL"""

REVENUE_BY_CATEGORY_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT shop_id, category, SUM(line_total) AS revenue, CAST(SUM(quantity) AS BIGINT) AS units
FROM clean GROUP BY ALL"""

SALES_PROFILE_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT shop_id, COUNT(*) AS line_count, COUNT(DISTINCT transaction_id) AS order_count,
  MIN(sale_date) AS first_date, MAX(sale_date) AS last_date,
  CAST(date_diff('day', MIN(sale_date), MAX(sale_date)) + 1 AS INTEGER) AS day_count,
  SUM(line_total) AS total_revenue,
  list_sort(list_distinct(list(channel) FILTER (WHERE channel IS NOT NULL))) AS channels
FROM channeled GROUP BY shop_id"""

STOCK_COVER_DAYS_SQL = f"""WITH {REORDER_POINT_CTE},
sold AS (SELECT shop_id, product_id, SUM(quantity) AS units FROM clean GROUP BY ALL),
span AS (SELECT shop_id, date_diff('day', MIN(sale_date), MAX(sale_date)) + 1 AS n_days FROM clean GROUP BY shop_id),
cover AS (
  SELECT r.shop_id, r.product_id, r.product_name, r.current_stock, r.avg_daily_demand,
    CAST(r.current_stock AS DOUBLE) * n_days / units AS cover_days, r.rop, r.order_now
  FROM rop_flags r LEFT JOIN sold USING (shop_id, product_id) LEFT JOIN span USING (shop_id)
)
SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY cover_days ASC NULLS LAST, product_id) AS urgency_rank FROM cover"""
