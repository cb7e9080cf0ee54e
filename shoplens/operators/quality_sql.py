"""Reference SQL (DuckDB dialect) for stock cleaning, anomaly audit, imputation and feed mapping."""

from __future__ import annotations

from shoplens.operators.sales_sql import CLEAN_LINES_CTE, round_sql, strict_date_sql

STAMP = "'[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'"


def stamp_date_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {STAMP}) THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) END"


def stamp_time_sql(c: str) -> str:
    return f"CASE WHEN {stamp_date_sql(c)} IS NOT NULL THEN substr({c}, 12, 5) END"


CLEAN_STEPS_CTE = f"""
p99 AS (SELECT shop_id, quantile_cont(current_stock, 0.99) AS p99 FROM stock_levels GROUP BY shop_id),
med AS (SELECT shop_id, category, quantile_cont(retail_price, 0.5) AS med FROM stock_levels GROUP BY ALL),
s1 AS (
  SELECT s.*, s.current_stock < 0 AS c01,
    CASE WHEN s.current_stock < 0 THEN 0 ELSE s.current_stock END AS stock1,
    s.retail_price IS NULL AS c02, COALESCE(s.retail_price, m.med) AS price2, p.p99
  FROM stock_levels s LEFT JOIN med m USING (shop_id, category) LEFT JOIN p99 p USING (shop_id)
),
s2 AS (
  SELECT *, COALESCE(price2 <= cost_price, false) AS c03,
    {strict_date_sql("last_sold_date")} AS sold
  FROM s1
),
s3 AS (
  SELECT *, CASE WHEN c03 THEN {round_sql("cost_price * 1.5", 2)} ELSE price2 END AS price3,
    COALESCE(sold > DATE '2025-01-01', false) AS c04,
    COALESCE(stock1 > p99 * 2, false) AS c05
  FROM s2
),
s4 AS (
  SELECT *, CASE WHEN c04 THEN DATE '2025-01-01' ELSE sold END AS sold4,
    CASE WHEN c05 THEN CAST(floor(p99) AS INTEGER) ELSE stock1 END AS stock5,
    row_number() OVER (PARTITION BY shop_id, product_id, sku ORDER BY updated_at DESC) = 1 AS keep
  FROM s3
),
s5 AS (SELECT *, keep AND (product_name IS NULL OR product_name = '') AS c07 FROM s4)"""

CLEAN_STOCK_RUN_SQL = f"""WITH {CLEAN_STEPS_CTE}
SELECT shop_id, product_id, sku,
  CASE WHEN c07 THEN 'UNKNOWN_' || CAST(product_id AS VARCHAR) ELSE product_name END AS product_name,
  category, supplier, cost_price, price3 AS retail_price, stock5 AS current_stock, reorder_level,
  sold4 AS last_sold_date, active, updated_at,
  CASE WHEN price3 <> 0 THEN {round_sql("(price3 - cost_price) / price3 * 100", 1)} END AS margin_pct,
  COALESCE(CAST(stock5 < 10 AS INTEGER), 0) AS low_stock_flag,
  CAST(COALESCE(date_diff('day', sold4, DATE '2025-01-01'), 999) AS INTEGER) AS days_since_sale,
  CAST(COALESCE(date_diff('day', sold4, DATE '2025-01-01'), 999) > 60 AS INTEGER) AS dead_stock_flag
FROM s5 WHERE keep"""

CLEAN_REPORT_SQL = f"""WITH {CLEAN_STEPS_CTE}
SELECT shop_id, COUNT(*) AS input_rows, COUNT(*) FILTER (WHERE keep) AS clean_rows,
  COUNT(DISTINCT (product_id, sku)) AS distinct_products,
  COUNT(*) FILTER (WHERE c01) AS c01_negative_stock, COUNT(*) FILTER (WHERE c02) AS c02_null_price,
  COUNT(*) FILTER (WHERE c03) AS c03_price_inversion, COUNT(*) FILTER (WHERE c04) AS c04_future_dates,
  COUNT(*) FILTER (WHERE c05) AS c05_stock_outlier, COUNT(*) FILTER (WHERE NOT keep) AS c06_duplicates,
  COUNT(*) FILTER (WHERE c07) AS c07_blank_names,
  COUNT(*) FILTER (WHERE keep) = COUNT(DISTINCT (product_id, sku)) AS passed
FROM s5 GROUP BY shop_id"""

ANOMALY_AUDIT_SQL = f"""WITH
p99 AS (SELECT shop_id, quantile_cont(current_stock, 0.99) AS p99 FROM stock_levels GROUP BY shop_id),
r AS (SELECT s.*, p.p99 FROM stock_levels s LEFT JOIN p99 p USING (shop_id)),
hits AS (
  SELECT shop_id, product_id, updated_at, 'negative_stock' AS anomaly FROM r WHERE current_stock < 0
  UNION ALL SELECT shop_id, product_id, updated_at, 'null_price' FROM r WHERE retail_price IS NULL
  UNION ALL SELECT shop_id, product_id, updated_at, 'price_inversion' FROM r WHERE retail_price <= cost_price
  UNION ALL SELECT shop_id, product_id, updated_at, 'future_date' FROM r
    WHERE {strict_date_sql("last_sold_date")} > DATE '2025-01-01'
  UNION ALL SELECT shop_id, product_id, updated_at, 'stock_outlier' FROM r WHERE current_stock > p99 * 2
  UNION ALL SELECT shop_id, product_id, updated_at, 'blank_name' FROM r
    WHERE product_name IS NULL OR regexp_full_match(product_name, '\\s*')
),
copies AS (SELECT shop_id, product_id, updated_at, COUNT(*) AS k FROM stock_levels GROUP BY ALL HAVING COUNT(*) > 1)
SELECT * FROM hits
UNION ALL
SELECT shop_id, product_id, updated_at, 'double_row' FROM copies, range(1, 1000) t(i) WHERE i < k"""

IMPUTE_CATEGORY_MEDIAN_SQL = f"""WITH {CLEAN_LINES_CTE},
med AS (SELECT shop_id, category, median(unit_price) AS med FROM clean GROUP BY ALL)
SELECT c.line_id, c.shop_id, c.category, COALESCE(c.unit_price, m.med) AS unit_price,
  c.unit_price IS NULL AS imputed
FROM clean c LEFT JOIN med m USING (shop_id, category)"""

MARKET_CTE = f"""
market AS (
  SELECT m.shop_id, 'E-Commerce' AS store_type, m.order_id AS transaction_id, m.customer_id,
    CAST(m.product_id AS VARCHAR) AS product_id, m.price AS source_price, 'BRL' AS source_currency,
    {round_sql("m.price * r.usd_rate", 2)} AS item_price_usd, CAST(m.order_item_id AS INTEGER) AS quantity,
    {round_sql(f"{round_sql('m.price * r.usd_rate', 2)} * m.order_item_id", 2)} AS line_total_usd,
    {stamp_date_sql("m.order_purchase_timestamp")} AS transaction_date,
    {stamp_time_sql("m.order_purchase_timestamp")} AS transaction_time,
    m.product_category_name AS category, 'Brazil' AS country
  FROM market_feed m LEFT JOIN currency_rates r ON r.currency = 'BRL'
)"""

RETAIL_CTE = f"""
retail AS (
  SELECT f.shop_id, 'Brick-and-Mortar' AS store_type, f.invoice AS transaction_id, f.customer_id,
    f.stock_code AS product_id, f.price AS source_price, 'GBP' AS source_currency,
    {round_sql("f.price * r.usd_rate", 2)} AS item_price_usd, CAST(f.quantity AS INTEGER) AS quantity,
    {round_sql(f"{round_sql('f.price * r.usd_rate', 2)} * f.quantity", 2)} AS line_total_usd,
    {stamp_date_sql("f.invoice_date")} AS transaction_date, {stamp_time_sql("f.invoice_date")} AS transaction_time,
    f.description AS category, f.country
  FROM retail_feed f LEFT JOIN currency_rates r ON r.currency = 'GBP' WHERE f.quantity > 0
)"""

MAP_MARKETPLACE_SQL = f"WITH {MARKET_CTE} SELECT * FROM market"

MAP_RETAIL_SQL = f"WITH {RETAIL_CTE} SELECT * FROM retail"

UNIFY_FEEDS_SQL = f"""WITH {MARKET_CTE}, {RETAIL_CTE},
both_feeds AS (SELECT *, 0 AS feed FROM market UNION ALL SELECT *, 1 AS feed FROM retail),
dated AS (SELECT * FROM both_feeds WHERE transaction_date IS NOT NULL),
med AS (SELECT category, quantile_cont(item_price_usd, 0.5) AS med FROM dated WHERE category IS NOT NULL GROUP BY category),
filled AS (
  SELECT d.* REPLACE (COALESCE(d.item_price_usd, m.med) AS item_price_usd)
  FROM dated d LEFT JOIN med m USING (category)
)
SELECT shop_id, store_type, transaction_id, customer_id, product_id, source_price, source_currency,
  item_price_usd, quantity, line_total_usd, transaction_date, transaction_time, category, country
FROM filled
QUALIFY row_number() OVER (PARTITION BY shop_id, transaction_id, product_id
                           ORDER BY feed, quantity, source_price NULLS LAST) = 1"""

ALL_SALES_SQL = f"""WITH {CLEAN_LINES_CTE}, feeds AS ({UNIFY_FEEDS_SQL}),
sales AS (
  SELECT 'upload' AS source, c.shop_id, c.sale_date AS day, c.channel, c.transaction_id, c.quantity, c.line_total * r.usd_rate AS amount
  FROM channeled c JOIN currency_rates r USING (currency)
  UNION ALL
  SELECT 'feed', shop_id, transaction_date, store_type, transaction_id, quantity, COALESCE(line_total_usd, 0) FROM feeds
)
SELECT shop_id, day, channel, SUM(amount) AS revenue_usd, SUM(quantity) AS units, COUNT(DISTINCT source || transaction_id) AS orders
FROM sales GROUP BY ALL"""
