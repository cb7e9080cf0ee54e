"""Reference SQL (DuckDB dialect) for the upload and profile checks."""

from __future__ import annotations

from shoplens.operators.sales_sql import round_sql, strict_date_sql, trim_sql

REJECT_CTE = f"""
lines AS (SELECT DISTINCT * FROM shop_lines),
checked AS (
  SELECT *, CASE
    WHEN transaction_date IS NULL OR {trim_sql("transaction_date")} = '' THEN 'missing date'
    WHEN {strict_date_sql(trim_sql("transaction_date"))} IS NULL THEN 'bad date'
    WHEN abs({round_sql("line_total", 2)}) >= 100000000 THEN 'amount out of range' END AS reason
  FROM lines
)"""

INGEST_REJECTS_SQL = f"""WITH {REJECT_CTE}
SELECT line_id, shop_id, transaction_date AS raw_date, reason FROM checked WHERE reason IS NOT NULL"""

SALE_UPLOAD_INGEST_SQL = f"""WITH {REJECT_CTE}
SELECT line_id, shop_id, {trim_sql("transaction_id")} AS transaction_id, {trim_sql("customer_id")} AS customer_id,
  {strict_date_sql(trim_sql("transaction_date"))} AS sale_date, {trim_sql("transaction_time")} AS transaction_time,
  product_id, {trim_sql("sku")} AS sku, {trim_sql("product_name")} AS product_name,
  {trim_sql("category")} AS category, quantity, unit_price, discount, {round_sql("line_total", 2)} AS line_total,
  {trim_sql("currency")} AS currency, {trim_sql("store_type")} AS store_type,
  {trim_sql("payment_method")} AS payment_method, {trim_sql("store_id")} AS store_id, uploaded_at
FROM checked WHERE reason IS NULL"""

SHOP_PROFILE_CHECK_SQL = """
SELECT shop_id, store_type, CAST(COALESCE(digest_day, 1) AS INTEGER) AS digest_day,
  COALESCE(digest_time, '08:00') AS digest_time,
  NOT (store_type IS NOT NULL AND store_type NOT IN ('Retail', 'Food', 'Service', 'E-Commerce')) AS valid,
  CASE WHEN store_type IS NOT NULL AND store_type NOT IN ('Retail', 'Food', 'Service', 'E-Commerce')
       THEN 'store_type not allowed' END AS reason
FROM shops"""



STOCK_UPLOAD_INGEST_SQL = f"""
WITH rounded AS (
  SELECT DISTINCT * REPLACE ({round_sql("cost_price", 2)} AS cost_price, {round_sql("retail_price", 2)} AS retail_price,
    COALESCE(current_stock, 0) AS current_stock, COALESCE(reorder_level, 10) AS reorder_level)
  FROM stock_levels
),
fitting AS (
  SELECT * FROM rounded
  WHERE product_id IS NOT NULL AND COALESCE(abs(cost_price) < 1e8, TRUE) AND COALESCE(abs(retail_price) < 1e8, TRUE)
)
SELECT product_id, shop_id, sku, product_name, category, supplier, cost_price, retail_price, current_stock, reorder_level,
  last_sold_date, active, updated_at
FROM fitting QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1"""
