"""Reference SQL (DuckDB dialect) for the inventory health reports."""

from __future__ import annotations

from shoplens.operators.sales_sql import CURRENT_STOCK_CTE, REORDER_POINT_CTE, round_sql

HEALTH_CTE = f"""{CURRENT_STOCK_CTE},
hx AS (
  SELECT shop_id, product_id, product_name, current_stock,
    CAST(COALESCE(reorder_level, 10) AS INTEGER) AS reorder_level,
    greatest(COALESCE(CAST(current_stock AS DOUBLE), 0.0), 0.0) AS x,
    COALESCE(CAST(reorder_level AS DOUBLE), 10.0) AS r
  FROM current_stock
),
scored AS (
  SELECT shop_id, product_id, product_name, current_stock, reorder_level,
    CAST(CASE WHEN x = 0 THEN 0
         WHEN x <= 5 THEN trunc(x / 5 * 20)
         WHEN x <= r THEN trunc(20 + (x - 5) / greatest(r - 5, 1.0) * 25)
         WHEN x <= 20 THEN trunc(45 + (x - r) / greatest(20 - r, 1.0) * 25)
         WHEN x <= 50 THEN trunc(70 + (x - 20) / 30 * 18)
         WHEN x <= 100 THEN 100
         ELSE greatest(50, 100 - trunc((x - 100) / 10 * 0.15::DOUBLE * 100)) END AS INTEGER) AS health_score,
    CASE WHEN x = 0 THEN 'CRISIS' WHEN x <= 5 THEN 'CRITICAL' WHEN x <= r THEN 'LOW'
         WHEN x <= 20 THEN 'WARNING' WHEN x <= 50 THEN 'HEALTHY' WHEN x <= 100 THEN 'OPTIMAL'
         ELSE 'OVERSTOCK' END AS health_status,
    CAST(greatest(COALESCE(current_stock, 0), 0) AS INTEGER) AS units
  FROM hx
),
health AS (
  SELECT * EXCLUDE (units),
    printf('%s: %d units against reorder level %d gives health %d of 100', health_status, units,
           reorder_level, health_score) AS health_explanation
  FROM scored
)"""

HEALTH_VECTOR_SQL = f"WITH {HEALTH_CTE} SELECT * FROM health"

WELLNESS_INDEX_SQL = f"""WITH {HEALTH_CTE},
w AS (SELECT shop_id, COUNT(*) AS n, AVG(health_score) AS mu FROM health GROUP BY shop_id)
SELECT shop_id, n, {round_sql("mu", 1)} AS wellness_score,
  CASE WHEN mu >= 88 THEN 'Store is Thriving' WHEN mu >= 70 THEN 'Store is Healthy'
       WHEN mu >= 50 THEN 'Store Needs Attention' WHEN mu >= 30 THEN 'Store is At Risk'
       ELSE 'Store is in Crisis' END AS interpretation,
  'μ = (1/' || n || ') × Σ h_i = ' || printf('%.1f', {round_sql("mu", 1)}) AS formula
FROM w"""

HEALTH_STATUS_COUNTS_SQL = f"""WITH {HEALTH_CTE}
SELECT shop_id, health_status, COUNT(*) AS items FROM health GROUP BY ALL"""

SEVERITY_SQL = """CASE health_status WHEN 'CRISIS' THEN 0 WHEN 'CRITICAL' THEN 1 WHEN 'LOW' THEN 2
  WHEN 'WARNING' THEN 3 WHEN 'HEALTHY' THEN 4 WHEN 'OPTIMAL' THEN 5 WHEN 'OVERSTOCK' THEN 6 ELSE 9 END"""

ALERTS_CTE = f"""{HEALTH_CTE},
alerts AS (
  SELECT shop_id,
    CAST(row_number() OVER (PARTITION BY shop_id ORDER BY {SEVERITY_SQL}, health_score, product_id)
         AS INTEGER) AS priority,
    product_id, product_name, current_stock, health_score, health_status
  FROM health WHERE health_status IN ('CRISIS', 'CRITICAL', 'LOW')
)"""

PRIORITY_ALERTS_SQL = f"WITH {ALERTS_CTE} SELECT * FROM alerts"

DIGEST_ALERTS_SQL = f"""WITH {ALERTS_CTE}
SELECT shop_id, priority, product_id, COALESCE(product_name, CAST(product_id AS VARCHAR)) AS display_name,
  health_status, COALESCE(product_name, CAST(product_id AS VARCHAR)) || ' — ' || health_status AS line
FROM alerts WHERE priority <= 5"""

HEALTH_SEARCH_SQL = f"""WITH {HEALTH_CTE}
SELECT shop_id, product_id, product_name, current_stock, health_score, health_status
FROM health WHERE shop_id = 1 AND contains(lower(product_name), 'loaf')"""

STOCK_VS_ROP_SQL = f"""WITH {REORDER_POINT_CTE}, {HEALTH_CTE[len(CURRENT_STOCK_CTE) + 2:]}
SELECT r.shop_id, r.product_id, r.product_name, r.current_stock, r.safety_stock, r.rop,
  r.current_stock - r.rop AS gap, h.health_status
FROM rop_flags r LEFT JOIN health h USING (shop_id, product_id)"""


PURCHASE_ORDERS_SQL = f"""WITH {REORDER_POINT_CTE},
bought AS (
  SELECT s.shop_id, trim(s.supplier) AS supplier, s.product_id, s.product_name, CAST(ceil(r.units_below_rop) AS BIGINT) AS quantity, s.cost_price AS unit_cost
  FROM rop_flags r JOIN repaired s ON s.product_id = r.product_id
  WHERE r.units_below_rop > 0 AND upper(trim(s.active)) <> 'NO'
)
SELECT *, quantity * unit_cost AS line_cost, SUM(quantity * unit_cost) OVER (PARTITION BY shop_id, supplier) AS order_cost FROM bought"""
