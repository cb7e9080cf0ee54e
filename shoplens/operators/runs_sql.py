"""Reference SQL (DuckDB dialect) for the composed jobs."""

from __future__ import annotations

from shoplens.operators.sales_sql import CLEAN_LINES_CTE, round_sql
from shoplens.operators.stock_sql import HEALTH_CTE

WEEKLY_DIGEST_SQL = f"""WITH {CLEAN_LINES_CTE}, {HEALTH_CTE},
weeks AS (
  SELECT shop_id, CAST(date_trunc('week', sale_date) AS DATE) AS week_start, SUM(line_total) AS total_revenue,
    COUNT(DISTINCT transaction_id) AS total_orders, SUM(CAST(line_total AS DECIMAL(18, 2))) AS exact_revenue
  FROM clean GROUP BY ALL
),
w2 AS (
  SELECT w.*, CAST(w.week_start + 6 AS DATE) AS week_end, COALESCE(p.total_revenue, 0.0) AS prior
  FROM weeks w LEFT JOIN weeks p ON p.shop_id = w.shop_id AND p.week_start = w.week_start - 7
),
risk AS (
  SELECT w.shop_id, w.week_end, COUNT(*) AS at_risk FROM w2 w
  JOIN (SELECT shop_id, customer_id, sale_date FROM clean WHERE customer_id IS NOT NULL) c
    ON c.shop_id = w.shop_id AND c.sale_date <= w.week_end
  GROUP BY w.shop_id, w.week_end, c.customer_id
  HAVING date_diff('day', MAX(c.sale_date), w.week_end) >= 30
),
risk2 AS (SELECT shop_id, week_end, COUNT(*) AS at_risk_customers FROM risk GROUP BY ALL),
alerts AS (
  SELECT shop_id, COUNT(*) AS alert_count FROM health
  WHERE health_status IN ('CRISIS', 'CRITICAL', 'LOW') GROUP BY shop_id
)
SELECT w.shop_id, s.store_name, w.week_start, w.week_end, w.total_revenue,
  CASE WHEN w.prior <> 0 THEN {round_sql("(w.total_revenue - w.prior) / w.prior * 100", 1)} END
    AS revenue_change_pct,
  w.total_orders, COALESCE(r.at_risk_customers, 0) AS at_risk_customers,
  COALESCE(a.alert_count, 0) AS alert_count,
  'Your store this week — $' || format('{{:,}}', CAST(round_even(w.exact_revenue, 0) AS BIGINT)) || ' revenue, '
    || COALESCE(a.alert_count, 0) || ' alert' || CASE WHEN COALESCE(a.alert_count, 0) = 1 THEN '' ELSE 's' END
    AS subject
FROM w2 w LEFT JOIN risk2 r USING (shop_id, week_end) LEFT JOIN alerts a USING (shop_id)
LEFT JOIN shops s USING (shop_id)"""

DASHBOARD_REFRESH_SQL = f"""WITH {CLEAN_LINES_CTE},
ws AS (SELECT * FROM channeled WHERE shop_id = 1 AND sale_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31')
SELECT CAST(1 AS BIGINT) AS shop_id, COUNT(*) AS lines, COUNT(DISTINCT transaction_id) AS orders,
  COALESCE(SUM(line_total), 0.0) AS total_revenue,
  CASE WHEN COUNT(DISTINCT transaction_id) > 0 THEN COALESCE(SUM(line_total), 0.0) / COUNT(DISTINCT transaction_id)
       ELSE 0.0 END AS avg_order_value,
  MIN(sale_date) AS first_date, MAX(sale_date) AS last_date
FROM ws"""
