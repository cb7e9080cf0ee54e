"""Reference SQL (DuckDB dialect) for the comparison of shops with their peers."""

from __future__ import annotations

from shoplens.operators.ingest_sql import SHOP_PROFILE_CHECK_SQL
from shoplens.operators.quality_sql import ALL_SALES_SQL
from shoplens.operators.sales_sql import MARGIN_SUMMARY_SQL
from shoplens.operators.stock_sql import WELLNESS_INDEX_SQL

PEER_BENCHMARK_SQL = f"""WITH profiles AS ({SHOP_PROFILE_CHECK_SQL}), sales AS ({ALL_SALES_SQL}),
margins AS ({MARGIN_SUMMARY_SQL}), wellness AS ({WELLNESS_INDEX_SQL}),
totals AS (SELECT shop_id, SUM(revenue_usd) AS revenue, SUM(orders) AS orders FROM sales GROUP BY shop_id),
kinds AS (SELECT shop_id, store_type FROM profiles WHERE valid AND store_type IS NOT NULL),
figures AS (
  SELECT shop_id, store_type, 'revenue_usd' AS metric, revenue AS value FROM kinds LEFT JOIN totals USING (shop_id)
  UNION ALL SELECT shop_id, store_type, 'order_value_usd', revenue / NULLIF(orders, 0) FROM kinds LEFT JOIN totals USING (shop_id)
  UNION ALL SELECT shop_id, store_type, 'margin_pct', avg_margin_pct FROM kinds LEFT JOIN margins USING (shop_id)
  UNION ALL SELECT shop_id, store_type, 'wellness', wellness_score FROM kinds LEFT JOIN wellness USING (shop_id)
)
SELECT f.shop_id, f.store_type, f.metric, f.value, COUNT(p.value) AS peers,
  CASE WHEN COUNT(p.value) >= 3 THEN MEDIAN(p.value) END AS peer_median,
  CASE WHEN f.value IS NOT NULL THEN CAST(1 + COUNT(*) FILTER (WHERE p.value > f.value) AS INTEGER) END AS rank
FROM figures f LEFT JOIN figures p ON p.store_type = f.store_type AND p.metric = f.metric AND p.shop_id <> f.shop_id
GROUP BY f.shop_id, f.store_type, f.metric, f.value"""
