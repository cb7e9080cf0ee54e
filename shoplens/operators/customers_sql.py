"""Reference SQL (DuckDB dialect) for the basket and customer (RFM) reports."""

from __future__ import annotations

from shoplens.operators.sales_sql import CLEAN_LINES_CTE, round_sql, trim_sql

RECEIPTS_CTE = f"""{CLEAN_LINES_CTE},
ritems AS (SELECT DISTINCT shop_id, transaction_id, product_id FROM clean),
totals AS (SELECT shop_id, COUNT(DISTINCT transaction_id) AS total_orders FROM ritems GROUP BY shop_id),
isupport AS (
  SELECT i.shop_id, i.product_id, COUNT(*) AS orders, t.total_orders
  FROM ritems i JOIN totals t USING (shop_id) GROUP BY ALL
)"""

ITEM_SUPPORT_SQL = f"""WITH {RECEIPTS_CTE}
SELECT shop_id, product_id, orders, total_orders, orders / total_orders AS support FROM isupport"""

# Plain self-join over all items (no pruning), the definition of a pair count.
PAIRS_CTE = f"""{RECEIPTS_CTE},
pair_counts AS (
  SELECT a.shop_id, a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS co_occurrences
  FROM ritems a JOIN ritems b ON a.shop_id = b.shop_id AND a.transaction_id = b.transaction_id
    AND a.product_id < b.product_id
  GROUP BY ALL
),
pairs AS (
  SELECT p.shop_id, p.product_a, p.product_b, p.co_occurrences,
    {round_sql("p.co_occurrences / t.total_orders", 4)} AS support,
    {round_sql("p.co_occurrences / na.orders", 4)} AS confidence_ab,
    {round_sql("p.co_occurrences / nb.orders", 4)} AS confidence_ba,
    {round_sql("(p.co_occurrences / na.orders) / (nb.orders / t.total_orders)", 3)} AS lift
  FROM pair_counts p JOIN totals t USING (shop_id)
  JOIN isupport na ON na.shop_id = p.shop_id AND na.product_id = p.product_a
  JOIN isupport nb ON nb.shop_id = p.shop_id AND nb.product_id = p.product_b
  WHERE p.co_occurrences / t.total_orders >= 0.02
)"""

BASKET_PAIRS_SQL = f"WITH {PAIRS_CTE} SELECT * FROM pairs"

BASKET_TOP_SQL = f"""WITH {PAIRS_CTE},
names AS (
  SELECT shop_id, product_id, COALESCE(MIN(product_name), CAST(product_id AS VARCHAR)) AS name
  FROM clean GROUP BY shop_id, product_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY lift DESC, product_a, product_b) AS rk
  FROM pairs
)
SELECT r.shop_id, CAST(r.rk AS INTEGER) AS rank, r.product_a, r.product_b, na.name AS name_a,
  nb.name AS name_b, na.name || '  +  ' || nb.name AS pair_label, r.co_occurrences, r.support,
  r.confidence_ab, r.lift
FROM ranked r
LEFT JOIN names na ON na.shop_id = r.shop_id AND na.product_id = r.product_a
LEFT JOIN names nb ON nb.shop_id = r.shop_id AND nb.product_id = r.product_b
WHERE r.rk <= 30"""

BASKET_KPIS_SQL = f"""WITH {PAIRS_CTE}
SELECT t.shop_id, COUNT(p.shop_id) AS pair_count, MAX(p.lift) AS best_lift,
  AVG(p.confidence_ab) AS mean_confidence, t.total_orders AS orders_scanned,
  COUNT(*) FILTER (WHERE p.lift >= 2) AS strong_pairs,
  COUNT(*) FILTER (WHERE p.lift >= 1.5 AND p.lift < 2) AS good_pairs
FROM totals t LEFT JOIN pairs p USING (shop_id) GROUP BY t.shop_id, t.total_orders"""

RFM_BASE_CTE = f"""{CLEAN_LINES_CTE},
snap AS (SELECT shop_id, MAX(sale_date) + 1 AS snapshot FROM clean GROUP BY shop_id),
base AS (
  SELECT c.shop_id, c.customer_id, MAX(c.sale_date) AS last_purchase,
    COUNT(DISTINCT c.transaction_id) AS frequency, SUM(c.line_total) AS monetary,
    CAST(date_diff('day', MAX(c.sale_date), s.snapshot) AS INTEGER) AS recency_days
  FROM clean c JOIN snap s USING (shop_id) WHERE c.customer_id IS NOT NULL
  GROUP BY c.shop_id, c.customer_id, s.snapshot
)"""

RFM_BASE_SQL = f"WITH {RFM_BASE_CTE} SELECT * FROM base"


def _third(k: str, n: str) -> str:
    return f"CASE WHEN 3 * ({k} - 1) < {n} - 1 THEN 1 WHEN 3 * ({k} - 1) < 2 * ({n} - 1) THEN 2 ELSE 3 END"


RFM_SCORES_CTE = f"""{RFM_BASE_CTE},
ranks AS (
  SELECT *, COUNT(*) OVER (PARTITION BY shop_id) AS n,
    row_number() OVER (PARTITION BY shop_id ORDER BY recency_days, customer_id) AS kr,
    row_number() OVER (PARTITION BY shop_id ORDER BY frequency, customer_id) AS kf,
    row_number() OVER (PARTITION BY shop_id ORDER BY monetary, customer_id) AS km
  FROM base
),
scores AS (
  SELECT shop_id, customer_id,
    CAST(CASE WHEN n = 1 THEN 2 ELSE 4 - {_third("kr", "n")} END AS INTEGER) AS r_score,
    CAST(CASE WHEN n = 1 THEN 2 ELSE {_third("kf", "n")} END AS INTEGER) AS f_score,
    CAST(CASE WHEN n = 1 THEN 2 ELSE {_third("km", "n")} END AS INTEGER) AS m_score
  FROM ranks
),
scored AS (SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score FROM scores)"""

RFM_SCORES_SQL = f"WITH {RFM_SCORES_CTE} SELECT * FROM scored"

SEGMENT_SQL = (
    "CASE WHEN rfm_score >= 8 THEN 'Champion' WHEN rfm_score >= 6 THEN 'Loyal' "
    "WHEN rfm_score >= 4 THEN 'Potential' ELSE 'At Risk' END"
)

RFM_SEGMENTS_SQL = f"""WITH {RFM_SCORES_CTE}
SELECT s.shop_id, s.customer_id, b.last_purchase, b.recency_days, b.frequency,
  {round_sql("b.monetary", 2)} AS monetary, s.r_score, s.f_score, s.m_score, s.rfm_score,
  {SEGMENT_SQL} AS segment
FROM scored s JOIN base b USING (shop_id, customer_id)"""

RFM_SEGMENT_SUMMARY_SQL = f"""WITH {RFM_SCORES_CTE}
SELECT s.shop_id, {SEGMENT_SQL} AS segment, COUNT(*) AS customers, SUM(b.monetary) AS revenue,
  SUM(b.monetary) / COUNT(*) AS avg_spend
FROM scored s JOIN base b USING (shop_id, customer_id) GROUP BY ALL"""

RFM_RECENCY_BY_VALUE_SQL = f"""WITH {RFM_BASE_CTE},
ranks AS (
  SELECT *, COUNT(*) OVER (PARTITION BY shop_id) AS n,
    row_number() OVER (PARTITION BY shop_id ORDER BY frequency, customer_id) AS kf,
    row_number() OVER (PARTITION BY shop_id ORDER BY monetary, customer_id) AS km
  FROM base
),
edges AS (
  SELECT shop_id, MIN(recency_days) AS e0, quantile_cont(recency_days, 1/3) AS e1,
    quantile_cont(recency_days, 2/3) AS e2, MAX(recency_days) AS e3
  FROM base GROUP BY shop_id
),
flagged AS (
  SELECT r.*, e.e1, e.e2,
    (r.n < 3 OR e.e0 = e.e1 OR e.e0 = e.e2 OR e.e0 = e.e3 OR e.e1 = e.e2 OR e.e1 = e.e3 OR e.e2 = e.e3)
      AS degenerate
  FROM ranks r JOIN edges e USING (shop_id)
),
scored AS (
  SELECT shop_id, customer_id,
    CAST(CASE WHEN degenerate THEN 2 WHEN recency_days <= e1 THEN 3 WHEN recency_days <= e2 THEN 2
         ELSE 1 END AS INTEGER) AS r_score,
    CAST(CASE WHEN degenerate THEN 2 ELSE {_third("kf", "n")} END AS INTEGER) AS f_score,
    CAST(CASE WHEN degenerate THEN 2 ELSE {_third("km", "n")} END AS INTEGER) AS m_score
  FROM flagged
)
SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score,
  CASE WHEN r_score + f_score + m_score >= 8 THEN 'Champion'
       WHEN r_score + f_score + m_score >= 6 THEN 'Loyal'
       WHEN r_score + f_score + m_score >= 4 THEN 'Potential' ELSE 'At Risk' END AS segment
FROM scored"""

AT_RISK_CUSTOMERS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT shop_id, customer_id, MAX(sale_date) AS last_purchase,
  CAST(date_diff('day', MAX(sale_date), DATE '2025-01-01') AS INTEGER) AS days_since
FROM clean WHERE customer_id IS NOT NULL AND sale_date <= DATE '2025-01-01'
GROUP BY ALL HAVING date_diff('day', MAX(sale_date), DATE '2025-01-01') >= 30"""

BASKET_RULES_BY_CATEGORY_SQL = f"""WITH {PAIRS_CTE},
cats AS (SELECT shop_id, product_id, MIN(category) AS category FROM clean GROUP BY ALL),
rules AS (
  SELECT p.shop_id, LEAST(ca.category, cb.category) AS category_a, GREATEST(ca.category, cb.category) AS category_b,
    p.co_occurrences, (p.co_occurrences / na.orders) / (nb.orders / t.total_orders) AS lift
  FROM pair_counts p JOIN totals t USING (shop_id)
  JOIN isupport na ON na.shop_id = p.shop_id AND na.product_id = p.product_a
  JOIN isupport nb ON nb.shop_id = p.shop_id AND nb.product_id = p.product_b
  JOIN cats ca ON ca.shop_id = p.shop_id AND ca.product_id = p.product_a
  JOIN cats cb ON cb.shop_id = p.shop_id AND cb.product_id = p.product_b
)
SELECT shop_id, category_a, category_b, COUNT(*) AS pair_count, SUM(co_occurrences) AS co_occurrences,
  SUM(lift * co_occurrences) / SUM(co_occurrences) AS mean_lift, MAX(lift) AS best_lift
FROM rules GROUP BY ALL"""

CUSTOMER_CONTACTS_SQL = f"""WITH seg AS ({RFM_SEGMENTS_SQL})
SELECT s.customer_id, s.shop_id, s.first_name, s.last_name, s.email, s.loyalty_tier, g.segment, g.last_purchase, g.recency_days,
  COALESCE(g.frequency, 0) AS frequency, COALESCE(g.monetary, 0.0) AS monetary
FROM shoppers s LEFT JOIN seg g ON g.shop_id = s.shop_id AND g.customer_id = {trim_sql("s.customer_id")}"""

CUSTOMER_OFFERS_SQL = f"""WITH {RECEIPTS_CTE},
names AS (
  SELECT shop_id, product_id, COALESCE(MIN(product_name), CAST(product_id AS VARCHAR)) AS product_name
  FROM clean GROUP BY shop_id, product_id
),
bought AS (SELECT DISTINCT shop_id, customer_id, product_id FROM clean WHERE customer_id IS NOT NULL),
together AS (
  SELECT a.shop_id, a.product_id, b.product_id AS offered, COUNT(*) AS receipts
  FROM ritems a JOIN ritems b ON a.shop_id = b.shop_id AND a.transaction_id = b.transaction_id AND a.product_id <> b.product_id
  GROUP BY ALL
),
hints AS (
  SELECT b.shop_id, b.customer_id, t.offered AS product_id, SUM(t.receipts / i.orders) AS total
  FROM bought b JOIN together t USING (shop_id, product_id) JOIN isupport i USING (shop_id, product_id) GROUP BY ALL
),
scored AS (
  SELECT h.shop_id, h.customer_id, h.product_id, {round_sql("h.total", 6)} AS score
  FROM hints h ANTI JOIN bought b USING (shop_id, customer_id, product_id)
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY shop_id, customer_id ORDER BY score DESC, product_id) AS INTEGER) AS rank FROM scored
)
SELECT shop_id, customer_id, rank, product_id, product_name, score FROM ranked JOIN names USING (shop_id, product_id) WHERE rank <= 5"""
