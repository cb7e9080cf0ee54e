"""Reference SQL (DuckDB dialect) for the keyword-density audit."""

from __future__ import annotations

from shoplens.operators.sales_sql import round_sql

BLANK = "({c} IS NULL OR regexp_full_match({c}, '\\s*'))"

AUDIT_CTE = f"""
sw AS (SELECT list(word) AS words FROM stop_words),
req AS (
  SELECT r.*, regexp_extract_all(lower(r.body_text), '[a-z0-9]+') AS tokens, sw.words
  FROM audit_requests r, sw
),
req2 AS (
  SELECT *, list_filter(tokens, lambda t: NOT list_contains(words, t)) AS tokens_nostop FROM req
),
req3 AS (
  SELECT *, CASE WHEN remove_stopwords THEN tokens_nostop ELSE tokens END AS searched FROM req2
),
req4 AS (
  SELECT *, CASE WHEN {BLANK.format(c="body_text")} THEN 'No text provided'
                 WHEN COALESCE(len(keywords), 0) = 0 THEN 'No keywords provided'
                 WHEN len(searched) = 0 THEN 'Text contains no meaningful words after normalization'
            END AS error
  FROM req3
),
kw AS (
  SELECT request_id, searched, unnest(keywords) AS keyword,
    CAST(unnest(range(len(keywords))) AS INTEGER) AS keyword_index
  FROM req4 WHERE error IS NULL
),
kw2 AS (
  SELECT *, regexp_extract_all(lower(keyword), '[a-z0-9]+') AS phrase, {BLANK.format(c="keyword")} AS blank
  FROM kw
),
matched AS (
  SELECT request_id, keyword_index, keyword, array_to_string(phrase, ' ') AS normalized_phrase,
    CAST(len(phrase) AS INTEGER) AS n_gram_size,
    CAST(list_filter(range(0, greatest(len(searched) - len(phrase) + 1, 0)),
                lambda i: searched[i + 1 : i + len(phrase)] = phrase) AS INTEGER[]) AS positions,
    CAST(len(searched) AS INTEGER) AS tokens_searched
  FROM kw2 WHERE NOT blank AND len(phrase) > 0
),
dens AS (
  SELECT *, CAST(len(positions) AS INTEGER) AS match_count,
    {round_sql("len(positions) / tokens_searched * 100", 4)} AS density_pct
  FROM matched
),
scored AS (
  SELECT *,
    CAST(CASE WHEN density_pct < 1 THEN 50 WHEN density_pct <= 3.5 THEN 100
         ELSE greatest(0, trunc(100.0 - (density_pct - 3.5) * 15)) END AS INTEGER) AS score
  FROM dens
)"""

TEXT_TOKENS_SQL = f"""WITH {AUDIT_CTE}
SELECT request_id, tokens, CAST(len(tokens) AS INTEGER) AS token_count, tokens_nostop,
  CAST(len(tokens_nostop) AS INTEGER) AS nostop_count
FROM req4"""

PHRASE_MATCHES_SQL = f"""WITH {AUDIT_CTE}
SELECT request_id, keyword_index, keyword, normalized_phrase, n_gram_size, match_count, positions,
  tokens_searched
FROM scored"""

KEYWORD_DENSITY_SQL = f"""WITH {AUDIT_CTE}
SELECT request_id, keyword_index, keyword, match_count, density_pct, score,
  CASE WHEN density_pct < 1 THEN 'Under-Optimized' WHEN density_pct <= 3.5 THEN 'Sweet Spot'
       WHEN score >= 70 THEN 'Mildly Over-Stuffed' WHEN score >= 40 THEN 'Over-Stuffed'
       ELSE 'Keyword Spam' END AS zone,
  CASE WHEN density_pct < 1 THEN 'low' WHEN density_pct <= 3.5 THEN 'none'
       WHEN score >= 70 THEN 'medium' WHEN score >= 40 THEN 'high' ELSE 'critical' END AS severity,
  printf('%d matches of ''%s'' in %d words: density %.4f%% is ', match_count, normalized_phrase,
         tokens_searched, density_pct)
  || CASE WHEN density_pct < 1 THEN 'Under-Optimized' WHEN density_pct <= 3.5 THEN 'Sweet Spot'
       WHEN score >= 70 THEN 'Mildly Over-Stuffed' WHEN score >= 40 THEN 'Over-Stuffed'
       ELSE 'Keyword Spam' END AS explanation
FROM scored"""

KEYWORD_ERRORS_SQL = f"""WITH {AUDIT_CTE}
SELECT request_id, CAST(NULL AS INTEGER) AS keyword_index, CAST(NULL AS VARCHAR) AS keyword, error
FROM req4 WHERE error IS NOT NULL
UNION ALL
SELECT request_id, keyword_index, keyword, 'Empty keyword phrase' AS error
FROM kw2 WHERE NOT blank AND len(phrase) = 0"""

TEXT_AUDIT_RUN_SQL = f"""WITH {AUDIT_CTE},
page AS (
  SELECT request_id, COALESCE({round_sql("AVG(score)", 1)}, 0.0) AS page_health_score
  FROM scored GROUP BY request_id
),
counted AS (SELECT request_id, COUNT(*) AS keyword_count FROM kw2 WHERE NOT blank GROUP BY request_id),
report AS (
  SELECT r.request_id, r.shop_id, r.error,
    CASE WHEN r.error IS NULL THEN CAST(length(r.body_text) AS INTEGER) END AS char_count,
    CASE WHEN r.error IS NULL THEN CAST(len(r.searched) AS INTEGER) END AS token_count,
    CASE WHEN r.error IS NULL THEN CAST(COALESCE(c.keyword_count, 0) AS INTEGER) END AS keyword_count,
    CASE WHEN r.error IS NULL THEN COALESCE(p.page_health_score, 0.0) END AS page_health_score
  FROM req4 r LEFT JOIN page p USING (request_id) LEFT JOIN counted c USING (request_id)
)
SELECT request_id, shop_id, char_count, token_count, keyword_count, page_health_score,
  CASE WHEN error IS NOT NULL THEN NULL WHEN page_health_score >= 90 THEN 'Excellent'
       WHEN page_health_score >= 70 THEN 'Good' WHEN page_health_score >= 50 THEN 'Needs Work'
       ELSE 'Poor' END AS page_band,
  error
FROM report"""
