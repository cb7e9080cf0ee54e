"""Reference SQL (DuckDB dialect) for the daily revenue series and their features."""

from __future__ import annotations

from shoplens.operators.sales_sql import CLEAN_LINES_CTE, round_sql

DAILY_CTE = f"""{CLEAN_LINES_CTE},
sold AS (SELECT shop_id, sale_date AS day, SUM(line_total) AS revenue FROM clean GROUP BY ALL),
span AS (SELECT shop_id, MIN(day) AS first_day, MAX(day) AS last_day FROM sold GROUP BY shop_id),
days AS (
  SELECT shop_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM span
),
daily AS (
  SELECT d.shop_id, d.day, COALESCE(s.revenue, 0.0) AS revenue
  FROM days d LEFT JOIN sold s USING (shop_id, day)
)"""

DAILY_REVENUE_SQL = f"WITH {DAILY_CTE} SELECT * FROM daily"

# The EMA recursion written out as a recursive query over day numbers.
EMA_CTE = f"""{DAILY_CTE},
numbered AS (SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY day) AS t FROM daily),
ema_rec AS (
  SELECT shop_id, t, day, revenue, revenue AS ema_7, revenue AS ema_14, revenue AS ema_30
  FROM numbered WHERE t = 1
  UNION ALL
  SELECT n.shop_id, n.t, n.day, n.revenue,
    (2.0 / 8) * n.revenue + (1 - 2.0 / 8) * r.ema_7,
    (2.0 / 15) * n.revenue + (1 - 2.0 / 15) * r.ema_14,
    (2.0 / 31) * n.revenue + (1 - 2.0 / 31) * r.ema_30
  FROM numbered n JOIN ema_rec r ON n.shop_id = r.shop_id AND n.t = r.t + 1
),
ema AS (SELECT shop_id, day, revenue, ema_7, ema_14, ema_30 FROM ema_rec)"""

EMA_SQL = f"WITH RECURSIVE {EMA_CTE.lstrip()} SELECT * FROM ema"

EMA_FORECAST_SQL = f"""WITH RECURSIVE {EMA_CTE.lstrip()},
last AS (SELECT shop_id, arg_max(day, day) AS day, arg_max(revenue, day) AS rev, arg_max(ema_14, day) AS e FROM ema GROUP BY shop_id),
steps AS (SELECT shop_id, day, rev, e, unnest(range(1, 15)) AS i FROM last),
fc AS (
  SELECT shop_id, CAST(day + CAST(i AS INTEGER) AS DATE) AS day, CAST(i AS INTEGER) AS day_ahead,
    rev + pow(1 - 2.0 / 15, i) * (e - rev) AS c
  FROM steps
)
SELECT shop_id, day, day_ahead, {round_sql("c", 2)} AS ema_forecast, 0.1333::DOUBLE AS alpha, 14 AS span FROM fc"""

NORM_CTE = f"""{DAILY_CTE},
stats AS (
  SELECT shop_id, AVG(revenue) AS mu, STDDEV_SAMP(revenue) AS sd, MIN(revenue) AS lo, MAX(revenue) AS hi
  FROM daily GROUP BY shop_id
),
norm AS (
  SELECT d.shop_id, d.day, d.revenue,
    CASE WHEN s.sd IS NOT NULL AND s.sd <> 0 THEN {round_sql("(d.revenue - s.mu) / s.sd", 4)} END AS revenue_zscore,
    CASE WHEN s.hi <> s.lo THEN {round_sql("(d.revenue - s.lo) / (s.hi - s.lo)", 4)} END AS revenue_minmax
  FROM daily d JOIN stats s USING (shop_id)
)"""

NORMALIZATION_SQL = f"""WITH {NORM_CTE}
SELECT *, COALESCE(abs(revenue_zscore) > 2, false) AS is_outlier FROM norm"""


def _cyc(expr: str, period: int, fn: str) -> str:
    return round_sql(f"{fn}(2 * pi() * {expr} / {period}.0)", 6)


CALENDAR_SELECT = f"""
    CAST(isodow(day) - 1 AS INTEGER) AS day_of_week,
    {_cyc("(isodow(day) - 1)", 7, "sin")} AS sin_dow, {_cyc("(isodow(day) - 1)", 7, "cos")} AS cos_dow,
    CAST(month(day) AS INTEGER) AS month,
    {_cyc("month(day)", 12, "sin")} AS sin_month, {_cyc("month(day)", 12, "cos")} AS cos_month,
    CAST(week(day) AS INTEGER) AS week_of_year,
    {_cyc("week(day)", 52, "sin")} AS sin_woy, {_cyc("week(day)", 52, "cos")} AS cos_woy,
    CAST(isodow(day) >= 6 AS INTEGER) AS is_weekend,
    CAST(day = last_day(day) AS INTEGER) AS is_month_end,
    CAST(dayofmonth(day) = 1 AS INTEGER) AS is_month_start"""

CALENDAR_FEATURES_SQL = f"WITH {DAILY_CTE} SELECT shop_id, day, {CALENDAR_SELECT} FROM daily"

W = "OVER (PARTITION BY shop_id ORDER BY day)"

LAG_SELECT = ", ".join(f"lag(revenue, {i}) {W} AS lag_{i}" for i in range(1, 15))

LAG_FEATURES_SQL = f"WITH {DAILY_CTE} SELECT shop_id, day, revenue, {LAG_SELECT} FROM daily"


def _frame(n: int) -> str:
    return f"OVER (PARTITION BY shop_id ORDER BY day ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


ROLLING_SELECT = f"""AVG(revenue) {_frame(7)} AS rolling_mean_7,
    COALESCE(STDDEV_SAMP(revenue) {_frame(7)}, 0.0) AS rolling_std_7,
    AVG(revenue) {_frame(14)} AS rolling_mean_14,
    COALESCE(STDDEV_SAMP(revenue) {_frame(14)}, 0.0) AS rolling_std_14"""

ROLLING_FEATURES_SQL = f"WITH {DAILY_CTE} SELECT shop_id, day, {ROLLING_SELECT} FROM daily"

SMA_SQL = f"WITH {DAILY_CTE} SELECT shop_id, day, revenue, AVG(revenue) {_frame(7)} AS sma FROM daily"

DIFF_SELECT = f"""COALESCE(revenue - lag(revenue, 1) {W}, 0.0) AS revenue_diff1,
    COALESCE(revenue - lag(revenue, 7) {W}, 0.0) AS revenue_diff7"""

DIFFERENCING_SQL = f"WITH {DAILY_CTE} SELECT shop_id, day, revenue, {DIFF_SELECT} FROM daily"

FEATURES_CTE = f"""{EMA_CTE.lstrip()},
stats AS (
  SELECT shop_id, AVG(revenue) AS mu, STDDEV_SAMP(revenue) AS sd, MIN(revenue) AS lo, MAX(revenue) AS hi
  FROM daily GROUP BY shop_id
),
wide AS (
  SELECT e.shop_id, e.day, e.revenue, e.ema_7, e.ema_14, e.ema_30,
    CASE WHEN s.sd IS NOT NULL AND s.sd <> 0 THEN {round_sql("(e.revenue - s.mu) / s.sd", 4)} END AS revenue_zscore,
    CASE WHEN s.hi <> s.lo THEN {round_sql("(e.revenue - s.lo) / (s.hi - s.lo)", 4)} END AS revenue_minmax
  FROM ema e JOIN stats s USING (shop_id)
),
feat AS (
  SELECT shop_id, day, revenue, ema_7, ema_14, ema_30, revenue_zscore, revenue_minmax,
    COALESCE(abs(revenue_zscore) > 2, false) AS is_outlier, {CALENDAR_SELECT},
    {LAG_SELECT}, {ROLLING_SELECT}, {DIFF_SELECT}
  FROM wide
),
fm AS (SELECT * FROM feat WHERE COLUMNS(*) IS NOT NULL)"""

FEATURE_MATRIX_SQL = f"WITH RECURSIVE {FEATURES_CTE} SELECT * FROM fm"

LAG_CORRELATION_SQL = f"""WITH RECURSIVE {FEATURES_CTE},
long AS (
  SELECT shop_id, CAST(unnest(range(1, 15)) AS INTEGER) AS lag,
    unnest([{", ".join(f"lag_{i}" for i in range(1, 15))}]) AS lv, revenue
  FROM fm
),
rs AS (
  SELECT shop_id, lag,
    CASE WHEN STDDEV_POP(revenue) = 0 OR STDDEV_POP(lv) = 0 THEN NULL ELSE corr(revenue, lv) END AS r
  FROM long GROUP BY shop_id, lag
),
best AS (SELECT shop_id, arg_max(lag, (abs(r), -lag)) AS best FROM rs WHERE r IS NOT NULL GROUP BY shop_id)
SELECT rs.shop_id, rs.lag, rs.r, COALESCE(rs.lag = best.best, false) AS is_strongest
FROM rs LEFT JOIN best USING (shop_id)"""

WEEKDAY_PROFILE_SQL = f"""WITH RECURSIVE {FEATURES_CTE}
SELECT shop_id, day_of_week, AVG(revenue) AS mean_revenue, COUNT(*) AS days,
  {_cyc("day_of_week", 7, "sin")} AS sin_dow, {_cyc("day_of_week", 7, "cos")} AS cos_dow
FROM fm GROUP BY shop_id, day_of_week"""

SERIES_TAIL_SQL = f"""WITH {DAILY_CTE}
SELECT shop_id, day, CAST(rn - 1 AS INTEGER) AS days_back, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY day DESC) AS rn FROM daily
) WHERE rn <= 30"""
