"""Reference SQL (DuckDB dialect) for the event stream outputs, stated over the whole table."""

from __future__ import annotations

VALID_EVENTS_CTE = """
distinct_events AS (SELECT DISTINCT * FROM app_events),
valid AS (
  SELECT event_id, received_at, sent_at, client_ip, user_id, event, COALESCE(properties, '{}') AS properties
  FROM distinct_events
  WHERE event IS NOT NULL AND event <> ''
    AND (properties IS NULL OR (json_valid(properties) AND json_type(properties::JSON) = 'OBJECT'))
)"""

EVENT_INGEST_STREAM_SQL = f"WITH {VALID_EVENTS_CTE} SELECT * FROM valid"

EVENT_COUNTERS_STREAM_SQL = f"""WITH {VALID_EVENTS_CTE},
c AS (
  SELECT COUNT(*) FILTER (WHERE lower(trim(event)) = 'business_client_signup') AS business_clients,
    COUNT(*) FILTER (WHERE lower(trim(event)) = 'client_signup') AS clients
  FROM valid
)
SELECT business_clients, clients, business_clients + clients AS total_clients FROM c"""

CALLS_PER_WINDOW_SQL = """
WITH calls AS (SELECT DISTINCT event_id, client_ip, received_at FROM app_events),
w AS (
  SELECT client_ip, to_timestamp(floor(epoch(received_at) / 60) * 60) AS window_start, COUNT(*) AS calls
  FROM calls GROUP BY ALL
)
SELECT client_ip, window_start, window_start + INTERVAL 60 SECOND AS window_end, calls, calls > 60 AS over_limit
FROM w"""


EVENT_SESSIONS_SQL = f"""WITH {VALID_EVENTS_CTE},
gaps AS (
  SELECT *, lower(trim(event)) AS name,
    received_at - lag(received_at) OVER (PARTITION BY client_ip ORDER BY received_at, event_id) >= INTERVAL 30 MINUTE AS paused
  FROM valid
),
numbered AS (
  SELECT *, SUM(CASE WHEN paused THEN 1 ELSE 0 END) OVER (PARTITION BY client_ip ORDER BY received_at, event_id) AS visit FROM gaps
)
SELECT client_ip, MIN(received_at) AS visit_start, MAX(received_at) AS visit_end,
  (epoch_us(MAX(received_at)) - epoch_us(MIN(received_at))) / 1e6 AS length_seconds, COUNT(*) AS events,
  COUNT(*) FILTER (WHERE name = 'page_view') AS page_views, bool_or(name IN ('client_signup', 'business_client_signup')) AS signup
FROM numbered GROUP BY client_ip, visit"""
