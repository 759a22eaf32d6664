"""Reference SQL (DuckDB dialect) for service measures."""

from __future__ import annotations

from headway.plans.arrivals_sql import PERIOD

STOP_HISTORY_SQL = f"""
WITH names AS (SELECT DISTINCT feed_key, name FROM trips WHERE name IS NOT NULL AND {PERIOD}),
ranked AS (
  SELECT n.name, s.*, row_number() OVER (
    PARTITION BY n.name, stop_id, service_date
    ORDER BY s.feed_key NULLS LAST, stop_name NULLS LAST, stop_lat NULLS LAST, stop_lon NULLS LAST) AS r
  FROM stops s JOIN names n ON s.feed_key IS NOT DISTINCT FROM n.feed_key WHERE {PERIOD}),
listed AS (SELECT * FROM ranked WHERE r = 1),
dates AS (
  SELECT name, service_date, lag(service_date) OVER (PARTITION BY name ORDER BY service_date) AS previous
  FROM (SELECT DISTINCT name, service_date FROM listed)),
marked AS (
  SELECT l.*, p.stop_id IS NULL OR l.stop_name IS DISTINCT FROM p.stop_name
    OR l.stop_lat IS DISTINCT FROM p.stop_lat OR l.stop_lon IS DISTINCT FROM p.stop_lon AS begins
  FROM listed l JOIN dates d USING (name, service_date)
  LEFT JOIN listed p ON p.name = l.name AND p.stop_id = l.stop_id AND p.service_date = d.previous),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY name, stop_id ORDER BY service_date) AS version FROM marked)
SELECT name, stop_id, min(service_date) AS valid_from, max(service_date) AS valid_to,
       any_value(stop_name) AS stop_name, any_value(stop_lat) AS stop_lat, any_value(stop_lon) AS stop_lon
FROM numbered GROUP BY name, stop_id, version
"""

# Hourly arrivals of the feed-days that are closed three days after they began.
CLOSED_FEED_DAYS_SQL = """
SELECT service_date, feed_key, arrival_hour, count(stop_sequence) AS n_arrivals
FROM stop_times
WHERE arrival_hour IS NOT NULL AND extracted_at::TIMESTAMP < service_date + INTERVAL 3 DAY
  AND service_date + INTERVAL 3 DAY <= (SELECT max(extracted_at::TIMESTAMP) FROM stop_times)
GROUP BY service_date, feed_key, arrival_hour
"""
