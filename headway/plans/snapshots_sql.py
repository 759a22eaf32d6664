"""Reference SQL (DuckDB dialect) for the snapshot, quality, revision and stop jobs.

Estimating jobs (sketches, sampling) have no reference SQL: their tests compare them
with exact counts within the stated error instead.
"""

from __future__ import annotations

from headway.plans.arrivals_sql import ARRIVAL_CTES, PERIOD, arrival_ctes

STOP_TIME_COLS = (
    "service_date, feed_key, trip_id, stop_id, stop_sequence, arrival_time, departure_time, arrival_hour, extracted_at"
)

DAY_TYPE = "CASE WHEN isodow(service_date) <= 5 THEN 'weekday' ELSE 'weekend' END"


def _with(select: str, ctes: str = ARRIVAL_CTES) -> str:
    return "WITH " + ctes.strip() + "\n" + select.strip() + "\n"


INGEST_PERIOD_SQL = _with(f"SELECT {STOP_TIME_COLS}, name FROM named")

QUARANTINE_UNNAMED_STOP_TIMES_SQL = f"""
SELECT {STOP_TIME_COLS} FROM stop_times s
WHERE NOT EXISTS (
  SELECT 1 FROM trips t
  WHERE t.name IS NOT NULL AND t.service_date = s.service_date AND t.feed_key IS NOT DISTINCT FROM s.feed_key)
"""

STOP_TIMES_QUALITY_SQL = f"""
WITH d AS (SELECT {STOP_TIME_COLS}, count(*) AS c FROM stop_times GROUP BY ALL),
per AS (
  SELECT service_date, feed_key, sum(c) AS n_rows, count(*) AS n_distinct,
         coalesce(sum(c) FILTER (WHERE stop_sequence IS NULL), 0) AS n_null_sequence,
         coalesce(sum(c) FILTER (WHERE arrival_hour IS NULL), 0) AS n_null_hour,
         coalesce(sum(c) FILTER (WHERE arrival_hour >= 24), 0) AS n_after_midnight,
         max(extracted_at) AS latest
  FROM d GROUP BY service_date, feed_key)
SELECT p.service_date, p.feed_key, CAST(p.n_rows AS BIGINT) AS n_rows,
       CAST(p.n_rows - p.n_distinct AS BIGINT) AS n_repeated,
       CAST(p.n_null_sequence AS BIGINT) AS n_null_sequence, CAST(p.n_null_hour AS BIGINT) AS n_null_hour,
       CAST(p.n_after_midnight AS BIGINT) AS n_after_midnight,
       EXISTS (SELECT 1 FROM trips t WHERE t.name IS NOT NULL AND t.service_date = p.service_date
               AND t.feed_key IS NOT DISTINCT FROM p.feed_key) AS named,
       p.latest >= CAST(p.service_date + INTERVAL 1 DAY AS TIMESTAMP) AS late
FROM per p
"""

LATE_SNAPSHOTS_SQL = """
SELECT service_date, feed_key, min(extracted_at) AS first_extracted_at,
       CAST(date_diff('day', service_date, CAST(min(extracted_at) AS DATE)) AS INTEGER) AS days_late,
       count(*) AS n_rows
FROM stop_times GROUP BY service_date, feed_key
HAVING CAST(min(extracted_at) AS DATE) > service_date
"""

MISSING_SERVICE_DAYS_SQL = """
SELECT CAST(c.range AS DATE) AS service_date,
  EXISTS (SELECT 1 FROM stop_times s WHERE s.service_date = CAST(c.range AS DATE)) AS has_stop_times,
  EXISTS (SELECT 1 FROM trips s WHERE s.service_date = CAST(c.range AS DATE)) AS has_trips,
  EXISTS (SELECT 1 FROM organizations s WHERE s.service_date = CAST(c.range AS DATE)) AS has_organizations,
  (SELECT count(DISTINCT feed_key) FROM stop_times s WHERE s.service_date = CAST(c.range AS DATE)) AS n_feeds
FROM range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY) c
"""

FEEDS_WITH_SEVERAL_NAMES_SQL = """
SELECT service_date, feed_key, count(DISTINCT name) AS n_names, list_sort(list(DISTINCT name)) AS names
FROM trips WHERE name IS NOT NULL
GROUP BY service_date, feed_key HAVING count(DISTINCT name) >= 2
"""

_SECONDS = (
    "TRY_CAST(split_part({t}, ':', 1) AS BIGINT) * 3600 + TRY_CAST(split_part({t}, ':', 2) AS BIGINT) * 60"
    " + TRY_CAST(split_part({t}, ':', 3) AS BIGINT)"
)

VALIDATE_STOP_TIMES_SQL = f"""
WITH v AS (
  SELECT *,
    regexp_full_match(arrival_time, '[0-9]+:[0-5][0-9]:[0-5][0-9]') AS arr_ok,
    regexp_full_match(departure_time, '[0-9]+:[0-5][0-9]:[0-5][0-9]') AS dep_ok,
    TRY_CAST(regexp_extract(arrival_time, '^([0-9]+):', 1) AS INTEGER) AS hp
  FROM stop_times),
f AS (
  SELECT
    coalesce((arrival_time IS NOT NULL AND NOT arr_ok) OR (departure_time IS NOT NULL AND NOT dep_ok), false)
      AS time_format,
    coalesce((arrival_hour IS NULL) <> (arrival_time IS NULL)
             OR (arrival_hour IS NOT NULL AND arrival_time IS NOT NULL AND hp IS DISTINCT FROM arrival_hour), false)
      AS hour_mismatch,
    coalesce(arrival_hour < 0 OR arrival_hour > 127, false) AS hour_range,
    coalesce(arr_ok AND dep_ok AND ({_SECONDS.format(t="departure_time")}) < ({_SECONDS.format(t="arrival_time")}),
             false) AS departure_before_arrival,
    feed_key IS NULL AS null_feed,
    stop_sequence IS NULL AS null_sequence
  FROM v)
SELECT 'time_format' AS "check", count(*) FILTER (WHERE time_format) AS n_failed FROM f
UNION ALL SELECT 'hour_mismatch', count(*) FILTER (WHERE hour_mismatch) FROM f
UNION ALL SELECT 'hour_range', count(*) FILTER (WHERE hour_range) FROM f
UNION ALL SELECT 'departure_before_arrival', count(*) FILTER (WHERE departure_before_arrival) FROM f
UNION ALL SELECT 'null_feed', count(*) FILTER (WHERE null_feed) FROM f
UNION ALL SELECT 'null_sequence', count(*) FILTER (WHERE null_sequence) FROM f
"""

DEDUP_STOP_TIMES_SQL = f"SELECT DISTINCT {STOP_TIME_COLS} FROM stop_times"

LATEST_CALL_PER_STOP_SQL = f"""
SELECT {STOP_TIME_COLS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY service_date, feed_key, trip_id, stop_sequence
    ORDER BY extracted_at DESC NULLS LAST, arrival_time ASC NULLS LAST, departure_time ASC NULLS LAST,
             stop_id ASC NULLS LAST, arrival_hour ASC NULLS LAST) AS rn
  FROM stop_times)
WHERE rn = 1
"""

FEED_VERSIONS_SQL = f"""
SELECT name, feed_key, min(service_date) AS first_date, max(service_date) AS last_date,
       count(DISTINCT service_date) AS n_days, count(*) OVER (PARTITION BY name) AS n_feeds
FROM trips WHERE name IS NOT NULL AND feed_key IS NOT NULL AND {PERIOD}
GROUP BY name, feed_key
"""

DAILY_OPERATOR_TOTALS_SQL = _with(
    """
SELECT service_date, name,
  count(*) FILTER (WHERE stop_sequence IS NOT NULL AND arrival_hour IS NOT NULL) AS n_arrivals,
  count(DISTINCT trip_id) AS n_trips,
  CAST(min(arrival_hour) AS INTEGER) AS first_hour, CAST(max(arrival_hour) AS INTEGER) AS last_hour
FROM named GROUP BY ALL"""
)

DAILY_OPERATOR_PROFILES_SQL = _with(
    """
SELECT service_date, name, list(CAST(arrival_hour AS INTEGER) ORDER BY arrival_hour) AS hours,
       list(n_arrivals ORDER BY arrival_hour) AS arrivals, CAST(sum(n_arrivals) AS BIGINT) AS total
FROM dense GROUP BY ALL"""
)

LATEST_REVISIONS_CTE = """
latest AS (
  SELECT r.* FROM stop_time_revisions r
  JOIN (SELECT service_date, feed_key, max(extracted_at) AS mx FROM stop_time_revisions GROUP BY ALL) m
    ON r.service_date = m.service_date AND r.feed_key IS NOT DISTINCT FROM m.feed_key AND r.extracted_at = m.mx),
revised AS (
  SELECT * FROM stop_times s
  WHERE NOT EXISTS (SELECT 1 FROM stop_time_revisions r
                    WHERE r.service_date = s.service_date AND r.feed_key IS NOT DISTINCT FROM s.feed_key)
  UNION ALL SELECT * FROM latest)
"""

APPLY_STOP_TIME_REVISIONS_SQL = f"WITH {LATEST_REVISIONS_CTE.strip()}\nSELECT {STOP_TIME_COLS} FROM revised\n"

REVISION_IMPACT_SQL = """
WITH fd AS (
  SELECT service_date, feed_key, max(extracted_at) AS mx, count(DISTINCT extracted_at) AS n_revisions
  FROM stop_time_revisions GROUP BY ALL),
b AS (
  SELECT s.service_date, s.feed_key,
    count(*) FILTER (WHERE s.stop_sequence IS NOT NULL AND s.arrival_hour IS NOT NULL) AS a,
    count(DISTINCT s.trip_id) AS t
  FROM stop_times s JOIN fd ON s.service_date = fd.service_date AND s.feed_key IS NOT DISTINCT FROM fd.feed_key
  GROUP BY ALL),
a AS (
  SELECT r.service_date, r.feed_key,
    count(*) FILTER (WHERE r.stop_sequence IS NOT NULL AND r.arrival_hour IS NOT NULL) AS a,
    count(DISTINCT r.trip_id) AS t
  FROM stop_time_revisions r
  JOIN fd ON r.service_date = fd.service_date AND r.feed_key IS NOT DISTINCT FROM fd.feed_key AND r.extracted_at = fd.mx
  GROUP BY ALL)
SELECT fd.service_date, fd.feed_key,
  CAST(coalesce(b.a, 0) AS BIGINT) AS before_arrivals, CAST(coalesce(a.a, 0) AS BIGINT) AS after_arrivals,
  CAST(coalesce(b.t, 0) AS BIGINT) AS before_trips, CAST(coalesce(a.t, 0) AS BIGINT) AS after_trips,
  CAST(fd.n_revisions AS BIGINT) AS n_revisions
FROM fd
LEFT JOIN b ON b.service_date = fd.service_date AND b.feed_key IS NOT DISTINCT FROM fd.feed_key
LEFT JOIN a ON a.service_date = fd.service_date AND a.feed_key IS NOT DISTINCT FROM fd.feed_key
"""

REFRESH_AFTER_REVISIONS_SQL = _with(
    "SELECT source_name, name, arrival_hour, day_type, n_arrivals, n_trips, caltrans_district FROM long",
    ctes=LATEST_REVISIONS_CTE.strip() + ",\n" + arrival_ctes("revised").strip(),
)

BUSIEST_STOPS_SQL = _with(
    """
SELECT name, rank, stop_id, n_arrivals FROM (
  SELECT name, stop_id, count(stop_sequence) AS n_arrivals,
    CAST(row_number() OVER (PARTITION BY name ORDER BY count(stop_sequence) DESC, stop_id) AS INTEGER) AS rank
  FROM named GROUP BY name, stop_id)
WHERE rank <= 10"""
)

STOPS_SERVED_PER_OPERATOR_SQL = _with(
    f"""
SELECT name, {DAY_TYPE} AS day_type, count(DISTINCT stop_id) AS n_stops, count(stop_sequence) AS n_arrivals
FROM named GROUP BY ALL"""
)

ROUTE_HOURLY_ARRIVALS_SQL = _with(
    f"""
SELECT n.name, r.route_id, CASE WHEN isodow(n.service_date) <= 5 THEN 'weekday' ELSE 'weekend' END AS day_type,
       CAST(n.arrival_hour AS INTEGER) AS arrival_hour, count(n.stop_sequence) AS n_arrivals
FROM named n
JOIN (SELECT DISTINCT service_date, feed_key, trip_id, route_id FROM trips WHERE {PERIOD}) r
  ON n.service_date = r.service_date AND n.feed_key IS NOT DISTINCT FROM r.feed_key AND n.trip_id = r.trip_id
WHERE n.arrival_hour IS NOT NULL
GROUP BY ALL"""
)
