"""Reference SQL (DuckDB dialect) for the core arrival results.

Each constant is one complete query over views named like the tables; ``{start}``
and ``{end}`` stand for the inclusive period and are filled in by ``render``. The
test suite runs them in DuckDB and compares with the Spark jobs, as an independent
statement of what each job returns.
"""

from __future__ import annotations

from headway.functions.names import OUTER_WHITE_SPACE


def render(sql: str, start: str, end: str) -> str:
    return sql.replace("{start}", start).replace("{end}", end)


PERIOD = "service_date BETWEEN DATE '{start}' AND DATE '{end}'"

CLEAN_NAME = f"regexp_replace(replace(%s, 'Schedule', ''), '{OUTER_WHITE_SPACE}', '', 'g')"


def arrival_ctes(source: str = "stop_times") -> str:
    """Common table expressions shared by the queries below: named stop times (from
    ``source``), daily counts, the dense daily grid, day-type totals, trip totals, the
    crosswalk, the long result and the wide result."""
    return _ARRIVAL_CTES.replace("{source}", source)


_ARRIVAL_CTES = f"""
names AS (
  SELECT DISTINCT service_date, feed_key, name FROM trips
  WHERE name IS NOT NULL AND {PERIOD}),
named AS (
  SELECT s.*, n.name FROM {{source}} s JOIN names n
    ON s.service_date = n.service_date AND s.feed_key IS NOT DISTINCT FROM n.feed_key
  WHERE s.{PERIOD}),
counts AS (
  SELECT service_date, name, arrival_hour, count(stop_sequence) AS n_arrivals
  FROM named WHERE arrival_hour IS NOT NULL GROUP BY service_date, name, arrival_hour),
grid AS (
  SELECT nm.service_date, nm.name, h.arrival_hour
  FROM (SELECT DISTINCT service_date, name FROM counts) nm
  JOIN (SELECT DISTINCT service_date, arrival_hour FROM counts) h ON nm.service_date = h.service_date),
dense AS (
  SELECT g.service_date, g.name, CAST(g.arrival_hour AS TINYINT) AS arrival_hour,
         CAST(coalesce(c.n_arrivals, 0) AS BIGINT) AS n_arrivals
  FROM grid g LEFT JOIN counts c
    ON g.service_date = c.service_date AND g.name = c.name AND g.arrival_hour = c.arrival_hour),
full_grid AS (
  SELECT nm.service_date, nm.name, h.arrival_hour
  FROM (SELECT DISTINCT service_date, name FROM counts) nm
  JOIN (SELECT DISTINCT service_date, arrival_hour FROM counts
        UNION SELECT DISTINCT service_date, range AS arrival_hour FROM counts, range(0, 24)) h
    ON nm.service_date = h.service_date),
dense_full AS (
  SELECT g.service_date, g.name, CAST(g.arrival_hour AS TINYINT) AS arrival_hour,
         CAST(coalesce(c.n_arrivals, 0) AS BIGINT) AS n_arrivals
  FROM full_grid g LEFT JOIN counts c
    ON g.service_date = c.service_date AND g.name = c.name AND g.arrival_hour = c.arrival_hour),
day_totals AS (
  SELECT name, arrival_hour,
         CASE WHEN isodow(service_date) <= 5 THEN 'weekday' ELSE 'weekend' END AS day_type,
         CAST(sum(n_arrivals) AS BIGINT) AS n_arrivals
  FROM dense GROUP BY ALL),
day_totals_full AS (
  SELECT name, arrival_hour,
         CASE WHEN isodow(service_date) <= 5 THEN 'weekday' ELSE 'weekend' END AS day_type,
         CAST(sum(n_arrivals) AS BIGINT) AS n_arrivals
  FROM dense_full GROUP BY ALL),
trip_days AS (SELECT DISTINCT service_date, name, trip_id FROM named),
trip_totals AS (SELECT name, count(*) AS n_trips FROM trip_days GROUP BY name),
crosswalk AS (
  SELECT DISTINCT name, caltrans_district FROM organizations WHERE {PERIOD}),
long AS (
  SELECT d.name AS source_name, {CLEAN_NAME % "d.name"} AS name, d.arrival_hour, d.day_type,
         d.n_arrivals, t.n_trips, c.caltrans_district
  FROM day_totals d JOIN trip_totals t ON d.name = t.name JOIN crosswalk c ON d.name = c.name),
long_full AS (
  SELECT d.name AS source_name, {CLEAN_NAME % "d.name"} AS name, d.arrival_hour, d.day_type,
         d.n_arrivals, t.n_trips, c.caltrans_district
  FROM day_totals_full d JOIN trip_totals t ON d.name = t.name JOIN crosswalk c ON d.name = c.name),
wide AS (
  SELECT caltrans_district, source_name, name, n_trips,
         list(n_arrivals ORDER BY arrival_hour) FILTER (WHERE day_type = 'weekday') AS weekday_arrivals,
         list(n_arrivals ORDER BY arrival_hour) FILTER (WHERE day_type = 'weekend') AS weekend_arrivals
  FROM long WHERE caltrans_district IS NOT NULL
  GROUP BY caltrans_district, source_name, name, n_trips),
profiles AS (
  SELECT caltrans_district, source_name, name, n_trips, weekday_arrivals, weekend_arrivals,
         CAST(row_number() OVER (PARTITION BY caltrans_district ORDER BY n_trips, name, source_name) AS INTEGER)
           AS position
  FROM wide)
"""

ARRIVAL_CTES = arrival_ctes()


def _with(select: str) -> str:
    return "WITH " + ARRIVAL_CTES.strip() + "\n" + select.strip() + "\n"


DAILY_ARRIVAL_COUNTS_SQL = _with(
    "SELECT service_date, name, CAST(arrival_hour AS INTEGER) AS arrival_hour, "
    "CAST(n_arrivals AS BIGINT) AS n_arrivals FROM counts"
)
DAILY_HOURLY_ARRIVALS_SQL = _with("SELECT service_date, name, arrival_hour, n_arrivals FROM dense")
HOURLY_ARRIVALS_FULL_DAY_SQL = _with("SELECT service_date, name, arrival_hour, n_arrivals FROM dense_full")
WEEKDAY_WEEKEND_ARRIVALS_SQL = _with("SELECT name, arrival_hour, day_type, n_arrivals FROM day_totals")
DISTINCT_DAILY_TRIPS_SQL = _with("SELECT service_date, name, trip_id FROM trip_days")
OPERATOR_TRIP_TOTALS_SQL = _with("SELECT name, n_trips FROM trip_totals")
DISTRICT_CROSSWALK_SQL = _with("SELECT name, caltrans_district FROM crosswalk")
ARRIVALS_PER_HOUR_SQL = _with(
    "SELECT source_name, name, arrival_hour, day_type, n_arrivals, n_trips, caltrans_district FROM long"
)
ARRIVALS_PER_HOUR_FULL_DAY_SQL = _with(
    "SELECT source_name, name, arrival_hour, day_type, n_arrivals, n_trips, caltrans_district FROM long_full"
)
OPERATOR_PROFILES_SQL = _with(
    "SELECT caltrans_district, source_name, name, n_trips, weekday_arrivals, weekend_arrivals, position "
    "FROM profiles"
)
CLEAN_OPERATOR_NAMES_SQL = (
    f"SELECT DISTINCT name AS source_name, {CLEAN_NAME % 'name'} AS name FROM trips WHERE name IS NOT NULL"
)
