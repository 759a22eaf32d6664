"""Reference SQL (DuckDB dialect) for the report tables and service measures.

Built on the common table expressions of ``arrivals_sql``; hour profiles are
computed here as long (hour, n) rows, independently of the array expressions the
Spark jobs use, so the two check each other.
"""

from __future__ import annotations

from headway.plans.arrivals_sql import ARRIVAL_CTES

PROFILE_CTES = """
op_hours AS (
  SELECT source_name, name, day_type, arrival_hour, max(n_arrivals) AS n FROM long GROUP BY ALL),
folded AS (
  SELECT source_name, name, day_type, ((CAST(arrival_hour AS INTEGER) % 24) + 24) % 24 AS h, sum(n) AS n
  FROM op_hours GROUP BY ALL),
hour_grid AS (
  SELECT o.source_name, o.name, o.day_type, r.range AS h
  FROM (SELECT DISTINCT source_name, name, day_type FROM folded) o, range(0, 24) r),
prof AS (
  SELECT g.source_name, g.name, g.day_type, CAST(g.h AS INTEGER) AS h, CAST(coalesce(f.n, 0) AS BIGINT) AS n
  FROM hour_grid g LEFT JOIN folded f
    ON g.source_name = f.source_name AND g.day_type = f.day_type AND g.h = f.h),
feat AS (
  SELECT source_name, name,
    coalesce(sum(n) FILTER (WHERE day_type = 'weekday'), 0) AS total,
    coalesce(sum(n) FILTER (WHERE day_type = 'weekday' AND h BETWEEN 6 AND 9), 0) AS am,
    coalesce(sum(n) FILTER (WHERE day_type = 'weekday' AND h BETWEEN 10 AND 14), 0) AS mid,
    coalesce(sum(n) FILTER (WHERE day_type = 'weekday' AND h BETWEEN 15 AND 18), 0) AS pm,
    coalesce(sum(n) FILTER (WHERE day_type = 'weekday' AND h BETWEEN 9 AND 16), 0) AS win,
    count(*) FILTER (WHERE day_type = 'weekday' AND n > 0) AS served,
    coalesce(max(n) FILTER (WHERE day_type = 'weekday'), 0) AS busiest,
    coalesce(max(n) FILTER (WHERE day_type = 'weekday' AND h BETWEEN 6 AND 9), 0) AS am_max,
    coalesce(max(n) FILTER (WHERE day_type = 'weekday' AND h BETWEEN 15 AND 18), 0) AS pm_max,
    coalesce(sum(n) FILTER (WHERE day_type = 'weekend'), 0) AS weekend_total
  FROM prof GROUP BY source_name, name),
patterns AS (
  SELECT source_name, name, CASE
    WHEN total = 0 THEN 'other'
    WHEN am > 0 AND pm > 0 AND mid = 0 AND weekend_total = 0 THEN 'commuter'
    WHEN win = total THEN 'midday'
    WHEN served >= 22 AND CAST(total AS DOUBLE) / CAST(24 AS DOUBLE) >= CAST(0.6 AS DOUBLE) * CAST(busiest AS DOUBLE)
      THEN 'traveler'
    WHEN served >= 22 THEN 'steady_24h'
    WHEN mid > 0 AND CAST(am_max AS DOUBLE) > CAST(mid AS DOUBLE) / CAST(5 AS DOUBLE)
         AND CAST(pm_max AS DOUBLE) > CAST(mid AS DOUBLE) / CAST(5 AS DOUBLE) THEN 'peak_with_midday'
    ELSE 'other' END AS pattern
  FROM feat)
"""


def _with(select: str) -> str:
    return "WITH " + ARRIVAL_CTES.strip() + ",\n" + PROFILE_CTES.strip() + "\n" + select.strip() + "\n"


DISTRICT_REPORT_SQL = _with(
    """
SELECT 'Stop Arrivals by Hour - ' || caltrans_district AS title, position, name AS operator,
       format('{:,}', n_trips) AS weekly_trips,
       coalesce(array_to_string(weekday_arrivals, ', '), '') AS weekday_arrivals,
       coalesce(array_to_string(weekend_arrivals, ', '), '') AS weekend_arrivals
FROM profiles"""
)

EXPORT_DISTRICT_REPORTS_SQL = _with(
    """
SELECT caltrans_district, 'Stop Arrivals by Hour - ' || caltrans_district AS title, position, name AS operator,
       format('{:,}', n_trips) AS weekly_trips,
       coalesce(array_to_string(weekday_arrivals, ', '), '') AS weekday_arrivals,
       coalesce(array_to_string(weekend_arrivals, ', '), '') AS weekend_arrivals
FROM profiles"""
)

LIST_DISTRICTS_SQL = _with(
    """
SELECT caltrans_district, CAST(row_number() OVER (ORDER BY caltrans_district) AS INTEGER) AS position
FROM (SELECT DISTINCT caltrans_district FROM profiles)"""
)

DISTRICT_FIRST_OPERATOR_SQL = _with("SELECT caltrans_district, name, n_trips FROM profiles WHERE position = 1")

OPERATOR_NAME_SEARCH_SQL = _with(
    """
SELECT source_name, name, arrival_hour, day_type, n_arrivals, n_trips, caltrans_district FROM long
WHERE regexp_matches(name, 'Metro') AND day_type = 'weekday'"""
)

DISTRICT_DRILLDOWN_SQL = _with(
    """
SELECT DISTINCT source_name, name, arrival_hour, day_type, n_arrivals, n_trips, caltrans_district FROM long
WHERE caltrans_district = '07 - Westhaven' AND regexp_matches(name, 'Metro') AND day_type = 'weekday'"""
)

TRIP_VOLUME_SCALE_SQL = _with(
    """
SELECT caltrans_district, source_name, n_trips, s AS scaled,
  CASE WHEN s IS NULL THEN '#D3D3D3' ELSE printf('#%02X%02X%02X',
    CAST(floor(CAST(255 AS DOUBLE) + s * CAST(60 - 255 AS DOUBLE) + 0.5) AS INTEGER),
    CAST(floor(CAST(255 AS DOUBLE) + s * CAST(179 - 255 AS DOUBLE) + 0.5) AS INTEGER),
    CAST(floor(CAST(255 AS DOUBLE) + s * CAST(113 - 255 AS DOUBLE) + 0.5) AS INTEGER)) END AS colour
FROM (
  SELECT caltrans_district, source_name, n_trips,
    CASE WHEN n_trips IS NULL THEN NULL
         WHEN max(n_trips) OVER d = min(n_trips) OVER d THEN CAST(0 AS DOUBLE)
         ELSE CAST(n_trips - min(n_trips) OVER d AS DOUBLE) / CAST(max(n_trips) OVER d - min(n_trips) OVER d AS DOUBLE)
    END AS s
  FROM profiles WINDOW d AS (PARTITION BY caltrans_district))"""
)

OPERATOR_SHARE_OF_DISTRICT_SQL = _with(
    """
SELECT caltrans_district, source_name, wa AS weekly_arrivals,
  CASE WHEN sum(wa) OVER d = 0 THEN NULL ELSE CAST(wa AS DOUBLE) / CAST(sum(wa) OVER d AS DOUBLE) END AS share_arrivals,
  CASE WHEN sum(n_trips) OVER d = 0 THEN NULL ELSE CAST(n_trips AS DOUBLE) / CAST(sum(n_trips) OVER d AS DOUBLE) END
    AS share_trips
FROM (SELECT *, CAST(coalesce(list_sum(weekday_arrivals), 0) + coalesce(list_sum(weekend_arrivals), 0) AS BIGINT) AS wa
      FROM profiles)
WINDOW d AS (PARTITION BY caltrans_district)"""
)

TOP_OPERATORS_PER_DISTRICT_SQL = _with(
    """
SELECT caltrans_district, rank, source_name, name, n_trips FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY caltrans_district ORDER BY n_trips DESC, name, source_name)
                 AS INTEGER) AS rank
  FROM profiles) WHERE rank <= 3"""
)

PROFILE_POINTS_SQL = _with(
    """
SELECT source_name, caltrans_district, day_type, CAST(pos AS INTEGER) AS pos, n,
  CASE WHEN hi = lo THEN CAST(0 AS DOUBLE) ELSE CAST(n - lo AS DOUBLE) / CAST(hi - lo AS DOUBLE) END AS scaled
FROM (
  SELECT source_name, caltrans_district, 'weekday' AS day_type,
    unnest(generate_series(1, len(weekday_arrivals))) AS pos, unnest(weekday_arrivals) AS n,
    list_min(weekday_arrivals) AS lo, list_max(weekday_arrivals) AS hi
  FROM profiles WHERE weekday_arrivals IS NOT NULL
  UNION ALL
  SELECT source_name, caltrans_district, 'weekend' AS day_type,
    unnest(generate_series(1, len(weekend_arrivals))) AS pos, unnest(weekend_arrivals) AS n,
    list_min(weekend_arrivals) AS lo, list_max(weekend_arrivals) AS hi
  FROM profiles WHERE weekend_arrivals IS NOT NULL)"""
)

DISTRICT_HOURLY_TOTALS_SQL = _with(
    """
SELECT caltrans_district, day_type, arrival_hour, CAST(sum(n_arrivals) AS BIGINT) AS n_arrivals,
       count(DISTINCT source_name) AS n_operators
FROM long GROUP BY ALL"""
)

DISTRICT_PROFILES_SQL = _with(
    """
SELECT caltrans_district, day_type, list(CAST(arrival_hour AS INTEGER) ORDER BY arrival_hour) AS hours,
       list(n ORDER BY arrival_hour) AS arrivals
FROM (SELECT caltrans_district, day_type, arrival_hour, CAST(sum(n_arrivals) AS BIGINT) AS n
      FROM long WHERE caltrans_district IS NOT NULL GROUP BY ALL)
GROUP BY ALL"""
)

STATEWIDE_HOURLY_TOTALS_SQL = _with(
    """
SELECT day_type, arrival_hour, CAST(sum(n_arrivals) AS BIGINT) AS n_arrivals,
       count(*) FILTER (WHERE n_arrivals > 0) AS n_operators
FROM day_totals GROUP BY ALL"""
)

CLEANED_NAME_COLLISIONS_SQL = _with(
    """
SELECT caltrans_district, name, count(DISTINCT source_name) AS n_names,
       list_sort(list(DISTINCT source_name)) AS source_names
FROM long GROUP BY ALL HAVING count(DISTINCT source_name) >= 2"""
)

OPERATORS_IN_SEVERAL_DISTRICTS_SQL = _with(
    """
SELECT name, count(*) AS n_districts,
       list_sort(list(caltrans_district) FILTER (WHERE caltrans_district IS NOT NULL)) AS districts,
       bool_or(caltrans_district IS NULL) AS has_null
FROM crosswalk GROUP BY name HAVING count(*) >= 2"""
)

UNMAPPED_OPERATORS_SQL = _with(
    """
SELECT r.name, CASE WHEN m.name IS NULL THEN 'no_crosswalk' ELSE 'null_district' END AS reason, r.n_rows
FROM (SELECT name, count(*) AS n_rows FROM named GROUP BY name) r
LEFT JOIN (SELECT name, count(caltrans_district) AS n_real FROM crosswalk GROUP BY name) m ON r.name = m.name
WHERE m.name IS NULL OR m.n_real = 0"""
)

PROFILE_SUMMARY_SQL = _with(
    """
SELECT source_name, name, day_type, avg(n) AS mean_n, CAST(min(n) AS BIGINT) AS min_n, CAST(max(n) AS BIGINT) AS max_n
FROM op_hours GROUP BY ALL"""
)

TROUGH_TO_PEAK_RATIO_SQL = _with(
    """
SELECT s.source_name, s.day_type,
  CAST(min(p.h) FILTER (WHERE p.n = s.peak_n) AS INTEGER) AS peak_hour, s.peak_n,
  CAST(min(p.h) FILTER (WHERE p.n = s.trough_n) AS INTEGER) AS trough_hour, s.trough_n,
  CASE WHEN s.peak_n = 0 THEN NULL ELSE CAST(s.trough_n AS DOUBLE) / CAST(s.peak_n AS DOUBLE) END AS ratio
FROM (SELECT source_name, day_type, max(n) AS peak_n, min(n) AS trough_n FROM prof GROUP BY ALL) s
JOIN prof p ON p.source_name = s.source_name AND p.day_type = s.day_type
GROUP BY s.source_name, s.day_type, s.peak_n, s.trough_n"""
)

SERVICE_SPAN_SQL = _with(
    """
SELECT source_name, day_type, CAST(min(h) FILTER (WHERE n > 0) AS INTEGER) AS first_hour,
       CAST(max(h) FILTER (WHERE n > 0) AS INTEGER) AS last_hour,
       CAST(count(*) FILTER (WHERE n > 0) AS INTEGER) AS active_hours
FROM prof GROUP BY ALL"""
)

SERVICE_GAPS_SQL = _with(
    """
SELECT source_name, day_type, CAST(min(h) AS INTEGER) AS gap_start, CAST(max(h) + 1 AS INTEGER) AS gap_end,
       CAST(max(h) + 1 - min(h) AS INTEGER) AS n_hours
FROM (SELECT source_name, day_type, h,
             h - row_number() OVER (PARTITION BY source_name, day_type ORDER BY h) AS grp
      FROM prof WHERE n = 0)
GROUP BY source_name, day_type, grp"""
)

TIME_OF_DAY_TOTALS_SQL = _with(
    """
SELECT p.source_name, p.day_type, b.band, CAST(sum(p.n) AS BIGINT) AS n,
       CASE WHEN t.total = 0 THEN NULL ELSE CAST(sum(p.n) AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share
FROM prof p
JOIN (VALUES ('owl', 0, 3), ('early', 4, 5), ('am_peak', 6, 9), ('midday', 10, 14), ('pm_peak', 15, 18),
             ('evening', 19, 23)) b(band, lo, hi) ON p.h BETWEEN b.lo AND b.hi
JOIN (SELECT source_name, day_type, sum(n) AS total FROM prof GROUP BY ALL) t
  ON t.source_name = p.source_name AND t.day_type = p.day_type
GROUP BY p.source_name, p.day_type, b.band, t.total"""
)

SERVICE_PATTERN_SQL = _with("SELECT source_name, name, pattern FROM patterns")

WEEKDAY_WEEKEND_COMPARISON_SQL = _with(
    """
SELECT source_name, weekday_avg, weekend_avg,
  CASE WHEN weekday_avg IS NULL OR weekday_avg = 0 THEN NULL ELSE weekend_avg / weekday_avg END AS ratio, start_shift
FROM (
  SELECT t.source_name,
    CASE WHEN nd.n_wd = 0 THEN NULL ELSE CAST(t.wd AS DOUBLE) / CAST(nd.n_wd AS DOUBLE) END AS weekday_avg,
    CASE WHEN nd.n_we = 0 THEN NULL ELSE CAST(t.we AS DOUBLE) / CAST(nd.n_we AS DOUBLE) END AS weekend_avg,
    CAST(t.f_we - t.f_wd AS INTEGER) AS start_shift
  FROM (SELECT source_name,
          coalesce(sum(n) FILTER (WHERE day_type = 'weekday'), 0) AS wd,
          coalesce(sum(n) FILTER (WHERE day_type = 'weekend'), 0) AS we,
          min(h) FILTER (WHERE day_type = 'weekday' AND n > 0) AS f_wd,
          min(h) FILTER (WHERE day_type = 'weekend' AND n > 0) AS f_we
        FROM prof GROUP BY source_name) t,
       (SELECT count(*) FILTER (WHERE isodow(range) <= 5) AS n_wd, count(*) FILTER (WHERE isodow(range) > 5) AS n_we
        FROM range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY)) nd)"""
)

AFTER_MIDNIGHT_SERVICE_SQL = _with(
    """
SELECT source_name, day_type,
  CAST(sum(n) FILTER (WHERE arrival_hour >= 24) AS BIGINT) AS n_after_midnight,
  CAST(max(arrival_hour) FILTER (WHERE arrival_hour >= 24 AND n > 0) AS INTEGER) AS max_hour,
  CAST(sum(n) FILTER (WHERE arrival_hour >= 24) AS DOUBLE) / CAST(sum(n) AS DOUBLE) AS share
FROM op_hours GROUP BY ALL HAVING sum(n) FILTER (WHERE arrival_hour >= 24) > 0"""
)

WEEK_OVER_WEEK_CHANGE_SQL = _with(
    """
SELECT name, CAST(week AS INTEGER) AS week, n_arrivals,
  n_arrivals - lag(n_arrivals) OVER w AS change,
  CASE WHEN lag(n_arrivals) OVER w IS NULL OR lag(n_arrivals) OVER w = 0 THEN NULL
       ELSE CAST(n_arrivals - lag(n_arrivals) OVER w AS DOUBLE) / CAST(lag(n_arrivals) OVER w AS DOUBLE) END AS pct_change
FROM (
  SELECT g.name, g.week, CAST(coalesce(x.n, 0) AS BIGINT) AS n_arrivals
  FROM (SELECT name, unnest(generate_series(1,
          date_diff('day', date_trunc('week', DATE '{start}'), date_trunc('week', DATE '{end}')) // 7 + 1)) AS week
        FROM (SELECT DISTINCT name FROM counts)) g
  LEFT JOIN (SELECT name, date_diff('day', date_trunc('week', DATE '{start}'), date_trunc('week', service_date)) // 7 + 1
                      AS week, sum(n_arrivals) AS n
             FROM counts GROUP BY ALL) x ON g.name = x.name AND g.week = x.week)
WINDOW w AS (PARTITION BY name ORDER BY week)"""
)

PATTERN_LABEL_AGREEMENT_SQL = _with(
    """
SELECT label, rule_pattern, count(*) AS n_operators FROM (
  SELECT l.label, p.pattern AS rule_pattern
  FROM (SELECT name, min(pattern) AS label
        FROM (SELECT *, max(labelled_on) OVER (PARTITION BY name) AS latest FROM pattern_labels)
        WHERE labelled_on = latest GROUP BY name) l
  LEFT JOIN patterns p ON p.name = l.name)
GROUP BY ALL"""
)

PATTERN_COUNTS_BY_DISTRICT_SQL = _with(
    """
SELECT pr.caltrans_district, sp.pattern, count(*) AS n_operators, list_sort(list(sp.name)) AS names
FROM patterns sp JOIN profiles pr ON sp.source_name = pr.source_name
GROUP BY ALL"""
)
