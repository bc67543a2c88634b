"""Reference SQL (DuckDB dialect) for the queries in `bonusguard.plans.quality`.

Written independently of the DataFrame code, over the input tables registered as views
under their own names, so tests compare two formulations of each rule.
"""

from __future__ import annotations

# A flag's driver text denotes a driver when, trimmed of spaces, it is 1 to 20 digits.
_VALID_TEXT = "regexp_full_match(trim({c}, ' '), '[0-9]{{1,20}}')"
_VALID_FLAG_DRIVER = _VALID_TEXT.format(c="driver_id")

FLAG_DRIVER_NORMALIZATION_SQL = f"""
SELECT raw_driver_id,
       CASE WHEN valid THEN CAST(trim(raw_driver_id, ' ') AS DECIMAL(20,0)) END AS driver_id,
       valid, flag_rows
FROM (
  SELECT driver_id AS raw_driver_id, {_VALID_FLAG_DRIVER} AS valid, count(*) AS flag_rows
  FROM fraud_orders WHERE driver_id IS NOT NULL GROUP BY driver_id)
"""

DRIVER_ID_SPELLING_VARIANTS_SQL = f"""
WITH n AS ({FLAG_DRIVER_NORMALIZATION_SQL})
SELECT driver_id, count(*) AS spellings, CAST(sum(flag_rows) AS BIGINT) AS flag_rows,
       first(raw_driver_id ORDER BY length(raw_driver_id), raw_driver_id) AS shortest_spelling
FROM n WHERE valid GROUP BY driver_id HAVING count(*) >= 2
"""

_REAL_DAY = "(date BETWEEN 10000101 AND 99991231 AND try_strptime(CAST(date AS VARCHAR), '%Y%m%d') IS NOT NULL)"

FLAG_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT f.id, f.driver_id, f.date, f.launch_region_id, f.state, f.flagged_ts,
         CASE WHEN f.driver_id IS NOT NULL AND NOT {_VALID_TEXT.format(c="f.driver_id")} THEN 'bad_driver_id'
              WHEN f.launch_region_id IS NULL THEN 'no_city'
              WHEN c.city_id IS NULL THEN 'unknown_city'
              WHEN NOT {_REAL_DAY.replace("date", "f.date")} THEN 'bad_date' END AS reason
  FROM fraud_orders f LEFT JOIN cities c ON c.city_id = f.launch_region_id)
WHERE reason IS NOT NULL
"""

FLAG_DRIVER_MISMATCH_SQL = f"""
WITH f AS (
  SELECT id, CAST(trim(driver_id, ' ') AS DECIMAL(20,0)) AS flag_driver_id, date, launch_region_id
  FROM fraud_orders WHERE {_VALID_FLAG_DRIVER})
SELECT f.id AS order_id, f.flag_driver_id,
       (SELECT min(t.driver_id) FROM trips t WHERE t.id = f.id) AS trip_driver_id,
       f.date, f.launch_region_id
FROM f
WHERE EXISTS (SELECT 1 FROM trips t WHERE t.id = f.id)
  AND NOT EXISTS (SELECT 1 FROM trips t WHERE t.id = f.id AND t.driver_id = f.flag_driver_id)
"""

ORPHAN_FLAGS_SQL = """
SELECT f.id AS order_id, count(*) AS flag_rows, min(f.date) AS first_date, max(f.date) AS last_date,
       min(f.launch_region_id) AS city_id,
       (SELECT count(*) FROM fraud_verifies v WHERE v.order_id = f.id) AS sessions
FROM fraud_orders f
WHERE f.id NOT IN (SELECT id FROM trips)
GROUP BY f.id
"""

INPUT_QUALITY_REPORT_SQL = f"""
SELECT 'trips' AS table_name, 'repeated_id' AS check_name,
       CAST(coalesce((SELECT sum(c) FROM (SELECT count(*) AS c FROM trips GROUP BY id HAVING count(*) > 1)), 0) AS BIGINT) AS bad_rows
UNION ALL SELECT 'fraud_orders', 'repeated_id',
       CAST(coalesce((SELECT sum(c) FROM (SELECT count(*) AS c FROM fraud_orders GROUP BY id HAVING count(*) > 1)), 0) AS BIGINT)
UNION ALL SELECT 'fraud_orders', 'bad_driver_id',
       (SELECT count(*) FROM fraud_orders WHERE driver_id IS NOT NULL AND NOT {_VALID_FLAG_DRIVER})
UNION ALL SELECT 'fraud_orders', 'no_trip',
       (SELECT count(*) FROM fraud_orders WHERE id NOT IN (SELECT id FROM trips))
UNION ALL SELECT 'fraud_verifies', 'no_flag',
       (SELECT count(*) FROM fraud_verifies WHERE order_id IS NULL OR order_id NOT IN (SELECT id FROM fraud_orders))
UNION ALL SELECT 'fraud_resolutions', 'exact_copy',
       (SELECT count(*) FROM fraud_resolutions)
       - (SELECT count(*) FROM (SELECT DISTINCT id, order_pattern_id, session_id, resolution, created_ts FROM fraud_resolutions))
UNION ALL SELECT 'fraud_resolutions', 'no_session',
       (SELECT count(*) FROM fraud_resolutions WHERE session_id NOT IN (SELECT id FROM fraud_verifies WHERE id IS NOT NULL))
UNION ALL SELECT 'fraud_resolutions', 'null_pattern',
       (SELECT count(*) FROM fraud_resolutions WHERE order_pattern_id IS NULL)
UNION ALL SELECT 'counter_history', 'null_update_ts',
       (SELECT count(*) FROM counter_history WHERE update_ts IS NULL)
UNION ALL SELECT 'counter_history', 'late_update',
       (SELECT count(*) FROM counter_history
        WHERE update_ts >= make_date(year, 1, 4) - INTERVAL (isodow(make_date(year, 1, 4)) - 1) DAY
                           + INTERVAL (7 * week) DAY
          AND week >= 1
          AND isoyear(make_date(year, 1, 4) - INTERVAL (isodow(make_date(year, 1, 4)) - 1) DAY
                      + INTERVAL (7 * (week - 1)) DAY) = year)
UNION ALL SELECT 'counter_history', 'null_ext_id',
       (SELECT count(*) FROM counter_history WHERE driver_ext_id IS NULL)
UNION ALL SELECT 'drivers', 'repeated_id',
       CAST(coalesce((SELECT sum(c) FROM (SELECT count(*) AS c FROM drivers GROUP BY id HAVING count(*) > 1)), 0) AS BIGINT)
"""

EXT_ID_SHARING_SQL = """
WITH pairs AS (
  SELECT driver_ext_id AS ext_id, driver_id, 'c' AS src FROM counter_history WHERE driver_ext_id IS NOT NULL
  UNION ALL
  SELECT ext_id, id, 'd' FROM drivers WHERE ext_id IS NOT NULL)
SELECT ext_id, count(DISTINCT driver_id) AS driver_ids, min(driver_id) AS min_driver_id,
       max(driver_id) AS max_driver_id, bool_or(src = 'c') AS in_counters, bool_or(src = 'd') AS in_directory
FROM pairs GROUP BY ext_id HAVING count(DISTINCT driver_id) >= 2
"""

EXT_ID_DISAGREEMENT_SQL = """
SELECT DISTINCT c.driver_id, c.driver_ext_id AS counter_ext_id, d.ext_id AS directory_ext_id
FROM counter_history c LEFT JOIN drivers d ON d.id = c.driver_id
WHERE c.driver_ext_id IS DISTINCT FROM d.ext_id
"""

_MONDAY = "(make_date({y}, 1, 4) - INTERVAL (isodow(make_date({y}, 1, 4)) - 1) DAY + INTERVAL (7 * ({w} - 1)) DAY)"

COUNTER_CORRECTIONS_SQL = f"""
WITH r AS (
  SELECT DISTINCT driver_id, launch_region_id, year, week, update_ts, successful_order_counter
  FROM counter_history WHERE update_ts IS NOT NULL AND successful_order_counter IS NOT NULL),
p AS (
  SELECT r.*,
    (SELECT max(q.successful_order_counter) FROM r q
      WHERE q.driver_id = r.driver_id AND q.launch_region_id = r.launch_region_id AND q.year = r.year
        AND q.week = r.week
        AND q.update_ts = (SELECT max(z.update_ts) FROM r z
                           WHERE z.driver_id = r.driver_id AND z.launch_region_id = r.launch_region_id
                             AND z.year = r.year AND z.week = r.week AND z.update_ts < r.update_ts)
    ) AS previous_counter
  FROM r)
SELECT driver_id, launch_region_id, year, week, update_ts, successful_order_counter, previous_counter,
       update_ts >= {_MONDAY.format(y="year", w="week")} + INTERVAL 7 DAY AS after_week_end
FROM p WHERE successful_order_counter < previous_counter
"""

LATE_COUNTER_UPDATES_SQL = f"""
WITH c AS (
  SELECT *, {_MONDAY.format(y="year", w="week")} + INTERVAL 7 DAY AS week_end,
         week >= 1 AND isoyear({_MONDAY.format(y="year", w="week")}) = year AS valid
  FROM counter_history),
l AS (SELECT *, coalesce(valid AND update_ts >= week_end, false) AS is_late FROM c)
SELECT launch_region_id AS city_id, year AS iso_year, week AS iso_week, count(*) AS snapshots,
       count(*) FILTER (WHERE is_late) AS late,
       count(DISTINCT driver_id) FILTER (WHERE is_late) AS late_drivers,
       CAST(max(floor(epoch_us(update_ts - week_end) / 3600000000.0)) FILTER (WHERE is_late) AS BIGINT)
         AS max_delay_hours
FROM l GROUP BY launch_region_id, year, week
"""

COUNTER_TRIP_RECONCILIATION_SQL = """
WITH c AS (
  SELECT driver_id, launch_region_id AS city_id, year AS iso_year, week AS iso_week,
         first(successful_order_counter ORDER BY update_ts DESC NULLS LAST, successful_order_counter DESC) AS latest_counter
  FROM counter_history WHERE successful_order_counter IS NOT NULL GROUP BY ALL),
t AS (
  SELECT driver_id, launch_region_id AS city_id, CAST(isoyear(created_ts) AS INTEGER) AS iso_year,
         CAST(week(created_ts) AS INTEGER) AS iso_week, count(DISTINCT id) AS trips
  FROM trips WHERE status = 'complete' AND driver_id IS NOT NULL AND launch_region_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(c.driver_id, t.driver_id) AS driver_id, coalesce(c.city_id, t.city_id) AS city_id,
       coalesce(c.iso_year, t.iso_year) AS iso_year, coalesce(c.iso_week, t.iso_week) AS iso_week,
       c.latest_counter, coalesce(t.trips, 0) AS trips, c.latest_counter - coalesce(t.trips, 0) AS difference
FROM c FULL JOIN t ON c.driver_id = t.driver_id AND c.city_id = t.city_id AND c.iso_year = t.iso_year
                  AND c.iso_week = t.iso_week
"""

FLAG_RATE_BY_CITY_WEEK_SQL = """
WITH t AS (
  SELECT DISTINCT id, launch_region_id AS city_id, CAST(isoyear(created_ts) AS INTEGER) AS iso_year,
         CAST(week(created_ts) AS INTEGER) AS iso_week
  FROM trips WHERE status = 'complete' AND launch_region_id IS NOT NULL)
SELECT city_id, iso_year, iso_week, count(*) AS trips,
       count(*) FILTER (WHERE id IN (SELECT id FROM fraud_orders)) AS flagged,
       CAST(count(*) FILTER (WHERE id IN (SELECT id FROM fraud_orders)) AS DOUBLE) / count(*) AS flag_rate
FROM t GROUP BY ALL
"""

_LATEST_VERDICTS = """
lr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT id, order_pattern_id, session_id, resolution, row_number() OVER (
      PARTITION BY order_pattern_id ORDER BY id DESC, session_id DESC, resolution DESC NULLS LAST) AS rn
    FROM fraud_resolutions) WHERE rn = 1)"""

REVIEW_FUNNEL_SQL = f"""
WITH {_LATEST_VERDICTS},
f AS (
  SELECT *, launch_region_id AS city_id, CAST(isoyear(d) AS INTEGER) AS iso_year, CAST(week(d) AS INTEGER) AS iso_week
  FROM (SELECT *, CASE WHEN {_REAL_DAY} THEN strptime(CAST(date AS VARCHAR), '%Y%m%d') END AS d FROM fraud_orders)
  WHERE launch_region_id IS NOT NULL AND d IS NOT NULL),
chain AS (
  SELECT v.order_id, v.id AS session_id, lr.resolution, lr.id AS verdict_id
  FROM fraud_verifies v LEFT JOIN lr ON lr.session_id = v.id WHERE v.order_id IS NOT NULL),
status AS (
  SELECT order_id, bool_or(resolution = 'YES') AS confirmed,
         bool_and(coalesce(resolution = 'NO', false)) AS cleared
  FROM chain GROUP BY order_id),
ids AS (SELECT DISTINCT city_id, iso_year, iso_week, id FROM f)
SELECT g.city_id, g.iso_year, g.iso_week,
       (SELECT count(*) FROM f WHERE f.city_id = g.city_id AND f.iso_year = g.iso_year AND f.iso_week = g.iso_week) AS flags,
       count(*) AS flagged_trips,
       (SELECT count(*) FROM f WHERE f.city_id = g.city_id AND f.iso_year = g.iso_year AND f.iso_week = g.iso_week
          AND f.state = 'VERIFIED') AS verified_rows,
       count(s.order_id) AS reviewed_trips,
       count(*) FILTER (WHERE s.confirmed) AS confirmed_trips,
       count(*) FILTER (WHERE s.cleared) AS cleared_trips,
       count(*) FILTER (WHERE s.order_id IS NULL) AS pending_trips
FROM ids g LEFT JOIN status s ON s.order_id = g.id
GROUP BY g.city_id, g.iso_year, g.iso_week
"""

REVIEW_BACKLOG_SQL = """
SELECT id AS order_id, count(*) AS flag_rows, min(flagged_ts) AS first_flagged_ts,
       min(launch_region_id) AS city_id, min(date) AS first_date,
       CAST(floor(epoch_us((SELECT max(flagged_ts) FROM fraud_orders) - min(flagged_ts)) / 86400000000.0) AS BIGINT)
         AS age_days
FROM fraud_orders
WHERE id NOT IN (SELECT order_id FROM fraud_verifies WHERE order_id IS NOT NULL)
GROUP BY id
"""

VERDICT_REVERSALS_SQL = """
WITH r AS (SELECT * FROM fraud_resolutions WHERE order_pattern_id IS NOT NULL),
per_session AS (
  SELECT order_pattern_id, session_id, count(DISTINCT resolution) >= 2 AS changed FROM r GROUP BY ALL)
SELECT r.order_pattern_id, count(*) AS verdicts, count(DISTINCT r.session_id) AS sessions,
       first(r.resolution ORDER BY r.id ASC, r.session_id DESC, r.resolution DESC NULLS LAST) AS first_resolution,
       first(r.resolution ORDER BY r.id DESC, r.session_id DESC, r.resolution DESC NULLS LAST) AS last_resolution,
       (SELECT bool_or(changed) FROM per_session p WHERE p.order_pattern_id = r.order_pattern_id) AS changed_in_session
FROM r GROUP BY r.order_pattern_id HAVING count(DISTINCT r.resolution) >= 2
"""

UNRESOLVED_PATTERNS_SQL = f"""
WITH {_LATEST_VERDICTS}
SELECT lr.order_pattern_id, lr.id, lr.session_id, lr.resolution, v.order_id
FROM lr LEFT JOIN fraud_verifies v ON v.id = lr.session_id
WHERE lr.order_pattern_id IS NOT NULL AND (lr.resolution IS NULL OR lr.resolution NOT IN ('YES', 'NO'))
"""

LINKED_DRIVER_ACCOUNTS_SQL = f"""
WITH RECURSIVE ext AS (
  SELECT DISTINCT upper(trim(e)) AS e, d FROM (
    SELECT driver_ext_id AS e, driver_id AS d FROM counter_history
    UNION ALL SELECT ext_id, id FROM drivers)
  WHERE e IS NOT NULL AND d IS NOT NULL),
edges AS (
  SELECT a.d AS x, b.d AS y FROM ext a JOIN ext b ON a.e = b.e AND a.d <> b.d
  UNION
  SELECT CAST(trim(f.driver_id, ' ') AS DECIMAL(20,0)), t.driver_id
  FROM fraud_orders f JOIN trips t ON t.id = f.id
  WHERE {_VALID_TEXT.format(c="f.driver_id")} AND t.driver_id IS NOT NULL
    AND CAST(trim(f.driver_id, ' ') AS DECIMAL(20,0)) <> t.driver_id),
und AS (SELECT x, y FROM edges UNION SELECT y, x FROM edges),
reach(x, y) AS (
  SELECT x, y FROM und
  UNION
  SELECT r.x, u.y FROM reach r JOIN und u ON u.x = r.y),
comp AS (SELECT x AS driver_id, least(x, min(y)) AS component_id FROM reach GROUP BY x)
SELECT driver_id, component_id,
       (SELECT count(*) FROM comp c2 WHERE c2.component_id = comp.component_id) AS component_size
FROM comp
"""
