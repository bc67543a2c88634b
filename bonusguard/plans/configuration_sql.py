"""Reference SQL (DuckDB dialect) for the queries in `bonusguard.plans.configuration`."""

from __future__ import annotations

_MONDAY = "(make_date({y}, 1, 4) - INTERVAL (isodow(make_date({y}, 1, 4)) - 1) DAY + INTERVAL (7 * ({w} - 1)) DAY)"

# Tier rows of every stored plan, and which plans are usable.
_PLAN_ROWS = """
tier_rows AS (SELECT city_id, unnest(tiers) AS t, len(tiers) AS n FROM bonus_plans WHERE tiers IS NOT NULL),
plan_check AS (
  SELECT city_id,
         max(n) >= 1
         AND bool_and(t IS NOT NULL AND t.trips_needed IS NOT NULL AND t.bonus IS NOT NULL
                      AND t.previous_bonus IS NOT NULL)
         AND count(DISTINCT t.trips_needed) = max(n) AS plan_valid
  FROM tier_rows GROUP BY city_id),
tiers AS (
  SELECT r.city_id, r.t.trips_needed AS trips_needed, r.t.bonus AS bonus, r.t.previous_bonus AS previous_bonus
  FROM tier_rows r JOIN plan_check p ON p.city_id = r.city_id WHERE p.plan_valid)"""

BONUS_PLAN_TIERS_SQL = f"""
WITH {_PLAN_ROWS},
consistency AS (
  SELECT p.city_id,
         p.plan_valid AND NOT EXISTS (
           SELECT 1 FROM tiers a
           WHERE a.city_id = p.city_id
             AND a.trips_needed > (SELECT min(trips_needed) FROM tiers m WHERE m.city_id = p.city_id)
             AND a.previous_bonus IS DISTINCT FROM (
               SELECT arg_max(b.bonus, b.trips_needed) FROM tiers b
               WHERE b.city_id = p.city_id AND b.trips_needed < a.trips_needed)) AS plan_consistent
  FROM plan_check p)
SELECT r.city_id, r.t.trips_needed AS trips_needed, r.t.bonus AS bonus, r.t.previous_bonus AS previous_bonus,
       CASE WHEN r.t.trips_needed IS NOT NULL THEN CAST(1 + (
         SELECT count(*) FROM tier_rows q WHERE q.city_id = r.city_id AND q.t.trips_needed > r.t.trips_needed)
         AS INTEGER) END AS tier_rank,
       p.plan_valid, c.plan_consistent
FROM tier_rows r JOIN plan_check p ON p.city_id = r.city_id JOIN consistency c ON c.city_id = r.city_id
"""

MIN_BONUS_THRESHOLD_SQL = f"""
WITH {_PLAN_ROWS}
SELECT city_id, min(trips_needed) AS min_trips, max(trips_needed) AS top_trips,
       arg_max(bonus, trips_needed) AS top_bonus, CAST(count(*) AS INTEGER) AS tiers
FROM tiers GROUP BY city_id
"""

BONUS_LADDER_BANDS_SQL = f"""
WITH {_PLAN_ROWS}
SELECT city_id, CAST(0 AS BIGINT) AS from_trips, min(trips_needed) - 1 AS to_trips,
       arg_min(previous_bonus, trips_needed) AS payout
FROM tiers GROUP BY city_id
UNION ALL
SELECT city_id, trips_needed,
       lead(trips_needed) OVER (PARTITION BY city_id ORDER BY trips_needed) - 1,
       coalesce(lead(previous_bonus) OVER (PARTITION BY city_id ORDER BY trips_needed), bonus)
FROM tiers
"""

_JUDGED = f"""
WITH {_PLAN_ROWS},
req AS (
  SELECT r.*, c.city_id AS known_city, c.city_name, c.report_key,
         CASE WHEN r.iso_week IS NULL AND r.iso_year IS NULL
              THEN CAST(isoyear(CAST(r.requested_at AS DATE) - 7) AS INTEGER) ELSE r.iso_year END AS ry,
         CASE WHEN r.iso_week IS NULL AND r.iso_year IS NULL
              THEN CAST(week(CAST(r.requested_at AS DATE) - 7) AS INTEGER) ELSE r.iso_week END AS rw
  FROM report_requests r
  LEFT JOIN cities c
    ON regexp_full_match(trim(r.city, ' '), '[0-9]+')
   AND coalesce(nullif(ltrim(trim(r.city, ' '), '0'), ''), '0') = CAST(c.city_id AS VARCHAR)),
judged AS (
  SELECT *,
    CASE WHEN known_city IS NULL THEN 'unknown_city'
         WHEN (iso_week IS NULL) <> (iso_year IS NULL) THEN 'incomplete_period'
         WHEN NOT (rw >= 1 AND isoyear({_MONDAY.format(y="ry", w="rw")}) = ry) THEN 'invalid_week'
         WHEN known_city NOT IN (SELECT city_id FROM plan_check WHERE plan_valid) THEN 'no_valid_plan'
    END AS reason
  FROM req)
"""

REPORT_RUNS_SQL = (
    _JUDGED
    + f"""
SELECT known_city AS city_id, ry AS iso_year, rw AS iso_week,
       CAST(strftime({_MONDAY.format(y="ry", w="rw")}, '%Y%m%d') AS INTEGER) AS date_from,
       CAST(strftime({_MONDAY.format(y="ry", w="rw")} + INTERVAL 6 DAY, '%Y%m%d') AS INTEGER) AS date_to,
       strftime({_MONDAY.format(y="ry", w="rw")}, '%Y.%m.%d') || ' - '
         || strftime({_MONDAY.format(y="ry", w="rw")} + INTERVAL 6 DAY, '%Y.%m.%d') AS label,
       (SELECT min(trips_needed) FROM tiers t WHERE t.city_id = known_city) AS min_trips,
       any_value(city_name) AS city_name, any_value(report_key) AS report_key, count(*) AS requests
FROM judged WHERE reason IS NULL
GROUP BY known_city, ry, rw
"""
)

REJECTED_REPORT_REQUESTS_SQL = (
    _JUDGED
    + """
SELECT request_id, city, iso_week, iso_year, requested_at, reason FROM judged WHERE reason IS NOT NULL
"""
)

DEFAULT_REPORT_PERIOD_SQL = """
SELECT request_id, CAST(requested_at AS DATE) AS as_of,
       CAST(isoyear(CAST(requested_at AS DATE) - 7) AS INTEGER) AS iso_year,
       CAST(week(CAST(requested_at AS DATE) - 7) AS INTEGER) AS iso_week
FROM report_requests
"""

ISO_WEEK_CALENDAR_SQL = f"""
SELECT iso_year, iso_week, valid,
       CASE WHEN valid THEN CAST(strftime(monday, '%Y%m%d') AS INTEGER) END AS date_from,
       CASE WHEN valid THEN CAST(strftime(monday + INTERVAL 6 DAY, '%Y%m%d') AS INTEGER) END AS date_to,
       CASE WHEN valid THEN strftime(monday, '%Y.%m.%d') || ' - ' || strftime(monday + INTERVAL 6 DAY, '%Y.%m.%d')
       END AS label
FROM (
  SELECT iso_year, iso_week, monday, coalesce(iso_week >= 1 AND isoyear(monday) = iso_year, false) AS valid
  FROM (SELECT DISTINCT year AS iso_year, week AS iso_week, {_MONDAY.format(y="year", w="week")} AS monday
        FROM counter_history))
"""
