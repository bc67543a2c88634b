"""Reference SQL (DuckDB dialect) for the weekly fraud report queries.

Each constant states, as plain SQL over the input tables registered as views under their
own names, what the matching query in `bonusguard.plans.reports` returns. The SQL is
written the straightforward way (full review chain, window ranking, correlated ladder
lookup) so that tests compare two independent formulations.
"""

from __future__ import annotations

import re

# Shared definitions: usable plans, runs with week bounds, period flags, latest verdicts
# and the full review chain.
_REPORT_BASE = """
WITH tier_rows AS (
  SELECT city_id, unnest(tiers) AS t, len(tiers) AS n FROM bonus_plans WHERE tiers IS NOT NULL
),
plan_check AS (
  SELECT city_id,
         bool_and(t IS NOT NULL AND t.trips_needed IS NOT NULL AND t.bonus IS NOT NULL
                  AND t.previous_bonus IS NOT NULL) AS no_nulls,
         count(DISTINCT t.trips_needed) = max(n) AS distinct_thresholds,
         max(n) AS n
  FROM tier_rows GROUP BY city_id
),
valid_cities AS (SELECT city_id FROM plan_check WHERE n >= 1 AND no_nulls AND distinct_thresholds),
tiers AS (
  SELECT r.city_id, r.t.trips_needed AS trips_needed, r.t.bonus AS bonus, r.t.previous_bonus AS previous_bonus
  FROM tier_rows r JOIN valid_cities v ON r.city_id = v.city_id
),
plan_top AS (
  SELECT city_id, min(trips_needed) AS min_trips, arg_max(bonus, trips_needed) AS top_bonus
  FROM tiers GROUP BY city_id
),
runs AS (
  SELECT DISTINCT launch_region_id AS city_id, year AS iso_year, week AS iso_week
  FROM counter_history WHERE launch_region_id IN (SELECT city_id FROM valid_cities)
),
run_bounds AS (
  SELECT city_id, iso_year, iso_week,
         CAST(strftime(monday, '%Y%m%d') AS INTEGER) AS date_from,
         CAST(strftime(monday + INTERVAL 6 DAY, '%Y%m%d') AS INTEGER) AS date_to
  FROM (
    SELECT *, make_date(iso_year, 1, 4) - INTERVAL (isodow(make_date(iso_year, 1, 4)) - 1) DAY
              + INTERVAL (7 * (iso_week - 1)) DAY AS monday
    FROM runs)
),
eligible AS (
  SELECT c.launch_region_id AS city_id, c.year AS iso_year, c.week AS iso_week, c.driver_id,
         c.driver_ext_id, c.successful_order_counter, c.update_ts
  FROM counter_history c JOIN plan_top p ON c.launch_region_id = p.city_id
  WHERE c.successful_order_counter >= p.min_trips
),
latest_snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY city_id, iso_year, iso_week, driver_ext_id
      ORDER BY update_ts DESC NULLS LAST, successful_order_counter DESC, driver_id DESC) AS rn
    FROM eligible) WHERE rn = 1
),
pflags AS (
  SELECT r.city_id, r.iso_year, r.iso_week, f.id, f.driver_id, f.state, f.date
  FROM fraud_orders f JOIN run_bounds r
    ON f.launch_region_id = r.city_id AND f.date BETWEEN r.date_from AND r.date_to
),
flag_value_counts AS (
  SELECT city_id, iso_year, iso_week, dkey, count(*) AS flagged,
         count(*) FILTER (WHERE state = 'VERIFIED') AS verified
  FROM (
    SELECT *, CASE WHEN regexp_full_match(trim(driver_id, ' '), '[0-9]+')
                   THEN coalesce(nullif(ltrim(trim(driver_id, ' '), '0'), ''), '0') END AS dkey
    FROM pflags)
  WHERE dkey IS NOT NULL
  GROUP BY city_id, iso_year, iso_week, dkey
),
lr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT id, order_pattern_id, session_id, resolution, row_number() OVER (
      PARTITION BY order_pattern_id ORDER BY id DESC, session_id DESC, resolution DESC NULLS LAST) AS rn
    FROM fraud_resolutions) WHERE rn = 1
),
chain AS (
  SELECT p.city_id, p.iso_year, p.iso_week, t.id AS order_id, t.driver_id AS trip_driver_id,
         lr.resolution, v.id AS session_id, lr.id AS resolution_id
  FROM pflags p
  JOIN trips t ON t.id = p.id
  LEFT JOIN fraud_verifies v ON v.order_id = p.id
  LEFT JOIN lr ON lr.session_id = v.id
),
confirmed AS (
  SELECT city_id, iso_year, iso_week, trip_driver_id AS driver_id, count(DISTINCT order_id) AS confirmed
  FROM chain WHERE resolution = 'YES' GROUP BY city_id, iso_year, iso_week, trip_driver_id
),
summary AS (
  SELECT s.city_id, s.iso_year, s.iso_week, s.driver_ext_id, s.driver_id,
         s.successful_order_counter AS successful_trips,
         coalesce(f.flagged, 0) AS flagged_trips,
         coalesce(f.verified, 0) AS verified_trips,
         coalesce(c.confirmed, 0) AS confirmed_fraud_trips,
         s.successful_order_counter - coalesce(f.flagged, 0) AS net_trips
  FROM latest_snap s
  LEFT JOIN flag_value_counts f
    ON f.city_id = s.city_id AND f.iso_year = s.iso_year AND f.iso_week = s.iso_week
   AND f.dkey = CAST(s.driver_id AS VARCHAR)
  LEFT JOIN confirmed c
    ON c.city_id = s.city_id AND c.iso_year = s.iso_year AND c.iso_week = s.iso_week AND c.driver_id = s.driver_id
),
paid AS (
  SELECT s.*,
         coalesce((SELECT arg_min(t.previous_bonus, t.trips_needed) FROM tiers t
                   WHERE t.city_id = s.city_id AND t.trips_needed > s.successful_trips),
                  (SELECT p.top_bonus FROM plan_top p WHERE p.city_id = s.city_id)) AS bonus_awarded,
         coalesce((SELECT arg_min(t.previous_bonus, t.trips_needed) FROM tiers t
                   WHERE t.city_id = s.city_id AND t.trips_needed > s.net_trips),
                  (SELECT p.top_bonus FROM plan_top p WHERE p.city_id = s.city_id)) AS net_bonus
  FROM summary s
),
detail AS (
  SELECT DISTINCT c.city_id, c.iso_year, c.iso_week, d.ext_id AS driver_ext_id, c.trip_driver_id AS driver_id,
         c.order_id
  FROM chain c LEFT JOIN drivers d ON d.id = c.trip_driver_id
  WHERE c.resolution IS NULL OR c.resolution <> 'NO'
)
"""

FRAUD_SUMMARY_SQL = (
    _REPORT_BASE
    + """
SELECT city_id, iso_year, iso_week, driver_ext_id, CAST(driver_id AS DECIMAL(20,0)) AS driver_id,
       CAST(successful_trips AS BIGINT) AS successful_trips, CAST(flagged_trips AS BIGINT) AS flagged_trips,
       CAST(verified_trips AS BIGINT) AS verified_trips, CAST(confirmed_fraud_trips AS BIGINT) AS confirmed_fraud_trips,
       CAST(net_trips AS BIGINT) AS net_trips, CAST(bonus_awarded AS BIGINT) AS bonus_awarded,
       CAST(bonus_awarded - net_bonus AS BIGINT) AS clawback
FROM paid
"""
)

FRAUD_DETAIL_SQL = _REPORT_BASE + "SELECT * FROM detail\n"

CLAWBACK_EVIDENCE_SQL = (
    _REPORT_BASE
    + """
SELECT d.* FROM detail d
WHERE EXISTS (SELECT 1 FROM paid p
              WHERE p.city_id = d.city_id AND p.iso_year = d.iso_year AND p.iso_week = d.iso_week
                AND p.driver_id = d.driver_id AND p.bonus_awarded - p.net_bonus <> 0)
"""
)

CONFIRMED_FRAUD_COUNTS_SQL = _REPORT_BASE + "SELECT * FROM confirmed\n"

LATEST_RESOLUTION_SQL = _REPORT_BASE + "SELECT order_pattern_id, id, session_id, resolution FROM lr\n"

LATEST_SNAPSHOT_SQL = (
    _REPORT_BASE
    + """
SELECT city_id, iso_year, iso_week, driver_ext_id, driver_id, successful_order_counter, update_ts FROM latest_snap
"""
)

ELIGIBLE_SNAPSHOTS_SQL = _REPORT_BASE + "SELECT * FROM eligible\n"

PERIOD_FLAGS_SQL = _REPORT_BASE + "SELECT * FROM pflags\n"

DRIVER_FLAG_COUNTS_SQL = (
    _REPORT_BASE
    + """
SELECT city_id, iso_year, iso_week, CAST(trim(driver_id, ' ') AS DECIMAL(20,0)) AS driver_id,
       count(*) AS flagged, count(*) FILTER (WHERE state = 'VERIFIED') AS verified
FROM pflags
WHERE regexp_full_match(trim(driver_id, ' '), '[0-9]{1,20}')
GROUP BY ALL
"""
)

REVIEW_CHAIN_SQL = (
    _REPORT_BASE
    + """
SELECT p.city_id, p.iso_year, p.iso_week, t.id AS order_id, t.driver_id AS trip_driver_id, p.state AS flag_state,
       v.id AS session_id, lr.order_pattern_id, lr.id AS resolution_id, lr.resolution
FROM pflags p
JOIN trips t ON t.id = p.id
LEFT JOIN fraud_verifies v ON v.order_id = p.id
LEFT JOIN lr ON lr.session_id = v.id
"""
)

CONFIRMED_FRAUD_TRIPS_SQL = (
    _REPORT_BASE
    + """
SELECT DISTINCT city_id, iso_year, iso_week, order_id, trip_driver_id FROM chain WHERE resolution = 'YES'
"""
)

CLAWBACK_DRIVERS_SQL = (
    _REPORT_BASE
    + """
SELECT DISTINCT city_id, iso_year, iso_week, driver_id FROM paid WHERE bonus_awarded - net_bonus <> 0
"""
)

DISTINCT_RESOLUTIONS_SQL = "SELECT DISTINCT id, order_pattern_id, session_id, resolution FROM fraud_resolutions"

TRIP_DRIVER_LOOKUP_SQL = """
SELECT DISTINCT t.id AS order_id, t.driver_id, d.ext_id AS driver_ext_id
FROM trips t LEFT JOIN drivers d ON d.id = t.driver_id
WHERE t.id IN (SELECT id FROM fraud_orders)
"""

CITY_WEEK_TOTALS_SQL = (
    _REPORT_BASE
    + """
SELECT p.city_id, p.iso_year, p.iso_week, count(*) AS drivers,
       count(*) FILTER (WHERE p.bonus_awarded - p.net_bonus <> 0) AS clawback_drivers,
       CAST(sum(p.bonus_awarded) AS BIGINT) AS bonus_total,
       CAST(sum(p.bonus_awarded - p.net_bonus) AS BIGINT) AS clawback_total,
       CAST(sum(p.flagged_trips) AS BIGINT) AS flagged_total,
       CAST(sum(p.verified_trips) AS BIGINT) AS verified_total,
       CAST(sum(p.confirmed_fraud_trips) AS BIGINT) AS confirmed_total,
       (SELECT count(DISTINCT d.order_id) FROM detail d
        WHERE d.city_id = p.city_id AND d.iso_year = p.iso_year AND d.iso_week = p.iso_week
          AND EXISTS (SELECT 1 FROM paid q WHERE q.city_id = d.city_id AND q.iso_year = d.iso_year
                        AND q.iso_week = d.iso_week AND q.driver_id = d.driver_id
                        AND q.bonus_awarded - q.net_bonus <> 0)) AS evidence_trips
FROM paid p GROUP BY p.city_id, p.iso_year, p.iso_week
"""
)

TIER_TRANSITIONS_SQL = (
    _REPORT_BASE
    + """
SELECT city_id, iso_year, iso_week, CAST(bonus_awarded AS BIGINT) AS bonus_awarded,
       CAST(net_bonus AS BIGINT) AS net_bonus, count(*) AS drivers,
       CAST(sum(bonus_awarded - net_bonus) AS BIGINT) AS clawback_total
FROM paid GROUP BY ALL
"""
)

DRIVER_WEEK_HISTORY_SQL = (
    _REPORT_BASE
    + """
SELECT driver_ext_id, count(*) AS runs, count(*) FILTER (WHERE bonus_awarded - net_bonus <> 0) AS clawback_runs,
       CAST(sum(bonus_awarded) AS BIGINT) AS bonus_total, CAST(sum(bonus_awarded - net_bonus) AS BIGINT) AS clawback_total,
       CAST(sum(confirmed_fraud_trips) AS BIGINT) AS confirmed_total,
       CAST(min(iso_year * 100 + iso_week) AS INTEGER) AS first_week,
       CAST(max(iso_year * 100 + iso_week) AS INTEGER) AS last_week
FROM paid GROUP BY driver_ext_id
"""
)

CLAWBACK_LEDGER_SQL = (
    _REPORT_BASE
    + """
SELECT driver_ext_id, iso_year, iso_week, city_id, CAST(bonus_awarded AS BIGINT) AS bonus_awarded,
       CAST(bonus_awarded - net_bonus AS BIGINT) AS clawback,
       CAST(sum(bonus_awarded) OVER w AS BIGINT) AS cumulative_bonus,
       CAST(sum(bonus_awarded - net_bonus) OVER w AS BIGINT) AS cumulative_clawback
FROM paid
WINDOW w AS (PARTITION BY driver_ext_id ORDER BY iso_year, iso_week, city_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
)

TOP_CLAWBACK_DRIVERS_SQL = (
    _REPORT_BASE
    + """
SELECT * FROM (
  SELECT city_id, iso_year, iso_week,
         CAST(row_number() OVER (PARTITION BY city_id, iso_year, iso_week
              ORDER BY bonus_awarded - net_bonus DESC, flagged_trips DESC, driver_ext_id ASC NULLS LAST,
                       driver_id ASC) AS INTEGER) AS rank,
         driver_ext_id, driver_id, CAST(bonus_awarded - net_bonus AS BIGINT) AS clawback,
         CAST(flagged_trips AS BIGINT) AS flagged_trips
  FROM paid WHERE bonus_awarded - net_bonus > 0)
WHERE rank <= 10
"""
)

REPEAT_CONFIRMED_DRIVERS_SQL = (
    _REPORT_BASE
    + """
SELECT driver_id, count(*) AS runs, CAST(sum(confirmed) AS BIGINT) AS confirmed_total,
       CAST(min(iso_year * 100 + iso_week) AS INTEGER) AS first_week,
       CAST(max(iso_year * 100 + iso_week) AS INTEGER) AS last_week
FROM confirmed WHERE driver_id IS NOT NULL GROUP BY driver_id HAVING count(*) >= 2
"""
)

# Runs accepted from the report requests: the city text is digits naming a known city,
# week and year both given or both NULL (then the week before the request date), the
# week exists, and the city's plan is usable.
_ACCEPTED_RUNS = """,
req_judged AS (
  SELECT q.*, c.city_id AS known_city,
         CASE WHEN q.iso_week IS NULL AND q.iso_year IS NULL
              THEN CAST(isoyear(CAST(q.requested_at AS DATE) - 7) AS INTEGER) ELSE q.iso_year END AS ry,
         CASE WHEN q.iso_week IS NULL AND q.iso_year IS NULL
              THEN CAST(week(CAST(q.requested_at AS DATE) - 7) AS INTEGER) ELSE q.iso_week END AS rw
  FROM report_requests q
  LEFT JOIN cities c
    ON regexp_full_match(trim(q.city, ' '), '[0-9]+')
   AND coalesce(nullif(ltrim(trim(q.city, ' '), '0'), ''), '0') = CAST(c.city_id AS VARCHAR)),
accepted AS (
  SELECT DISTINCT known_city AS city_id, ry AS iso_year, rw AS iso_week FROM req_judged
  WHERE known_city IS NOT NULL
    AND (iso_week IS NULL) = (iso_year IS NULL)
    AND rw >= 1
    AND isoyear(make_date(ry, 1, 4) - INTERVAL (isodow(make_date(ry, 1, 4)) - 1) DAY
                + INTERVAL (7 * (rw - 1)) DAY) = ry
    AND known_city IN (SELECT city_id FROM valid_cities))
"""

WEEKLY_FRAUD_REPORT_SQL = (
    _REPORT_BASE.rstrip()
    + _ACCEPTED_RUNS
    + """
SELECT p.city_id, p.iso_year, p.iso_week, p.driver_ext_id, CAST(p.driver_id AS DECIMAL(20,0)) AS driver_id,
       CAST(p.successful_trips AS BIGINT) AS successful_trips, CAST(p.flagged_trips AS BIGINT) AS flagged_trips,
       CAST(p.verified_trips AS BIGINT) AS verified_trips,
       CAST(p.confirmed_fraud_trips AS BIGINT) AS confirmed_fraud_trips,
       CAST(p.net_trips AS BIGINT) AS net_trips, CAST(p.bonus_awarded AS BIGINT) AS bonus_awarded,
       CAST(p.bonus_awarded - p.net_bonus AS BIGINT) AS clawback
FROM paid p JOIN accepted a ON a.city_id = p.city_id AND a.iso_year = p.iso_year AND a.iso_week = p.iso_week
"""
)

SUMMARY_TABLE_WRITE_SQL = WEEKLY_FRAUD_REPORT_SQL

DETAIL_TABLE_WRITE_SQL = (
    _REPORT_BASE.rstrip()
    + _ACCEPTED_RUNS
    + """
SELECT d.* FROM detail d
JOIN accepted a ON a.city_id = d.city_id AND a.iso_year = d.iso_year AND a.iso_week = d.iso_week
WHERE EXISTS (SELECT 1 FROM paid p
              WHERE p.city_id = d.city_id AND p.iso_year = d.iso_year AND p.iso_week = d.iso_week
                AND p.driver_id = d.driver_id AND p.bonus_awarded - p.net_bonus <> 0)
"""
)

# The default cutoff: midnight after the latest stored ISO week of the counters.
_CUTOFF = """cutoff AS (
  SELECT max(make_date(year, 1, 4) - INTERVAL (isodow(make_date(year, 1, 4)) - 1) DAY + INTERVAL (7 * week) DAY) AS c
  FROM counter_history
  WHERE week >= 1
    AND isoyear(make_date(year, 1, 4) - INTERVAL (isodow(make_date(year, 1, 4)) - 1) DAY
                + INTERVAL (7 * (week - 1)) DAY) = year)"""

_AS_OF_INPUTS = (
    "\nWITH "
    + _CUTOFF
    + """,
ch_asof AS (SELECT * FROM counter_history WHERE update_ts IS NULL OR update_ts <= (SELECT c FROM cutoff)),
fo_asof AS (SELECT * FROM fraud_orders WHERE flagged_ts <= (SELECT c FROM cutoff)),
fv_asof AS (SELECT * FROM fraud_verifies WHERE started_ts <= (SELECT c FROM cutoff)),
fr_asof AS (SELECT * FROM fraud_resolutions WHERE created_ts <= (SELECT c FROM cutoff)),"""
)

_REPORT_BASE_AS_OF = _AS_OF_INPUTS + (
    _REPORT_BASE.replace("\nWITH ", "\n", 1)
    .replace("FROM counter_history", "FROM ch_asof")
    .replace("FROM fraud_orders", "FROM fo_asof")
    .replace("JOIN fraud_verifies", "JOIN fv_asof")
    .replace("FROM fraud_resolutions", "FROM fr_asof")
)

SUMMARY_AS_OF_SQL = _REPORT_BASE_AS_OF + FRAUD_SUMMARY_SQL[len(_REPORT_BASE) :]

# Runs reached by rows loaded after the cutoff, with distinct late rows per source.
_LATE_RUNS = (
    ",\n"
    + _CUTOFF
    + """,
flag_weeks AS (
  SELECT *, launch_region_id AS l_city, CAST(isoyear(d) AS INTEGER) AS l_year, CAST(week(d) AS INTEGER) AS l_week
  FROM (SELECT *, strptime(CAST(date AS VARCHAR), '%Y%m%d') AS d FROM fraud_orders
        WHERE date BETWEEN 10000101 AND 99991231 AND try_strptime(CAST(date AS VARCHAR), '%Y%m%d') IS NOT NULL)
  WHERE launch_region_id IS NOT NULL),
flag_runs AS (SELECT DISTINCT id AS order_id, l_city, l_year, l_week FROM flag_weeks),
late_c AS (
  SELECT launch_region_id AS l_city, year AS l_year, week AS l_week,
         count(DISTINCT (driver_id, driver_ext_id, successful_order_counter, update_ts, week, year, launch_region_id)) AS n
  FROM counter_history WHERE update_ts > (SELECT c FROM cutoff) AND launch_region_id IS NOT NULL GROUP BY ALL),
late_f AS (
  SELECT l_city, l_year, l_week,
         count(DISTINCT (id, driver_id, date, launch_region_id, state, flagged_ts)) AS n
  FROM flag_weeks WHERE flagged_ts > (SELECT c FROM cutoff) GROUP BY ALL),
late_s AS (
  SELECT r.l_city, r.l_year, r.l_week, count(DISTINCT (v.id, v.order_id, v.started_ts)) AS n
  FROM fraud_verifies v JOIN flag_runs r ON r.order_id = v.order_id
  WHERE v.started_ts > (SELECT c FROM cutoff) GROUP BY ALL),
late_v AS (
  SELECT r.l_city, r.l_year, r.l_week,
         count(DISTINCT (x.id, x.order_pattern_id, x.session_id, x.resolution, x.created_ts)) AS n
  FROM fraud_resolutions x JOIN fraud_verifies v ON v.id = x.session_id JOIN flag_runs r ON r.order_id = v.order_id
  WHERE x.created_ts > (SELECT c FROM cutoff) GROUP BY ALL),
late_keys AS (
  SELECT l_city, l_year, l_week FROM late_c UNION SELECT l_city, l_year, l_week FROM late_f
  UNION SELECT l_city, l_year, l_week FROM late_s UNION SELECT l_city, l_year, l_week FROM late_v),
late_runs AS (
  SELECT k.l_city AS city_id, k.l_year AS iso_year, k.l_week AS iso_week,
         coalesce(c.n, 0) AS late_counters, coalesce(f.n, 0) AS late_flags,
         coalesce(s.n, 0) + coalesce(v.n, 0) AS late_reviews
  FROM late_keys k
  LEFT JOIN late_c c USING (l_city, l_year, l_week)
  LEFT JOIN late_f f USING (l_city, l_year, l_week)
  LEFT JOIN late_s s USING (l_city, l_year, l_week)
  LEFT JOIN late_v v USING (l_city, l_year, l_week))
"""
)

LATE_ARRIVAL_RUNS_SQL = _REPORT_BASE.rstrip() + _LATE_RUNS + "SELECT * FROM late_runs\n"

_SUMMARY_COLUMNS_SQL = """
SELECT p.city_id, p.iso_year, p.iso_week, p.driver_ext_id, CAST(p.driver_id AS DECIMAL(20,0)) AS driver_id,
       CAST(p.successful_trips AS BIGINT) AS successful_trips, CAST(p.flagged_trips AS BIGINT) AS flagged_trips,
       CAST(p.verified_trips AS BIGINT) AS verified_trips,
       CAST(p.confirmed_fraud_trips AS BIGINT) AS confirmed_fraud_trips,
       CAST(p.net_trips AS BIGINT) AS net_trips, CAST(p.bonus_awarded AS BIGINT) AS bonus_awarded,
       CAST(p.bonus_awarded - p.net_bonus AS BIGINT) AS clawback
FROM paid p JOIN accepted a ON a.city_id = p.city_id AND a.iso_year = p.iso_year AND a.iso_week = p.iso_week
"""

INCREMENTAL_REPORT_REFRESH_SQL = (
    _REPORT_BASE.rstrip()
    + _ACCEPTED_RUNS.rstrip()
    + _LATE_RUNS
    + _SUMMARY_COLUMNS_SQL
    + "JOIN late_runs l ON l.city_id = p.city_id AND l.iso_year = p.iso_year AND l.iso_week = p.iso_week\n"
)

# The single-run entry, called without parameters, judges the most recent request.
CITY_WEEK_REPORT_ENTRY_SQL = (
    _REPORT_BASE.rstrip()
    + ",\nlatest_request AS (SELECT * FROM report_requests ORDER BY requested_at DESC, request_id DESC LIMIT 1)"
    + _ACCEPTED_RUNS.replace("FROM report_requests q", "FROM latest_request q")
    + _SUMMARY_COLUMNS_SQL
)

CLAWBACK_CONFIRMED_ONLY_SQL = (
    _REPORT_BASE
    + """
SELECT p.city_id, p.iso_year, p.iso_week, p.driver_ext_id, p.driver_id,
       CAST(p.successful_trips AS BIGINT) AS successful_trips, CAST(p.flagged_trips AS BIGINT) AS flagged_trips,
       CAST(p.confirmed_fraud_trips AS BIGINT) AS confirmed_fraud_trips,
       CAST(p.bonus_awarded - p.net_bonus AS BIGINT) AS clawback,
       CAST(p.bonus_awarded - c.confirmed_bonus AS BIGINT) AS confirmed_only_clawback,
       CAST((p.bonus_awarded - p.net_bonus) - (p.bonus_awarded - c.confirmed_bonus) AS BIGINT) AS difference
FROM paid p
JOIN (
  SELECT s.city_id, s.iso_year, s.iso_week, s.driver_ext_id,
         coalesce((SELECT arg_min(t.previous_bonus, t.trips_needed) FROM tiers t
                   WHERE t.city_id = s.city_id AND t.trips_needed > s.successful_trips - s.confirmed_fraud_trips),
                  (SELECT q.top_bonus FROM plan_top q WHERE q.city_id = s.city_id)) AS confirmed_bonus
  FROM summary s) c
  ON c.city_id = p.city_id AND c.iso_year = p.iso_year AND c.iso_week = p.iso_week
 AND c.driver_ext_id IS NOT DISTINCT FROM p.driver_ext_id
"""
)


def _prefixed(sql: str, prefix: str) -> str:
    """The shared definitions with every CTE renamed `<prefix><name>`, so two versions of
    them can live in one statement. Only definitions and FROM/JOIN references are renamed
    (some CTE names are also column names)."""
    names = re.findall(r"(?:^|WITH\s+|,\s*\n)(\w+) AS \(", sql, flags=re.MULTILINE)
    for name in set(names):
        sql = re.sub(rf"(?m)(^|WITH\s+|,\s*\n)({name}) AS \(", rf"\g<1>{prefix}\g<2> AS (", sql)
        # A reference without an alias of its own keeps the old name as its alias.
        sql = re.sub(
            rf"\b(FROM|JOIN)(\s+){name}\b(?=\s*(?:ON|WHERE|GROUP|UNION|\)|$))",
            rf"\g<1>\g<2>{prefix}{name} {name}",
            sql,
            flags=re.MULTILINE,
        )
        sql = re.sub(rf"\b(FROM|JOIN)(\s+){name}\b(?! {name}\b)", rf"\g<1>\g<2>{prefix}{name}", sql)
    return sql


SUMMARY_CHANGES_SINCE_SQL = (
    _REPORT_BASE.rstrip()
    + ",\n"
    + _prefixed(_REPORT_BASE_AS_OF, "old_").replace("\nWITH ", "\n", 1).rstrip()
    + """
SELECT coalesce(n.city_id, o.city_id) AS city_id, coalesce(n.iso_year, o.iso_year) AS iso_year,
       coalesce(n.iso_week, o.iso_week) AS iso_week,
       CASE WHEN n.city_id IS NULL THEN o.driver_ext_id ELSE n.driver_ext_id END AS driver_ext_id,
       CASE WHEN o.city_id IS NULL THEN 'added' WHEN n.city_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CAST(o.bonus_awarded AS BIGINT) AS old_bonus, CAST(n.bonus_awarded AS BIGINT) AS new_bonus,
       CAST(o.bonus_awarded - o.net_bonus AS BIGINT) AS old_clawback,
       CAST(n.bonus_awarded - n.net_bonus AS BIGINT) AS new_clawback,
       CAST(o.flagged_trips AS BIGINT) AS old_flagged, CAST(n.flagged_trips AS BIGINT) AS new_flagged
FROM paid n
FULL JOIN old_paid o
  ON n.city_id = o.city_id AND n.iso_year = o.iso_year AND n.iso_week = o.iso_week
 AND n.driver_ext_id IS NOT DISTINCT FROM o.driver_ext_id
WHERE o.city_id IS NULL OR n.city_id IS NULL
   OR (n.driver_id, n.successful_trips, n.flagged_trips, n.verified_trips, n.confirmed_fraud_trips, n.net_trips,
       n.bonus_awarded, n.net_bonus)
      IS DISTINCT FROM
      (o.driver_id, o.successful_trips, o.flagged_trips, o.verified_trips, o.confirmed_fraud_trips, o.net_trips,
       o.bonus_awarded, o.net_bonus)
"""
)
