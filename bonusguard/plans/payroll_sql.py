"""Reference SQL (DuckDB dialect) for the payroll, bonus plan and external id queries.

Written row by row, the plain way: plans are judged one at a time, intervals are compared in
pairs and trips are numbered over whole drivers.
"""

from __future__ import annotations

from bonusguard.plans.reports_sql import _REPORT_BASE as REPORT_BASE

_MONDAY = """make_date({y}, 1, 4) - INTERVAL (isodow(make_date({y}, 1, 4)) - 1) DAY + INTERVAL (7 * ({w} - 1)) DAY"""

# Every plan as if it were the only one of its city: version_id NULL is the current plan.
CITY_PLAN_IMPACT_SQL = f"""
WITH plans AS (
  SELECT CAST(NULL AS BIGINT) AS version_id, city_id, NULL AS from_year, NULL AS from_week, tiers FROM bonus_plans
  UNION ALL SELECT version_id, city_id, from_year, from_week, tiers FROM bonus_plan_versions),
numbered AS (SELECT row_number() OVER () AS plan, * FROM plans),
tiers AS (SELECT plan, unnest(tiers) AS t FROM numbered),
usable AS (
  SELECT plan, min(t.trips_needed) AS min_trips, arg_max(t.bonus, t.trips_needed) AS top_bonus FROM tiers GROUP BY plan
  HAVING bool_and(t IS NOT NULL AND t.trips_needed IS NOT NULL AND t.bonus IS NOT NULL AND t.previous_bonus IS NOT NULL)
     AND count(DISTINCT t.trips_needed) = count(*)),
valid AS (SELECT n.*, u.min_trips, u.top_bonus FROM numbered n JOIN usable u USING (plan)),
runs AS (
  SELECT *, CAST(strftime(monday, '%Y%m%d') AS INTEGER) AS date_from, CAST(strftime(monday + INTERVAL 6 DAY, '%Y%m%d') AS INTEGER) AS date_to
  FROM (SELECT DISTINCT launch_region_id AS city_id, year, week, {_MONDAY.format(y='year', w='week')} AS monday FROM counter_history)),
newest AS (
  SELECT v.plan, c.launch_region_id AS city_id, c.year, c.week, c.driver_ext_id, c.driver_id, c.successful_order_counter AS trips,
         row_number() OVER (PARTITION BY v.plan, c.year, c.week, c.driver_ext_id
                            ORDER BY c.update_ts DESC NULLS LAST, c.successful_order_counter DESC, c.driver_id DESC) AS rn
  FROM counter_history c JOIN valid v ON v.city_id = c.launch_region_id AND c.successful_order_counter >= v.min_trips),
counted AS (
  SELECT n.*, (SELECT count(*) FROM fraud_orders f JOIN runs r ON r.city_id = f.launch_region_id AND f.date BETWEEN r.date_from AND r.date_to
               WHERE r.city_id = n.city_id AND r.year = n.year AND r.week = n.week AND regexp_full_match(trim(f.driver_id, ' '), '[0-9]+')
                 AND coalesce(nullif(ltrim(trim(f.driver_id, ' '), '0'), ''), '0') = CAST(n.driver_id AS VARCHAR)) AS flags
  FROM newest n WHERE rn = 1),
paid AS (
  SELECT c.*,
         coalesce((SELECT arg_min(t.previous_bonus, t.trips_needed) FROM tiers x WHERE x.plan = c.plan AND t.trips_needed > c.trips), v.top_bonus) AS bonus,
         coalesce((SELECT arg_min(t.previous_bonus, t.trips_needed) FROM tiers x WHERE x.plan = c.plan AND t.trips_needed > c.trips - c.flags), v.top_bonus) AS kept
  FROM counted c JOIN valid v USING (plan)),
sums AS (SELECT plan, year, week, sum(bonus) AS bonus, sum(bonus - kept) AS clawback FROM paid GROUP BY ALL)
SELECT r.city_id, r.year AS iso_year, r.week AS iso_week, v.version_id,
       v.version_id IS NOT DISTINCT FROM (
         SELECT w.version_id FROM valid w
         WHERE w.city_id = r.city_id AND w.version_id IS NOT NULL AND (w.from_year, w.from_week) <= (r.year, r.week)
         ORDER BY w.from_year DESC, w.from_week DESC, w.version_id DESC LIMIT 1) AS in_force,
       CAST(CASE WHEN c.plan IS NOT NULL THEN coalesce(cs.bonus, 0) END AS BIGINT) AS current_bonus,
       CAST(coalesce(vs.bonus, 0) AS BIGINT) AS version_bonus,
       CAST(CASE WHEN c.plan IS NOT NULL THEN coalesce(cs.clawback, 0) END AS BIGINT) AS current_clawback,
       CAST(coalesce(vs.clawback, 0) AS BIGINT) AS version_clawback
FROM runs r
JOIN valid v ON v.city_id = r.city_id AND v.version_id IS NOT NULL
LEFT JOIN sums vs ON vs.plan = v.plan AND vs.year = r.year AND vs.week = r.week
LEFT JOIN valid c ON c.city_id = r.city_id AND c.version_id IS NULL
LEFT JOIN sums cs ON cs.plan = c.plan AND cs.year = r.year AND cs.week = r.week
"""

DRIVER_CLAWBACK_TREND_SQL = (
    REPORT_BASE.rstrip()
    + f""",
weekly AS (
  SELECT driver_id, iso_year, iso_week, {_MONDAY.format(y='iso_year', w='iso_week')} AS monday,
         sum(bonus_awarded) AS b, sum(bonus_awarded - net_bonus) AS c
  FROM paid GROUP BY ALL),
spans AS (
  SELECT w.driver_id, w.iso_year, w.iso_week, x.now_b, x.now_c, x.old_b, x.old_c
  FROM weekly w, LATERAL (
    SELECT sum(o.b) FILTER (WHERE age < 4) AS now_b, sum(o.c) FILTER (WHERE age < 4) AS now_c,
           sum(o.b) FILTER (WHERE age >= 4) AS old_b, sum(o.c) FILTER (WHERE age >= 4) AS old_c
    FROM (SELECT v.b, v.c, date_diff('day', v.monday, w.monday) / 7 AS age FROM weekly v WHERE v.driver_id = w.driver_id) o
    WHERE age BETWEEN 0 AND 7) x)
SELECT CAST(driver_id AS DECIMAL(20,0)) AS driver_id, iso_year, iso_week, CAST(now_b AS BIGINT) AS bonus, CAST(now_c AS BIGINT) AS clawback,
       now_c / nullif(now_b, 0) AS clawback_share, old_c / nullif(old_b, 0) AS previous_share,
       coalesce(now_c / nullif(now_b, 0) > old_c / nullif(old_b, 0), false) AS growing
FROM spans
"""
)

DRIVER_EXT_ID_HISTORY_SQL = """
WITH moments AS (SELECT id, created_ts, max(ext_id) AS ext_id FROM drivers GROUP BY id, created_ts),
starts AS (
  SELECT * FROM (
    SELECT *, lag(ext_id) OVER w AS before, row_number() OVER w AS n FROM moments WINDOW w AS (PARTITION BY id ORDER BY created_ts))
  WHERE n = 1 OR before IS DISTINCT FROM ext_id),
periods AS (SELECT id, ext_id, created_ts AS valid_from, lead(created_ts) OVER (PARTITION BY id ORDER BY created_ts) AS valid_to FROM starts)
SELECT id AS driver_id, ext_id, valid_from, valid_to,
       (SELECT count(DISTINCT q.id) FROM periods q
        WHERE q.id <> p.id AND q.ext_id = p.ext_id AND (p.valid_to IS NULL OR q.valid_from < p.valid_to)
          AND (q.valid_to IS NULL OR p.valid_from < q.valid_to)) AS shared_with
FROM periods p
"""

DRIVER_SETTLEMENT_SQL = (
    REPORT_BASE.rstrip()
    + """,
finals AS (
  SELECT * FROM (
    SELECT launch_region_id AS city_id, year AS iso_year, week AS iso_week, driver_id, successful_order_counter AS final_trips,
           row_number() OVER (PARTITION BY launch_region_id, year, week, driver_id
                              ORDER BY update_ts DESC NULLS LAST, successful_order_counter DESC) AS rn
    FROM counter_history
    WHERE successful_order_counter IS NOT NULL AND launch_region_id IN (SELECT city_id FROM valid_cities))
  WHERE rn = 1),
owed AS (
  SELECT f.*, coalesce(g.flagged, 0) AS flagged_trips,
         CASE WHEN f.final_trips < p.min_trips THEN 0
              ELSE coalesce((SELECT arg_min(t.previous_bonus, t.trips_needed) FROM tiers t
                             WHERE t.city_id = f.city_id AND t.trips_needed > f.final_trips - coalesce(g.flagged, 0)), p.top_bonus) END AS due
  FROM finals f JOIN plan_top p USING (city_id)
  LEFT JOIN flag_value_counts g ON g.city_id = f.city_id AND g.iso_year = f.iso_year AND g.iso_week = f.iso_week
        AND g.dkey = CAST(f.driver_id AS VARCHAR)),
reported AS (SELECT city_id, iso_year, iso_week, driver_id, count(*) AS n, sum(net_bonus) AS paid FROM paid GROUP BY ALL)
SELECT o.city_id, o.iso_year, o.iso_week, o.driver_id, o.final_trips, CAST(o.flagged_trips AS BIGINT) AS flagged_trips,
       coalesce(r.n, 0) AS report_rows, CAST(coalesce(r.paid, 0) AS BIGINT) AS paid, CAST(o.due AS BIGINT) AS due,
       CAST(coalesce(r.paid, 0) - o.due AS BIGINT) AS overpaid
FROM owed o LEFT JOIN reported r USING (city_id, iso_year, iso_week, driver_id)
WHERE r.n IS NOT NULL OR o.due <> 0
"""
)

REVIEW_WORKLIST_SQL = (
    REPORT_BASE.rstrip()
    + """,
waiting AS (
  SELECT r.city_id, r.iso_year, r.iso_week, f.id, f.flagged_ts, coalesce(nullif(ltrim(trim(f.driver_id, ' '), '0'), ''), '0') AS dkey
  FROM fraud_orders f JOIN run_bounds r ON f.launch_region_id = r.city_id AND f.date BETWEEN r.date_from AND r.date_to
  WHERE regexp_full_match(trim(f.driver_id, ' '), '[0-9]+') AND f.id NOT IN (SELECT order_id FROM fraud_verifies WHERE order_id IS NOT NULL)),
staked AS (
  SELECT p.*, u.n, coalesce((SELECT arg_min(t.previous_bonus, t.trips_needed) FROM tiers t
                             WHERE t.city_id = p.city_id AND t.trips_needed > p.net_trips + u.n), q.top_bonus) - p.net_bonus AS at_stake
  FROM paid p JOIN plan_top q USING (city_id)
  JOIN (SELECT city_id, iso_year, iso_week, dkey, count(*) AS n FROM waiting GROUP BY ALL) u
    ON u.city_id = p.city_id AND u.iso_year = p.iso_year AND u.iso_week = p.iso_week AND u.dkey = CAST(p.driver_id AS VARCHAR))
SELECT s.city_id, s.iso_year, s.iso_week, s.driver_ext_id, w.id AS order_id, CAST(s.driver_id AS DECIMAL(20,0)) AS driver_id,
       min(w.flagged_ts) AS first_flagged_ts, s.n AS unreviewed_flags, CAST(s.bonus_awarded - s.net_bonus AS BIGINT) AS clawback,
       CAST(s.at_stake AS BIGINT) AS at_stake
FROM staked s JOIN waiting w
  ON w.city_id = s.city_id AND w.iso_year = s.iso_year AND w.iso_week = s.iso_week AND w.dkey = CAST(s.driver_id AS VARCHAR)
WHERE s.at_stake > 0
GROUP BY ALL
"""
)

BONUS_DECIDING_TRIPS_SQL = (
    REPORT_BASE.rstrip()
    + """,
done AS (
  SELECT launch_region_id AS city_id, CAST(isoyear(created_ts) AS INTEGER) AS iso_year, CAST(week(created_ts) AS INTEGER) AS iso_week,
         driver_id, id, min(created_ts) AS done_at, id IN (SELECT id FROM fraud_orders) AS flagged
  FROM trips WHERE status = 'complete' AND driver_id IS NOT NULL GROUP BY ALL),
placed AS (
  SELECT d.*, row_number() OVER w AS n, count(*) FILTER (WHERE flagged) OVER w AS n_flagged
  FROM done d JOIN runs USING (city_id, iso_year, iso_week)
  WINDOW w AS (PARTITION BY city_id, iso_year, iso_week, driver_id ORDER BY done_at, id ROWS UNBOUNDED PRECEDING))
SELECT p.city_id, p.iso_year, p.iso_week, p.driver_id, t.trips_needed, p.id AS order_id, p.done_at AS reached_at,
       p.flagged AS order_flagged, p.n_flagged AS flagged_trips, c.id AS clean_order_id
FROM placed p JOIN tiers t ON t.city_id = p.city_id AND t.trips_needed = p.n
LEFT JOIN placed c ON c.city_id = p.city_id AND c.iso_year = p.iso_year AND c.iso_week = p.iso_week AND c.driver_id = p.driver_id
      AND NOT c.flagged AND c.n - c.n_flagged = t.trips_needed
"""
)

# The default choice: drivers with confirmed fraud in two or more runs.
CHOSEN_DRIVER_DETAIL_SQL = (
    REPORT_BASE
    + """
SELECT DISTINCT f.launch_region_id AS city_id, d.ext_id AS driver_ext_id, t.driver_id, f.id AS order_id
FROM fraud_orders f JOIN trips t ON t.id = f.id
LEFT JOIN fraud_verifies v ON v.order_id = f.id LEFT JOIN lr ON lr.session_id = v.id LEFT JOIN drivers d ON d.id = t.driver_id
WHERE f.launch_region_id IS NOT NULL AND (lr.resolution IS NULL OR lr.resolution <> 'NO')
  AND t.driver_id IN (SELECT driver_id FROM confirmed WHERE driver_id IS NOT NULL GROUP BY driver_id HAVING count(*) >= 2)
"""
)
