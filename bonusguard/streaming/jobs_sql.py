"""Reference SQL (DuckDB dialect) for what the streaming jobs hold once every row has
arrived: the same tables the batch queries compute over the complete inputs."""

from __future__ import annotations

from bonusguard.plans import reports_sql

# Per city, ISO week of the flag date and valid driver: flag rows and VERIFIED rows.
FLAG_COUNTS_SQL = """
SELECT launch_region_id AS city_id, CAST(isoyear(d) AS INTEGER) AS iso_year, CAST(week(d) AS INTEGER) AS iso_week,
       CAST(trim(driver_id, ' ') AS DECIMAL(20,0)) AS driver_id,
       count(*) AS flagged, count(*) FILTER (WHERE state = 'VERIFIED') AS verified
FROM (SELECT *, try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS d FROM fraud_orders
      WHERE date BETWEEN 10000101 AND 99991231)
WHERE launch_region_id IS NOT NULL AND d IS NOT NULL
  AND regexp_full_match(trim(driver_id, ' '), '[0-9]{1,20}')
GROUP BY ALL
"""

# Per city, stored week and exact external id: the newest snapshot, no minimum applied.
COUNTER_LATEST_SQL = """
SELECT city_id, iso_year, iso_week, driver_ext_id, driver_id, successful_order_counter, update_ts FROM (
  SELECT launch_region_id AS city_id, year AS iso_year, week AS iso_week, driver_ext_id, driver_id,
         successful_order_counter, update_ts,
         row_number() OVER (PARTITION BY launch_region_id, year, week, driver_ext_id
                            ORDER BY update_ts DESC NULLS LAST, successful_order_counter DESC NULLS LAST,
                                     driver_id DESC) AS rn
  FROM counter_history)
WHERE rn = 1
"""

LATEST_VERDICTS_SQL = reports_sql.LATEST_RESOLUTION_SQL
CONFIRMED_COUNTS_SQL = reports_sql.CONFIRMED_FRAUD_COUNTS_SQL
WEEKLY_SUMMARY_SQL = reports_sql.FRAUD_SUMMARY_SQL
