"""Estimates stay within their error bounds of brute-force exact answers."""

from __future__ import annotations

import math

import pytest

from bonusguard.plans import estimates
from compare import duck_rows

EXACT_ACTIVE = """
SELECT launch_region_id, CAST(isoyear(created_ts) AS INT), CAST(week(created_ts) AS INT),
       count(DISTINCT driver_id), count(*)
FROM trips WHERE status = 'complete' AND driver_id IS NOT NULL AND launch_region_id IS NOT NULL
GROUP BY ALL
"""

EXACT_FLAGGED = """
SELECT launch_region_id, CAST(isoyear(d) AS INT), CAST(week(d) AS INT),
       count(DISTINCT CAST(trim(driver_id, ' ') AS DECIMAL(20,0))), count(*)
FROM (SELECT *, try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS d FROM fraud_orders)
WHERE launch_region_id IS NOT NULL AND d IS NOT NULL AND date BETWEEN 10000101 AND 99991231
  AND regexp_full_match(trim(driver_id, ' '), '[0-9]{1,20}')
GROUP BY ALL
"""

LATEST_COUNTERS = """
SELECT launch_region_id, year, week,
       list(c ORDER BY c) AS values
FROM (
  SELECT driver_id, launch_region_id, year, week,
         first(successful_order_counter ORDER BY update_ts DESC NULLS LAST, successful_order_counter DESC) AS c
  FROM counter_history WHERE successful_order_counter IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_active_drivers_within_five_percent(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    got = {tuple(r)[:3]: (r.drivers_estimate, r.trips) for r in estimates.approx_active_drivers(spark, source_dir).collect()}
    _, exact = duck_rows(EXACT_ACTIVE, source_dir)
    assert set(got) == {tuple(r[:3]) for r in exact}
    for r in exact:
        estimate, trips = got[tuple(r[:3])]
        assert trips == r[4]
        assert abs(estimate - r[3]) <= 0.05 * r[3]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_flagged_drivers_within_five_percent(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    got = {tuple(r)[:3]: (r.drivers_estimate, r.flags) for r in estimates.approx_flagged_drivers(spark, source_dir).collect()}
    _, exact = duck_rows(EXACT_FLAGGED, source_dir)
    assert set(got) == {tuple(r[:3]) for r in exact}
    for r in exact:
        estimate, flags = got[tuple(r[:3])]
        assert flags == r[4]
        assert abs(estimate - r[3]) <= 0.05 * r[3]


def _rank_ok(values, value, q):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(rank - target) <= 0.01 * n + 1e-9 for rank in ranks)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_counter_quantiles_have_ranks_near_target(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    got = {tuple(r)[:3]: r for r in estimates.counter_quantiles(spark, source_dir).collect()}
    _, exact = duck_rows(LATEST_COUNTERS, source_dir)
    assert set(got) == {tuple(r[:3]) for r in exact}
    for key0, key1, key2, values in exact:
        row = got[(key0, key1, key2)]
        assert row.n == len(values)
        assert _rank_ok(values, row.p50, 0.5) and _rank_ok(values, row.p90, 0.9)


def test_heavy_drivers_include_the_fleet_account(spark, sf01):
    rows = estimates.heavy_trip_drivers(spark, sf01).collect()
    assert any(int(r.driver_id) == 1 for r in rows)
    assert all(r.share_estimate >= 0.01 for r in rows)


LATENCIES = """
WITH lat AS (
  SELECT f.id, epoch_us(min(v.started_ts)) / 3600000000.0 - epoch_us(min(f.flagged_ts)) / 3600000000.0 AS h
  FROM (SELECT id, min(flagged_ts) AS flagged_ts FROM fraud_orders GROUP BY id) f
  JOIN fraud_verifies v ON v.order_id = f.id GROUP BY f.id),
g AS (
  SELECT DISTINCT launch_region_id AS c, CAST(isoyear(d) AS INT) AS y, CAST(week(d) AS INT) AS w, id
  FROM (SELECT *, try_strptime(CAST(date AS VARCHAR), '%Y%m%d') AS d FROM fraud_orders)
  WHERE launch_region_id IS NOT NULL AND d IS NOT NULL AND date BETWEEN 10000101 AND 99991231)
SELECT c, y, w, list(h ORDER BY h) FROM g JOIN lat USING (id) GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_review_latency_quantiles_have_ranks_near_target(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    got = {tuple(r)[:3]: r for r in estimates.review_latency_quantiles(spark, source_dir).collect()}
    _, exact = duck_rows(LATENCIES, source_dir)
    assert set(got) == {tuple(r[:3]) for r in exact}
    for c, y, w, values in exact:
        row = got[(c, y, w)]
        assert row.n == len(values)
        rounded = [round(v, 6) for v in values]
        assert _rank_ok(rounded, round(row.p50_hours, 6), 0.5)
        assert _rank_ok(rounded, round(row.p90_hours, 6), 0.9)
