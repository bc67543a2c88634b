"""A second hand-built week: ties, NULLs, ids beyond 64 bits, negative net trips and
unusable plans. All rows are made up for the test.

Run: city 7, ISO week 10 of 2026 (Monday 2026-03-02 to Sunday 2026-03-08), plan
100/500/300 and 50/300/0, so the ladder pays 0 below 50, 300 from 50 and 500 from 100.
City 8 repeats a threshold and city 9 holds a placeholder plan: neither forms a run.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from bonusguard.operators.flags import driver_flag_counts
from bonusguard.operators.reports import FraudReport
from bonusguard.sources.schemas import INPUT_SCHEMAS
from bonusguard.sources.tables import Tables

BIG = 18000000000000000600
LOADED = dt.datetime(2026, 3, 10)


def _ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


COUNTERS = [
    # driver, ext, counter, update_ts, week, year, city
    (21, "K", 120, "2026-03-07 10:00:00", 10, 2026, 7),
    (21, "K", 110, "2026-03-07 10:00:00", 10, 2026, 7),  # same time, lower counter loses
    (22, None, 80, "2026-03-06 09:00:00", 10, 2026, 7),  # NULL external ids form one group
    (23, None, 90, None, 10, 2026, 7),  # NULL time ranks below every time
    (BIG, "BIG", 51, "2026-03-08 23:00:00", 10, 2026, 7),
    (24, "N", 52, "2026-03-20 08:00:00", 10, 2026, 7),  # written after the week: still counts
    (25, "Z", None, "2026-03-05 08:00:00", 10, 2026, 7),  # no counter, no row
    (27, "NEG", 51, "2026-03-08 12:00:00", 10, 2026, 7),
    (26, "P", 200, "2026-03-08 12:00:00", 10, 2026, 8),  # city with an unusable plan
    (28, "Q", 200, "2026-03-08 12:00:00", 10, 2026, 9),  # city with a placeholder plan
]

FLAGS = [
    (1001, "21", 20260303, 7, "VERIFIED"),
    (1002, " 21 ", 20260304, 7, "NEW"),
    (1003, "0018000000000000000600", 20260305, 7, "VERIFIED"),  # digits equal in value, 22 characters
    (1004, "18000000000000000600", 20260305, 7, "verified"),  # lower case is not VERIFIED
    (1005, "24", 20260306, 7, "VERIFIED"),
    (1005, "24", 20260306, 7, "VERIFIED"),  # exact copy counts again
    (1006, "24", 20260306, 7, "NEW"),
    (1008, "21", 20260305, None, "VERIFIED"),  # no city
    (1009, "21", 20260309, 7, "VERIFIED"),  # next Monday
    (1010, "2 1", 20260305, 7, "VERIFIED"),  # inner space: no driver
] + [(2000 + i, "27", 20260304, 7, "NEW") for i in range(60)]  # more flags than trips

PLANS = [
    (7, [(100, 500, 300), (50, 300, 0)]),
    (8, [(100, 500, 300), (100, 300, 0)]),
    (9, [(None, None, None)]),
]

EXPECTED = {
    # ext: (driver, successful, flagged, verified, confirmed, net, bonus, clawback)
    "K": (21, 120, 2, 1, 1, 118, 500, 0),
    None: (22, 80, 0, 0, 0, 80, 300, 0),
    "BIG": (BIG, 51, 2, 1, 0, 49, 300, 300),
    "N": (24, 52, 3, 2, 0, 49, 300, 300),
    "NEG": (27, 51, 60, 0, 0, -9, 300, 300),
}


@pytest.fixture(scope="module")
def tables(spark):
    s = INPUT_SCHEMAS
    frames = {
        "counter_history": spark.createDataFrame(
            [(Decimal(d), e, c, _ts(u), w, y, city) for d, e, c, u, w, y, city in COUNTERS], s["counter_history"]
        ),
        "fraud_orders": spark.createDataFrame([(*f, LOADED) for f in FLAGS], s["fraud_orders"]),
        "trips": spark.createDataFrame([(1001, Decimal(21), 7, LOADED, "complete")], s["trips"]),
        "fraud_verifies": spark.createDataFrame([(501, 1001, LOADED)], s["fraud_verifies"]),
        "fraud_resolutions": spark.createDataFrame([(1, 9001, 501, "YES", LOADED)], s["fraud_resolutions"]),
        "bonus_plans": spark.createDataFrame(PLANS, s["bonus_plans"]),
    }
    return Tables.from_frames(spark, **frames)


def test_summary_edge_cases(tables):
    rows = FraudReport(tables).summary.collect()
    assert {(r.city_id, r.iso_year, r.iso_week) for r in rows} == {(7, 2026, 10)}
    got = {r.driver_ext_id: tuple(int(v) for v in tuple(r)[4:]) for r in rows}
    assert got == EXPECTED


def test_per_driver_counts_take_only_one_to_twenty_digits(tables):
    report = FraudReport(tables)
    counts = {int(r.driver_id): (r.flagged, r.verified) for r in driver_flag_counts(report.period_flags).collect()}
    assert counts[BIG] == (1, 0)
    assert counts[21] == (2, 1) and counts[24] == (3, 2) and counts[27] == (60, 0)


def test_only_usable_plans_form_runs(tables):
    runs = {(r.city_id, r.iso_year, r.iso_week) for r in FraudReport(tables).runs.collect()}
    assert runs == {(7, 2026, 10)}
