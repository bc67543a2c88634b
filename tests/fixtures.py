"""A small hand-written week of data exercising the report's edge cases.

All rows are made up for the tests. One run: city 1, ISO week 2 of 2024 (Monday
2024-01-08 to Sunday 2024-01-14), with the three-tier plan 180/800/600, 160/600/400,
130/400/0.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from bonusguard.sources.schemas import INPUT_SCHEMAS
from bonusguard.sources.tables import Tables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(n) -> Decimal | None:
    return None if n is None else Decimal(n)


COUNTERS = [
    # driver, ext, counter, update_ts, week, year, city
    (1, "A", 170, "2024-01-13 10:00:00", 2, 2024, 1),  # superseded
    (1, "A", 181, "2024-01-14 10:00:00", 2, 2024, 1),  # latest
    (2, "B", 160, "2024-01-13 10:00:00", 2, 2024, 1),  # latest qualifying snapshot wins
    (2, "B", 120, "2024-01-14 10:00:00", 2, 2024, 1),  # newer, but under the minimum
    (3, "C", 130, "2024-01-14 10:00:00", 2, 2024, 1),  # exactly the minimum
    (4, "D", 129, "2024-01-14 10:00:00", 2, 2024, 1),  # one short
    (5, "E", 181, "2024-01-14 10:00:00", 2, 2024, 1),  # net lands on the top threshold
    (6, "F", 159, "2024-01-14 10:00:00", 2, 2024, 1),  # no flags
    (7, "G", 200, "2024-01-12 10:00:00", 2, 2024, 1),  # shares its external id and loses
    (8, "G", 140, "2024-01-14 10:00:00", 2, 2024, 1),  # shares its external id and wins
    (10, "H", 200, "2024-01-20 10:00:00", 3, 2024, 1),  # other week
    (11, "I", 200, "2024-01-14 10:00:00", 2, 2024, 2),  # other city (no plan)
    (12, "J", 200, "2023-01-14 10:00:00", 2, 2023, 1),  # other year
]

FLAGS = [
    # id, driver text, date, city, state
    (101, "1", 20240108, 1, "VERIFIED"),  # Monday is included
    (102, "1", 20240114, 1, "VERIFIED"),  # Sunday is included; cleared, yet deducted
    (103, "1", 20240110, 1, "VERIFIED"),  # reviewed in two sessions
    (104, "1", 20240115, 1, "VERIFIED"),  # next week
    (105, "1", 20240110, 2, "VERIFIED"),  # other city
    (201, "2", 20240109, 1, "NEW"),  # never reviewed, yet costs a tier
    (301, "3", 20240109, 1, "VERIFIED"),  # undecided
    (302, "003", 20240109, 1, "NEW"),  # second spelling of driver 3; no trip row
    (501, "5", 20240111, 1, "VERIFIED"),  # confirmed, but no clawback
    (801, "9", 20240111, 1, "VERIFIED"),  # the trip belongs to driver 8
    (901, None, 20240111, 1, "NEW"),  # the trip belongs to driver 0
]

TRIPS = [(101, 1), (102, 1), (103, 1), (104, 1), (105, 1), (201, 2), (301, 3), (501, 5), (601, 6), (801, 8), (901, 0)]

SESSIONS = [(1, 101), (2, 102), (3, 103), (4, 103), (5, 301), (6, 501), (7, 801)]

VERDICTS = [
    # id, pattern, session, resolution
    (1, 1, 1, "YES"),
    (1, 1, 1, "YES"),  # exact duplicate
    (2, 2, 1, "YES"),
    (3, 3, 1, "NO"),  # one NO does not clear the trip
    (4, 4, 2, "YES"),
    (5, 4, 2, "NO"),  # overturned in the same session: trip 102 cleared
    (6, 5, 3, "YES"),
    (7, 5, 4, "NO"),  # overturned in a later session: session 3 has no latest verdict
    (8, 6, 5, "UNSURE"),
    (9, 7, 6, "NO"),
    (10, 7, 6, "YES"),  # NO overturned to YES
    (11, 8, 7, "YES"),
]

DIRECTORY = [(1, "A"), (2, "B"), (5, "E"), (6, "F"), (8, "G")]  # driver 3 missing on purpose

PLAN = [(1, [(180, 800, 600), (160, 600, 400), (130, 400, 0)])]

EXPECTED_SUMMARY = [
    # ext, driver, successful, flagged, verified, confirmed, net, bonus, clawback
    ("A", 1, 181, 3, 3, 1, 178, 800, 200),
    ("B", 2, 160, 1, 0, 0, 159, 600, 200),
    ("C", 3, 130, 2, 1, 0, 128, 400, 400),
    ("E", 5, 181, 1, 1, 1, 180, 800, 0),
    ("F", 6, 159, 0, 0, 0, 159, 400, 0),
    ("G", 8, 140, 0, 0, 1, 140, 400, 0),
]

EXPECTED_EVIDENCE = [(None, 3, 301), ("B", 2, 201), ("A", 1, 101), ("A", 1, 103)]


def golden_tables(spark) -> Tables:
    s = INPUT_SCHEMAS
    t0 = ts("2024-01-20 00:00:00")
    frames = {
        "counter_history": spark.createDataFrame(
            [(d(a), b, c, ts(u), w, y, city) for a, b, c, u, w, y, city in COUNTERS], s["counter_history"]
        ),
        "fraud_orders": spark.createDataFrame([(*row, t0) for row in FLAGS], s["fraud_orders"]),
        "trips": spark.createDataFrame(
            [(i, d(drv), 1, ts("2024-01-10 12:00:00"), "complete") for i, drv in TRIPS], s["trips"]
        ),
        "fraud_verifies": spark.createDataFrame([(i, o, t0) for i, o in SESSIONS], s["fraud_verifies"]),
        "fraud_resolutions": spark.createDataFrame([(*row, t0) for row in VERDICTS], s["fraud_resolutions"]),
        "drivers": spark.createDataFrame([(d(i), e, 1, t0) for i, e in DIRECTORY], s["drivers"]),
        "bonus_plans": spark.createDataFrame(PLAN, s["bonus_plans"]),
        "cities": spark.createDataFrame([(1, "North", "key-1"), (2, "Central", None)], s["cities"]),
    }
    return Tables.from_frames(spark, **frames)
