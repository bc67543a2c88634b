"""Review, intake and refresh queries against rows worked out by hand."""

from __future__ import annotations

from bonusguard.operators import flags, reviews, runs
from bonusguard.operators.reports import FraudReport
from bonusguard.plans.publish import late_arrival_runs_of
from bonusguard.sources.schemas import INPUT_SCHEMAS
from fixtures import golden_tables, ts


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_review_funnel(spark):
    t = golden_tables(spark)
    funnel = reviews.review_funnel(flags.flags_by_week(t.fraud_orders), FraudReport(t).review_status)
    # city, year, week; flags, trips, verified; reviewed, confirmed, cleared, pending
    assert rows(funnel) == [
        (1, 2024, 2, 9, 9, 6, 6, 3, 1, 3),
        (1, 2024, 3, 1, 1, 1, 0, 0, 0, 1),
        (2, 2024, 2, 1, 1, 1, 0, 0, 0, 1),
    ]


def test_late_arrivals(spark):
    t = golden_tables(spark)
    # city, year, week; late counters, flags, and sessions with verdicts (one verdict is a copy)
    assert rows(late_arrival_runs_of(t, ts("2024-01-19 00:00:00"))) == [
        (1, 2024, 2, 0, 9, 18),
        (1, 2024, 3, 1, 1, 0),
        (2, 2024, 2, 0, 1, 0),
    ]
    assert rows(late_arrival_runs_of(t, ts("2024-01-21 00:00:00"))) == []


def test_verdict_reversals(spark):
    assert rows(reviews.verdict_reversals(golden_tables(spark).fraud_resolutions)) == [
        (4, 2, 1, "YES", "NO", True),
        (5, 2, 2, "YES", "NO", False),
        (7, 2, 1, "NO", "YES", True),
    ]


def test_quarantine_names_the_first_failed_check(spark):
    # Made-up flags: id, driver text, date, city.
    flagged = [
        (1, "12a", 20240110, 1),
        (2, " 7 ", 20240110, 1),
        (3, None, 20240110, 1),
        (4, "7", 20240110, None),
        (4, "7", 20240110, None),
        (5, "7", 20240110, 99),
        (6, "7", 20240230, 1),
        (7, "x", None, None),
    ]
    frame = spark.createDataFrame([(*f, "NEW", None) for f in flagged], INPUT_SCHEMAS["fraud_orders"])
    held = flags.flag_quarantine(frame, golden_tables(spark).cities).select("id", "reason")
    assert rows(held) == [
        (1, "bad_driver_id"),
        (4, "no_city"),
        (4, "no_city"),
        (5, "unknown_city"),
        (6, "bad_date"),
        (7, "bad_driver_id"),
    ]


def test_requests_become_runs_or_reasons(spark):
    t = golden_tables(spark)
    asked = [
        (1, "1", 2, 2024, ts("2024-02-01 09:00:00")),
        (2, " 001 ", 2, 2024, ts("2024-02-02 09:00:00")),
        (3, "1", None, None, ts("2024-01-15 00:00:00")),
        (4, "1", None, None, ts("2024-01-07 23:59:59")),
        (5, "2", 2, 2024, ts("2024-02-01 09:00:00")),
        (6, "North", 2, 2024, ts("2024-02-01 09:00:00")),
        (7, "1", 53, 2024, ts("2024-02-01 09:00:00")),
        (8, "1", 2, None, ts("2024-02-01 09:00:00")),
        (9, None, 2, 2024, None),
    ]
    requests = spark.createDataFrame(asked, INPUT_SCHEMAS["report_requests"])
    accepted = runs.report_runs(requests, t.cities, t.bonus_plans).drop("label", "tiers")
    assert rows(accepted) == [
        (1, 2023, 52, 20231225, 20231231, 130, "North", "key-1", 1),
        (1, 2024, 2, 20240108, 20240114, 130, "North", "key-1", 3),
    ]
    rejected = runs.rejected_report_requests(requests, t.cities, t.bonus_plans).select("request_id", "reason")
    assert rows(rejected) == [
        (5, "no_valid_plan"),
        (6, "unknown_city"),
        (7, "invalid_week"),
        (8, "incomplete_period"),
        (9, "unknown_city"),
    ]
