"""Physical plans stay on the JVM and avoid joins that grow quadratically."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from bonusguard.operators.reports import FraudReport
from bonusguard.plans import configuration, estimates, history, quality, reports
from bonusguard.sources.tables import Tables

BATCH_QUERIES = [
    (module, name)
    for module, names in [
        (
            reports,
            [
                "fraud_summary",
                "fraud_detail",
                "clawback_evidence",
                "review_chain",
                "city_week_totals",
                "tier_transitions",
                "driver_week_history",
                "clawback_ledger",
                "top_clawback_drivers",
                "repeat_confirmed_drivers",
                "trip_driver_lookup",
            ],
        ),
        (configuration, ["report_runs", "rejected_report_requests", "bonus_ladder_bands", "iso_week_calendar"]),
        (
            quality,
            [
                "input_quality_report",
                "flag_driver_mismatch",
                "orphan_flags",
                "ext_id_sharing",
                "counter_corrections",
                "counter_trip_reconciliation",
                "flag_rate_by_city_week",
                "review_funnel",
                "review_backlog",
                "verdict_reversals",
            ],
        ),
        (estimates, ["approx_active_drivers", "counter_quantiles", "review_latency_quantiles", "heavy_trip_drivers"]),
        (history, ["summary_changes_since"]),
    ]
    for name in names
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", BATCH_QUERIES, ids=[n for _, n in BATCH_QUERIES])
def test_no_python_evaluation_or_quadratic_joins(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    assert not [op for op in FORBIDDEN if op in plan]


def test_scans_read_only_the_needed_columns(spark, sf001):
    plan = reports.fraud_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # The trips scan reads two of its five columns.
    trips_scans = [line for line in plan.splitlines() if "trips.parquet" in line]
    assert trips_scans and all("status" not in line and "created_ts" not in line for line in trips_scans)


def test_load_time_cutoff_reaches_the_scans(spark, sf001):
    df = history.summary_as_of(spark, sf001, dt.datetime(2026, 12, 1))
    pushed = [line for line in _plan(df).splitlines() if "PushedFilters" in line]
    assert any("flagged_ts" in line for line in pushed)
    assert any("created_ts" in line for line in pushed)


@pytest.mark.parametrize("one_run", [False, True])
def test_run_list_is_sent_to_the_flags(spark, sf01, one_run):
    """With a broadcast limit below the size of the flags, they still aren't shuffled."""
    t = Tables.from_dir(spark, sf01)
    runs = FraudReport(t).runs.limit(1) if one_run else None
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", os.path.getsize(f"{sf01}/fraud_orders.parquet") // 2)
    try:
        plan = _plan(FraudReport(t, runs).period_flags)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_top_k_per_run_is_trimmed_before_the_shuffle(spark, sf001):
    plan = _plan(reports.top_clawback_drivers(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2  # a partial limit before the exchange, a final one after


def test_latest_per_key_is_an_aggregate_not_a_window(spark, sf001):
    for df in (reports.latest_snapshot(spark, sf001), reports.latest_resolution(spark, sf001)):
        plan = _plan(df)
        assert "Window" not in plan and "Aggregate" in plan


def test_flag_rate_keeps_no_hash_table_of_all_trips(spark, sf001):
    plan = _plan(quality.flag_rate_by_city_week(spark, sf001))
    grouped = [line for line in plan.splitlines() if "HashAggregate(keys=[id#" in line]
    assert grouped and not any("city_id" in line for line in grouped)  # only the flags' ids
