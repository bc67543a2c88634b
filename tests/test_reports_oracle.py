"""The weekly report queries agree with their reference SQL on the test tables."""

from __future__ import annotations

import pytest

from bonusguard.plans import reports, reports_sql
from compare import assert_same_rows

CASES = [
    ("fraud_summary", reports_sql.FRAUD_SUMMARY_SQL),
    ("fraud_detail", reports_sql.FRAUD_DETAIL_SQL),
    ("clawback_evidence", reports_sql.CLAWBACK_EVIDENCE_SQL),
    ("clawback_drivers", reports_sql.CLAWBACK_DRIVERS_SQL),
    ("confirmed_fraud_counts", reports_sql.CONFIRMED_FRAUD_COUNTS_SQL),
    ("confirmed_fraud_trips", reports_sql.CONFIRMED_FRAUD_TRIPS_SQL),
    ("latest_resolution", reports_sql.LATEST_RESOLUTION_SQL),
    ("latest_snapshot", reports_sql.LATEST_SNAPSHOT_SQL),
    ("eligible_snapshots", reports_sql.ELIGIBLE_SNAPSHOTS_SQL),
    ("period_flags", reports_sql.PERIOD_FLAGS_SQL),
    ("driver_flag_counts", reports_sql.DRIVER_FLAG_COUNTS_SQL),
    ("review_chain", reports_sql.REVIEW_CHAIN_SQL),
    ("distinct_resolutions", reports_sql.DISTINCT_RESOLUTIONS_SQL),
    ("trip_driver_lookup", reports_sql.TRIP_DRIVER_LOOKUP_SQL),
    ("city_week_totals", reports_sql.CITY_WEEK_TOTALS_SQL),
    ("tier_transitions", reports_sql.TIER_TRANSITIONS_SQL),
    ("driver_week_history", reports_sql.DRIVER_WEEK_HISTORY_SQL),
    ("clawback_ledger", reports_sql.CLAWBACK_LEDGER_SQL),
    ("top_clawback_drivers", reports_sql.TOP_CLAWBACK_DRIVERS_SQL),
    ("repeat_confirmed_drivers", reports_sql.REPEAT_CONFIRMED_DRIVERS_SQL),
    ("clawback_confirmed_only", reports_sql.CLAWBACK_CONFIRMED_ONLY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, folder, name, sql):
    source_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(reports, name)(spark, source_dir), sql, source_dir)


PUBLISHED = [
    ("weekly_fraud_report", reports_sql.WEEKLY_FRAUD_REPORT_SQL),
    ("summary_table_write", reports_sql.SUMMARY_TABLE_WRITE_SQL),
    ("detail_table_write", reports_sql.DETAIL_TABLE_WRITE_SQL),
]


@pytest.mark.parametrize("name,sql", PUBLISHED, ids=[c[0] for c in PUBLISHED])
def test_published_tables_match_reference_sql(spark, odd, name, sql):
    from bonusguard.plans import publish

    assert_same_rows(getattr(publish, name)(spark, odd), sql, odd)


MORE = [
    ("summary_as_of", "history", reports_sql.SUMMARY_AS_OF_SQL),
    ("summary_changes_since", "history", reports_sql.SUMMARY_CHANGES_SINCE_SQL),
    ("late_arrival_runs", "publish", reports_sql.LATE_ARRIVAL_RUNS_SQL),
    ("incremental_report_refresh", "publish", reports_sql.INCREMENTAL_REPORT_REFRESH_SQL),
    ("latest_request_entry", "publish", reports_sql.CITY_WEEK_REPORT_ENTRY_SQL),
]


@pytest.mark.parametrize("name,module,sql", MORE, ids=[c[0] for c in MORE])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cutoff_and_entry_queries_match_reference_sql(spark, request, folder, name, module, sql):
    import importlib

    source_dir = request.getfixturevalue(folder)
    query = getattr(importlib.import_module(f"bonusguard.plans.{module}"), name)
    assert_same_rows(query(spark, source_dir), sql, source_dir)
