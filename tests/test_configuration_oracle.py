"""Configuration queries agree with their reference SQL."""

from __future__ import annotations

import pytest

from bonusguard.plans import configuration, configuration_sql
from compare import assert_same_rows

CASES = [
    ("bonus_plan_tiers", configuration_sql.BONUS_PLAN_TIERS_SQL),
    ("min_bonus_threshold", configuration_sql.MIN_BONUS_THRESHOLD_SQL),
    ("bonus_ladder_bands", configuration_sql.BONUS_LADDER_BANDS_SQL),
    ("report_runs", configuration_sql.REPORT_RUNS_SQL),
    ("rejected_report_requests", configuration_sql.REJECTED_REPORT_REQUESTS_SQL),
    ("default_report_period", configuration_sql.DEFAULT_REPORT_PERIOD_SQL),
    ("iso_week_calendar", configuration_sql.ISO_WEEK_CALENDAR_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, folder, name, sql):
    source_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(configuration, name)(spark, source_dir), sql, source_dir)
