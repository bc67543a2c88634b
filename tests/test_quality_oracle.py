"""Data quality, identity and review-process queries agree with their reference SQL."""

from __future__ import annotations

import pytest

from bonusguard.plans import quality, quality_sql
from compare import assert_same_rows

CASES = [
    ("flag_driver_normalization", quality_sql.FLAG_DRIVER_NORMALIZATION_SQL),
    ("driver_id_spelling_variants", quality_sql.DRIVER_ID_SPELLING_VARIANTS_SQL),
    ("flag_quarantine", quality_sql.FLAG_QUARANTINE_SQL),
    ("flag_driver_mismatch", quality_sql.FLAG_DRIVER_MISMATCH_SQL),
    ("orphan_flags", quality_sql.ORPHAN_FLAGS_SQL),
    ("input_quality_report", quality_sql.INPUT_QUALITY_REPORT_SQL),
    ("ext_id_sharing", quality_sql.EXT_ID_SHARING_SQL),
    ("ext_id_disagreement", quality_sql.EXT_ID_DISAGREEMENT_SQL),
    ("counter_corrections", quality_sql.COUNTER_CORRECTIONS_SQL),
    ("late_counter_updates", quality_sql.LATE_COUNTER_UPDATES_SQL),
    ("counter_trip_reconciliation", quality_sql.COUNTER_TRIP_RECONCILIATION_SQL),
    ("flag_rate_by_city_week", quality_sql.FLAG_RATE_BY_CITY_WEEK_SQL),
    ("review_funnel", quality_sql.REVIEW_FUNNEL_SQL),
    ("review_backlog", quality_sql.REVIEW_BACKLOG_SQL),
    ("verdict_reversals", quality_sql.VERDICT_REVERSALS_SQL),
    ("unresolved_patterns", quality_sql.UNRESOLVED_PATTERNS_SQL),
    ("linked_driver_accounts", quality_sql.LINKED_DRIVER_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, folder, name, sql):
    source_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(quality, name)(spark, source_dir), sql, source_dir)
