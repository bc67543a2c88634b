"""The weekly report on a hand-written week whose every row is an edge case."""

from __future__ import annotations

from bonusguard.operators.reports import FraudReport
from fixtures import EXPECTED_EVIDENCE, EXPECTED_SUMMARY, golden_tables


def _ints(row):
    return tuple(int(v) if hasattr(v, "to_integral_value") else v for v in row)


RUN = "city_id = 1 AND iso_year = 2024 AND iso_week = 2"


def test_summary_matches_hand_computed_rows(spark):
    report = FraudReport(golden_tables(spark))
    got = sorted(_ints(tuple(r)[3:]) for r in report.summary.filter(RUN).collect())
    assert got == sorted(EXPECTED_SUMMARY)


def test_other_runs_hold_only_their_own_snapshots(spark):
    report = FraudReport(golden_tables(spark))
    others = {(r.iso_year, r.iso_week, r.driver_ext_id) for r in report.summary.filter(f"NOT ({RUN})").collect()}
    assert others == {(2024, 3, "H"), (2023, 2, "J")}


def test_evidence_lists_uncleared_trips_of_clawback_drivers_only(spark):
    report = FraudReport(golden_tables(spark))
    got = [_ints(tuple(r)[3:]) for r in report.evidence.filter(RUN).collect()]
    assert sorted(got, key=lambda r: (r[1], r[2])) == sorted(EXPECTED_EVIDENCE, key=lambda r: (r[1], r[2]))


def test_detail_is_not_restricted_to_clawback_drivers(spark):
    report = FraudReport(golden_tables(spark))
    orders = {r.order_id for r in report.detail.filter(RUN).collect()}
    # 501 is confirmed YES (listed), 801 is the trip of driver 8, 901 of driver 0.
    assert {101, 103, 201, 301, 501, 801, 901} == orders


def test_other_weeks_cities_and_years_form_their_own_runs(spark):
    report = FraudReport(golden_tables(spark))
    runs = {(r.city_id, r.iso_year, r.iso_week) for r in report.runs.collect()}
    # City 2 has no plan; the other weeks of city 1 are runs of their own.
    assert runs == {(1, 2024, 2), (1, 2024, 3), (1, 2023, 2)}


def test_a_missing_input_column_fails_loudly(spark, tmp_path):
    from bonusguard.sources.tables import Tables

    # A made-up cities table lacking its report_key column.
    spark.createDataFrame([(1, "North")], "city_id int, city_name string").write.parquet(str(tmp_path / "cities.parquet"))
    import pytest

    with pytest.raises(ValueError, match="report_key"):
        Tables.from_dir(spark, str(tmp_path)).cities
