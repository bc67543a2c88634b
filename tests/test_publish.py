"""Publishing jobs write exactly what the queries compute, and reruns change nothing."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from bonusguard.operators import runs as run_ops
from bonusguard.operators.reports import FraudReport
from bonusguard.plans import history, publish, reports
from bonusguard.sources.tables import Tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_weekly_report_writes_summary_and_evidence_of_requested_runs(spark, sf001):
    targets = publish.ReportTargets.under(tempfile.mkdtemp(prefix="reports-"))
    written = publish.weekly_fraud_report(spark, sf001, targets)
    t = Tables.from_dir(spark, sf001)
    runs = run_ops.report_runs(t.report_requests, t.cities, t.bonus_plans)
    report = FraudReport(t, runs)
    assert _same(written, report.summary)
    assert _same(publish.detail_table(spark, targets.detail).read(), report.evidence)
    rejected = spark.read.parquet(targets.rejected)
    assert rejected.count() + runs.agg({"requests": "sum"}).first()[0] == t.report_requests.count()

    before = sorted(map(tuple, written.collect()), key=str)
    again = publish.weekly_fraud_report(spark, sf001, targets)
    assert sorted(map(tuple, again.collect()), key=str) == before


def test_rejected_list_holds_what_is_rejected_now(spark, tmp_path):
    from bonusguard.sources.schemas import INPUT_SCHEMAS
    from fixtures import golden_tables, ts

    # Made-up requests: city 2 has no plan at first, "North" is no id, 2024 has no week 53.
    asked = [(1, "1", 2, 2024, ts("2024-02-01 09:00:00")), (2, "2", 2, 2024, None), (3, "North", 2, 2024, None), (4, "1", 53, 2024, None)]
    t = golden_tables(spark)
    for name, schema in INPUT_SCHEMAS.items():
        frame = spark.createDataFrame(asked, schema) if name == "report_requests" else t.table(name)
        frame.write.parquet(str(tmp_path / f"{name}.parquet"))
    targets = publish.ReportTargets.under(str(tmp_path / "out"))

    def rejected(source):
        publish.weekly_fraud_report(spark, str(source), targets)
        return sorted((r.request_id, r.reason) for r in publish.rejected_table(spark, targets.rejected).read().collect())

    first = [(2, "no_valid_plan"), (3, "unknown_city"), (4, "invalid_week")]
    assert rejected(tmp_path) == first and rejected(tmp_path) == first
    # City 2 gets a plan: its request leaves the list and becomes a run.
    later = tmp_path / "later"
    for name in INPUT_SCHEMAS:
        if name != "bonus_plans":
            spark.read.parquet(str(tmp_path / f"{name}.parquet")).write.parquet(str(later / f"{name}.parquet"))
    plans = t.bonus_plans.unionByName(t.bonus_plans.withColumn("city_id", F.lit(2)))
    plans.write.parquet(str(later / "bonus_plans.parquet"))
    assert rejected(later) == first[1:]
    assert publish.summary_table(spark, targets.summary).read().filter("city_id = 2").count() == 1


def test_summary_as_of_after_every_load_equals_the_summary(spark, sf001):
    late = history.summary_as_of(spark, sf001, dt.datetime(2100, 1, 1))
    assert _same(late, reports.fraud_summary(spark, sf001))
    assert history.summary_changes_since(spark, sf001, dt.datetime(2100, 1, 1)).count() == 0


def test_later_cutoff_never_adds_late_runs(spark, sf001):
    early = {tuple(r)[:3] for r in publish.late_arrival_runs(spark, sf001, dt.datetime(2026, 12, 1)).collect()}
    later = {tuple(r)[:3] for r in publish.late_arrival_runs(spark, sf001, dt.datetime(2027, 1, 11)).collect()}
    assert later <= early


def test_incremental_refresh_records_cutoff_and_resumes(spark, sf001):
    folder = tempfile.mkdtemp(prefix="refresh-")
    targets = publish.ReportTargets.under(folder)
    first = publish.incremental_report_refresh(spark, sf001, targets=targets)
    t = Tables.from_dir(spark, sf001)
    runs = run_ops.report_runs(t.report_requests, t.cities, t.bonus_plans)
    touched = publish.late_arrival_runs_of(t, publish.default_cutoff(t))
    expected = FraudReport(t, runs.join(touched, ["city_id", "iso_year", "iso_week"], "left_semi")).summary
    assert _same(first, expected)
    # Nothing was loaded after the recorded cutoff, so a second refresh has no runs.
    assert publish.incremental_report_refresh(spark, sf001, targets=targets).count() == 0


def test_rejected_entry_request_writes_nothing(spark, sf001):
    folder = tempfile.mkdtemp(prefix="entry-")
    targets = publish.ReportTargets.under(folder)
    for city in ("Ashford Vale", None):
        out = publish.city_week_report_entry(spark, sf001, city=city, as_of=dt.date(2026, 11, 2), targets=targets)
        assert out.count() == 0
    import os

    assert not os.path.exists(targets.summary)


def test_jobs_run_on_empty_inputs(spark, tmp_path):
    from bonusguard.sources.schemas import INPUT_SCHEMAS

    # Every input present but empty.
    for name, schema in INPUT_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    source = str(tmp_path)
    targets = publish.ReportTargets.under(str(tmp_path / "out"))
    assert publish.weekly_fraud_report(spark, source, targets).count() == 0
    assert publish.incremental_report_refresh(spark, source, targets=targets).count() == 0
    assert publish.late_arrival_runs(spark, source).count() == 0
    assert history.summary_changes_since(spark, source).count() == 0
    assert reports.fraud_summary(spark, source).count() == 0
