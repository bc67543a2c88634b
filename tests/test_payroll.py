"""Payroll, plan, identity and drift queries against reference SQL and direct computation."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bonusguard.operators.drivers import driver_ext_id_history
from bonusguard.operators.reports import FraudReport
from bonusguard.operators.trips import bonus_deciding_trips
from bonusguard.plans import history, payroll, payroll_sql, publish, quality, reports
from bonusguard.sources.schemas import INPUT_SCHEMAS
from bonusguard.sources.tables import Tables
from compare import assert_same_rows, normalized
from fixtures import d

CASES = [
    (payroll.city_plan_impact, payroll_sql.CITY_PLAN_IMPACT_SQL),
    (payroll.driver_settlement, payroll_sql.DRIVER_SETTLEMENT_SQL),
    (payroll.review_worklist, payroll_sql.REVIEW_WORKLIST_SQL),
    (payroll.bonus_deciding_trips, payroll_sql.BONUS_DECIDING_TRIPS_SQL),
    (reports.driver_clawback_trend, payroll_sql.DRIVER_CLAWBACK_TREND_SQL),
    (reports.chosen_driver_detail, payroll_sql.CHOSEN_DRIVER_DETAIL_SQL),
    (quality.driver_ext_id_history, payroll_sql.DRIVER_EXT_ID_HISTORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_query_matches_reference_sql(spark, request, folder, query, sql):
    source_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, source_dir), sql, source_dir)


def test_external_ids_change_hands(spark, tmp_path):
    # Made-up directory: a few ids wander between many drivers, who often take them up again.
    rng = random.Random(4)
    t0 = dt.datetime(2026, 1, 1)
    rows = [(d(rng.randint(1, 12)), rng.choice(["A", "B", "C", None]), 1, t0 + dt.timedelta(hours=rng.randint(0, 400))) for _ in range(300)]
    rows += rows[:20]
    table = spark.createDataFrame(rows, INPUT_SCHEMAS["drivers"])
    table.write.parquet(str(tmp_path / "drivers.parquet"))
    import duckdb

    found = duckdb.sql(payroll_sql.DRIVER_EXT_ID_HISTORY_SQL.replace("FROM drivers", f"FROM '{tmp_path}/drivers.parquet/*.parquet'")).fetchall()
    got = normalized(driver_ext_id_history(table).collect())
    assert got == normalized(found) and max(r[-1] for r in got) > 5
    periods = defaultdict(list)
    for driver, _, start, end, _ in got:
        periods[driver].append((start, end))
    for spans in periods.values():
        spans.sort(key=lambda s: s[0])
        assert [end for _, end in spans] == [*(start for start, _ in spans[1:]), None]


def test_adjustments_add_up_to_every_settlement(spark, odd):
    """Added up to any Monday, the adjustments give the report as it stood then."""
    paid = payroll.payroll_adjustments(spark, odd).cache()
    key = ["city_id", "iso_year", "iso_week", "driver_ext_id"]
    assert paid.filter("correction").count() > 0
    t = Tables.from_dir(spark, odd)
    for monday in (dt.datetime(2026, 11, 9), dt.datetime(2026, 12, 21), dt.datetime(2027, 1, 11), dt.datetime(2100, 1, 4)):
        then = FraudReport(history.tables_as_of(t, monday)).summary
        ended = F.expr("iso_year * 100 + iso_week") < monday.isocalendar().year * 100 + monday.isocalendar().week
        balance = then.filter(ended).select(*key, (F.col("bonus_awarded") - F.col("clawback")).alias("balance"))
        added = paid.filter(F.col("settled_at") <= F.lit(monday.isoformat(" ")).cast("timestamp_ntz")).groupBy(*key).agg(F.sum("adjustment").alias("balance"))
        assert normalized(balance.filter("balance != 0").collect()) == normalized(added.filter("balance != 0").collect())


def test_published_report_without_changes_has_no_drift(spark, sf001):
    targets = publish.ReportTargets.under(publish.new_work_dir(spark, "drift"))
    t = Tables.from_dir(spark, sf001)
    publish.publish_runs(t, FraudReport(t).runs, targets)
    assert history.published_report_check(spark, sf001, targets).count() == 0
    # Publish one summary row twice, and drop one run's detail.
    summary, detail = publish.summary_table(spark, targets.summary), publish.detail_table(spark, targets.detail)
    row = summary.read().orderBy("city_id", "iso_year", "iso_week", "driver_ext_id").limit(1)
    twice = spark.createDataFrame(row.collect(), row.schema)
    run = twice.select("city_id", "iso_year", "iso_week")
    rows = summary.read_runs(run).collect()
    summary.replace_runs(spark.createDataFrame([*rows, *twice.collect()], row.schema), run)
    gone = detail.read().groupBy("city_id", "iso_year", "iso_week").count().orderBy("city_id", "iso_year", "iso_week").first()
    detail.replace_runs(spark.createDataFrame([], detail.schema), spark.createDataFrame([gone[:3]], run.schema))
    before = summary.read().count()
    found = {tuple(r)[:3]: tuple(r)[3:7] for r in history.published_report_check(spark, sf001, targets).collect()}
    expected = defaultdict(lambda: [0, 0, 0, 0])
    expected[tuple(run.first())][1] += 1
    expected[gone[:3]][2] += gone[3]
    assert found == {k: tuple(v) for k, v in expected.items()} and summary.read().count() == before


def test_drift_since_the_cutoff_is_what_a_rerun_changes(spark, odd):
    drift = history.published_report_check(spark, odd).collect()
    changes = history.summary_changes_since(spark, odd).collect()
    for column, kinds in (("summary_missing", {"added", "changed"}), ("summary_stale", {"removed", "changed"})):
        assert sum(r[column] for r in drift) == sum(c.change in kinds for c in changes) > 0


def test_detail_of_chosen_drivers(spark, sf01):
    whole = reports.fraud_detail(spark, sf01).filter("driver_id is not null").cache()
    run = whole.groupBy("city_id", "iso_year", "iso_week").count().orderBy(F.desc("count"), "city_id").first()
    of_run = whole.filter(f"city_id = {run.city_id} and iso_year = {run.iso_year} and iso_week = {run.iso_week}")
    drivers = sorted({int(r.driver_id) for r in of_run.collect()})
    monday = dt.date.fromisocalendar(run.iso_year, run.iso_week, 1)
    span = [int((monday + dt.timedelta(days=n)).strftime("%Y%m%d")) for n in (0, 6)]
    for some in (drivers, drivers[:2], []):
        got = reports.chosen_driver_detail(spark, sf01, some, run.city_id, *span).collect()
        assert normalized(got) == normalized(of_run.filter(F.col("driver_id").isin(some)).drop("iso_year", "iso_week").collect())
        assert [r.driver_id for r in got] == sorted((r.driver_id for r in got), reverse=True)
    chosen = of_run.select("city_id", "iso_year", "iso_week", "driver_id").filter(F.col("driver_id").isin(drivers[:2]))
    assert reports.fraud_detail(spark, sf01, chosen).count() == of_run.filter(F.col("driver_id").isin(drivers[:2])).count() > 0
    assert reports.fraud_detail(spark, sf01, chosen.limit(0)).count() == 0


def test_trips_are_counted_over_hours(spark):
    # Made-up trips of one driver: two an hour, every third one flagged; the tiers need 1, 7 and 90.
    at = [dt.datetime(2026, 10, 5) + dt.timedelta(minutes=30 * i) for i in range(40)]
    rows = [(i, d(5), 1, t, "complete") for i, t in enumerate(at)] * 2 + [(99, d(5), 1, at[0], "no_driver")]
    trips = spark.createDataFrame(rows, INPUT_SCHEMAS["trips"])
    flags = spark.createDataFrame([(i, "5", 20261005, 1, "NEW", None) for i in range(0, 40, 3)], INPUT_SCHEMAS["fraud_orders"])
    tier = "trips_needed bigint, bonus bigint, previous_bonus bigint"
    runs = spark.createDataFrame([(1, 2026, 41, [(90, 9, 7), (1, 1, 0), (7, 7, 1)])], f"city_id int, iso_year int, iso_week int, tiers array<struct<{tier}>>")
    found = sorted(tuple(r)[4:] for r in bonus_deciding_trips(trips, flags, runs).collect())
    assert found == [(1, 0, at[0], True, 1, 1), (7, 6, at[6], True, 3, 10)]


def test_trips_deciding_a_bonus_equal_a_plain_count(spark):
    # Made-up trips of three drivers and of none, with copies, equal times, ids that two drivers share and one without an id.
    rng = random.Random(7)
    monday = dt.datetime(2026, 10, 5)
    rows = [(rng.randint(1, 150), rng.choice([d(1), d(1), d(2), d(3), None]), 1, monday + dt.timedelta(minutes=20 * rng.randint(0, 90)), rng.choice(["complete"] * 4 + ["Complete"])) for _ in range(220)]
    rows += rows[:30] + [(999, d(1), None, monday, "complete"), (None, d(2), 1, monday + dt.timedelta(minutes=20), "complete")]
    flagged = set(rng.sample(range(1, 150), 40))
    needed = [0, 1, 5, 6, 30, 60, 500]
    expected = []
    for driver in (d(1), d(2), d(3)):
        first = {}
        for i, who, city, at, status in rows:
            if (who, city, status) == (driver, 1, "complete"):
                first[i] = min(at, first.get(i, at))
        order = sorted(((at, i) for i, at in first.items()), key=lambda trip: (trip[0], trip[1] or 0))
        clean = [i for _, i in order if i not in flagged]
        for n in needed:
            if 1 <= n <= len(order):
                at, i = order[n - 1]
                among = sum(j in flagged for _, j in order[:n])
                expected.append((1, 2026, 41, driver, n, i, at, i in flagged, among, clean[n - 1] if n <= len(clean) else None))
    trips = spark.createDataFrame(rows, INPUT_SCHEMAS["trips"])
    flags = spark.createDataFrame([(i, None, 20261005, None, None, None) for i in [*flagged, *flagged]], INPUT_SCHEMAS["fraud_orders"])
    tier = "trips_needed bigint, bonus bigint, previous_bonus bigint"
    runs = spark.createDataFrame([(1, 2026, 41, [(n, n, 0) for n in needed])], f"city_id int, iso_year int, iso_week int, tiers array<struct<{tier}>>")
    assert normalized(bonus_deciding_trips(trips, flags, runs).collect()) == normalized(expected)


def test_trips_meet_their_flags_once(spark, sf01):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        plan = payroll.bonus_deciding_trips(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert plan.count("SortMergeJoin [id#") == 1 and "ReusedExchange" in plan


def test_plan_equal_to_the_current_one_costs_the_same(spark, sf01):
    t = Tables.from_dir(spark, sf01)
    same = t.bonus_plans.select(F.col("city_id").cast("bigint").alias("version_id"), "city_id", F.lit(2026).alias("from_year"), F.lit(50).alias("from_week"), "tiers")
    from bonusguard.operators.plan_impact import city_plan_impact

    rows = city_plan_impact(t.counter_history, t.fraud_orders, t.bonus_plans, same).collect()
    assert rows and all(r.current_bonus == r.version_bonus and r.current_clawback == r.version_clawback for r in rows)
    assert all(r.in_force == ((r.iso_year, r.iso_week) >= (2026, 50)) for r in rows) and any(r.version_clawback for r in rows)
