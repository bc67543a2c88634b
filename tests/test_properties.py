"""Properties of the bonus ladder and of the report as a whole."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bonusguard.functions.ladder import ladder, sorted_tiers
from bonusguard.operators.reports import FraudReport
from bonusguard.operators.runs import counter_runs
from bonusguard.sources.schemas import TIER
from bonusguard.sources.tables import Tables


def loop_ladder(n: int, tiers: list[tuple[int, int, int]]) -> int:
    """The payout as a walk over the tiers from highest to lowest threshold: start from the
    top bonus when the count reaches the top threshold, then every tier whose threshold is
    above the count overwrites the payout with its previous bonus."""
    ordered = sorted(tiers, reverse=True)
    payout = ordered[0][1] if n >= ordered[0][0] else None
    for trips_needed, _bonus, previous_bonus in ordered:
        if n < trips_needed:
            payout = previous_bonus
    return payout


plans = st.lists(
    st.tuples(st.integers(1, 400), st.integers(0, 2000), st.integers(0, 2000)),
    min_size=1,
    max_size=5,
    unique_by=lambda t: t[0],
)


@settings(max_examples=20, deadline=None)
@given(tiers=plans, counts=st.lists(st.integers(-50, 500), min_size=1, max_size=30))
def test_ladder_equals_the_plain_loop(spark, tiers, counts):
    rows = [(n, tiers) for n in counts]
    df = spark.createDataFrame(rows, f"n long, tiers array<{TIER.simpleString()}>")
    got = [r.p for r in df.select(ladder(F.col("n"), sorted_tiers(F.col("tiers"))).alias("p")).collect()]
    assert got == [loop_ladder(n, tiers) for n in counts]


def test_summary_invariants(spark, sf01):
    summary = FraudReport(Tables.from_dir(spark, sf01)).summary.cache()
    assert summary.filter(F.col("verified_trips") > F.col("flagged_trips")).count() == 0
    assert summary.filter((F.col("flagged_trips") == 0) & (F.col("clawback") != 0)).count() == 0
    assert summary.filter(F.col("net_trips") != F.col("successful_trips") - F.col("flagged_trips")).count() == 0
    assert summary.filter(F.col("clawback") < 0).count() == 0
    key = ["city_id", "iso_year", "iso_week", "driver_ext_id"]
    assert summary.groupBy(*key).count().filter("count > 1").count() == 0


def test_one_run_report_equals_its_slice_of_the_many_run_report(spark, sf01):
    t = Tables.from_dir(spark, sf01)
    full = FraudReport(t)
    runs = counter_runs(t.counter_history, t.bonus_plans)
    for run in runs.orderBy("city_id", "iso_year", "iso_week").limit(3).collect():
        key = (F.col("city_id") == run.city_id) & (F.col("iso_year") == run.iso_year) & (F.col("iso_week") == run.iso_week)
        single = FraudReport(t, runs.filter(key))
        for output in ["summary", "evidence"]:
            a, b = getattr(single, output), getattr(full, output).filter(key)
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_input_order_changes_nothing(spark, sf01):
    t = Tables.from_dir(spark, sf01)
    shuffled = t.replace(
        **{name: t.table(name).orderBy(F.rand(7)) for name in ["counter_history", "fraud_orders", "fraud_resolutions"]}
    )
    a, b = FraudReport(t).summary, FraudReport(shuffled).summary
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
