"""The weekly driver fraud report: summary, detail and clawback evidence.

`FraudReport` wires the operators into one lazy plan per output, sharing intermediate
results (period flags, latest verdicts, per-trip review status) between them.

Summary rules, per run and qualifying external driver id:

* successful trips: the counter of the newest snapshot reaching the lowest threshold;
* flagged trips: the run's flags whose driver text is digits equal in value to the
  driver id, copies included, whatever their review state;
* verified trips: those of them in state exactly 'VERIFIED';
* confirmed fraud trips: distinct flagged trips of the run whose own trip row names the
  driver and whose latest verdict in some session is exactly 'YES' (display only);
* net trips: successful minus **flagged** (every flag counts, reviewed or not);
* bonus: ladder(successful); clawback: bonus minus ladder(net).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusguard.functions.ids import driver_id_value
from bonusguard.functions.ladder import ladder
from bonusguard.operators.bonus import valid_plans
from bonusguard.operators.counters import eligible_snapshots, latest_snapshot
from bonusguard.operators.flags import driver_flag_counts, period_flags
from bonusguard.operators.reviews import (
    confirmed_fraud_counts,
    confirmed_fraud_trips,
    latest_resolution,
    trip_review_status,
    uncleared_flagged_trips,
)
from bonusguard.operators.runs import counter_runs
from bonusguard.session import store
from bonusguard.sources.schemas import DETAIL_COLUMNS, RUN_KEY, SUMMARY_COLUMNS
from bonusguard.sources.tables import Tables


class FraudReport:
    """Lazy DataFrames of one report computation over many runs at once.

    `runs` (run key, `min_trips`, `date_from`, `date_to`) restricts the report to those
    runs; by default every stored week of the counters whose city has a usable plan is a
    run.
    """

    def __init__(self, tables: Tables, runs: DataFrame | None = None):
        self.tables = tables
        self._explicit_runs = runs

    @cached_property
    def plans(self) -> DataFrame:
        """Usable plans with tiers sorted ascending, derived once per report."""
        return valid_plans(self.tables.bonus_plans)

    @cached_property
    def runs(self) -> DataFrame:
        """The run list, stored once as a small table. Its size is then known, so it is sent
        to the flags and counters instead of those being shuffled to it."""
        runs = self._explicit_runs
        if runs is None:
            runs = counter_runs(self.tables.counter_history, self.tables.bonus_plans, self.plans)
        return store(runs, "runs")

    @cached_property
    def period_flags(self) -> DataFrame:
        flags = self.tables.fraud_orders
        if self._explicit_runs is not None:
            # The span of the chosen weeks reaches the scan as plain values.
            first, last = self.runs.agg(F.min("date_from"), F.max("date_to")).first()
            flags = flags.filter(F.col("date").between(first, last))
        return period_flags(flags, self.runs)

    @cached_property
    def latest_resolution(self) -> DataFrame:
        return latest_resolution(self.tables.fraud_resolutions)

    @cached_property
    def review_status(self) -> DataFrame:
        sessions = self.tables.fraud_verifies
        if self._explicit_runs is not None:
            flagged = self.period_flags.select(F.col("id").alias("order_id"))
            sessions = sessions.join(flagged, "order_id", "left_semi")
        return trip_review_status(sessions, self.latest_resolution)

    @cached_property
    def eligible_snapshots(self) -> DataFrame:
        chosen = None if self._explicit_runs is None else self.runs
        return eligible_snapshots(self.tables.counter_history, self.tables.bonus_plans, chosen, self.plans)

    @cached_property
    def latest_snapshot(self) -> DataFrame:
        return latest_snapshot(self.eligible_snapshots)

    @cached_property
    def driver_flag_counts(self) -> DataFrame:
        return driver_flag_counts(self.period_flags)

    @cached_property
    def confirmed_trips(self) -> DataFrame:
        return confirmed_fraud_trips(self.period_flags, self.tables.trips, self.review_status)

    @cached_property
    def confirmed_counts(self) -> DataFrame:
        return confirmed_fraud_counts(self.confirmed_trips)

    @cached_property
    def summary(self) -> DataFrame:
        key = [*RUN_KEY, "driver_id"]
        flag_counts = driver_flag_counts(self.period_flags, driver_id_value)
        plans = self.plans.select("city_id", "tiers")
        joined = (
            self.latest_snapshot.join(flag_counts, key, "left")
            .join(self.confirmed_counts, key, "left")
            .join(plans, "city_id")
        )
        successful = F.col("successful_order_counter")
        flagged = F.coalesce(F.col("flagged"), F.lit(0)).cast("bigint")
        net = successful - flagged
        bonus = ladder(successful, F.col("tiers"))
        return joined.select(
            *RUN_KEY,
            "driver_ext_id",
            "driver_id",
            successful.cast("bigint").alias("successful_trips"),
            flagged.alias("flagged_trips"),
            F.coalesce(F.col("verified"), F.lit(0)).cast("bigint").alias("verified_trips"),
            F.coalesce(F.col("confirmed"), F.lit(0)).cast("bigint").alias("confirmed_fraud_trips"),
            net.cast("bigint").alias("net_trips"),
            bonus.alias("bonus_awarded"),
            (bonus - ladder(net, F.col("tiers"))).cast("bigint").alias("clawback"),
        ).select(*SUMMARY_COLUMNS)

    @cached_property
    def detail(self) -> DataFrame:
        """Every flagged trip of a run not cleared by review, with the trip's driver and
        each external id the driver directory holds for it (NULL when none)."""
        directory = self.tables.drivers.select(
            F.col("id").alias("trip_driver_id"), F.col("ext_id").alias("driver_ext_id")
        ).distinct()
        return (
            uncleared_flagged_trips(self.period_flags, self.tables.trips, self.review_status)
            .join(directory, "trip_driver_id", "left")
            .select(*RUN_KEY, "driver_ext_id", F.col("trip_driver_id").alias("driver_id"), "order_id")
            .select(*DETAIL_COLUMNS)
        )

    @cached_property
    def clawback_drivers(self) -> DataFrame:
        """Per run, the distinct driver ids of summary rows with a non-zero clawback."""
        return clawback_drivers(self.summary)

    @cached_property
    def evidence(self) -> DataFrame:
        """Detail rows of exactly the drivers owing a clawback in the same run."""
        return self.evidence_for(self.summary)

    def evidence_for(self, summary: DataFrame) -> DataFrame:
        """Detail rows of the drivers owing a clawback in `summary` (for instance the
        summary as written to its table, so it is not computed twice)."""
        owing = clawback_drivers(summary)
        return self.detail.join(owing, [*RUN_KEY, "driver_id"], "left_semi").select(*DETAIL_COLUMNS)


def clawback_drivers(summary: DataFrame) -> DataFrame:
    """Per run, the distinct driver ids of summary rows with a non-zero clawback."""
    return summary.filter(F.col("clawback") != 0).select(*RUN_KEY, "driver_id").distinct()
