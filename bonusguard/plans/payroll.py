"""Payroll and bonus plan queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bonusguard.functions.ids import driver_id_value
from bonusguard.operators import payroll, plan_impact, trips
from bonusguard.operators.counters import latest_counter_per_driver
from bonusguard.operators.flags import driver_flag_counts, period_flags
from bonusguard.operators.reports import FraudReport
from bonusguard.sources.tables import Tables


def city_plan_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city and week, bonus cost and clawback under the current plan and under each stored
    version, marking the version that applied then."""
    t = Tables.from_dir(spark, source_dir)
    return plan_impact.city_plan_impact(t.counter_history, t.fraud_orders, t.bonus_plans, t.bonus_plan_versions)


def driver_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run and driver, the payout due on the final counter beside what the report pays:
    drivers paid twice, left out, or paid on a counter corrected later."""
    report = FraudReport(Tables.from_dir(spark, source_dir))
    counted = driver_flag_counts(report.period_flags, driver_id_value)
    latest = latest_counter_per_driver(report.tables.counter_history)
    return payroll.driver_settlement(latest, counted, report.plans, report.summary)


def payroll_adjustments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run and external id, what the first payroll pays and what later ones correct as
    counters and flags arrive late."""
    report = FraudReport(Tables.from_dir(spark, source_dir))
    flags = period_flags(report.tables.fraud_orders, report.runs, "flagged_ts")
    return payroll.payroll_adjustments(report.eligible_snapshots, flags, report.plans)


def review_worklist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagged trips no reviewer has touched and on which a deduction depends, most money
    first."""
    report = FraudReport(Tables.from_dir(spark, source_dir))
    flags = period_flags(report.tables.fraud_orders, report.runs, "flagged_ts")
    return payroll.review_worklist(report.summary, flags, report.tables.fraud_verifies, report.plans)


def bonus_deciding_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run, driver and bonus tier reached, the trip that reached it, and the trip that would
    have without the flagged ones."""
    report = FraudReport(Tables.from_dir(spark, source_dir))
    return trips.bonus_deciding_trips(report.tables.trips, report.tables.fraud_orders, report.runs)
