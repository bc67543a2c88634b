"""Queries over the configuration tables: bonus plans, cities and report requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bonusguard.operators import bonus, runs
from bonusguard.sources.tables import Tables


def bonus_plan_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored tier, ranked, with its plan's validity and consistency."""
    return bonus.bonus_plan_tiers(Tables.from_dir(spark, source_dir).bonus_plans)


def min_bonus_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city with a usable plan: thresholds, top bonus and tier count."""
    return bonus.min_bonus_threshold(Tables.from_dir(spark, source_dir).bonus_plans)


def bonus_ladder_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per usable plan, the payout of each band of weekly trip counts."""
    return bonus.bonus_ladder_bands(Tables.from_dir(spark, source_dir).bonus_plans)


def report_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated, de-duplicated runs from the report requests."""
    t = Tables.from_dir(spark, source_dir)
    return runs.report_runs(t.report_requests, t.cities, t.bonus_plans).drop("tiers")


def rejected_report_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests that cannot become a run, with the first reason."""
    t = Tables.from_dir(spark, source_dir)
    return runs.rejected_report_requests(t.report_requests, t.cities, t.bonus_plans)


def default_report_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each request, the week a request without a period would report."""
    return runs.default_report_period(Tables.from_dir(spark, source_dir).report_requests)


def iso_week_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bounds and sheet label of every stored ISO week of the counters."""
    return runs.iso_week_calendar(Tables.from_dir(spark, source_dir).counter_history)
