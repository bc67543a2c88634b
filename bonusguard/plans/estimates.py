"""Estimation queries for dashboards over long histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bonusguard.operators import estimates
from bonusguard.operators.flags import flags_by_week
from bonusguard.operators.reviews import first_review_latency
from bonusguard.sources.tables import Tables


def approx_active_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city and ISO week, estimated distinct drivers with a completed trip."""
    return estimates.approx_active_drivers(Tables.from_dir(spark, source_dir).trips)


def approx_flagged_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city and flag week, estimated distinct flagged drivers."""
    return estimates.approx_flagged_drivers(flags_by_week(Tables.from_dir(spark, source_dir).fraud_orders))


def counter_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city and week, approximate median and 90th percentile of latest counters."""
    return estimates.counter_quantiles(Tables.from_dir(spark, source_dir).counter_history)


def review_latency_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city and flag week, approximate quantiles of hours from flag to first review."""
    t = Tables.from_dir(spark, source_dir)
    return estimates.review_latency_quantiles(
        flags_by_week(t.fraud_orders), first_review_latency(t.fraud_orders, t.fraud_verifies)
    )


def heavy_trip_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city, drivers holding at least 1% of completed trips."""
    return estimates.heavy_trip_drivers(Tables.from_dir(spark, source_dir).trips)
