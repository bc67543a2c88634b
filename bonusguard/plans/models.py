"""Learned scores over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bonusguard.operators import models
from bonusguard.operators.reviews import latest_resolution, trip_review_status
from bonusguard.sources.tables import Tables


def verdict_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every flagged trip scored with the probability that review confirms it as fraud,
    learned from decided trips outside the holdout (trip id divisible by 5)."""
    t = Tables.from_dir(spark, source_dir)
    status = trip_review_status(t.fraud_verifies, latest_resolution(t.fraud_resolutions))
    labels = models.verdict_labels(status, t.fraud_verifies)
    return models.verdict_prediction(models.verdict_features(t.fraud_orders, t.trips, labels))


def counter_final_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each driver's final weekly counter forecast from the snapshots before Thursday,
    fitted on all but the two latest weeks."""
    t = Tables.from_dir(spark, source_dir)
    return models.counter_final_forecast(models.counter_forecast_frame(t.counter_history))
