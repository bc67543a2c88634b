"""Learned scores respect their holdouts and reach their quality bars."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from bonusguard.plans import models


@pytest.fixture(scope="module")
def sf1(data_root):
    return f"{data_root}/sf0.1"


def test_verdict_prediction_scores_every_flagged_trip_and_ranks_holdout(spark, sf1):
    scored = models.verdict_prediction(spark, sf1).cache()
    flagged = spark.read.parquet(f"{sf1}/fraud_orders.parquet").select("id").distinct().count()
    assert scored.count() == flagged == scored.select("order_id").distinct().count()
    assert scored.filter((F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1)).count() == 0
    assert scored.filter(F.col("holdout") != (F.col("order_id") % 5 == 0)).count() == 0
    holdout = scored.filter("holdout AND label IS NOT NULL").withColumn("label", F.col("label").cast("double"))
    assert holdout.count() >= 2000
    auc = BinaryClassificationEvaluator(rawPredictionCol="fraud_probability", labelCol="label").evaluate(holdout)
    assert auc >= 0.6


def test_holdout_labels_do_not_change_training_scores(spark, sf01):
    """Scores of training trips depend only on training labels: flipping every holdout
    label (made up for the test) leaves them unchanged."""
    from bonusguard.operators import models as ops
    from bonusguard.operators.reviews import latest_resolution, trip_review_status
    from bonusguard.sources.tables import Tables

    t = Tables.from_dir(spark, sf01)
    labels = ops.verdict_labels(trip_review_status(t.fraud_verifies, latest_resolution(t.fraud_resolutions)), t.fraud_verifies)
    flipped = labels.withColumn(
        "label", F.when(F.col("order_id") % 5 == 0, 1 - F.col("label")).otherwise(F.col("label"))
    )
    a = ops.verdict_prediction(ops.verdict_features(t.fraud_orders, t.trips, labels)).filter("NOT holdout")
    b = ops.verdict_prediction(ops.verdict_features(t.fraud_orders, t.trips, flipped)).filter("NOT holdout")
    joined = a.alias("a").join(b.alias("b"), "order_id")
    assert joined.filter(F.abs(F.col("a.fraud_probability") - F.col("b.fraud_probability")) > 1e-9).count() == 0


def test_final_counters_of_the_holdout_reach_no_other_forecast(spark, sf01):
    """Doubling the counters that half the drivers end the two latest weeks with (made up for
    the test) changes no forecast of the other half."""
    from bonusguard.operators import models as ops
    from bonusguard.sources.tables import Tables

    frame = ops.counter_forecast_frame(Tables.from_dir(spark, sf01).counter_history)
    latest = F.col("year") * 100 + F.col("week") >= 202653
    changed = frame.withColumn("actual", F.when(latest & (F.col("driver_id") % 2 == 1), F.col("actual") * 2 + 50).otherwise(F.col("actual")))
    key = ["driver_id", "city_id", "iso_year", "iso_week"]
    a, b = (ops.counter_final_forecast(f).filter("driver_id % 2 = 0") for f in (frame, changed))
    both = a.join(b.withColumnRenamed("forecast", "after").select(*key, "after"), key).cache()
    assert both.filter("holdout").count() > 0 and both.count() == a.count()
    assert both.filter(F.abs(F.col("forecast") - F.col("after")) > 1e-9).count() == 0


def test_counter_forecast_meets_median_relative_error(spark, sf1):
    forecast = models.counter_final_forecast(spark, sf1).cache()
    assert forecast.filter(F.col("forecast") < 0).count() == 0
    judged = forecast.filter("holdout AND actual >= 20")
    assert judged.count() >= 300
    error = judged.select((F.abs(F.col("forecast") - F.col("actual")) / F.col("actual")).alias("e"))
    assert error.agg(F.median("e")).first()[0] <= 0.4
