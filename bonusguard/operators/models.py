"""Learned scores: the chance review confirms a flag, and the final weekly counter.

Both are Spark ML pipelines over features computed with DataFrame aggregations, so
feature building, fitting and scoring are distributed. Rows marked `holdout` never
contribute labels or targets to fitting, encodings or tuning.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bonusguard.functions.calendar import iso_week_monday, iso_week_valid
from bonusguard.functions.ids import normalize_driver_id
from bonusguard.functions.time import hours_between
from bonusguard.session import shared_dir

# Pseudo-count pulling a driver's confirmation rate towards the overall rate.
ENCODING_STRENGTH = 5.0


def verdict_labels(status: DataFrame, fraud_verifies: DataFrame) -> DataFrame:
    """Per reviewed trip: label 1 if some latest verdict is exactly 'YES', 0 if it has
    verdicts and all are exactly 'NO', else NULL; with its session and verdict counts."""
    label = F.when(F.col("confirmed"), 1).when(
        (F.col("verdicts") > 0) & (F.col("no_verdicts") == F.col("verdicts")), 0
    )
    sessions = (
        fraud_verifies.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count_distinct("id").alias("sessions"))
    )
    return status.select("order_id", label.cast("int").alias("label"), "verdicts").join(sessions, "order_id", "left")


def verdict_features(fraud_orders: DataFrame, trips: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per flagged trip id: label, holdout flag and model features.

    Features: the trip driver's smoothed confirmation rate over training trips (leaving
    the trip's own label out), the driver's number of flagged trips, flag copies, whether
    the flag names another driver than the trip, the city, the hour of the trip (as a
    category), the delay from trip to flag load, and the numbers of review sessions and of
    latest verdicts (not their values).
    """
    flags = fraud_orders.groupBy(F.col("id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("flag_rows"),
        F.min("launch_region_id").alias("city_id"),
        F.min("flagged_ts").alias("first_flagged_ts"),
        F.min(normalize_driver_id(F.col("driver_id"))).alias("flag_driver_id"),
    )
    flagged = trips.join(fraud_orders.select("id").distinct(), "id", "left_semi")
    trip = flagged.groupBy(F.col("id").alias("order_id")).agg(
        F.min("driver_id").alias("trip_driver_id"), F.min("created_ts").alias("created_ts")
    )
    rows = (
        flags.join(trip, "order_id", "left")
        .join(labels, "order_id", "left")
        .withColumn("holdout", F.col("order_id") % 5 == 0)
        .withColumn("train_label", F.when(~F.col("holdout"), F.col("label")))
    )
    # Strictly between 0 and 1, also when all labels agree or there are none.
    prior = rows.agg((F.coalesce(F.sum("train_label"), F.lit(0)) + 1) / (F.count("train_label") + 2)).first()[0]
    per_driver = rows.groupBy("trip_driver_id").agg(
        F.sum("train_label").alias("driver_yes"),
        F.count("train_label").alias("driver_labeled"),
        F.count(F.lit(1)).alias("driver_flags"),
    )
    own = F.coalesce(F.col("train_label"), F.lit(0))
    own_n = F.when(F.col("train_label").isNotNull(), 1).otherwise(0)
    yes = F.coalesce(F.col("driver_yes"), F.lit(0)) - own
    n = F.coalesce(F.col("driver_labeled"), F.lit(0)) - own_n
    rate = (yes + F.lit(prior * ENCODING_STRENGTH)) / (n + F.lit(ENCODING_STRENGTH))
    return rows.join(per_driver, "trip_driver_id", "left").select(
        "order_id",
        "label",
        "holdout",
        F.log(rate / (1 - rate)).alias("driver_logit"),
        F.log1p(F.coalesce(F.col("driver_flags"), F.lit(0))).alias("driver_flags_log"),
        F.col("flag_rows").cast("double").alias("flag_rows"),
        F.coalesce(
            (F.col("flag_driver_id") != F.col("trip_driver_id")).cast("double"), F.lit(0.0)
        ).alias("names_other_driver"),
        F.coalesce(F.col("city_id").cast("string"), F.lit("none")).alias("city"),
        F.coalesce(F.hour("created_ts").cast("string"), F.lit("none")).alias("trip_hour"),
        F.coalesce(hours_between(F.col("created_ts"), F.col("first_flagged_ts")), F.lit(0.0)).alias("flag_delay_h"),
        F.coalesce(F.col("sessions"), F.lit(0)).cast("double").alias("sessions"),
        F.coalesce(F.col("verdicts"), F.lit(0)).cast("double").alias("verdicts"),
    )


def verdict_prediction(features: DataFrame) -> DataFrame:
    """Fit a logistic regression on labelled non-holdout trips and score every trip.

    The features are checkpointed to the shared folder first: the encoders, the
    regression's passes and the scoring all read them, and would otherwise each recompute
    the joins over the fact tables.
    """
    shared_dir(features.sparkSession)
    features = features.checkpoint()
    train = features.filter(~F.col("holdout") & F.col("label").isNotNull()).withColumn(
        "y", F.col("label").cast("double")
    )
    if train.limit(1).count() == 0:
        # Nothing decided to learn from: every trip gets the uninformed score.
        return features.select("order_id", "label", "holdout", F.lit(0.5).alias("fraud_probability"))
    pipeline = Pipeline(
        stages=[
            StringIndexer(
                inputCols=["city", "trip_hour"], outputCols=["city_index", "hour_index"], handleInvalid="keep"
            ),
            OneHotEncoder(
                inputCols=["city_index", "hour_index"], outputCols=["city_vec", "hour_vec"], handleInvalid="keep"
            ),
            VectorAssembler(
                inputCols=[
                    "driver_logit",
                    "driver_flags_log",
                    "flag_rows",
                    "names_other_driver",
                    "flag_delay_h",
                    "sessions",
                    "verdicts",
                    "city_vec",
                    "hour_vec",
                ],
                outputCol="x",
            ),
            LogisticRegression(featuresCol="x", labelCol="y", regParam=0.01, maxIter=50),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(features)
    return scored.select(
        "order_id",
        "label",
        "holdout",
        vector_to_array("probability")[1].cast("double").alias("fraud_probability"),
    )


def counter_forecast_frame(counter_history: DataFrame) -> DataFrame:
    """Per (driver, city, ISO week): the final counter, the last counter seen before
    Thursday and its time, and the previous week's final counter.

    The final counter is the newest snapshot before the following Monday (ties to the
    higher counter; NULL counters ignored). Early snapshots are those before Thursday
    00:00. Only weeks that exist and have both are kept.
    """
    group = ["driver_id", "launch_region_id", "year", "week"]
    monday = iso_week_monday(F.col("year"), F.col("week"))
    week_start = F.to_timestamp_ntz(monday.cast("string"))
    thursday = F.to_timestamp_ntz(F.date_add(monday, 3).cast("string"))
    next_monday = F.to_timestamp_ntz(F.date_add(monday, 7).cast("string"))
    snaps = counter_history.filter(
        F.col("successful_order_counter").isNotNull()
        & F.col("update_ts").isNotNull()
        & iso_week_valid(F.col("year"), F.col("week"))
    ).withColumns({"week_start": week_start, "thursday": thursday, "next_monday": next_monday})
    per_group = (
        snaps.groupBy(*group)
        .agg(
            F.max(
                F.when(F.col("update_ts") < F.col("next_monday"), F.struct("update_ts", "successful_order_counter"))
            ).alias("final"),
            F.max(
                F.when(F.col("update_ts") < F.col("thursday"), F.struct("update_ts", "successful_order_counter"))
            ).alias("early"),
            F.min("week_start").alias("week_start"),
        )
        .filter(F.col("final").isNotNull() & F.col("early").isNotNull())
        .select(
            *group,
            F.col("final.successful_order_counter").alias("actual"),
            F.col("early.successful_order_counter").alias("early_counter"),
            F.greatest(hours_between(F.col("week_start"), F.col("early.update_ts")), F.lit(1.0)).alias("early_hours"),
        )
    )
    order = Window.partitionBy("driver_id", "launch_region_id").orderBy("year", "week")
    return per_group.withColumn("previous_actual", F.lag("actual").over(order))


def counter_final_forecast(frame: DataFrame) -> DataFrame:
    """Forecast every week's final counter from its early snapshot and the previous week, by
    a log-linear regression fitted on earlier weeks only. Each week's sums are added up in
    order of time, so all regressions take one pass. The two latest weeks are marked as
    holdout and never fitted on. The frame is checkpointed once, since fitting and forecasting both read it."""
    shared_dir(frame.sparkSession)
    frame = frame.checkpoint()
    weeks = frame.select("year", "week").distinct().orderBy(F.desc("year"), F.desc("week")).limit(2)
    marked = frame.join(weeks.withColumn("holdout", F.lit(True)), ["year", "week"], "left").withColumn(
        "holdout", F.coalesce(F.col("holdout"), F.lit(False))
    )
    features = marked.select(
        "*",
        F.log1p("early_counter").alias("log_early"),
        F.log(168.0 / F.col("early_hours")).alias("log_span"),
        F.log1p(F.coalesce(F.col("previous_actual"), F.col("early_counter") * 168.0 / F.col("early_hours"))).alias(
            "log_previous"
        ),
        F.col("previous_actual").isNull().cast("double").alias("no_previous"),
        F.log1p("actual").alias("log_actual"),
    )
    columns = [
        "driver_id",
        F.col("launch_region_id").alias("city_id"),
        F.col("year").alias("iso_year"),
        F.col("week").alias("iso_week"),
        F.col("actual").cast("bigint").alias("actual"),
        "holdout",
    ]
    inputs = [F.lit(1.0), *map(F.col, ["log_early", "log_span", "log_previous", "no_previous"])]
    size = len(inputs)
    products = [F.sum(a * b) for a in inputs for b in [*inputs, F.col("log_actual")]]
    per_week = features.groupBy("year", "week", "holdout").agg(F.array(*products).alias("sums")).orderBy("year", "week").collect()
    total, fitted = np.zeros((size, size + 1)), []
    for r in per_week:
        if total[0, 0] > size:
            ridge = total[:, :size] + 0.001 * total[0, 0] * np.diag([0.0] + [1.0] * (size - 1))
            fitted.append((r.year, r.week, np.linalg.lstsq(ridge, total[:, size], rcond=None)[0].tolist()))
        if not r.holdout:
            total += np.array(r.sums).reshape(size, size + 1)
    weights = frame.sparkSession.createDataFrame(fitted, "year int, week int, weights array<double>")
    # Without earlier weeks to fit on, extrapolate the early counter over the whole week.
    naive = F.col("early_counter") * 168.0 / F.col("early_hours")
    predicted = F.expm1(sum(F.col("weights")[i] * x for i, x in enumerate(inputs)))
    return features.join(weights, ["year", "week"], "left").select(
        *columns, F.greatest(F.coalesce(predicted, naive), F.lit(0.0)).cast("double").alias("forecast")
    )
