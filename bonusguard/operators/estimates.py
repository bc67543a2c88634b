"""Dashboard estimates over long histories: distinct counts, quantiles, heavy hitters.

Distinct counts use a HyperLogLog sketch that is exact for small groups, and quantiles the
Greenwald-Khanna sketch behind `percentile_approx`; both merge partial sketches per
partition, so memory per group is fixed however many rows a group holds. Heavy hitters are
counted exactly: a grouped count per (city, driver) is combined map-side, which is as
cheap as a sketch here and exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusguard.functions.calendar import iso_week, iso_year
from bonusguard.functions.ids import normalize_driver_id
from bonusguard.operators.counters import latest_counter_per_driver

# log2 of the sketch's buckets; the standard error is about 0.7%.
SKETCH_BITS = 14
# Accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(column: str) -> Column:
    """Estimated number of distinct values."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column).cast("string"), SKETCH_BITS)).cast("double")


def completed_trips(trips: DataFrame) -> DataFrame:
    """Completed trips with a driver and a city, keyed by the ISO week of creation."""
    day = F.to_date("created_ts")
    return trips.filter(
        (F.col("status") == "complete") & F.col("driver_id").isNotNull() & F.col("launch_region_id").isNotNull()
    ).select(
        F.col("launch_region_id").alias("city_id"),
        iso_year(day).alias("iso_year"),
        iso_week(day).alias("iso_week"),
        "driver_id",
        "id",
    )


def approx_active_drivers(trips: DataFrame) -> DataFrame:
    """Per city and ISO week, estimated distinct drivers with a completed trip, and the
    exact number of completed trip rows."""
    return completed_trips(trips).groupBy("city_id", "iso_year", "iso_week").agg(
        distinct_estimate("driver_id").alias("drivers_estimate"),
        F.count(F.lit(1)).alias("trips"),
    )


def approx_flagged_drivers(flags_by_week: DataFrame) -> DataFrame:
    """Per city and flag week, estimated distinct flagged drivers (valid normalized ids)
    and the exact number of their flag rows."""
    return (
        flags_by_week.withColumn("driver", normalize_driver_id(F.col("driver_id")))
        .filter(F.col("driver").isNotNull())
        .groupBy("city_id", "iso_year", "iso_week")
        .agg(
            distinct_estimate("driver").alias("drivers_estimate"),
            F.count(F.lit(1)).alias("flags"),
        )
    )


def counter_quantiles(counter_history: DataFrame) -> DataFrame:
    """Per city and stored week, approximate median and 90th percentile of the drivers'
    latest counters, with the exact number of drivers."""
    latest = latest_counter_per_driver(counter_history)
    quantiles = F.percentile_approx("latest_counter", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        latest.groupBy("city_id", "iso_year", "iso_week")
        .agg(F.count(F.lit(1)).alias("n"), quantiles.alias("q"))
        .select(
            "city_id",
            "iso_year",
            "iso_week",
            "n",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
        )
    )


def review_latency_quantiles(flags_by_week: DataFrame, latency: DataFrame) -> DataFrame:
    """Per city and flag week, approximate median and 90th percentile of hours from first
    flag to first review session; a trip counts once per group it is flagged in."""
    ids = flags_by_week.select("city_id", "iso_year", "iso_week", F.col("id").alias("order_id")).distinct()
    quantiles = F.percentile_approx("latency_hours", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        ids.join(latency, "order_id")
        .groupBy("city_id", "iso_year", "iso_week")
        .agg(F.count(F.lit(1)).alias("n"), quantiles.alias("q"))
        .select(
            "city_id",
            "iso_year",
            "iso_week",
            "n",
            F.col("q")[0].alias("p50_hours"),
            F.col("q")[1].alias("p90_hours"),
        )
    )


def heavy_trip_drivers(trips: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Per city, the drivers holding at least `min_share` of its completed trip rows (such
    as shared fleet accounts), with their share and the city's row count."""
    done = trips.filter(
        (F.col("status") == "complete") & F.col("driver_id").isNotNull() & F.col("launch_region_id").isNotNull()
    ).select(F.col("launch_region_id").alias("city_id"), "driver_id")
    per_driver = done.groupBy("city_id", "driver_id").agg(F.count(F.lit(1)).alias("rows"))
    per_city = per_driver.groupBy("city_id").agg(F.sum("rows").cast("bigint").alias("city_trips"))
    return (
        per_driver.join(per_city, "city_id")
        .withColumn("share_estimate", (F.col("rows") / F.col("city_trips")).cast("double"))
        .filter(F.col("share_estimate") >= min_share)
        .select("city_id", "driver_id", "share_estimate", "city_trips")
    )
