"""Fraud flags: matching flags to runs, per-driver counts, and flag data quality.

A flag names its driver as free text; `normalize_driver_id` turns it into the numeric id.
Counts are grouped aggregates (combined map-side before the shuffle), so a driver or a
city holding a large share of flags does not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusguard.functions.calendar import date_from_yyyymmdd, iso_week, iso_year
from bonusguard.functions.ids import normalize_driver_id
from bonusguard.operators.runs import run_month_buckets
from bonusguard.sources.schemas import RUN_KEY


def period_flags(fraud_orders: DataFrame, runs: DataFrame, *also: str) -> DataFrame:
    """Flags of each run's city dated Monday to Sunday of the run's week (both included).

    Flags are chosen by their own city and `yyyyMMdd` date, compared as integers. Copies
    are kept and any state counts. Columns: run key, id, driver_id (raw), state, date, and
    those named in `also`.
    """
    buckets = run_month_buckets(runs).select(
        F.col("city_id").alias("r_city"),
        F.col("iso_year"),
        F.col("iso_week"),
        F.col("date_from").alias("r_from"),
        F.col("date_to").alias("r_to"),
        F.col("month_bucket").alias("r_bucket"),
    )
    flags = fraud_orders.select(
        "id", "driver_id", "state", "date", "launch_region_id", *also, F.floor(F.col("date") / 100).cast("int").alias("bucket")
    )
    cond = (
        (flags["launch_region_id"] == buckets["r_city"])
        & (flags["bucket"] == buckets["r_bucket"])
        & flags["date"].between(buckets["r_from"], buckets["r_to"])
    )
    return flags.join(buckets, cond).select(
        F.col("r_city").alias("city_id"), "iso_year", "iso_week", "id", "driver_id", "state", "date", *also
    )


def driver_flag_counts(flags: DataFrame, driver_value=normalize_driver_id) -> DataFrame:
    """Per run and normalized driver: flag rows (copies included) and rows in state
    exactly 'VERIFIED'. Flags whose text denotes no driver count for nobody."""
    return (
        flags.withColumn("norm_driver_id", driver_value(F.col("driver_id")))
        .filter(F.col("norm_driver_id").isNotNull())
        .groupBy(*RUN_KEY, F.col("norm_driver_id").alias("driver_id"))
        .agg(
            F.count(F.lit(1)).alias("flagged"),
            F.count_if(F.col("state") == "VERIFIED").alias("verified"),
        )
    )


def flag_driver_normalization(fraud_orders: DataFrame) -> DataFrame:
    """Every distinct stored driver text with the driver id it denotes (or NULL) and the
    number of flag rows carrying exactly that text."""
    return (
        fraud_orders.filter(F.col("driver_id").isNotNull())
        .groupBy(F.col("driver_id").alias("raw_driver_id"))
        .agg(F.count(F.lit(1)).alias("flag_rows"))
        .select(
            "raw_driver_id",
            normalize_driver_id(F.col("raw_driver_id")).alias("driver_id"),
            normalize_driver_id(F.col("raw_driver_id")).isNotNull().alias("valid"),
            "flag_rows",
        )
    )


def driver_id_spelling_variants(fraud_orders: DataFrame) -> DataFrame:
    """Driver ids written in two or more ways, with the shortest spelling (ties to the
    smallest in binary order)."""
    return (
        flag_driver_normalization(fraud_orders)
        .filter("valid")
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("flag_rows").alias("flag_rows"),
            F.min(F.struct(F.length("raw_driver_id"), F.col("raw_driver_id").cast("binary"), "raw_driver_id")).alias(
                "shortest"
            ),
        )
        .filter(F.col("spellings") >= 2)
        .select("driver_id", "spellings", "flag_rows", F.col("shortest.raw_driver_id").alias("shortest_spelling"))
    )


def with_quarantine_reason(fraud_orders: DataFrame, cities: DataFrame) -> DataFrame:
    """Flag rows with `reason`: the first failed check, NULL if the row passes. Checks: bad
    driver text, no city, unknown city, date not a real day."""
    known = cities.select(F.col("city_id").alias("known_city"))
    joined = fraud_orders.join(known, fraud_orders["launch_region_id"] == known["known_city"], "left")
    reason = (
        F.when(F.col("driver_id").isNotNull() & normalize_driver_id(F.col("driver_id")).isNull(), "bad_driver_id")
        .when(F.col("launch_region_id").isNull(), "no_city")
        .when(F.col("known_city").isNull(), "unknown_city")
        .when(date_from_yyyymmdd(F.col("date")).isNull(), "bad_date")
    )
    return joined.withColumn("reason", reason).drop("known_city")


def flag_quarantine(fraud_orders: DataFrame, cities: DataFrame) -> DataFrame:
    """Flag rows that cannot be attributed to a driver, a known city or a calendar day,
    with the first reason that applies. Copies are kept."""
    return (
        with_quarantine_reason(fraud_orders, cities)
        .filter(F.col("reason").isNotNull())
        .select("id", "driver_id", "date", "launch_region_id", "state", "flagged_ts", "reason")
    )


def flag_driver_mismatch(fraud_orders: DataFrame, trips: DataFrame) -> DataFrame:
    """Flag rows whose valid stored driver equals none of the drivers on the flagged trip's
    rows (the trip must have at least one row). Copies are kept."""
    flags = fraud_orders.select(
        F.col("id").alias("order_id"),
        normalize_driver_id(F.col("driver_id")).alias("flag_driver_id"),
        "date",
        "launch_region_id",
    ).filter(F.col("flag_driver_id").isNotNull())
    trips = trips.join(fraud_orders.select("id").distinct(), "id", "left_semi")
    trip_first_driver = trips.groupBy(F.col("id").alias("order_id")).agg(F.min("driver_id").alias("trip_driver_id"))
    trip_pairs = trips.select(F.col("id").alias("p_id"), F.col("driver_id").alias("p_driver")).distinct()
    return (
        flags.join(trip_first_driver, "order_id")
        .join(
            trip_pairs,
            (F.col("order_id") == F.col("p_id")) & (F.col("flag_driver_id") == F.col("p_driver")),
            "left_anti",
        )
        .select("order_id", "flag_driver_id", "trip_driver_id", "date", "launch_region_id")
    )


def orphan_flags(fraud_orders: DataFrame, trips: DataFrame, fraud_verifies: DataFrame) -> DataFrame:
    """Flagged trip ids with no trip row, with their flag span, city and session count."""
    trip_ids = trips.select("id")
    sessions = (
        fraud_verifies.filter(F.col("order_id").isNotNull())
        .groupBy(F.col("order_id"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    return (
        fraud_orders.join(trip_ids, "id", "left_anti")
        .groupBy(F.col("id").alias("order_id"))
        .agg(
            F.count(F.lit(1)).alias("flag_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.min("launch_region_id").alias("city_id"),
        )
        .join(sessions, "order_id", "left")
        .select(
            "order_id",
            "flag_rows",
            "first_date",
            "last_date",
            "city_id",
            F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        )
    )


def flags_by_week(fraud_orders: DataFrame) -> DataFrame:
    """Flag rows with a city and a real date, keyed by city and the ISO week of the date."""
    day = date_from_yyyymmdd(F.col("date"))
    return (
        fraud_orders.withColumn("day", day)
        .filter(F.col("launch_region_id").isNotNull() & F.col("day").isNotNull())
        .withColumns(
            {
                "city_id": F.col("launch_region_id"),
                "iso_year": iso_year(F.col("day")),
                "iso_week": iso_week(F.col("day")),
            }
        )
    )
