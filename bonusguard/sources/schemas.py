"""Declared schemas of the nine inputs and of the two report tables.

Every input is read through these schemas: columns are selected by name and cast, so a
missing column fails at analysis time instead of silently turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

DRIVER_ID = T.DecimalType(20, 0)

TIER = T.StructType(
    [
        T.StructField("trips_needed", T.LongType()),
        T.StructField("bonus", T.LongType()),
        T.StructField("previous_bonus", T.LongType()),
    ]
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "trips": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("driver_id", DRIVER_ID),
            T.StructField("launch_region_id", T.IntegerType()),
            T.StructField("created_ts", T.TimestampNTZType()),
            T.StructField("status", T.StringType()),
        ]
    ),
    "fraud_orders": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("driver_id", T.StringType()),
            T.StructField("date", T.IntegerType()),
            T.StructField("launch_region_id", T.IntegerType()),
            T.StructField("state", T.StringType()),
            T.StructField("flagged_ts", T.TimestampNTZType()),
        ]
    ),
    "fraud_verifies": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("order_id", T.LongType()),
            T.StructField("started_ts", T.TimestampNTZType()),
        ]
    ),
    "fraud_resolutions": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("order_pattern_id", T.LongType()),
            T.StructField("session_id", T.LongType()),
            T.StructField("resolution", T.StringType()),
            T.StructField("created_ts", T.TimestampNTZType()),
        ]
    ),
    "counter_history": T.StructType(
        [
            T.StructField("driver_id", DRIVER_ID),
            T.StructField("driver_ext_id", T.StringType()),
            T.StructField("successful_order_counter", T.LongType()),
            T.StructField("update_ts", T.TimestampNTZType()),
            T.StructField("week", T.IntegerType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("launch_region_id", T.IntegerType()),
        ]
    ),
    "drivers": T.StructType(
        [
            T.StructField("id", DRIVER_ID),
            T.StructField("ext_id", T.StringType()),
            T.StructField("launch_region_id", T.IntegerType()),
            T.StructField("created_ts", T.TimestampNTZType()),
        ]
    ),
    "cities": T.StructType(
        [
            T.StructField("city_id", T.IntegerType()),
            T.StructField("city_name", T.StringType()),
            T.StructField("report_key", T.StringType()),
        ]
    ),
    "bonus_plans": T.StructType(
        [
            T.StructField("city_id", T.IntegerType()),
            T.StructField("tiers", T.ArrayType(TIER)),
        ]
    ),
    "bonus_plan_versions": T.StructType(
        [
            T.StructField("version_id", T.LongType()),
            T.StructField("city_id", T.IntegerType()),
            T.StructField("from_year", T.IntegerType()),
            T.StructField("from_week", T.IntegerType()),
            T.StructField("tiers", T.ArrayType(TIER)),
        ]
    ),
    "report_requests": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("city", T.StringType()),
            T.StructField("iso_week", T.IntegerType()),
            T.StructField("iso_year", T.IntegerType()),
            T.StructField("requested_at", T.TimestampNTZType()),
        ]
    ),
}

# The six fact tables a warehouse import copies; the others are configuration.
FACT_TABLES = ("counter_history", "fraud_orders", "trips", "fraud_verifies", "fraud_resolutions", "drivers")

RUN_KEY = ["city_id", "iso_year", "iso_week"]

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.IntegerType()),
        T.StructField("iso_year", T.IntegerType()),
        T.StructField("iso_week", T.IntegerType()),
        T.StructField("driver_ext_id", T.StringType()),
        T.StructField("driver_id", DRIVER_ID),
        T.StructField("successful_trips", T.LongType()),
        T.StructField("flagged_trips", T.LongType()),
        T.StructField("verified_trips", T.LongType()),
        T.StructField("confirmed_fraud_trips", T.LongType()),
        T.StructField("net_trips", T.LongType()),
        T.StructField("bonus_awarded", T.LongType()),
        T.StructField("clawback", T.LongType()),
    ]
)

DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.IntegerType()),
        T.StructField("iso_year", T.IntegerType()),
        T.StructField("iso_week", T.IntegerType()),
        T.StructField("driver_ext_id", T.StringType()),
        T.StructField("driver_id", DRIVER_ID),
        T.StructField("order_id", T.LongType()),
    ]
)

# Report requests that cannot become a run, with the first reason that applies.
REJECTED_SCHEMA = T.StructType([*INPUT_SCHEMAS["report_requests"].fields, T.StructField("reason", T.StringType())])

SUMMARY_COLUMNS = [f.name for f in SUMMARY_SCHEMA.fields]
DETAIL_COLUMNS = [f.name for f in DETAIL_SCHEMA.fields]
