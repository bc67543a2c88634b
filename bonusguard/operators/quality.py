"""Input data checks and reconciliations run before reports are built."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bonusguard.operators.counters import latest_counter_per_driver
from bonusguard.functions.calendar import iso_week, iso_week_valid, iso_year, next_monday_start
from bonusguard.functions.ids import normalize_driver_id
from bonusguard.sources.tables import Tables


def _bad_rows(table: str, rows: DataFrame, **checks: Column) -> DataFrame:
    """One report row per check from one aggregate over `rows`; each check is a number per row."""
    totals = rows.agg(*[F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias(name) for name, bad in checks.items()])
    lines = [F.struct(F.lit(name).alias("check_name"), F.col(name).alias("bad_rows")) for name in checks]
    return totals.select(F.lit(table).alias("table_name"), F.inline(F.array(*lines)))


def _when(condition: Column, rows: Column | None = None) -> Column:
    return F.when(condition, F.lit(1) if rows is None else rows)


def input_quality_report(t: Tables) -> DataFrame:
    """Twelve (table, check) rows with the number of offending rows (possibly 0).

    Tables are counted per id before they are joined, so each is shuffled once by its id and
    all checks of a table share one pass.
    """
    n = F.count(F.lit(1))
    bad_driver = F.col("driver_id").isNotNull() & normalize_driver_id(F.col("driver_id")).isNull()
    trips = t.trips.groupBy("id").agg(n.alias("trips"))
    flags = t.fraud_orders.groupBy("id").agg(n.alias("flags"), F.count_if(bad_driver).alias("bad_drivers"))
    reviews = t.fraud_verifies.groupBy(F.col("order_id").alias("id")).agg(n.alias("sessions"))
    flagged = flags.join(trips, "id", "left")
    sessions = t.fraud_verifies.select(F.col("id").alias("session_id")).distinct().withColumn("known", F.lit(True))
    verdicts = t.fraud_resolutions.groupBy("id", "order_pattern_id", "session_id", "resolution", "created_ts").agg(n.alias("copies"))
    week_end = next_monday_start(F.col("year"), F.col("week"))
    late = iso_week_valid(F.col("year"), F.col("week")) & (F.col("update_ts") >= week_end)
    checks = [
        _bad_rows("trips", trips, repeated_id=_when(F.col("trips") > 1, F.col("trips"))),
        _bad_rows(
            "fraud_orders",
            flagged,
            repeated_id=_when(F.col("flags") > 1, F.col("flags")),
            bad_driver_id=F.col("bad_drivers"),
            no_trip=_when(F.col("trips").isNull(), F.col("flags")),
        ),
        _bad_rows("fraud_verifies", reviews.join(flags.select("id"), "id", "left_anti"), no_flag=F.col("sessions")),
        _bad_rows(
            "fraud_resolutions",
            verdicts.join(sessions, "session_id", "left"),
            exact_copy=F.col("copies") - 1,
            no_session=_when(F.col("known").isNull(), F.col("copies")),
            null_pattern=_when(F.col("order_pattern_id").isNull(), F.col("copies")),
        ),
        _bad_rows(
            "counter_history",
            t.counter_history,
            null_update_ts=_when(F.col("update_ts").isNull()),
            late_update=_when(late),
            null_ext_id=_when(F.col("driver_ext_id").isNull()),
        ),
        _bad_rows(
            "drivers",
            t.drivers.groupBy("id").agg(n.alias("rows")),
            repeated_id=_when(F.col("rows") > 1, F.col("rows")),
        ),
    ]
    return reduce(DataFrame.unionByName, checks)


def counter_trip_reconciliation(counter_history: DataFrame, trips: DataFrame) -> DataFrame:
    """Latest weekly counter against completed trips per driver, city and ISO week.

    The counter side is the newest snapshot with a counter; NULL counters are ignored. The trip side counts distinct completed trip
    ids by the ISO week of `created_ts`. Groups present on either side are kept.
    """
    counters = latest_counter_per_driver(counter_history)
    completed = (
        trips.filter(
            (F.col("status") == "complete") & F.col("driver_id").isNotNull() & F.col("launch_region_id").isNotNull()
        )
        .select(
            "driver_id",
            F.col("launch_region_id").alias("city_id"),
            iso_year(F.to_date("created_ts")).alias("iso_year"),
            iso_week(F.to_date("created_ts")).alias("iso_week"),
            "id",
        )
        .groupBy("driver_id", "city_id", "iso_year", "iso_week")
        .agg(F.count_distinct("id").alias("trips"))
    )
    key = ["driver_id", "city_id", "iso_year", "iso_week"]
    return counters.join(completed, key, "full").select(
        *key,
        "latest_counter",
        F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"),
        (F.col("latest_counter") - F.coalesce(F.col("trips"), F.lit(0))).cast("bigint").alias("difference"),
    )


def flag_rate_by_city_week(trips: DataFrame, fraud_orders: DataFrame) -> DataFrame:
    """Per city and ISO week of trip creation, the share of completed trips flagged (by id,
    whatever the flag's own city or date).

    Copies of a trip are told apart in sorted order, which also serves the join: a hash table
    of all trips of a task would take several times the memory.
    """
    copies = Window.partitionBy("id", "city_id", "monday").orderBy("id")
    completed = (
        trips.filter((F.col("status") == "complete") & F.col("launch_region_id").isNotNull())
        .select("id", F.col("launch_region_id").alias("city_id"), F.trunc(F.to_date("created_ts"), "week").alias("monday"))
        .repartition("id")  # serves both the copies and the join
        .withColumn("copy", F.row_number().over(copies))
        .filter("copy = 1")
    )
    flagged_ids = fraud_orders.select("id").distinct().withColumn("is_flagged", F.lit(True))
    return (
        completed.join(flagged_ids, "id", "left")
        .groupBy("city_id", "monday")
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("is_flagged").isNotNull()).alias("flagged"))
        .select(
            "city_id",
            iso_year(F.col("monday")).alias("iso_year"),
            iso_week(F.col("monday")).alias("iso_week"),
            "trips",
            "flagged",
            (F.col("flagged") / F.col("trips")).cast("double").alias("flag_rate"),
        )
    )
