"""Weekly trip counters: qualifying snapshots, the latest snapshot, corrections.

The counter history holds several snapshots per driver and week, including corrections
written after the week ended. "Latest per key" is computed as a grouped `max` over a
struct whose field order is the ranking (NULLs rank lowest in struct order). Unlike a
window, that aggregate is combined map-side, so a key holding a third of all rows still
spreads its work over every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bonusguard.functions.calendar import iso_week_valid, next_monday_start
from bonusguard.functions.time import epoch_micros, whole_hours_between
from bonusguard.operators.bonus import valid_plans
from bonusguard.sources.schemas import RUN_KEY


def keyed_snapshots(counter_history: DataFrame) -> DataFrame:
    """Counter rows with the run key named as in the reports."""
    return counter_history.select(
        F.col("launch_region_id").alias("city_id"),
        F.col("year").alias("iso_year"),
        F.col("week").alias("iso_week"),
        "driver_id",
        "driver_ext_id",
        "successful_order_counter",
        "update_ts",
    )


def eligible_snapshots(
    counter_history: DataFrame, bonus_plans: DataFrame, runs: DataFrame | None = None, plans: DataFrame | None = None
) -> DataFrame:
    """Snapshots whose counter reaches the city's lowest bonus threshold.

    Without `runs`, every stored week of a city with a usable plan is a run, and the
    snapshots are matched to the plan by city alone. With `runs` (run key plus
    `min_trips`), only those runs are kept. The run is chosen by the stored year and week,
    never by `update_ts`. Exact copies are kept. `plans` may pass the usable plans already
    derived with `valid_plans`.
    """
    snaps = keyed_snapshots(counter_history)
    if runs is None:
        usable = plans if plans is not None else valid_plans(bonus_plans)
        thresholds = usable.select("city_id", "min_trips")
        snaps = snaps.join(thresholds, "city_id")
    else:
        snaps = snaps.join(runs.select(*RUN_KEY, "min_trips"), RUN_KEY)
    return snaps.filter(F.col("successful_order_counter") >= F.col("min_trips")).drop("min_trips")


def latest_snapshot(eligible: DataFrame, *also: str) -> DataFrame:
    """Per run, the columns named in `also` and exact external id (NULL one group), the newest
    qualifying snapshot.

    NULL `update_ts` ranks below every time; ties go to the higher counter, then to the
    higher driver id. Drivers sharing an external id collapse into one row.
    """
    newest = F.max(F.struct("update_ts", "successful_order_counter", "driver_id")).alias("s")
    return eligible.groupBy(*RUN_KEY, *also, "driver_ext_id").agg(newest).select(
        *RUN_KEY,
        *also,
        "driver_ext_id",
        "s.driver_id",
        "s.successful_order_counter",
        "s.update_ts",
    )


def latest_counter_per_driver(counter_history: DataFrame) -> DataFrame:
    """Per (driver_id, city, ISO year, week), the counter of the newest snapshot with a
    counter (NULL times last, ties to the higher counter)."""
    newest = F.max(F.struct("update_ts", "successful_order_counter")).alias("s")
    return (
        counter_history.filter(F.col("successful_order_counter").isNotNull())
        .groupBy(
            "driver_id",
            F.col("launch_region_id").alias("city_id"),
            F.col("year").alias("iso_year"),
            F.col("week").alias("iso_week"),
        )
        .agg(newest)
        .select("driver_id", "city_id", "iso_year", "iso_week", F.col("s.successful_order_counter").alias("latest_counter"))
    )


def counter_corrections(counter_history: DataFrame) -> DataFrame:
    """Snapshots whose counter is below the one just before them in their group.

    Group: (driver_id, city, year, week). The previous value of a snapshot is the largest
    counter among the group's snapshots at the greatest `update_ts` strictly earlier than
    its own. Copies and equal timestamps are first folded to one row per timestamp
    (keeping the largest counter). The ordering is then split by hour so no single task
    orders a whole group: inside an hour, the previous timestamp comes from a lag over that
    hour's rows; the first timestamp of an hour takes the last one of the group's previous
    non-empty hour, from a lag over the group's hours (one row per hour with snapshots).
    """
    group = ["driver_id", "launch_region_id", "year", "week"]
    rows = counter_history.filter(
        F.col("update_ts").isNotNull() & F.col("successful_order_counter").isNotNull()
    ).select(*group, "update_ts", "successful_order_counter")
    per_time = (
        rows.groupBy(*group, "update_ts")
        .agg(F.max("successful_order_counter").alias("top_counter"))
        .withColumn("hour", F.floor(epoch_micros(F.col("update_ts")) / F.lit(3_600_000_000)))
    )
    within_hour = Window.partitionBy(*group, "hour").orderBy("update_ts")
    hours = Window.partitionBy(*group).orderBy("hour")
    hour_ends = (
        per_time.groupBy(*group, "hour")
        .agg(F.max(F.struct("update_ts", "top_counter")).alias("last"))
        .select(*group, "hour", F.lag(F.col("last.top_counter")).over(hours).alias("previous_hour_counter"))
    )
    previous = (
        per_time.withColumn("previous_in_hour", F.lag("top_counter").over(within_hour))
        .join(hour_ends, [*group, "hour"])
        .select(
            *group,
            "update_ts",
            F.coalesce("previous_in_hour", "previous_hour_counter").alias("previous_counter"),
        )
    )
    return (
        rows.distinct()
        .join(previous, group + ["update_ts"])
        .filter(F.col("successful_order_counter") < F.col("previous_counter"))
        .select(
            *group,
            "update_ts",
            "successful_order_counter",
            "previous_counter",
            (F.col("update_ts") >= next_monday_start(F.col("year"), F.col("week"))).alias("after_week_end"),
        )
    )


def late_counter_updates(counter_history: DataFrame) -> DataFrame:
    """Per city and stored ISO week: snapshots, those written after the week ended, the
    drivers behind them and the longest delay in whole hours. NULL `update_ts` is never
    late, and a week that does not exist has no late rows."""
    week_end = next_monday_start(F.col("year"), F.col("week"))
    late = iso_week_valid(F.col("year"), F.col("week")) & F.coalesce(F.col("update_ts") >= week_end, F.lit(False))
    return (
        counter_history.withColumns({"week_end": week_end, "is_late": late})
        .groupBy(
            F.col("launch_region_id").alias("city_id"),
            F.col("year").alias("iso_year"),
            F.col("week").alias("iso_week"),
        )
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.count_if("is_late").alias("late"),
            F.count_distinct(F.when(F.col("is_late"), F.col("driver_id"))).alias("late_drivers"),
            F.max(F.when(F.col("is_late"), whole_hours_between(F.col("week_end"), F.col("update_ts")))).alias(
                "max_delay_hours"
            ),
        )
    )
