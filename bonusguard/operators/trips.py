"""Which trip carried a driver over a bonus threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bonusguard.functions.calendar import iso_week, iso_year
from bonusguard.sources.schemas import RUN_KEY

DRIVER_KEY = [*RUN_KEY, "driver_id"]


def bonus_deciding_trips(trips: DataFrame, fraud_orders: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run, driver and bonus tier reached, the trip that reached it.

    A driver's completed trips of the run are put in order of time, then id; the tier needing N
    trips is reached by the Nth. `clean_order_id` is the Nth trip that was never flagged: the
    same one if no earlier trip was. Copies of rows change nothing. `runs` carry the plan's
    `tiers`.

    Trips are counted per hour first. Only the hours that hold a deciding trip are then put in
    order, each on its own, so a shared account with a large part of all trips is neither
    sorted nor numbered as a whole.
    """
    needed = F.array_sort(F.filter(F.transform("tiers", lambda t: t["trips_needed"]), lambda n: n >= 1))
    wanted = runs.select(*RUN_KEY, needed.alias("needed")).filter("size(needed) > 0")
    day, hour = F.to_date("created_ts"), F.date_trunc("hour", "at")
    done = (
        trips.filter("status = 'complete' and driver_id is not null")
        .select(F.col("launch_region_id").alias("city_id"), iso_year(day).alias("iso_year"), iso_week(day).alias("iso_week"), "driver_id", "id", "created_ts")
        .join(wanted.select(*RUN_KEY), RUN_KEY, "left_semi")
        .groupBy(*DRIVER_KEY, "id")
        .agg(F.min("created_ts").alias("at"))
        .join(fraud_orders.select("id", F.lit(True).alias("flagged")).distinct(), "id", "left")
        .withColumn("clean", F.col("flagged").isNull().cast("bigint"))
        # Dealt out by hour once, for counting and for ordering. Spark shares that shuffle while both
        # uses need the same rows and columns: hence the filter, which is always true and which the
        # join on hours adds to one of them anyway, and a count that reads the ids.
        .repartition(*DRIVER_KEY, hour)
        .withColumn("hour", hour)
        .filter("hour is not null")
    )
    earlier = Window.partitionBy(*DRIVER_KEY).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("bigint")
    reached_here = F.exists(
        "needed",
        lambda n: ((n > F.col("before")) & (n <= F.col("before") + F.col("n")))
        | ((n > F.col("clean_before")) & (n <= F.col("clean_before") + F.col("n_clean"))),
    )
    hours = (
        done.groupBy(*DRIVER_KEY, "hour")
        .agg((F.count("id") + F.count_if(F.col("id").isNull())).alias("n"), F.sum("clean").alias("n_clean"))
        .withColumns({"before": F.coalesce(F.sum("n").over(earlier), zero), "clean_before": F.coalesce(F.sum("n_clean").over(earlier), zero)})
        .join(wanted, RUN_KEY)
        .filter(reached_here)
        .drop("n", "n_clean")
    )
    within = Window.partitionBy(*DRIVER_KEY, "hour").orderBy("at", "id").rowsBetween(Window.unboundedPreceding, 0)
    placed = done.join(hours, [*DRIVER_KEY, "hour"]).withColumns(
        {"place": F.col("before") + F.count("*").over(within), "clean_place": F.col("clean_before") + F.sum("clean").over(within)}
    )
    is_nth = F.col("place") == F.col("trips_needed")
    is_clean_nth = (F.col("clean") == 1) & (F.col("clean_place") == F.col("trips_needed"))
    reached = F.filter("needed", lambda n: (n == F.col("place")) | ((F.col("clean") == 1) & (n == F.col("clean_place"))))
    return (
        placed.withColumn("trips_needed", F.explode(reached))
        .groupBy(*DRIVER_KEY, F.col("trips_needed").cast("bigint").alias("trips_needed"))
        .agg(
            F.max(F.when(is_nth, F.struct("id", "at", "clean", "place", "clean_place"))).alias("nth"),
            F.max(F.when(is_clean_nth, F.col("id"))).alias("clean_order_id"),
        )
        .select(
            *DRIVER_KEY,
            "trips_needed",
            F.col("nth.id").alias("order_id"),
            F.col("nth.at").alias("reached_at"),
            (F.col("nth.clean") == 0).alias("order_flagged"),
            (F.col("nth.place") - F.col("nth.clean_place")).alias("flagged_trips"),
            "clean_order_id",
        )
    )
