"""Roll-ups of the weekly summary for finance and operations.

All inputs here are report outputs with at most one row per run and external id, so
per-driver windows hold at most one row per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bonusguard.functions.calendar import iso_week_monday
from bonusguard.functions.ladder import ladder
from bonusguard.sources.schemas import RUN_KEY


def city_week_totals(summary: DataFrame, evidence: DataFrame) -> DataFrame:
    """Per run with a summary: drivers, clawback drivers, money and count totals, and the
    number of distinct evidence trips."""
    totals = summary.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("drivers"),
        F.count_if(F.col("clawback") != 0).alias("clawback_drivers"),
        F.sum("bonus_awarded").cast("bigint").alias("bonus_total"),
        F.sum("clawback").cast("bigint").alias("clawback_total"),
        F.sum("flagged_trips").cast("bigint").alias("flagged_total"),
        F.sum("verified_trips").cast("bigint").alias("verified_total"),
        F.sum("confirmed_fraud_trips").cast("bigint").alias("confirmed_total"),
    )
    trips = evidence.groupBy(*RUN_KEY).agg(F.count_distinct("order_id").alias("evidence_trips"))
    return totals.join(trips, RUN_KEY, "left").withColumn(
        "evidence_trips", F.coalesce(F.col("evidence_trips"), F.lit(0)).cast("bigint")
    )


def tier_transitions(summary: DataFrame) -> DataFrame:
    """Per run, drivers moving from each earned bonus to the bonus left after flagged trips
    are removed (`bonus_awarded - clawback` equals the ladder of net trips)."""
    return (
        summary.withColumn("net_bonus", (F.col("bonus_awarded") - F.col("clawback")).cast("bigint"))
        .groupBy(*RUN_KEY, "bonus_awarded", "net_bonus")
        .agg(F.count(F.lit(1)).alias("drivers"), F.sum("clawback").cast("bigint").alias("clawback_total"))
    )


def _week_number():
    return (F.col("iso_year") * 100 + F.col("iso_week")).cast("int")


def driver_week_history(summary: DataFrame) -> DataFrame:
    """Per external driver id across all runs: runs qualified, clawback runs, totals and
    the first and last week (as year * 100 + week)."""
    return summary.groupBy("driver_ext_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("clawback") != 0).alias("clawback_runs"),
        F.sum("bonus_awarded").cast("bigint").alias("bonus_total"),
        F.sum("clawback").cast("bigint").alias("clawback_total"),
        F.sum("confirmed_fraud_trips").cast("bigint").alias("confirmed_total"),
        F.min(_week_number()).alias("first_week"),
        F.max(_week_number()).alias("last_week"),
    )


def clawback_ledger(summary: DataFrame) -> DataFrame:
    """Running bonus and clawback totals per external id, ordered by year, week, city."""
    running = (
        Window.partitionBy("driver_ext_id")
        .orderBy("iso_year", "iso_week", "city_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return summary.select(
        "driver_ext_id",
        "iso_year",
        "iso_week",
        "city_id",
        "bonus_awarded",
        "clawback",
        F.sum("bonus_awarded").over(running).cast("bigint").alias("cumulative_bonus"),
        F.sum("clawback").over(running).cast("bigint").alias("cumulative_clawback"),
    )


def driver_clawback_trend(summary: DataFrame, weeks: int = 4) -> DataFrame:
    """Per driver and week with a summary row, clawback as a share of bonus over the last
    `weeks` calendar weeks, beside the same share of as many weeks before those.

    Weeks without a row add nothing but use up their place. A share is NULL without any bonus;
    `growing` is true only when both shares are known.
    """
    monday = iso_week_monday(F.col("iso_year"), F.col("iso_week"))
    per_week = summary.groupBy("driver_id", "iso_year", "iso_week").agg(F.sum("bonus_awarded").alias("b"), F.sum("clawback").alias("c"))
    in_time = Window.partitionBy("driver_id").orderBy("week_number")
    now, before = in_time.rangeBetween(1 - weeks, 0), in_time.rangeBetween(1 - 2 * weeks, -weeks)

    def share(over):
        bonus = F.sum("b").over(over)
        return F.when(bonus != 0, F.sum("c").over(over) / bonus)

    return (
        per_week.withColumn("week_number", F.floor(F.datediff(monday, F.lit("1970-01-05").cast("date")) / 7))
        .select(
            "driver_id",
            "iso_year",
            "iso_week",
            F.sum("b").over(now).alias("bonus"),
            F.sum("c").over(now).alias("clawback"),
            share(now).alias("clawback_share"),
            share(before).alias("previous_share"),
        )
        .withColumn("growing", F.coalesce(F.col("clawback_share") > F.col("previous_share"), F.lit(False)))
    )


def top_clawback_drivers(summary: DataFrame, k: int = 10) -> DataFrame:
    """Per run, the `k` drivers with the largest positive clawback. Spark trims each
    partition to `k` rows before the shuffle (window group limit)."""
    order = Window.partitionBy(*RUN_KEY).orderBy(
        F.desc("clawback"), F.desc("flagged_trips"), F.asc_nulls_last("driver_ext_id"), F.asc("driver_id")
    )
    return (
        summary.filter(F.col("clawback") > 0)
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= k)
        .select(*RUN_KEY, "rank", "driver_ext_id", "driver_id", "clawback", "flagged_trips")
    )


def repeat_confirmed_drivers(confirmed_counts: DataFrame) -> DataFrame:
    """Drivers with confirmed fraud in at least two different runs."""
    return (
        confirmed_counts.filter(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum("confirmed").cast("bigint").alias("confirmed_total"),
            F.min(_week_number()).alias("first_week"),
            F.max(_week_number()).alias("last_week"),
        )
        .filter(F.col("runs") >= 2)
    )


def clawback_confirmed_only(summary: DataFrame, plans: DataFrame) -> DataFrame:
    """Per summary row, the clawback as computed (every flagged trip deducted) beside the
    clawback if only confirmed fraud trips were deducted, and the difference.

    `plans` are usable plans with their tiers sorted ascending (`valid_plans`).
    """
    confirmed_net = F.col("successful_trips") - F.col("confirmed_fraud_trips")
    return (
        summary.join(plans.select("city_id", "tiers"), "city_id")
        .withColumn(
            "confirmed_only_clawback",
            (F.col("bonus_awarded") - ladder(confirmed_net, F.col("tiers"))).cast("bigint"),
        )
        .select(
            *RUN_KEY,
            "driver_ext_id",
            "driver_id",
            "successful_trips",
            "flagged_trips",
            "confirmed_fraud_trips",
            "clawback",
            "confirmed_only_clawback",
            (F.col("clawback") - F.col("confirmed_only_clawback")).alias("difference"),
        )
    )
