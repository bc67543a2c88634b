"""What each stored version of a city's bonus plan would have cost, week by week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bonusguard.functions.ids import driver_id_value
from bonusguard.functions.ladder import ladder
from bonusguard.operators.bonus import valid_plans
from bonusguard.operators.counters import keyed_snapshots, latest_snapshot
from bonusguard.operators.flags import driver_flag_counts, period_flags
from bonusguard.operators.runs import with_week_bounds
from bonusguard.session import store
from bonusguard.sources.schemas import RUN_KEY


def plan_costs(counter_history: DataFrame, fraud_orders: DataFrame, runs: DataFrame, plans: DataFrame) -> DataFrame:
    """Bonus and clawback of every run under every plan of its city.

    `plans` are usable plans (`valid_plans`) with a `version_id`. The counters are read once:
    a driver's snapshot is chosen once per lowest threshold, not per plan, and the ladder runs
    over the distinct pairs of trips and flags of a run, of which there are few.
    """
    snaps = keyed_snapshots(counter_history).join(plans.select("city_id", "min_trips").distinct(), "city_id")
    newest = latest_snapshot(snaps.filter(F.col("successful_order_counter") >= F.col("min_trips")), "min_trips")
    flagged = driver_flag_counts(period_flags(fraud_orders, runs), driver_id_value)
    trips, flags = F.col("successful_order_counter").alias("trips"), F.coalesce("flagged", F.lit(0)).alias("flags")
    alike = newest.join(flagged, [*RUN_KEY, "driver_id"], "left").groupBy(*RUN_KEY, "min_trips", trips, flags).count()
    earned = ladder(F.col("trips"), F.col("tiers"))
    left = ladder(F.col("trips") - F.col("flags"), F.col("tiers"))
    return (
        alike.join(plans.select("city_id", "min_trips", "version_id", "tiers"), ["city_id", "min_trips"])
        .groupBy(*RUN_KEY, "version_id")
        .agg(F.sum(earned * F.col("count")).alias("bonus"), F.sum((earned - left) * F.col("count")).alias("clawback"))
    )


def city_plan_impact(counter_history: DataFrame, fraud_orders: DataFrame, bonus_plans: DataFrame, versions: DataFrame) -> DataFrame:
    """Per city and week, bonus cost and clawback under the current plan and under each usable
    stored version, whether it had started or not.

    `in_force` marks the version that applied then: the latest one to start in or before the
    week, the largest id among those starting together. Weeks in which nobody qualifies cost 0;
    the current sums are NULL for a city without a usable current plan.
    """
    stored = valid_plans(versions, "version_id", "from_year", "from_week")
    current = valid_plans(bonus_plans).withColumn("version_id", F.lit(None).cast("bigint"))
    weeks = keyed_snapshots(counter_history).select(*RUN_KEY).distinct()
    runs = store(with_week_bounds(weeks.join(stored, "city_id", "left_semi")), "runs")
    costs = plan_costs(counter_history, fraud_orders, runs, stored.unionByName(current, allowMissingColumns=True))
    costs = store(costs, "plan-costs")
    started = F.struct("from_year", "from_week") <= F.struct(F.col("iso_year").alias("from_year"), F.col("iso_week").alias("from_week"))
    latest = F.max(F.when(started, F.struct("from_year", "from_week", "version_id"))).over(Window.partitionBy(*RUN_KEY))
    of_version = costs.filter("version_id is not null").toDF(*RUN_KEY, "version_id", "version_bonus", "version_clawback")
    of_current = costs.filter("version_id is null").drop("version_id").toDF(*RUN_KEY, "current_bonus", "current_clawback")
    has_plan = current.select("city_id", F.lit(0).cast("bigint").alias("nothing"))
    return (
        runs.join(stored.select("city_id", "version_id", "from_year", "from_week"), "city_id")
        .withColumn("in_force", F.coalesce(latest["version_id"] == F.col("version_id"), F.lit(False)))
        .join(of_version, [*RUN_KEY, "version_id"], "left")
        .join(of_current, RUN_KEY, "left")
        .join(has_plan, "city_id", "left")
        .select(
            *RUN_KEY,
            "version_id",
            "in_force",
            F.coalesce("current_bonus", "nothing").alias("current_bonus"),
            F.coalesce("version_bonus", F.lit(0)).cast("bigint").alias("version_bonus"),
            F.coalesce("current_clawback", "nothing").alias("current_clawback"),
            F.coalesce("version_clawback", F.lit(0)).cast("bigint").alias("version_clawback"),
        )
    )
