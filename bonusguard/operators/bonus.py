"""Bonus plans: validation, flattening, thresholds and payout bands.

Plans are configuration: one row per city holding its tiers as an array of structs. The
table has one row per city, so every plan operator here is a narrow map over that row;
downstream joins against it are broadcast by the planner's size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusguard.functions.ladder import ladder, sorted_tiers


def plan_valid(tiers: Column) -> Column:
    """A plan is usable when it has at least one tier, no NULL tier or field, and no
    repeated `trips_needed`."""
    no_nulls = F.forall(
        tiers,
        lambda t: t.isNotNull()
        & t["trips_needed"].isNotNull()
        & t["bonus"].isNotNull()
        & t["previous_bonus"].isNotNull(),
    )
    distinct_thresholds = F.size(F.array_distinct(F.transform(tiers, lambda t: t["trips_needed"]))) == F.size(tiers)
    return F.coalesce(tiers.isNotNull() & (F.size(tiers) >= 1) & no_nulls & distinct_thresholds, F.lit(False))


def plan_consistent(tiers: Column) -> Column:
    """True for a valid plan in which every tier but the lowest pays as `previous_bonus`
    exactly the `bonus` of the next lower tier."""
    asc = sorted_tiers(tiers)
    k = F.size(asc)
    pairs = F.zip_with(
        F.slice(asc, 2, k - 1), F.slice(asc, 1, k - 1), lambda hi, lo: hi["previous_bonus"] == lo["bonus"]
    )
    return plan_valid(tiers) & F.coalesce(F.forall(pairs, lambda ok: ok), F.lit(False))


def valid_plans(bonus_plans: DataFrame, *also: str) -> DataFrame:
    """Usable plans with their tiers sorted ascending and their key thresholds.

    Columns: city_id, the columns named in `also`, tiers (ascending), min_trips, top_trips, top_bonus, n_tiers.
    """
    asc = sorted_tiers(F.col("tiers"))
    return (
        bonus_plans.filter(plan_valid(F.col("tiers")))
        .select("city_id", *also, asc.alias("tiers"))
        .select(
            "city_id",
            *also,
            "tiers",
            F.col("tiers")[0]["trips_needed"].alias("min_trips"),
            F.get(F.col("tiers"), F.size("tiers") - 1)["trips_needed"].alias("top_trips"),
            F.get(F.col("tiers"), F.size("tiers") - 1)["bonus"].alias("top_bonus"),
            F.size("tiers").cast("int").alias("n_tiers"),
        )
    )


def min_bonus_threshold(bonus_plans: DataFrame) -> DataFrame:
    """Per city with a usable plan: lowest and highest threshold, top bonus, tier count."""
    return valid_plans(bonus_plans).select(
        "city_id",
        F.col("min_trips").cast("bigint").alias("min_trips"),
        F.col("top_trips").cast("bigint").alias("top_trips"),
        F.col("top_bonus").cast("bigint").alias("top_bonus"),
        F.col("n_tiers").alias("tiers"),
    )


def bonus_plan_tiers(bonus_plans: DataFrame) -> DataFrame:
    """One row per stored tier, ranked by threshold, with the plan's validity flags.

    `tier_rank` is 1 plus the number of tiers of the same plan with a larger threshold
    (equal thresholds share a rank; NULL threshold gives NULL). The stored order of the
    list does not matter.
    """
    ranked = F.transform(
        F.col("tiers"),
        lambda t: F.struct(
            t["trips_needed"].alias("trips_needed"),
            t["bonus"].alias("bonus"),
            t["previous_bonus"].alias("previous_bonus"),
            F.when(
                t["trips_needed"].isNotNull(),
                (F.size(F.filter(F.col("tiers"), lambda u: u["trips_needed"] > t["trips_needed"])) + 1).cast("int"),
            ).alias("tier_rank"),
        ),
    )
    return bonus_plans.select(
        "city_id",
        F.explode(ranked).alias("t"),
        plan_valid(F.col("tiers")).alias("plan_valid"),
        plan_consistent(F.col("tiers")).alias("plan_consistent"),
    ).select(
        "city_id",
        "t.trips_needed",
        "t.bonus",
        "t.previous_bonus",
        "t.tier_rank",
        "plan_valid",
        "plan_consistent",
    )


def bonus_ladder_bands(bonus_plans: DataFrame) -> DataFrame:
    """Per usable plan, one row per band of weekly trip counts with the payout the ladder
    assigns to it: [0, t1-1], [t1, t2-1], ..., [tk, open]. Equal adjacent payouts are not
    merged."""
    plans = valid_plans(bonus_plans)
    starts = F.concat(F.array(F.lit(0).cast("bigint")), F.transform("tiers", lambda t: t["trips_needed"]))
    return (
        plans.select("city_id", "tiers", starts.alias("starts"))
        .select("city_id", "tiers", "starts", F.posexplode("starts").alias("pos", "from_trips"))
        .select(
            "city_id",
            F.col("from_trips").cast("bigint").alias("from_trips"),
            (F.get(F.col("starts"), F.col("pos") + 1) - 1).cast("bigint").alias("to_trips"),
            ladder(F.col("from_trips"), F.col("tiers")).alias("payout"),
        )
    )
