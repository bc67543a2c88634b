"""What drivers are due, what later payrolls correct, and which reviews decide a deduction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bonusguard.functions.calendar import iso_week_monday, iso_week_valid, next_monday_start
from bonusguard.functions.ids import driver_id_value
from bonusguard.functions.ladder import ladder
from bonusguard.functions.time import epoch_micros
from bonusguard.sources.schemas import RUN_KEY

WEEK_MICROS = 7 * 86_400_000_000
DRIVER_KEY = [*RUN_KEY, "driver_id"]


def driver_settlement(latest: DataFrame, flag_counts: DataFrame, plans: DataFrame, summary: DataFrame) -> DataFrame:
    """The payout each driver is due on the final counter, beside what the report pays.

    The report has one row per external id, so a driver under two spellings is paid twice and
    one behind another's id is left out. `latest` has each driver's final counter
    (`latest_counter_per_driver`), `flag_counts` the flags as the summary counts them.
    """
    final = F.col("latest_counter")
    flagged = F.coalesce("flagged", F.lit(0)).cast("bigint")
    due = F.when(final >= F.col("min_trips"), ladder(final - flagged, F.col("tiers"))).otherwise(0)
    reported = summary.groupBy(*DRIVER_KEY).agg(
        F.count("*").alias("report_rows"), F.sum(F.col("bonus_awarded") - F.col("clawback")).alias("paid")
    )
    zero = F.lit(0).cast("bigint")
    return (
        latest.join(plans.select("city_id", "min_trips", "tiers"), "city_id")
        .join(flag_counts, DRIVER_KEY, "left")
        .join(reported, DRIVER_KEY, "left")
        .select(
            *DRIVER_KEY,
            final.alias("final_trips"),
            flagged.alias("flagged_trips"),
            F.coalesce("report_rows", zero).alias("report_rows"),
            F.coalesce("paid", zero).alias("paid"),
            due.cast("bigint").alias("due"),
        )
        .filter("report_rows > 0 or due != 0")
        .withColumn("overpaid", F.col("paid") - F.col("due"))
    )


def settlement_number(loaded: Column) -> Column:
    """How many weeks after a run's first settlement a row loaded at `loaded` takes effect. A
    row without a load time counts from the first settlement on."""
    late = epoch_micros(loaded) - epoch_micros(next_monday_start(F.col("iso_year"), F.col("iso_week")))
    return F.when(late > 0, F.ceil(late / F.lit(WEEK_MICROS))).otherwise(0).cast("int")


def payroll_adjustments(eligible: DataFrame, flags: DataFrame, plans: DataFrame) -> DataFrame:
    """What each payroll pays for a run, and what later payrolls add or take back.

    A run is settled every Monday after its week from the rows loaded by then, under today's
    plans. Returns the settlements at which an external id's balance (bonus minus clawback)
    changes. `eligible` are the qualifying snapshots, `flags` the flags of the runs' weeks with
    their `flagged_ts`. Weeks that do not exist are left out.

    No report is computed again for a Monday: snapshots and flags are summed up per settlement
    at which they take effect, and running values over those few steps give every balance.
    """
    exists = iso_week_valid(F.col("iso_year"), F.col("iso_week"))
    group = [*RUN_KEY, "driver_ext_id"]
    so_far = Window.partitionBy(*group).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    chosen = (
        eligible.filter(exists)
        .groupBy(*group, settlement_number(F.col("update_ts")).alias("step"))
        .agg(F.max(F.struct("update_ts", "successful_order_counter", "driver_id")).alias("newest"))
        .withColumn("newest", F.max("newest").over(so_far))
        .select(*group, "step", F.col("newest.driver_id").alias("driver_id"), F.col("newest.successful_order_counter").alias("trips"))
    )
    by_driver = Window.partitionBy(*DRIVER_KEY).orderBy("flag_step")
    flagged = (
        flags.withColumn("driver_id", driver_id_value(F.col("driver_id")))
        .filter(exists & F.col("driver_id").isNotNull())
        .groupBy(*DRIVER_KEY, settlement_number(F.col("flagged_ts")).alias("flag_step"))
        .agg(F.count("*").alias("n"))
        .select(*DRIVER_KEY, "flag_step", F.sum("n").over(by_driver).alias("flagged"), F.lead("flag_step").over(by_driver).alias("next_step"))
    )
    # Steps at which the flags of a driver chosen at some time change; the driver then chosen
    # is the one of the latest step that has a snapshot.
    changes = chosen.select(*group, "driver_id").distinct().join(flagged, DRIVER_KEY)
    changes = changes.select(*group, F.col("flag_step").alias("step")).distinct()
    steps = (
        chosen.withColumn("chosen", F.struct("driver_id", "trips"))
        .select(*group, "step", "chosen")
        .unionByName(changes, allowMissingColumns=True)
        .groupBy(*group, "step")
        .agg(F.max("chosen").alias("chosen"))
        .withColumn("chosen", F.last("chosen", ignorenulls=True).over(so_far))
        .select(*group, "step", "chosen.*")
        .filter("trips is not null")
    )
    in_force = (F.col("flag_step") <= F.col("step")) & (F.col("next_step").isNull() | (F.col("step") < F.col("next_step")))
    same_driver = [F.col(f"s.{c}") == F.col(f"f.{c}") for c in DRIVER_KEY]
    net = F.col("trips") - F.coalesce("flagged", F.lit(0))
    monday = F.date_add(iso_week_monday(F.col("iso_year"), F.col("iso_week")), 7 * (F.col("step") + 1))
    previous = F.lag("balance", 1, 0).over(Window.partitionBy(*group).orderBy("step"))
    return (
        steps.alias("s")
        .join(flagged.alias("f"), [*same_driver, in_force], "left")
        .select("s.*", "flagged")
        .join(plans.select("city_id", "tiers"), "city_id")
        .withColumn("balance", ladder(net, F.col("tiers")))
        .withColumn("previous_balance", previous.cast("bigint"))
        .filter("balance != previous_balance")
        .select(
            *group,
            F.to_timestamp_ntz(monday.cast("string")).alias("settled_at"),
            "previous_balance",
            "balance",
            (F.col("balance") - F.col("previous_balance")).alias("adjustment"),
            (F.col("step") > 0).alias("correction"),
        )
    )


def review_worklist(summary: DataFrame, flags: DataFrame, fraud_verifies: DataFrame, plans: DataFrame) -> DataFrame:
    """Flagged trips without a review session on which a driver's deduction depends, most money
    first.

    `at_stake` is what the driver would get back if all of them were cleared and no longer
    deducted. `flags` are the flags of the runs' weeks with their `flagged_ts`; copies count.
    """
    waiting = (
        flags.withColumn("driver_id", driver_id_value(F.col("driver_id")))
        .filter("driver_id is not null")
        .join(fraud_verifies.select(F.col("order_id").alias("id")), "id", "left_anti")
        .groupBy(*DRIVER_KEY, F.col("id").alias("order_id"))
        .agg(F.min("flagged_ts").alias("first_flagged_ts"), F.count("*").alias("copies"))
    )
    per_driver = waiting.groupBy(*DRIVER_KEY).agg(F.sum("copies").alias("unreviewed_flags"))
    net, tiers = F.col("net_trips"), F.col("tiers")
    return (
        summary.join(per_driver, DRIVER_KEY)
        .join(plans.select("city_id", "tiers"), "city_id")
        .withColumn("at_stake", ladder(net + F.col("unreviewed_flags"), tiers) - ladder(net, tiers))
        .filter("at_stake > 0")
        .join(waiting, DRIVER_KEY)
        .select(*RUN_KEY, "driver_ext_id", "order_id", "driver_id", "first_flagged_ts", "unreviewed_flags", "clawback", "at_stake")
        .orderBy(F.desc("at_stake"), *RUN_KEY, "driver_ext_id", "order_id")
    )
