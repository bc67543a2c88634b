"""The weekly report as it stood at an earlier load time, and what has changed since."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusguard.functions.time import wall_clock
from bonusguard.operators.reports import FraudReport
from bonusguard.plans.publish import ReportTargets, default_cutoff, detail_table, publish_runs, summary_table
from bonusguard.session import new_work_dir, store
from bonusguard.sources.schemas import RUN_KEY, SUMMARY_COLUMNS
from bonusguard.sources.tables import Tables


def tables_as_of(t: Tables, cutoff: dt.datetime) -> Tables:
    """The inputs reduced to rows loaded at or before `cutoff`.

    Counter snapshots without a load time are kept; trips and plans are taken whole.
    """
    c = wall_clock(cutoff)
    return t.replace(
        counter_history=t.counter_history.filter(F.col("update_ts").isNull() | (F.col("update_ts") <= c)),
        fraud_orders=t.fraud_orders.filter(F.col("flagged_ts") <= c),
        fraud_verifies=t.fraud_verifies.filter(F.col("started_ts") <= c),
        fraud_resolutions=t.fraud_resolutions.filter(F.col("created_ts") <= c),
    )


def summary_as_of(spark: SparkSession, source_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """The fraud summary computed from the rows that had arrived by `cutoff` (default:
    midnight after the latest stored week). The latest verdict is chosen among kept rows."""
    t = Tables.from_dir(spark, source_dir)
    return FraudReport(tables_as_of(t, cutoff or default_cutoff(t))).summary


def published_report_check(spark: SparkSession, source_dir: str, published: ReportTargets | None = None) -> DataFrame:
    """Runs whose published summary or detail differs from a fresh computation.

    Tables are compared as stored and left as they are. Copies count, so a row published twice
    is one stale copy; a changed row is one missing and one stale. Without `published`, the
    report as it stood at midnight after the latest stored week is published to new tables and
    compared.
    """
    t = Tables.from_dir(spark, source_dir)
    if published is None:
        published = ReportTargets.under(new_work_dir(spark, "published"))
        earlier = tables_as_of(t, default_cutoff(t))
        publish_runs(earlier, FraudReport(earlier).runs, published)
    report = FraudReport(t)
    # The summary also decides the evidence; stored once, so that the inputs are read once.
    summary = store(report.summary, "summary")
    return report_drift(
        summary_table(spark, published.summary).read(),
        summary,
        detail_table(spark, published.detail).read(),
        report.evidence_for(summary),
    )


def copies_on_each_side(published: DataFrame, fresh: DataFrame) -> DataFrame:
    """Each distinct row of two tables with its number of copies in both. Counted before the
    shuffle, so repeated rows cost nothing."""
    one, none = F.lit(1), F.lit(0)
    sides = published.withColumns({"published": one, "fresh": none}).unionByName(fresh.withColumns({"published": none, "fresh": one}))
    return sides.groupBy(*published.columns).agg(F.sum("published").alias("published"), F.sum("fresh").alias("fresh"))


def report_drift(old_summary: DataFrame, summary: DataFrame, old_detail: DataFrame, detail: DataFrame) -> DataFrame:
    """Per run that differs, the rows missing from and stale in each published table, and the
    clawback that was published and that is due now."""
    missing = F.sum(F.greatest(F.col("fresh") - F.col("published"), F.lit(0)))
    stale = F.sum(F.greatest(F.col("published") - F.col("fresh"), F.lit(0)))
    money = copies_on_each_side(old_summary, summary).groupBy(*RUN_KEY).agg(
        missing.alias("summary_missing"),
        stale.alias("summary_stale"),
        F.sum(F.col("clawback") * F.col("published")).alias("published_clawback"),
        F.sum(F.col("clawback") * F.col("fresh")).alias("fresh_clawback"),
    )
    trips = copies_on_each_side(old_detail, detail).groupBy(*RUN_KEY).agg(missing.alias("detail_missing"), stale.alias("detail_stale"))
    counts = ["summary_missing", "summary_stale", "detail_missing", "detail_stale"]
    columns = [*counts, "published_clawback", "fresh_clawback"]
    compared = money.join(trips, RUN_KEY, "full").na.fill(0, columns).select(*RUN_KEY, *columns)
    return compared.filter(" + ".join(counts) + " > 0")


def summary_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys added, removed or changed between two summaries, with the money moved.

    Keys match on the run and the external id, NULL ids matching each other."""
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in SUMMARY_COLUMNS])
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in SUMMARY_COLUMNS])
    key = ["city_id", "iso_year", "iso_week", "driver_ext_id"]
    cond = [F.col(f"o_{k}").eqNullSafe(F.col(f"n_{k}")) for k in key]
    joined = o.join(n, cond[0] & cond[1] & cond[2] & cond[3], "full")
    o_present = F.col("o_city_id").isNotNull()
    n_present = F.col("n_city_id").isNotNull()
    same = F.lit(True)
    for c in SUMMARY_COLUMNS:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    change = F.when(~o_present, "added").when(~n_present, "removed").when(~same, "changed")
    return joined.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        *[F.coalesce(F.col(f"n_{k}"), F.col(f"o_{k}")).alias(k) for k in key],
        "change",
        F.col("o_bonus_awarded").alias("old_bonus"),
        F.col("n_bonus_awarded").alias("new_bonus"),
        F.col("o_clawback").alias("old_clawback"),
        F.col("n_clawback").alias("new_clawback"),
        F.col("o_flagged_trips").alias("old_flagged"),
        F.col("n_flagged_trips").alias("new_flagged"),
    )


def summary_changes_since(spark: SparkSession, source_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Summary rows a rerun changes compared with the report as it stood at `cutoff`."""
    t = Tables.from_dir(spark, source_dir)
    since = cutoff or default_cutoff(t)
    return summary_changes(FraudReport(tables_as_of(t, since)).summary, FraudReport(t).summary)


