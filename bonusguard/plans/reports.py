"""Weekly fraud report queries over a folder of input tables.

Each function takes a session and the folder holding `<table>.parquet` inputs and returns
a lazy DataFrame. Runs are every stored week of the counters whose city has a usable
bonus plan, so one call covers every city and week at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusguard.operators import analytics, reviews
from bonusguard.operators.reports import FraudReport
from bonusguard.session import shared_dir
from bonusguard.sources.schemas import DRIVER_ID, RUN_KEY
from bonusguard.sources.tables import Tables


def _report(spark: SparkSession, source_dir: str) -> FraudReport:
    return FraudReport(Tables.from_dir(spark, source_dir))


def fraud_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run, each qualifying driver's trip counts, bonus and clawback."""
    return _report(spark, source_dir).summary


def fraud_detail(spark: SparkSession, source_dir: str, chosen: DataFrame | None = None) -> DataFrame:
    """Per run, every flagged trip not cleared by review, with its driver. `chosen`, with
    the run key and driver_id, restricts it to those drivers in those runs."""
    detail = _report(spark, source_dir).detail
    return detail if chosen is None else detail.join(chosen, [*RUN_KEY, "driver_id"], "left_semi").select(detail.columns)


def clawback_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run, the uncleared flagged trips of the drivers who owe a clawback."""
    return _report(spark, source_dir).evidence


def clawback_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run, the driver ids whose summary row carries a non-zero clawback."""
    return _report(spark, source_dir).clawback_drivers


def eligible_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counter snapshots of each run reaching the city's lowest bonus threshold."""
    return _report(spark, source_dir).eligible_snapshots


def latest_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run and external id, the newest qualifying counter snapshot."""
    return _report(spark, source_dir).latest_snapshot


def period_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flags of each run's city dated within the run's week."""
    return _report(spark, source_dir).period_flags


def driver_flag_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run and normalized driver, flag rows and VERIFIED flag rows."""
    return _report(spark, source_dir).driver_flag_counts


def latest_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trip pattern, the latest verdict over the whole history."""
    return _report(spark, source_dir).latest_resolution


def distinct_resolutions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict rows with exact copies removed."""
    return reviews.distinct_resolutions(Tables.from_dir(spark, source_dir).fraud_resolutions)


def review_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run, each flagged trip with its trip rows, sessions and latest verdicts."""
    report = _report(spark, source_dir)
    t = report.tables
    return reviews.review_chain(report.period_flags, t.trips, t.fraud_verifies, report.latest_resolution)


def confirmed_fraud_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run, flagged trips whose latest verdict in some session is exactly YES."""
    return _report(spark, source_dir).confirmed_trips


def confirmed_fraud_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run and trip driver, the number of distinct confirmed trips."""
    return _report(spark, source_dir).confirmed_counts


def trip_driver_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every flagged trip's driver with the directory's external id (NULL if unknown)."""
    t = Tables.from_dir(spark, source_dir)
    flagged_ids = t.fraud_orders.select("id").distinct()
    trips = t.trips.join(flagged_ids, "id", "left_semi").select(
        F.col("id").alias("order_id"), "driver_id"
    ).distinct()
    directory = t.drivers.select(F.col("id").alias("driver_id"), F.col("ext_id").alias("driver_ext_id")).distinct()
    return trips.join(directory, "driver_id", "left").select("order_id", "driver_id", "driver_ext_id")


def city_week_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run, the report totals.

    The totals and the clawback drivers behind the evidence both come from the summary,
    which is small next to its inputs: it is checkpointed to the shared folder once, so
    the inputs are processed once.
    """
    report = _report(spark, source_dir)
    shared_dir(spark)
    summary = report.summary.checkpoint()
    return analytics.city_week_totals(summary, report.evidence_for(summary))


def tier_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run, drivers moving between bonus levels once flagged trips are removed."""
    return analytics.tier_transitions(_report(spark, source_dir).summary)


def driver_week_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per external driver id, weeks qualified and money totals across all runs."""
    return analytics.driver_week_history(_report(spark, source_dir).summary)


def clawback_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running bonus and clawback totals per external driver id."""
    return analytics.clawback_ledger(_report(spark, source_dir).summary)


def driver_clawback_trend(spark: SparkSession, source_dir: str, weeks: int = 4) -> DataFrame:
    """Per driver and week, clawback as a share of bonus over the last `weeks` weeks, and
    whether it grew against as many weeks before."""
    return analytics.driver_clawback_trend(_report(spark, source_dir).summary, weeks)


def top_clawback_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run, the ten drivers with the largest clawback."""
    return analytics.top_clawback_drivers(_report(spark, source_dir).summary)


def repeat_confirmed_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drivers with confirmed fraud in two or more runs."""
    return analytics.repeat_confirmed_drivers(_report(spark, source_dir).confirmed_counts)


def chosen_driver_detail(
    spark: SparkSession,
    source_dir: str,
    drivers: list[int] | None = None,
    city: int | None = None,
    date_from: int | None = None,
    date_to: int | None = None,
) -> DataFrame:
    """Every flagged trip not cleared by review of the chosen drivers (by default those with
    confirmed fraud in two or more runs), city and flag dates (yyyyMMdd, both included)."""
    report = _report(spark, source_dir)
    t = report.tables
    if drivers is None:
        chosen = analytics.repeat_confirmed_drivers(report.confirmed_counts)
    else:
        chosen = spark.createDataFrame([(str(d),) for d in drivers], "driver_id string")
        chosen = chosen.select(F.col("driver_id").cast(DRIVER_ID).alias("driver_id"))
    flags = t.fraud_orders
    for condition, value in (("launch_region_id = {}", city), ("date >= {}", date_from), ("date <= {}", date_to)):
        if value is not None:
            flags = flags.filter(condition.format(int(value)))
    return reviews.uncleared_trips_of(chosen, flags, t.trips, t.fraud_verifies, report.latest_resolution, t.drivers)


def clawback_confirmed_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per summary row, the clawback beside what it would be if only confirmed fraud trips
    were deducted (flags still under review or cleared would then cost nothing)."""
    report = _report(spark, source_dir)
    return analytics.clawback_confirmed_only(report.summary, report.plans)
