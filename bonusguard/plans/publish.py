"""Publishing jobs: compute report runs and write them to the report tables.

Report tables are Parquet folders partitioned by (city_id, iso_year, iso_week). A job
replaces exactly the partitions of the runs it publishes, clearing runs that came out
empty, and leaves other runs alone; rerunning it, or restarting it after a stop, ends in
the same tables. Paths default to new folders under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bonusguard.functions.time import wall_clock
from bonusguard.functions.calendar import iso_week_valid
from bonusguard.operators import runs as run_ops
from bonusguard.operators.flags import flags_by_week
from bonusguard.operators.reports import FraudReport
from bonusguard.session import new_work_dir, path_exists
from bonusguard.sources.report_tables import ReportTable
from bonusguard.sources.schemas import DETAIL_SCHEMA, INPUT_SCHEMAS, REJECTED_SCHEMA, RUN_KEY, SUMMARY_SCHEMA
from bonusguard.sources.tables import Tables

log = logging.getLogger(__name__)


@dataclass
class ReportTargets:
    """Where a publishing job writes: the two report tables and the rejected requests."""

    summary: str
    detail: str
    rejected: str

    @classmethod
    def under(cls, folder: str) -> ReportTargets:
        return cls(os.path.join(folder, "summary"), os.path.join(folder, "detail"), os.path.join(folder, "rejected"))


def _targets(spark: SparkSession, targets: ReportTargets | None) -> ReportTargets:
    return targets or ReportTargets.under(new_work_dir(spark, "reports"))


def summary_table(spark: SparkSession, path: str) -> ReportTable:
    return ReportTable(spark, path, SUMMARY_SCHEMA)


def detail_table(spark: SparkSession, path: str) -> ReportTable:
    return ReportTable(spark, path, DETAIL_SCHEMA, order=[F.desc("driver_id"), F.asc("order_id")])


def rejected_table(spark: SparkSession, path: str) -> ReportTable:
    return ReportTable(spark, path, REJECTED_SCHEMA, key=["reason"])


def publish_runs(tables: Tables, runs: DataFrame, targets: ReportTargets) -> DataFrame:
    """Compute and write the summary and clawback evidence of `runs`; return the summary
    as read back from its table. The evidence is derived from the written summary, so the
    summary is computed once."""
    spark = tables.spark
    report = FraudReport(tables, runs)
    runs = report.runs
    summary = summary_table(spark, targets.summary)
    detail = detail_table(spark, targets.detail)
    detail.ensure()
    summary.replace_runs(report.summary, runs)
    written = summary.read_runs(runs)
    detail.replace_runs(report.evidence_for(written), runs)
    return summary.read_runs(runs)


def weekly_fraud_report(spark: SparkSession, source_dir: str, targets: ReportTargets | None = None) -> DataFrame:
    """Resolve every report request into runs, publish each run's summary and clawback
    evidence, and list the rejected requests with their reason. The list is replaced, so a
    request that is accepted by now is no longer on it. Returns the summary table as read
    back, restricted to the published runs."""
    targets = _targets(spark, targets)
    t = Tables.from_dir(spark, source_dir)
    runs = run_ops.report_runs(t.report_requests, t.cities, t.bonus_plans)
    rejected = run_ops.rejected_report_requests(t.report_requests, t.cities, t.bonus_plans)
    reasons = spark.createDataFrame([(r,) for r in run_ops.REJECTIONS], "reason string")
    rejected_table(spark, targets.rejected).replace_runs(rejected, reasons)
    return publish_runs(t, runs, targets)


def summary_table_write(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write the fraud summary of the requested runs into the summary table and return
    the table read back for those runs."""
    t = Tables.from_dir(spark, source_dir)
    runs = run_ops.report_runs(t.report_requests, t.cities, t.bonus_plans)
    table = summary_table(spark, path or new_work_dir(spark, "summary_table"))
    report = FraudReport(t, runs)
    table.replace_runs(report.summary, report.runs)
    return table.read_runs(report.runs)


def detail_table_write(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write the clawback evidence of the requested runs into the detail table, sorted by
    driver id descending within a run, and return the table read back for those runs."""
    t = Tables.from_dir(spark, source_dir)
    runs = run_ops.report_runs(t.report_requests, t.cities, t.bonus_plans)
    table = detail_table(spark, path or new_work_dir(spark, "detail_table"))
    report = FraudReport(t, runs)
    table.replace_runs(report.evidence, report.runs)
    return table.read_runs(report.runs)


def city_week_report_entry(
    spark: SparkSession,
    source_dir: str,
    city: str | None,
    iso_week: int | None = None,
    iso_year: int | None = None,
    as_of: dt.date | None = None,
    targets: ReportTargets | None = None,
) -> DataFrame:
    """Validate one operator request, default its period, and publish that single run.

    The request is judged like a report request made at `as_of` (NULL week and year mean
    the ISO week of `as_of` minus seven days). Accepted: publishes the run and returns its
    summary rows. Rejected: writes nothing, logs the reason and returns no rows. A missing
    city is an unknown one.
    """
    t = Tables.from_dir(spark, source_dir)
    as_of = as_of or dt.date.today()
    request = spark.createDataFrame(
        [(0, city, iso_week, iso_year, dt.datetime.combine(as_of, dt.time()))], INPUT_SCHEMAS["report_requests"]
    )
    judged = run_ops.requests_judged(request, t.cities, t.bonus_plans).first()
    if judged["reason"] is not None:
        log.warning("report request for city %r rejected: %s", city, judged["reason"])
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    runs = run_ops.report_runs(request, t.cities, t.bonus_plans)
    return publish_runs(t, runs, _targets(spark, targets))


def latest_request_entry(spark: SparkSession, source_dir: str, targets: ReportTargets | None = None) -> DataFrame:
    """Answer the most recent stored report request as `city_week_report_entry` does,
    judged as of the day it was made."""
    requests = Tables.from_dir(spark, source_dir).report_requests
    latest = requests.orderBy(F.desc("requested_at"), F.desc("request_id")).first()
    if latest is None:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    as_of = latest["requested_at"].date() if latest["requested_at"] else None
    return city_week_report_entry(
        spark, source_dir, latest["city"], latest["iso_week"], latest["iso_year"], as_of, targets
    )


# Load time used when the inputs hold no timed row at all.
_NO_LOADS = dt.datetime(1970, 1, 1)


def latest_load_time(t: Tables) -> dt.datetime:
    """The newest load time over the timed inputs (1970-01-01 when there is none)."""
    loads = [
        t.counter_history.select(F.max("update_ts").alias("ts")),
        t.fraud_orders.select(F.max("flagged_ts").alias("ts")),
        t.fraud_verifies.select(F.max("started_ts").alias("ts")),
        t.fraud_resolutions.select(F.max("created_ts").alias("ts")),
    ]
    union = loads[0]
    for df in loads[1:]:
        union = union.unionByName(df)
    return union.agg(F.max("ts")).first()[0] or _NO_LOADS


def default_cutoff(t: Tables) -> dt.datetime:
    """Midnight after the latest stored ISO week of the counters: the moment that week's
    report could first be run, and the default point a report is compared against or
    refreshed from. Rows loaded later are the late arrivals."""
    row = (
        t.counter_history.filter(iso_week_valid(F.col("year"), F.col("week")))
        .select("year", "week")
        .orderBy(F.desc("year"), F.desc("week"))
        .first()
    )
    if row is None:
        return latest_load_time(t)
    monday = dt.date.fromisocalendar(row["year"], row["week"], 1)
    return dt.datetime.combine(monday + dt.timedelta(days=7), dt.time())


def late_arrival_runs_of(t: Tables, cutoff: dt.datetime) -> DataFrame:
    """Runs whose inputs received rows after `cutoff`, with counts of distinct late rows.

    Late counters map to their stored city and week; late flags to their city and the
    ISO week of their date; late sessions, and late verdicts through their session, map
    through the session's trip to every flag of that trip, hence its run.
    """
    c = wall_clock(cutoff)

    def distinct_rows(df: DataFrame, table: str, name: str) -> DataFrame:
        row = F.struct(*INPUT_SCHEMAS[table].fieldNames())
        return df.groupBy(*RUN_KEY).agg(F.count_distinct(row).alias(name))

    counters = t.counter_history.filter((F.col("update_ts") > c) & F.col("launch_region_id").isNotNull()).withColumns(
        {"city_id": F.col("launch_region_id"), "iso_year": F.col("year"), "iso_week": F.col("week")}
    )
    flag_rows = flags_by_week(t.fraud_orders)
    flag_runs = flag_rows.select(F.col("id").alias("order_id"), *RUN_KEY).distinct()
    sessions = t.fraud_verifies.filter(F.col("order_id").isNotNull())
    late_sessions = sessions.filter(F.col("started_ts") > c).join(flag_runs, "order_id")
    late_verdicts = (
        t.fraud_resolutions.filter(F.col("created_ts") > c)
        .join(sessions.select(F.col("id").alias("session_id"), "order_id"), "session_id")
        .join(flag_runs, "order_id")
    )
    parts = [
        distinct_rows(counters, "counter_history", "late_counters"),
        distinct_rows(flag_rows.filter(F.col("flagged_ts") > c), "fraud_orders", "late_flags"),
        distinct_rows(late_sessions, "fraud_verifies", "late_sessions"),
        distinct_rows(late_verdicts, "fraud_resolutions", "late_verdicts"),
    ]
    joined = parts[0]
    for part in parts[1:]:
        joined = joined.join(part, RUN_KEY, "full")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        *RUN_KEY,
        F.coalesce("late_counters", zero).alias("late_counters"),
        F.coalesce("late_flags", zero).alias("late_flags"),
        (F.coalesce("late_sessions", zero) + F.coalesce("late_verdicts", zero)).alias("late_reviews"),
    )


def late_arrival_runs(spark: SparkSession, source_dir: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Runs whose inputs received rows after `cutoff` (default: midnight after the latest
    stored week), so their reports must be recomputed."""
    t = Tables.from_dir(spark, source_dir)
    return late_arrival_runs_of(t, cutoff or default_cutoff(t))


_STATE_SCHEMA = T.StructType([T.StructField("cutoff", T.TimestampNTZType())])


def _recorded_cutoff(spark: SparkSession, state_path: str) -> dt.datetime | None:
    """The newest cutoff recorded at `state_path` (an append-only log), if any."""
    if not path_exists(spark, state_path):
        return None
    row = spark.read.schema(_STATE_SCHEMA).parquet(state_path).agg(F.max("cutoff")).first()
    return row[0] if row else None


def incremental_report_refresh(
    spark: SparkSession,
    source_dir: str,
    cutoff: dt.datetime | None = None,
    targets: ReportTargets | None = None,
    state_path: str | None = None,
) -> DataFrame:
    """Republish only the requested runs touched by rows loaded after the cutoff.

    The cutoff is, in order: the argument, the cutoff recorded by the last successful
    refresh at `state_path`, or midnight after the latest stored week. After both report
    tables are written, the newest load time is recorded as the next cutoff; a refresh
    stopped before that point is redone from the same cutoff. Returns the summary rows
    now written for the refreshed runs.
    """
    targets = _targets(spark, targets)
    state_path = state_path or os.path.join(os.path.dirname(targets.summary), "refresh_state")
    t = Tables.from_dir(spark, source_dir)
    since = cutoff or _recorded_cutoff(spark, state_path) or default_cutoff(t)
    requested = run_ops.report_runs(t.report_requests, t.cities, t.bonus_plans)
    touched = late_arrival_runs_of(t, since).select(*RUN_KEY)
    runs = requested.join(touched, RUN_KEY, "left_semi")
    result = publish_runs(t, runs, targets)
    next_cutoff = latest_load_time(t)
    spark.createDataFrame([(next_cutoff,)], _STATE_SCHEMA).coalesce(1).write.mode("append").parquet(state_path)
    return result
