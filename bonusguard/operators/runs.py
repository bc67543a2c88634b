"""Report runs: which (city, ISO year, ISO week) a report is computed for.

A run is keyed by `RUN_KEY = (city_id, iso_year, iso_week)` and carries its week bounds
and its city's plan. Runs come either from the weeks stored in the counters (every week
with data) or from operator requests, which are validated first. Runs are few (cities
times weeks), but nothing here assumes it: joins against runs are equi-joins, and the
planner decides by measured size whether to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusguard.functions.calendar import (
    iso_week,
    iso_week_monday,
    iso_week_valid,
    iso_year,
    period_label,
    yyyymmdd,
)
from bonusguard.functions.ids import digits_key
from bonusguard.operators.bonus import plan_valid, valid_plans
from bonusguard.sources.schemas import RUN_KEY


def with_week_bounds(df: DataFrame, year: str = "iso_year", week: str = "iso_week") -> DataFrame:
    """Add `date_from`/`date_to` (Monday and Sunday as yyyyMMdd) and the sheet `label`."""
    monday = iso_week_monday(F.col(year), F.col(week))
    sunday = F.date_add(monday, 6)
    return df.withColumns(
        {
            "date_from": yyyymmdd(monday),
            "date_to": yyyymmdd(sunday),
            "label": period_label(monday, sunday),
        }
    )


def counter_runs(counter_history: DataFrame, bonus_plans: DataFrame, plans: DataFrame | None = None) -> DataFrame:
    """Every stored (city, ISO year, week) of the counters whose city has a usable plan.

    `plans` may pass the usable plans already derived with `valid_plans`.
    Columns: city_id, iso_year, iso_week, date_from, date_to, label, min_trips, tiers.
    """
    weeks = counter_history.select(
        F.col("launch_region_id").alias("city_id"),
        F.col("year").alias("iso_year"),
        F.col("week").alias("iso_week"),
    ).distinct()
    usable = (plans if plans is not None else valid_plans(bonus_plans)).select("city_id", "min_trips", "tiers")
    return with_week_bounds(weeks.join(usable, "city_id"))


def run_month_buckets(runs: DataFrame) -> DataFrame:
    """Runs expanded to the `yyyyMM` buckets their integer date range spans.

    Flags are matched to a run when their `yyyyMMdd` integer lies between the run's Monday
    and Sunday. Joining on (city, date div 100) as well turns that range condition into an
    equi-join that stays balanced if the runs side is ever too large to broadcast; a week
    spanning New Year covers every integer bucket from 202612 to 202701.
    """
    buckets = F.sequence(F.floor(F.col("date_from") / 100).cast("int"), F.floor(F.col("date_to") / 100).cast("int"))
    return runs.select(*RUN_KEY, "date_from", "date_to", F.explode(buckets).alias("month_bucket"))


# Why a request is rejected, in the order in which the reasons are tried.
REJECTIONS = ("unknown_city", "incomplete_period", "invalid_week", "no_valid_plan")


def requests_judged(report_requests: DataFrame, cities: DataFrame, bonus_plans: DataFrame) -> DataFrame:
    """Every report request with its resolved run and the first reason it is rejected.

    The city text, trimmed of spaces, must be digits whose value is a known city id. Week
    and year are either both given or both NULL; NULL means the ISO week holding the
    request date minus seven days. The week must exist in that ISO year, and the city must
    have a usable plan. `reason` is NULL for accepted requests.
    """
    city_keys = cities.select(
        F.col("city_id").cast("string").alias("city_key"),
        F.col("city_id").alias("known_city_id"),
        "city_name",
        "report_key",
    )
    plans = bonus_plans.select(
        F.col("city_id").alias("plan_city_id"),
        plan_valid(F.col("tiers")).alias("has_valid_plan"),
    )
    as_of = F.to_date(F.col("requested_at"))
    previous_week = F.date_sub(as_of, 7)
    both_null = F.col("iso_week").isNull() & F.col("iso_year").isNull()
    one_null = F.col("iso_week").isNull() != F.col("iso_year").isNull()
    judged = (
        report_requests.withColumn("city_key", digits_key(F.col("city")))
        .join(city_keys, "city_key", "left")
        .join(plans, F.col("known_city_id") == F.col("plan_city_id"), "left")
        .withColumns(
            {
                "run_year": F.when(both_null, iso_year(previous_week)).otherwise(F.col("iso_year")),
                "run_week": F.when(both_null, iso_week(previous_week)).otherwise(F.col("iso_week")),
            }
        )
    )
    reason = (
        F.when(F.col("known_city_id").isNull(), REJECTIONS[0])
        .when(one_null, REJECTIONS[1])
        .when(~iso_week_valid(F.col("run_year"), F.col("run_week")), REJECTIONS[2])
        .when(~F.coalesce(F.col("has_valid_plan"), F.lit(False)), REJECTIONS[3])
    )
    return judged.select(
        "request_id",
        "city",
        "iso_week",
        "iso_year",
        "requested_at",
        F.col("known_city_id").alias("city_id"),
        F.col("run_year"),
        F.col("run_week"),
        "city_name",
        "report_key",
        reason.alias("reason"),
    )


def report_runs(report_requests: DataFrame, cities: DataFrame, bonus_plans: DataFrame) -> DataFrame:
    """Validated, de-duplicated runs with bounds, label, threshold and destination.

    Columns: city_id, iso_year, iso_week, date_from, date_to, label, min_trips, city_name,
    report_key, requests.
    """
    accepted = (
        requests_judged(report_requests, cities, bonus_plans)
        .filter(F.col("reason").isNull())
        .groupBy(
            "city_id",
            F.col("run_year").alias("iso_year"),
            F.col("run_week").alias("iso_week"),
        )
        .agg(
            F.first("city_name").alias("city_name"),
            F.first("report_key").alias("report_key"),
            F.count(F.lit(1)).alias("requests"),
        )
    )
    plans = valid_plans(bonus_plans).select("city_id", "min_trips", "tiers")
    return with_week_bounds(accepted.join(plans, "city_id")).select(
        *RUN_KEY,
        "date_from",
        "date_to",
        "label",
        F.col("min_trips").cast("bigint").alias("min_trips"),
        "city_name",
        "report_key",
        "requests",
        "tiers",
    )


def rejected_report_requests(report_requests: DataFrame, cities: DataFrame, bonus_plans: DataFrame) -> DataFrame:
    """Every request that cannot become a run, with the first reason that applies."""
    return requests_judged(report_requests, cities, bonus_plans).filter(F.col("reason").isNotNull()).select(
        "request_id", "city", "iso_week", "iso_year", "requested_at", "reason"
    )


def default_report_period(report_requests: DataFrame) -> DataFrame:
    """For each request, the ISO week a request without a period would report: the week
    holding the request date minus seven days."""
    as_of = F.to_date(F.col("requested_at"))
    previous_week = F.date_sub(as_of, 7)
    return report_requests.select(
        "request_id",
        as_of.alias("as_of"),
        iso_year(previous_week).alias("iso_year"),
        iso_week(previous_week).alias("iso_week"),
    )


def iso_week_calendar(counter_history: DataFrame) -> DataFrame:
    """Bounds and sheet label of every stored (ISO year, week) of the counters; NULL bounds
    for weeks that do not exist."""
    weeks = counter_history.select(F.col("year").alias("iso_year"), F.col("week").alias("iso_week")).distinct()
    valid = iso_week_valid(F.col("iso_year"), F.col("iso_week"))
    bounded = with_week_bounds(weeks)
    return bounded.select(
        "iso_year",
        "iso_week",
        valid.alias("valid"),
        F.when(valid, F.col("date_from")).alias("date_from"),
        F.when(valid, F.col("date_to")).alias("date_to"),
        F.when(valid, F.col("label")).alias("label"),
    )
