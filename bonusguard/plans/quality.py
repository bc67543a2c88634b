"""Data quality, identity and review-process queries over a folder of input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusguard.functions.time import wall_clock
from bonusguard.operators import counters, drivers, flags, quality, reviews
from bonusguard.operators.graph import connected_components
from bonusguard.session import new_work_dir
from bonusguard.sources.report_tables import append_load
from bonusguard.sources.tables import Tables


def flag_driver_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored flag driver text with the numeric driver id it denotes, or NULL."""
    return flags.flag_driver_normalization(Tables.from_dir(spark, source_dir).fraud_orders)


def driver_id_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver ids written in two or more ways in the flag table."""
    return flags.driver_id_spelling_variants(Tables.from_dir(spark, source_dir).fraud_orders)


def flag_quarantine(spark: SparkSession, source_dir: str, side_table: str | None = None) -> DataFrame:
    """Set aside the flag rows that cannot be attributed to a driver, known city or real
    day: append them with their reason to a side table and return the rows this load wrote.

    `side_table` is the folder of the side table (by default a new folder under the
    session's checkpoint folder). Each load adds its own `load_id` partition, so earlier
    loads are kept and a load's rows are read back by its id.
    """
    t = Tables.from_dir(spark, source_dir)
    target = side_table or new_work_dir(spark, "flag_quarantine")
    return append_load(flags.flag_quarantine(t.fraud_orders, t.cities), target)



def flag_driver_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag rows naming another driver than the flagged trip's own rows."""
    t = Tables.from_dir(spark, source_dir)
    return flags.flag_driver_mismatch(t.fraud_orders, t.trips)


def orphan_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagged trip ids with no trip row."""
    t = Tables.from_dir(spark, source_dir)
    return flags.orphan_flags(t.fraud_orders, t.trips, t.fraud_verifies)


def input_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offending row counts for the fixed list of input checks."""
    return quality.input_quality_report(Tables.from_dir(spark, source_dir))


def ext_id_sharing(spark: SparkSession, source_dir: str) -> DataFrame:
    """External ids used by more than one driver id."""
    t = Tables.from_dir(spark, source_dir)
    return drivers.ext_id_sharing(t.counter_history, t.drivers)


def ext_id_disagreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver ids whose counter external id differs from the directory's."""
    t = Tables.from_dir(spark, source_dir)
    return drivers.ext_id_disagreement(t.counter_history, t.drivers)


def driver_ext_id_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity periods of each driver's external id, with the number of other drivers holding
    the same id meanwhile: a renamed driver has several periods, a shared id several holders."""
    return drivers.driver_ext_id_history(Tables.from_dir(spark, source_dir).drivers)


def linked_driver_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver ids grouped into components linked by shared external ids or by flags naming
    another driver than the trip; only components of two or more ids."""
    t = Tables.from_dir(spark, source_dir)
    links = drivers.driver_links(t.counter_history, t.drivers, t.fraud_orders, t.trips)
    components = connected_components(links)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (
        components.join(sizes, "component")
        .filter(F.col("component_size") >= 2)
        .select(F.col("node").alias("driver_id"), F.col("component").alias("component_id"), "component_size")
    )


def counter_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counter snapshots lower than the snapshot just before them."""
    return counters.counter_corrections(Tables.from_dir(spark, source_dir).counter_history)


def late_counter_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city and ISO week, counter snapshots written after the week ended."""
    return counters.late_counter_updates(Tables.from_dir(spark, source_dir).counter_history)


def counter_trip_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest weekly counters against completed trips in the trip table."""
    t = Tables.from_dir(spark, source_dir)
    return quality.counter_trip_reconciliation(t.counter_history, t.trips)


def flag_rate_by_city_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city and ISO week, the share of completed trips that were flagged."""
    t = Tables.from_dir(spark, source_dir)
    return quality.flag_rate_by_city_week(t.trips, t.fraud_orders)


def review_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city and flag week, how flagged trips move through review."""
    t = Tables.from_dir(spark, source_dir)
    status = reviews.trip_review_status(t.fraud_verifies, reviews.latest_resolution(t.fraud_resolutions))
    return reviews.review_funnel(flags.flags_by_week(t.fraud_orders), status)


def latest_flag_load(fraud_orders: DataFrame) -> dt.datetime:
    """The most recent flag load time: the default moment for backlog ages (1970-01-01
    when there are no flags)."""
    return fraud_orders.agg(F.max("flagged_ts")).first()[0] or dt.datetime(1970, 1, 1)


def review_backlog(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Flagged trips no review session has touched, with their age in whole days at
    `as_of` (by default, the latest flag load time)."""
    t = Tables.from_dir(spark, source_dir)
    moment = as_of if as_of is not None else latest_flag_load(t.fraud_orders)
    return reviews.review_backlog(t.fraud_orders, t.fraud_verifies, wall_clock(moment))


def verdict_reversals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip patterns whose verdict changed over time or within a session."""
    return reviews.verdict_reversals(Tables.from_dir(spark, source_dir).fraud_resolutions)


def unresolved_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip patterns whose latest verdict is neither a clear YES nor a clear NO."""
    t = Tables.from_dir(spark, source_dir)
    return reviews.unresolved_patterns(reviews.latest_resolution(t.fraud_resolutions), t.fraud_verifies)
