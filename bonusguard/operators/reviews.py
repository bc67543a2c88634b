"""Review sessions and verdicts: the latest verdict per pattern and what it means per trip.

The review chain is flag -> trip row -> review sessions -> latest verdicts of each session.
Reports never need the chain itself, only a few facts per trip (is some latest verdict
YES? is every chain row NO?). Those facts are computed once per trip id from sessions and
verdicts, and joined to de-duplicated flags, so copies of flags or trips never multiply
rows inside the reports. The full chain is built only when asked for, with copies counted
before the joins and expanded after them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusguard.functions.time import whole_days_between, hours_between
from bonusguard.sources.schemas import RUN_KEY

# Rows generated per array when re-expanding counted copies; keeps each array small.
_COPY_CHUNK = 1024


def distinct_resolutions(fraud_resolutions: DataFrame) -> DataFrame:
    """Verdict rows with exact copies removed (load time is neither compared nor kept)."""
    return fraud_resolutions.select("id", "order_pattern_id", "session_id", "resolution").distinct()


def latest_resolution(fraud_resolutions: DataFrame) -> DataFrame:
    """Per trip pattern (NULL patterns one group), the verdict with the highest id over the
    whole history; ties go to the higher session id, then the higher resolution, NULL last.

    A grouped max over a struct, combined map-side: removing exact copies first cannot
    change the result, so it is not done.
    """
    top = F.max(F.struct("id", "session_id", "resolution")).alias("v")
    return fraud_resolutions.groupBy("order_pattern_id").agg(top).select(
        "order_pattern_id", "v.id", "v.session_id", "v.resolution"
    )


def trip_review_status(fraud_verifies: DataFrame, latest: DataFrame) -> DataFrame:
    """What review says about each trip id that has at least one session.

    Columns: order_id; confirmed (some latest verdict of its sessions is exactly 'YES');
    cleared (every session has latest verdicts and every one is exactly 'NO'); verdicts
    (number of latest verdicts) and no_verdicts (those exactly 'NO').
    """
    sessions = fraud_verifies.filter(F.col("order_id").isNotNull()).select(
        F.col("id").alias("session_key"), "order_id"
    )
    verdicts = latest.select(F.col("session_id").alias("session_key"), F.col("id").alias("verdict_id"), "resolution")
    is_no = F.coalesce(F.col("resolution") == "NO", F.lit(False))
    return (
        sessions.join(verdicts, "session_key", "left")
        .groupBy("order_id")
        .agg(
            F.coalesce(F.bool_or(F.col("resolution") == "YES"), F.lit(False)).alias("confirmed"),
            F.bool_and(is_no).alias("cleared"),
            F.count("verdict_id").alias("verdicts"),
            F.count_if(F.col("verdict_id").isNotNull() & is_no).alias("no_verdicts"),
        )
    )


def of_flagged(trips: DataFrame, flags: DataFrame) -> DataFrame:
    """The rows of flagged trips only. They are few, so take them before any grouping."""
    return trips.join(flags.select("id").distinct(), "id", "left_semi")


def flagged_trip_drivers(period_flags: DataFrame, trips: DataFrame) -> DataFrame:
    """Distinct (run, trip id, trip driver) for flags that have a trip row. The driver is
    the trip row's own driver, whatever the flag says."""
    flagged = period_flags.select(*RUN_KEY, F.col("id").alias("order_id")).distinct()
    trip_drivers = (
        of_flagged(trips, period_flags)
        .select(F.col("id").alias("order_id"), F.col("driver_id").alias("trip_driver_id"))
        .distinct()
    )
    return flagged.join(trip_drivers, "order_id")


def confirmed_fraud_trips(period_flags: DataFrame, trips: DataFrame, status: DataFrame) -> DataFrame:
    """Per run, distinct (trip, trip driver) whose latest verdict in some session is
    exactly 'YES'. One YES on any pattern confirms the trip."""
    confirmed_ids = status.filter("confirmed").select("order_id")
    return (
        flagged_trip_drivers(period_flags, trips)
        .join(confirmed_ids, "order_id", "left_semi")
        .select(*RUN_KEY, "order_id", "trip_driver_id")
    )


def confirmed_fraud_counts(confirmed_trips: DataFrame) -> DataFrame:
    """Per run and trip driver (NULL drivers one row), the number of distinct confirmed
    trips. Rows are already distinct per (trip, driver), so a count suffices."""
    return confirmed_trips.groupBy(*RUN_KEY, F.col("trip_driver_id").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("confirmed")
    )


def uncleared_flagged_trips(period_flags: DataFrame, trips: DataFrame, status: DataFrame) -> DataFrame:
    """Per run, distinct (trip, trip driver) not cleared by review: some chain row has no
    verdict or a resolution other than exactly 'NO' (so NULL, 'UNSURE', 'YES' and 'NO '
    all keep the trip listed)."""
    cleared_ids = status.filter("cleared").select("order_id")
    return flagged_trip_drivers(period_flags, trips).join(cleared_ids, "order_id", "left_anti")


def uncleared_trips_of(
    drivers: DataFrame, fraud_orders: DataFrame, trips: DataFrame, fraud_verifies: DataFrame, latest: DataFrame, directory: DataFrame
) -> DataFrame:
    """Every flagged trip of the given drivers that review has not cleared.

    `drivers` has the chosen `driver_id`s, compared with the trip's own driver. Returns, last
    driver id first, the flag's city, each external id the directory holds for the driver
    (NULL when none), the driver and the trip. Flags without a city are left out.
    """
    flags = fraud_orders.filter("launch_region_id is not null").select(F.col("launch_region_id").alias("city_id"), "id").distinct()
    chosen = of_flagged(trips, flags).select("id", "driver_id").distinct().join(drivers.select("driver_id"), "driver_id", "left_semi")
    sessions = fraud_verifies.join(chosen.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    cleared = trip_review_status(sessions, latest).filter("cleared").select(F.col("order_id").alias("id"))
    ext_ids = directory.select(F.col("id").alias("driver_id"), F.col("ext_id").alias("driver_ext_id")).distinct()
    return (
        flags.join(chosen, "id")
        .join(cleared, "id", "left_anti")
        .join(ext_ids, "driver_id", "left")
        .select("city_id", "driver_ext_id", "driver_id", F.col("id").alias("order_id"))
        .orderBy(F.desc("driver_id"), "city_id", "order_id", "driver_ext_id")
    )


def expand_copies(df: DataFrame, copies: Column) -> DataFrame:
    """Repeat each row `copies` times, in chunks so no single array grows large."""
    chunk = F.lit(_COPY_CHUNK)
    return (
        df.withColumn("_copies", copies)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / chunk).cast("int"))))
        .withColumn("_n", F.least(chunk, F.col("_copies") - F.col("_chunk") * chunk).cast("int"))
        .withColumn("_row", F.explode(F.array_repeat(F.lit(True), F.col("_n"))))
        .drop("_copies", "_chunk", "_n", "_row")
    )


def review_chain(period_flags: DataFrame, trips: DataFrame, fraud_verifies: DataFrame, latest: DataFrame) -> DataFrame:
    """Per run, each flagged trip joined to every trip row with its id, each with its
    sessions (or one NULL session) and each session with its latest verdicts (or NULLs).

    One output row per combination, so copies of flags or trips multiply rows. Copies are
    counted before the joins (the joins see distinct keys only) and re-expanded after.
    """
    flags = period_flags.groupBy(*RUN_KEY, F.col("id").alias("order_id"), F.col("state").alias("flag_state")).agg(
        F.count(F.lit(1)).alias("flag_copies")
    )
    trip_rows = of_flagged(trips, period_flags).groupBy(F.col("id").alias("order_id"), F.col("driver_id").alias("trip_driver_id")).agg(
        F.count(F.lit(1)).alias("trip_copies")
    )
    sessions = fraud_verifies.filter(F.col("order_id").isNotNull()).select(
        F.col("id").alias("session_id"), "order_id"
    )
    verdicts = latest.select(
        F.col("session_id").alias("verdict_session"),
        "order_pattern_id",
        F.col("id").alias("resolution_id"),
        "resolution",
    )
    joined = (
        flags.join(trip_rows, "order_id")
        .join(sessions, "order_id", "left")
        .join(verdicts, F.col("session_id") == F.col("verdict_session"), "left")
    )
    return expand_copies(joined, F.col("flag_copies") * F.col("trip_copies")).select(
        *RUN_KEY,
        "order_id",
        "trip_driver_id",
        "flag_state",
        "session_id",
        "order_pattern_id",
        "resolution_id",
        "resolution",
    )


def review_funnel(flags_by_week: DataFrame, status: DataFrame) -> DataFrame:
    """Per city and ISO week of the flag date: flag rows, flagged trips, VERIFIED rows,
    and how many trips were reviewed, confirmed, cleared or are still pending."""
    per_trip = flags_by_week.groupBy(*RUN_KEY, F.col("id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("state") == "VERIFIED").alias("verified_rows"),
    )
    reviewed = F.col("cleared").isNotNull()
    return (
        per_trip.join(status.select("order_id", "confirmed", "cleared"), "order_id", "left")
        .groupBy(*RUN_KEY)
        .agg(
            F.sum("rows").cast("bigint").alias("flags"),
            F.count(F.lit(1)).alias("flagged_trips"),
            F.sum("verified_rows").cast("bigint").alias("verified_rows"),
            F.count_if(reviewed).alias("reviewed_trips"),
            F.count_if(F.coalesce(F.col("confirmed"), F.lit(False))).alias("confirmed_trips"),
            F.count_if(F.coalesce(F.col("cleared"), F.lit(False))).alias("cleared_trips"),
            F.count_if(~reviewed).alias("pending_trips"),
        )
    )


def review_backlog(fraud_orders: DataFrame, fraud_verifies: DataFrame, as_of: Column) -> DataFrame:
    """Flagged trip ids no review session has touched, with how many whole days they have
    waited at `as_of` since first flagged."""
    sessions = fraud_verifies.filter(F.col("order_id").isNotNull()).select(F.col("order_id").alias("id")).distinct()
    return (
        fraud_orders.join(sessions, "id", "left_anti")
        .groupBy(F.col("id").alias("order_id"))
        .agg(
            F.count(F.lit(1)).alias("flag_rows"),
            F.min("flagged_ts").alias("first_flagged_ts"),
            F.min("launch_region_id").alias("city_id"),
            F.min("date").alias("first_date"),
        )
        .withColumn("age_days", whole_days_between(F.col("first_flagged_ts"), as_of))
    )


def verdict_reversals(fraud_resolutions: DataFrame) -> DataFrame:
    """Trip patterns with two or more different non-NULL verdict texts, with their first
    and last verdict and whether one session itself holds two different verdicts."""
    rows = fraud_resolutions.filter(F.col("order_pattern_id").isNotNull())
    per_session = rows.groupBy("order_pattern_id", "session_id").agg(
        (F.count_distinct("resolution") >= 2).alias("changed_here")
    )
    changed = per_session.groupBy("order_pattern_id").agg(F.bool_or("changed_here").alias("changed_in_session"))
    summary = rows.groupBy("order_pattern_id").agg(
        F.count(F.lit(1)).alias("verdicts"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("resolution").alias("texts"),
        F.max(F.struct(-F.col("id"), F.col("session_id"), F.col("resolution"))).alias("first"),
        F.max(F.struct("id", "session_id", "resolution")).alias("last"),
    )
    return (
        summary.filter(F.col("texts") >= 2)
        .join(changed, "order_pattern_id")
        .select(
            "order_pattern_id",
            "verdicts",
            "sessions",
            F.col("first.resolution").alias("first_resolution"),
            F.col("last.resolution").alias("last_resolution"),
            "changed_in_session",
        )
    )


def unresolved_patterns(latest: DataFrame, fraud_verifies: DataFrame) -> DataFrame:
    """Patterns whose latest verdict is neither exactly 'YES' nor exactly 'NO', with the
    trip of the verdict's session (NULL when the session is unknown)."""
    sessions = fraud_verifies.select(F.col("id").alias("session_id"), "order_id")
    open_verdicts = latest.filter(
        F.col("order_pattern_id").isNotNull()
        & (F.col("resolution").isNull() | ~F.col("resolution").isin("YES", "NO"))
    )
    return open_verdicts.join(sessions, "session_id", "left").select(
        "order_pattern_id", "id", "session_id", "resolution", "order_id"
    )


def first_review_latency(fraud_orders: DataFrame, fraud_verifies: DataFrame) -> DataFrame:
    """Per flagged trip id with a session: hours from its first flag load to its first
    review session (negative values kept)."""
    first_flag = fraud_orders.groupBy(F.col("id").alias("order_id")).agg(F.min("flagged_ts").alias("first_flagged_ts"))
    first_session = (
        fraud_verifies.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("started_ts").alias("first_started_ts"))
    )
    return first_flag.join(first_session, "order_id").select(
        "order_id", hours_between(F.col("first_flagged_ts"), F.col("first_started_ts")).alias("latency_hours")
    )
