"""Driver identity: external ids shared, disagreeing or changing, and accounts linked into groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bonusguard.functions.ids import normalize_driver_id


def ext_id_pairs(counter_history: DataFrame, drivers: DataFrame) -> DataFrame:
    """Distinct (external id, driver id, source) pairs from the counters and the directory,
    NULL external ids excluded."""
    counters = counter_history.select(
        F.col("driver_ext_id").alias("ext_id"), "driver_id", F.lit("counters").alias("source")
    )
    directory = drivers.select("ext_id", F.col("id").alias("driver_id"), F.lit("directory").alias("source"))
    return counters.unionByName(directory).filter(F.col("ext_id").isNotNull()).distinct()


def ext_id_sharing(counter_history: DataFrame, drivers: DataFrame) -> DataFrame:
    """External ids (exact text) used by two or more driver ids, with where they occur."""
    return (
        ext_id_pairs(counter_history, drivers)
        .groupBy("ext_id")
        .agg(
            F.count_distinct("driver_id").alias("driver_ids"),
            F.min("driver_id").alias("min_driver_id"),
            F.max("driver_id").alias("max_driver_id"),
            F.bool_or(F.col("source") == "counters").alias("in_counters"),
            F.bool_or(F.col("source") == "directory").alias("in_directory"),
        )
        .filter(F.col("driver_ids") >= 2)
    )


def ext_id_disagreement(counter_history: DataFrame, drivers: DataFrame) -> DataFrame:
    """Driver ids whose counter external id differs (exact text, NULL differs from text)
    from an external id of the directory, or from NULL when the directory lacks the id."""
    counters = counter_history.select("driver_id", F.col("driver_ext_id").alias("counter_ext_id")).distinct()
    directory = drivers.select(F.col("id").alias("driver_id"), F.col("ext_id").alias("directory_ext_id")).distinct()
    return (
        counters.join(directory, "driver_id", "left")
        .filter(~F.col("counter_ext_id").eqNullSafe(F.col("directory_ext_id")))
        .select("driver_id", "counter_ext_id", "directory_ext_id")
    )


def driver_links(counter_history: DataFrame, drivers: DataFrame, fraud_orders: DataFrame, trips: DataFrame) -> DataFrame:
    """Undirected links between driver ids, as (src, dst) edges.

    Ids sharing an external id (trimmed, upper-cased) are linked to the smallest id of
    that external id: a star per id, never all pairs, so a widely shared id costs edges
    linear in its members. A flag whose valid driver differs from the flagged trip's
    driver links the two.
    """
    shared = (
        counter_history.select(F.col("driver_ext_id").alias("ext"), "driver_id")
        .unionByName(drivers.select(F.col("ext_id").alias("ext"), F.col("id").alias("driver_id")))
        .select(F.upper(F.trim(F.col("ext"))).alias("ext"), "driver_id")
        .filter(F.col("ext").isNotNull() & F.col("driver_id").isNotNull())
        .distinct()
    )
    hubs = shared.groupBy("ext").agg(F.min("driver_id").alias("hub"))
    star = shared.join(hubs, "ext").select(F.col("driver_id").alias("src"), F.col("hub").alias("dst"))
    flag_drivers = fraud_orders.select("id", normalize_driver_id(F.col("driver_id")).alias("flag_driver")).filter(
        F.col("flag_driver").isNotNull()
    )
    trip_drivers = trips.select("id", F.col("driver_id").alias("trip_driver")).filter(F.col("trip_driver").isNotNull())
    mismatch = (
        flag_drivers.join(trip_drivers, "id")
        .filter(F.col("flag_driver") != F.col("trip_driver"))
        .select(F.col("flag_driver").alias("src"), F.col("trip_driver").alias("dst"))
    )
    return star.unionByName(mismatch).filter(F.col("src") != F.col("dst")).distinct()


def ext_id_periods(drivers: DataFrame) -> DataFrame:
    """Periods in which a driver's external id stayed the same: driver_id, ext_id, valid_from
    and valid_to (not included; NULL for the current one), which adjoin without gaps.

    Of rows registered at one moment the largest text counts, NULL least. NULL is a value of
    its own, and an id taken up again starts a new period.
    """
    in_time = Window.partitionBy("driver_id").orderBy("valid_from")
    moments = drivers.groupBy(F.col("id").alias("driver_id"), F.col("created_ts").alias("valid_from")).agg(F.max("ext_id").alias("ext_id"))
    before = F.lag(F.struct("ext_id")).over(in_time)
    starts = moments.withColumn("before", before).filter(F.col("before").isNull() | ~F.col("before.ext_id").eqNullSafe(F.col("ext_id")))
    return starts.select("driver_id", "ext_id", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))


def driver_ext_id_history(drivers: DataFrame) -> DataFrame:
    """`ext_id_periods` with `shared_with`: how many other drivers hold exactly the same
    external id at some moment of the period (0 for NULL).

    Holders are counted, never paired, so an id shared by very many drivers stays cheap. Those
    who hold the id when a period starts, and those who take it up before it ends, follow from
    running totals. Only drivers who had the id before and return to it within the period need
    a join, with the distinct breaks of that id.
    """
    forever = F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")
    periods = ext_id_periods(drivers)
    held = periods.filter("ext_id is not null").withColumn("until", F.coalesce("valid_to", forever))
    held = held.withColumn("left_at", F.lag("until").over(Window.partitionBy("driver_id", "ext_id").orderBy("valid_from")))
    one, none = F.lit(1), F.lit(0)
    changes = (
        held.select("ext_id", F.col("valid_from").alias("at"), one.alias("began"), none.alias("ended"), F.col("left_at").isNull().cast("int").alias("first"))
        .unionByName(held.select("ext_id", F.col("until").alias("at"), none.alias("began"), one.alias("ended"), none.alias("first")))
        .groupBy("ext_id", "at")
        .agg(F.sum("began").alias("began"), F.sum("ended").alias("ended"), F.sum("first").alias("first"))
    )
    # Running totals in two levels: over the days of an external id, then within each day.
    days = changes.groupBy("ext_id", F.to_date("at").alias("day")).agg(F.sum(F.col("began") - F.col("ended")).alias("holding"), F.sum("first").alias("firsts"))
    earlier = Window.partitionBy("ext_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("ext_id", "day", F.coalesce(F.sum("holding").over(earlier), none).alias("holding"), F.coalesce(F.sum("firsts").over(earlier), none).alias("firsts"))
    so_far = Window.partitionBy("ext_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.withColumn("day", F.to_date("at")).join(days, ["ext_id", "day"]).select(
        "ext_id",
        "at",
        (F.col("holding") + F.sum(F.col("began") - F.col("ended")).over(so_far)).alias("holders"),
        (F.col("firsts") + F.sum("first").over(so_far)).alias("firsts"),
        "first",
    )
    at_start = totals.select("ext_id", F.col("at").alias("valid_from"), "holders", F.col("firsts").alias("firsts_before"))
    at_end = totals.select("ext_id", F.col("at").alias("until"), (F.col("firsts") - F.col("first")).alias("firsts_by_end"))
    breaks = held.filter("left_at is not null").groupBy("ext_id", "left_at", F.col("valid_from").alias("back_at")).agg(F.count("*").alias("n"))
    spans = held.select("ext_id", "valid_from", "until").distinct()
    during = (F.col("b.left_at") <= F.col("p.valid_from")) & (F.col("p.valid_from") < F.col("b.back_at")) & (F.col("b.back_at") < F.col("p.until"))
    back = spans.alias("p").join(breaks.alias("b"), (F.col("p.ext_id") == F.col("b.ext_id")) & during)
    back = back.groupBy("p.ext_id", "p.valid_from", "p.until").agg(F.sum("n").alias("returned"))
    others = F.col("holders") - 1 + F.col("firsts_by_end") - F.col("firsts_before") + F.coalesce("returned", none)
    counted = (
        spans.join(at_start, ["ext_id", "valid_from"])
        .join(at_end, ["ext_id", "until"])
        .join(back, ["ext_id", "valid_from", "until"], "left")
        .select("ext_id", "valid_from", "until", others.cast("bigint").alias("shared_with"))
    )
    return (
        periods.withColumn("until", F.coalesce("valid_to", forever))
        .join(counted, ["ext_id", "valid_from", "until"], "left")
        .select("driver_id", "ext_id", "valid_from", "valid_to", F.coalesce("shared_with", F.lit(0)).cast("bigint").alias("shared_with"))
    )
