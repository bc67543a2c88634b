"""Inputs that typing errors, odd ids and small groups produce."""

from __future__ import annotations

from pyspark.sql import functions as F

from bonusguard.functions.calendar import iso_week_valid
from bonusguard.functions.ids import driver_id_value, normalize_driver_id
from bonusguard.operators.estimates import distinct_estimate
from bonusguard.operators.models import counter_final_forecast
from bonusguard.sources.warehouse import slice_predicates


def test_absurd_weeks_are_invalid(spark):
    rows = [(2026, 999999999), (2147483647, 1), (2026, -5), (0, 1), (None, 1), (2026, 53)]
    df = spark.createDataFrame(rows, "y int, w int")
    assert [r[0] for r in df.select(iso_week_valid(F.col("y"), F.col("w"))).collect()] == [False] * 5 + [True]


def test_line_break_is_no_digit(spark):
    df = spark.createDataFrame([("123\n",), (" 123 ",)], "t string")
    for parse in (normalize_driver_id, driver_id_value):
        assert [r[0] for r in df.select(parse(F.col("t"))).collect()] == [None, 123]


def test_small_groups_are_counted_exactly(spark):
    df = spark.range(15 * 500).selectExpr("id % 500 as g", "id * 7919 as driver")
    assert df.groupBy("g").agg(distinct_estimate("driver").alias("n")).filter("round(n) != 15").count() == 0


def test_slices_hold_every_id_once(spark):
    rows = [(None,), ("18000000000000000601",), ("-7",), ("0",), *((str(i),) for i in range(40))]
    df = spark.createDataFrame(rows, "t string").select(F.col("t").cast("decimal(20,0)").alias("id"))
    hits = sum(F.coalesce(F.expr(p), F.lit(False)).cast("int") for p in slice_predicates("id", 7))
    assert [r[0] for r in df.select(hits).collect()] == [1] * len(rows)


def test_forecast_ignores_later_weeks(spark):
    rows = [(d, 1, 2026, w, 40 + d + w, 10 + d % 5, 60.0 + d % 7, 39 + d + w if w > 41 else None) for d in range(30) for w in range(41, 47)]
    frame = spark.createDataFrame(
        rows, "driver_id long, launch_region_id int, year int, week int, actual long, early_counter long, early_hours double, previous_actual long"
    )
    upto = lambda df, week: {(r.driver_id, r.iso_week): r.forecast for r in counter_final_forecast(df).filter(f"iso_week <= {week}").collect()}
    changed = frame.withColumn("actual", F.expr("if(week > 44, actual * 3, actual)"))
    assert upto(frame, 44) == upto(changed, 44)
    # The last two weeks of a history are never fitted on, so without the later weeks 43 is the last one to compare.
    assert upto(frame, 43) == upto(frame.filter("week <= 44"), 43)
