"""ISO week arithmetic at year boundaries, checked against Python's ISO calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bonusguard.functions.calendar import (
    date_from_yyyymmdd,
    iso_week,
    iso_week_monday,
    iso_week_valid,
    iso_year,
    period_label,
    yyyymmdd,
)
from bonusguard.functions.ids import digits_key, driver_id_value, normalize_driver_id


def test_week_bounds_and_validity_match_python_for_many_years(spark):
    weeks = spark.range(1990, 2041).select(
        F.col("id").cast("int").alias("y"), F.explode(F.sequence(F.lit(0), F.lit(54))).alias("w")
    )
    monday = iso_week_monday(F.col("y"), F.col("w"))
    rows = weeks.select("y", "w", yyyymmdd(monday).alias("d"), iso_week_valid(F.col("y"), F.col("w")).alias("ok"))
    for r in rows.collect():
        try:
            expected = dt.date.fromisocalendar(r.y, r.w, 1)
        except ValueError:
            expected = None
        assert r.ok == (expected is not None), (r.y, r.w)
        if expected is not None:
            assert r.d == int(expected.strftime("%Y%m%d")), (r.y, r.w)


def test_examples_at_new_year(spark):
    df = spark.createDataFrame([(2026, 53), (2027, 53), (2020, 53), (2021, 53), (2024, 0), (2025, 1)], "y int, w int")
    monday = iso_week_monday(F.col("y"), F.col("w"))
    got = {
        (r.y, r.w): (r.ok, r.d, r.label)
        for r in df.select(
            "y",
            "w",
            iso_week_valid(F.col("y"), F.col("w")).alias("ok"),
            yyyymmdd(monday).alias("d"),
            period_label(monday, F.date_add(monday, 6)).alias("label"),
        ).collect()
    }
    assert got[(2026, 53)] == (True, 20261228, "2026.12.28 - 2027.01.03")
    assert got[(2027, 53)][0] is False
    assert got[(2020, 53)][:2] == (True, 20201228)
    assert got[(2021, 53)][0] is False and got[(2024, 0)][0] is False
    assert got[(2025, 1)][:2] == (True, 20241230)


def test_default_period_is_the_week_before(spark):
    df = spark.createDataFrame(
        [(dt.date(2027, 1, 5),), (dt.date(2026, 12, 30),), (dt.date(2027, 1, 12),), (dt.date(2021, 1, 5),)], "d date"
    )
    before = F.date_sub(F.col("d"), 7)
    got = [(r.y, r.w) for r in df.select(iso_year(before).alias("y"), iso_week(before).alias("w")).collect()]
    assert got == [(2026, 53), (2026, 52), (2027, 1), (2020, 53)]


def test_yyyymmdd_dates_must_be_real_days(spark):
    values = [20240229, 20230229, 20261232, 2026105, 20261305, -20260101, 10000101, None]
    df = spark.createDataFrame([(v,) for v in values], "n int")
    got = [r.day for r in df.select(date_from_yyyymmdd(F.col("n")).alias("day")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, dt.date(1000, 1, 1), None]


def test_driver_text_normalization(spark):
    # Made-up spellings of driver ids, including junk and a value beyond 64 bits.
    texts = ["3", "003", " 3 ", "3 3", "+3", "3.0", "", "n/a", None, "\t3", "18000000000000000600",
             "0018000000000000000600", "123456789012345678901"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        normalize_driver_id(F.col("t")).alias("strict"), driver_id_value(F.col("t")).alias("value"),
        digits_key(F.col("t")).alias("key"),
    ).collect()
    strict = [None if r.strict is None else int(r.strict) for r in rows]
    value = [None if r.value is None else int(r.value) for r in rows]
    assert strict == [3, 3, 3, None, None, None, None, None, None, None, 18000000000000000600, None, None]
    assert value == [3, 3, 3, None, None, None, None, None, None, None, 18000000000000000600,
                     18000000000000000600, None]
    assert rows[1].key == "3" and rows[11].key == "18000000000000000600"
