"""Report tables replace exactly the runs written, clear emptied runs and leave others."""

from __future__ import annotations

import glob
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from bonusguard.plans.publish import detail_table
from bonusguard.sources.report_tables import ReportTable
from bonusguard.sources.schemas import DETAIL_SCHEMA, RUN_KEY


def _rows(spark, rows):
    return spark.createDataFrame(
        [(c, y, w, e, Decimal(drv), o) for c, y, w, e, drv, o in rows], DETAIL_SCHEMA
    )


def _runs(spark, keys):
    return spark.createDataFrame(keys, "city_id int, iso_year int, iso_week int")


def _content(table):
    return sorted((tuple(r) for r in table.read().collect()), key=lambda r: (r[-1], str(r)))


def test_rerun_replaces_requested_runs_and_keeps_others(spark):
    path = tempfile.mkdtemp(prefix="report-table-")
    table = detail_table(spark, path)
    first = [(1, 2026, 41, "A", 5, 10), (1, 2026, 41, "A", 5, 11), (2, 2026, 41, "B", 6, 12)]
    table.replace_runs(_rows(spark, first), _runs(spark, [(1, 2026, 41), (2, 2026, 41)]))
    assert len(_content(table)) == 3

    # Rerun of run (1, 2026, 41) with fewer rows, and run (3, 2026, 41) added.
    second = [(1, 2026, 41, "A", 5, 10), (3, 2026, 41, "C", 7, 13)]
    table.replace_runs(_rows(spark, second), _runs(spark, [(1, 2026, 41), (3, 2026, 41)]))
    got = _content(table)
    assert [r[-1] for r in got] == [10, 12, 13]


def test_run_that_comes_out_empty_is_cleared(spark):
    path = tempfile.mkdtemp(prefix="report-table-")
    table = detail_table(spark, path)
    table.replace_runs(_rows(spark, [(1, 2026, 41, "A", 5, 10)]), _runs(spark, [(1, 2026, 41)]))
    table.replace_runs(_rows(spark, []), _runs(spark, [(1, 2026, 41)]))
    assert _content(table) == []


def test_writing_twice_gives_the_same_table(spark):
    path = tempfile.mkdtemp(prefix="report-table-")
    table = detail_table(spark, path)
    rows = [(1, 2026, 41, "A", 5, 10), (1, 2026, 41, None, 9, 11)]
    runs = _runs(spark, [(1, 2026, 41)])
    table.replace_runs(_rows(spark, rows), runs)
    once = _content(table)
    table.replace_runs(_rows(spark, rows), runs)
    assert _content(table) == once


def test_detail_rows_are_sorted_by_driver_descending_within_a_run(spark):
    path = tempfile.mkdtemp(prefix="report-table-")
    table = detail_table(spark, path)
    rows = [(1, 2026, 41, "A", drv, o) for drv, o in [(3, 1), (9, 2), (5, 3), (9, 1), (1, 7)]]
    table.replace_runs(_rows(spark, rows), _runs(spark, [(1, 2026, 41)]))
    stored = spark.read.parquet(f"{path}/city_id=1/iso_year=2026/iso_week=41").collect()
    assert [(int(r.driver_id), r.order_id) for r in stored] == [(9, 1), (9, 2), (5, 3), (3, 1), (1, 7)]


def test_side_table_load_without_rows_reads_back_empty(spark):
    from bonusguard.sources.report_tables import append_load

    target = tempfile.mkdtemp(prefix="side-table-")
    first = append_load(spark.createDataFrame([(1, "bad_date")], "id long, reason string"), target)
    assert [tuple(r) for r in first.collect()] == [(1, "bad_date")]
    empty = append_load(spark.createDataFrame([], "id long, reason string"), target)
    assert empty.count() == 0
    fresh = append_load(spark.createDataFrame([], "id long, reason string"), tempfile.mkdtemp(prefix="side-table-"))
    assert fresh.count() == 0


def test_large_run_is_written_by_several_tasks_in_order(spark):
    schema = T.StructType([*[T.StructField(k, T.IntegerType()) for k in RUN_KEY], T.StructField("n", T.LongType())])
    path = os.path.join(tempfile.mkdtemp(prefix="large-run-"), "table")
    rows = spark.range(20_000).selectExpr("1 as city_id", "2026 as iso_year", "41 as iso_week", "id as n")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ReportTable(spark, path, schema, [F.desc("n")]).replace_runs(rows, _runs(spark, [(1, 2026, 41)]))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(glob.glob(f"{path}/*/*/*/*.parquet"))
    written = [r.n for file in files for r in spark.read.parquet(file).collect()]
    assert len(files) > 1 and written == list(range(19_999, -1, -1))
