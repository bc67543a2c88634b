"""Presentation and import queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bonusguard.operators.presentation import localized_summary_view as localize
from bonusguard.operators.reports import FraudReport
from bonusguard.session import new_work_dir
from bonusguard.sources import warehouse
from bonusguard.sources.tables import Tables


def localized_summary_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weekly summary with the workbook's display headers, city and sheet label."""
    t = Tables.from_dir(spark, source_dir)
    return localize(FraudReport(t).summary, t.cities)


def source_import(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    jdbc_url: str | None = None,
    jdbc_properties: dict[str, str] | None = None,
) -> DataFrame:
    """Copy the six fact tables into the lake with declared types.

    With `jdbc_url`, tables are read from the warehouse in parallel slices; otherwise from
    the Parquet exports in `source_dir`. The copies go to `target_dir` (by default a new
    folder under the session's checkpoint folder). Returns rows per copied table.
    """
    target = target_dir or new_work_dir(spark, "lake")
    if jdbc_url:
        read = warehouse.jdbc_table_reader(spark, jdbc_url, jdbc_properties or {})
    else:
        read = warehouse.lake_table_reader(spark, source_dir)
    return warehouse.import_fact_tables(spark, read, target)
