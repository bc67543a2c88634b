"""Import of the fact tables from an operational SQL warehouse into the lake.

A warehouse table is read over JDBC in parallel slices, one task each. Ids are dealt out by
remainder, which spreads them evenly and works beyond 64 bits. Rows are conformed
to the declared schema before they are written, so a type drift in the warehouse fails
the import instead of reaching the reports.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusguard.sources.schemas import FACT_TABLES, INPUT_SCHEMAS
from bonusguard.sources.tables import Tables, conform


def slice_predicates(column: str, slices: int) -> list[str]:
    """Conditions that put every row in exactly one slice, by the remainder of a number of
    any size; NULLs go to the first."""
    conditions = [f"ABS(MOD({column}, {slices})) = {i}" for i in range(slices)]
    conditions[0] = f"({conditions[0]} OR {column} IS NULL)"
    return conditions


def jdbc_table_reader(
    spark: SparkSession, url: str, properties: dict[str, str], num_partitions: int = 64, schema_prefix: str = ""
) -> Callable[[str], DataFrame]:
    """A function reading one fact table from the warehouse in `num_partitions` slices."""

    def read(name: str) -> DataFrame:
        column = "id" if name != "counter_history" else "driver_id"
        predicates = slice_predicates(column, num_partitions)
        return spark.read.jdbc(url, f"{schema_prefix}{name}", predicates=predicates, properties=properties)

    return read


def import_fact_tables(
    spark: SparkSession, read: Callable[[str], DataFrame], target_dir: str, mode: str = "errorifexists"
) -> DataFrame:
    """Copy the six fact tables through `read` into `<target_dir>/<name>.parquet` with
    declared types; returns the row count of each copy as read back."""
    counts = []
    for name in FACT_TABLES:
        path = os.path.join(target_dir, f"{name}.parquet")
        conform(read(name), INPUT_SCHEMAS[name]).write.mode(mode).parquet(path)
        counts.append(
            spark.read.schema(INPUT_SCHEMAS[name]).parquet(path).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "rows")
        )
    result = counts[0]
    for df in counts[1:]:
        result = result.unionByName(df)
    return result


def lake_table_reader(spark: SparkSession, source_dir: str) -> Callable[[str], DataFrame]:
    """A reader over Parquet copies, for sources already exported from the warehouse."""
    tables = Tables.from_dir(spark, source_dir)
    return tables.table
