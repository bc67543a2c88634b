"""Report tables: Parquet folders partitioned by the run key, rewritten one run at a time.
Another key, such as the reason of a rejected request, works in the same way.

A job publishes a set of runs. For each of them, the table afterwards holds exactly the
rows the job computed, and partitions of other runs are left as they were:

* runs with rows are written with dynamic partition overwrite, so Spark replaces only
  the partitions present in the data, staging the files and moving them at commit;
* runs that came out empty but still hold rows from an earlier job are overwritten with
  an empty partition, so those rows disappear (dynamic overwrite alone would leave them).

Every step replaces whole partitions with values computed from the inputs, so writing the
same input twice, or rerunning after a stop at any point, ends in the same table.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bonusguard.session import path_exists
from bonusguard.sources.schemas import RUN_KEY


class ReportTable:
    """A Parquet report table at `path`, partitioned by `key` (by default the run key)."""

    def __init__(
        self, spark: SparkSession, path: str, schema: T.StructType, order: list[Column] | None = None, key: list[str] = RUN_KEY
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.order = order or []
        self.key = key
        self.data_schema = T.StructType([f for f in schema.fields if f.name not in key])

    def ensure(self) -> None:
        """Create the table (an empty folder with its schema) if it does not exist yet."""
        if not path_exists(self.spark, self.path):
            self.spark.createDataFrame([], self.schema).write.mode("append").partitionBy(*self.key).parquet(self.path)

    def read(self) -> DataFrame:
        """The whole table with declared types, columns in declared order."""
        df = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(self.path)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def _covering(self, keys: list) -> Column:
        """A partition filter covering the run keys `keys`: every key column within the
        values the keys use. It selects a superset of the runs (a join narrows it), and
        lets Spark skip the files of every other partition."""
        if not keys:
            return F.lit(False)
        return reduce(lambda a, b: a & b, [F.col(k).isin(sorted({row[k] for row in keys})) for k in self.key])

    def _keys(self, runs: DataFrame) -> tuple[list, DataFrame]:
        """The distinct run keys of `runs`, collected (runs are few), and as a DataFrame."""
        keys = runs.select(*self.key).distinct().collect()
        return keys, self.spark.createDataFrame(keys, runs.select(*self.key).schema)

    def read_runs(self, runs: DataFrame) -> DataFrame:
        """The rows of the given runs, reading only their partitions."""
        keys, keyed = self._keys(runs)
        return self.read().filter(self._covering(keys)).join(keyed, self.key, "left_semi")

    def _partition_path(self, run: dict) -> str:
        return os.path.join(self.path, *[f"{k}={run[k]}" for k in self.key])

    def replace_runs(self, rows: DataFrame, runs: DataFrame) -> None:
        """Make the table hold exactly `rows` for every run of `runs`.

        `rows` must only hold rows of those runs. They are dealt out by ranges of run and
        `order`, so several tasks share a large run and its files follow each other in
        order. The rows are persisted while the job needs them twice (to find runs without rows, and to write);
        a lost cached block is recomputed from its lineage.
        """
        self.ensure()
        rows = rows.select(*[f.name for f in self.schema.fields]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            keys, keyed = self._keys(runs)
            present = rows.select(*self.key).distinct()
            stored = self.read().filter(self._covering(keys)).select(*self.key).distinct()
            emptied = (
                keyed.join(present, self.key, "left_anti")
                .join(stored, self.key, "left_semi")
                .collect()
            )
            order = [*self.key, *(self.order or self.data_schema.fieldNames())]
            laid_out = rows.repartitionByRange(*order).sortWithinPartitions(*order)
            (
                laid_out.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*self.key)
                .parquet(self.path)
            )
            empty = self.spark.createDataFrame([], self.data_schema)
            for run in emptied:
                empty.write.mode("overwrite").parquet(self._partition_path(run.asDict()))
        finally:
            rows.unpersist()


def append_load(rows: DataFrame, target: str) -> DataFrame:
    """Append `rows` to the side table at `target` under a new `load_id` partition and
    return this load's rows as read back. Earlier loads are kept as they are."""
    load_id = uuid.uuid4().hex
    tagged = rows.withColumn("load_id", F.lit(load_id))
    tagged.write.mode("append").partitionBy("load_id").parquet(target)
    # Read with the known schema: a load without rows leaves no file to infer it from.
    stored = rows.sparkSession.read.schema(tagged.schema).option("basePath", target).parquet(target)
    return stored.filter(F.col("load_id") == load_id).select(*rows.columns)
