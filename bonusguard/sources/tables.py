"""Typed access to the input tables.

`Tables` hands out one DataFrame per input, always conformed to the declared schema. The
tables can come from a folder of Parquet files (one `<name>.parquet` per table), from a
catalog database, or from DataFrames built in memory. Reads are lazy: nothing is scanned
until an action runs, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bonusguard.sources.schemas import INPUT_SCHEMAS


# Paths whose stored schema was checked in this process, with whether the declared types
# can be read directly (True) or need a cast after reading (False).
_CHECKED: dict[str, bool] = {}


def read_declared(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read `path` with the declared schema.

    The first read of a path in a process looks at the stored schema: a declared column
    that is missing raises, instead of coming back as NULLs. When every stored type equals
    the declared one, later reads pass the declared schema to the reader and skip schema
    inference; otherwise the stored types are read and cast.
    """
    if path not in _CHECKED:
        stored = {f.name: f.dataType for f in spark.read.format(fmt).load(path).schema.fields}
        missing = [f.name for f in schema.fields if f.name not in stored]
        if missing:
            raise ValueError(f"{path} lacks declared columns {missing}")
        _CHECKED[path] = all(stored[f.name] == f.dataType for f in schema.fields)
    if _CHECKED[path]:
        return spark.read.format(fmt).schema(schema).load(path)
    return conform(spark.read.format(fmt).load(path), schema)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types.

    A missing column raises an analysis error (unlike `DataFrame.to`, which would fill it
    with NULLs); extra columns are dropped.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazily loaded, schema-conformed input tables, addressed by name or attribute."""

    def __init__(self, spark: SparkSession, loaders: Mapping[str, Callable[[], DataFrame]]):
        self.spark = spark
        self._loaders = dict(loaders)
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, fmt: str = "parquet") -> Tables:
        """Tables stored as `<source_dir>/<name>.<fmt>` files or folders."""

        def loader(name: str) -> Callable[[], DataFrame]:
            path = os.path.join(source_dir, f"{name}.{fmt}")
            return lambda: read_declared(spark, path, fmt, INPUT_SCHEMAS[name])

        return cls(spark, {name: loader(name) for name in INPUT_SCHEMAS})

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Tables:
        """Tables registered in a catalog database under their own names."""
        return cls(spark, {name: (lambda n=name: spark.table(f"{database}.{n}")) for name in INPUT_SCHEMAS})

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> Tables:
        """Tables given as DataFrames; tables not given are empty."""
        loaders = {}
        for name, schema in INPUT_SCHEMAS.items():
            if name in frames:
                loaders[name] = lambda df=frames[name]: df
            else:
                loaders[name] = lambda s=schema: spark.createDataFrame([], s)
        return cls(spark, loaders)

    def replace(self, **frames: DataFrame) -> Tables:
        """A copy in which the named tables are replaced by the given DataFrames."""
        loaders = dict(self._loaders)
        for name, df in frames.items():
            loaders[name] = lambda df=df: df
        return Tables(self.spark, loaders)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            df = self._loaders[name]()
            if df.schema != INPUT_SCHEMAS[name]:
                df = conform(df, INPUT_SCHEMAS[name])
            self._frames[name] = df
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)
