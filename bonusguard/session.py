"""Spark session settings and the shared working folder.

Jobs that write intermediate tables or streaming checkpoints put them under the folder
the cluster names in `spark.checkpoint.dir`, which must be on shared storage. Only a
local (single machine) session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins from measured sizes
# (broadcasting only sides under the threshold, sort-merge otherwise), splits skewed
# partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Remove a checkpoint's files once nothing references its data any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "bonusguard", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; `conf` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh temporary folder only for a local
    session that has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bonusguard-"))
        current = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, for one run of one job."""
    return os.path.join(shared_dir(spark), "bonusguard", f"{purpose}-{uuid.uuid4().hex}")


# Bytes of rows that reach a Python worker at once. Spark counts 10,000 rows by default, however
# long their texts are, and holds such a batch several times over on its way to the worker.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
MOST_BATCH_BYTES = "4m"


@contextmanager
def bounded_batches(spark: SparkSession) -> Iterator[None]:
    """Bound the bytes of a batch sent to Python in the block, unless the session already does."""
    if spark.conf.get(BATCH_BYTES, None) is not None:
        yield
        return
    spark.conf.set(BATCH_BYTES, MOST_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES)


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` once as a Parquet table under the shared folder and read it back.

    Cuts the lineage: later steps and lost executors reread the table instead of
    recomputing it. Use `discard` once nothing reads it any more.
    """
    path = new_work_dir(df.sparkSession, purpose)
    with bounded_batches(df.sparkSession):
        df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_at = path
    _stored[path] = table
    return table


# Tables that `store` made in this process and nothing has deleted yet.
_stored: dict[str, DataFrame] = {}


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete, at the end of the block, the tables that `store` made in it, but for those passed
    to the function it gives."""
    before, kept = set(_stored), []
    try:
        yield lambda table: kept.append(table.stored_at) or table
    finally:
        for path in set(_stored) - before - set(kept):
            discard(_stored[path])


def discard(table: DataFrame) -> None:
    """Delete the files of a table that `store` made in this process."""
    _stored.pop(table.stored_at, None)
    spark = table.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table.stored_at)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists on its file system (any Hadoop-supported store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)
