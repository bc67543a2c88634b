"""Stored tables: how rows reach Python workers while one is written."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from bonusguard.session import BATCH_BYTES, store


def largest_batch(texts):
    def batch_sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes], "n": [batch.num_rows]})

    sizes = store(texts.mapInArrow(batch_sizes, "bytes long, n long"), "batch-sizes")
    return sizes.agg(F.max("bytes"), F.sum("n")).first()


def test_long_texts_reach_python_in_batches_of_bounded_size(spark):
    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("word "), 1000).alias("text"))
    most, rows = largest_batch(texts)
    assert rows == 4000
    assert most < 5_000_000
    assert spark.conf.get(BATCH_BYTES, None) is None


def test_a_text_beyond_the_size_of_a_batch_arrives_whole(spark):
    texts = spark.range(0, 3, 1, 1).select(F.repeat(F.lit("word "), 1_200_000).alias("text"))
    most, rows = largest_batch(texts)
    assert rows == 3
    assert 6_000_000 <= most < 7_000_000


def test_a_size_set_for_the_session_is_kept(spark):
    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("word "), 100).alias("text"))
    spark.conf.set(BATCH_BYTES, "100k")
    try:
        most, rows = largest_batch(texts)
        assert spark.conf.get(BATCH_BYTES) == "100k"
    finally:
        spark.conf.unset(BATCH_BYTES)
    assert rows == 4000
    assert most < 110_000
