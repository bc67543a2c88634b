"""Choose documents that read like a target corpus, by importance resampling.

Words and word pairs are hashed into a fixed number of buckets. The target and the raw
corpus each give a distribution over buckets; a document's weight is the ratio of its
probabilities under the two. Adding Gumbel noise to the log weight and taking the top k
samples k documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bonusguard.llm.hashing import ngram_hashes, text_chunks, word_hashes
from bonusguard.session import store

BUCKETS = 10_000


def hashed_features(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, text of each feature, bucket of each feature) for runs of texts."""
    for first, data, offsets in text_chunks(batch.column("text")):
        words, before = word_hashes(data, offsets)
        pairs, pairs_before = ngram_hashes(words, before, 2)
        rows = np.arange(len(offsets) - 1)
        text = np.concatenate([np.repeat(rows, np.diff(before)), np.repeat(rows, np.diff(pairs_before))])
        yield first, text, (np.concatenate([words, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, _, bucket in hashed_features(batch):
            total += np.bincount(bucket, minlength=BUCKETS)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])


def distribution(texts: DataFrame) -> np.ndarray:
    """Smoothed log probability of each bucket."""
    rows = texts.select("text").mapInArrow(bucket_counts, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.ones(BUCKETS)
    counts[rows["bucket"].to_numpy(int)] += rows["n"].to_numpy(float)
    return np.log(counts / counts.sum())


def log_weights(batches: Iterator[pa.RecordBatch], ratio: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = np.zeros(batch.num_rows)
        for first, text, bucket in hashed_features(batch):
            sums = np.bincount(text, ratio[bucket])
            out[first : first + len(sums)] = sums
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out)], ["id", "log_weight"])


def last_of_top(scored: DataFrame, k: int, small: int = 100_000) -> tuple[float, object]:
    """Key and id of the k-th row by falling key, then id.

    Counts in equal-width bins narrow the range until few rows are left to sort. Repeated
    rows have one key, so they are counted before the sort.
    """
    low, high, above = *scored.agg(F.min("key"), F.max("key")).first(), 0
    while True:
        part = scored.filter(F.col("key").between(low, high))
        width = (high - low) / 1000
        if width == 0 or low + width == low or part.count() <= small:
            rest = part.groupBy("key", "id").agg(F.count("*").alias("n"))
            rest = rest.withColumn("reached", F.sum("n").over(Window.orderBy(F.desc("key"), "id")))
            return tuple(rest.filter(F.col("reached") >= k - above).orderBy("reached").select("key", "id").first())
        number = F.least(F.floor((F.col("key") - low) / width), F.lit(999))
        bins = part.groupBy(number.alias("b")).agg(F.count("*").alias("n"), F.min("key").alias("lo"), F.max("key").alias("hi"))
        for r in sorted(bins.collect(), reverse=True):
            if above + r.n >= k:
                low, high = r.lo, r.hi
                break
            above += r.n


def importance_resampling(
    docs: DataFrame, target: DataFrame, share: float, id_col: str = "doc_id", most_target: int = 20_000, seed: int = 5
) -> DataFrame:
    """Sample `share` of the documents in proportion to how well they fit the target.

    `target` holds the ids of documents that belong to the target; up to `most_target` of
    them, chosen by a hash of their id, give its distribution. All documents give the raw
    one. Returns one row per document: the id, log_weight, key (with noise, the same on
    every run) and kept. Rows that repeat an id and text are kept or left together. NULL
    and empty texts weigh 0. Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    chosen = target.select(F.col(id_col).alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(most_target)
    # At most `most_target` ids are sent to the executors.
    ratio = distribution(texts.join(F.broadcast(chosen), "id", "left_semi")) - distribution(texts)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 12) + 0.5) / float(1 << 52)
    scored = store(
        texts.mapInArrow(lambda it: log_weights(it, ratio), f"id {kind}, log_weight double").withColumn(
            "key", F.col("log_weight") - F.log(-F.log(uniform))
        ),
        "importance",
    )
    k = round(share * scored.count())
    if k == 0:
        kept = F.lit(False)
    else:
        key, last = last_of_top(scored, k)
        first = F.coalesce(F.col("id").isNull() | (F.col("id") <= F.lit(last)), F.lit(False))
        kept = (F.col("key") > key) | ((F.col("key") == key) & first)
    return scored.select(F.col("id").alias(id_col), "log_weight", "key", kept.alias("kept"))


def quality_resampling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample documents that read like those labelled good, as many as the labels suggest."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    share = labels.agg(F.avg("quality")).first()[0] or 0.0
    return importance_resampling(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels.filter("quality = 1"), share)
