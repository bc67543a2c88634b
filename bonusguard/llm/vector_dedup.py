"""Near-duplicate embeddings: random-hyperplane hashing, exact cosine, components.

The signs of a vector's products with random hyperplanes form its bucket in each of several
tables. Vectors meeting in a bucket are compared exactly, block against block; a pair that
shares several buckets counts in the first one only. Connected components join the links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bonusguard.llm.blocks import distinct_buckets, drop_earlier_meetings, in_blocks, linked_counts
from bonusguard.operators.graph import connected_components
from bonusguard.session import store

BLOCK_VECTORS = 2_500


def table_settings(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits per table, growing with the number of rows so that unrelated vectors seldom share a
    bucket, and tables so that a pair at `cosine` meets with probability `recall`."""
    bits = max(14, math.ceil(math.log2(4 * max(rows, 1))))
    agree = 1 - math.acos(cosine) / math.pi
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree**bits))


def buckets(batches: Iterator[pa.RecordBatch], bits: int, tables: int) -> Iterator[pa.RecordBatch]:
    """Adds the bucket of every table, and gives the vector as the bytes of its numbers."""
    planes: dict[int, np.ndarray] = {}
    weights = 1 << np.arange(bits, dtype=np.int64)
    for batch in batches:
        keys, raw = [], []
        for vector in batch.column("embedding").to_numpy(zero_copy_only=False):
            v = np.asarray(vector, np.float64)
            v = v / np.abs(v).max()
            v /= np.linalg.norm(v)
            if len(v) not in planes:
                planes[len(v)] = np.random.default_rng(len(v)).standard_normal((tables * bits, len(v)))
            signs = (planes[len(v)] @ v > 0).reshape(tables, bits)
            keys.append(signs @ weights)
            raw.append(vector.tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("label"), pa.array(keys, pa.list_(pa.int64())), pa.array(raw, pa.binary())],
            ["id", "label", "keys", "vector"],
        )


def units(side: dict, number: type) -> np.ndarray:
    """The vectors of a block in double precision, scaled to length 1."""
    v = np.frombuffer(b"".join(side["vector"]), number).reshape(len(side["id"]), -1).astype(np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def close(left: dict, right: dict, cosine: float, number: type) -> np.ndarray:
    """Pairs with at least this cosine that share no bucket of an earlier table."""
    return drop_earlier_meetings(units(left, number) @ units(right, number).T >= cosine, left, right)


def vector_dedup(
    vectors: DataFrame, id_col: str = "vec_id", cosine: float = 0.98, recall: float = 0.9999
) -> DataFrame:
    """Link vectors of one label whose cosine is at least `cosine`, in double precision.

    Returns one row per vector: the id; n_links, the other vectors linked to it directly;
    component_id, the smallest id reachable over links, itself included; and kept, true if
    that is its own. Vectors without a label, and those that are NULL, empty, zero or hold
    NULL or non-finite numbers, link with nothing, as do vectors of different length. Equal
    vectors are compared once. Ids must be unique and not NULL; other columns are ignored.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    single = vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType(), vectors.schema["embedding"].dataType.containsNull)
    number, embedding = (np.float32, "array<float>") if single else (np.float64, "array<double>")
    given = vectors.select(
        F.col(id_col).alias("id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast(embedding).alias("embedding")
    )
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = given.filter(F.col("label").isNotNull() & sound & F.exists("embedding", lambda x: x != 0))
    same = usable.groupBy("label", "embedding").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    members = usable.join(same, ["label", "embedding"]).select("id", "first", "copies")
    distinct = same.withColumnRenamed("first", "id")
    bits, tables = table_settings(distinct.count(), cosine, recall)
    hashed = distinct.select("id", "label", "embedding").mapInArrow(
        lambda it: buckets(it, bits, tables), f"id {kind}, label string, keys array<bigint>, vector binary"
    )
    hashed = store(hashed.join(distinct.select("id", "copies"), "id"), "hyperplanes")
    each = hashed.select("id", "label", F.length("vector").alias("size"), F.posexplode("keys").alias("table", "key"))
    each = each.select("id", "table", F.xxhash64("label", "size", "table", "key").alias("grp"))
    met = store(each.join(distinct_buckets(each).select("grp"), "grp"), "buckets")
    # Blocks are laid out from ids alone; a vector travels once for each block it is compared in.
    blocks = in_blocks(met, "grp", F.lit(1), BLOCK_VECTORS, BLOCK_VECTORS).join(hashed.drop("label"), "id")
    found = store(linked_counts(blocks, kind, lambda a, b: close(a, b, cosine, number)), "vector-links")
    components = connected_components(found.filter("root != id").select(F.col("id").alias("src"), F.col("root").alias("dst")))
    links = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    return (
        given.select("id")
        .join(members, "id", "left")
        .join(links, "first", "left")
        .join(components.withColumnRenamed("node", "first"), "first", "left")
        .select(
            F.col("id").alias(id_col),
            (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("long").alias("n_links"),
            F.coalesce("component", "first", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return vector_dedup(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
