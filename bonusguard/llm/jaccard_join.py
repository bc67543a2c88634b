"""N-gram Jaccard join: all documents whose word n-gram sets are similar.

1. Every text gets a MinHash signature, cut into bands. Band and row counts follow from the
   target recall at the threshold. Equal texts collapse into one class first.
2. Texts sharing a band hash are candidates. Each bucket links its members to its smallest
   one, and connected components turn these stars into candidate groups; a bucket is never
   expanded into pairs.
3. Inside a group every pair is verified on its full n-gram sets, block against block. A
   large group is spread over many tasks, and only counts and one link per text leave a
   block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusguard.llm.blocks import in_blocks, linked_counts
from bonusguard.llm.hashing import mix, ngram_hashes, text_chunks, word_hashes
from bonusguard.operators.graph import connected_components
from bonusguard.session import store

SHINGLE = 5
SIMILARITY = 0.8
# n-grams held by one side of a verification block.
BLOCK_NGRAMS = 1_500_000
BLOCK_TEXTS = 3_000


def band_settings(similarity: float, recall: float, rows: int = 6) -> tuple[int, int]:
    """Bands and rows per band so that a pair at `similarity` meets in a band with
    probability `recall`."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)), rows


def signatures(batches: Iterator[pa.RecordBatch], n: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Band hashes of each text; an empty list for a text without words."""
    seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column("text")):
            grams, before = ngram_hashes(*word_hashes(data, offsets), n)
            full = np.flatnonzero(np.diff(before))
            keys = np.zeros((len(full), bands), np.uint64)
            if len(full):
                for i, seed in enumerate(seeds):
                    band = i // rows
                    lowest = np.minimum.reduceat(grams * seed, before[full])
                    keys[:, band] = mix(keys[:, band] * np.uint64(31) + lowest + np.uint64(band))
            sizes = np.zeros(len(offsets), np.int32)
            sizes[full + 1] = bands
            lists = pa.ListArray.from_arrays(np.cumsum(sizes, dtype=np.int32), pa.array(keys.ravel().view(np.int64)))
            ids = batch.column("id").slice(first, len(offsets) - 1)
            yield pa.RecordBatch.from_arrays([ids, lists], ["id", "bands"])


def ngram_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """The distinct n-gram hashes of each text, sorted, as bytes."""
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column("text")):
            grams, before = ngram_hashes(*word_hashes(data, offsets), n)
            sets = [np.unique(grams[a:b]) for a, b in zip(before, before[1:])]
            part = batch.slice(first, len(offsets) - 1)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("grp"), pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([len(s) for s in sets], pa.int64())],
                ["id", "grp", "grams", "n"],
            )


def similar(left: dict, right: dict, threshold: float) -> np.ndarray:
    """Which texts of two blocks have n-gram sets of Jaccard similarity >= threshold."""
    grams = [np.frombuffer(b, np.uint64) for side in (left, right) for b in side["grams"]]
    sizes = np.array([len(g) for g in grams])
    _, column, uses = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(grams)), sizes)
    # An n-gram of one text alone is in no intersection, one of all texts is in every one.
    wanted = (uses > 1) & (uses < len(grams))
    number = np.cumsum(wanted) - 1
    keep = wanted[column]
    row, column = row[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    n, common, slab = len(left["id"]), np.full((len(left["id"]), len(right["id"])), np.count_nonzero(uses == len(grams)), np.float32), 2048
    for start in range(0, int(wanted.sum()), slab):
        a, b = np.searchsorted(column, [start, start + slab])
        has = np.zeros((len(grams), slab), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        common += has[:n] @ has[n:].T
    union = sizes[:n, None] + sizes[None, n:] - common
    return common >= threshold * union - 1e-4


def jaccard_join(
    docs: DataFrame,
    id_col: str = "doc_id",
    n: int = SHINGLE,
    similarity: float = SIMILARITY,
    recall: float = 0.998,
) -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity >= `similarity`.

    Returns one row per document: the id; class_id, the smallest id reachable over links,
    itself included; n_links, the number of other documents directly linked, copies
    included; and kept, true for one document of each class. Texts of fewer than n words
    compare by all their words; NULL texts and texts without words link with nothing. Ids
    must be unique and not NULL; other columns are ignored.
    """
    bands, rows = band_settings(similarity, recall)
    source = docs.select(F.col(id_col).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    copies = source.select("id", F.md5("text").alias("digest"))
    firsts = copies.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    members = store(copies.join(firsts, "digest").select("id", "first", "copies"), "text-copies")
    signed = source.mapInArrow(lambda it: signatures(it, n, bands, rows), f"id {kind}, bands array<bigint>")
    signed = store(signed.join(members.filter("id = first"), "id").select("id", "copies", "bands"), "signatures")
    each = signed.select("id", F.explode("bands").alias("band"))
    buckets = each.groupBy("band").agg(F.min("id").alias("dst"), F.count("*").alias("n")).filter("n > 1")
    stars = each.join(buckets, "band").filter("id != dst").select(F.col("id").alias("src"), "dst")
    groups = store(connected_components(stars).select(F.col("node").alias("id"), F.col("component").alias("grp")), "candidates")
    sets = store(
        source.join(groups, "id").mapInArrow(lambda it: ngram_sets(it, n), f"id {kind}, grp {kind}, grams binary, n bigint")
        .join(signed.select("id", "copies"), "id"),
        "ngram-sets",
    )
    blocks = in_blocks(sets, "grp", F.col("n"), BLOCK_NGRAMS, BLOCK_TEXTS)
    found = store(linked_counts(blocks, kind, lambda a, b: similar(a, b, similarity)), "links")
    classes = connected_components(found.filter("root != id").select(F.col("id").alias("src"), F.col("root").alias("dst")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    per_text = links.join(classes.withColumnRenamed("node", "id"), "id", "left").select(F.col("id").alias("first"), "links", "component")
    return (
        members.join(signed.select(F.col("id").alias("first"), (F.size("bands") == 0).alias("blank")), "first")
        .join(per_text, "first", "left")
        .select(
            F.col("id").alias(id_col),
            F.when(F.col("blank"), F.col("id")).otherwise(F.coalesce("component", "first")).alias("class_id"),
            F.when(F.col("blank"), 0).otherwise(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"),
        )
        .withColumn("kept", F.col(id_col) == F.col("class_id"))
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return jaccard_join(spark.read.parquet(f"{sf_dir}/documents.parquet"))
