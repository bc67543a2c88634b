"""Deal documents to shards of nearly equal size without parting equal texts.

Best-fit-decreasing bin packing: groups of equal texts, largest first, enter the shard with
the least room that still holds them. A balanced tree keeps the shards ordered by room.

Large groups, whose number follows from that of the shards, are packed one by one. Small
groups are packed in the same way into bundles first, in many tasks at once, and the
bundles then take part like groups. So what one process packs does not grow with the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bonusguard.session import discard, store

# Bundles per shard, groups that one task packs into bundles, and rows numbered in one task.
BUNDLES, TASK_GROUPS, TASK_ROWS = 100, 100_000, 50_000


class Rooms:
    """Bins ordered by the room they have left: a B-tree of two levels."""

    def __init__(self, most: int = 256):
        self.leaves: list[list[tuple[int, int]]] = []
        self.last: list[tuple[int, int]] = []
        self.most = most

    def add(self, room: int, number: int) -> None:
        if not self.leaves:
            self.leaves, self.last = [[]], [(room, number)]
        i = min(bisect_left(self.last, (room, number)), len(self.last) - 1)
        leaf = self.leaves[i]
        insort(leaf, (room, number))
        if len(leaf) > self.most:
            half = len(leaf) // 2
            self.leaves[i : i + 1] = [leaf[:half], leaf[half:]]
            self.last[i : i + 1] = [leaf[half - 1], leaf[-1]]
        else:
            self.last[i] = leaf[-1]

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least `size`, if any."""
        i = bisect_left(self.last, (size, -1))
        if i == len(self.last):
            return None
        leaf = self.leaves[i]
        found = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self.last[i] = leaf[-1]
        else:
            del self.leaves[i], self.last[i]
        return found


def best_fit(falling: Iterable[int], capacity: int) -> list[int]:
    """Bin of each size, given in falling order. A size above `capacity` has its own bin."""
    rooms, bins, used = Rooms(), [], 0
    for size in falling:
        room, number = rooms.take(size) or (capacity, used)
        used = max(used, number + 1)
        bins.append(number)
        if room > size:
            rooms.add(room - size, number)
    return bins


def even_bins(falling: list[int], shards: int) -> list[int]:
    """Bin of each size at the smallest capacity for which best fit needs `shards` bins.

    A size above an even share of what is left takes a bin of its own first, as it would
    otherwise raise the capacity of all.
    """
    alone, total = 0, sum(falling)
    while alone < min(shards - 1, len(falling)) and falling[alone] * (shards - alone) >= total:
        total -= falling[alone]
        alone += 1
    rest, bins = falling[alone:], shards - alone
    low, high = -(-total // bins), -(-total // bins) + (rest[0] if rest else 0)
    found = best_fit(rest, high)
    while low < high:
        middle = (low + high) // 2
        tried = best_fit(rest, middle)
        if max(tried, default=0) < bins:
            found, high = tried, middle
        else:
            low = middle + 1
    return [*range(alone), *(alone + b for b in found)]


def bundled(groups: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack one task's groups into bundles."""
    groups = groups.sort_values(["bytes", "digest"], ascending=False, ignore_index=True)
    number = pd.Series(best_fit(groups["bytes"].tolist(), capacity), dtype="int64").astype(str)
    return pd.DataFrame({"digest": groups["digest"], "item": groups["task"].astype(str) + "/" + number, "bytes": groups["bytes"]})


def numbered(rows: DataFrame, count: int) -> DataFrame:
    """Number the rows of each shard from 0 without gaps; no task sorts more than a part of a
    shard. Parts are chosen by a hash of the id and follow each other."""
    parts = 1 + count // TASK_ROWS
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id", "size"), F.lit(parts)))
    sizes = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = sizes.select("shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "size"))
    return rows.withColumn("place", place).join(before, ["shard", "part"]).withColumn("slot", F.col("before") + F.col("place") - 1)


def shard_documents(docs: DataFrame, id_col: str = "doc_id", shards: int = 40, overhead: int = 16) -> DataFrame:
    """Deal every row to one of `shards` shards of nearly equal bytes.

    A document's size is that of its text in UTF-8 plus `overhead`; a NULL text has no bytes.
    Equal texts share a shard, NULL and empty ones too, unless their group is larger than an
    even share: it is then dealt in parts, as no shard could hold it. A single text of that
    size fills a shard of its own.

    Returns one row per input row: the id, size, text_crc32, shard and slot (its place in the
    shard, from 0 without gaps). Repeated rows are dealt each time they occur. An empty table
    gives an empty one. Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = store(
        docs.select(
            F.col(id_col).alias("id"), (F.octet_length(text) + overhead).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.sha2(text, 256).alias("digest")
        ),
        "sizes",
    )
    groups = store(rows.groupBy("digest").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")), "equal-texts")
    total, count, kinds = (int(x or 0) for x in groups.agg(F.sum("bytes"), F.sum("n"), F.count("*")).first())
    share = max(1, total // shards)
    # At most 2 * shards * BUNDLES groups hold that much of the bytes or rows.
    large = (F.col("bytes") * BUNDLES >= share) | (F.col("n") * (shards * BUNDLES) >= count)
    pieces = F.when((F.col("bytes") > share) & (F.col("n") > 1), F.least("n", F.ceil(4 * F.col("bytes") / share))).otherwise(1)
    split = groups.filter(large).select("digest", pieces.cast("long").alias("pieces"))
    tasks = 1 + kinds // TASK_GROUPS
    small = store(
        groups.filter(~large)
        .withColumn("task", F.pmod(F.xxhash64("digest"), F.lit(tasks)))
        .groupBy("task")
        .applyInPandas(lambda g: bundled(g, share // BUNDLES), "digest string, item string, bytes long"),
        "bundles",
    )
    piece = F.concat_ws("/", "digest", F.pmod(F.xxhash64("id"), F.col("pieces")).cast("string"))
    # The planner can broadcast these few rows, so the copies of one text need not meet in a task.
    of_large = rows.join(F.broadcast(split), "digest").select("id", "size", "text_crc32", piece.alias("item"))
    of_small = rows.join(small.select("digest", "item"), "digest").select("id", "size", "text_crc32", "item")
    items = of_large.groupBy("item").agg(F.sum("size").alias("bytes")).unionByName(small.groupBy("item").agg(F.sum("bytes").alias("bytes")))
    packed = items.orderBy(F.desc("bytes"), "item").toPandas()
    plan = pd.DataFrame({"item": packed["item"].astype(str), "shard": even_bins(packed["bytes"].tolist(), shards)})
    plan = spark.createDataFrame(plan, "item string, shard int")
    dealt = store(of_large.unionByName(of_small).join(plan, "item").drop("item"), "dealt")
    for table in (rows, groups, small):
        discard(table)
    return numbered(dealt, count // shards).select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    dealt = shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
