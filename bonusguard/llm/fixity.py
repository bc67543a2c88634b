"""Fixity audit of archive replicas by Merkle trees.

Every record is hashed. Records in order of their offset form ranges, whose hashes are
hashed again, level by level, up to one root per archive. Two replicas with equal roots are
equal. Where roots differ, only the differing ranges are followed down, so a few damaged
records are found without comparing the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bonusguard.session import store

# Records or ranges under one node.
FANOUT = 256


def parent() -> Column:
    """The range one level up that holds a record or range."""
    return F.expr(f"node div {FANOUT}")


def merkle_tree(records: DataFrame, levels: int | None = None) -> list[DataFrame]:
    """Nodes (archive, node, hash) of every level, leaves first, root last.

    `records` has archive, record_offset (0 or more) and payload. NULL payloads differ from
    empty ones. Records sharing an offset give one hash, in any order: the sums of the four
    parts of their hashes, so that no task holds all of them.
    """
    leaf = F.sha2(F.concat(F.when(F.col("payload").isNull(), "n").otherwise("v"), F.coalesce("payload", F.lit(""))), 256)
    level = records.select("archive", F.col("record_offset").alias("node"), leaf.alias("h"))
    parts = [F.conv(F.substring("h", start, 16), 16, 10).cast("decimal(20,0)") for start in (1, 17, 33, 49)]
    combined = F.sha2(F.concat_ws(",", F.count("*"), *[F.sum(part) for part in parts]), 256)
    tree = [store(level.groupBy("archive", "node").agg(combined.alias("hash")), "merkle")]
    highest = tree[0].agg(F.max("node")).first()[0] or 0
    while len(tree) < levels if levels else highest > 0:
        below = tree[-1].select("archive", parent().alias("node"), F.struct("node", "hash").alias("child"))
        listed = F.transform(F.array_sort(F.collect_list("child")), lambda c: F.concat_ws(":", c["node"].cast("string"), c["hash"]))
        tree.append(store(below.groupBy("archive", "node").agg(F.sha2(F.concat_ws(",", listed), 256).alias("hash")), "merkle"))
        highest //= FANOUT
    return tree


def fixity_audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which a replica differs from the primary copy.

    Both have archive, record_offset and payload. Returns archive, record_offset and status:
    `changed`, `missing` (from the replica) or `added`. Equal copies give no rows. Rows with
    a NULL archive or offset cannot be located and are left out.
    """
    located = "archive is not null and record_offset is not null"
    highest = max(
        x.agg(F.max("record_offset")).first()[0] or 0 for x in (primary.filter(located), replica.filter(located))
    )
    levels = 1
    while highest > 0:
        highest, levels = highest // FANOUT, levels + 1
    left, right = (merkle_tree(x.filter(located), levels) for x in (primary, replica))
    suspects = None
    for a, b in zip(reversed(left), reversed(right)):
        if suspects is not None:
            parents = suspects.select("archive", F.col("node").alias("parent"))
            a, b = (
                x.withColumn("parent", parent()).join(parents, ["archive", "parent"], "left_semi").drop("parent")
                for x in (a, b)
            )
        both = a.withColumnRenamed("hash", "ours").join(b.withColumnRenamed("hash", "theirs"), ["archive", "node"], "full")
        suspects = store(both.filter(~F.col("ours").eqNullSafe(F.col("theirs"))), "mismatches")
    status = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "added").otherwise("changed")
    return suspects.select("archive", F.col("node").alias("record_offset"), status.alias("status"))
