"""Compare all members of a group with each other, block against block.

A group is cut into chunks of bounded size, and each pair of chunks is one block, so a
group of any size spreads over many tasks. Small groups share a block. What leaves a block
is one row per member: how many members it is linked to, and the smallest member it reaches
there, from which connected components join the blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_blocks(members: DataFrame, group: str, weight: Column, most_weight: int, most_members: int) -> DataFrame:
    """Add `block` and `side` to `members(id, <group>, copies, ...)`.

    Chunks hold about `most_weight` of summed weight and `most_members` rows. A member comes
    once per block it takes part in: side 0 and 1 are compared with each other, side 2 with
    itself. Groups of one member are left out.
    """
    sizes = members.groupBy(group).agg(F.sum(weight).alias("w"), F.count("*").alias("m")).filter("m > 1")
    sizes = sizes.select(group, "w", F.greatest(F.ceil(F.col("w") / most_weight), F.ceil(F.col("m") / most_members)).cast("int").alias("chunks"))
    total = sizes.filter("chunks = 1").agg(F.sum("w")).first()[0] or 0
    shared = max(1, -(-2 * int(total) // most_weight))
    placed = members.join(sizes.drop("w"), group).withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
    own = F.pmod(F.xxhash64(group), F.lit(shared))
    c, k = F.col("chunk"), F.col("chunks")
    pairs = F.transform(
        F.sequence(F.lit(0), k - 1),
        lambda o: F.struct(
            F.concat_ws("/", F.col(group).cast("string"), F.least(o, c).cast("string"), F.greatest(o, c).cast("string")).alias("block"),
            F.when(o == c, 2).when(c < o, 0).otherwise(1).alias("side"),
        ),
    )
    alone = F.array(F.struct(own.cast("string").alias("block"), F.lit(2).alias("side")))
    return (
        placed.withColumn("_place", F.explode(F.when(k == 1, alone).otherwise(pairs)))
        .select(*[x for x in members.columns if x != group], F.col(group).alias("grp"), "_place.*")
    )


def distinct_buckets(each: DataFrame) -> DataFrame:
    """Buckets of two or more members of `each(id, table, grp)`, where a row says that an id is in
    bucket `grp` of a hash table.

    Of buckets with the same members only that of the first table is kept, so the first bucket
    in which two members meet is always among them. Returns grp, first (its smallest id) and m
    (its number of members).
    """
    members = each.groupBy("grp").agg(
        F.min("table").alias("table"), F.min("id").alias("first"), F.count("*").alias("m"), F.bit_xor(F.xxhash64("id")).alias("ids")
    )
    same = members.filter("m > 1").groupBy("ids", "first", "m").agg(F.min(F.struct("table", "grp")).alias("b"))
    return same.select("b.grp", "first", "m")


def drop_earlier_meetings(linked: np.ndarray, left: dict, right: dict) -> np.ndarray:
    """Unlink pairs that share the key of an earlier table than the one compared, so that a pair
    meeting in several buckets counts once. `keys` holds each member's key in every table."""
    if left["table"][0] > 0 and linked.any():
        a, b = np.nonzero(linked)
        k, m = (np.stack(side["keys"])[:, : left["table"][0]] for side in (left, right))
        for start in range(0, len(a), 1 << 16):
            x, y = a[start : start + (1 << 16)], b[start : start + (1 << 16)]
            linked[x, y] = (k[x] != m[y]).all(axis=1)
    return linked


def roots(linked: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each index over a symmetric boolean matrix."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] >= 0:
            continue
        root[i], edge = i, np.array([i])
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(axis=0) & (root < 0))
            root[edge] = i
    return root


def linked_counts(blocks: DataFrame, id_type: str, compare: Callable[[dict, dict], np.ndarray]) -> DataFrame:
    """Run `compare(left, right)`, a boolean matrix, on every block of `in_blocks`.

    Both sides come as a dictionary of column arrays. Returns id, links (summed copies of
    the other members linked to it in this block) and root (a member it reaches in this
    block, the same for all that reach each other). Members without a link have no row.
    """

    def within(g: dict) -> tuple[np.ndarray, np.ndarray]:
        if g["side"][0] == 2:
            linked = compare(g, g)
            np.fill_diagonal(linked, False)
        else:
            linked = np.zeros((len(g["id"]),) * 2, bool)
            left = g["side"] == 0
            if left.any() and not left.all():
                linked[np.ix_(left, ~left)] = compare({c: v[left] for c, v in g.items()}, {c: v[~left] for c, v in g.items()})
                linked |= linked.T
        if not linked.any():
            return np.zeros(len(linked), np.int64), np.arange(len(linked))
        return linked @ g["copies"], roots(linked)

    def block(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["grp", "id"], ignore_index=True)
        columns = {c: frame[c].to_numpy() for c in frame}
        cuts = np.flatnonzero(np.r_[True, columns["grp"][1:] != columns["grp"][:-1], True])
        links, root = np.zeros(len(frame), np.int64), np.arange(len(frame))
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                links[a:b], near = within({c: v[a:b] for c, v in columns.items()})
                root[a:b] = near + a
        ids = columns["id"]
        return pd.DataFrame({"id": ids, "links": links, "root": ids[root]})[links > 0]

    return blocks.groupBy("block").applyInPandas(block, f"id {id_type}, links bigint, root {id_type}")
