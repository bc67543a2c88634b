"""Connected components of an undirected graph held as a DataFrame of edges.

Each round links, for every node, its larger neighbours to its smallest one, then its
smaller neighbours and itself to the smallest. Paths shorten geometrically, so a chain of
n nodes takes about log(n) rounds whatever the order of its ids, and the edges end as one
star per component around its smallest node. The loop runs until a round changes nothing.
A node's smallest neighbour is a grouped minimum joined back, so no task has to hold all
neighbours of a hub. Every round is stored in the shared folder, which keeps the lineage
one round deep; the tables of earlier rounds are deleted as soon as they are superseded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bonusguard.session import discard, store


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.min("dst").alias("m")).select("src", F.least("src", "m").alias("m"))
    return both.filter("dst > src").join(smallest, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; edges point down."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("m"))
    moved = edges.join(smallest, "src").filter("dst != m").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return moved.unionByName(smallest.withColumnRenamed("m", "dst"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of `edges(src, dst)` to the smallest node of its component.

    Returns columns node, component. Edges with a NULL end are ignored; an edge from a node
    to itself makes it a component of its own.
    """
    given = edges.select("src", "dst").filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    current = store(given.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), "edges")
    loops = current.filter("src = dst").select("src", "dst")
    links = current.filter("src != dst")
    tables, before = [current], None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        links = store(_link_smaller(_link_larger(links).distinct()).distinct(), "components")
        for table in tables[1:]:
            discard(table)
        tables[1:] = [links]
    roots = links.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    members = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    alone = loops.select(F.col("src").alias("node"), F.col("dst").alias("component")).join(
        members.select("node"), "node", "left_anti"
    )
    return members.unionByName(roots).unionByName(alone).distinct()
