"""Mix overlapping sources to target sizes with as little repetition as possible.

Documents are summed by membership pattern, the set of sources they belong to. A min-cost
flow sends words from patterns to the sources' targets; each further use of a pattern's
words costs more, so repetition is spread evenly and used only where fresh text is short.
Documents are then drawn in a seeded order until each pattern's share is reached.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from bonusguard.llm.expressions import words
from bonusguard.session import store

# Documents of one pattern whose running total one task works out.
BUCKET_ROWS = 20_000


def min_cost_flow(supply: dict, targets: dict, uses: int = 2) -> dict:
    """Words sent from each pattern (a tuple of sources) to each source.

    A pattern gives its supply up to `uses` times, the k-th time at cost k per word. The
    flow is the largest possible, and the cheapest of these. Found by sending words along
    the cheapest open path until none is left.
    """
    room: dict = defaultdict(dict)
    cost: dict = {}

    def edge(a, b, capacity: int, price: int) -> None:
        room[a][b], cost[a, b] = capacity, price
        room[b].setdefault(a, 0)
        cost[b, a] = -price

    for pattern, size in supply.items():
        for k in range(1, uses + 1):
            edge("from", (k, pattern), size, k)
            edge((k, pattern), ("pattern", pattern), size, 0)
        for source in pattern:
            edge(("pattern", pattern), ("source", source), size * uses, 0)
    for source, target in targets.items():
        edge(("source", source), "to", target, 0)
    while True:
        best, back, queue = {"from": 0}, {}, deque(["from"])
        while queue:
            a = queue.popleft()
            for b, left in room[a].items():
                if left > 0 and best[a] + cost[a, b] < best.get(b, float("inf")):
                    best[b], back[b] = best[a] + cost[a, b], a
                    queue.append(b)
        if "to" not in back:
            return {(p, s): room["source", s]["pattern", p] for p in supply for s in p}
        path = ["to"]
        while path[-1] != "from":
            path.append(back[path[-1]])
        steps = list(zip(path[1:], path))
        amount = min(room[a][b] for a, b in steps)
        for a, b in steps:
            room[a][b] -= amount
            room[b][a] += amount


def share_out(sizes: dict, weights: dict, total: float, most: float = 2.0) -> dict:
    """Split `total` by weight; what a source cannot take beyond `most` times its size is
    shared again among the others."""
    targets, open_sources, left = {}, set(sizes), total
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / weight > most * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / weight for s in open_sources}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def mix_sources(docs: DataFrame, targets: dict, id_col: str = "doc_id", uses: int = 2, seed: int = 17) -> DataFrame:
    """How often to take each document so that every source comes near its target.

    `docs` has the id, sources (an array, NULL elements allowed) and size; `targets` maps
    each source to words. Returns the columns of `docs` with copies, 0 to `uses`. Sources
    without a target and documents without sources take nothing. The result is the same on
    every run. Patterns and sources are held on the driver: their number follows the
    configured sources, not the documents. Ids should be unique: equal ids share a draw.
    """
    spark = docs.sparkSession
    keyed = docs.withColumns(
        {"_pattern": F.array_sort(F.array_distinct("sources")), "_draw": F.xxhash64(F.lit(seed), F.col(id_col))}
    )
    patterns = keyed.groupBy("_pattern").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    supply = {tuple(r["_pattern"]): r["size"] for r in patterns if r["_pattern"] and r["size"]}
    wanted = {s: round(t) for s, t in targets.items()}
    flow = min_cost_flow(supply, {s: wanted.get(s, 0) for p in supply for s in p}, uses)
    used = [(list(p), sum(flow[p, s] for s in p), size) for p, size in supply.items()]
    kind = docs.schema["sources"].dataType
    plan = spark.createDataFrame(
        used,
        T.StructType([T.StructField("_p", kind), T.StructField("_used", T.LongType()), T.StructField("_size", T.LongType())]),
    )
    buckets = 1 + max((r["n"] for r in patterns), default=0) // BUCKET_ROWS
    placed = keyed.withColumn("_bucket", F.pmod(F.shiftright("_draw", 20), F.lit(buckets)))
    sums = placed.groupBy("_pattern", "_bucket").agg(F.sum("size").alias("_sum"))
    before = Window.partitionBy("_pattern").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("_pattern").alias("_q"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("_pattern", "_bucket").orderBy("_draw", id_col).rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("_base") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2
    # The documents of a pattern lie on a line, once per use; those whose middle comes
    # before the words the flow asks for are taken.
    copies = F.greatest(F.lit(0), F.ceil((F.col("_used") - F.col("_middle")) / F.col("_size")))
    return (
        placed.join(sums, F.col("_pattern").eqNullSafe(F.col("_q")) & (F.col("_bucket") == F.col("_b")))
        .withColumn("_middle", middle)
        .join(plan, F.col("_pattern").eqNullSafe(F.col("_p")), "left")
        .select(*docs.columns, F.coalesce(F.least(copies, F.lit(uses)), F.lit(0)).cast("int").alias("copies"))
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Take 150% of all words, sources weighing 3, 1 and 2 in turn in order of their names.

    Returns doc_id, size, source_size, target (of its source) and taken, in words, and the
    number of copies.
    """
    sized = store(docs.select("doc_id", F.array("source").alias("sources"), F.size(words(F.col("text"))).cast("long").alias("size")), "sizes")
    rows = sized.groupBy(F.col("sources")[0].alias("source")).agg(F.sum("size").alias("size")).collect()
    sizes = {r["source"]: r["size"] for r in sorted(rows, key=lambda r: (r["source"] is None, r["source"] or ""))}
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sizes)}
    targets = share_out(sizes, weights, 1.5 * sum(sizes.values()))
    summary = docs.sparkSession.createDataFrame(
        [(s, sizes[s], float(targets[s])) for s in sizes], "source string, source_size long, target double"
    )
    mixed = mix_sources(sized, targets)
    return mixed.join(summary, mixed["sources"][0].eqNullSafe(summary["source"])).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of all documents."""
    return mixed_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
