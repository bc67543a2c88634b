"""k-means in exact whole numbers, with a vantage-point tree over the centroids.

Each round builds the tree from the current centroids and broadcasts it. A vector searches
it best first: of the branches still open it enters the one that could hold the nearest
centroid, and stops once no open branch can hold one as near as the best found. Branches
that could only tie are entered too, as the smaller number wins a tie. Distances and sums
are whole numbers, so results do not depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusguard.session import discard, store

LEAF = 6
ROWS = 4096
# Squared distances of vectors with components up to this fit in 64 bits.
LARGEST = 1 << 25


class VantageTree:
    """Points divided by their distance from a vantage point, again and again.

    `points[i]` are the numbers that node i compares a vector with: a leaf's own, or a
    vantage point. `branches[i]` are the nodes below it, each with the least and greatest
    distance of its points from the vantage point.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.points: list[list[int]] = []
        self.branches: list[list[tuple[int, float, float]]] = []
        self.grow(np.arange(len(centroids)))

    def grow(self, members: np.ndarray) -> int:
        at = len(self.points)
        self.points.append(members.tolist())
        self.branches.append([])
        if len(members) > LEAF:
            self.points[at] = members[:1].tolist()
            away = np.sqrt(distances(self.centroids[members[1:]], self.centroids[members[:1]])[:, 0])
            order = np.argsort(away, kind="stable")
            for part in np.array_split(order, 2):
                self.branches[at].append((self.grow(members[1:][part]), away[part[0]], away[part[-1]]))
        return at

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the centroid nearest to each vector."""
        bound = np.full((len(vectors), len(self.points)), np.inf)
        bound[:, 0] = 0
        best, number = np.full(len(vectors), np.iinfo(np.int64).max), np.zeros(len(vectors), np.int64)
        rows = np.arange(len(vectors))
        while len(rows):
            node = bound[rows].argmin(1)
            least = bound[rows, node]
            near = least <= np.sqrt(best[rows])
            rows, node, least = rows[near], node[near], least[near]
            bound[rows, node] = np.inf
            for i in np.unique(node):
                here = node == i
                self.enter(i, rows[here], least[here], vectors, bound, best, number)
        return number, best

    def enter(self, i: int, rows: np.ndarray, least: np.ndarray, vectors: np.ndarray, bound: np.ndarray, best: np.ndarray, number: np.ndarray) -> None:
        """Compare `rows` with the points of node i and open the branches below it."""
        away = distances(vectors[rows], self.centroids[self.points[i]])
        for column, point in zip(away.T, self.points[i]):
            better = (column < best[rows]) | ((column == best[rows]) & (point < number[rows]))
            best[rows[better]], number[rows[better]] = column[better], point
        for branch, low, high in self.branches[i]:
            gap = np.sqrt(away[:, 0])
            # Roots are rounded; a slightly lower bound never closes a branch too early.
            bound[rows, branch] = np.maximum(least, np.maximum(low - gap, gap - high) - 1e-9 * (gap + high))


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors from points."""
    return np.stack([np.square(vectors - p).sum(1) for p in points], axis=1)


def matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            yield part, part.column("vector").flatten().to_numpy().reshape(-1, size)


def centroid_sums(vectors: DataFrame, tree, size: int) -> DataFrame:
    """Per cluster and component: the number of vectors nearest to it and their sum. Each task
    adds up its own vectors, so that at most one row per cluster leaves it."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(tree.value.centroids)
        counts, sums = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for _, matrix in matrices(batches, size):
            number, _ = tree.value.nearest(matrix)
            counts += np.bincount(number, minlength=k)
            np.add.at(sums, number, matrix)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(counts[seen]), pa.array(list(sums[seen]), pa.list_(pa.int64()))], ["cluster", "n", "sums"]
        )

    parts = vectors.select("vector").mapInArrow(add, "cluster long, n long, sums array<long>")
    each = parts.select("cluster", "n", F.posexplode("sums").alias("component", "x"))
    return each.groupBy("cluster", "component").agg(F.sum("n").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("x"))


def assigned(vectors: DataFrame, tree, size: int, kind: str) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in matrices(batches, size):
            number, away = tree.value.nearest(matrix)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(number.astype(np.int32)), pa.array(away)], ["id", "cluster", "distance"])

    return vectors.mapInArrow(assign, f"id {kind}, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame, id_col: str = "vec_id", k: int = 40, size: int = 64, rounds: int = 5, scale: int = 256, seed: int = 2
) -> DataFrame:
    """Cluster embeddings around `k` centroids in exact whole numbers.

    A component x becomes floor(scale * x). The first centroids are the k vectors whose
    "seed:id" has the smallest SHA-256, in that order. In each round every vector goes to its
    nearest centroid (the smaller number on a tie), then each centroid with vectors becomes
    the floor of their mean. A last search assigns the vectors to the final centroids.

    Returns one row per vector: the id, cluster, distance (squared), cluster_inertia and
    inertia (distances summed over the cluster and over all), and centroid (its components).
    Left out are vectors that are NULL, of another length, or hold NULL, non-finite or, once
    scaled, components beyond 2**25, whose distances would not fit. Repeated rows count each
    time. Fewer than k vectors make as many centroids. Other columns are ignored.
    """
    spark, kind = vectors.sparkSession, vectors.schema[id_col].dataType.simpleString()
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) <= LARGEST))
    rows = store(vectors.filter((F.size("embedding") == size) & sound).select(F.col(id_col).alias("id"), scaled.alias("vector")), "vectors")
    first = rows.orderBy(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256), "id").limit(k)
    centroids = np.array([r.vector for r in first.collect()], np.int64).reshape(-1, size)
    if not len(centroids):
        centroids = np.zeros((1, size), np.int64)
    for _ in range(rounds):
        tree = spark.sparkContext.broadcast(VantageTree(centroids))
        centroids = centroids.copy()
        for r in centroid_sums(rows, tree, size).collect():
            centroids[r.cluster, r.component] = int(r.x) // r.n
        tree.destroy()
    found = store(assigned(rows, spark.sparkContext.broadcast(VantageTree(centroids)), size, kind), "clusters")
    discard(rows)
    inertia = {r.cluster: int(r.d) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("d")).collect()}
    about = [(i, d, sum(inertia.values()), centroids[i].tolist()) for i, d in inertia.items()]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # One row per centroid.
    return found.join(F.broadcast(about), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings in 40 clusters, each centroid given by a hash of its components."""
    found = cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    components = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(components, 256).alias("centroid_sha256"))
