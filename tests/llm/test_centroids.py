"""Exact k-means against a direct computation, with ties, repeats and unusable vectors."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np

from bonusguard.llm.centroids import VantageTree, cluster_vectors, distances


def direct(rows, k, size, rounds):
    """Made row by row with Python's whole numbers."""
    kept = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    start = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    centroids = [kept[i] for i in start]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (away(v, centroids[c]), c))
    for _ in range(rounds):
        groups = defaultdict(list)
        for v in kept.values():
            groups[nearest(v)].append(v)
        centroids = [[sum(x) // len(groups[c]) for x in zip(*groups[c])] if groups[c] else old for c, old in enumerate(centroids)]
    return {i: (nearest(v), away(v, centroids[nearest(v)]), tuple(centroids[nearest(v)])) for i, v in kept.items()}


def test_tree_finds_the_nearest_and_the_smaller_number_of_a_tie():
    rng = np.random.default_rng(3)
    for spread, k in ((2, 60), (50, 200), (1 << 25, 30), (1, 5)):
        centroids = rng.integers(-spread, spread + 1, (k, 4))
        centroids[k // 2 :: 3] = centroids[0]
        vectors = rng.integers(-spread, spread + 1, (500, 4))
        number, best = VantageTree(centroids).nearest(vectors)
        away = distances(vectors, centroids)
        assert (number == away.argmin(1)).all() and (best == away.min(1)).all()


def test_clusters_equal_direct_computation(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [round(float(x) * 4) / 4 for x in rng.normal(i % 5, 0.4, 3)]) for i in range(400)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0], [1.0, None, 2.0], [nan, 1.0, 1.0], [inf, 0.0, 0.0], [0.0, 0.0, 0.0], rows[7][1], rows[7][1]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame([(*r, "x", 5) for r in rows], "vec_id long, embedding array<double>, id string, cluster int")
    for k, rounds in ((12, 4), (2, 0)):
        want = direct(rows, k, 3, rounds)
        got = cluster_vectors(table, k=k, size=3, rounds=rounds).collect()
        assert {r.vec_id: (r.cluster, r.distance, tuple(r.centroid)) for r in got} == want
        per = defaultdict(int)
        for c, d, _ in want.values():
            per[c] += d
        assert all((r.cluster_inertia, r.inertia) == (per[r.cluster], sum(per.values())) for r in got)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0]), (3, [1e30, 0.0])], "vec_id long, embedding array<double>")
    assert {r.vec_id: r.distance for r in cluster_vectors(table, size=2).collect()} == {1: 0, 2: 0}
    assert cluster_vectors(table.limit(0), size=2).count() == 0
