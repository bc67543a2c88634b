"""Connected components on long chains, stars, loops and NULL ends."""

from __future__ import annotations

import random

import pytest

from bonusguard.operators.graph import connected_components


def zigzag(n: int) -> list[int]:
    """0, 2n, 2n-1, ...: each node's smallest neighbour is the next one, far from the end."""
    return [0, *range(2 * n, n + 1, -1)]


def shuffled(n: int) -> list[int]:
    ids = list(range(n))
    random.Random(3).shuffle(ids)
    return ids


@pytest.mark.parametrize("chain", [zigzag(1000), shuffled(1000)], ids=["zigzag", "shuffled"])
def test_long_chain_is_one_component(spark, chain):
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
    rows = connected_components(edges).collect()
    assert len(rows) == len(chain) and {r.component for r in rows} == {0}


def test_separate_components_loops_and_nulls(spark):
    edges = spark.createDataFrame(
        [(5, 3), (3, 9), (9, 5), (7, 7), (8, 2), (2, 2), (None, 4), (4, None)], "src long, dst long"
    )
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {5: 3, 3: 3, 9: 3, 7: 7, 8: 2, 2: 2}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
