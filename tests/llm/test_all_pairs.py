"""Near copies of texts and vectors against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from bonusguard.llm.jaccard_join import jaccard_join
from bonusguard.llm.vector_dedup import vector_dedup


def components(ids, links) -> dict:
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_texts(spark):
    # Made-up texts: families of changed copies, half-alike texts in a chain, short and odd ones.
    rng = random.Random(8)
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    texts = []
    for _ in range(12):
        words = prose(rng.choice((30, 200)))
        for _ in range(8):
            copy = list(words)
            for at in rng.sample(range(len(copy)), rng.choice((0, 1, len(copy) // 50, len(copy) // 20))):
                copy[at] = f"x{rng.randrange(5000)}"
            texts.append(" ".join(copy))
    chain = prose(2000)
    texts += [" ".join(chain[at : at + 100]) for at in range(0, 1900, 50)]
    texts += ["one two", "one  two", "one two three", "", None, "a b c d e", "a b c d e"]
    shingles = {}
    for i, t in enumerate(texts):
        w = (t or "").split()
        shingles[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    alike = lambda a, b: bool(shingles[a]) and len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])
    links = [(a, b) for a, b in combinations(shingles, 2) if alike(a, b)]
    rows = {r.doc_id: r for r in jaccard_join(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert {i: r.n_links for i, r in rows.items()} == {i: sum(i in link for link in links) for i in shingles}
    assert {i: r.class_id for i, r in rows.items()} == components(shingles, links)
    assert len(links) > 50


def test_vectors(spark):
    # Made-up vectors: noisy copies around a few centres, in two labels.
    rng = np.random.default_rng(9)
    centres = rng.standard_normal((15, 24))
    vectors = [c + rng.standard_normal(24) * s for c in centres for s in (0, 0.02, 0.1, 0.13, 0.15, 0.2) for _ in range(4)]
    rows = [(i, [float(x) for x in np.float32(v)], i % 2) for i, v in enumerate(vectors)]
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    links = [(a, b) for a, b in combinations(range(len(rows)), 2) if near[a, b] and a % 2 == b % 2]
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    root = components(range(len(rows)), links)
    assert found == {i: (sum(i in link for link in links), root[i]) for i in range(len(rows))} and len(links) > 50
