"""Removal of repeated strings against a direct search for every string of the length."""

from __future__ import annotations

import random
from collections import defaultdict

from bonusguard.llm import repeated_text
from bonusguard.llm.repeated_text import remove_repeated_text


def expected(texts: dict, length: int) -> dict:
    places = defaultdict(set)
    data = {k: (t or "").encode() for k, t in texts.items()}
    for k, b in data.items():
        for i in range(len(b) - length + 1):
            places[b[i : i + length]].add((k, i))
    gone = {k: set() for k in data}
    for found in places.values():
        if len(found) > 1:
            for k, i in found:
                gone[k].update(range(i, i + length))
    return {k: bytes(c for i, c in enumerate(b) if i not in gone[k]) for k, b in data.items()}


def made_up_texts() -> dict:
    """Random letters with shared passages, copies, runs of one letter and odd rows."""
    r = random.Random(5)
    text = lambda n: "".join(r.choice("abé ") for _ in range(n))
    shared = [text(n) for n in (18, 20, 30, 60)]
    rows = {i: text(r.randrange(60)) + r.choice(shared) + text(r.randrange(40)) for i in range(150)}
    rows |= {200: None, 201: "", 202: "a" * 70, 203: "ab" * 50, 204: rows[3], 205: rows[3] + "!", 206: shared[3] * 3}
    return rows


def test_matches_direct_search(spark, monkeypatch):
    rows = made_up_texts()
    want = expected(rows, 20)
    df = spark.createDataFrame([(k, t, "x") for k, t in rows.items()], "doc_id long, text string, id string")
    for shard in (3_000_000, 2_000):
        monkeypatch.setattr(repeated_text, "SHARD_BYTES", shard)
        out = remove_repeated_text(df, length=20).collect()
        assert {r.doc_id: bytes(r.kept) for r in out} == want
        assert all(r.n_removed == sum(s.end - s.start for s in r.spans) for r in out)


def test_empty_table(spark):
    assert remove_repeated_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0
