"""Sharding: whole groups, near equal sizes, gapless slots, and best fit against a plain search."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from bonusguard.llm import sharding
from bonusguard.llm.sharding import best_fit, even_bins, shard_documents


def plain_best_fit(falling, capacity):
    rooms, bins = [], []
    for size in falling:
        fits = [(room, i) for i, room in enumerate(rooms) if room >= size and room > 0]
        if fits:
            at = min(fits)[1]
        else:
            at = len(rooms)
            rooms.append(max(capacity, size))
        rooms[at] -= size
        bins.append(at)
    return bins


def test_best_fit_takes_the_tightest_bin():
    rng = random.Random(5)
    for n in (0, 1, 7, 300, 3000):
        falling = sorted((rng.choice((rng.randint(1, 40), rng.randint(1, 900))) for _ in range(n)), reverse=True)
        assert best_fit(falling, 1000) == plain_best_fit(falling, 1000)
    assert best_fit([1500, 900, 100], 1000) == [0, 1, 1]


def test_even_bins_are_even():
    rng = random.Random(6)
    falling = sorted([90_000, 50_000, *(rng.randint(10, 900) for _ in range(4000))], reverse=True)
    sums = defaultdict(int)
    for size, b in zip(falling, even_bins(falling, 40)):
        sums[b] += size
    rest = sorted(sums.values())[:-1]
    assert len(sums) == 40 and max(rest[:-1]) - min(rest) <= 0.01 * max(rest)
    assert set(even_bins([5, 5], 40)) <= set(range(40)) and even_bins([], 40) == []


def check(docs, rows, shards, overhead=16):
    """Every row is dealt once with its size and checksum; slots have no gaps."""
    texts = dict(docs)
    slots, sizes = defaultdict(list), defaultdict(int)
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + overhead, zlib.crc32(data)) and 0 <= r.shard < shards
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return sizes


def test_equal_texts_stay_together(spark, monkeypatch):
    # Small limits, so that several tasks bundle and number the rows.
    monkeypatch.setattr(sharding, "TASK_GROUPS", 100)
    monkeypatch.setattr(sharding, "TASK_ROWS", 50)
    rng = random.Random(7)
    texts = ["é" * rng.randint(0, 200) + str(i) for i in range(900)] + [None, "", "long " * 1000]
    docs = [(i, texts[i] if i < len(texts) else texts[i % 50]) for i in range(1500)]
    table = spark.createDataFrame([(*d, "s", 1, 2) for d in docs], "doc_id long, text string, id string, shard int, bytes int")
    rows = shard_documents(table, shards=8).collect()
    sizes = check(docs, rows, 8)
    assert max(sizes.values()) <= 1.02 * min(sizes.values())
    where = defaultdict(set)
    for r in rows:
        where[dict(docs)[r.doc_id] or ""].add(r.shard)
    assert all(len(s) == 1 for s in where.values())
    assert shard_documents(table.limit(0)).count() == 0


def test_a_group_larger_than_a_shard_is_parted(spark):
    docs = [(i, "copy " * 20 if i % 3 else f"text {i} " * 12) for i in range(3000)]
    rows = shard_documents(spark.createDataFrame(docs, "doc_id long, text string"), shards=10).collect()
    sizes = check(docs, rows, 10)
    assert len(sizes) == 10 and max(sizes.values()) <= 1.1 * min(sizes.values())
