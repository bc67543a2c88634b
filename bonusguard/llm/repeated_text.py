"""Remove every byte that lies in a long string occurring more than once in a corpus.

1. Anchors. In every window of the length looked for, the short string with the lowest hash
   is an anchor. Equal windows have equal anchors at equal places, so two copies of a long
   string always share an anchor, and only about one position in 200 is shuffled.
2. Equal surroundings. Anchors whose whole surroundings are equal need no search: all that
   text is repeated. This collapses groups of copies of any size before the next step.
3. Suffix arrays. The different surroundings of an anchor meet in one shard, where a suffix
   array (Larsson-Sadakane refinement) and common prefixes (Kasai) find every repeated
   string. Surroundings that share too short a stretch with any other are left out first.
   An anchor with very many surroundings is spread over several shards.
4. The repeated stretches of each document are merged and cut out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusguard.llm.blocks import in_blocks
from bonusguard.llm.hashing import BASE, BASE_INVERSE, mix, powers, text_chunks
from bonusguard.session import discard, store

# Bytes of text searched for anchors at a time; some twelve numbers are held for each.
CHUNK_BYTES = 1 << 18
# Bytes of text in one side of a shard.
SHARD_BYTES = 1_500_000
# Stretches around an anchor by which surroundings are matched before the search.
STRETCHES = 8


def sliding(op: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """`op` over every window of `width` values, in log2(width) passes."""
    span = 1
    while 2 * span <= width:
        x, span = op(x[:-span], x[span:]), 2 * span
    return op(x[: len(x) - (width - span)], x[width - span :])


def anchors(batches: Iterator[pa.RecordBatch], length: int, gram: int) -> Iterator[pa.RecordBatch]:
    """Position and hash of each text's anchors, and their surroundings: from the start of the
    first to the end of the last window that has this anchor, with a hash of that text."""
    width = length - gram + 1
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column("text"), CHUNK_BYTES):
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum((data + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
            inverse = powers(BASE_INVERSE, len(data) + 1)
            grams = mix((sums[gram:] - sums[:-gram]) * inverse[: len(data) - gram + 1]) if len(data) >= gram else sums[:0]
            # Of equal hashes in a window the last counts: positions break ties from the right.
            low = np.uint64(0xFFFFFFFF)
            ranked = (grams & ~low) | (low - np.arange(len(grams), dtype=np.uint64))
            rows, found = [], []
            for row, (a, b) in enumerate(zip(offsets, offsets[1:])):
                if b - a >= length:
                    at = (low - (sliding(np.minimum, ranked[a : b - gram + 1], width) & low)).astype(np.int64)
                    runs = np.flatnonzero(np.r_[True, at[1:] != at[:-1], True])
                    found.append(np.stack([at[runs[:-1]], runs[:-1] + a, runs[1:] - 1 + a + length]))
                    rows.append(np.full(len(runs) - 1, row))
            row = np.concatenate([*rows, np.zeros(0, np.int64)])
            at, start, end = np.concatenate([*found, np.zeros((3, 0), np.int64)], axis=1)
            around = mix((sums[end] - sums[start]) * inverse[start] + (at - start).astype(np.uint64) * BASE + (end - at).astype(np.uint64))
            ids = batch.column("id").slice(first, len(offsets) - 1).take(pa.array(row))
            base = offsets[row]
            places = (pa.array((x - base).astype(np.int32)) for x in (at, start, end))
            yield pa.RecordBatch.from_arrays(
                [ids, *places, pa.array(grams[at].view(np.int64)), pa.array(around.view(np.int64))],
                ["id", "at", "start", "end", "anchor", "around"],
            )


def suffix_array(symbols: np.ndarray, ends: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Positions of joined segments ordered by the text from each to its segment's end.

    `ends` and `segment` give, for each position, where its segment ends (at a separator)
    and the segment's number, which decides between equal texts. After a first sort by seven
    symbols, each round doubles the sorted length by sorting only the groups that are not
    yet single, by the rank of what follows them.
    """
    n, place = len(symbols), np.arange(len(symbols))
    padded = np.concatenate([symbols.astype(np.int64), np.zeros(7, np.int64)])
    key = np.zeros(n, np.int64)
    for i in range(7):
        key = (key << 9) | np.where(place + i <= ends, padded[i : i + n], 0)
    order = np.argsort(key)
    rank = np.zeros(n, np.int64)

    def ranked(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Give each group of equal keys its first slot as rank; return slots of open groups."""
        new = np.r_[True, keys[1:] != keys[:-1]]
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        return slots[~(new & np.r_[new[1:], True])]

    open_slots, step = ranked(place, key[order]), 7
    while len(open_slots):
        members = order[open_slots]
        follow = members + step
        inside = follow < ends[members]
        key = (rank[members] << 32) + np.where(inside, rank[np.where(inside, follow, 0)] + n, segment[members])
        by = np.argsort(key)
        order[open_slots] = members[by]
        open_slots, step = ranked(open_slots, key[by]), 2 * step
    return order


def common_prefixes(symbols: np.ndarray, order: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each position, the length it has in common with the one before it in `order`.

    Kasai's rule, that the length shrinks by at most one from a position to the next, is
    followed in all segments at once. A segment runs from its start to its end, where one
    separator follows; common text stops there.
    """
    before = np.full(len(order), -1)
    before[order[1:]] = order[:-1]
    left = np.repeat(ends, ends - starts + 1)
    out = np.zeros(len(symbols), np.int64)
    full = ends > starts
    at, stop, h = starts[full], ends[full], np.zeros(np.count_nonzero(full), np.int64)
    while len(at):
        other = before[at]
        more = (other >= 0) & (at + h < stop) & (other + h < left[other])
        more[more] = symbols[(at + h)[more]] == symbols[(other + h)[more]]
        out[at[~more]] = h[~more]
        h = np.where(more, h + 1, np.maximum(h - 1, 0))
        at = at + ~more
        go = at < stop
        if not go.all():
            at, stop, h = at[go], stop[go], h[go]
    return out


def repeats(frame: pd.DataFrame, length: int) -> pd.DataFrame:
    """Stretches of the segments of one shard that lie in strings occurring at two places."""
    data = frame["bytes"].to_list()
    sizes = np.array([len(b) for b in data]) + 1
    starts = np.cumsum(sizes) - sizes
    symbols = np.frombuffer(b"\0".join(data) + b"\0", np.uint8).astype(np.int16) + 2
    symbols[starts + sizes - 1] = 1
    segment = np.repeat(np.arange(len(data)), sizes)
    order = suffix_array(symbols, np.repeat(starts + sizes - 1, sizes), segment)
    common = common_prefixes(symbols, order, starts, starts + sizes - 1)[order]
    doc = pd.factorize(frame["doc"])[0].astype(np.int64)
    place = (doc[segment] << 40) + frame["start"].to_numpy()[segment] + np.arange(len(symbols)) - starts[segment]
    first = np.flatnonzero(common < length)
    group = place[order]
    several = np.minimum.reduceat(group, first) != np.maximum.reduceat(group, first)
    hit = np.zeros(len(symbols), bool)
    hit[order] = np.repeat(several, np.diff(np.r_[first, len(order)]))
    # The last position of a segment is never hit, so runs end inside their segment.
    edge = np.diff(np.r_[0, hit.view(np.int8), 0])
    a, b = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    own, base = segment[a], frame["start"].to_numpy()[segment[a]] - starts[segment[a]]
    return pd.DataFrame({"id": frame["doc"].to_numpy()[own], "start": a + base, "end": b - 1 + length + base})


def segments(batches: Iterator[pd.DataFrame], length: int, gram: int) -> Iterator[pd.DataFrame]:
    """The text around each wanted anchor, and hashes of stretches that span the anchor.

    Two equal strings of `length` around an anchor have `length - gram` further bytes in
    common, left and right of it. Whatever the split, they share one of these stretches.
    """
    step = (length - gram + 1) // STRETCHES
    for frame in batches:
        rows = []
        for doc, text, wanted in zip(frame["id"], frame["text"], frame["wanted"]):
            for x in wanted:
                at, start, end = x["at"], x["start"], x["end"]
                spans = ((at - j * step, at + gram + (STRETCHES - 1 - j) * step) for j in range(STRETCHES))
                keys = [zlib.crc32(text[a:b]) << 3 | j for j, (a, b) in enumerate(spans) if a >= start and b <= end]
                rows.append((x["key"], x["anchor"], doc, start, text[start:end], keys))
        yield pd.DataFrame(rows, columns=["id", "anchor", "doc", "start", "bytes", "keys"])


def merged(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the union of (start, end) rows; touching spans become one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.r_[True, spans[1:, 0] > reach[:-1]]
    return spans[new, 0], reach[np.r_[new[1:], True]]


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            text = text.as_buffer()
            if spans.is_valid:
                packed = spans.values.flatten()
                a, b = merged(np.stack([x.to_numpy() for x in packed], axis=1))
                edges = zip(np.r_[0, b], np.r_[a, len(text)])
                kept.append(b"".join(memoryview(text)[x:y] for x, y in edges))
                removed.append(int((b - a).sum()))
                runs.append([{"start": int(x), "end": int(y)} for x, y in zip(a, b)])
            else:
                kept.append(text.to_pybytes())
                removed.append(0)
                runs.append([])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            ["id", "kept", "n_removed", "spans"],
        )


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", length: int = 400) -> DataFrame:
    """Cut each byte covered by a string of `length` bytes that also starts anywhere else.

    Texts are UTF-8 bytes; strings do not cross documents, may overlap, may repeat within a
    document and are judged on the input, so every copy goes. Returns one row per document:
    the id, kept (the remaining bytes), n_removed and spans (removed stretches). NULL counts
    as empty. Ids must be unique and not NULL; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    gram = min(32, max(1, length // 2))
    found = store(
        texts.mapInArrow(
            lambda it: anchors(it, length, gram), f"id {kind}, at int, start int, end int, anchor bigint, around bigint"
        ),
        "anchors",
    )
    kinds = store(
        found.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(F.struct("id", "at", "start", "end")).alias("first")),
        "anchor-surroundings",
    )
    equal = found.join(kinds.filter("n > 1").select("anchor", "around"), ["anchor", "around"]).select("id", F.col("start").cast("long"), F.col("end").cast("long"))
    varied = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("anchor")
    wanted = (
        kinds.join(varied, "anchor")
        .select(F.col("first.id").alias("id"), F.struct(F.xxhash64("anchor", "around").alias("key"), "anchor", "first.at", "first.start", "first.end").alias("w"))
        .groupBy("id")
        .agg(F.collect_list("w").alias("wanted"))
    )
    parts = store(
        texts.join(wanted, "id").mapInPandas(
            lambda it: segments(it, length, gram),
            f"id bigint, anchor bigint, doc {kind}, start bigint, bytes binary, keys array<bigint>",
        ),
        "segments",
    )
    stretches = parts.select("id", F.explode("keys").alias("key"))
    shared = stretches.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    alike = store(stretches.join(shared, "key").select("id").distinct(), "segments-alike")
    shards = in_blocks(parts.drop("keys").join(alike, "id", "left_semi"), "anchor", F.length("bytes"), SHARD_BYTES, SHARD_BYTES)
    searched = shards.groupBy("block").applyInPandas(lambda g: repeats(g, length), f"id {kind}, start bigint, end bigint")
    spans = equal.unionByName(searched).distinct().groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = store(spans, "repeated-spans")
    for table in (found, kinds, parts, alike):
        discard(table)
    return (
        texts.join(spans, "id", "left")
        .mapInArrow(cut, f"id {kind}, kept binary, n_removed bigint, spans array<struct<start: bigint, end: bigint>>")
        .withColumnRenamed("id", id_col)
    )


def repeated_text_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once strings of 400 repeated bytes are cut."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeated_text(docs).select(
        "doc_id",
        (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
