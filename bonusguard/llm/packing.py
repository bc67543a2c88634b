"""Pack documents into training sequences next to lexically similar ones.

Documents are tokenised once and dealt to shards of bounded size by lexical similarity: a tree
of cuts through a sample of term sketches sends similar documents to the same part. The sample
and the tree have a fixed size; a corpus of more shards than parts orders the documents of a part
by the sides of further planes on which their sketches lie, and cuts that order into shards.

Each shard builds a BM25 inverted index, with document frequencies of the whole corpus. The
document that opens a sequence is the query; its best neighbours not used yet fill the rest.
If they run out, the next document is taken and becomes the query. Documents are cut where a
sequence ends and go on in the next, so no sequence has room left. What remains of a shard goes
into sequences whose length is a power of two, which need no padding either.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bonusguard.session import store

SHARD_TOKENS = 2_000_000
# Numbers in a document's sketch, parts that the tree of cuts makes at most, sampled sketches.
SKETCH, MOST_PARTS, SAMPLED = 64, 1024, 32_768
# Terms that more than one in so many documents hold are common.
COMMON = 32
END_OF_TEXT = 1
# Has a token of its own, the one after the ranked ones, also where it stands in a text.
TEXT_END = "<|endoftext|>"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache
def tokenizer(path: str) -> tiktoken.Encoding:
    """Byte-level BPE from a file of ranks, read once per Python worker."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={TEXT_END: len(ranks)})


def parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, which keeps the arrays made from them small."""
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def tokenise(batches: Iterator[pa.RecordBatch], path: str | None) -> Iterator[pa.RecordBatch]:
    """Token ids of each text and a closing 1, as little-endian unsigned 32-bit numbers. A last
    row has, instead of tokens, the number of this task's documents that hold each term."""
    coder = tokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found_in, kind = np.zeros(0, np.int64), pa.null()
    for batch in parts(batches):
        texts = batch.column("text").to_pylist()
        ids = (coder.encode(t, allowed_special="all") if TEXT_END in t else coder.encode_ordinary(t) for t in texts)
        tokens = [np.array([*i, END_OF_TEXT], "<u4").tobytes() for i in ids]
        found = np.bincount(document_terms(*joined(tokens))[1], minlength=len(found_in))
        found[: len(found_in)] += found_in
        found_in, kind = found, batch.column("id").type
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(tokens, pa.binary()), pa.nulls(len(tokens), pa.binary())], ["id", "tokens", "found_in"])
    if len(found_in):
        yield pa.RecordBatch.from_arrays([pa.nulls(1, kind), pa.nulls(1, pa.binary()), pa.array([found_in.tobytes()], pa.binary())], ["id", "tokens", "found_in"])


def joined(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All token ids in a row, and where each document starts and the last one ends."""
    return np.frombuffer(b"".join(tokens), "<u4").astype(np.int64), np.r_[0, np.cumsum([len(t) // 4 for t in tokens], dtype=np.int64)]


def document_terms(ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and number of uses of each different term of each document, in order."""
    # Document and term share a number, of 32 bits where both are small: that sorts fastest.
    small = len(offsets) <= 1 << 16 and ids.max(initial=0) < 1 << 16
    kind, bits = (np.uint32, 16) if small else (np.uint64, 32)
    code = np.repeat(np.arange(len(offsets) - 1, dtype=kind) << kind(bits), np.diff(offsets)) | ids.astype(kind)
    # Every document closes with the same token, which makes no two of them similar.
    code = np.sort(np.delete(code, offsets[1:] - 1))
    first = np.flatnonzero(np.r_[True, code[1:] != code[:-1]][: len(code)])
    found = code[first].astype(np.int64)
    return found >> bits, found & ((1 << bits) - 1), np.diff(np.r_[first, len(code)])


def term_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the counts of several tasks."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        for counts in batch.column("found_in"):
            found = np.frombuffer(counts.as_buffer(), np.int64)
            total, found = (total, found) if len(total) >= len(found) else (found.copy(), total)
            total[: len(found)] += found
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])


def term_weights(counts: DataFrame, documents: int) -> np.ndarray:
    """Inverse document frequency of each term over all documents; one number per term."""
    rows = counts.mapInArrow(term_documents, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    found_in = np.zeros(int(rows["term"].max()) + 1 if len(rows) else 1)
    found_in[rows["term"].to_numpy(int)] = rows["n"]
    return np.log1p((documents - found_in + 0.5) / (found_in + 0.5))


def sketches(tokens: list[bytes], idf: np.ndarray) -> np.ndarray:
    """A unit vector per document; similar terms give similar vectors."""
    doc, term, uses = document_terms(*joined(tokens))
    mixed = (term * 0x9E3779B1 & 0xFFFFFFFF) >> 8
    weight = idf[term] * np.log1p(uses) * np.where(mixed & 1, 1, -1)
    out = np.bincount(doc * SKETCH + (mixed >> 1) % SKETCH, weight, len(tokens) * SKETCH).reshape(-1, SKETCH)
    return (out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)).astype(np.float32)


class Shards:
    """A tree of cuts that deals documents to shards, or larger parts, of about equal size.

    Each cut is across the direction in which the sampled sketches differ most. Documents
    that no cut divides, such as many copies of one, are dealt to several shards in turn.
    """

    def __init__(self, sample: np.ndarray, sizes: np.ndarray, shards: int):
        self.cuts: list[tuple[np.ndarray, float, int, int]] = []
        self.leaves: list[tuple[int, int]] = []
        self.used = 0
        self.root = self.divide(sample, sizes, shards)

    def divide(self, sample: np.ndarray, sizes: np.ndarray, shards: int) -> int:
        """Number of a new cut, or of a new leaf as -1 - number."""
        if shards > 1 and len(sample) > 1:
            direction = np.linalg.eigh(np.cov(sample.T))[1][:, -1].astype(np.float32)
            along = sample @ direction
            order = np.argsort(along, kind="stable")
            share = np.cumsum(sizes[order]) / sizes.sum()
            cut = float(along[order[np.searchsorted(share, (shards // 2) / shards)]])
            left = along < cut
            part = round(shards * sizes[left].sum() / sizes.sum())
            if 0 < part < shards and np.ptp(along) > 1e-4:
                at = len(self.cuts)
                self.cuts.append((direction, cut, 0, 0))
                below = self.divide(sample[left], sizes[left], part)
                self.cuts[at] = (direction, cut, below, self.divide(sample[~left], sizes[~left], shards - part))
                return at
        self.leaves.append((self.used, shards))
        self.used += shards
        return -len(self.leaves)

    def deal(self, vectors: np.ndarray, turn: np.ndarray) -> np.ndarray:
        """Shard of each sketch; `turn` chooses among the shards of one leaf."""
        out, open_nodes = np.zeros(len(vectors), np.int64), [(self.root, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if node < 0:
                first, shards = self.leaves[-1 - node]
                out[rows] = first + turn[rows] % shards
            elif len(rows):
                direction, cut, below, above = self.cuts[node]
                left = vectors[rows] @ direction < cut
                open_nodes += [(below, rows[left]), (above, rows[~left])]
        return out


def sketched(batches: Iterator[pa.RecordBatch], idf: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in parts(batches):
        tokens = batch.column("tokens").to_pylist()
        rows = [v.tobytes() for v in sketches(tokens, idf)]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array([len(t) // 4 for t in tokens], pa.int64())], ["sketch", "size"])


def dealt(batches: Iterator[pa.RecordBatch], idf: np.ndarray, shards: Shards, planes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Part of each document, and on which side of each plane its sketch lies."""
    for batch in parts(batches):
        vectors = sketches(batch.column("tokens").to_pylist(), idf)
        number = shards.deal(vectors, batch.column("turn").to_numpy())
        signs = (vectors @ planes[:-1] > planes[-1]) @ (1 << np.arange(planes.shape[1])[::-1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("tokens"), batch.column("turn"), pa.array(number), pa.array(signs.astype(np.int64))],
            ["id", "tokens", "turn", "shard", "signs"],
        )


def widest_planes(sample: np.ndarray, count: int) -> np.ndarray:
    """Planes across the directions in which sampled sketches differ most: one column each, with
    its place along the direction in the last row."""
    if len(sample) < 2:
        return np.zeros((SKETCH + 1, count), np.float32)
    directions = np.linalg.eigh(np.cov(sample.T))[1][:, ::-1][:, :count]
    return np.vstack([directions, np.median(sample @ directions, axis=0)]).astype(np.float32)


def shards_of_parts(placed: DataFrame) -> DataFrame:
    """Cut the documents of each part, in the order of their signs, into shards. Documents of
    the same signs stay together unless they fill several shards."""
    size = F.sum(F.octet_length("tokens") / 4)
    cells = placed.groupBy(F.col("shard").alias("part"), "signs").agg(size.alias("size"))
    so_far = Window.partitionBy("part").orderBy("signs").rowsBetween(Window.unboundedPreceding, 0)
    first = F.floor((F.sum("size").over(so_far) - F.col("size")) / SHARD_TOKENS)
    cells = cells.select("part", "signs", first.alias("first"), F.ceil(F.col("size") / SHARD_TOKENS).alias("shards"))
    # Signs are as many as needed for about 16 cells a shard, so a part stays below 2**20.
    number = F.shiftleft("part", 20) + F.col("first") + F.col("turn") % F.col("shards")
    return placed.withColumnRenamed("shard", "part").join(cells, ["part", "signs"]).select("id", "tokens", number.alias("shard"))


class Index:
    """BM25 over the documents of a shard, given as joined token ids and their offsets.

    `idf` has the weight of each term and `mean` the mean size of all documents.
    """

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, idf: np.ndarray, mean: float, k1: float = 1.2, b: float = 0.75):
        self.n, sizes = len(offsets) - 1, np.diff(offsets)
        doc, term, uses = document_terms(ids, offsets)
        self.start = np.searchsorted(doc, np.arange(self.n + 1))
        found_in = np.bincount(term)
        weight = idf[term] * uses * (k1 + 1) / (uses + k1 * (1 - b + b * sizes[doc] / mean))
        self.term = term
        by_term = np.argsort(term, kind="stable")
        self.doc, self.score = doc[by_term], weight[by_term]
        self.postings = np.r_[0, np.cumsum(found_in)]
        # Terms of many documents have a row of scores each, which adds up faster than lists.
        common = np.flatnonzero(found_in * COMMON > self.n)
        self.row = np.full(len(found_in), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), self.n), np.float32)
        dense = self.row[term] >= 0
        self.rows[self.row[term[dense]], doc[dense]] = weight[dense]

    def neighbours(self, d: int, used: np.ndarray, most: int) -> list[int]:
        """The `most` best documents not used yet that share a term with `d`, best first."""
        terms = self.term[self.start[d] : self.start[d + 1]]
        if not len(terms):
            return []
        row = self.row[terms]
        score = self.rows[row[row >= 0]].sum(0)
        rare = terms[row < 0]
        spans = [slice(a, b) for a, b in zip(self.postings[rare], self.postings[rare + 1])]
        if spans:
            score = score + np.bincount(np.concatenate([self.doc[s] for s in spans]), np.concatenate([self.score[s] for s in spans]), self.n)
        score[used] = 0
        found = np.flatnonzero(score)
        if len(found) > most:
            found = found[score[found] >= np.partition(score[found], -most)[-most]]
        return found[np.argsort(-score[found], kind="stable")][:most].tolist()


def neighbour_order(ids: np.ndarray, offsets: np.ndarray, length: int, idf: np.ndarray, mean: float) -> list[int]:
    """Documents in the order in which they fill sequences of `length`."""
    index, sizes = Index(ids, offsets, idf, mean), np.diff(offsets)
    used, order, filled, following = np.zeros(index.n, bool), [], 0, 0
    ranked = iter(())
    while len(order) < index.n:
        d = next(ranked, None)
        unmatched = d is None
        if unmatched:
            while used[following]:
                following += 1
            d = following
        used[d] = True
        order.append(d)
        filled += int(sizes[d])
        if unmatched or filled >= length:
            # This document asks for what fills the sequence; each has a token at least.
            filled %= length
            ranked = iter(index.neighbours(d, used, length - filled) if filled else ())
    return order


def pack_shard(frame: pd.DataFrame, length: int, idf: np.ndarray, mean: float) -> pd.DataFrame:
    frame = frame.sort_values("id", kind="stable", ignore_index=True)
    encoded = frame["tokens"].tolist()
    ids, offsets = joined(encoded)
    sizes = np.diff(offsets)
    order = np.array(neighbour_order(ids, offsets, length, idf, mean))
    ends = np.cumsum(sizes[order])
    total = int(ends[-1])
    rest = total % length
    lengths = [length] * (total // length) + [1 << i for i in range(rest.bit_length() - 1, -1, -1) if rest >> i & 1]
    sequence_ends = np.cumsum(lengths)
    cuts = np.union1d(ends, sequence_ends)
    starts = np.r_[0, cuts[:-1]]
    at, sequence = np.searchsorted(ends, starts, "right"), np.searchsorted(sequence_ends, starts, "right")
    doc = order[at]
    begin = starts - (ends - sizes[order])[at]
    return pd.DataFrame(
        {
            "id": frame["id"].to_numpy()[doc],
            "start": begin,
            "length": cuts - starts,
            "ids_crc32": [zlib.crc32(encoded[d][4 * a : 4 * (a + n)]) for d, a, n in zip(doc, begin, cuts - starts)],
            "doc_tokens": sizes[doc],
            "sequence_id": (int(frame["shard"].iloc[0]) << 32) + sequence,
            "offset": starts - np.r_[0, sequence_ends][sequence],
        }
    )


def pack_documents(docs: DataFrame, id_col: str = "doc_id", length: int = 2048, tokenizer_path: str | None = None) -> DataFrame:
    """Place every token of every document in sequences of at most `length` tokens.

    A document is its token ids and a closing 1; NULL and empty texts have only that. Returns
    one row per piece: the id, start and length in the document, ids_crc32 of the piece's
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset in the sequence.
    Repeated rows are packed each time they occur. `tokenizer_path` names a file of BPE
    ranks that every executor can read; by default the one in TOKENIZER_DIR. Other columns
    are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    stored = store(texts.mapInArrow(lambda it: tokenise(it, tokenizer_path), f"id {kind}, tokens binary, found_in binary"), "tokens")
    tokens = stored.filter("tokens is not null").select("id", "tokens")
    documents, total = tokens.agg(F.count("*"), F.sum(F.octet_length("tokens") / 4)).first()
    idf = term_weights(stored.filter("found_in is not null").select("found_in"), documents)
    mean = (total or 0) / max(documents, 1)
    shards = 1 + int(total or 0) // SHARD_TOKENS
    turn = F.xxhash64("id").bitwiseAND(2**62 - 1)
    sampled = SAMPLED if shards > 1 else 0
    sample = tokens.filter(turn % max(documents, 1) < sampled).select("tokens").mapInArrow(lambda it: sketched(it, idf), "sketch binary, size long").toPandas()
    vectors = np.frombuffer(b"".join(sample["sketch"]), np.float32).reshape(-1, SKETCH)
    tree = Shards(vectors, sample["size"].to_numpy(float), min(shards, MOST_PARTS))
    planes = widest_planes(vectors, min(SKETCH // 2, 4 + (shards // MOST_PARTS).bit_length()))
    placed = tokens.select("id", "tokens", turn.alias("turn")).mapInArrow(
        lambda it: dealt(it, idf, tree, planes), f"id {kind}, tokens binary, turn long, shard long, signs long"
    )
    placed = shards_of_parts(placed) if shards > MOST_PARTS else placed.select("id", "tokens", "shard")
    columns = f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return placed.groupBy("shard").applyInPandas(lambda g: pack_shard(g, length, idf, mean), columns).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
