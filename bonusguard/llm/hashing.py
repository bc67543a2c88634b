"""Vectorised hashes of the words and word n-grams in a batch of texts.

A batch is the UTF-8 bytes of many texts in one buffer with the offsets of each, as Arrow
stores a string column. A polynomial prefix hash over the buffer gives the hash of any
slice in constant time, so all words of the batch are hashed without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
GAPS = np.zeros(256, bool)
GAPS[[32, 9, 10, 11, 12, 13]] = True


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(column: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string or binary column into runs of whole texts of about `most_bytes`.

    Yields (first row, bytes, offsets); NULL counts as empty. A longer text is a run of its
    own, so memory follows the longest text and not the batch.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of words before each text (one entry more)."""
    gap = GAPS[data]
    before = np.empty(len(data), bool)
    before[1:] = gap[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(before & ~gap)
    after = np.empty(len(data), bool)
    after[:-1] = gap[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(after & ~gap) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data) + 1)[starts])
    return hashes, np.searchsorted(starts, offsets)


def ngram_hashes(words: np.ndarray, firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams inside each text, and how many come before each text.

    A text of fewer than n words, but at least one, has one n-gram: all its words.
    """
    sizes = np.diff(firsts)
    counts = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    before = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(before[-1]) - np.repeat(before[:-1] - firsts[:-1], counts)
    length = np.repeat(np.minimum(sizes, n), counts)
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    for k in range(n):
        total = total * BASE + np.where(k < length, padded[at + k], np.uint64(0))
    return mix(total), before
