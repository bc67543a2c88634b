"""Every corpus operator on NULLs, empty and repeated texts, clashing columns, empty tables."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from bonusguard.llm import packing
from bonusguard.llm.fixity import fixity_audit
from bonusguard.llm.importance_resampling import importance_resampling, last_of_top
from bonusguard.llm.jaccard_join import jaccard_join
from bonusguard.llm.license_scan import LICENSES, license_scan
from bonusguard.llm.line_quality import line_quality
from bonusguard.llm.packing import pack_documents, tokenizer
from bonusguard.llm.source_mixing import min_cost_flow, mixed_documents, share_out
from bonusguard.llm.toxicity import toxicity
from bonusguard.llm.vector_dedup import vector_dedup

SCHEMA = "doc_id long, text string, source string, id string, grp int, score double"
# Made-up texts: plain words, copies, gaps of every kind and nothing at all.
STORY = " ".join(f"word{i % 37} and{i % 11}" for i in range(120))
TEXTS = [None, "", " \n\t", "one", "one two", STORY, STORY, STORY.replace("word5 ", "changed "), STORY + "\nLicensed under the Apache License, Version 2.0.", "é ñ\r\n  ß  x" * 20, "a" * 5000, "one<|endoftext|>  two <|endoftext|>", "word " * 400_000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i, t, None if i % 3 else "s", "x", 1, 0.5) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_line_statistics(odd_docs, no_docs):
    rows = {r.doc_id: r for r in line_quality(odd_docs).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    assert not rows[0].kept and line_quality(no_docs).count() == 0


def test_menus_of_several_lines_are_frequent(spark):
    # Made-up pages: one menu above different articles, and copies of a single article.
    menu = [f"menu entry {chr(97 + i)}" for i in range(20)]
    own = lambda i: " ".join(f"w{chr(97 + i // 26)}{chr(97 + i % 26)}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60))
    pages = [(i, "\n".join([*menu, own(i)]), "menus") for i in range(40)]
    copies = [(100 + i, own(500) + "\n" + own(501), "copies") for i in range(40)]
    rows = {r.doc_id: r for r in line_quality(spark.createDataFrame(pages + copies, "doc_id long, text string, source string")).collect()}
    assert {rows[i].removed_chars for i in range(40)} == {sum(map(len, menu))}
    assert {(rows[100 + i].removed_chars, rows[100 + i].kept) for i in range(40)} == {(0, True)}


def test_jaccard_classes(odd_docs, no_docs):
    rows = {r.doc_id: r for r in jaccard_join(odd_docs).collect()}
    assert len(rows) == len(TEXTS)
    assert all(rows[i].n_links == 0 and rows[i].kept for i in (0, 1, 2, 3, 4))
    assert {i for i, r in rows.items() if r.class_id == 5} >= {5, 6, 8}
    assert jaccard_join(no_docs).count() == 0


def test_toxicity_without_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in toxicity(odd_docs, labels).collect()] == [0] * len(TEXTS)
    assert toxicity(no_docs, labels).count() == 0


def test_resampling_keeps_the_share(odd_docs, no_docs):
    out = importance_resampling(odd_docs, odd_docs.filter("doc_id = 5"), 0.5)
    assert out.filter("kept").count() == round(0.5 * len(TEXTS))
    assert importance_resampling(no_docs, no_docs, 0.5).count() == 0


def test_last_row_of_the_top_with_repeats(spark):
    rows = [(i * 7 % 50, None if i == 3 else i) for i in range(50)] + [(25, 900)] * 400
    scored = spark.createDataFrame([(float(k), i) for k, i in rows], "key double, id long")
    falling = sorted(rows, key=lambda r: (-r[0], r[1] is not None, r[1] or 0))
    for k in (1, 24, 25, 26, 300, 425, 450):
        assert last_of_top(scored, k, small=5) == falling[k - 1]


def test_licenses(spark, odd_docs, no_docs):
    templates = spark.createDataFrame(LICENSES, "license string, notice string")
    assert [(r.doc_id, r.license) for r in license_scan(odd_docs, templates).collect()] == [(8, "Apache-2.0")]
    assert license_scan(no_docs, templates).count() == 0


def test_every_notice_is_found_where_plain_search_finds_it(spark):
    # Made-up documents: each notice alone, inside other text, in capitals, wrapped, or cut short.
    plain = lambda t: " " + " ".join(re.findall("[a-z0-9]+", t.lower())) + " "
    texts = []
    for _, notice in LICENSES:
        half = " ".join(notice.split()[: len(notice.split()) // 2])
        texts += [notice, f"{STORY} {notice}. {STORY}", "x " + notice.upper() + "!", notice.replace(" ", "\n  "), f"{STORY} {half} {STORY}"]
    texts += [STORY, "all rights, reserved words", "All rights are reserved"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan(docs, spark.createDataFrame(LICENSES, "license string, notice string"), containment=1.0).collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, name) for i, t in enumerate(texts) for name, notice in LICENSES if plain(notice) in plain(t)}


def test_packing_round_trip(odd_docs, no_docs):
    import os

    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    whole, quick = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), tokenizer(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(odd_docs, length=64).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert quick.encode(text or "", allowed_special="all") == ids[:-1].tolist()
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at & (at - 1) == 0 and at <= 64
    assert pack_documents(no_docs).count() == 0


def test_short_texts_fill_sequences_with_similar_ones(spark):
    # Made-up texts on two subjects in turn.
    docs = spark.createDataFrame([(i, ("red apple tree", "blue ocean wave")[i % 2]) for i in range(200)], "doc_id long, text string")
    subjects = defaultdict(set)
    for r in pack_documents(docs, length=128).collect():
        subjects[r.sequence_id].add(r.doc_id % 2)
    assert len(subjects) > 5 and sum(len(s) > 1 for s in subjects.values()) <= 1


def test_similar_texts_share_a_shard(spark, monkeypatch):
    # Made-up texts on four subjects in turn, and copies that no cut can divide.
    subjects = ["red apple tree garden", "blue ocean wave ship", "court judge law trial", "music piano song dance"]
    docs = spark.createDataFrame([(i, subjects[i % 4] + f" {i}") for i in range(800)], "doc_id long, text string")
    monkeypatch.setattr(packing, "SHARD_TOKENS", 1500)
    shards = defaultdict(Counter)
    for r in pack_documents(docs, length=64).filter("start = 0").collect():
        shards[r.sequence_id >> 32][r.doc_id % 4] += 1
    # Dealt without regard to subject, a shard would hold about a quarter of each.
    assert len(shards) >= 4 and sum(max(c.values()) for c in shards.values()) > 0.6 * 800
    # More shards than the tree has parts: planes of the whole sample divide the rest, less well.
    monkeypatch.setattr(packing, "MOST_PARTS", 2)
    finer = defaultdict(Counter)
    for r in pack_documents(docs, length=64).filter("start = 0").collect():
        finer[r.sequence_id >> 32][r.doc_id % 4] += 1
    assert len(finer) >= 4 and sum(map(Counter.total, finer.values())) == 800
    assert sum(max(c.values()) for c in finer.values()) > 0.4 * 800
    copies = docs.selectExpr("doc_id", "'the same text' text")
    assert len({r.sequence_id >> 32 for r in pack_documents(copies, length=64).collect()}) > 1


def test_mix(odd_docs, no_docs):
    rows = mixed_documents(odd_docs).collect()
    assert len(rows) == len(TEXTS) and all(r.taken <= 2 * r["size"] for r in rows)
    assert mixed_documents(no_docs).count() == 0


def test_flow_repeats_only_where_fresh_text_is_short():
    flow = min_cost_flow({("a",): 10, ("a", "b"): 10}, {"a": 12, "b": 8})
    assert flow == {(("a",), "a"): 10, (("a", "b"), "a"): 2, (("a", "b"), "b"): 8}
    assert share_out({"a": 10, "b": 100}, {"a": 3, "b": 1}, 60) == {"a": 20, "b": 40}


def test_vectors(spark):
    nan = float("nan")
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.01], 1), (3, [1.0, 0.0], 2), (4, None, 1), (5, [0.0, 0.0], 1), (6, [nan, 1.0], 1), (7, [1.0, 0.0], None), (8, [1.0, 0.0], 1), (9, [1.0], 1), (10, [], 1), (11, [None, 1.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup(df).collect()}
    assert got == {i: (2, 1) if i in (1, 2, 8) else (0, i) for i in range(1, 12)}
    assert vector_dedup(df.limit(0)).count() == 0


def test_fixity(spark):
    schema = "archive string, record_offset long, payload string"
    ours = [("w", i, f"p{i}") for i in range(0, 70_000, 97)] + [("v", 0, None), (None, 1, "x")]
    theirs = [r for r in ours if r[1] != 97] + [("w", 98, "new")]
    theirs[5] = (*theirs[5][:2], "damaged")
    theirs = [("v", 0, "") if r[0] == "v" else r for r in theirs]
    found = fixity_audit(spark.createDataFrame(ours, schema), spark.createDataFrame(theirs, schema)).collect()
    assert {tuple(r) for r in found} == {("w", 97, "missing"), ("w", 98, "added"), ("w", theirs[5][1], "changed"), ("v", 0, "changed")}
    assert fixity_audit(spark.createDataFrame([], schema), spark.createDataFrame([], schema)).count() == 0


def test_fixity_of_records_sharing_an_offset(spark):
    schema = "archive string, record_offset long, payload string"
    ours = [("w", 1, "a")] * 3 + [("w", 1, "b"), ("w", 2**60, "c"), ("w", 2**60 + 1, "d"), ("w", 2**60 + 1, "d")]
    theirs = spark.createDataFrame(ours[::-1][1:], schema)
    assert [tuple(r) for r in fixity_audit(spark.createDataFrame(ours, schema), theirs).collect()] == [("w", 2**60 + 1, "changed")]
    assert fixity_audit(spark.createDataFrame(ours, schema), spark.createDataFrame(ours[::-1], schema)).count() == 0
