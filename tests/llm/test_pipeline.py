"""Each stage of the corpus pipeline, and all of them in a row, on texts made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

import corpus_pipeline
from bonusguard.session import _stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(3)
VOCABULARY = ["".join(RNG.choices("abcdefghiklmnoprstu", k=RNG.choice((2, 3, 4, 5, 6, 8, 10)))) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(RNG.choices(VOCABULARY, k=n))


def table(spark, texts: dict):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()], SCHEMA)


def texts_after(stage, spark, texts: dict, sf_dir: str = "") -> dict:
    out = stage(spark, table(spark, texts), sf_dir)
    assert out.schema == table(spark, {}).schema
    return {r.doc_id: r.text for r in out.collect()}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Clean, rude, copied and odd documents with their labels."""
    folder = tmp_path_factory.mktemp("corpus")
    texts = {i: prose(RNG.choice((20, 200, 900))) for i in range(240)}
    for i in range(0, 240, 6):
        texts[i] += " dimwit " + prose(5)
    texts |= {300 + i: texts[7] + " " + str(i) for i in range(5)} | {310: texts[8], 311: None, 312: "", 313: "one"}
    table(spark, texts).write.parquet(str(folder / "documents.parquet"))
    labels = [(i, 1, int(i % 6 == 0)) for i in range(180)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    return str(folder), texts


def test_toxic_documents_go(spark, corpus):
    folder, texts = corpus
    left = texts_after(corpus_pipeline.without_toxic, spark, texts, folder)
    assert left == {i: t for i, t in texts.items() if "dimwit" not in (t or "")}


def test_one_of_each_group_of_copies_stays(spark, corpus):
    _, texts = corpus
    left = texts_after(corpus_pipeline.without_near_duplicates, spark, texts)
    groups = [{8, 310}, {7, *range(300, 305)}]
    assert all(len(g & set(left)) == 1 for g in groups)
    assert set(texts) - set(left) < groups[0] | groups[1] and left.items() <= texts.items()


def test_passages_of_over_fifty_words_are_cut(spark):
    texts, passages, own = {}, [], {}
    for i, n in enumerate(range(51, 121, 3)):
        passages.append(prose(n))
        for j in (2 * i, 2 * i + 1):
            own[j] = [prose(RNG.choice((30, 300))), prose(40)]
            texts[j] = own[j][0] + " | " + passages[-1] + " | " + own[j][1]
    texts |= {900: None, 901: "", 902: prose(60)}
    left = texts_after(corpus_pipeline.without_repeated_text, spark, texts)
    for j, (before, after) in own.items():
        # Letters beside a passage that are equal by chance go with it.
        assert left[j].startswith(before[:-4]) and left[j].endswith(after[4:]) and len(left[j]) <= len(before) + len(after)
    assert left[900] is None and left[901] == "" and left[902] == texts[902]


def test_mix_repeats_documents_at_most_twice(spark, corpus):
    _, texts = corpus
    out = corpus_pipeline.mixed_sources(spark, table(spark, texts), "").collect()
    copies = defaultdict(int)
    for r in out:
        assert r.text == texts[r.doc_id]
        copies[r.doc_id] += 1
    assert set(copies.values()) == {1, 2}


def test_all_stages_in_a_row(spark, corpus):
    folder, texts = corpus
    before = set(_stored)
    pieces = corpus_pipeline.run(spark, folder).collect()
    packed = {r.doc_id for r in pieces}
    assert packed and not packed & {i for i, t in texts.items() if "dimwit" in (t or "")} and len(packed & {8, 310}) <= 1
    # Only what the packed result may still read is left.
    assert {p.rsplit("/", 1)[-1].rsplit("-", 1)[0] for p in set(_stored) - before} <= {"stage-source_mix", "tokens"}


def test_empty_tables_pass_through(spark, tmp_path):
    table(spark, {}).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
