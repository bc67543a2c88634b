"""Restored spelling and what is learned from labels. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from bonusguard.llm.toxicity import Reader, language_model, restore, toxicity

WORDS = "river stone cloud garden window letter orange summer table music forest silver market bridge winter candle".split()
RUDE = "blockhead dimwit"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [(" ".join(rng.choices([*WORDS, *RUDE.split()], k=40)),) for _ in range(300)]
    return language_model(spark.createDataFrame(texts, "text string"))


def test_disguised_words_are_restored(model):
    letters = {"o": "0", "i": "1", "e": "3", "a": "4", "s": "5", "t": "7"}
    model_list = model.tolist()
    for word in ("dimwit", "blockhead", "forest", "candle", "winter"):
        disguised = "".join(letters.get(c, c) for c in word)
        for written in (disguised, word[:-1] + letters.get(word[-1], word[-1]), " ".join(word), ".".join(word), word[0] * 4 + word[1:]):
            assert restore(written, model_list) == word, written


def test_every_word_gives_features_however_it_is_written(model):
    reader = Reader(model)
    features = lambda text: {f for w in reader.tokens(text) for f in reader.features(w)}
    spaced = " ".join("".join(["window", "garden", "dimwit", "silver", "bridge", "market", "blockhead", "music"]))
    assert len(spaced) > 90 and {"dimwit"[:5], "blockhe"} <= features("before " + spaced + " after")
    assert "dimwit$" in features("dimwit!") & features("d1mw1t") & features("dimwi7") & features('"dimwit",')
    assert "dimwit$" in features("x" * 100 + "/" + "-".join(["river"] * 30) + "-dimwit")
    assert features("") == features("12 34 . !") == set()


def test_learns_from_labels_and_leaves_clean_texts_alone(spark):
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(900):
        text = rng.choices(WORDS, k=rng.choice((5, 40, 400)))
        if i % 9 == 0:
            rude = rng.choice(RUDE.split())
            text.insert(rng.randrange(len(text)), rng.choice((rude, rude.replace("i", "1").replace("o", "0"), " ".join(rude))))
        docs.append((i, " ".join(text)))
        if i % 3:
            labels.append((i, int(i % 9 == 0)))
        elif i % 2:
            labels.append((i, int(i % 9 == 0)))
    docs += [docs[9], docs[10], (1000, None), (1001, "")]
    rows = toxicity(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    known = {i for i, _ in labels}
    unseen = [r for r in rows if r.doc_id not in known and r.doc_id < 900]
    found = np.mean([r.predicted for r in unseen if r.doc_id % 9 == 0])
    assert len(rows) == len(docs) and found > 0.9
    assert not any(r.predicted for r in rows if r.doc_id % 9 or r.doc_id >= 1000)
