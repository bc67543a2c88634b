"""The filter audit against a walk through every order of the filters, document by document."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from bonusguard.llm.filter_audit import failing_ids, filter_audit

SCHEMA = "doc_id long, text string, lang string, source string, part string, failed int"


def made_up_documents():
    """Made-up texts that pass and fail each filter alone and together, odd rows included."""
    long_text = " ".join(f"w{i}" for i in range(250))
    texts = [None, "", " \n", long_text, long_text, long_text + " #", "A" * 40 + long_text, "one " * 300, "One two & three", "one " * 300, "ÄÖ é" * 900, long_text.upper()]
    return [(i, t, ("en", "de", None)[i % 3], "s", "clash", 7) for i, t in enumerate(texts * 2)]


def expected(docs, labels):
    first = {}
    for i, text, *_ in sorted(docs, key=lambda d: d[0]):
        first.setdefault(text or "", i)
    fails = {}
    for i, text, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {
            letter
            for letter, failed in {
                "A": len(words) < 200,
                "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)),
                "E": first[text] != i,
            }.items()
            if failed
        }
    rows, shapley = {}, Counter()
    for part in {d[2] or "" for d in docs}:
        members = {d[0] for d in docs if (d[2] or "") == part}
        for order in permutations("ABCDE"):
            left = set(members)
            for step, letter in enumerate(order, 1):
                gone = {i for i in left if letter in fails[i]}
                left -= gone
                failing = {i for i in members if letter in fails[i]}
                shapley[part, letter] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(fails[i] == {letter} for i in members),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone),
                ]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_every_order_equals_a_walk_through_it(spark):
    docs = made_up_documents()
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 20)} | {20: (None, 1)}
    table = spark.createDataFrame(docs, SCHEMA)
    marks = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] + [(0, 0, 1)], "doc_id long, quality int, toxic int")
    got = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit(table, failing_ids(table), marks).collect()}
    assert got == expected(docs, labels) and len(got) == 3 * 120 * 5


def test_rows_that_share_an_id_fail_together(spark):
    docs = spark.createDataFrame([(None, "x"), (None, "y"), (1, "x"), (1, "x"), (2, None)], "doc_id long, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    failing = {"P": docs.filter("doc_id = 1").select("doc_id"), "Q": docs.filter("doc_id is null").select("doc_id")}
    got = {(r.part, r.filter_order, r.step): (r.kept, r.removed) for r in filter_audit(docs, failing, labels).collect()}
    assert got["x", "PQ", 1] == (1, 2) and got["x", "PQ", 2] == (0, 1) and got["y", "QP", 1] == (0, 1) and got["", "PQ", 2] == (1, 0)
    assert filter_audit(docs.limit(0), failing, labels).count() == 0
