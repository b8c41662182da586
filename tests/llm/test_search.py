"""Ranked search against a plain scorer; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re

import pytest

from marginlens.llm import search
from marginlens.llm.search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [(900, None), (901, ""), (902, "?! ,"), (903, "Aa " * 50_000), (904, "x" * 100_000), (905, "Éa éa"), (906, "aa"), (907, "aa")]


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def expected(documents: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    own = [(i, terms(t)) for i, t in documents]
    n, total = sum(bool(t) for _, t in own), sum(len(t) for _, t in own)
    out = []
    for item, text in items:
        scores = dict.fromkeys(range(len(own)), 0)
        for term in set(terms(text)):
            df = sum(term in t for _, t in own)
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
            for at, (_, t) in enumerate(own):
                if tf := t.count(term):
                    scores[at] += weight * (1_000_000_000 * tf // (1000 * tf + 20 * (50 + 50 * len(t) * n // total)))
        best = sorted((-s, own[at][0]) for at, s in scores.items() if s > 0)[:k]
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def documents() -> list[tuple]:
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdé1", k=draw.randint(1, 4))) for _ in range(150)]
    often = [1 / (i + 1) for i in range(len(vocabulary))]
    rows = [(i, draw.choice([" ", ", "]).join(draw.choices(vocabulary, often, k=draw.randint(1, 80)))) for i in range(400)]
    return rows + [(500 + i, rows[3][1]) for i in range(40)] + ODD


@pytest.mark.parametrize(("k", "scored", "chars"), [(50, 16_384, 2_000_000), (3, 60, 200), (1, 7, 50)])
def test_equals_plain_scorer(spark, documents, monkeypatch, k, scored, chars):
    monkeypatch.setattr(search, "_SCORED", scored)
    monkeypatch.setattr(search, "ITEM_CHARS", chars)
    items = [(i, text.upper() if i % 2 else text) for i, text in documents[:12]] + [(700, None), (701, ""), (702, "none of these"), (703, "aa AA aa")]
    rows = spark.createDataFrame([(*d, "clash") for d in documents], "doc_id long, text string, size string").repartition(3)
    found = ranked_documents(rows, spark.createDataFrame(items, "item_id long, text string"), k).collect()
    assert sorted(map(tuple, found)) == expected(documents, items, k)


def test_unnamed_and_repeated_rows(spark):
    documents = spark.createDataFrame([(None, "one two"), (1, "one"), (1, "one"), (2, "three four five")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one"), (1, "one"), (None, "three")], "item_id long, text string")
    found = ranked_documents(documents, items).collect()
    assert [(r.item_id, r.rank, r.doc_id) for r in sorted(found, key=lambda r: (r.item_id or 0, r.rank))] == [(None, 1, 2), (1, 1, 1), (1, 2, 1)]
    for none in (documents.where("false"), documents.where("doc_id is null")):
        assert ranked_documents(none, items).count() == 0
    assert ranked_documents(documents, items.where("false")).count() == 0
