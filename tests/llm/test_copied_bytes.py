"""Byte-level deduplication against brute force; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marginlens.llm import copied_bytes
from marginlens.llm.copied_bytes import without_copied_bytes
from marginlens.llm.suffix_arrays import common_prefixes, suffix_arrays

ODD = [(900, None), (901, ""), (902, "short"), (903, "x" * 30_000), (904, "x" * 70 + "é" * 40), (905, "\x00" * 60), (906, "y" + "\x00" * 55), (-5, "z" * 49)]


def expected(texts: dict[int, bytes], window: int = 50) -> dict[int, tuple]:
    first: dict[bytes, int] = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - window + 1):
            first.setdefault(texts[i][k : k + window], i)
    out = {}
    for i, text in texts.items():
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - window + 1):
            if first[text[k : k + window]] < i:
                gone[k : k + window] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out[i] = (len(text), int(gone.sum()), spans, bytes(b for b, g in zip(text, gone, strict=False) if not g))
    return out


def compare(spark, rows: list[tuple]) -> None:
    found = without_copied_bytes(spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, low string").repartition(3)).collect()
    want = expected({i: (t or "").encode() for i, t in rows})
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == want
    assert len(found) == len(rows)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = random.Random(3)
    text = lambda n: "".join(draw.choices("abcdeé \n", k=n))
    shared = [text(n) for n in (20, 49, 50, 51, 120, 400)]
    rows = [(i, text(draw.randrange(300)) + draw.choice(shared) + text(draw.randrange(90)) + draw.choice(shared)) for i in range(120)]
    for i in range(200, 240):  # near copies
        at = draw.randrange(len(rows[7][1]))
        rows.append((i, rows[7][1][:at] + draw.choice(["", "q", "other words"]) + rows[7][1][at + draw.randrange(3) :]))
    return rows + [(300 + i, rows[9][1]) for i in range(30)]


def test_equals_brute_force(spark, rows):
    compare(spark, rows + ODD)


def test_passages_in_most_documents(spark, rows, monkeypatch):
    """With a small sample, the passages count as common, so that findings go to all tasks."""
    monkeypatch.setattr(copied_bytes, "_SAMPLED_DOCUMENTS", 400)
    compare(spark, rows + ODD)


def test_unnamed_and_repeated_rows(spark):
    text = "a long enough text that stands in several rows of the table, twice or more"
    rows = [(None, text), (4, text), (4, text), (9, "before " + text)]
    found = without_copied_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (4, 0), (4, 0), (9, len(text))]
    assert without_copied_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffix_arrays_and_common_prefixes():
    draw = random.Random(1)
    for _ in range(300):
        texts = [draw.choices(range(draw.randint(1, 4)), k=draw.randint(1, 40)) for _ in range(draw.randint(1, 6))]
        symbols = [5 * i + s for i, text in enumerate(texts) for s in (*(c + 1 for c in text), 0)]
        ends = np.cumsum([len(t) + 1 for t in texts])
        want = [i for a, b in zip([0, *ends], ends, strict=False) for i in sorted(range(a, b), key=lambda i: symbols[i:b])]
        found = suffix_arrays(np.array(symbols), np.array([len(t) + 1 for t in texts]))
        assert found.tolist() == want
        for k, length in enumerate(common_prefixes(np.array(symbols), found)):
            if k:
                a, b = symbols[want[k - 1] :], symbols[want[k] :]
                assert length == next((n for n, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def test_a_long_text_is_sorted_beside_many_short_ones():
    draw = random.Random(2)
    texts = [draw.choices(range(3), k=k) for k in (900, 5, *[8] * 300)]
    symbols = [4 * i + s for i, text in enumerate(texts) for s in (*(c + 1 for c in text), 0)]
    ends = np.cumsum([len(t) + 1 for t in texts])
    want = [i for a, b in zip([0, *ends], ends, strict=False) for i in sorted(range(a, b), key=lambda i: symbols[i:b])]
    assert suffix_arrays(np.array(symbols), np.array([len(t) + 1 for t in texts])).tolist() == want


def test_only_pieces_with_a_common_string_are_sorted_together():
    seed = bytes(range(100, 120))
    least = copied_bytes._seeds(copied_bytes._byte_hashes()[np.frombuffer(seed, np.uint8)])[0]
    draw = random.Random(3)
    left, right = (bytes(draw.choices(range(97), k=30)) for _ in range(2))
    other = lambda: bytes(draw.choices(range(97), k=30))
    # The third has 15 bytes on each side of the seed in common with the first, the others only the seed.
    pieces = [left + seed + right, other() + seed + other(), other()[:15] + left[15:] + seed + right[:15] + other()[:15], other() + seed + other()]
    assert copied_bytes._related(pieces, np.repeat(least, len(pieces)), 50).tolist() == [0, 1, 0, 3]
