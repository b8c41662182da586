"""Repaired conversations against a search through all edits; all turns are made up for the tests."""

from __future__ import annotations

import random
from itertools import product

import pytest

from marginlens.llm import dialogues
from marginlens.llm.dialogues import parse, repaired_conversations

TURNS = "conv_id long, turn long, role string, text string"


def is_sound(roles: str) -> bool:
    pairs = roles.removeprefix("s")
    return not roles or bool(pairs) and pairs == "ua" * (len(pairs) // 2)


def cheapest(kinds: str) -> tuple[int, str]:
    """All edits of all turns, with up to two turns put in at every place."""
    best = None
    inserted = ["", "u", "a", "ua", "au"]
    for edits in product(*[[("D", "", 2)] if k == "-" else [("D", "", 2), ("K", k.lower(), 5 * k.isupper()), ("R", "u", 1 + 5 * k.isupper()), ("R", "a", 1 + 5 * k.isupper())] for k in kinds]):
        for put in product(inserted, repeat=len(kinds) + 1):
            roles = put[0] + "".join(e[1] + p for e, p in zip(edits, put[1:], strict=True))
            if is_sound(roles):
                audit = "I" * len(put[0]) + "".join(e[0] + "I" * len(p) for e, p in zip(edits, put[1:], strict=True))
                found = (sum(e[2] for e in edits) + 5 * sum(map(len, put)), audit)
                best = found if best is None else min(best, found)
    return best


def test_parse_equals_a_search_through_all_edits():
    for n in range(4):
        for kinds in product("suaxUA-", repeat=n):
            ways = parse("".join(kinds))[0]
            assert min(ways[e] for e in (0, 3) if e in ways) == cheapest("".join(kinds)), kinds


def whole(frame) -> dict:
    """Conversations from their parts."""
    out: dict = {}
    for r in sorted(frame.collect(), key=lambda r: (r.conv_id or 0, r.part)):
        c = out.setdefault(r.conv_id, {"cost": 0, "edits": "", "turns": [], "faults": [0, 0, 0], "initials": "", "numbers": 0})
        c["cost"] += r.cost
        c["edits"] += r.edits
        c["turns"] += [tuple(t) for t in r.turns]
        c["faults"] = [a + b for a, b in zip(c["faults"], (r.blank, r.duplicate, r.truncated), strict=True)]
        c["initials"] += r.initials
        c["numbers"] += r.turn_numbers
    return out


def test_repairs(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "user", "Hello?"), (1, 3, "assistant", "Good day."),
        (2, 5, "user", "One."), (2, 6, "user", "Two."), (3, 0, "assistant", None), (3, 1, None, " \t"),
        (4, None, "user", "First!"), (4, 7, "tool", "An answer."), (None, 1, "user", "Cut off"), (None, 2, "assistant", "Yes."),
    ]
    found = whole(repaired_conversations(spark.createDataFrame([(*r, 1) for r in rows], TURNS + ", part int")))
    assert {i: (c["cost"], c["edits"], c["faults"]) for i, c in found.items()} == {
        1: (2, "KKDK", [0, 1, 0]), 2: (1, "KR", [0, 0, 0]), 3: (4, "DD", [2, 0, 0]), 4: (1, "KR", [0, 0, 0]), None: (4, "DD", [0, 0, 1]),
    }
    assert found[2]["turns"] == [("user", "One."), ("assistant", "Two.")] and found[4]["turns"][1] == ("assistant", "An answer.")
    assert found[3]["turns"] == [] and found[4]["numbers"] == 1 and found[None]["initials"] == "ua"
    assert repaired_conversations(spark.createDataFrame([], TURNS)).count() == 0


@pytest.mark.parametrize("bits", [0, 2])
def test_parts_give_the_same_repair(spark, monkeypatch, bits):
    draw = random.Random(2)
    rows = []
    for conversation in range(60):
        for turn in range(draw.randint(1, 40)):
            role, text = draw.choice(["user", "assistant", "assistant", "system", "user", None]), draw.choice(["", "Yes.", "No", f"{draw.random()}."])
            rows += [(conversation, turn if draw.random() < 0.95 else None, role, text)] * draw.choice([1, 1, 1, 2])
    turns = spark.createDataFrame(rows, TURNS)
    want = whole(repaired_conversations(turns))
    monkeypatch.setattr(dialogues, "_TURN_BITS", bits)
    assert whole(repaired_conversations(turns)) == want
