"""Repair of conversations, against every way of editing them. All turns are made up for the tests."""

from __future__ import annotations

import random
from itertools import product

import pytest

from marquee.llm import dialogue
from marquee.llm.dialogue import END, FINE, GONE, TRUNCATED, crossings, repair_conversations, report_repairs, solve, summary

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: list[tuple[str, int]]) -> str:
    """Keeps the best edits for each last role over all ways to edit the turns one by one."""
    def insert(ways):
        for _ in range(3):
            for (last, (cost, edits)), role in product(list(ways.items()), "ua"):
                if role in FOLLOWS[last]:
                    ways[role] = min(ways.get(role, (1 << 30, "")), (cost + 3, edits + "I"))
        return ways

    ways = {"": (0, "")}
    for initial, fault in turns:
        after: dict = {}
        for last, (cost, edits) in insert(dict(ways)).items():
            options = [(last, cost + 4, "D")]
            if fault != GONE:
                more = 3 if fault == TRUNCATED else 0
                options += [(r, cost + 3 + more, "R") for r in "ua" if r in FOLLOWS[last]]
                options += [(initial, cost + more, "K")] if initial and initial in FOLLOWS[last] else []
            for role, price, edit in options:
                after[role] = min(after.get(role, (1 << 30, "")), (price, edits + edit))
        ways = after
    ways = insert(dict(ways))
    return min(ways[r] for r in ("", "a") if r in ways)[1]


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    draw = random.Random(3)
    for _ in range(3000):
        turns = [(draw.choice(["s", "u", "a", ""]), draw.choice([FINE, FINE, FINE, TRUNCATED, GONE])) for _ in range(draw.randint(0, 12))]
        assert "".join(solve([*turns, END], 0, 0)) == cheapest(turns)
        size = draw.randint(1, 4)
        pieces = [turns[k : k + size] for k in range(0, len(turns), size)]
        if pieces:
            at = crossings([summary(p) for p in pieces])
            whole = [e for p, (a, b) in zip(pieces, at) for e in solve(p, a, b)] + solve([END], at[-1][1], 0)
            assert "".join(whole) == cheapest(turns)


SCHEMA = "conv_id bigint, turn int, role string, text string, step int, key string"


@pytest.fixture(scope="module")
def turns(spark):
    draw = random.Random(9)
    rows = [(c, t, draw.choice(["user", "assistant", "assistant", "system", "tool", None]), draw.choice(["Yes.", "No", "", None, f"Well {t}!"]), 1, "x")
            for c in range(30) for t in range(draw.randint(0, 12))]
    rows += [(90, None, "user", "Hello.", 1, "x")] * 3 + [(91, 1, "user", "Hi.", 1, "x"), (91, 5, "assistant", "Hi.", 1, "x"), (None, 2, "user", "Oh.", 1, "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_reports_of_known_conversations(turns):
    found = {r["conv_id"]: r for r in report_repairs(repair_conversations(turns), turns).collect()}
    assert tuple(found[91])[1:8] == (3, 0, 0, 0, 0, 0, "KK")
    assert tuple(found[90])[1:8] == (0, 0, 2, 0, 2, 11, "KDDI")
    assert found[None]["audit"] == "KI"
    assert len(found) == turns.select("conv_id").distinct().count()


def test_repaired_conversations_take_turns(turns):
    rows = repair_conversations(turns).where("edit <> 'D'").orderBy("conv_id", "step").collect()
    for conv in {r["conv_id"] for r in rows}:
        roles = [r["role"] for r in rows if r["conv_id"] == conv]
        roles = roles[1:] if roles[0] == "system" else roles
        assert roles and roles == ["user", "assistant"] * (len(roles) // 2)


def test_long_conversations_are_solved_in_pieces(turns, monkeypatch):
    whole = sorted(map(tuple, report_repairs(repair_conversations(turns), turns).collect()), key=str)
    monkeypatch.setattr(dialogue, "PIECE", 3)
    assert sorted(map(tuple, report_repairs(repair_conversations(turns), turns).collect()), key=str) == whole


def test_conversations_without_turns_get_zeros(turns):
    rows = report_repairs(repair_conversations(turns.where("false")), turns).collect()
    assert {tuple(r)[1:8] for r in rows} == {(0, 0, 0, 0, 0, 0, "")} and len(rows) > 20
