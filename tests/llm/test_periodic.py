"""Runs of words, against a search of every period. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from marquee.llm.periodic import SquareCatcher, describe_runs, find_periodic, find_runs
from tests.llm.conftest import ODD, prose


def every_run(words: list, least: int) -> list[tuple[int, int, int]]:
    """Tries all periods from the smallest and keeps the first that a stretch is found with."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - period:
            start = i
            while i < len(words) - period and words[i] == words[i + period]:
                i += 1
            if i - start >= period and i - start + period >= least:
                found.setdefault((start, i + period), period)
            i += i == start
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def looped(draw: random.Random, size: int, letters: int) -> list[int]:
    words = [draw.randrange(letters) for _ in range(size)]
    start, period = draw.randrange(size), draw.randint(1, max(1, size // 3))
    return [w if i < start else words[min(start + (i - start) % period, size - 1)] for i, w in enumerate(words)]


@pytest.mark.parametrize("least", [2, 12])
def test_finds_the_runs_that_a_full_search_finds(least):
    draw = random.Random(least)
    for _ in range(1500):
        words = looped(draw, draw.randint(1, 70), draw.choice([1, 2, 3, 5]))
        assert find_runs(words, least) == every_run(words, least)


def test_a_square_is_known_as_soon_as_its_last_word_arrives():
    catcher = SquareCatcher(2)
    for word in "x a b c d a b c".split():
        catcher.append(word)
    assert not catcher.growing
    catcher.append("d")
    assert catcher.growing == {4: 1}


def test_whole_texts(spark, documents):
    draw = random.Random(5)
    texts = [*ODD, " ".join(map(str, looped(draw, 900, 400))), f"{prose(1, 40)} {' '.join(['a b c d'] * 4)} {prose(2, 40)}", prose(3, 200)]
    texts += [" ".join(map(str, looped(draw, 60, 3))) for _ in range(40)]
    for row in find_periodic(documents(texts)).collect():
        words = [w.decode() for w in (texts[row["doc_id"]] or "").encode().split()]
        want = every_run(words, 12) if len(words) < 5000 else [(0, len(words), 1)]
        assert [tuple(r) for r in row["runs"]] == want
        dropped = {i for s, n, p in want for i in range(s + p, s + n)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert find_periodic(documents([])).count() == 0


def test_description_names_the_longest_run(documents):
    text = f"{'a b c ' * 4}x {'d e ' * 7}y {'f ' * 14}z"
    row = describe_runs(documents([text, None])).orderBy("doc_id").collect()
    assert tuple(row[0])[1:6] == (3, 13, 14, 2, 7000)
    assert tuple(row[1])[1:6] == (0, None, None, None, None)
