"""Small tables with odd rows for the text operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, id string, data binary, n bigint"


def prose(seed: int, words: int) -> str:
    """Words that no two seeds share by chance, among some common ones."""
    draw = random.Random(seed)
    common = "the of and to in a is that for it".split()
    return " ".join(
        draw.choice(common) if draw.random() < 0.4 else "".join(draw.choices("abcdefghiklmnoprstu", k=6)) for _ in range(words)
    )


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table; extra columns carry names that operators use inside."""

    def build(texts, sources=None, langs=None):
        rows = [
            (i, t, (langs or ["en"] * len(texts))[i], (sources or ["a"] * len(texts))[i], "x", b"y", 1) for i, t in enumerate(texts)
        ]
        return spark.createDataFrame(rows, SCHEMA)

    return build


ODD = [None, "", " \t\n", "one", "one", "é ß 日本語   x", "word " * 30_000]
