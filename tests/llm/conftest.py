"""Small tables that the tests of the text operators build."""

from __future__ import annotations

import random

import pytest


def words(seed: int, count: int) -> str:
    """Invented words, for tests only."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeéinorst", k=draw.randint(1, 7))) for _ in range(count))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Documents with shared passages, copies, near copies, repeats, nulls, no words and a very long text."""
    passage, long = words(1, 60), words(2, 30_000)
    return [
        (1, words(3, 200) + " " + passage), (2, passage + "\n" + words(4, 50)), (3, words(3, 200)), (3, words(3, 200)),
        (4, None), (5, ""), (6, " \t\n"), (7, "one"), (8, "One two"), (9, "ab " * 120), (10, long), (None, long + " end"),
        (11, "é" * 80), (12, "x" + "é" * 80), (13, words(3, 199) + " other"), (14, "Ünï 🙂 中文 ▁x  y\n\nz"), (-5, passage),
    ]


@pytest.fixture(scope="session")
def documents(spark, odd_texts):
    """The odd documents, with further columns whose names operators use themselves."""
    rows = [(i, t, "s", 1, 0.5, None) for i, t in odd_texts]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, bucket int, score double, places string")
