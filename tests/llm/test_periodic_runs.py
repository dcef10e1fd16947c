"""Periodic runs against a plain search of every period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from timberline.llm import periodic_runs
from timberline.llm.scratch import Scratch


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """All runs as start, period and length, by comparing all words a period apart."""
    found, size = {}, len(words)
    codes = np.unique(np.array([str(w) for w in words]), return_inverse=True)[1] if words else np.zeros(0, int)
    for q in range(1, size // 2 + 1):
        same = np.concatenate([[0], codes[:-q] == codes[q:], [0]]).astype(int)
        edges = np.diff(same)
        for a, b in zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist()):
            if b - a + q >= max(12, 2 * q):
                found.setdefault((a, b - a + q), q)  # the same stretch with a longer period is no new run
    return sorted((a, q, length) for (a, length), q in found.items())


def fibonacci(size: int) -> list[str]:
    a, b = "a", "ab"
    while len(b) < size:
        a, b = b, b + a
    return list(b[:size])


def odd_words(seed: int) -> list[str]:
    """Invented words: random, periodic, with periods in periods and broken ones."""
    draw = random.Random(seed)
    out = [draw.choice("ab") for _ in range(draw.randint(0, 60))]
    for _ in range(draw.randint(1, 5)):
        unit = [draw.choice(["x", "y", "z", str(draw.random())]) for _ in range(draw.choice([1, 2, 3, 7, 31, 32, 33, 63, 64, 100, 150]))]
        unit = unit * draw.choice([1, 1, 2]) + ["end"] * draw.randint(0, 1)
        out += (unit * draw.randint(1, 5))[: draw.randint(1, 700)]
        if draw.random() < 0.3 and out:
            out[draw.randrange(len(out))] = "broken"
    return out


TEXTS = [odd_words(s) for s in range(60)] + [[], ["one"], ["a"] * 11, ["a"] * 12, ["a"] * 900, fibonacci(700), ["a", "b"] * 6, list("abcabcabcab")]


def kept(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, period, length in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("span", [1 << 16, 300])
def test_runs_equal_a_plain_search(spark, span):
    rows = [(i, " \n".join(w)) for i, w in enumerate(TEXTS)] + [(None, None), (3, " ".join(TEXTS[3])), (5, " \t")]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, row int, words string")
    found = periodic_runs.collapse_runs(docs, Scratch(spark, "t"), span).collect()
    want = []
    for i, t in rows:
        words = (t or "").split()
        runs = plain_runs(words)
        want.append((str(i), len(words), runs, kept(words, runs)))
    assert sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.kept) for r in found) == sorted(want)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.collapse_runs(docs, Scratch(spark, "t")).count() == 0


def test_z_function():
    for words in TEXTS[:20]:
        z = periodic_runs.z_function(words)
        for i in range(1, len(words), 7):
            same = next((k for k in range(len(words) - i) if words[k] != words[i + k]), len(words) - i)
            assert z[i] == same
