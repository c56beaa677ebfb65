"""Periodic runs against brute force over small, odd texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lapse.llm.runs import CommonExtensions, find_runs, periodic_runs


def slow_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run as ``start, length, period``, by trying all of them."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def periodic(rng: random.Random, size: int, letters: str) -> list[bytes]:
    words: list[bytes] = []
    while len(words) < size:
        part = [rng.choice(letters).encode() for _ in range(rng.randint(1, 40))]
        words += part * rng.choice([1, 1, 3, 4, 5, 30]) + part[: rng.randint(0, len(part))]
    return words[:size]


@pytest.mark.parametrize("letters", ["ab", "abcdefghijklmnopqrstuvwxyz"])
def test_runs_match_brute_force(letters):
    rng = random.Random(5)
    texts = [periodic(rng, rng.randint(0, 700), letters) for _ in range(60)] + [[], [b"a"], [b"a"] * 6, [b"a"] * 5]
    texts.append(list(texts[0]))
    runs, repeated = find_runs(texts)
    at = 0
    for i, words in enumerate(texts):
        expected = slow_runs(words)
        assert [tuple(r[1:]) for r in runs.tolist() if r[0] == i] == expected
        dropped = {k for s, n, p in expected for k in range(s + p, s + n)}
        assert set(np.flatnonzero(repeated[at: at + len(words)]).tolist()) == dropped
        at += len(words)


def test_common_extensions_match_a_word_by_word_comparison():
    rng = np.random.default_rng(7)
    words = np.concatenate([np.tile(rng.integers(0, 3, 50), 20), rng.integers(0, 2, 500), [9]])
    a, b = rng.integers(0, len(words), (2, 4000))
    a, b = a[a != b], b[a != b]
    found = CommonExtensions(words, np.zeros(len(words), int)).lengths(a, b)
    for i, j, n in zip(a.tolist(), b.tolist(), found.tolist()):
        rest = len(words) - max(i, j)
        differ = np.flatnonzero(words[i: i + rest] != words[j: j + rest])
        assert n == (differ[0] if len(differ) else rest)


def test_runs_of_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (None, " x y x y x y x y \n z", 1), (4, "é " * 9000, 1), (4, "é " * 9000, 1), (5, "a b c", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs int")
    got = sorted(periodic_runs(docs).collect(), key=repr)
    expected = [(1, [], ""), (2, [], ""), (None, [(0, 8, 2)], "x y z"), (4, [(0, 9000, 1)], "é"), (4, [(0, 9000, 1)], "é"), (5, [], "a b c")]
    assert sorted(((r["id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in got), key=repr) == sorted(expected, key=repr)
    assert periodic_runs(docs.limit(0)).count() == 0
