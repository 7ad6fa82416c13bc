"""Runs of repeated words against a plain search over all periods."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from deskcrm.llm import repeats


def plain_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """Every maximal stretch of each period; the smallest period of equal stretches counts."""
    found: dict[tuple[int, int], int] = {}
    n = len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j - i >= max(least - q, q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def runs_of(text: str, least: int) -> list[tuple[int, int, int]]:
    return repeats._runs_and_texts(["", text, text], least)[0][1]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from("ab"), max_size=80), st.integers(2, 14))
def test_runs_over_two_words_equal_a_plain_search(words, least):
    assert runs_of(" ".join(words), least) == plain_runs(words, least)


def test_runs_of_longer_texts_equal_a_plain_search():
    rng = random.Random(5)
    for _ in range(60):
        words = [rng.choice("abcdefgh") for _ in range(rng.randint(0, 300))]
        for _ in range(3):
            a, q = rng.randrange(300), rng.randint(1, 90)
            words[a:a] = words[a:a + q] * rng.randint(1, 6)
        assert runs_of(" ".join(words), 12) == plain_runs(words, 12)


def test_one_word_very_many_times_is_one_run():
    words = np.zeros(300_001, np.int64)
    words[-1] = -1
    assert repeats.maximal_runs(words, np.array([300_000])).tolist() == [[0, 300_000, 1]]


def test_odd_rows(spark):
    line = "one two three four five six"
    rows = [(1, None, "x"), (2, "", "x"), (3, f" {line}\n{line}\t{line} end", "x"), (3, f" {line}\n{line}\t{line} end", "x"),
            (4, "no break " * 5, None), (5, "a " * 12, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Runs string")
    found = {r["doc_id"]: (list(map(tuple, r["runs"])), r["collapsed"])
             for r in repeats.find_runs(docs, ["doc_id", "Runs"]).collect()}
    assert repeats.find_runs(docs).count() == 6
    assert found[1] == found[2] == ([], "")
    assert found[3] == ([(0, 18, 6)], f"{line} end")
    assert found[4] == ([], " ".join(["no break"] * 5))
    assert found[5] == ([(0, 12, 1)], "a")
    assert repeats.find_runs(docs.limit(0)).collect() == []
