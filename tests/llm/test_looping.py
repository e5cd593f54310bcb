"""Periodic runs against trying every start and period."""

import random

import numpy as np
import pytest

from keycube.llm.looping import RunCatcher, collapse, find_loops, find_runs


def all_runs(words, min_length):
    """Every maximal stretch of every period, by its smallest period."""
    n, least = len(words), {}
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            stop = start + period
            while stop < n and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(min_length, 3 * period):
                least.setdefault((start, stop), period)
            start = stop - period + 1
    return sorted((a, b - a, p) for (a, b), p in least.items())


def looping_words(rng):
    """Made-up words with runs of all sizes, next to and inside each other."""
    words = []
    for _ in range(rng.randrange(1, 7)):
        passage = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.choice([1, 2, 5, 8, 9, 17, 40]))]
        if rng.random() < 0.3:
            passage = passage * rng.randrange(1, 12) + [7]
        length = rng.randrange(len(passage), 8 * len(passage) + 1)
        words += (passage * 8)[:length]
    return words


@pytest.mark.parametrize("min_length", [24, 12, 5, 3])
def test_runs_equal_brute_force(min_length):
    rng = random.Random(min_length)
    for _ in range(100):
        words = looping_words(rng)
        assert find_runs(words, min_length) == all_runs(words, min_length)


def test_runs_do_not_depend_on_how_words_are_appended():
    rng = random.Random(1)
    for _ in range(30):
        words = np.array(looping_words(rng))
        catcher, at = RunCatcher(24), 0
        while at < len(words):
            step = rng.randrange(1, 90)
            catcher.append(words[at:at + step])
            at += step
            assert catcher.runs() == all_runs(words[:at].tolist(), 24)


def test_long_texts():
    same = find_runs(["la"] * 1_500_000)
    assert same == [(0, 1_500_000, 1)]
    words = [str(i * i % 99_991) for i in range(99_990)]  # one passage repeats at a distance, but only twice
    assert find_runs(words + words) == []
    assert find_runs(["x"] + words * 3 + ["y"]) == [(1, 3 * 99_990, 99_990)]


def test_collapse_keeps_first_periods():
    words = [b"a", *[b"b", b"c"] * 20, *[b"c"] * 30, b"d"]
    runs = find_runs(words)
    assert runs == [(1, 40, 2), (40, 31, 1)]
    assert collapse(words, runs) == [b"a", b"b", b"c", b"d"]


def test_documents_and_odd_rows(spark):
    rows = [(1, "to be or not " * 9), (1, None), (2, ""), (2, " \n\t"), (None, "a\xa0b " * 24), (3, "as it was")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, Loops int")
    found = find_loops(docs)
    assert [c.lower() for c in found.columns] == ["doc_id", "text", "loops"]
    result = [(r.doc_id, r[2].n_words, [tuple(x) for x in r[2].runs], r[2].collapsed) for r in found.collect()]
    assert result == [
        (1, 36, [(0, 36, 4)], "to be or not"), (1, 0, [], ""), (2, 0, [], ""), (2, 0, [], ""),
        (None, 24, [(0, 24, 1)], "a\xa0b"), (3, 3, [], "as it was")]
    assert find_loops(docs.limit(0)).count() == 0
