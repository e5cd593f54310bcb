"""Text counts against plain loops, and which made-up texts are unusual."""

import os
import random

import numpy as np
import pytest

from keycube.llm import divergence, queries


def plain_faults(text):
    words, word, n_chars = [], "", 0
    for c in text + " ":
        if c in " \t\n\v\f\r":
            words += [word] * (word != "")
            word = ""
        else:
            word, n_chars = word + c, n_chars + 1
    lines = [x for x in text.split("\n") if any(c not in " \t\v\f\r" for c in x)]
    threes = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, t in enumerate(threes) if threes.count(t) > 1 for k in range(3)}
    return (len(words), n_chars, sum(text.count(c) for c in "#*$%&|<>"),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside))


def test_faults_equal_plain_loops():
    rng = random.Random(4)
    for n in [0, 1, 2, 3, *range(4, 200, 7)]:
        text = "".join(rng.choice(["a", "b", "é ", " ", "\n", "| ", " ", "c d a\n", "𝛼#"]) for _ in range(n))
        assert divergence.faults(text) == plain_faults(text)


def test_distance():
    shares = np.array([0.5, 0.3, 0.2])
    assert divergence.distance(np.array([5000, 3000, 2000]), shares) == 0
    assert divergence.distance(np.array([0, 0, 10**9]), np.array([1.0, 0, 0])) == pytest.approx(1)
    rng = np.random.default_rng(2)  # samples of any length are near their own reference
    for n in (50, 500, 50_000):
        assert np.mean([divergence.distance(rng.multinomial(n, shares), shares) for _ in range(200)]) < 0.7 / n ** 0.5


# Made-up sentences of two languages.
WORDS = {"x": "the of a river runs north we read it and was late", "y": "der und ein fluss läuft nach wir lesen es war spät"}


def prose(lang, n, seed):
    rng = random.Random(seed)
    words = [rng.choice(WORDS[lang].split()) for _ in range(n)]
    return ". ".join(" ".join(words[i:i + 8]).capitalize() for i in range(0, n, 8)) + "."


def test_unusual_texts(spark):
    rows = [(i, prose(lang, 120, i), lang) for i, lang in enumerate("xy" * 40)]
    odd = {100: prose("x", 120, 1).upper(), 101: "".join(f"{w} | " for w in prose("y", 120, 2).split()),
           102: "zyx wvu tsr qpo nml " * 30, 103: "8472 9913 " * 60}
    good = {200: prose("x", 90, 5), 201: prose("y", 5000, 6), 202: None, 203: "", 204: "zyx WVU"}
    rows += [(i, t, None) for i, t in (odd | good).items()] + [(None, None, "x"), (300, "rare words", "z")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, Quality int")
    known = divergence.references(docs)
    assert len(known) == 2
    usual = {r.doc_id: r[3].usual for r in divergence.judge(docs, known).collect()}
    assert len(usual) == len(rows) and {i for i, ok in usual.items() if not ok} == set(odd)
    assert divergence.references(docs.limit(0)) == []
    assert all(r[3].usual for r in divergence.judge(docs, []).collect())


def test_good_documents_are_kept(spark):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(tables, "labels.parquet")).collect()}
    rows = [r for r in queries.usual_documents(spark, tables).collect() if not r.base_failed]
    good = np.mean([r.kept for r in rows if labels.get(r.doc_id) == 1])
    poor = np.mean([r.kept for r in rows if labels.get(r.doc_id) == 0])
    assert good > 0.995 and poor < 0.2
