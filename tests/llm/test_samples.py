"""Models are fitted on passages from whole texts. All texts are made up."""

from __future__ import annotations

import random

from keycube.llm import language
from keycube.llm.samples import sample_texts


def _words(rng: random.Random, letters: str, chars: int) -> str:
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(chars // 6))


def test_long_texts_give_passages_from_all_over(spark):
    text = "".join(f"{i:07d} " for i in range(30_000))
    docs = spark.createDataFrame([(1, text), (2, "short"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r.t for r in sample_texts(docs, docs.select("doc_id"), 10, chars=8_000)}
    assert found[2] == "short" and found[3] is None
    passages = found[1].split("\n")
    places = [text.index(p) for p in passages]
    assert [len(p) for p in passages] == [1_000] * 8
    assert [p // 30_000 for p in places] == list(range(8))


def test_learns_languages_of_long_texts_with_foreign_headers(spark):
    rng = random.Random(5)
    rows = [(i, _words(rng, "abcde", 600), "aa") for i in range(30)]
    rows += [(i, _words(rng, "abcde", 5_000) + _words(rng, "vwxyz", 120_000), "vv") for i in range(30, 42)]
    net = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [found for found, _ in net.predict([_words(rng, "vwxyz", 500), _words(rng, "abcde", 500)])] == ["vv", "aa"]
