"""The trained text models on held-out rows, small made-up rows and odd rows."""

import os
import random

import numpy as np
import pytest

from keycube.llm import language, quality, queries, toxicity

# Made up for the test: harmless sentences, and insults that mark toxic ones.
CALM = ["the river runs north", "we read the report", "lunch was served late", "nobody saw the train"]
RUDE = ["you are a complete dimwit", "what a rotten dimwits club"]


def made_up_documents(n, seed):
    rng = random.Random(seed)
    docs = [[rng.choice(CALM) for _ in range(rng.randrange(2, 9))] for _ in range(n)]
    labels = [int(rng.random() < 0.3) for _ in docs]
    for doc, label in zip(docs, labels):
        if label:
            doc.insert(rng.randrange(len(doc) + 1), rng.choice(RUDE))
    return [". ".join(d) + "." for d in docs], labels


def test_sentence_scores_follow_from_document_labels():
    model = toxicity.train(*made_up_documents(300, 1))
    texts, labels = made_up_documents(100, 2)
    assert [int(model.score(t) >= 0.7) for t in texts] == labels
    assert all(model.sentence_score(s) > 0.5 for s in RUDE)
    assert all(model.sentence_score(s) < 0.01 for s in CALM)
    assert model.score(". ".join(CALM * 5000)) < 0.1  # length alone is not guilt
    assert model.score(None) == model.score("") == pytest.approx(model.leak)


def test_offending_sentences_are_located(spark):
    model = toxicity.train(*made_up_documents(300, 1))
    docs = spark.createDataFrame([(1, f"{CALM[0]}. {RUDE[0]}!", 5), (2, None, 5)], "doc_id int, text string, score int")
    found = {r.doc_id: [s.sentence for s in r.offending] for r in toxicity.offending_sentences(docs, model).collect()}
    assert found == {1: [RUDE[0]], 2: []}


def test_training_without_evidence():
    assert toxicity.train([], []).score("any text") == 0
    assert toxicity.train(["a b", "c"], [0, 0]).score("a") == 0
    assert quality.train([], ["a"], 0.8).score(["any", None]) == pytest.approx([0.8, 0.8])
    assert language.train([], []).predict(["any", None]) == [("und", 0.0)] * 2


def test_network_gradients_equal_differences():
    net = language.ByteGru.start(["a", "b", "c"], 3, 1)
    for name in ("tables", "recurrent", "outputs"):
        setattr(net, name, [x.astype(float) for x in getattr(net, name)])
    net.bias = net.bias.astype(float)
    data, y = np.random.default_rng(0).integers(0, 256, (6, 4)).astype(np.uint8), np.array([0, 1, 2, 1])
    for param, grad in zip(net.parameters(), net.gradients(data, y)):
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        losses = []
        for step in (1e-3, -2e-3):
            param[at] += step
            losses.append(-np.log(net.label(data)[:, np.arange(4), y]).mean())
        param[at] += 1e-3
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(grad[at], rel=5e-3)


def test_language_of_whole_texts():
    net = language.train(["abab " * 60, "cdcd " * 60] * 3, ["x", "y"] * 3, steps=60)
    found = net.predict(["ab" * 5, "cd" * 40000, None, "", "12² !", "c"])
    assert [f[0] for f in found] == ["x", "y", "und", "und", "und", "y"]
    mixed = "ab" * 100 + "cd" * 3000  # a prefix would say x
    assert net.predict([mixed])[0][0] == "y"


@pytest.fixture(scope="module")
def labels(spark, tables):
    return {r.doc_id: r for r in spark.read.parquet(os.path.join(tables, "labels.parquet")).collect()}


@pytest.fixture(scope="module")
def tables():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def agreement(rows, truth):
    held = [(r.predicted, truth(r)) for r in rows if r.held_out and truth(r) is not None]
    assert len(held) > 200
    return (np.mean([p for p, y in held if y]), 1 - np.mean([p for p, y in held if not y]))


def test_held_out_toxicity(spark, tables, labels):
    rows = queries.toxic_documents(spark, tables).collect()
    caught, spared = agreement(rows, lambda r: labels[r.doc_id].toxic if r.doc_id in labels else None)
    assert caught > 0.8 and spared > 0.99


def test_held_out_quality(spark, tables, labels):
    rows = queries.quality_documents(spark, tables).collect()
    caught, spared = agreement(rows, lambda r: labels[r.doc_id].quality if r.doc_id in labels else None)
    assert caught > 0.99 and spared > 0.9


def test_held_out_language(spark, tables):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(tables, "documents.parquet")).collect()}
    held = [r for r in queries.document_languages(spark, tables).collect() if r.held_out]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.97


def test_odd_rows(spark, tables):
    odd = os.path.join(os.path.dirname(tables), "odd")
    n = spark.read.parquet(os.path.join(odd, "documents.parquet")).count()
    for query in (queries.toxic_documents, queries.quality_documents, queries.document_languages):
        rows = query(spark, odd).collect()
        assert len(rows) == n and all(0 <= r.score <= 1 for r in rows)
