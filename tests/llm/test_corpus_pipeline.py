"""The pipeline's decisions on planted cases, over a small made-up folder."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: clean ones, and one planted case for each stage."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(1)
    letters = "bcdfghklmnprst"
    vocabulary = ["".join(rng.choice(letters) + rng.choice("aeiou") for _ in range(3)) for _ in range(3000)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n)) + "."
    docs = {i: text(200) for i in range(120)}
    for i in range(0, 120, 4):
        docs[i] += " What a dimwit you are."
    passage, item = text(80), text(30)
    docs |= {200: text(300)}
    docs |= {201: docs[200] + " Extra.", 202: text(60) + " " + passage, 203: text(60) + " " + passage, 204: text(50) + " " + item,
             205: None, 206: ""}
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in docs.items()]
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    write(rows, "doc_id long, text string, lang string, source string, n_chars int", "documents")
    write([(i, 1, int(i % 4 == 0)) for i in range(120)], "doc_id long, quality int, toxic int", "labels")
    write([(1, item), (2, None)], "item_id long, text string", "benchmark")
    return path


def test_each_decision_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, function in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, function(spark, docs, folder).checkpoint()
        assert docs.schema.names == before.schema.names
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = {i for i in range(120) if i % 4}
    assert set(kept["toxicity"]) == clean | set(range(200, 207))
    assert set(kept["near_duplicates"]) == clean | {200, 202, 203, 204, 205}
    assert len(kept["repeated_passages"][202].split()) == 140 and len(kept["repeated_passages"][203].split()) < 62
    assert set(kept["test_passages"]) == clean | {200, 202, 203, 205}
    sequences = corpus_pipeline.run(spark, folder)
    assert sequences.select("doc_id").distinct().count() == len(kept["test_passages"])
    assert sequences.where(F.size("ids") != F.col("length")).count() == 0


def test_odd_tables(spark):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    assert corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).count() > 0
