"""Prepare a document table for language-model training, stage by stage.

Each stage works on all that its predecessor kept and, but for the last,
returns the columns of ``documents``. Between stages the documents are written
as Parquet and read again, so a lost executor never costs more than a stage.

Stages take ``(spark, docs, tables_dir)``: what a stage needs besides the
documents (labels, test items) comes from that folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keycube.llm import contamination, packing, passages, simhash, toxicity
from keycube.llm.staging import free_names, stage
from keycube.plans.tables import table

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose toxicity, learnt from the labels, is below 0.7."""
    model = toxicity.fit(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    score, = free_names(docs, "toxicity")
    return docs.withColumn(score, toxicity.toxicity(model)).where(F.col(score) < TOXIC_FROM).drop(score)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds."""
    cut = passages.drop_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_test_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that hold no passage of a benchmark item."""
    return contamination.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences: the token ids of every piece and its place."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("test_passages", drop_test_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order, from ``documents`` to packed sequences."""
    docs = table(spark, tables_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables_dir), f"corpus_{name}")
    return docs
