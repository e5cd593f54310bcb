"""Word counts against reference SQL, and tokenising edge cases."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from keycube.operators import words as W
from keycube.plans import words as Wd
from oracle import assert_same_rows, duck


@pytest.mark.parametrize("name", ["word_count", "word_count_per_doc", "word_count_collections"])
def test_matches_reference_sql(spark, sf_small, name):
    assert_same_rows(getattr(Wd, name)(spark, sf_small), duck(sf_small),
                     getattr(Wd, name.upper() + "_SQL"))


def test_totals(spark, sf_small):
    row = Wd.word_count(spark, sf_small).agg(F.sum("count").alias("t"), F.count("*").alias("d"))
    r = row.first()
    assert (r.t, r.d) == (81395, 20625)


TEXTS = [(1, "The the  THE_1 café\nnaïve"), (2, None), (3, "...!!"), (4, ""),
         (5, " lead and trail. "), (6, "a\r\nb\tc"), (7, "日本語 x")]


def test_tokens_brute_force(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    got = [(r.doc_id, r.idx, r.word) for r in W.tokens(docs).collect()]
    counts = {r.doc_id: r.n for r in docs.select("doc_id", W.token_count(F.col("text"))
                                                   .alias("n")).collect()}
    want = []
    for doc_id, text in TEXTS:
        for i, w in enumerate(t for t in re.split(r"[^A-Za-z0-9_]+", text or "") if t):
            want.append((doc_id, i, w))
    assert sorted(got) == sorted(want)
    for doc_id, _ in TEXTS:
        assert counts[doc_id] == len([w for w in want if w[0] == doc_id])


def test_global_positions_dense(spark):
    docs = spark.createDataFrame([(i * 700_001, "a b c " * (i % 4)) for i in range(40)],
                                 "doc_id long, text string")
    rows = W.global_positions(docs).orderBy("doc_id", "idx").collect()
    assert [r.pos for r in rows] == list(range(len(rows)))
    counts = {r.doc_id: r.n for r in docs.select("doc_id", W.token_count(F.col("text"))
                                                   .alias("n")).collect()}
    for doc_id, text in [(r.doc_id, r.text) for r in docs.collect()]:
        assert counts[doc_id] == len([t for t in re.split(r"[^A-Za-z0-9_]+", text or "") if t])


def test_token_lists_come_in_order_within_each_task(spark):
    """They are stored without sorting their tokens."""
    docs = spark.range(400).select((F.col("id") * 37 % 400).alias("doc_id"), F.lit("b a, c").alias("text")).repartition(5)
    tasks = W.token_list_elements(docs).groupBy(F.spark_partition_id()).agg(F.collect_list("pos").alias("pos")).collect()
    assert all(t.pos == sorted(t.pos) for t in tasks)
    assert sorted(p for t in tasks for p in t.pos) == list(range(1200))
