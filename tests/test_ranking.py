"""Ranks and running maxima in value ranges, on values that are far apart."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from keycube.operators.ranking import bucketed_rank, running_max, spread_numbers

LEAST, MOST = -2**63, 2**63 - 1
ORDERS = {"dense with outliers": [*range(5000), LEAST, 2**62, MOST], "clusters": [c * 10**15 + i for c in range(5) for i in range(300)],
          "equal": [7] * 40, "single": [3], "hardly apart": [MOST - i for i in range(3000)]}


@pytest.mark.parametrize("name", ORDERS)
def test_ranks_equal_sorting(spark, name):
    rows = [(random.Random(i).choice("ab"), o, i) for i, o in enumerate(ORDERS[name])]
    df = spark.createDataFrame(rows, "g string, o long, tie long").repartition(3)
    found = {r.tie: r["rank"] for r in bucketed_rank(df, ["g"], "o", tie="tie").collect()}
    for group in "ab":
        ordered = sorted((o, i) for g, o, i in rows if g == group)
        assert [found[i] for _, i in ordered] == list(range(len(ordered)))


def test_running_max(spark):
    rng = random.Random(2)
    rows = [("k", o, rng.choice([None, rng.randrange(100)])) for o in ORDERS["dense with outliers"][-900:]]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    most, expected = None, {}
    for _, o, v in sorted(rows, key=lambda r: r[1]):
        most = v if most is None else most if v is None else max(most, v)
        expected[o] = most
    assert {r.o: r.m for r in running_max(df, ["g"], "o", F.col("v"), "m").collect()} == expected


def test_numbers_have_no_gaps_in_small_and_in_cut_groups(spark):
    rows = spark.range(3000).select(F.when(F.col("id") < 2000, -1).otherwise(F.col("id") % 300).alias("g"), "id",
                                    F.xxhash64("id").alias("hash"))
    numbered = spread_numbers(rows, ["g"], "hash", "n", tie="id", part_rows=300)
    found = numbered.groupBy("g").agg(F.sort_array(F.collect_list("n")).alias("n")).collect()
    assert len(found) == 301 and all(r.n == list(range(len(r.n))) for r in found)
    assert {len(r.n) for r in found if r.g == -1} == {2000}
