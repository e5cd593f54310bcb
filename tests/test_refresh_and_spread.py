"""The client version in force at receipt, spreading of single-split scans,
and ranks over value ranges. Client lines and times below are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from keycube.operators.cube import PAYMENT_FAMILY, cell_array
from keycube.operators.ranking import bucketed_rank, value_bucket
from keycube.plans.tables import spread_single_split

UTC = dt.timezone.utc


def test_spread_only_single_splits(spark):
    two = spark.range(0, 1000, numPartitions=2)
    assert spread_single_split(two) is two
    spread = spread_single_split(spark.range(0, 1000, numPartitions=1))
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spread.count() == 1000


def test_ranks_of_sparse_ids_use_few_buckets(spark):
    rng = random.Random(1)
    ids = [rng.randrange(-2**63, 2**63) for _ in range(3000)]
    df = spark.createDataFrame([(i, "g") for i in ids], "id long, g string")
    assert df.select(value_bucket(df, "id", 64)).distinct().count() <= 65
    ranked = bucketed_rank(df, ["g"], "id", buckets=64).orderBy("rank").collect()
    assert [(r["rank"], r.id) for r in ranked] == list(enumerate(sorted(ids)))


def test_what_cells_keep_is_the_same_for_all_rows(spark):
    """Without any column of a row, so that it is not built again for each."""
    cells = spark.range(1).select(cell_array(PAYMENT_FAMILY, list(PAYMENT_FAMILY.dims)).alias("c")).first().c
    assert len(cells) == 40 and sum(c.event_date for c in cells) == 20
    assert all("".join(str(int(c[d])) for d in PAYMENT_FAMILY.dims) == c.mask for c in cells)
