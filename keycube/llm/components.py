"""Connected components of a link table, by alternating star contraction.

Each round hangs every node's larger neighbours, then its smaller ones, on
the smallest node it knows; the number of rounds grows with the logarithm of
the longest chain. Links stay in Spark: a round is an aggregation (combined
before its shuffle) and a join, which adaptive execution splits where one
node holds a large share of the links. Each round's links are checkpointed to
the shared folder, so a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keycube.session import ensure_checkpoint_dir


def _hang_larger(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node hangs on the node's smallest one."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _hang_smaller(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours hang on the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = (links.join(least, "high").where("low > least")
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two columns of the same
    orderable type) that is not the smallest of its component."""
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    a, b = links.columns
    links = (links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .where("high > low").distinct().checkpoint())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.toDF("node", "component")
        seen = state
        links = _hang_smaller(_hang_larger(links)).checkpoint()
