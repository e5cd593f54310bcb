"""Reads over the keyspace element table: key selection, collection reads,
rank and score slices, top-k and per-database statistics.

All operators take the live element table (see ``sources.keyspace``) and
return DataFrames; none collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keycube.functions.glob import glob_match


def select(elements: DataFrame, kind: str | None = None, db: int | None = None,
           pattern: str | None = None, prefix: str | None = None) -> DataFrame:
    """Elements of the keys of ``kind`` in ``db`` whose name matches the glob
    ``pattern`` (or starts with ``prefix``); other kinds drop silently."""
    cond = F.lit(True)
    if kind is not None:
        cond = cond & (F.col("kind") == kind)
    if db is not None:
        cond = cond & (F.col("db") == db)
    if pattern is not None:
        cond = cond & glob_match("key", pattern)
    if prefix is not None:
        cond = cond & F.col("key").startswith(prefix)
    return elements.where(cond)


def distinct_keys(elements: DataFrame) -> DataFrame:
    """One row per key: ``db, key, kind`` (a key has one kind)."""
    return elements.select("db", "key", "kind").distinct()


def keys_matching(elements: DataFrame, patterns: list[str], db: int | None = None) -> DataFrame:
    """One row per pattern and distinct matching key, with its kind. Keys are
    reduced to one row each first; every key is tested against all patterns
    in a single pass."""
    keys = distinct_keys(elements if db is None else elements.where(F.col("db") == db))
    hits = F.array(*[F.when(glob_match("key", p), F.lit(p)) for p in patterns])
    return (keys.select(F.explode(hits).alias("pattern"), "key", "kind")
            .where(F.col("pattern").isNotNull()))


def keys_named(elements: DataFrame, names: list[str], db: int | None = None) -> DataFrame:
    """The listed exact names that are live keys, once each, with kind."""
    rows = elements.where(F.col("key").isin(*dict.fromkeys(names)))
    if db is not None:
        rows = rows.where(F.col("db") == db)
    return rows.select("key", "kind").distinct()


def keys_of_kind(elements: DataFrame, key_set: DataFrame, kind: str) -> DataFrame:
    """Pairs ``(db, key)`` of ``key_set`` that are live keys of ``kind``."""
    live = distinct_keys(elements.where(F.col("kind") == kind)).select("db", "key")
    return key_set.select("db", "key").distinct().join(live, ["db", "key"], "left_semi")


def lookup(elements: DataFrame, key_set: DataFrame) -> DataFrame:
    """Every element of the live keys named by ``key_set`` (``db, key``); a
    key named many times gives its elements once. A semi join, so adaptive
    execution can split a huge collection's rows over several tasks."""
    keys = key_set.select("db", "key").distinct()
    return elements.join(keys, ["db", "key"], "left_semi")


def score_range(zsets: DataFrame, lo: float, hi: float) -> DataFrame:
    """Members with ``lo <= score <= hi`` (a range with lo > hi is empty)."""
    return zsets.where((F.col("score") >= lo) & (F.col("score") <= hi))


def _rank_window(desc: bool) -> Window:
    """Rank order (a member without a score sorts after every number), or
    its exact reverse for tail slices."""
    if desc:
        return Window.partitionBy("db", "key").orderBy(F.col("score").desc_nulls_first(),
                                                      F.col("member").desc_nulls_first())
    return Window.partitionBy("db", "key").orderBy(F.col("score").asc_nulls_last(),
                                                  F.col("member").asc_nulls_last())


def rank_range(zsets: DataFrame, start: int, end: int) -> DataFrame:
    """Members at 0-based ranks ``start..end`` (inclusive) of each zset, in
    ascending ``(score, member)`` order; negative ranks count from the end,
    out-of-range ends are clamped, and ``start > end`` selects nothing.

    ``zsets`` has ``db, key, member, score``; the output adds ``rank``.
    Head slices (both ends >= 0) filter the bare ``row_number`` and tail
    slices (both < 0) do the same in descending order, so Spark keeps only
    ``end + 1`` (or ``-start``) rows per zset in every task before the
    shuffle; a huge zset costs no more than a small one. Mixed-sign ranges
    need each zset's size, which is a separate aggregate joined back.
    """
    if start >= 0 and end >= 0:
        if start > end:
            return zsets.where(F.lit(False)).withColumn("rank", F.lit(0).cast("long"))
        ranked = zsets.withColumn("_rn", F.row_number().over(_rank_window(False)))
        return (ranked.where(F.col("_rn") <= end + 1).where(F.col("_rn") >= start + 1)
                .withColumn("rank", (F.col("_rn") - 1).cast("long")).drop("_rn"))
    sizes = zsets.groupBy("db", "key").agg(F.count(F.lit(1)).alias("_n"))
    if start < 0 and end < 0:
        if start > end:
            return zsets.where(F.lit(False)).withColumn("rank", F.lit(0).cast("long"))
        ranked = zsets.withColumn("_rd", F.row_number().over(_rank_window(True)))
        tail = ranked.where(F.col("_rd") <= -start).where(F.col("_rd") >= -end)
        return (tail.join(sizes, ["db", "key"])
                .withColumn("rank", (F.col("_n") - F.col("_rd")).cast("long"))
                .drop("_rd", "_n"))
    ranked = zsets.withColumn("_rn", F.row_number().over(_rank_window(False)))
    with_n = ranked.join(sizes, ["db", "key"])
    lo = F.greatest(F.when(F.lit(start) < 0, F.col("_n") + start).otherwise(F.lit(start)),
                    F.lit(0))
    hi = F.least(F.when(F.lit(end) < 0, F.col("_n") + end).otherwise(F.lit(end)),
                 F.col("_n") - 1)
    r = F.col("_rn") - 1
    return (with_n.where((r >= lo) & (r <= hi))
            .withColumn("rank", r.cast("long")).drop("_rn", "_n"))


def top_k(zset: DataFrame, k: int, score: str = "score", member: str = "member") -> DataFrame:
    """The ``k`` highest scores of one collection, ties by member descending,
    with 0-based ``rank``. Each task keeps its own best ``k`` rows and only
    those are merged (a take-ordered plan), so the size of the collection
    does not matter."""
    order = [F.col(score).desc_nulls_last(), F.col(member).desc_nulls_last()]
    best = zset.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn("rank", (F.row_number().over(w) - 1).cast("int"))


def first_k(rows: DataFrame, k: int, order: list[Column | str]) -> DataFrame:
    """The first ``k`` rows in ``order`` with 0-based ``rank``."""
    best = rows.orderBy(*order).limit(k)
    return best.withColumn("rank", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))


def collection_stats(elements: DataFrame) -> DataFrame:
    """Per database and kind: live keys, elements and total zset score.
    Sizes are first summed per key (combining map-side), then per kind."""
    per_key = elements.groupBy("db", "kind", "key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("score").alias("_s"))
    return per_key.groupBy("db", "kind").agg(
        F.count(F.lit(1)).alias("keys"), F.sum("_n").alias("elements"),
        F.when(F.col("kind") == "zset", F.sum("_s")).alias("total_score"))


def merge_zsets(zsets: DataFrame) -> DataFrame:
    """Scores summed by member over the given zsets, and how many hold it."""
    return zsets.groupBy("member").agg(F.sum("score").alias("score"),
                                       F.count(F.lit(1)).alias("zsets"))
