"""Dense ranks within groups without ordering a whole group in one task.

Rows are cut into a fixed number of buckets between the smallest and the
largest order value; a window ranks rows inside each (group, bucket), and the
sizes of a group's earlier buckets (one row per bucket) are summed with a
second, small window. A group holding a third of all rows is then ranked by
many tasks, whatever the values look like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096


def value_bucket(df: DataFrame, order: str, buckets: int = BUCKETS) -> Column:
    """Number of the value range, 0 to ``buckets``, that a row's ``order``
    value falls into; greater values never fall into smaller buckets."""
    # As doubles, because the distance of two 64-bit values may not fit 64 bits.
    value = F.col(order).cast("double")
    low = df.select(F.min(value)).scalar()
    high = df.select(F.max(value)).scalar()
    return F.floor((value - low) / F.greatest(high - low, F.lit(1.0)) * buckets)


def bucketed_rank(df: DataFrame, group: list[str], order: str, name: str = "rank",
                  tie: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Add ``name``: the 0-based rank of each row within ``group`` by
    ``order`` (an integer column; ``tie`` breaks equal values). ``name`` must
    not start with an underscore."""
    ordered = [F.col(order)] + ([F.col(tie)] if tie else [])
    with_b = df.withColumn("_bucket", value_bucket(df, order, buckets))
    in_bucket = Window.partitionBy(*group, "_bucket").orderBy(*ordered)
    ranked = with_b.select(
        "*", (F.row_number().over(in_bucket) - 1).alias("_r"),
        F.count(F.lit(1)).over(Window.partitionBy(*group, "_bucket")).alias("_bn"))
    sizes = ranked.select(*group, "_bucket", "_bn").distinct()
    before = sizes.select(
        *group, "_bucket",
        (F.sum("_bn").over(Window.partitionBy(*group).orderBy("_bucket")) - F.col("_bn"))
        .alias("_before"))
    return (ranked.join(before, [*group, "_bucket"])
            .withColumn(name, (F.col("_before") + F.col("_r")).cast("long"))
            .drop("_bucket", "_r", "_bn", "_before"))


def spread_numbers(df: DataFrame, group: list[str], order: str, name: str, tie: str, part_rows: int = 1_000_000) -> DataFrame:
    """Add ``name``: each row's number within ``group``, from 0 without gaps,
    in no order that matters. ``order`` is a hash by which groups of more than
    ``part_rows`` rows are cut into parts; the others, however many, are
    numbered with one shuffle. The tables of parts are joined by broadcast, as
    they have about one row for every ``part_rows``."""
    large = (df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > part_rows)
             .select(*group, F.ceil(F.col("_n") / part_rows).alias("_parts")))
    part = F.pmod(F.col(order), F.col("_parts"))
    sizes = df.join(F.broadcast(large), group).groupBy(*group, part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*group).orderBy("_part")) - F.col("_n")
    parts = sizes.select(*group, "_part", before.alias("_before"))
    dealt = df.join(F.broadcast(large), group, "left").withColumn("_part", F.coalesce(part, F.lit(0))).drop("_parts")
    in_part = F.row_number().over(Window.partitionBy(*group, "_part").orderBy(order, tie)) - 1
    return (dealt.withColumn("_r", in_part).join(F.broadcast(parts), [*group, "_part"], "left")
            .withColumn(name, (F.coalesce("_before", F.lit(0)) + F.col("_r")).cast("long"))
            .drop("_part", "_r", "_before"))


def running_max(df: DataFrame, group: list[str], order: str, value: Column, name: str,
                buckets: int = BUCKETS) -> DataFrame:
    """Add ``name``: the greatest ``value`` of the group's rows up to this one
    by ``order``. Like the ranks, it is taken within value ranges first."""
    rows = df.withColumns({"_bucket": value_bucket(df, order, buckets), "_value": value})
    per_bucket = rows.groupBy(*group, "_bucket").agg(F.max("_value").alias("_of_bucket"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*group, "_bucket", F.max("_of_bucket").over(earlier).alias("_before"))
    within = Window.partitionBy(*group, "_bucket").orderBy(order)
    return (rows.withColumn("_within", F.max("_value").over(within)).join(per_bucket, [*group, "_bucket"])
            .withColumn(name, F.greatest("_within", "_before"))
            .drop("_bucket", "_value", "_within", "_before"))
