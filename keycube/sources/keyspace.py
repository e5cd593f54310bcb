"""The keyspace element table: one row per element of a key-value store.

``db, key, kind, field, pos, value, score, expire_at``: strings hold
``value``; hashes ``field`` and ``value``; lists ``pos`` (0-based from the
head) and ``value``; sets ``field``; sorted sets ``field`` and ``score``.
``expire_at`` is the key's expiry and is equal on all rows of a key. One
element per row lets a huge collection spread over many tasks.

Reads are filters over this table; the table is stored as Parquet
partitioned by ``kind``, so a kind filter prunes whole folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ELEMENT_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("expire_at", T.TimestampType()),
    T.StructField("db", T.IntegerType()),
])
ELEMENT_COLUMNS = ["db", "key", "kind", "field", "pos", "value", "score", "expire_at"]
# An element is named by these columns (a NULL matches a NULL).
ELEMENT_IDENTITY = ["db", "key", "field", "pos"]
KINDS = ("string", "hash", "list", "set", "zset")


def read_elements(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ELEMENT_SCHEMA).parquet(path)


def alive_at(as_of: dt.datetime | Column) -> Column:
    """Keys without expiry, or expiring after ``as_of``."""
    t = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return F.col("expire_at").isNull() | (F.col("expire_at") > t)


def live_keyspace(elements: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    """Distinct elements of keys alive at ``as_of``. Expiry is per key, so a
    row filter drops whole keys; it runs before the de-duplicating shuffle.
    Copies of an element are identical rows, so a distinct over whole rows
    removes them with a hash aggregate (no sort)."""
    return (elements.where(alive_at(as_of))
            .select(*ELEMENT_COLUMNS)
            .distinct())


def write_elements(elements: DataFrame, path: str) -> None:
    """Store an element table partitioned by kind, each file sorted by key so
    key predicates skip row groups. Every task writes its own rows: a huge
    collection stays spread over the tasks that produced it, and no extra
    pass over the input is needed to plan the write."""
    (elements.select(*ELEMENT_COLUMNS)
     .sortWithinPartitions("kind", "db", "key", "field", "pos")
     .write.mode("errorifexists").partitionBy("kind").parquet(path))


def write_ordered(elements: DataFrame, path: str, kind: str) -> None:
    """Add the elements of one kind to a stored table that has none of it yet.
    They must come in order within each task, so that nothing is sorted."""
    columns = [c for c in ELEMENT_COLUMNS if c != "kind"]
    elements.select(*columns).write.mode("errorifexists").parquet(f"{path}/kind={kind}")
