"""The message-bus dump of raw game-log lines.

One bus record is named by ``(topic, kafka_partition, kafka_offset)``. The
dump may store a record more than once as identical rows; a line re-sent
under a new offset is a different record and is kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BUS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_key", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

BUS_POSITION = ["topic", "kafka_partition", "kafka_offset"]


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_bus(spark: SparkSession, path: str) -> DataFrame:
    """Read a bus dump (Parquet) with the declared schema."""
    return spark.read.schema(BUS_SCHEMA).parquet(path)


def distinct_records(bus: DataFrame) -> DataFrame:
    """One row per bus position. Copies are identical rows, so a distinct
    over whole rows removes them; it combines map-side before the shuffle."""
    return bus.distinct()
