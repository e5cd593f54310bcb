"""The client dimension: a headerless tab-separated file in published versions.

Each version is a complete file. Lines are split on tab with no trimming;
lines with fewer than seven fields and ``#`` comment lines are skipped, and
a client id on several lines gives several rows (one per line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keycube.functions.text import field, split_fields

CLIENT_FILE_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

# Client file columns in file order.
CLIENT_FIELDS = ["client_id", "product", "label", "client_attr", "channel", "version", "nick"]
CLIENT_COLUMNS = ["line_no", *CLIENT_FIELDS]


def read_client_file_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLIENT_FILE_SCHEMA).parquet(path)


def parse_client_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse ``line`` into the seven client fields, skipping short and comment
    lines; the ``keep`` columns of ``lines`` are carried along."""
    keep = keep or ["line_no"]
    split = lines.select(*keep, "line", split_fields("line").alias("f"))
    kept = split.where((F.size("f") >= 7) & ~F.col("line").startswith("#"))
    return kept.select(*keep, *[field("f", i).alias(name) for i, name in enumerate(CLIENT_FIELDS)])


def read_client_file(client_file: DataFrame, version: int | None = None) -> DataFrame:
    """Client rows of one version; by default the greatest, chosen inside the
    plan by a scalar subquery so nothing is collected to the driver."""
    if version is None:
        wanted = client_file.select(F.max("version")).scalar()
    else:
        wanted = F.lit(version)
    lines = client_file.where(F.col("version") == wanted).select("line_no", "line")
    return parse_client_lines(lines).select(*CLIENT_COLUMNS)
