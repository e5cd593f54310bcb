"""Tables written one micro-batch at a time, each batch exactly once.

A micro-batch can run again after a failure, perhaps with other results (the
client file may have changed in between). Every run writes its own attempt
folder and is then named in a small log; readers take, for each batch, only
the attempt that was logged last.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def new_attempt() -> str:
    """A name for one run of a micro-batch; later runs sort after earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_batch(tables: dict[str, DataFrame], out_dir: str, batch_id: int) -> None:
    """Write the rows of one micro-batch to tables under ``out_dir``; they
    become visible together, replacing what an earlier run wrote."""
    attempt = new_attempt()
    spark = None
    for name, df in tables.items():
        spark = df.sparkSession
        df.write.parquet(os.path.join(out_dir, name, f"batch={batch_id}", f"attempt={attempt}"))
    log = spark.createDataFrame([(batch_id, attempt)], "batch long, attempt string")
    log.coalesce(1).write.mode("append").parquet(os.path.join(out_dir, "batches"))


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table of this schema, empty if nothing was ever written to it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, out_dir: str, name: str, schema: T.StructType | str,
                 before: int | None = None) -> DataFrame:
    """The rows of a table, with their ``batch``; with ``before``, only those
    of earlier batches. There are none if no batch had any rows yet."""
    columns = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    run = [T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())]
    log = _read(spark, os.path.join(out_dir, "batches"), T.StructType(run))
    if before is not None:
        log = log.where(F.col("batch") < before)
    last = log.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    rows = _read(spark, os.path.join(out_dir, name), T.StructType([*columns.fields, *run]))
    return rows.join(last, ["batch", "attempt"]).drop("attempt")
