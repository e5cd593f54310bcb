"""Parse the bus once per job run.

A batch job that needs several metrics classifies the raw lines in one pass
and writes the result (parsed records and rejects, each bus record once) to
its run folder, partitioned by status. Every metric then reads that table:
the raw lines, which can carry multi-kilobyte blobs, are scanned and split
only once, and later stages read many small files in parallel.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keycube.operators.parse import RECORD_COLUMNS, REJECT_COLUMNS, classify


def stage_records(bus: DataFrame, out_dir: str) -> str:
    """Write parsed records and rejects (``status`` ok / reject), copies
    removed, to ``out_dir/parsed``; other record kinds are left out."""
    path = os.path.join(out_dir, "parsed")
    rows = classify(bus).where(F.col("status") != "other").select(
        *RECORD_COLUMNS, "reason", F.when(F.col("status") == "reject", F.col("line")).alias("line"),
        "status")
    rows.distinct().write.mode("errorifexists").partitionBy("status").parquet(path)
    return path


def staged_records(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("status") == "ok").select(*RECORD_COLUMNS)


def staged_rejects(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("status") == "reject").select(*REJECT_COLUMNS)


def write_together(tables: dict[str, DataFrame]) -> None:
    """Write independent tables, by path, at the same time: while the last
    tasks of one are running, the free cores work on another."""
    def write(path: str, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(path)

    with ThreadPoolExecutor(max(1, len(tables))) as pool:
        spark = next(iter(tables.values())).sparkSession if tables else None
        jobs = [pool.submit(inheritable_thread_target(spark)(write), path, df) for path, df in tables.items()]
        for job in jobs:
            job.result()
