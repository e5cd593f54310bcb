"""Readers for the standard table layout: one Parquet dataset per table,
named ``<table>.parquet`` under a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from keycube.sources.bus import read_bus
from keycube.sources.clients import read_client_file_table


def path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def spread_single_split(df: DataFrame) -> DataFrame:
    """Deal a table that is read as one split over the cores before its rows
    are parsed. A split has a bounded size, and larger tables have several and
    are left as they are."""
    if df.rdd.getNumPartitions() == 1:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def bus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_single_split(read_bus(spark, path(tables_dir, "game_log")))


def client_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_client_file_table(spark, path(tables_dir, "client_file"))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(path(tables_dir, name))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_single_split(table(spark, tables_dir, "documents").select("doc_id", "text"))
