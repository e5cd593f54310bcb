"""Merge the command log ``kv_writes`` into the snapshot ``kv_dump``.

Each single-op report applies only the commands of its op (others are
ignored) and lists the resulting collections of its kind; the full job
applies every command and writes a new snapshot. Results are taken at
``RESULT_TIME``. Every function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keycube.connect.store import export_commands
from keycube.operators import writelog as WL
from keycube.plans import tables
from keycube.session import ensure_checkpoint_dir, new_run_dir
from keycube.sources.keyspace import ELEMENT_COLUMNS, read_elements, write_elements

RESULT_TIME = dt.datetime(2026, 4, 6, tzinfo=dt.timezone.utc)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Snapshot elements (copies once) and the command log."""
    elements = (read_elements(spark, tables.path(tables_dir, "kv_dump"))
                .select(*ELEMENT_COLUMNS).distinct())
    return elements, tables.table(spark, tables_dir, "kv_writes")


def _resolved(elements: DataFrame, commands: DataFrame, ops=WL.ALL_OPS):
    """Decide every command once and cut the lineage: the decisions feed
    several element branches, which would otherwise each replay the fold."""
    ensure_checkpoint_dir(elements.sparkSession)
    decided, finals = WL.resolve(elements, commands, ops)
    return decided.checkpoint(), finals.checkpoint()


def _apply(spark: SparkSession, tables_dir: str, op: str, kind: str) -> DataFrame:
    elements, commands = _inputs(spark, tables_dir)
    decided, finals = _resolved(elements, commands, (op,))
    return WL.final_elements(elements, decided, finals, RESULT_TIME, kinds=(kind,))


def upsert_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """String keys after the ``set`` commands: last write wins."""
    return _apply(spark, tables_dir, "set", "string").select("db", "key", "value", "expire_at")


def upsert_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashes after the ``hset`` commands: fields set, others kept."""
    return _apply(spark, tables_dir, "hset", "hash").select("db", "key", "field", "value",
                                                          "expire_at")


def upsert_zset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted sets after the ``zadd`` commands; non-numeric scores rejected."""
    return _apply(spark, tables_dir, "zadd", "zset").select(
        "db", "key", F.col("field").alias("member"), "score", "expire_at")


def add_to_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets after the ``sadd`` commands."""
    return _apply(spark, tables_dir, "sadd", "set").select(
        "db", "key", F.col("field").alias("member"), "expire_at")


def append_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lists after the ``rpush`` commands (appended at the tail)."""
    return _apply(spark, tables_dir, "rpush", "list").select("db", "key", "pos", "value",
                                                           "expire_at")


def push_capped_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lists after the ``lpush`` commands (newest first, capped)."""
    return _apply(spark, tables_dir, "lpush", "list").select("db", "key", "pos", "value",
                                                           "expire_at")


def increment_counter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters changed by accepted ``incrbyfloat`` commands."""
    out = _apply(spark, tables_dir, "incrbyfloat", "string")
    return out.where(F.col("incremented")).select("db", "key",
                                                  F.col("value").cast("double").alias("value"))


def increment_zset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted sets reached by accepted ``zincrby`` commands, all members."""
    elements, commands = _inputs(spark, tables_dir)
    decided, finals = _resolved(elements, commands, ("zincrby",))
    out = WL.final_elements(elements, decided, finals, RESULT_TIME, kinds=("zset",))
    reached = (decided.where(F.col("accepted"))
               .join(finals.select("db", "key", F.col("gen").alias("_fg")), ["db", "key"])
               .where(F.col("gen") == F.col("_fg")).select("db", "key").distinct())
    return (out.join(reached, ["db", "key"], "left_semi")
            .select("db", "key", F.col("field").alias("member"), "score"))


def expire_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key alive at the result time after the ``expire`` commands."""
    elements, commands = _inputs(spark, tables_dir)
    _, finals = WL.resolve(elements, commands, ("expire",))
    r_us = int(RESULT_TIME.timestamp() * WL.MICROS)
    live = finals.where(F.col("kind").isNotNull()
                        & (F.col("exp_us").isNull() | (F.col("exp_us") > r_us)))
    return live.select("db", "key", "kind", F.timestamp_micros("exp_us").alias("expire_at"))


def run_apply_write_log(spark: SparkSession, elements: DataFrame, commands: DataFrame,
                        out_dir: str) -> dict[str, str]:
    """The merge job: new snapshot (partitioned by kind) and rejected
    commands, written under ``out_dir`` (never over the input)."""
    paths = {name: os.path.join(out_dir, name)
             for name in ("decisions", "keys", "snapshot", "rejects")}
    decided, finals = WL.resolve(elements, commands)
    # The decisions are written once and read back: every element branch and
    # the rejects reuse them without replaying the fold.
    decided.write.mode("errorifexists").parquet(paths["decisions"])
    finals.write.mode("errorifexists").parquet(paths["keys"])
    decided = spark.read.parquet(paths["decisions"])
    finals = spark.read.parquet(paths["keys"])
    (decided.where(~F.col("accepted")).select("seq", "op", "db", "key", "reason")
     .write.mode("errorifexists").parquet(paths["rejects"]))
    write_elements(WL.final_elements(elements, decided, finals, RESULT_TIME), paths["snapshot"])
    return paths


def apply_write_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the whole command log and return the new snapshot."""
    elements, commands = _inputs(spark, tables_dir)
    paths = run_apply_write_log(spark, elements, commands, new_run_dir(spark, "apply_write_log"))
    return read_elements(spark, paths["snapshot"]).select(*ELEMENT_COLUMNS)


def store_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commands that publish the merged snapshot to a live store (see
    ``keycube.connect.store.store_export``, which sends them through a
    client): per key a delete, its elements in order and its expiry."""
    return export_commands(apply_write_log(spark, tables_dir))


def write_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commands of the log that cannot apply, with the reason."""
    elements, commands = _inputs(spark, tables_dir)
    decided, _ = WL.resolve(elements, commands)
    return decided.where(~F.col("accepted")).select("seq", "op", "db", "key", "reason")
