"""The player table over the keyspace snapshot, queried and extended by SQL.

Functions taking ``(spark, tables_dir)`` read ``kv_dump`` from that folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from keycube.operators.players import (merge_hash_fields, player_hash_rows, player_rows,
                                       register_players)
from keycube.plans.keyspace_reads import snapshot
from keycube.session import new_run_dir
from keycube.sources.keyspace import read_elements, write_elements

PLAYERS_VIEW = "players"

# Player counts by score thresholds, over the registered player table.
PLAYER_SCORE_COUNTS = f"""
SELECT count_if(score > 10) AS above_10,
       count_if(score > 10 AND score < 20) AS between_10_20
FROM {PLAYERS_VIEW}"""


def sql_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player hashes as the typed SQL table ``players``."""
    return register_players(snapshot(spark, tables_dir), PLAYERS_VIEW)


def sql_filter_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players above a score of 10, and strictly between 10 and 20."""
    register_players(snapshot(spark, tables_dir), PLAYERS_VIEW)
    return spark.sql(PLAYER_SCORE_COUNTS)


def insert_players(spark: SparkSession, elements: DataFrame, players: DataFrame,
                   out_dir: str) -> DataFrame:
    """Insert ``(name, score)`` rows into the player table: each becomes the
    hash ``player:<name>`` with fields ``name`` and ``score``, set into any
    existing hash. The merged keyspace is written as a new snapshot under
    ``out_dir`` and the player table is read back from it."""
    merged = merge_hash_fields(elements, player_hash_rows(players))
    path = os.path.join(out_dir, "elements")
    write_elements(merged, path)
    table = player_rows(read_elements(spark, path))
    table.createOrReplaceTempView(PLAYERS_VIEW)
    return spark.sql(f"SELECT key, name, score FROM {PLAYERS_VIEW}")


def insert_players_run(spark: SparkSession, elements: DataFrame, players: DataFrame) -> DataFrame:
    return insert_players(spark, elements, players, new_run_dir(spark, "sql_table_insert"))


# --- reference SQL ------------------------------------------------------------------

_PLAYERS_CTE = """live AS (
  SELECT DISTINCT ON (db, key, field, pos) db, key, kind, field, pos, value, score, expire_at
  FROM kv_dump
  WHERE expire_at IS NULL OR expire_at > TIMESTAMPTZ '2026-03-20 00:00:00+00'
), players AS (
  SELECT key, max(CASE WHEN field = 'name' THEN value END) AS name,
         max(CASE WHEN field = 'score' THEN value END) AS score_text
  FROM live WHERE kind = 'hash' AND db = 3 AND starts_with(key, 'player:')
  GROUP BY key
)"""

SQL_TABLE_SCAN_SQL = "WITH " + _PLAYERS_CTE + """
SELECT key, name,
       CASE WHEN regexp_full_match(score_text, '-?[0-9]+') THEN TRY_CAST(score_text AS INTEGER)
       END AS score
FROM players"""

SQL_FILTER_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE score > 10) AS above_10,
       count(*) FILTER (WHERE score > 10 AND score < 20) AS between_10_20
FROM ({SQL_TABLE_SCAN_SQL})"""

