"""Reads over a key-value store snapshot (``kv_dump``).

The live keyspace is the snapshot with copies removed and keys that expired
by ``as_of`` dropped. Every function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keycube.operators import keyspace as K
from keycube.plans import tables
from keycube.session import new_run_dir
from keycube.sources.keyspace import (ELEMENT_COLUMNS, live_keyspace, read_elements,
                                      write_elements)

UTC = dt.timezone.utc
SNAPSHOT_AS_OF = dt.datetime(2026, 3, 20, tzinfo=UTC)

# Patterns and names the key-selection reports look up.
KEY_PATTERNS = ["a?", "a[^b]", "a\\*", "{u42}.*", "user:10000001?", "*é*",
                "recent:10000000[0-3]"]
KEY_NAMES = ["user:100000000", "user:100000000", "recent:100000003", "missing:key", "ab",
             "Ab", "AB", ""]
LEADERBOARD = "board:global"
LEADERBOARD_MEMBER = "99000001"


def snapshot(spark: SparkSession, tables_dir: str,
             as_of: dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    return live_keyspace(read_elements(spark, tables.path(tables_dir, "kv_dump")), as_of)


def _zsets(live: DataFrame) -> DataFrame:
    return live.select("db", "key", F.col("field").alias("member"), "score")


def load_keyspace_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean live element table (partitioned by kind) to a fresh
    folder and return it."""
    out = os.path.join(new_run_dir(spark, "load_keyspace_dump"), "elements")
    write_elements(snapshot(spark, tables_dir), out)
    return read_elements(spark, out).select(*ELEMENT_COLUMNS)


def keys_by_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys of database 0 matching each glob pattern."""
    return K.keys_matching(snapshot(spark, tables_dir), KEY_PATTERNS, db=0)


def keys_by_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listed exact key names that exist in database 0, once each."""
    return K.keys_named(snapshot(spark, tables_dir), KEY_NAMES, db=0)


def keys_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys written by the command log that are live hashes."""
    writes = tables.table(spark, tables_dir, "kv_writes")
    return K.keys_of_kind(snapshot(spark, tables_dir), writes, "hash")


def read_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = K.select(snapshot(spark, tables_dir), "string", 0, "*")
    return rows.select("key", "value")


def read_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = K.select(snapshot(spark, tables_dir), "hash", 0, "user:*")
    return rows.select("key", "field", "value")


def read_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = K.select(snapshot(spark, tables_dir), "list", 0, "recent:*")
    return rows.select("key", "pos", "value")


def read_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = K.select(snapshot(spark, tables_dir), "set", 0, "friends:*")
    return rows.select("key", F.col("field").alias("member"))


def read_zset_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = K.select(snapshot(spark, tables_dir), "zset", 2, "doc:*")
    return rows.select("key", F.col("field").alias("member"))


def read_zset_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = K.select(snapshot(spark, tables_dir), "zset", 2, "doc:*")
    return rows.select("key", F.col("field").alias("member"), "score")


def _doc_zsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _zsets(K.select(snapshot(spark, tables_dir), "zset", 2, prefix="doc:"))


def zset_score_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document zset members with 3 <= score <= 9."""
    return K.score_range(_doc_zsets(spark, tables_dir), 3, 9).select("key", "member", "score")


def zset_rank_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks 0..15 ('head') and -3..-1 ('tail') of every document zset."""
    zsets = _doc_zsets(spark, tables_dir)
    head = K.rank_range(zsets, 0, 15).withColumn("slice", F.lit("head"))
    tail = K.rank_range(zsets, -3, -1).withColumn("slice", F.lit("tail"))
    return head.unionByName(tail).select("key", "slice", "rank", "member", "score")


def zset_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest scores of the global leaderboard."""
    board = _zsets(K.select(snapshot(spark, tables_dir), "zset", 0, LEADERBOARD))
    return K.top_k(board, 10).select("rank", "member", "score")


def zset_member_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    board = _zsets(K.select(snapshot(spark, tables_dir), "zset", 0, LEADERBOARD))
    return board.where(F.col("member") == LEADERBOARD_MEMBER).select("member", "score")


def sorted_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty string keys of database 0 in key order."""
    strings = K.select(snapshot(spark, tables_dir), "string", 0)
    return K.first_k(strings, 20, [F.col("key")]).select("rank", "key", "value")


def lookup_by_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element of the live keys named by the command log."""
    writes = tables.table(spark, tables_dir, "kv_writes")
    return (K.lookup(snapshot(spark, tables_dir), writes)
            .select("db", "key", "kind", "field", "pos", "value", "score"))


def multi_keyspace_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day counter strings of databases 1-31 in one job, tagged by db."""
    rows = K.select(snapshot(spark, tables_dir), "string", prefix="dau:")
    return rows.where(F.col("db").between(1, 31)).select("db", "key", "value")


def collection_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.collection_stats(snapshot(spark, tables_dir))


def merge_zsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-count scores summed by member over all document zsets."""
    return K.merge_zsets(_doc_zsets(spark, tables_dir))


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct items over all recent-games lists."""
    rows = K.select(snapshot(spark, tables_dir), "list", 0, prefix="recent:")
    return rows.select("value").distinct()


# --- reference SQL ------------------------------------------------------------------

LIVE_CTE = """live AS (
  SELECT DISTINCT ON (db, key, field, pos) db, key, kind, field, pos, value, score, expire_at
  FROM kv_dump
  WHERE expire_at IS NULL OR expire_at > TIMESTAMPTZ '2026-03-20 00:00:00+00'
)"""


def _sql(body: str) -> str:
    return "WITH " + LIVE_CTE + "\n" + body


LOAD_KEYSPACE_DUMP_SQL = _sql("SELECT * FROM live")
KEYS_BY_LIST_SQL = _sql(
    "SELECT DISTINCT key, kind FROM live WHERE db = 0 AND key IN ("
    + ", ".join("'" + n.replace("'", "''") + "'" for n in dict.fromkeys(KEY_NAMES)) + ")")
KEYS_BY_TYPE_SQL = _sql(
    "SELECT DISTINCT w.db, w.key FROM kv_writes w JOIN live l "
    "ON w.db = l.db AND w.key = l.key WHERE l.kind = 'hash'")
READ_STRINGS_SQL = _sql("SELECT key, value FROM live WHERE kind = 'string' AND db = 0")
READ_HASHES_SQL = _sql(
    "SELECT key, field, value FROM live WHERE kind = 'hash' AND db = 0 "
    "AND starts_with(key, 'user:')")
READ_LISTS_SQL = _sql(
    "SELECT key, pos, value FROM live WHERE kind = 'list' AND db = 0 "
    "AND starts_with(key, 'recent:')")
READ_SETS_SQL = _sql(
    "SELECT key, field AS member FROM live WHERE kind = 'set' AND db = 0 "
    "AND starts_with(key, 'friends:')")
READ_ZSET_MEMBERS_SQL = _sql(
    "SELECT key, field AS member FROM live WHERE kind = 'zset' AND db = 2 "
    "AND starts_with(key, 'doc:')")
READ_ZSET_SCORES_SQL = _sql(
    "SELECT key, field AS member, score FROM live WHERE kind = 'zset' AND db = 2 "
    "AND starts_with(key, 'doc:')")
_DOCS = "(SELECT key, field AS member, score FROM live WHERE kind = 'zset' AND db = 2 " \
        "AND starts_with(key, 'doc:'))"
ZSET_SCORE_RANGE_SQL = _sql(f"SELECT * FROM {_DOCS} WHERE score BETWEEN 3 AND 9")
ZSET_RANK_RANGE_SQL = _sql(f"""
SELECT key, slice, rank, member, score FROM (
  SELECT key, member, score,
         row_number() OVER (PARTITION BY key ORDER BY score, member) - 1 AS rank,
         count(*) OVER (PARTITION BY key) AS n
  FROM {_DOCS}
) r, (VALUES ('head'), ('tail')) s(slice)
WHERE (slice = 'head' AND rank <= 15) OR (slice = 'tail' AND rank >= n - 3)""")
ZSET_TOP_K_SQL = _sql("""
SELECT CAST(row_number() OVER (ORDER BY score DESC, field DESC) - 1 AS INTEGER) AS rank,
       field AS member, score
FROM live WHERE kind = 'zset' AND db = 0 AND key = 'board:global'
ORDER BY score DESC, field DESC LIMIT 10""")
ZSET_MEMBER_SCORE_SQL = _sql(
    "SELECT field AS member, score FROM live WHERE kind = 'zset' AND db = 0 "
    "AND key = 'board:global' AND field = '99000001'")
SORTED_LISTING_SQL = _sql("""
SELECT CAST(row_number() OVER (ORDER BY key) - 1 AS INTEGER) AS rank, key, value
FROM live WHERE kind = 'string' AND db = 0 ORDER BY key LIMIT 20""")
LOOKUP_BY_KEYS_SQL = _sql(
    "SELECT l.db, l.key, l.kind, l.field, l.pos, l.value, l.score FROM live l "
    "WHERE (l.db, l.key) IN (SELECT (db, key) FROM kv_writes)")
MULTI_KEYSPACE_READ_SQL = _sql(
    "SELECT db, key, value FROM live WHERE kind = 'string' AND db BETWEEN 1 AND 31 "
    "AND starts_with(key, 'dau:')")
COLLECTION_STATS_SQL = _sql("""
SELECT db, kind, count(DISTINCT key) AS keys, count(*) AS elements,
       CASE WHEN kind = 'zset' THEN sum(score) END AS total_score
FROM live GROUP BY db, kind""")
MERGE_ZSETS_SQL = _sql(f"SELECT member, sum(score) AS score, count(*) AS zsets FROM {_DOCS} "
                       "GROUP BY member")
DISTINCT_VALUES_SQL = _sql(
    "SELECT DISTINCT value FROM live WHERE kind = 'list' AND db = 0 "
    "AND starts_with(key, 'recent:')")
