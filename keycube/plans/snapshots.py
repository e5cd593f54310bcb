"""Jobs over whole snapshots of the key-value store.

Every function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keycube.operators import snapshots as S
from keycube.plans import tables
from keycube.plans.writelog import apply_write_log
from keycube.sources.keyspace import ELEMENT_COLUMNS, read_elements


def store_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the nodes of a live store answered, as one element table: each key
    once, with the expiry that it had left."""
    pages, replies, nodes = (tables.table(spark, tables_dir, t) for t in ("store_scan", "store_fetch", "cluster_slots"))
    return S.reply_elements(S.answers_in_force(pages, replies, nodes))


def keyspace_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that a copy of the stored snapshot must refresh or delete once the
    command log was applied."""
    before = read_elements(spark, tables.path(tables_dir, "kv_dump")).select(*ELEMENT_COLUMNS).distinct()
    return S.changed_keys(before, apply_write_log(spark, tables_dir))


STORE_IMPORT_SQL = """
WITH listed AS (SELECT DISTINCT db, unnest(keys) AS key FROM store_scan),
ranked AS (
  SELECT f.*, row_number() OVER (
    PARTITION BY db, key
    ORDER BY node IN (SELECT node FROM cluster_slots WHERE role = 'primary') DESC, fetched_at DESC, reply_id DESC) AS place
  FROM store_fetch f
), elements AS (
  SELECT r.*, unnest(range(0, len(items), CASE WHEN kind IN ('hash', 'zset') THEN 2 ELSE 1 END)) AS i
  FROM ranked r JOIN listed USING (db, key)
  WHERE place = 1 AND kind <> 'none' AND ttl_s <> -2 AND items IS NOT NULL
)
SELECT db, key, kind, CASE WHEN kind IN ('hash', 'set', 'zset') THEN items[i + 1] END AS field,
       CASE WHEN kind = 'list' THEN i END AS pos,
       CASE kind WHEN 'hash' THEN items[i + 2] WHEN 'string' THEN items[i + 1] WHEN 'list' THEN items[i + 1] END AS value,
       CASE WHEN kind = 'zset' THEN TRY_CAST(items[i + 2] AS DOUBLE) END AS score,
       CASE WHEN ttl_s >= 0 THEN fetched_at + to_seconds(ttl_s) END AS expire_at
FROM elements"""
