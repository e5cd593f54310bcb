"""The live game-analytics job in batch: raw bus lines to daily and all-time
distinct-user cells for sign-in, registration and game entry.

Every function here takes ``(spark, tables_dir)`` and reads the standard
tables (``game_log``, ``client_file``) from that folder.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keycube.operators import metrics as M
from keycube.operators.cube import ACCOUNT_FAMILY, GAME_FAMILY, expand_cells
from keycube.operators.enrich import ENRICHED_COLUMNS
from keycube.operators.parse import log_rejects as reject_rows
from keycube.operators.parse import parse_log
from keycube.plans import tables
from keycube.plans.staging import stage_records, staged_records
from keycube.plans.sql_text import (ENRICHED_CTE, LATEST_CLIENTS_CTE, PARSED_RECORDS_CTE,
                                    cells_sql, with_ctes)
from keycube.session import new_run_dir
from keycube.sources.clients import read_client_file as client_rows
from keycube.sources.keyspace import ELEMENT_SCHEMA, read_elements, write_elements

UTC = dt.timezone.utc
# Time at which the retention report looks at the daily cells.
RETENTION_AS_OF = dt.datetime(2026, 3, 20, tzinfo=UTC)


def _clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_rows(tables.client_file(spark, tables_dir))


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed account, game, payment and coin records, one per bus record."""
    return parse_log(tables.bus(spark, tables_dir))


def log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known-kind bus records that cannot be parsed, with the reason."""
    return reject_rows(tables.bus(spark, tables_dir))


def read_client_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client rows of the latest client file version."""
    return _clients(spark, tables_dir)


def enrich_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live-metric records joined to the latest client file."""
    rows = M.live_records(tables.bus(spark, tables_dir), _clients(spark, tables_dir),
                          dedupe=True)
    return rows.select(*ENRICHED_COLUMNS)


def _enriched(spark: SparkSession, tables_dir: str, extra=None) -> DataFrame:
    return M.live_records(tables.bus(spark, tables_dir), _clients(spark, tables_dir),
                          dedupe=False, extra=extra)


def cell_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users of every daily and all-time cell of the live metrics."""
    return M.user_cell_members(_enriched(spark, tables_dir))


def _user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.user_cell_counts(cell_members(spark, tables_dir))


def signin_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct signed-in users per cell, daily and all-time."""
    return _single(spark, tables_dir, "signin")


def registered_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users with a registration code per cell."""
    return _single(spark, tables_dir, "registration")


def new_game_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users entering a game per cell of the game family."""
    return _single(spark, tables_dir, "game")


def _single(spark: SparkSession, tables_dir: str, metric: str) -> DataFrame:
    enriched = _enriched(spark, tables_dir).where(F.col("metric") == metric)
    members = M.user_cell_members(enriched)
    return M.single_user_metric(M.user_cell_counts(members), metric)


def run_live_user_metrics(spark: SparkSession, bus: DataFrame, clients: DataFrame,
                          out_dir: str) -> dict[str, str]:
    """The batch job: parse the bus once into ``out_dir`` (records and
    rejects with reasons), then write cell membership and cell counts there.
    Counts are computed from the written membership table, which also cuts
    the lineage. Re-running on the same input writes the same rows."""
    paths = {name: os.path.join(out_dir, name) for name in ("members", "counts")}
    paths["parsed"] = stage_records(bus, out_dir)
    enriched = M.live_records_of(staged_records(spark, paths["parsed"]), clients)
    (M.user_cell_members(enriched).write.mode("errorifexists")
     .partitionBy("metric").parquet(paths["members"]))
    members = spark.read.parquet(paths["members"])
    M.user_cell_counts(members).write.mode("errorifexists").parquet(paths["counts"])
    return paths


def live_user_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the batch job into a fresh run folder and returns the counts."""
    paths = run_live_user_metrics(spark, tables.bus(spark, tables_dir),
                                  _clients(spark, tables_dir),
                                  new_run_dir(spark, "live_user_metrics"))
    return spark.read.parquet(paths["counts"]).select(*M.USER_CELL, "users")


def legacy_key(metric_families: dict, codes: dict[str, str]):
    """Cell name of the legacy store layout: code + mask, then per family
    dimension ``_value`` or ``_-1`` when rolled up."""
    code = F.coalesce(*[F.when(F.col("metric") == m, F.lit(codes[m])) for m in metric_families])
    key = []
    for family in dict.fromkeys(metric_families.values()):
        kept = lambda i: F.substring("mask", i + 1, 1) == "1"
        parts = [F.lit("_") if k % 2 == 0 else F.when(kept(k // 2), F.col(family.dims[k // 2])).otherwise(F.lit("-1"))
                 for k in range(2 * len(family.dims))]
        of_family = F.col("metric").isin(*[m for m, f in metric_families.items() if f == family])
        key.append(F.when(of_family, F.concat(code, "mask", *parts)))
    return F.coalesce(*key)


def legacy_db():
    """Day of month for daily cells (dates sharing it share a database), or
    the all-time database."""
    return F.coalesce(F.dayofmonth("event_date"), F.lit(M.ALL_TIME_DB)).cast("int")


def with_key_expiry(rows: DataFrame, last_col: str) -> DataFrame:
    """Stamp ``expire_at`` = greatest ``last_col`` of the row's key + 48 h on
    daily databases. All-time keys, the largest ones, never expire and stay
    out of the join; adaptive execution splits a daily key with many members."""
    daily = rows.where(F.col("db") != M.ALL_TIME_DB)
    per_key = daily.groupBy("db", "key").agg(F.max(last_col).alias("_key_last"))
    ttl = F.expr(f"INTERVAL {M.DAILY_CELL_TTL_SECONDS} SECONDS")
    stamped = (daily.join(per_key, ["db", "key"])
               .withColumn("expire_at", F.col("_key_last") + ttl).drop("_key_last"))
    lasting = rows.where(F.col("db") == M.ALL_TIME_DB)
    return stamped.unionByName(lasting.withColumn("expire_at", F.lit(None).cast("timestamp")))


def store_elements(spark: SparkSession, rows: DataFrame, job: str) -> DataFrame:
    """Write element rows (missing columns are NULL) to a fresh keyspace table
    and read them back from it."""
    path = os.path.join(new_run_dir(spark, job), "keyspace")
    absent = {f.name: F.lit(None).cast(f.dataType) for f in ELEMENT_SCHEMA if f.name not in rows.columns}
    write_elements(rows.withColumns(absent), path)
    return read_elements(spark, path)


def legacy_cell_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell members in the legacy store layout: sets per day-of-month database
    plus the all-time database, with a 48-hour expiry, written into a keyspace
    table."""
    seen = (_enriched(spark, tables_dir, extra=["received_at"]).groupBy("metric", "event_date", *M.USER_DIMS, "user_id")
            .agg(F.max("received_at").alias("received_at")))
    cells = M.user_cells(seen, carry=["received_at"])
    keyed = cells.select(legacy_db().alias("db"),
                         legacy_key(M.USER_METRICS, M.LEGACY_CODES).alias("key"),
                         F.col("user_id").alias("field"), "received_at")
    members = keyed.groupBy("db", "key", "field").agg(F.max("received_at").alias("_last"))
    sets = with_key_expiry(members, "_last").drop("_last").withColumn("kind", F.lit("set"))
    stored = store_elements(spark, sets, "legacy_cell_export")
    return stored.select("db", "key", F.col("field").alias("member"), "expire_at")


def daily_cell_retention(spark: SparkSession, tables_dir: str,
                         as_of: dt.datetime = RETENTION_AS_OF) -> DataFrame:
    """Daily cells still alive at ``as_of`` under the 48-hour retention,
    counted over every record received by then (complete membership)."""
    enriched = _enriched(spark, tables_dir, extra=["received_at"])
    enriched = enriched.where(F.col("received_at") <= F.lit(as_of))
    cells = expand_cells(enriched, M.USER_METRICS, M.USER_DIMS,
                         carry=["metric", "user_id", "received_at"], periods=("daily",))
    per_user = cells.groupBy(*M.USER_CELL, "user_id").agg(F.max("received_at").alias("_last"))
    per_cell = per_user.groupBy(*M.USER_CELL).agg(
        F.count("user_id").alias("users"),
        (F.max("_last") + F.expr(f"INTERVAL {M.DAILY_CELL_TTL_SECONDS} SECONDS"))
        .alias("expires_at"))
    return per_cell.where(F.col("expires_at") > F.lit(as_of))


def approx_signin_users(spark: SparkSession, tables_dir: str, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct signed-in users per cell from mergeable HLL
    sketches: one sketch per day at the finest grain, unioned up the
    grouping sets and across days, so memory per cell stays bounded."""
    enriched = _enriched(spark, tables_dir).where(F.col("metric") == "signin")
    dims = list(ACCOUNT_FAMILY.dims)
    finest = enriched.groupBy("event_date", *dims).agg(
        F.hll_sketch_agg("user_id", lg_config_k).alias("sk"))
    cells = expand_cells(finest, ACCOUNT_FAMILY, dims, carry=["sk"])
    return (cells.groupBy("event_date", "mask", *dims)
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sk")).cast("double").alias("users")))


# --- reference SQL ------------------------------------------------------------------

PARSED_RECORDS_SQL = with_ctes(PARSED_RECORDS_CTE) + "SELECT * FROM records"

LOG_REJECTS_SQL = with_ctes(PARSED_RECORDS_CTE) + """
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN n >= 3 THEN rec_type END AS rec_type, reason, line
FROM classified WHERE reason IS NOT NULL"""

CLIENT_ROWS_SQL = with_ctes(LATEST_CLIENTS_CTE) + "SELECT * FROM clients"

ENRICHED_RECORDS_SQL = with_ctes(PARSED_RECORDS_CTE, LATEST_CLIENTS_CTE, ENRICHED_CTE) + """
SELECT topic, kafka_partition, kafka_offset, line_no, rec_type, ts, event_date, event_code,
       user_id, platform, game, client_id, product, channel, version, nick, client_attr
FROM enriched"""

_ACCOUNT = list(ACCOUNT_FAMILY.dims)
_GAME = list(GAME_FAMILY.dims)
_USER_DIMS = ["platform", "product", "game", "channel", "nick", "client_id"]

_MEMBERS_CTE = ("members AS (SELECT DISTINCT * FROM ("
                + "SELECT 'signin' AS metric, * FROM ("
                + cells_sql("(SELECT * FROM enriched WHERE metric = 'signin')", _ACCOUNT,
                            list(ACCOUNT_FAMILY.masks), ["user_id"], _USER_DIMS)
                + ") UNION ALL SELECT 'registration' AS metric, * FROM ("
                + cells_sql("(SELECT * FROM enriched WHERE metric = 'registration')", _ACCOUNT,
                            list(ACCOUNT_FAMILY.masks), ["user_id"], _USER_DIMS)
                + ") UNION ALL SELECT 'game' AS metric, * FROM ("
                + cells_sql("(SELECT * FROM enriched WHERE metric = 'game')", _GAME,
                            list(GAME_FAMILY.masks), ["user_id"], _USER_DIMS)
                + ")))")

CELL_MEMBERS_SQL = with_ctes(PARSED_RECORDS_CTE, LATEST_CLIENTS_CTE, ENRICHED_CTE,
                             _MEMBERS_CTE) + """
SELECT metric, event_date, mask, platform, product, game, channel, nick, client_id, user_id
FROM members"""

LIVE_USER_METRICS_SQL = with_ctes(PARSED_RECORDS_CTE, LATEST_CLIENTS_CTE, ENRICHED_CTE,
                                  _MEMBERS_CTE) + """
SELECT metric, event_date, mask, platform, product, game, channel, nick, client_id,
       count(*) AS users
FROM members GROUP BY ALL"""


def _single_sql(metric: str, dims: list[str]) -> str:
    cols = ", ".join(dims)
    return (with_ctes(PARSED_RECORDS_CTE, LATEST_CLIENTS_CTE, ENRICHED_CTE, _MEMBERS_CTE)
            + f"SELECT event_date, mask, {cols}, count(*) AS users FROM members "
            + f"WHERE metric = '{metric}' GROUP BY ALL")


SIGNIN_USERS_SQL = _single_sql("signin", _ACCOUNT)
REGISTERED_USERS_SQL = _single_sql("registration", _ACCOUNT)
NEW_GAME_USERS_SQL = _single_sql("game", _GAME)

_LEGACY_KEY_SQL = (
    "CASE metric WHEN 'signin' THEN '6:' WHEN 'registration' THEN '1:' ELSE '2:' END || mask"
    " || CASE WHEN metric = 'game' THEN"
    + " || ".join(f" '_' || coalesce({d}, '-1')" for d in _GAME)
    + " ELSE " + " || ".join(f"'_' || coalesce({d}, '-1')" for d in _ACCOUNT) + " END")

# Who wrote to which cell, and when.
DAILY_CELL_WRITES_SQL = with_ctes(PARSED_RECORDS_CTE, LATEST_CLIENTS_CTE, ENRICHED_CTE) + """,
cells AS (""" + " UNION ALL ".join(
    f"SELECT '{m}' AS metric, * FROM ("
    + cells_sql(f"(SELECT * FROM enriched WHERE metric = '{m}')", dims, masks,
                ["user_id", "received_at"], _USER_DIMS) + ")"
    for m, dims, masks in [("signin", _ACCOUNT, list(ACCOUNT_FAMILY.masks)),
                           ("registration", _ACCOUNT, list(ACCOUNT_FAMILY.masks)),
                           ("game", _GAME, list(GAME_FAMILY.masks))]) + """)"""

LEGACY_CELL_EXPORT_SQL = DAILY_CELL_WRITES_SQL + """,
keyed AS (
  SELECT coalesce(CAST(day(event_date) AS INTEGER), 40) AS db, """ + _LEGACY_KEY_SQL + """ AS key,
         user_id AS member, received_at
  FROM cells
)
SELECT db, key, member,
       CASE WHEN db <> 40 THEN max(max(received_at)) OVER (PARTITION BY db, key)
                               + INTERVAL 172800 SECOND END AS expire_at
FROM keyed GROUP BY db, key, member"""

DAILY_CELL_RETENTION_SQL = with_ctes(PARSED_RECORDS_CTE, LATEST_CLIENTS_CTE, ENRICHED_CTE) + """,
cells AS (""" + " UNION ALL ".join(
    f"SELECT '{m}' AS metric, * FROM ("
    + cells_sql(f"(SELECT * FROM enriched WHERE metric = '{m}' "
                "AND received_at <= TIMESTAMPTZ '2026-03-20 00:00:00+00')", dims, masks,
                ["user_id", "received_at"], _USER_DIMS) + ")"
    for m, dims, masks in [("signin", _ACCOUNT, list(ACCOUNT_FAMILY.masks)),
                           ("registration", _ACCOUNT, list(ACCOUNT_FAMILY.masks)),
                           ("game", _GAME, list(GAME_FAMILY.masks))]) + """)
SELECT metric, event_date, mask, platform, product, game, channel, nick, client_id,
       count(DISTINCT user_id) AS users, max(received_at) + INTERVAL 48 HOUR AS expires_at
FROM cells WHERE event_date IS NOT NULL
GROUP BY ALL
HAVING max(received_at) + INTERVAL 48 HOUR > TIMESTAMPTZ '2026-03-20 00:00:00+00'"""
