"""Lifetimes of daily metric cells on the stream.

A daily cell lives in the store until ``DAILY_CELL_TTL_SECONDS`` after its last
write; a later write opens it again, empty. A late record can therefore prolong
a cell, or bring it back with only part of its users.

The stream keeps, for every finest cell (all dimensions of a record), user and
span of receipt as long as that lifetime, the first and the last write. Two
writes of one span are never a lifetime apart, so nothing is lost by keeping no
more, and a cell with a third of all records is spread over its users. Spans
leave the state store once no write that could belong to them is expected,
which is also when cells that nobody wrote to have expired. What changed is
appended to a table, from which lifetimes are read: finest cells are rolled up
to all cells that they are part of, and spans are joined to lifetimes where less
than a lifetime lies between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keycube.operators import metrics as M
from keycube.operators.cube import expand_cells
from keycube.operators.enrich import enrich, live_metric_records
from keycube.operators.parse import parse_log
from keycube.streaming.jobs import start_update


def start_cell_writes(bus: DataFrame, clients: DataFrame, out_dir: str, checkpoint_dir: str,
                      trigger: dict | None = None, disorder: str = "2 days") -> StreamingQuery:
    """Follow who writes to which daily cell, and when. Records come in order
    of receipt, or at most ``disorder`` behind it; their event time may be as
    late as it likes."""
    columns = ["received_at", *(c for c in M.LOGGED_COLUMNS if c not in (*M.BUS_POSITION, "received_at"))]
    records = parse_log(bus, columns=columns, where=live_metric_records(), dedupe=False)
    enriched = (enrich(records, clients).withColumn("metric", M.user_metric_name())
                .where(F.col("event_date").isNotNull()).withWatermark("received_at", disorder))
    span = F.window("received_at", f"{M.DAILY_CELL_TTL_SECONDS} seconds").alias("span")
    writes = (enriched.groupBy(span, "metric", "event_date", *M.USER_DIMS, "user_id")
              .agg(F.min("received_at").alias("first_write"), F.max("received_at").alias("last_write")))
    return start_update(writes.withColumn("span", F.col("span.start")), out_dir, checkpoint_dir, trigger)


def read_cell_lifetimes(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per lifetime of a daily cell: when it opened, when it expires
    or will expire, and the distinct users written to it meanwhile."""
    writes = expand_cells(spark.read.parquet(out_dir), M.USER_METRICS, M.USER_DIMS,
                          ["metric", "user_id", "span", "first_write", "last_write"], periods=("daily",))
    spans = writes.groupBy(*M.USER_CELL, "span").agg(F.min("first_write").alias("first_write"),
                                                     F.max("last_write").alias("last_write"))
    in_order = Window.partitionBy(*M.USER_CELL).orderBy("span")
    lifetime = F.make_dt_interval(secs=F.lit(M.DAILY_CELL_TTL_SECONDS))
    expired = F.col("first_write") >= F.lag("last_write").over(in_order) + lifetime
    numbered = (spans.withColumn("opens", F.coalesce(expired, F.lit(True)).cast("int"))
                .withColumn("number", F.sum("opens").over(in_order)))
    lifetimes = numbered.groupBy(*M.USER_CELL, "number").agg(
        F.min("first_write").alias("opened_at"), (F.max("last_write") + lifetime).alias("expires_at"))
    cell = F.struct(*M.USER_CELL)  # dimensions may be null, structs of them compare
    users = (writes.select(cell.alias("cell"), "span", "user_id").distinct()
             .join(numbered.select(cell.alias("cell"), "span", "number"), ["cell", "span"])
             .select("cell", "number", "user_id").distinct()
             .groupBy("cell", "number").agg(F.count(F.lit(1)).alias("users")))
    found = lifetimes.select(cell.alias("cell"), "number", "opened_at", "expires_at").join(users, ["cell", "number"])
    return found.select("cell.*", "opened_at", "expires_at", "users")
