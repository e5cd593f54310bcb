"""Import from and export to a live key-value store.

The store is reached through a client the caller supplies: a picklable
factory ``make_client(endpoint)`` returning an object with

* ``scan(pattern, db)``: iterate key names matching a glob;
* ``fetch(keys, db)``: iterate element tuples
  ``(key, kind, field, pos, value, score, expire_at)`` of those keys;
* ``send(commands)``: apply a list of commands (tuples such as
  ``("del", db, key)``, ``("set", db, key, value)``, ``("hset", db, key,
  field, value)``, ``("rpush", db, key, value)``, ``("sadd", db, key,
  member)``, ``("zadd", db, key, member, score)``, ``("expireat", db, key,
  epoch_seconds)``), pipelined;
* ``close()``.

Import lists keys on every endpoint in parallel (one task per endpoint and
database), spreads the keys over tasks and fetches them in bounded chunks.
Export sends already-merged element rows from every task in bounded
pipelined chunks; a key's rows go to one task, in list order, after the
key is cleared, so re-running an export gives the same store contents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keycube.sources.keyspace import ELEMENT_COLUMNS, ELEMENT_SCHEMA

CHUNK = 500

KEY_SCHEMA = T.StructType([T.StructField("endpoint", T.StringType()),
                           T.StructField("db", T.IntegerType()),
                           T.StructField("key", T.StringType())])


def store_import(spark: SparkSession, endpoints: list[str], dbs: list[int],
                 make_client: Callable, pattern: str = "*",
                 partitions: int | None = None) -> DataFrame:
    """Load every key matching ``pattern`` from all endpoints into the
    element table, in parallel."""
    targets = spark.createDataFrame([(e, d) for e in endpoints for d in dbs],
                                    "endpoint string, db int")
    targets = targets.repartition(max(1, len(endpoints) * len(dbs)))

    def list_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for endpoint, db in zip(pdf["endpoint"], pdf["db"]):
                client = make_client(endpoint)
                try:
                    chunk = []
                    for key in client.scan(pattern, int(db)):
                        chunk.append(key)
                        if len(chunk) >= CHUNK:
                            yield pd.DataFrame({"endpoint": endpoint, "db": int(db), "key": chunk})
                            chunk = []
                    if chunk:
                        yield pd.DataFrame({"endpoint": endpoint, "db": int(db), "key": chunk})
                finally:
                    client.close()

    keys = targets.mapInPandas(list_keys, KEY_SCHEMA)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = keys.repartition(n, "endpoint", "db", "key")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        clients = {}
        try:
            for pdf in batches:
                for (endpoint, db), group in pdf.groupby(["endpoint", "db"]):
                    client = clients.get(endpoint) or clients.setdefault(
                        endpoint, make_client(endpoint))
                    names = list(group["key"])
                    for i in range(0, len(names), CHUNK):
                        rows = list(client.fetch(names[i:i + CHUNK], int(db)))
                        if rows:
                            out = pd.DataFrame(rows, columns=["key", "kind", "field", "pos",
                                                              "value", "score", "expire_at"])
                            out["db"] = int(db)
                            out["pos"] = out["pos"].astype("Int64")
                            yield out[[f.name for f in ELEMENT_SCHEMA.fields]]
        finally:
            for client in clients.values():
                client.close()

    return keys.mapInPandas(fetch, ELEMENT_SCHEMA).select(*ELEMENT_COLUMNS)


def export_commands(elements: DataFrame) -> DataFrame:
    """The commands an export sends, as a table: per key a ``del`` (step 0),
    one write per element (list items at step pos + 1, in order; other kinds
    at step 1) and an ``expireat`` for keys with an expiry (last step).
    Computed with column expressions only, so it can be inspected, stored or
    compared before anything is published."""
    e = elements.select(*ELEMENT_COLUMNS)
    op = (F.when(F.col("kind") == "string", F.lit("set"))
           .when(F.col("kind") == "hash", F.lit("hset"))
           .when(F.col("kind") == "list", F.lit("rpush"))
           .when(F.col("kind") == "set", F.lit("sadd"))
           .when(F.col("kind") == "zset", F.lit("zadd")))
    sent = e.where((F.col("kind") != "zset") | F.col("score").isNotNull())
    writes = sent.select("db", "key", F.when(F.col("kind") == "list", F.col("pos") + 1)
                      .otherwise(F.lit(1)).cast("long").alias("step"), op.alias("op"),
                      "field", "value", "score")
    keys = e.groupBy("db", "key").agg(F.max("pos").alias("_last"),
                                      F.max(F.unix_timestamp("expire_at")).alias("_exp"))
    dels = keys.select("db", "key", F.lit(0).cast("long").alias("step"), F.lit("del").alias("op"),
                       F.lit(None).cast("string").alias("field"),
                       F.lit(None).cast("string").alias("value"),
                       F.lit(None).cast("double").alias("score"))
    expiry = keys.where(F.col("_exp").isNotNull()).select(
        "db", "key", (F.coalesce("_last", F.lit(0)) + 2).cast("long").alias("step"),
        F.lit("expireat").alias("op"), F.lit(None).cast("string").alias("field"),
        F.col("_exp").cast("string").alias("value"), F.lit(None).cast("double").alias("score"))
    return dels.unionByName(writes).unionByName(expiry)


def _command(row) -> tuple | None:
    """The write of one element; a sorted-set member without a score has none
    and is left out."""
    if row.kind == "string":
        return ("set", row.db, row.key, row.value)
    if row.kind == "hash":
        return ("hset", row.db, row.key, row.field, row.value)
    if row.kind == "list":
        return ("rpush", row.db, row.key, row.value)
    if row.kind == "set":
        return ("sadd", row.db, row.key, row.field)
    return ("zadd", row.db, row.key, row.field, row.score) if row.score is not None else None


def store_export(elements: DataFrame, endpoint_of: Callable[[int, str], str],
                 make_client: Callable, partitions: int | None = None) -> None:
    """Publish element rows: each key is cleared, written (lists in order)
    and given its expiry, all from one task, in pipelined chunks."""
    n = partitions or int(elements.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (elements.select(*ELEMENT_COLUMNS)
            .withColumn("expire_s", F.unix_timestamp("expire_at"))
            .repartition(n, "db", "key")
            .sortWithinPartitions("db", "key", "pos"))

    def publish(it) -> None:
        clients = {}
        pending: dict[str, list] = {}
        current = None

        def flush(endpoint, force=False):
            cmds = pending.get(endpoint, [])
            if cmds and (force or len(cmds) >= CHUNK):
                client = clients.get(endpoint) or clients.setdefault(endpoint,
                                                                     make_client(endpoint))
                client.send(cmds)
                pending[endpoint] = []

        try:
            last = None
            for row in it:
                endpoint = endpoint_of(row.db, row.key)
                if (row.db, row.key) != current:
                    if last is not None and last.expire_s is not None:
                        pending.setdefault(endpoint_of(last.db, last.key), []).append(
                            ("expireat", last.db, last.key, int(last.expire_s)))
                    current = (row.db, row.key)
                    pending.setdefault(endpoint, []).append(("del", row.db, row.key))
                command = _command(row)
                if command:
                    pending[endpoint].append(command)
                last = row
                flush(endpoint)
            if last is not None and last.expire_s is not None:
                pending.setdefault(endpoint_of(last.db, last.key), []).append(
                    ("expireat", last.db, last.key, int(last.expire_s)))
            for endpoint in list(pending):
                flush(endpoint, force=True)
        finally:
            for client in clients.values():
                client.close()

    rows.foreachPartition(publish)
