"""Spread records evenly over shards through fixed virtual slots.

Every record hashes to one of ``SLOTS`` virtual slots; only slots are assigned
to shards. The slot map is a small versioned table: a first version deals the
slots out by the bytes they hold, and rebalancing writes a new version that
moves as few slots as it can. Earlier versions stay readable, so a reader can
finish on the map it started with.

Nothing here grows on the driver: it sees one row per slot. Records with equal
ids but different texts hash apart, so one frequent id cannot fill a slot.

Defined results: a null text has no bytes, each record weighs one byte more
than its text, null ids are hashed like any other value, and an empty table
gives an empty result with a valid map.
"""

from __future__ import annotations

import heapq
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SLOTS = 8192
MAP_SCHEMA = "virtual_slot int, shard int"


def virtual_slot(*cols: str, slots: int = SLOTS) -> Column:
    """The fixed slot of a record, from the columns that identify it."""
    return F.pmod(F.xxhash64(*cols), F.lit(slots)).cast("int")


def deal_slots(slot_bytes: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """A first slot map: heaviest slots first, each to the lightest shard."""
    load = [(0, shard) for shard in range(shards)]
    assigned = {}
    for slot in sorted(range(slots), key=lambda s: (-slot_bytes.get(s, 0), s)):
        size, shard = heapq.heappop(load)
        assigned[slot] = shard
        heapq.heappush(load, (size + slot_bytes.get(slot, 0), shard))
    return assigned


def rebalance(assigned: dict[int, int], slot_bytes: dict[int, int], shards: int) -> dict[int, int]:
    """An edited map for ``shards`` shards: slots of removed shards go to the
    lightest ones, then slots move from the heaviest to the lightest shard as
    long as a move narrows the gap between the two."""
    edited = {slot: shard for slot, shard in assigned.items() if shard < shards}
    load = dict.fromkeys(range(shards), 0)
    held: dict[int, list[tuple[int, int]]] = {shard: [] for shard in range(shards)}
    for slot, shard in edited.items():
        load[shard] += slot_bytes.get(slot, 0)
        held[shard].append((slot_bytes.get(slot, 0), slot))

    def place(slot: int, shard: int) -> None:
        edited[slot] = shard
        load[shard] += slot_bytes.get(slot, 0)
        held[shard].append((slot_bytes.get(slot, 0), slot))

    for slot in sorted(set(assigned) - set(edited), key=lambda s: (-slot_bytes.get(s, 0), s)):
        place(slot, min(load, key=lambda s: (load[s], s)))
    while True:
        full, free = max(load, key=load.get), min(load, key=load.get)
        gap = load[full] - load[free]
        movable = [(size, slot) for size, slot in held[full] if 0 < size < gap]
        if not movable:
            return edited
        size, slot = min(movable, key=lambda m: (abs(gap / 2 - m[0]), m[1]))
        held[full].remove((size, slot))
        load[full] -= size
        place(slot, free)


class SlotMap:
    """Versions of one slot map, each a small table in its own folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _path(self, version: int) -> str:
        return os.path.join(self.folder, f"version={version}")

    def write(self, version: int, assigned: dict[int, int]) -> None:
        """Store a new version; an existing one is never replaced."""
        rows = self.spark.createDataFrame(sorted(assigned.items()), MAP_SCHEMA)
        rows.coalesce(1).write.mode("error").parquet(self._path(version))

    def read(self, version: int) -> DataFrame:
        return self.spark.read.schema(MAP_SCHEMA).parquet(self._path(version))


def slot_sizes(records: DataFrame, size: str = "size") -> dict[int, int]:
    """Bytes per virtual slot: at most one row for each slot reaches the driver."""
    rows = records.groupBy("virtual_slot").agg(F.sum(size).alias("size")).collect()
    return {r["virtual_slot"]: r["size"] for r in rows}


def place_records(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """``records`` (with ``virtual_slot``) with their ``shard`` and gapless
    ``position`` in it. Positions continue from slot to slot of a shard, so no
    task orders more than one slot's records."""
    counts = records.groupBy("virtual_slot").agg(F.count("*").alias("n"))
    before = W.partitionBy("shard").orderBy("virtual_slot").rowsBetween(W.unboundedPreceding, -1)
    starts = slot_map.join(counts, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(W.partitionBy("virtual_slot").orderBy(*order)) - 1
    # One row per virtual slot: a fixed, small bound.
    return (records.withColumn("within", within).join(F.broadcast(starts), "virtual_slot")
            .withColumn("position", F.col("first") + F.col("within")).drop("first", "within"))
