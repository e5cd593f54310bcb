"""Hash slots of live keys, slot-range slices and routing to shards.

Every function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keycube.functions.slots import SLOT_COUNT, key_slot
from keycube.plans import tables
from keycube.plans.keyspace_reads import snapshot

MIGRATION_SLICE = (0, 1024)


def slots_of_keys(live: DataFrame) -> DataFrame:
    """One row per distinct key text (over all databases) with its slot."""
    return live.select("key").distinct().select("key", key_slot("key").alias("slot"))


def assign_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct live key with its cluster hash slot."""
    return slots_of_keys(snapshot(spark, tables_dir))


def keys_in_slot_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the slot slice 0..1024, e.g. for a staged migration."""
    lo, hi = MIGRATION_SLICE
    return assign_slots(spark, tables_dir).where(F.col("slot").between(lo, hi))


def slot_owners(slot_ranges: DataFrame, role: str = "primary") -> DataFrame:
    """One row per slot with the shard owning it. A slot map has at most
    16384 rows by construction, which bounds its broadcast."""
    ranges = slot_ranges.where(F.col("role") == role)
    return (ranges.select("shard", F.explode(F.sequence("slot_lo", "slot_hi")).alias("slot"))
            .where(F.col("slot").between(0, SLOT_COUNT - 1)))


def route_keys(key_slots: DataFrame, slot_ranges: DataFrame) -> DataFrame:
    """Keys per primary shard (shards without keys included) and its number
    of ranges. Keys are first counted per slot, which leaves at most 16384
    rows; only those meet the slot map, in an equi-join on slot."""
    per_slot = key_slots.groupBy("slot").agg(F.count(F.lit(1)).alias("_keys"))
    owners = slot_owners(slot_ranges)
    per_shard = (per_slot.join(F.broadcast(owners), "slot")
                 .groupBy("shard").agg(F.sum("_keys").alias("keys")))
    ranges = (slot_ranges.where(F.col("role") == "primary")
              .groupBy("shard").agg(F.count(F.lit(1)).alias("ranges")))
    return (ranges.join(per_shard, "shard", "left")
            .select("shard", F.coalesce("keys", F.lit(0)).cast("long").alias("keys"),
                    "ranges"))


def route_to_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load per primary shard: keys routed to it and the ranges it owns."""
    return route_keys(assign_slots(spark, tables_dir),
                      tables.table(spark, tables_dir, "cluster_slots"))
