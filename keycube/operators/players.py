"""The player table: player hashes exposed as a typed SQL table.

Each hash ``player:<name>`` in the player database becomes one row
``(key, name, score)``; ``score`` is an int only when the text is ASCII
digits with an optional leading minus and fits an int.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAYER_DB = 3
PLAYER_PREFIX = "player:"
INT_TEXT = r"\A-?[0-9]+\z"


def player_rows(elements: DataFrame, db: int = PLAYER_DB,
                prefix: str = PLAYER_PREFIX) -> DataFrame:
    """One row per player hash: the ``name`` and ``score`` fields pivoted
    into columns by conditional aggregation (other fields are ignored)."""
    hashes = elements.where((F.col("kind") == "hash") & (F.col("db") == db)
                            & F.col("key").startswith(prefix))
    wide = hashes.groupBy("key").agg(
        F.max(F.when(F.col("field") == "name", F.col("value"))).alias("name"),
        F.max(F.when(F.col("field") == "score", F.col("value"))).alias("_score"))
    score = F.when(F.col("_score").rlike(INT_TEXT), F.col("_score").try_cast("int"))
    return wide.select("key", "name", score.alias("score"))


def register_players(elements: DataFrame, view: str = "players") -> DataFrame:
    """Register the player table under ``view`` and return it, read by SQL."""
    player_rows(elements).createOrReplaceTempView(view)
    return elements.sparkSession.sql(f"SELECT key, name, score FROM {view}")


def player_hash_rows(players: DataFrame, db: int = PLAYER_DB,
                     prefix: str = PLAYER_PREFIX) -> DataFrame:
    """Rows ``(name, score)`` as hash field writes: ``player:<name>`` gets
    fields ``name`` and ``score`` (decimal text)."""
    return players.select(
        F.lit(db).cast("int").alias("db"),
        F.concat(F.lit(prefix), F.col("name")).alias("key"),
        F.explode(F.array(
            F.struct(F.lit("name").alias("field"), F.col("name").alias("value")),
            F.struct(F.lit("score").alias("field"),
                     F.col("score").cast("string").alias("value")))).alias("_f")
    ).select("db", "key", "_f.field", "_f.value")


def merge_hash_fields(elements: DataFrame, writes: DataFrame) -> DataFrame:
    """Set hash fields, keeping the others: write rows replace the elements
    they name and add the rest. Applying the same writes twice changes
    nothing. Writes aimed at keys of another kind are left out."""
    other_kind = (elements.where(F.col("kind") != "hash").select("db", "key").distinct())
    writes = writes.join(other_kind, ["db", "key"], "left_anti")
    key_expiry = (elements.where(F.col("kind") == "hash")
                  .groupBy("db", "key").agg(F.max("expire_at").alias("expire_at")))
    new_rows = (writes.dropDuplicates(["db", "key", "field"])
                .join(key_expiry, ["db", "key"], "left")
                .select("db", "key", F.lit("hash").alias("kind"), "field",
                        F.lit(None).cast("long").alias("pos"), "value",
                        F.lit(None).cast("double").alias("score"), "expire_at"))
    kept = elements.join(new_rows.select("db", "key", "field"), ["db", "key", "field"],
                         "left_anti")
    return kept.unionByName(new_rows)
