"""Bring key-value store snapshots together: what several nodes answered, and
what changed between two snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keycube.functions.text import is_float_text
from keycube.sources.keyspace import ELEMENT_COLUMNS

KEY = ["db", "key"]


def answers_in_force(pages: DataFrame, replies: DataFrame, nodes: DataFrame) -> DataFrame:
    """The one reply that counts for each key that some node listed.

    A primary's reply counts before a replica's, which may lag behind, then the
    latest one; replies for keys that nobody listed (health probes) do not
    count. Only ids and times take part in the choice, so a large collection
    is shuffled once, with its reply."""
    listed = pages.select("db", F.explode("keys").alias("key")).distinct()
    roles = nodes.groupBy("node").agg(F.max(F.col("role") == "primary").alias("primary"))
    heads = replies.select(*KEY, "reply_id", "fetched_at", "node").join(roles, "node", "left")
    order = F.struct(F.coalesce("primary", F.lit(False)), "fetched_at", "reply_id")
    chosen = heads.groupBy(*KEY).agg(F.max_by("reply_id", order).alias("reply_id")).join(listed, KEY, "left_semi")
    return replies.join(chosen.select("reply_id"), "reply_id", "left_semi")


def reply_elements(replies: DataFrame) -> DataFrame:
    """The elements that replies hold, as an element table. A reply that found
    no key has none. Hashes and sorted sets answer with a flat list, in which
    fields or members take turns with values or scores."""
    found = replies.where((F.col("kind") != "none") & (F.col("ttl_s") != -2) & F.col("items").isNotNull())
    paired = F.col("kind").isin("hash", "zset")
    # Every item, or every second one with the item after it.
    places = F.sequence(F.lit(0), F.size("items") - 1, F.when(paired, 2).otherwise(1))
    items = F.transform(places, lambda i: F.struct(
        i.alias("i"), F.get("items", i).alias("item"), F.when(paired, F.get("items", i + 1)).alias("other")))
    expiry = F.when(F.col("ttl_s") >= 0, F.timestamp_micros(F.unix_micros("fetched_at") + F.col("ttl_s") * 1_000_000))
    rows = (found.where(F.size("items") > 0)
            .select(*KEY, "kind", expiry.alias("expire_at"), F.explode(items).alias("e")))
    kind = F.col("kind")
    return rows.select(
        *KEY, "kind", F.when(kind.isin("hash", "set", "zset"), F.col("e.item")).alias("field"),
        F.when(kind == "list", F.col("e.i")).cast("long").alias("pos"),
        F.when(kind == "hash", F.col("e.other")).when(kind.isin("string", "list"), F.col("e.item")).alias("value"),
        F.when(kind == "zset", F.col("e.other").try_cast("double")).alias("score"), "expire_at").select(*ELEMENT_COLUMNS)


def changed_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys whose kind, expiry or elements differ between two element tables
    without repeated rows: ``change`` is new, gone or changed. Strings that are
    both numbers are compared as such.

    Equal elements of both sides meet in one group, so even the largest
    collection is compared by many tasks; only differences are counted by key."""
    number = (F.col("kind") == "string") & is_float_text("value")

    def side(elements: DataFrame, name: str) -> DataFrame:
        return elements.select(
            *KEY, "kind", "expire_at", "field", "pos", F.when(~number, F.col("value")).alias("text"),
            F.when(number, F.col("value").try_cast("double")).alias("number"), "score",
            F.lit(int(name == "before")).alias("b"), F.lit(int(name == "after")).alias("a"))

    both = side(before, "before").unionByName(side(after, "after"))
    elements = both.groupBy(*KEY, "kind", "expire_at", "field", "pos", "text", "number", "score").agg(
        F.sum("b").alias("b"), F.sum("a").alias("a"))
    keys = elements.groupBy(*KEY).agg(F.sum("b").alias("elements_before"), F.sum("a").alias("elements_after"),
                                      F.max(F.col("b") != F.col("a")).alias("differs"))
    change = (F.when(F.col("elements_before") == 0, "new").when(F.col("elements_after") == 0, "gone").otherwise("changed"))
    return keys.where("differs").select(*KEY, change.alias("change"), "elements_before", "elements_after")
