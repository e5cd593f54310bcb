"""Tokens and word counts over document text, and their collection forms.

A token is a maximal run of ASCII letters, digits and underscore; case is
kept and any other character (non-ASCII letters included) separates tokens.
Tokenising is a JVM-side split and ``posexplode``, so whole texts of any
length are processed inside the scan stage with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keycube.operators.ranking import value_bucket

SEPARATORS = "[^A-Za-z0-9_]+"
TOKEN = "[A-Za-z0-9_]+"


def _edge(c: Column, first: bool) -> Column:
    """1 when the text starts (or ends) with a separator, which leaves one
    empty piece at that end of the split."""
    ch = F.substring(c, 1, 1) if first else F.substring(c, -1, 1)
    return F.when(ch.rlike(SEPARATORS), 1).otherwise(0)


def tokens(documents: DataFrame, text: str = "text", doc: str = "doc_id",
           carry: list[str] | None = None) -> DataFrame:
    """One row per token: ``doc_id``, ``idx`` (0-based within the text) and
    ``word`` (plus ``carry`` columns). Only the first and last pieces of the
    split can be empty; positions are shifted past a leading empty piece."""
    carry = carry or []
    lead = _edge(F.col(text), True)
    return (documents.select(F.col(doc).alias("doc_id"), *carry, lead.alias("_lead"),
                             F.posexplode(F.split(F.col(text), SEPARATORS)).alias("_i", "word"))
            .where(F.col("word") != "")
            .select("doc_id", *carry, (F.col("_i") - F.col("_lead")).cast("long").alias("idx"),
                    "word"))


def token_count(text: Column) -> Column:
    """Number of tokens of a text (maximal word-character runs), counted
    without materialising them."""
    return F.coalesce(F.regexp_count(text, F.lit(TOKEN)), F.lit(0)).cast("long")


def word_counts(toks: DataFrame) -> DataFrame:
    """Occurrences per distinct token (combined map-side before the shuffle)."""
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def per_doc_counts(toks: DataFrame) -> DataFrame:
    return toks.groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("count"))


def doc_offsets(documents: DataFrame, text: str = "text", doc: str = "doc_id") -> DataFrame:
    """Per document: the number of tokens in all documents with a smaller id.

    Token counts come from one projection over the documents. Running sums
    are taken inside doc-id ranges, and bucket subtotals (one
    row per bucket) get their own running sum, so no step orders every
    document in one task."""
    per_doc = documents.select(F.col(doc).alias("doc_id"), token_count(F.col(text)).alias("_n"))
    per_doc = per_doc.withColumn("_bucket", value_bucket(documents, doc))
    in_bucket = Window.partitionBy("_bucket").orderBy("doc_id")
    per_doc = per_doc.select(
        "doc_id", "_bucket", (F.sum("_n").over(in_bucket) - F.col("_n")).alias("_before_in_bucket"),
        F.sum("_n").over(Window.partitionBy("_bucket")).alias("_bn"))
    # Subtotals are read off the windowed rows, so both branches share one
    # exchange and the texts are counted once.
    buckets = per_doc.select("_bucket", "_bn").distinct()
    bucket_offsets = buckets.withColumn(
        "_bucket_before", F.sum("_bn").over(Window.orderBy("_bucket")) - F.col("_bn"))
    return (per_doc.join(bucket_offsets.select("_bucket", "_bucket_before"), "_bucket")
            .select("doc_id", (F.col("_bucket_before") + F.col("_before_in_bucket"))
                    .alias("offset")))


def global_positions(documents: DataFrame, text: str = "text", doc: str = "doc_id") -> DataFrame:
    """Every token numbered 0..n-1 in (doc_id, position) order. Offsets are
    joined to the documents (one row each) before tokenising, so tokens are
    never shuffled to meet their offset."""
    docs = documents.select(F.col(doc).alias("doc_id"), F.col(text).alias("text"))
    # Texts are put in order, and not their many tokens.
    with_offset = docs.join(doc_offsets(docs), "doc_id").sortWithinPartitions("offset")
    toks = tokens(with_offset, carry=["offset"])
    return toks.withColumn("pos", (F.col("offset") + F.col("idx")).cast("long")).drop("offset")


def word_count_elements(documents: DataFrame, db: int = 0, hash_key: str = "wc:hash",
                        zset_key: str = "wc:zset", set_key: str = "wc:set") -> DataFrame:
    """Word counts as four collection kinds, in element-table rows: a string
    per word (its count as text), a hash and a zset of counts, and a set of
    words."""
    counts = word_counts(tokens(documents))
    d = F.lit(db).cast("int")
    none_s, none_l, none_d = (F.lit(None).cast("string"), F.lit(None).cast("long"),
                              F.lit(None).cast("double"))
    none_t = F.lit(None).cast("timestamp")
    text = F.col("count").cast("string")
    strings = counts.select(d.alias("db"), F.col("word").alias("key"), F.lit("string").alias("kind"),
                            none_s.alias("field"), none_l.alias("pos"), text.alias("value"),
                            none_d.alias("score"), none_t.alias("expire_at"))
    hashes = counts.select(d.alias("db"), F.lit(hash_key).alias("key"), F.lit("hash").alias("kind"),
                           F.col("word").alias("field"), none_l.alias("pos"),
                           text.alias("value"), none_d.alias("score"), none_t.alias("expire_at"))
    zsets = counts.select(d.alias("db"), F.lit(zset_key).alias("key"), F.lit("zset").alias("kind"),
                          F.col("word").alias("field"), none_l.alias("pos"), none_s.alias("value"),
                          F.col("count").cast("double").alias("score"), none_t.alias("expire_at"))
    sets = counts.select(d.alias("db"), F.lit(set_key).alias("key"), F.lit("set").alias("kind"),
                         F.col("word").alias("field"), none_l.alias("pos"), none_s.alias("value"),
                         none_d.alias("score"), none_t.alias("expire_at"))
    return strings.unionByName(hashes).unionByName(zsets).unionByName(sets)


def token_list_elements(documents: DataFrame, db: int = 0, list_key: str = "wc:list") -> DataFrame:
    """A list holding every token in document order, in element-table rows
    that are in order within each task."""
    return global_positions(documents).select(
        F.lit(db).cast("int").alias("db"), F.lit(list_key).alias("key"), F.lit("list").alias("kind"),
        F.lit(None).cast("string").alias("field"), "pos", F.col("word").alias("value"),
        F.lit(None).cast("double").alias("score"), F.lit(None).cast("timestamp").alias("expire_at"))


def per_doc_zset_elements(toks: DataFrame, db: int = 2, prefix: str = "doc:") -> DataFrame:
    """One word-count zset per document, as element-table rows."""
    return per_doc_counts(toks).select(
        F.lit(db).cast("int").alias("db"),
        F.concat(F.lit(prefix), F.col("doc_id").cast("string")).alias("key"),
        F.lit("zset").alias("kind"), F.col("word").alias("field"),
        F.lit(None).cast("long").alias("pos"), F.lit(None).cast("string").alias("value"),
        F.col("count").cast("double").alias("score"), F.lit(None).cast("timestamp").alias("expire_at"))
