"""The training-text operators applied to the standard tables.

Each function takes ``(spark, tables_dir)``, runs one operator over the whole
table and returns digests (checksums, counts, ids) of what it did.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keycube.llm import (contamination, divergence, language, looping, neighbours, packing, passages, quality, repeats,
                         sharding, simhash, toxicity, whitening)
from keycube.plans.tables import table
from keycube.session import new_run_dir


# Documents of one remainder are held out from training, to measure the models.
HELD_OUT_TOXICITY, HELD_OUT_QUALITY, HELD_OUT_LANGUAGE = (3, 1), (5, 0), (4, 2)
SHARDS = 8


def held_out(fold: tuple[int, int]) -> Column:
    """Whether a document belongs to the (divisor, remainder) kept from training."""
    divisor, remainder = fold
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor == remainder, F.lit(False))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document; 0.7 and more counts as toxic."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").where(~held_out(HELD_OUT_TOXICITY))
    scored = docs.select("doc_id", held_out(HELD_OUT_TOXICITY).alias("held_out"),
                         toxicity.toxicity(toxicity.fit(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document; 0.3 and more counts as good."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").where(~held_out(HELD_OUT_QUALITY))
    scored = docs.select("doc_id", held_out(HELD_OUT_QUALITY).alias("held_out"),
                         quality.quality(quality.fit(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    net = language.fit(docs.where(~held_out(HELD_OUT_LANGUAGE)))
    found = docs.select("doc_id", held_out(HELD_OUT_LANGUAGE).alias("held_out"), language.language(net).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents dealt to shards of nearly equal size, and their place there."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    docs = docs.withColumn("virtual_slot", sharding.virtual_slot("doc_id", "text_crc32"))
    versions = sharding.SlotMap(spark, new_run_dir(spark, "shard_map"))
    versions.write(1, sharding.deal_slots(sharding.slot_sizes(docs), SHARDS))
    placed = sharding.place_records(docs, versions.read(1), ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                         "virtual_slot")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items."""
    found = contamination.find_passages(
        table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("passages.spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id", "passages.n_words", n_hit.alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = passages.repeated_passages(docs)
    n_removed = F.aggregate("repeats.spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", "repeats.n_words", n_removed.alias("n_removed"),
                        F.sha2(passages.kept_words("text", F.col("repeats.spans")), 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed_documents(table(spark, tables_dir, "documents"), tokenizer_file, with_ids=False).drop("ids")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    found = neighbours.nearest_neighbours(table(spark, tables_dir, "embeddings"), lambda i: i % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document occurs elsewhere in strings of 400 bytes."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = repeats.repeated_strings(docs)
    n_removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        n_removed.alias("n_removed"), F.size("repeats").cast("long").alias("n_spans"),
                        F.sha2(repeats.kept_bytes("text", "repeats"), 256).alias("kept_sha256"))


def looping_documents(docs: DataFrame) -> DataFrame:
    """The runs of each document that repeat one passage, the most repetitive
    one in detail, and its text with each run cut to a single period."""
    found = looping.find_loops(docs.select("doc_id", "text"))
    runs = F.col("loops.runs")

    def more_repetitive(best: Column, run: Column) -> Column:
        ahead = run["length"] * best["period"] > best["length"] * run["period"]  # fractions, compared exactly
        return F.when(best.isNull() | ahead, run).otherwise(best)

    best = F.aggregate(runs, F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), more_repetitive)
    line = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.select("doc_id", F.size(runs).cast("long").alias("n_runs"), best.alias("best"),
                         F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
                         F.sha2("loops.collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))


def whitened_vectors(vectors: DataFrame) -> DataFrame:
    """The whitened components of vectors of whole numbers in ``embedding``,
    one row each, with how far the vector lies from the mean and how good the
    whitening is."""
    found, model, error = whitening.whitened(vectors.select("vec_id", "embedding"))
    n, sums = F.lit(model.n).cast("long"), F.lit([int(s) for s in model.sums]).cast("array<bigint>")
    apart = F.zip_with("embedding", sums, lambda x, s: (n * x - s) * (n * x - s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, square: total + square)
    shares = F.lit((model.variances / model.total_variance).tolist()).cast("array<double>")
    one_each = found.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("i", "whitened"))
    return one_each.select("vec_id", (F.col("i") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                           F.get(shares, F.col("i")).alias("explained"), F.lit(error).alias("identity_error"))


def usual_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules: enough words, little repetition,
    and letters and words as their language is usually written."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    judged = divergence.judge(docs, divergence.references(docs)).select("doc_id", "quality.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("usual")).alias("kept"),
                         "class_distance", "word_distance")
