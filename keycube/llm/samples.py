"""Bounded text samples for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keycube.llm.staging import send_few_texts

# Longer texts give passages of this many characters in all, so a sample's size has a bound.
TEXT_CHARS = 100_000


def spread_passages(text: Column | str, key: Column | str, chars: int, passages: int = 8) -> Column:
    """The text; of one with more than ``chars`` characters, passages from all
    over it: one at a place chosen by the hash of ``key`` in each of
    ``passages`` equal stretches."""
    text = F.col(text) if isinstance(text, str) else text
    size, stretch = chars // passages, F.length(text) / passages
    place = lambda i: F.pmod(F.xxhash64(key, i), F.lit(1 << 20)) / (1 << 20)
    cut = lambda i: F.substring(text, F.floor(i * stretch + place(i) * (stretch - size)).cast("int") + 1, F.lit(size))
    several = F.concat_ws("\n", F.transform(F.sequence(F.lit(0), F.lit(passages - 1)), cut))
    return F.when(F.length(text) > chars, several).otherwise(text)


def sample_texts(docs: DataFrame, keys: DataFrame, rows: int, id_col: str = "doc_id", text: str = "text",
                 salt: int = 0, chars: int = TEXT_CHARS) -> list:
    """Texts ``t`` of at most ``rows`` ids of ``keys``, chosen by a hash of the
    id, with the other columns of ``keys``. An id with several texts or keys
    gives one, and a text of over ``chars`` characters passages from all over
    it. Only ids are ordered, and only chosen texts leave the scan."""
    send_few_texts(docs)
    others = [c for c in keys.columns if c != id_col]
    distinct = keys.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(*[F.min(c).alias(c) for c in others] or [F.count("*")])
    chosen = distinct.select(id_col, *others).orderBy(F.xxhash64(F.lit(salt), id_col), id_col).limit(rows)
    found = (docs.select(id_col, F.col(text).alias("t")).join(F.broadcast(chosen), id_col)
             .withColumn("t", spread_passages("t", id_col, chars)).groupBy(id_col, *others).agg(F.min("t").alias("t")))
    return sorted(found.collect(), key=lambda r: r[0])
