"""Word counts over ``documents`` and their round trip through the element
table. Every function takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keycube.operators import words as W
from keycube.plans import tables
from keycube.session import new_run_dir
from keycube.sources.keyspace import read_elements, write_elements, write_ordered


def _tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.tokens(tables.documents(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive token counts over all documents."""
    return W.word_counts(_tokens(spark, tables_dir))


def word_count_per_doc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One word-count zset per document, written to a new element table and
    read back."""
    path = os.path.join(new_run_dir(spark, "word_count_per_doc"), "elements")
    write_elements(W.per_doc_zset_elements(_tokens(spark, tables_dir)), path)
    return (read_elements(spark, path).where(F.col("kind") == "zset")
            .select("key", F.col("field").alias("member"), "score"))


def word_count_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts stored as all five collection kinds, then read back from
    the written element table."""
    path = os.path.join(new_run_dir(spark, "word_count_collections"), "elements")
    documents = tables.documents(spark, tables_dir)
    write_elements(W.word_count_elements(documents), path)
    write_ordered(W.token_list_elements(documents), path, "list")
    return read_elements(spark, path).select("kind", "key", "field", "pos", "value", "score")


# --- reference SQL ------------------------------------------------------------------

TOKENS_CTE = r"""parts AS (
  SELECT doc_id, string_split_regex(text, '[^A-Za-z0-9_]+') AS p FROM documents
), raw AS (
  SELECT doc_id, unnest(p) AS word, unnest(range(len(p))) AS i FROM parts
), tok AS (
  SELECT doc_id, i, word FROM raw WHERE word <> ''
)"""

WORD_COUNT_SQL = "WITH " + TOKENS_CTE + " SELECT word, count(*) AS count FROM tok GROUP BY word"

WORD_COUNT_PER_DOC_SQL = "WITH " + TOKENS_CTE + """
SELECT 'doc:' || CAST(doc_id AS VARCHAR) AS key, word AS member, CAST(count(*) AS DOUBLE) AS score
FROM tok GROUP BY ALL"""

WORD_COUNT_COLLECTIONS_SQL = "WITH " + TOKENS_CTE + """,
wc AS (SELECT word, count(*) AS n FROM tok GROUP BY word)
SELECT 'string' AS kind, word AS key, NULL AS field, CAST(NULL AS BIGINT) AS pos,
       CAST(n AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS score FROM wc
UNION ALL SELECT 'hash', 'wc:hash', word, NULL, CAST(n AS VARCHAR), NULL FROM wc
UNION ALL SELECT 'zset', 'wc:zset', word, NULL, NULL, CAST(n AS DOUBLE) FROM wc
UNION ALL SELECT 'set', 'wc:set', word, NULL, NULL, NULL FROM wc
UNION ALL SELECT 'list', 'wc:list', NULL, row_number() OVER (ORDER BY doc_id, i) - 1, word, NULL
FROM tok"""
