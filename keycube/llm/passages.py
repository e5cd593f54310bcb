"""Remove passages that an earlier document already holds.

A passage is ``window`` or more consecutive words; a word goes if it lies in a
window whose exact words also start in a document with a smaller id. What
counts is the input, not what removal leaves.

**Fixed-block anchors.** Every document is indexed by its blocks: runs of
``window // 2`` words that start at multiples of that length. Any window
contains a whole block of the document it is copied from, so probing the index
with every rolling run of a document's words misses no copy, although only one
run in ``window // 2`` is indexed.

**Extension.** Hits only say where a copy may lie. Around each hit all full
windows are compared by 64-bit codes, and matching windows that touch join
into maximal repeats. Documents without hits skip this step.

Defined results: a null text has no words; rows without an id are kept whole
and are no source for others; rows that share an id count as one document.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keycube.llm.codes import bucket_count, held_earlier, window_codes, word_codes
from keycube.llm.staging import free_names, stage

REPEATS_TYPE = "struct<n_words:bigint,spans:array<struct<start:bigint,stop:bigint>>>"
_REPEATS_ARROW = pa.struct([
    ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def text_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, unchanged."""
    return text.encode().split() if text else []


def runs(covered: np.ndarray) -> list[tuple[int, int]]:
    """Half-open spans of the true positions."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def covering(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a window of ``width`` at a marked start."""
    depth = np.zeros(n + 1, np.int64)
    at = np.flatnonzero(starts)
    np.add.at(depth, at, 1)
    np.add.at(depth, at + width, -1)
    return np.cumsum(depth[:n]) > 0


def repeated_spans(words: list[bytes], copies: list[int] | None, window: int) -> list[dict]:
    """The spans of ``words`` whose windows have their codes among ``copies``."""
    if not copies:
        return []
    windows = window_codes(word_codes(words), window)
    found = runs(covering(np.isin(windows, np.array(copies, np.int64).view(np.uint64)), window, len(words)))
    return [{"start": a, "stop": b} for a, b in found]


def with_copies(docs: DataFrame, window: int, id_col: str, text: str) -> tuple[DataFrame, str]:
    """``docs`` with a further column, whose name comes second: the codes of
    the windows that repeat an earlier document, null if there are none."""
    block, buckets = window // 2, bucket_count(docs, text)
    low_bits = np.uint64((1 << 32) - 1)
    shift = np.uint64(64 - (buckets.bit_length() - 1))

    def blocks_and_runs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        rolling = window_codes(word_codes(text_words(text)), block)
        return rolling[::block], rolling

    def near_hits(text: str, hits: list[int]) -> tuple[np.ndarray, np.ndarray]:
        codes = word_codes(text_words(text))
        rolling = window_codes(codes, block)
        sent = (rolling & low_bits) | (rolling >> shift) << np.uint64(32)
        hit = np.isin(sent, np.array(hits, np.int64).view(np.uint64))
        windows = window_codes(codes, window)
        before = np.append(0, np.cumsum(hit))
        inside = before[window - block + 1:][:len(windows)] > before[:len(windows)]
        return windows[inside], windows[inside]

    id_type = docs.schema[id_col].dataType
    hits, copies = free_names(docs, "block_hits", "window_hits")
    found = held_earlier(docs.select(id_col, text), blocks_and_runs, buckets, np.uint32)
    by_doc = found.groupBy(F.col("doc").cast(id_type).alias(id_col)).agg(F.collect_set("code").alias(hits))
    marked = stage(docs.join(by_doc, id_col, "left").select(*docs.columns, hits), "passage_hits")
    suspects = marked.where(F.col(hits).isNotNull())
    found = held_earlier(suspects.select(id_col, text, hits), near_hits, buckets).where("first < doc")
    by_doc = found.groupBy(F.col("doc").cast(id_type).alias(id_col)).agg(F.collect_set("code").alias(copies))
    clean = marked.where(F.col(hits).isNull()).withColumn(copies, F.lit(None).cast("array<bigint>"))
    return clean.unionByName(suspects.join(by_doc, id_col, "left")).select(*docs.columns, copies), copies


def repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text: str = "text",
                      into: str = "repeats") -> DataFrame:
    """``docs`` with a column ``into``: the number of words and the word spans
    that repeat an earlier document."""

    @F.arrow_udf(REPEATS_TYPE)
    def extend(texts: pa.Array, copies: pa.Array) -> pa.Array:
        found = []
        for words, codes in zip((text_words(t.as_py()) for t in texts), copies):
            found.append({"n_words": len(words), "spans": repeated_spans(words, codes.as_py(), window)})
        return pa.array(found, _REPEATS_ARROW)

    both, copies = with_copies(docs, window, id_col, text)
    return both.select(*docs.columns, extend.asNondeterministic()(text, copies).alias(into))


def kept_words(text: str, spans: Column) -> Column:
    """The words outside ``spans``, joined by single spaces."""

    @F.arrow_udf("string")
    def join(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, cut in zip(texts, spans):
            words = text_words(text.as_py())
            for span in reversed(cut.as_py()):
                del words[span["start"]:span["stop"]]
            out.append(b" ".join(words).decode())
        return pa.array(out, pa.string())

    return join(text, spans)


def without_spans(text: str | None, spans: list[dict]) -> str | None:
    """The text without the words in ``spans`` and the white space after them."""
    if not spans:
        return text
    data = text.encode()
    starts = [m.start() for m in _WORD.finditer(data)] + [len(data)]
    kept, last = [], 0
    for span in spans:
        kept.append(data[last:starts[span["start"]]])
        last = starts[span["stop"]]
    return b"".join([*kept, data[last:]]).decode()


def drop_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the repeated passages cut out of their texts.

    Passages are found and cut in one function: of two, one fed by the other,
    each would keep a Python process and its memory beside every task."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, copies: pa.Array) -> pa.Array:
        out = []
        for text, codes in zip((t.as_py() for t in texts), copies):
            out.append(without_spans(text, repeated_spans(text_words(text), codes.as_py(), window)) if codes.is_valid else text)
        return pa.array(out, pa.string())

    both, copies = with_copies(docs, window, id_col, text)
    return both.withColumn(text, cut.asNondeterministic()(text, copies)).select(*docs.columns)
