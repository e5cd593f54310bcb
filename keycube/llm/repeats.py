"""Remove byte strings that occur more than once anywhere in the corpus.

Every byte goes that lies in a string of ``length`` bytes which also starts
somewhere else, in another document or in the same one; overlaps count, and
strings are judged on the input.

**Sparse suffixes.** A suffix array over all positions of a large corpus would
be many times its size. Instead, each string of ``length`` bytes names one of
its positions as anchor: the start of its smallest-coded run of ``GRAM``
bytes. Equal strings choose equal anchors, and neighbouring strings mostly
share theirs, so about one position in 170 is kept, and only anchors whose run
occurs elsewhere go on, each with the text around it.

**Common-prefix interval tree.** Spark sorts the anchors of a run by the text
that follows, which is a suffix array; with the common prefixes of neighbours
it is scanned with a stack. Each interval that the stack closes is a group of
*all* occurrences of one common string, not just neighbours. Within a group,
the texts that precede the anchors are kept in order, which shows how the
group divides when it is extended to the left: where left extensions differ,
a repeat is maximal. From this every occurrence learns how far the repeats
through its anchor reach on either side.

A run with more than ``GROUP_ROWS`` occurrences is not held in one task: all
strings through its anchors are compared by code instead, in buckets.

Defined results: a null text is empty; ids are only carried along, so rows
that share one, or have none, are separate documents.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keycube.llm.codes import bucket_count, held_earlier, window_codes
from keycube.llm.staging import free_names, stage

GRAM = 64
GROUP_ROWS = 4_000
COMMON_ROWS = 1_000
MARKED_PARTS = 64
# Bytes of a text looked at in one step.
SEGMENT = 1 << 22

_CONTEXT = "code long, text_key long, before binary, after binary, places array<bigint>"


def anchor_of_each(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every string of ``length`` bytes, by its start, and the
    code of the run at every position."""
    runs = window_codes(data.astype(np.uint64) + np.uint64(1), GRAM)
    # Smallest code first, then leftmost: the position fills the low bits.
    low, width = np.uint64(2 * SEGMENT - 1), length - GRAM + 1
    least, size = (runs & ~low) | np.arange(len(runs), dtype=np.uint64), 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    n = len(runs) - width + 1
    return (np.minimum(least[:n], least[width - size:][:n]) & low).astype(np.int64), runs


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor positions of all strings of ``length`` bytes, and their codes."""
    found, codes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for first in range(0, len(data) - length + 1, SEGMENT):
        chosen, runs = anchor_of_each(np.frombuffer(data, np.uint8)[first:first + SEGMENT + length - 1], length)
        chosen = np.unique(chosen)
        found.append(chosen + first)
        codes.append(runs[chosen])
    at, once = np.unique(np.concatenate(found), return_index=True)
    return at, np.concatenate(codes)[once]


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def repeat_reach(before: list[bytes], after: list[bytes], length: int) -> list[tuple[int, int]]:
    """How many bytes before and after each anchor lie in repeats of at least
    ``length`` bytes through it. The texts ``after`` must be in order."""
    n = len(after)
    left = [b[::-1] for b in before]
    by_left = sorted(range(n), key=left.__getitem__)
    rank = [0] * n
    for r, i in enumerate(by_left):
        rank[i] = r
    reach = [[0, 0] for _ in range(n)]

    def extend(r: int, s: int, right: int) -> None:
        """Two occurrences, by rank, share ``right`` bytes from the anchor on."""
        i, j = by_left[r], by_left[s]
        shared = common_prefix(left[i], left[j])
        if shared + right >= length:
            for k in (i, j):
                reach[k] = [max(reach[k][0], shared), max(reach[k][1], right)]

    stack: list[tuple[int, list[int]]] = []
    for i in range(n):
        group = [rank[i]]
        following = common_prefix(after[i], after[i + 1]) if i + 1 < n else -1
        while stack and stack[-1][0] >= following:
            right, other = stack.pop()
            if len(other) < len(group):
                group, other = other, group
            for r in group:  # the smaller group joins the larger one
                at = bisect(other, r)
                if at:
                    extend(other[at - 1], r, right)
                if at < len(other):
                    extend(r, other[at], right)
                other.insert(at, r)
            group = other
        stack.append((following, group))
    return [tuple(r) for r in reach]


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching half-open spans joined."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(stops[order])
    new = np.append(True, starts[1:] > ends[:-1])[:len(starts)]
    return starts[new], ends[np.append(new[1:], True)[:len(starts)]]


_SPANS = ["text_key", "starts", "stops"]


def _spans(rows: list[tuple[int, np.ndarray, tuple[int, int]]]) -> pa.RecordBatch:
    """Spans from (text, anchor places, reach) for anchors that have a reach."""
    kept = [(key, *merged(at - reach[0], at + reach[1])) for key, at, reach in rows if reach[1]]
    keys, starts, stops = zip(*kept) if kept else ((), (), ())
    lists = pa.list_(pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(starts, lists), pa.array(stops, lists)], _SPANS)


def _group_reach(length: int):
    """Walk the interval tree of each run in a stream sorted by (run, after)."""

    def finish(rows: list[tuple]) -> pa.RecordBatch:
        # Equal surroundings are one suffix; it repeats if it has two places.
        distinct: dict[tuple[bytes, bytes], list] = {}
        for key, before, after, places in rows:
            distinct.setdefault((before, after), []).append((key, np.array(places, np.int64)))
        texts = sorted(distinct, key=lambda t: t[1])
        reach = repeat_reach([b for b, _ in texts], [a for _, a in texts], length) if len(texts) > 1 else [(0, 0)]
        out = []
        for (before, after), r in zip(texts, reach):
            held = distinct[before, after]
            if len(before) + len(after) >= length and sum(len(at) for _, at in held) > 1:
                r = (len(before), len(after))
            out += [(key, at, r) for key, at in held]
        return _spans(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            for code, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if code != current:
                    if rows:
                        yield finish(rows)
                    current, rows = code, []
                rows.append(tuple(row))
        if rows:
            yield finish(rows)

    return run


def _crowded_reach(contexts: DataFrame, length: int, buckets: int, common: int) -> DataFrame:
    """The same for runs with too many occurrences for one task: strings
    through an anchor are looked up by code. Those with over ``common``
    occurrences are few and known to every task, so that the rows sent do not
    grow with how often a string occurs."""

    def strings(before: bytes, after: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Starts and codes of the strings that have this very anchor."""
        data = np.frombuffer(before + after, np.uint8)
        if len(data) < length:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        starts = np.flatnonzero(anchor_of_each(data, length)[0] == len(before))
        return starts, window_codes(data.astype(np.uint64) + np.uint64(1), length)[starts]

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, before, after, places, codes in zip(*(c.to_pylist() for c in batch.columns)):
                starts, own = strings(before, after)
                again = np.isin(own, np.array(codes or [], np.int64).view(np.uint64)) | np.isin(own, everywhere)
                at = starts[again | (len(places) > 1)]
                r = (len(before) - int(at[0]), int(at[-1]) + length - len(before)) if len(at) else (0, 0)
                out.append((key, np.array(places, np.int64), r))
            yield _spans(out)

    contexts = stage(contexts.withColumn("row", F.xxhash64("text_key", F.element_at("places", 1))), "crowded_anchors")
    found = stage(held_earlier(contexts.select("row", "before", "after"), lambda b, a: (strings(b, a)[1],) * 2, buckets, common=common),
                  "crowded_strings")
    everywhere = np.array([r.code for r in found.where("doc is null").select("code").collect()], np.int64).view(np.uint64)
    codes = found.where("doc is not null").groupBy(F.col("doc").alias("row")).agg(F.collect_set("code").alias("codes"))
    return (contexts.join(codes, "row", "left").select("text_key", "before", "after", "places", "codes")
            .mapInArrow(reach, "text_key long, starts array<bigint>, stops array<bigint>"))


def repeated_strings(docs: DataFrame, length: int = 400, text: str = "text", into: str = "repeats",
                     group_rows: int = GROUP_ROWS) -> DataFrame:
    """``docs`` with a column ``into``: the byte spans of the UTF-8 text to remove."""
    buckets = bucket_count(docs, text)
    key, spans = free_names(docs, "text_key", "text_spans")
    texts = docs.where(F.octet_length(text) >= length).select(F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))

    def anchor_codes(text: str) -> tuple[np.ndarray, np.ndarray]:
        return (anchors(text.encode(), length)[1],) * 2

    shared = stage(held_earlier(texts, anchor_codes, buckets).select("doc", "code").distinct(), "shared_anchors")
    by_text = shared.groupBy(F.col("doc").alias("text_key")).agg(F.collect_set("code").alias("codes"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text_key, text, codes in zip(*batch.columns):
                data = text.as_py().encode()
                at, own = anchors(data, length)
                _, which, counts = np.unique(own, return_inverse=True, return_counts=True)
                wanted = np.isin(own, np.array(codes.as_py() or [], np.int64).view(np.uint64)) | (counts[which] > 1)
                around: dict[tuple, list[int]] = {}
                for a, code in zip(at[wanted].tolist(), own[wanted].view(np.int64).tolist()):
                    before, after = data[max(0, a - length + GRAM):a], data[a:a + length]
                    around.setdefault((code, before, after), []).append(a)
                rows += [(code, text_key.as_py(), before, after, places) for (code, before, after), places in around.items()]
                if len(rows) >= 2000:
                    yield _contexts(rows)
                    rows = []
            yield _contexts(rows)

    # One row per distinct text; a text with copies repeats as a whole.
    single = texts.groupBy("text_key").agg(F.first("text").alias("text"))
    around = stage(single.join(by_text, "text_key", "left").select("text_key", "text", "codes")
                   .mapInArrow(surroundings, _CONTEXT), "anchor_surroundings")
    # Counted by surroundings, since a single text can hold a run very often.
    # A run with a third of all occurrences is marked by many tasks.
    part = F.pmod(F.xxhash64("text_key", F.element_at("places", 1)), F.lit(MARKED_PARTS)).cast("int")
    crowded = (around.groupBy("code").count().where(F.col("count") > group_rows)
               .select("code", F.explode(F.sequence(F.lit(0), F.lit(MARKED_PARTS - 1))).alias("part")))
    around = around.withColumn("part", part)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = (around.join(crowded, ["code", "part"], "left_anti").select("code", "text_key", "before", "after", "places")
               .repartition(partitions, "code").sortWithinPartitions("code", "after")
               .mapInArrow(_group_reach(length), "text_key long, starts array<bigint>, stops array<bigint>"))
    copied = (texts.select("text_key", F.octet_length("text").cast("long").alias("n")).groupBy("text_key")
              .agg(F.count("*").alias("copies"), F.max("n").alias("n")).where("copies > 1")
              .select("text_key", F.array(F.lit(0).cast("long")).alias("starts"), F.array("n").alias("stops")))
    crowd = _crowded_reach(around.join(crowded, ["code", "part"], "left_semi").drop("part"), length, buckets, min(COMMON_ROWS, group_rows))
    found = grouped.unionByName(crowd).unionByName(copied)
    joined = found.groupBy(F.col("text_key").alias(key)).agg(
        F.struct(F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("stops")).alias("stops")).alias(spans))

    @F.arrow_udf("array<struct<start:bigint,stop:bigint>>")
    def join_spans(column: pa.Array) -> pa.Array:
        out = []
        for value in column.to_pylist():
            starts, stops = merged(*(np.array(value[k], np.int64) for k in ("starts", "stops"))) if value else ((), ())
            out.append([{"start": int(a), "stop": int(b)} for a, b in zip(starts, stops)])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))

    return (docs.withColumn(key, F.xxhash64(text)).join(joined, key, "left")
            .select(*docs.columns, join_spans.asNondeterministic()(spans).alias(into)))


def _contexts(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
    columns = zip(*rows) if rows else [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      ["code", "text_key", "before", "after", "places"])


def kept_bytes(text: str, spans: Column | str) -> Column:
    """The UTF-8 bytes outside ``spans``, which may divide characters."""

    @F.arrow_udf("binary")
    def keep(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        out = []
        for text, cut in zip(texts, cuts):
            data, parts, last = (text.as_py() or "").encode(), [], 0
            for span in cut.as_py():
                parts.append(data[last:span["start"]])
                last = span["stop"]
            out.append(b"".join([*parts, data[last:]]))
        return pa.array(out, pa.binary())

    return keep(text, spans)
