"""Find codes that an earlier document holds too, for billions of codes.

Documents are turned into 64-bit codes of their word or byte windows. Sending
one row per code through a shuffle would cost several times the text, so codes
travel packed: each batch of documents makes one row per bucket of the code
space, holding that bucket's codes as binary arrays. A bucket's task sorts the
indexed codes once and looks the probing ones up as they stream by. Codes are
distinct within a document, so a passage that a third of all documents repeat
adds one code for each of them to its bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keycube.llm.staging import send_few_texts

# Text that shares one bucket of the code space; bounds the memory of a task.
BUCKET_BYTES = 256 << 20
LEAST_BUCKETS = 256
# Codes packed at once; bounds the memory of the packing task.
PACK_CODES = 1 << 18

INDEX, PROBE = 0, 1
_PACKED = "bucket int, kind int, docs binary, runs binary, codes binary"
_FIELDS = ["bucket", "kind", "docs", "runs", "codes"]


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit code for each word."""
    return np.frombuffer(b"".join([xxhash.xxh64_digest(w) for w in words]), np.uint64)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = a * np.uint64(0x9E3779B97F4A7C15) + b
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """A code for every run of ``width`` codes, from runs of 1, 2, 4, ..."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, covered, size = None, 0, 1
    while True:
        if width & size:
            part = codes[covered:covered + n]
            out = part.copy() if out is None else _mix(out, part)
            covered += size
        if covered == width:
            return out
        codes = _mix(codes[:-size], codes[size:])
        size *= 2


def bucket_count(docs: DataFrame, text: str) -> int:
    """Buckets for a table, a power of two that grows with its text."""
    send_few_texts(docs)
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return 1 << max(LEAST_BUCKETS, total // BUCKET_BYTES).bit_length() - 1


def _pack(kind: int, docs: np.ndarray, codes: np.ndarray, buckets: int, dtype: type) -> pa.RecordBatch:
    """One row per bucket: its documents, how many codes each has, the codes."""
    shift = np.uint64(64 - (buckets.bit_length() - 1))
    bucket = (codes >> shift).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket, docs, codes = bucket[order], docs[order], codes[order].astype(dtype)
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    rows = []
    for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(bucket)]):
        part = docs[first:last]
        starts = np.append(0, np.flatnonzero(np.diff(part)) + 1)
        rows.append((int(bucket[first]), kind, part[starts].tobytes(),
                     np.diff(np.append(starts, len(part))).astype(np.int32).tobytes(), codes[first:last].tobytes()))
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()])], _FIELDS)


def _unpack(docs: bytes, runs: bytes, codes: bytes, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(np.frombuffer(docs, np.int64), np.frombuffer(runs, np.int32)), np.frombuffer(codes, dtype)


def held_earlier(docs: DataFrame, codes_of: Callable[..., tuple[np.ndarray, np.ndarray]], buckets: int,
                 dtype: type = np.uint64, common: int | None = None) -> DataFrame:
    """(doc, code, first) for each probing code that a document with a smaller
    id indexed, ``first`` being the smallest; and a row with that document as
    ``doc`` for each code so found.

    The first column of ``docs`` is a document's id (rows without one take no
    part); ``codes_of`` turns the others into the codes to index and those to
    probe with. With ``dtype`` uint32 only that many bits are sent beside the
    bucket, and a few codes are reported by chance. A code that more than
    ``common`` documents indexed comes in one row, with null for both of them."""
    spark = docs.sparkSession

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = {INDEX: [], PROBE: []}, 0
        for batch in batches:
            for doc, *rest in zip(*batch.columns):
                for kind, codes in zip((INDEX, PROBE), codes_of(*(v.as_py() for v in rest))):
                    if len(codes):
                        codes = np.unique(codes)
                        waiting[kind].append((np.full(len(codes), doc.as_py(), np.int64), codes))
                        count += len(codes)
                if count >= PACK_CODES:
                    yield from flush(waiting)
                    count = 0
        yield from flush(waiting)

    def flush(waiting: dict) -> Iterator[pa.RecordBatch]:
        for kind, parts in waiting.items():
            if parts:
                yield _pack(kind, *(np.concatenate(p) for p in zip(*parts)), buckets, dtype)
                parts.clear()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.uint64(8 * np.dtype(dtype).itemsize)
        current, parts, known, first, found = None, [], None, None, None

        def result(docs: np.ndarray | pa.Array, codes: np.ndarray, first: np.ndarray | pa.Array) -> pa.RecordBatch:
            codes = codes.astype(np.uint64)
            if bits < 64:
                codes |= np.uint64(current) << bits
            return pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(codes.view(np.int64)), pa.array(first, pa.int64())], ["doc", "code", "first"])

        for batch in batches:
            for row in zip(*batch.columns):
                bucket, kind, *packed = (v.as_py() for v in row)
                if bucket != current:
                    if found is not None and found.any():
                        yield result(first[found], known[found], first[found])
                    current, parts, found = bucket, [], None
                holders, codes = _unpack(*packed, dtype)
                if kind == INDEX:
                    parts.append((holders, codes))
                    continue
                if found is None:  # the bucket's index is complete
                    first, known = (np.concatenate(p) for p in zip(*parts)) if parts else (holders[:0], codes[:0])
                    order = np.lexsort((first, known))
                    first, known, parts = first[order], known[order], []
                    keep = np.append(True, known[1:] != known[:-1])[:len(known)]
                    if common is not None and len(known):
                        own = np.append(True, first[1:] != first[:-1])[:len(known)] | keep  # not a copy's
                        often = np.add.reduceat(own, np.flatnonzero(keep), dtype=np.int64) > common
                        if often.any():
                            yield result(pa.nulls(int(often.sum())), known[keep][often], pa.nulls(int(often.sum())))
                        keep[np.flatnonzero(keep)[often]] = False
                    first, known, found = first[keep], known[keep], np.zeros(int(keep.sum()), bool)
                if len(known):
                    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                    hit = (known[at] == codes) & (first[at] < holders)
                    found[at[hit]] = True
                    if hit.any():
                        yield result(holders[hit], codes[hit], first[at[hit]])
        if found is not None and found.any():
            yield result(first[found], known[found], first[found])

    id_col = docs.columns[0]
    packed = docs.where(F.col(id_col).isNotNull()).withColumn(id_col, F.col(id_col).cast("long")).mapInArrow(pack, _PACKED)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (packed.repartition(parts, "bucket").sortWithinPartitions("bucket", "kind")
            .mapInArrow(look_up, "doc long, code long, first long"))
