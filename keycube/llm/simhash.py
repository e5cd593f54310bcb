"""Near-duplicate documents by SimHash, compared at anchor points.

A document's fingerprint has 64 bits; a bit is set if it is set in more than
half of the hashes of the document's word shingles. Documents whose
fingerprints differ in at most ``max_bits`` bits are linked, and linked
documents form one group.

**Anchor points.** The 64 bits are cut into blocks such that two linked
fingerprints differ in at most one bit of some block, or in none of a last
block when ``max_bits`` is even. On a block, the words of a covering code
are the anchors: the [15,11] Hamming code on the first 15 bits (every value
lies within one bit of a code word) and all values of the other bits. Each
fingerprint is copied to every anchor within covering radius plus threshold,
two bits, so both ends of any link meet at the anchor nearest to one of them.
The exact block is its own anchor.

**Crowded anchors.** Equal fingerprints are merged first. An anchor with more
fingerprints than ``cell_rows`` is dealt over a triangular grid of cells, in
which every pair still meets. A cell reports each fingerprint's smallest
connected partner, so output grows with the rows and not with the pairs.

Defined results: a document without words has fingerprint zero and is linked
like any other; null ids take part but never name a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from keycube.llm.components import connected_components
from keycube.llm.staging import free_names, send_few_texts
from keycube.session import ensure_checkpoint_dir

HASH_SEED = 42
CODE_BITS = 15
CELL_ROWS = 4096

# For each byte value, its eight bits spread over the bytes of a word, so that
# up to 255 of them can be added before a counter overflows.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8")[:, 0]


def simhash(text: bytes, shingle: int) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text."""
    words = text.lower().split()
    n = len(words) - shingle + 1
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_digest
    if n <= 1:
        hashes, n = digest(joined, HASH_SEED), 1
    else:
        stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = [0, *(stops[:n - 1] + 1).tolist()]
        hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops[shingle - 1:].tolist())])
    columns = np.frombuffer(hashes, np.uint8).reshape(n, 8)
    set_bits = np.zeros(64, np.int64)
    for first in range(0, n, 255):
        counts = _SPREAD[columns[first:first + 255]].sum(axis=0, dtype=np.uint64)
        set_bits += counts.view(np.uint8)
    bits = (2 * set_bits > n).astype(np.uint8)
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "big")


def fingerprint(text: Column | str, shingle: int = 4) -> Column:
    """Fingerprint of a text column as a signed long (same 64 bits)."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        values = [simhash(t.as_py().encode() if t.is_valid else b"", shingle) for t in texts]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return of.asNondeterministic()(text)


def block_widths(max_bits: int) -> list[tuple[int, int]]:
    """(width, threshold) per block: two fingerprints that differ in at most
    ``max_bits`` bits differ in at most ``threshold`` bits of some block."""
    near, exact = (max_bits + 1) // 2, (max_bits + 1) % 2
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must lie between 0 and 7")
    widths = [64 // (near + exact)] * (near + exact)
    for i in range(64 - sum(widths)):
        widths[i] += 1
    return [(w, 1 if i < near else 0) for i, w in enumerate(widths)]


def _offsets_to_anchors(width: int) -> list[list[int]]:
    """For each syndrome of a block's code bits, the bit patterns that lead
    from a value to all anchors within two bits."""
    free = [1 << b for b in range(CODE_BITS, width)]
    code = {s: 1 << (s - 1) for s in range(1, CODE_BITS + 1)}
    offsets = [[0, *free, *(a | b for a in free for b in free if a < b)]]
    for s in range(1, CODE_BITS + 1):
        pairs = [code[a] | code[a ^ s] for a in code if a < a ^ s and a ^ s in code]
        offsets.append([code[s], *(code[s] | f for f in free), *pairs])
    return [[o - (1 << 64) if o >> 63 else o for o in row] for row in offsets]  # as signed longs


def _anchors(value: Column, width: int) -> Column:
    """All anchors within two bits of a block value."""
    syndrome = F.lit(0)
    for k in range(4):
        checked = sum(1 << (s - 1) for s in range(1, CODE_BITS + 1) if s >> k & 1)
        syndrome = syndrome + F.bit_count(value.bitwiseAND(F.lit(checked))) % 2 * (1 << k)
    table = F.array(*[F.array(*[F.lit(o).cast("long") for o in row]) for row in _offsets_to_anchors(width)])
    return F.transform(F.element_at(table, (syndrome + 1).cast("int")), lambda o: value.bitwiseXOR(o))


def _in_block(block: int, anchors: Column) -> Column:
    return F.transform(anchors, lambda a: F.struct(F.lit(block).alias("block"), a.alias("anchor")))


def at_anchors(prints: DataFrame, max_bits: int) -> DataFrame:
    """(block, anchor, fp): each fingerprint at every anchor it may be compared at."""
    shift, copies = 0, []
    for block, (width, threshold) in enumerate(block_widths(max_bits)):
        value = F.shiftrightunsigned("fp", shift)
        if width < 64:
            value = value.bitwiseAND(F.lit((1 << width) - 1))
        anchors = _anchors(value, width) if threshold else F.array(value)
        copies.append(_in_block(block, anchors))
        shift += width
    return prints.select("fp", F.explode(F.concat(*copies)).alias("at")).select("at.block", "at.anchor", "fp")


def _links_within(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of each fingerprint to the smallest one connected with it, among
    rows with equal keys; rows are sorted by key. Rows are compared with those
    1, 2, 3, ... places on, so memory stays linear in the rows."""
    least, before = prints.copy(), None
    while before is None or not np.array_equal(before, least):
        before, lag, rows = least.copy(), 1, np.arange(len(keys))
        while True:
            rows = rows[rows + lag < len(keys)]
            rows = rows[keys[rows] == keys[rows + lag]]
            if not len(rows):
                break
            differ = (prints[rows] ^ prints[rows + lag]).view(np.uint64)  # of signed numbers, numpy counts the bits of |x|
            a = rows[np.bitwise_count(differ) <= max_bits]
            least[a] = np.minimum(least[a], least[a + lag])
            least[a + lag] = np.minimum(least[a], least[a + lag])
            lag += 1
    moved = least < prints
    return prints[moved], least[moved]


def _compare(max_bits: int):
    """Compare fingerprints in a stream of rows sorted by cell."""

    def links(keys, prints):
        high, low = _links_within(keys, prints, max_bits)
        pairs = np.unique(np.stack([high, low], axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["high", "low"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
            done = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last cell may go on
            if done:
                yield links(keys[:done], prints[:done])
                keys, prints = keys[done:], prints[done:]
        yield links(keys, prints)

    return run


def near_links(prints: DataFrame, max_bits: int, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links (high, low) that connect all distinct fingerprints ``fp`` within
    ``max_bits`` bits of each other."""
    placed = at_anchors(prints, max_bits)
    crowded = (placed.groupBy("block", "anchor").count().where(F.col("count") > cell_rows)
               .select("block", "anchor", F.ceil(F.col("count") / cell_rows).alias("cells")))
    cell = F.pmod(F.xxhash64("fp"), F.col("cells"))
    grid = F.transform(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1),
                       lambda k: F.struct(F.least(cell, k).alias("i"), F.greatest(cell, k).alias("j")))
    single = F.array(F.struct(F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j")))
    dealt = (placed.join(crowded, ["block", "anchor"], "left")
             .select("block", "anchor", "fp",
                     F.explode(F.when(F.col("cells").isNull(), single).otherwise(grid)).alias("c"))
             .select(F.xxhash64("block", "anchor", "c.i", "c.j").alias("cell"), "fp"))
    # Two cells that share a hash are compared together, which finds true links only.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (dealt.repartition(parts, "cell").sortWithinPartitions("cell")
            .mapInArrow(_compare(max_bits), "high long, low long"))


def rooted_fingerprints(docs: DataFrame, id_col: str, text: str, shingle: int,
                        max_bits: int) -> tuple[DataFrame, DataFrame]:
    """(id, text_key, fp) of each document, and (fp, root) of each fingerprint:
    linked fingerprints have one root."""
    send_few_texts(docs)
    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"),
                         fingerprint(text, shingle).alias("fp")).checkpoint()
    prints = marked.select("fp").distinct()
    groups = connected_components(near_links(prints, max_bits))
    return marked, prints.join(groups, prints.fp == groups.node, "left").select("fp", F.coalesce("component", "fp").alias("root"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """(id, fp, component): each document's fingerprint and the smallest id in
    its group of near-duplicates."""
    marked, roots = rooted_fingerprints(docs, id_col, text, shingle, max_bits)
    # Ids are reduced to one per fingerprint before they meet at a root.
    first = marked.groupBy("fp").agg(F.min("id").alias("first")).join(roots, "fp")
    least = first.groupBy("root").agg(F.min("first").alias("component"))
    return marked.join(roots.join(least, "root").select("fp", "component"), "fp").select("id", "fp", "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 4,
                         max_bits: int = 4) -> DataFrame:
    """One document of each group, that with the smallest id (one without an
    id only if none has one); columns unchanged."""
    marked, roots = rooted_fingerprints(docs, id_col, text, shingle, max_bits)
    order = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")).alias("first")
    first = marked.groupBy("fp").agg(order).join(roots, "fp")
    kept = first.groupBy("root").agg(F.min("first").alias("first")).select("first.id", "first.text_key")
    key, turn = free_names(docs, "text_key", "turn")
    keyed = docs.withColumn(key, F.xxhash64(text))
    found = keyed.join(kept, keyed[id_col].eqNullSafe(kept.id) & (keyed[key] == kept.text_key), "left_semi")
    same = W.partitionBy(id_col, key).orderBy(F.lit(0))  # rows with equal id and text
    return found.withColumn(turn, F.row_number().over(same)).where(F.col(turn) == 1).drop(key, turn)
