"""Deal tokenised documents to shards of bounded size, related ones together.

Documents are related where BM25 says so: they share terms that few documents
of the whole corpus hold. Each document's term weights are added up in a sketch
of ``SKETCH_SIZE`` numbers, every term at a place and with a sign of its own,
which about keeps the angles between documents. A k-means tree grown on a
bounded sample of the sketches sends each document to a leaf. Leaves are
numbered along the tree, so those with close numbers hold similar documents:
neighbouring leaves share a shard until it is full, and a leaf too large for
one shard is dealt over several by a hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keycube.llm.neighbours import grow_tree

# The usual BM25 constants: saturation of term counts, and weight of length.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
SKETCH_SIZE = 256
# Documents the tree is grown on, leaves meant for a shard, fewest samples of a leaf.
SAMPLE_DOCS, SHARD_LEAVES, LEAF_SAMPLES = 50_000, 4, 8
# Terms whose counts travel in one row.
SLICE_TERMS = 1024


@dataclass
class TermCounts:
    """How many documents there are, their mean length, and how many hold each term."""

    docs: int
    mean_size: float
    df: np.ndarray

    @cached_property
    def rarity(self) -> np.ndarray:
        """The factor of each term that grows with its rarity."""
        return np.log1p((self.docs - self.df + 0.5) / (self.df + 0.5))

    def weights(self, terms: np.ndarray, tf: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """BM25 weights of terms that occur ``tf`` times in documents of ``size`` terms."""
        damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * size / self.mean_size)
        return self.rarity[terms] * tf * (SATURATION + 1) / (tf + damping)


def arrays(column: pa.Array, dtype: str) -> list[np.ndarray]:
    """The token ids that each binary value holds."""
    return [np.frombuffer(value.as_buffer(), dtype) for value in column]


def count_terms(docs: DataFrame, n_terms: int, dtype: str) -> TermCounts:
    """Counts over all documents, whose ids below ``n_terms`` are in ``tokens``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # After the terms come the number of documents and their total length.
        counts = np.zeros(-(-(n_terms + 2) // SLICE_TERMS) * SLICE_TERMS, np.int64)
        for batch in batches:
            for ids in arrays(batch["tokens"], dtype):
                counts[np.unique(ids)] += 1
                counts[n_terms:n_terms + 2] += 1, len(ids)
        slices = counts.reshape(-1, SLICE_TERMS)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(slices)), pa.int64()), pa.array([s.tobytes() for s in slices])],
                                         ["slice", "counts"])

    def add(part: pa.Table) -> pa.Table:
        total = sum(arrays(part["counts"], "<i8"))
        return pa.table({"slice": part["slice"][:1], "counts": [total.tobytes()]})

    schema = "slice long, counts binary"
    slices = docs.select("tokens").mapInArrow(count, schema).groupBy("slice").applyInArrow(add, schema).collect()
    counts = np.frombuffer(b"".join(r.counts for r in sorted(slices)), "<i8") if slices else np.zeros(n_terms + 2, np.int64)
    n_docs, size = counts[n_terms:n_terms + 2].tolist()
    return TermCounts(n_docs, size / max(1, n_docs), counts[:n_terms])


def sketches(docs: list[np.ndarray], counts: TermCounts) -> np.ndarray:
    """A row of length one for each document."""
    rng = np.random.default_rng(0)
    place, sign = rng.integers(SKETCH_SIZE, size=len(counts.df)), rng.choice([-1.0, 1.0], len(counts.df))
    rows = np.zeros((len(docs), SKETCH_SIZE), np.float32)
    for row, doc in zip(rows, docs):
        terms, tf = np.unique(doc, return_counts=True)
        row[:] = np.bincount(place[terms], sign[terms] * counts.weights(terms, tf, len(doc)), SKETCH_SIZE)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def shards_of_leaves(sizes: list[int], shard_size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first shard of each leaf, and over how many it is dealt."""
    first, parts, shards, room = [], [], 0, 0
    for size in sizes:
        if size > room:
            first.append(shards)
            parts.append(-(-size // shard_size))
            shards += parts[-1]
            room = max(0, shard_size - size)
        else:
            first.append(max(0, shards - 1))
            parts.append(1)
            room -= size
    return np.array(first, np.int64), np.array(parts, np.int64)


def deal_related(docs: DataFrame, counts: TermCounts, dtype: str, shard_size: int) -> DataFrame:
    """(id, tokens, shard) of ``docs``, which also have a ``size`` and a ``hash``.
    The documents of a shard have a size of about ``shard_size`` at most."""
    total = docs.agg(F.sum("size")).first()[0] or 0
    chosen = F.pmod("hash", F.lit(1 << 30)) < int(min(1, SAMPLE_DOCS / max(1, counts.docs)) * (1 << 30))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for row in sketches(arrays(batch["tokens"], dtype), counts)]
            yield pa.RecordBatch.from_arrays([batch["hash"], pa.array(rows, pa.binary())], ["hash", "sketch"])

    sample = sorted(docs.where(chosen).select("hash", "tokens").mapInArrow(sketch, "hash long, sketch binary").collect())
    grown_on = np.frombuffer(b"".join(r.sketch for r in sample), np.float32).reshape(-1, SKETCH_SIZE)
    tree = grow_tree(grown_on, max(LEAF_SAMPLES, int(len(sample) * shard_size / max(1, total) / SHARD_LEAVES)))

    def leaves(batch: pa.RecordBatch) -> np.ndarray:
        return tree.assign(sketches(arrays(batch["tokens"], dtype), counts))

    def leaf_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(leaves(batch), pa.int64()), batch["size"]], ["leaf", "size"])

    # One row per leaf, and the sample bounds the leaves.
    found = (docs.select("tokens", "size").mapInArrow(leaf_sizes, "leaf long, size long")
             .groupBy("leaf").agg(F.sum("size").alias("size")).collect())
    sizes = {r.leaf: r.size for r in found}
    first, parts = shards_of_leaves([sizes.get(leaf, 0) for leaf in range(max(sizes, default=0) + 1)], shard_size)

    def with_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = leaves(batch)
            shard = first[leaf] + batch["hash"].to_numpy() % parts[leaf]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["tokens"], pa.array(shard, pa.int64())], ["id", "tokens", "shard"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "tokens", "hash").mapInArrow(with_shard, f"id {id_type}, tokens binary, shard long")
