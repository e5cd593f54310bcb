"""Approximate nearest neighbours with a hierarchical k-means tree.

A tree of centroids, grown on a bounded sample, sends every vector to one
leaf. A search walks the tree best-bin-first: a priority queue holds all
branches seen so far, and the one whose centroid has the largest inner product
with the query is opened next, wherever it hangs. How many leaves a search
visits is calibrated: sample queries are answered by brute force over all
vectors, and visits widen until the wanted recall is reached.

Queries travel to the leaves they visit and are compared there, one leaf per
task at a time; leaves with many vectors are dealt over several cells. Of
equal vectors only as many are kept as one answer can hold.

Defined results: nearness is the inner product in double precision, ties go to
smaller ids. Vectors that are null, empty, all zero, hold null or non-finite
components, or have another length than most take no part. Rows that share id
and vector count once; a search never returns its own id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from keycube.llm.staging import stage

# Vectors the tree is grown on, queries it is calibrated with.
SAMPLE_ROWS, CALIBRATION_ROWS = 50_000, 200
# Branches of a node, vectors meant for a leaf, and the fewest samples of one.
BRANCHES, LEAF_ROWS, LEAF_SAMPLES = 16, 1024, 40
# Answers that a task combines before it sends them on.
HELD_ANSWERS = 1 << 20
# Vectors compared at once; fuller leaves are dealt over several cells.
CELL_ROWS = 8192


@dataclass
class KMeansTree:
    """A node: its children's centroids and the children, or a leaf's number."""

    leaf: int = -1
    centroids: np.ndarray | None = None
    children: list[KMeansTree] = field(default_factory=list)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, by the nearest centroid on every level."""
        if not self.children:
            return np.full(len(vectors), self.leaf)
        nearest = _nearest(vectors, self.centroids)
        leaves = np.empty(len(vectors), np.int64)
        for k, child in enumerate(self.children):
            leaves[nearest == k] = child.assign(vectors[nearest == k]) if (nearest == k).any() else 0
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which a search visits them."""
        queue, pushed = [(0.0, 0, self)], 0
        while queue:
            _, _, node = heapq.heappop(queue)
            if not node.children:
                yield node.leaf
                continue
            for nearness, child in zip((node.centroids @ query).tolist(), node.children):
                pushed += 1
                heapq.heappush(queue, (-nearness, pushed, child))


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids ** 2).sum(1) - 2 * vectors @ centroids.T).argmin(1)


def grow_tree(sample: np.ndarray, leaf_samples: int = LEAF_SAMPLES, seed: int = 0) -> KMeansTree:
    """A tree whose leaves hold at least about ``leaf_samples`` of the sample."""
    rng, leaves = np.random.default_rng(seed), 0

    def grow(part: np.ndarray) -> KMeansTree:
        nonlocal leaves
        k = min(BRANCHES, len(part) // leaf_samples)
        if k > 1:
            centroids = part[rng.choice(len(part), k, replace=False)]
            for _ in range(8):
                nearest = _nearest(part, centroids)
                kept = [part[nearest == i].mean(0) for i in range(len(centroids)) if (nearest == i).any()]
                centroids = np.array(kept)
            nearest = _nearest(part, centroids)
            groups = [part[nearest == i] for i in range(len(centroids))]
            if max(map(len, groups)) < len(part):
                return KMeansTree(-1, centroids, [grow(g) for g in groups])
        leaves += 1
        return KMeansTree(leaves - 1)

    return grow(sample)


def _matrix(column: pa.Array) -> np.ndarray:
    """List vectors of one length as rows of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), -1)


def nearest_of(queries: np.ndarray, own: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """For each query the ids and scores of its ``k`` nearest vectors. A fast
    product selects; scores are summed in one fixed order, so that equal
    vectors tie exactly."""
    products = queries @ vectors.T
    products[own[:, None] == ids[None, :]] = -np.inf
    for row, query in zip(products, queries):
        least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
        at = np.flatnonzero((row >= least - 1e-9 * (1 + abs(least)) if np.isfinite(least) else row > -np.inf))
        scores = (vectors[at] * query).sum(1)
        order = np.lexsort((ids[at], -scores))[:k]
        yield ids[at][order], scores[order]


def _top(found: DataFrame, k: int) -> DataFrame:
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


_FOUND = "query_id long, id long, score double"


class Answers:
    """The best answers that one task has for each query. A query meets several
    cells in a task, and only the ``k`` best of them all are worth sending."""

    def __init__(self, k: int):
        self.k, self.rows, self.held = k, [], 0

    def add(self, queries: np.ndarray, found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for query, (ids, scores) in zip(queries, found):
            self.rows.append((np.full(len(ids), query), ids, scores))
            self.held += len(ids)
        if self.held >= HELD_ANSWERS:
            yield from self.send(HELD_ANSWERS // 2)

    def send(self, above: int = 0) -> Iterator[pa.RecordBatch]:
        """Combine what is held, and send it if more than ``above`` rows remain."""
        if self.rows:
            query, ids, scores = (np.concatenate(c) for c in zip(*self.rows))
            order = np.lexsort((ids, -scores, query))
            query, ids, scores = query[order], ids[order], scores[order]
            first = np.searchsorted(query, query)
            best = np.arange(len(query)) - first < self.k
            self.rows, self.held = [(query[best], ids[best], scores[best])], int(best.sum())
            if self.held > above:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in self.rows[0]], ["query_id", "id", "score"])
                self.rows, self.held = [], 0


def brute_force(vectors: DataFrame, queries: list, k: int) -> DataFrame:
    """The exact answers to a bounded list of queries (rows ``id``, ``v``)."""
    own, wanted = np.array([q.id for q in queries], np.int64), np.array([q.v for q in queries], float)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answers = Answers(k)
        for batch in batches:
            if len(batch):
                found = nearest_of(wanted, own, batch["id"].to_numpy(), _matrix(batch["v"]), k)
                yield from answers.add(own, found)
        yield from answers.send()

    return _top(vectors.select("id", "v").mapInArrow(compare, _FOUND), k)


def usable_vectors(table: DataFrame, id_col: str, vector: str) -> DataFrame:
    """Distinct (id, v) that can take part."""
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector).alias("v")).where(
        F.col("id").isNotNull() & (F.size("v") > 0) & F.exists("v", lambda x: x != 0)
        & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))).distinct()
    usual = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("v") == (usual["size"] if usual else 0))


def nearest_neighbours(table: DataFrame, is_query, k: int = 20, recall: float = 0.95, id_col: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score) for every row whose ``id`` fulfils the
    condition ``is_query`` (a function of the id column)."""
    usable = stage(usable_vectors(table, id_col, vector), "vectors")
    queries = usable.where(is_query(F.col("id"))).groupBy("id").agg(F.min("v").alias("v"))
    same = W.partitionBy("v").orderBy("id")
    candidates = usable.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).select("id", "v")
    by_hash = [F.xxhash64("id"), "id"]
    sample = candidates.orderBy(*by_hash).limit(SAMPLE_ROWS).select("v").collect()
    per_leaf = max(LEAF_SAMPLES, LEAF_ROWS * len(sample) // max(1, candidates.count()))
    tree = grow_tree(np.array([r.v for r in sample], float), per_leaf) if sample else KMeansTree(0)

    def with_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.assign(_matrix(batch["v"])) if len(batch) else []
            yield batch.append_column("leaf", pa.array(leaves, pa.int64()))

    v_type = table.schema[vector].dataType.simpleString()
    placed = stage(candidates.mapInArrow(with_leaf, f"id long, v {v_type}, leaf long"), "vector_leaves")
    # One row per leaf, and the sample bounds the leaves.
    sizes = {r.leaf: r["count"] for r in placed.groupBy("leaf").count().collect()}
    cells = {leaf: -(-size // CELL_ROWS) for leaf, size in sizes.items()}
    tests = queries.orderBy(*by_hash).limit(CALIBRATION_ROWS).collect()
    visits = _calibrate(tree, placed, tests, k, recall) if tests else 1

    def to_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, leaves, parts = [], [], []
            for i, query in enumerate(_matrix(batch["v"]) if len(batch) else []):
                met = 0
                for visited, leaf in enumerate(tree.best_bins(query)):
                    if visited >= visits and met > k:  # the query itself may be among them
                        break
                    met += sizes.get(leaf, 0)
                    for part in range(cells.get(leaf, 0)):
                        rows.append(i), leaves.append(leaf), parts.append(part)
            sent = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([sent["id"], sent["v"], pa.array(leaves, pa.int64()), pa.array(parts, pa.int64())],
                                             ["id", "v", "leaf", "part"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, answers = None, [], Answers(k)
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in ("leaf", "part", "asks")])
            cuts = [0, *(np.flatnonzero((np.diff(keys) != 0).any(0)) + 1).tolist(), len(batch)]
            for first, last in zip(cuts, cuts[1:]):
                if first == last:
                    continue
                cell, rows = tuple(keys[:2, first]), batch.slice(first, last - first)
                ids, vectors = rows["id"].to_numpy(), _matrix(rows["v"])
                if cell != current:
                    current, held = cell, []
                if not keys[2, first]:
                    held.append((ids, vectors))
                elif held:
                    held = [tuple(np.concatenate(h) for h in zip(*held))]
                    for at in range(0, len(ids), 256):
                        found = nearest_of(vectors[at:at + 256], ids[at:at + 256], *held[0], k)
                        yield from answers.add(ids[at:at + 256], found)
        yield from answers.send()

    asked = queries.select("id", "v").mapInArrow(to_leaves, f"id long, v {v_type}, leaf long, part long")
    count = F.element_at(F.create_map(*[F.lit(x).cast("long") for c in cells.items() for x in c]), F.col("leaf")) if cells else F.lit(1)
    dealt = placed.withColumn("part", F.pmod(F.xxhash64("id"), count)).withColumn("asks", F.lit(0))
    both = dealt.select("id", "v", "leaf", "part", "asks").unionByName(asked.withColumn("asks", F.lit(1)))
    partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (both.repartition(partitions, "leaf", "part").sortWithinPartitions("leaf", "part", "asks")
             .mapInArrow(compare, _FOUND))
    return _top(found, k).select("query_id", "rank", "id", "score")


def _calibrate(tree: KMeansTree, placed: DataFrame, tests: list, k: int, recall: float) -> int:
    """The fewest leaf visits that find ``recall`` of the true neighbours."""
    truth = brute_force(placed, tests, k).join(placed.select("id", "leaf").distinct(), "id").select("query_id", "leaf").collect()
    order = {q.id: {leaf: n for n, leaf in enumerate(tree.best_bins(np.array(q.v, float)), 1)} for q in tests}
    needed = sorted(order[r.query_id][r.leaf] for r in truth)
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)] if needed else 1
