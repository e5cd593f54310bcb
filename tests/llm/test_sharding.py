"""Even shards, gapless positions and small edits of the slot map."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from keycube.llm.sharding import SlotMap, deal_slots, place_records, rebalance, slot_sizes, virtual_slot


def loads(assigned, sizes, shards):
    load = dict.fromkeys(range(shards), 0)
    for slot, shard in assigned.items():
        load[shard] += sizes.get(slot, 0)
    return load


def test_rebalancing_moves_few_slots():
    rng = random.Random(1)
    sizes = {s: rng.randrange(1, 2000) for s in range(1000)}
    first = deal_slots(sizes, 8, 1000)
    assert max(loads(first, sizes, 8).values()) - min(loads(first, sizes, 8).values()) < 2000
    for shards in (9, 7, 8):
        second = rebalance(first, sizes, shards)
        load = loads(second, sizes, shards)
        assert max(load.values()) - min(load.values()) < 2000 and set(second) == set(first)
        moved = sum(first[s] != second[s] for s in first)
        assert moved < 1.5 * 1000 * abs(shards - 8) / 8 + 5


def test_records_are_placed_once_without_gaps(spark, scratch_dir):
    rows = [(i % 700, "x" * (i % 50), 1) for i in range(2000)] + [(None, None, 1), (5, "y" * 3000, 1), (5, "y" * 3000, 1)]
    docs = (spark.createDataFrame(rows, "doc_id int, text string, shard_count int")
            .withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
            .withColumn("virtual_slot", virtual_slot("doc_id", "text")))
    maps = SlotMap(spark, scratch_dir)
    maps.write(1, deal_slots(slot_sizes(docs), 4))
    maps.write(2, rebalance(dict(maps.read(1).collect()), slot_sizes(docs), 5))
    for version, shards in ((1, 4), (2, 5)):
        placed = place_records(docs, maps.read(version), ["doc_id", "text"]).collect()
        positions, size = defaultdict(list), defaultdict(int)
        for r in placed:
            positions[r.shard].append(r.position)
            size[r.shard] += r["size"]
        assert len(placed) == len(rows) and len(positions) == shards
        assert all(sorted(p) == list(range(len(p))) for p in positions.values())
        assert max(size.values()) - min(size.values()) < 6100
    assert place_records(docs.limit(0), maps.read(1), ["doc_id"]).count() == 0
