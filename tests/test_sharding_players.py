"""Hash slots, shard routing and the SQL player table."""

from __future__ import annotations

import binascii

from hypothesis import given, settings
from hypothesis import strategies as st

from keycube.functions.slots import key_slot
from keycube.operators.players import merge_hash_fields, player_hash_rows
from keycube.plans import players as P
from keycube.plans.keyspace_reads import snapshot
from keycube.plans import sharding as S
from oracle import assert_same_rows, duck


def py_slot(key: str) -> int:
    s = key.find("{")
    if s >= 0:
        e = key.find("}", s + 1)
        if e > s + 1:
            key = key[s + 1:e]
    return binascii.crc_hqx(key.encode("utf-8"), 0) % 16384


def test_slot_examples(spark):
    keys = {"123456789": 12739, "foo": 12182, "u1": 4574, "{u1}.a": 4574, "a{}{b}": 15033,
            "": 0}
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    got = {r.key: r.slot for r in df.select("key", key_slot("key").alias("slot")).collect()}
    assert got == keys


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab{}é\n日x1 ")), max_size=12),
                min_size=1, max_size=20))
def test_slots_match_python(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    got = [r.slot for r in df.select(key_slot("key").alias("slot")).collect()]
    assert got == [py_slot(k) for k in keys]


def test_assign_slots_all_keys(spark, sf_mid):
    rows = S.assign_slots(spark, sf_mid).collect()
    assert len({r.key for r in rows}) == len(rows)
    assert all(r.slot == py_slot(r.key) for r in rows)
    sliced = S.keys_in_slot_range(spark, sf_mid).collect()
    assert {r.key for r in sliced} == {r.key for r in rows if 0 <= r.slot <= 1024}


def test_route_to_shards(spark, sf_mid):
    slots = {r.key: r.slot for r in S.assign_slots(spark, sf_mid).collect()}
    ranges = [r for r in spark.read.parquet(f"{sf_mid}/cluster_slots.parquet").collect()
              if r.role == "primary"]
    want = {}
    for r in ranges:
        want.setdefault(r.shard, [0, 0])[1] += 1
    for slot in slots.values():
        owner = [r.shard for r in ranges if r.slot_lo <= slot <= r.slot_hi]
        assert len(owner) == 1
        want[owner[0]][0] += 1
    got = {r.shard: [r.keys, r.ranges] for r in S.route_to_shards(spark, sf_mid).collect()}
    assert got == want
    assert sum(v[0] for v in got.values()) == len(slots)


def test_player_table(spark, sf_mid):
    con = duck(sf_mid)
    assert_same_rows(P.sql_table_scan(spark, sf_mid), con, P.SQL_TABLE_SCAN_SQL)
    assert_same_rows(P.sql_filter_count(spark, sf_mid), con, P.SQL_FILTER_COUNT_SQL)


def test_insert_is_idempotent(spark, sf_mid, scratch_dir):
    elements = snapshot(spark, sf_mid)
    rows = spark.createDataFrame([(f"t{i}", i) for i in range(1, 65)], "name string, score int")
    once = merge_hash_fields(elements, player_hash_rows(rows))
    twice = merge_hash_fields(once, player_hash_rows(rows))
    assert sorted(once.collect()) == sorted(twice.collect())
    table = P.insert_players(spark, elements, rows, scratch_dir)
    before = P.sql_table_scan(spark, sf_mid).count()
    assert table.count() == before + 64
    inserted = table.where("key LIKE 'player:t%'")
    assert inserted.where("score > 10").count() == 54
    assert inserted.where("score > 10 AND score < 20").count() == 9
