"""Store imports and snapshot comparisons against plain loops and SQL.

Keys, nodes and replies are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from keycube.operators.snapshots import answers_in_force, changed_keys, reply_elements
from keycube.plans import snapshots
from oracle import assert_same_rows, duck

T0 = dt.datetime(2026, 4, 6, 2, tzinfo=dt.timezone.utc)
ELEMENTS = "db int, key string, kind string, field string, pos long, value string, score double, expire_at timestamp"


def test_each_key_is_imported_as_it_was_last_seen(spark):
    nodes = spark.createDataFrame([("p", "primary", 0), ("p", "primary", 9), ("r", "replica", 0)], "node string, role string, slot_lo int")
    pages = spark.createDataFrame([(0, ["a", "b", ""]), (0, ["a", "gone", "lagging", "unanswered"]), (1, ["a"]), (1, [])],
                                  "db int, keys array<string>")
    at = lambda s: T0 + dt.timedelta(seconds=s)
    replies = [
        (1, "r", 0, "a", "string", -1, ["old"], at(9)), (2, "p", 0, "a", "list", 60, ["x", "x", "y"], at(5)),
        (3, "p", 0, "a", "string", -1, ["older"], at(4)), (4, "p", 1, "a", "hash", -1, ["f", "v", "g", ""], at(1)),
        (5, "r", 0, "b", "zset", 0, ["m", "1e+20", "n", "-inf"], at(2)), (6, "?", 0, "", "set", -1, ["é", ""], at(3)),
        (7, "p", 0, "gone", "none", -2, None, at(8)), (8, "r", 0, "gone", "set", -1, ["still here"], at(9)),
        (9, "r", 0, "lagging", "string", -1, ["1"], at(6)), (10, "r", 0, "lagging", "string", -1, ["2"], at(6)),
        (11, "p", 0, "probe", "string", -1, ["never listed"], at(1))]
    replies = spark.createDataFrame(replies, "reply_id long, node string, db int, key string, kind string, ttl_s long, "
                                             "items array<string>, fetched_at timestamp")
    found = reply_elements(answers_in_force(pages, replies, nodes))
    rows = {(r.db, r.key, r.kind, r.field, r.pos, r.value, r.score, r.expire_at and r.expire_at.astimezone(dt.timezone.utc))
            for r in found.collect()}
    assert rows == {
        (0, "a", "list", None, 0, "x", None, at(65)), (0, "a", "list", None, 1, "x", None, at(65)),
        (0, "a", "list", None, 2, "y", None, at(65)), (1, "a", "hash", "f", None, "v", None, None),
        (1, "a", "hash", "g", None, "", None, None), (0, "b", "zset", "m", None, None, 1e20, at(2)),
        (0, "b", "zset", "n", None, None, float("-inf"), at(2)), (0, "", "set", "é", None, None, None, None),
        (0, "", "set", "", None, None, None, None), (0, "lagging", "string", None, None, "2", None, None)}


@pytest.mark.parametrize("tables", ["sf_mid", "odd_dir"])
def test_import_equals_sql(spark, request, tables):
    tables = request.getfixturevalue(tables)
    assert_same_rows(snapshots.store_import(spark, tables), duck(tables), snapshots.STORE_IMPORT_SQL)


def test_changed_keys_equal_plain_comparison(spark):
    rng = random.Random(3)

    def snapshot():
        rows = {}
        for key in "abcdefghijklmnopqrst":
            kind = rng.choice(["string", "string", "set", "list", None])
            expiry = rng.choice([None, None, T0])
            if kind == "string":
                rows[key] = {("string", None, None, rng.choice(["1", "1.0", "x", "1e0", None]), expiry)}
            elif kind:
                count = rng.choice([1, 2])
                rows[key] = {(kind, "m" if kind == "set" else None, i if kind == "list" else None,
                              "v" if kind == "list" else None, expiry) for i in range(count)}
        return rows

    def frame(rows):
        return spark.createDataFrame([(0, k, kind, field, pos, value, None, expiry) for k, elements in rows.items()
                                      for kind, field, pos, value, expiry in elements], ELEMENTS)

    def meaning(elements):
        return elements and {(k, f, p, float(v) if k == "string" and v in ("1", "1.0", "1e0") else v, e) for k, f, p, v, e in elements}

    for _ in range(3):
        before, after = snapshot(), snapshot()
        expected = {(k, "new" if k not in before else "gone" if k not in after else "changed",
                     len(before.get(k, ())), len(after.get(k, ())))
                    for k in before | after if meaning(before.get(k)) != meaning(after.get(k))}
        assert {tuple(r)[1:] for r in changed_keys(frame(before), frame(after)).collect()} == expected


def test_replacing_changed_keys_gives_the_new_snapshot(spark, sf_small):
    old = spark.read.parquet(f"{sf_small}/kv_dump.parquet").distinct()
    new = snapshots.apply_write_log(spark, sf_small)
    changes = snapshots.keyspace_changes(spark, sf_small)
    assert changes.count() > 0 and changes.groupBy("db", "key").count().where("count > 1").count() == 0
    same = old.join(changes, ["db", "key"], "left_anti").select(*new.columns)
    patched = same.unionByName(new.join(changes.where("change <> 'gone'"), ["db", "key"], "left_semi"))
    plain = [F.when(F.col("kind") == "string", F.coalesce(F.col("value").try_cast("double").cast("string"), "value"))
             .otherwise(F.col("value")).alias("value")]
    columns = [*[c for c in new.columns if c != "value"], *plain]
    assert patched.select(*columns).exceptAll(new.select(*columns)).count() == 0
    assert patched.count() == new.count()
