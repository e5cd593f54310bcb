"""Long logs are decided alike whether they are replayed whole or in segments."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from keycube.operators import writelog as WL

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
LOG = "seq long, issued_at timestamp, db int, op string, key string, field string, value string, ttl_s int, cap int"


def _log(spark, ops, keys: int, per_key: int, seed: int):
    """A made-up log in which keys often expire, some by times out of order."""
    rng, rows = random.Random(seed), []
    for i in range(keys * per_key):
        at = T0 + dt.timedelta(seconds=i // keys + rng.choice([0, 0, 0, -4, 5]))
        rows.append((i, at, 0, rng.choice(ops), f"k{i % keys}", "f", rng.choice(["1", "2", "x"]),
                     rng.choice([None, 0, 0, -1, 2, 5, 30]), None))
    return WL.prepare_commands(spark.createDataFrame(rows, LOG))


@pytest.mark.parametrize("ops", [WL.ALL_OPS, ("hset", "expire"), ("zadd", "zincrby", "hset", "hset", "expire"),
                                 ("incrbyfloat", "sadd", "lpush")])
def test_segments_agree_with_one_replay(spark, ops):
    cmds = _log(spark, ops, 60, 50, len(ops))
    first = int(T0.timestamp()) * 1_000_000
    dump = spark.createDataFrame(
        [(0, f"k{i}", ("string", "hash", "zset", "set", "list")[i % 5], None if i % 3 else first + i * 1_000_000)
         for i in range(0, 60, 2)], "db int, key string, dump_kind string, dump_exp_us long")
    whole, cut = (sorted(map(tuple, WL._fold_decisions(cmds, dump, rows).select(*WL.DECISION_SCHEMA.names).collect()), key=repr)
                  for rows in (10**6, 6))
    assert len(whole) == 60 * 50 + 60
    assert cut == whole


def test_hot_key_without_set_spreads(spark, monkeypatch):
    """One key's log reaches the replay as many segments."""
    cmds = _log(spark, ("hset", "expire"), 1, 2000, 1)
    dump = spark.createDataFrame([], "db int, key string, dump_kind string, dump_exp_us long")
    seen, original = [], WL._by_key_sorted

    def watch(rows, order, key=WL.KEY):
        seen.append(rows.where("seq >= 0").groupBy(*key).count().collect())
        return original(rows, order, key)

    monkeypatch.setattr(WL, "_by_key_sorted", watch)
    WL._fold_decisions(cmds, dump, 100)
    assert len(seen[0]) == 20 and max(r["count"] for r in seen[0]) <= 101
