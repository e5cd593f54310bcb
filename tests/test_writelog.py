"""Applying the command log, against a brute-force sequential store."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from keycube.operators import writelog as WL
from keycube.plans import writelog as P
from keycube.sources.keyspace import ELEMENT_COLUMNS, ELEMENT_SCHEMA
from writelog_sim import run

R_US = int(P.RESULT_TIME.timestamp() * 1_000_000)


def _us(ts):
    if ts is None:
        return None
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(round(ts.timestamp() * 1_000_000))


def _inputs(spark, tables_dir):
    dump = spark.read.parquet(f"{tables_dir}/kv_dump.parquet").distinct().collect()
    rows = [dict(db=r.db, key=r.key, kind=r.kind, field=r.field, pos=r.pos, value=r.value,
                 score=r.score, expire_us=_us(r.expire_at)) for r in dump]
    cmds = [dict(seq=r.seq, t_us=_us(r.issued_at), db=r.db, op=r.op, key=r.key, field=r.field,
                 value=r.value, ttl_s=r.ttl_s, cap=r.cap)
            for r in spark.read.parquet(f"{tables_dir}/kv_writes.parquet").collect()]
    return rows, cmds


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    from data_dirs import data_root
    tables_dir = f"{data_root()}/{request.param}"
    return tables_dir, _inputs(spark, tables_dir)


def _exp(e):
    return e["exp"]


def _close(a, b):
    if a is None or b is None:
        return a is b
    return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _norm_rows(rows):
    out = set()
    for r in rows:
        out.add(tuple(round(x, 6) if isinstance(x, float) and math.isfinite(x) else x for x in r))
    return out


def test_upsert_strings(spark, case):
    tables_dir, (dump, cmds) = case
    _, live = run(dump, cmds, {"set"}, R_US)
    want = {(k[0], k[1], e["data"], _exp(e)) for k, e in live.items() if e["kind"] == "string"}
    got = {(r.db, r.key, r.value, _us(r.expire_at)) for r in P.upsert_strings(spark, tables_dir).collect()}
    assert got == want


def test_upsert_hash(spark, case):
    tables_dir, (dump, cmds) = case
    _, live = run(dump, cmds, {"hset"}, R_US)
    want = {(k[0], k[1], f, v, _exp(e)) for k, e in live.items() if e["kind"] == "hash"
            for f, v in e["data"].items()}
    got = {(r.db, r.key, r.field, r.value, _us(r.expire_at))
           for r in P.upsert_hash(spark, tables_dir).collect()}
    assert got == want


def test_upsert_zset(spark, case):
    tables_dir, (dump, cmds) = case
    _, live = run(dump, cmds, {"zadd"}, R_US)
    want = _norm_rows((k[0], k[1], m, s, _exp(e)) for k, e in live.items()
                      if e["kind"] == "zset" for m, s in e["data"].items())
    got = _norm_rows((r.db, r.key, r.member, r.score, _us(r.expire_at))
                     for r in P.upsert_zset(spark, tables_dir).collect())
    assert got == want


def test_add_to_set(spark, case):
    tables_dir, (dump, cmds) = case
    _, live = run(dump, cmds, {"sadd"}, R_US)
    want = {(k[0], k[1], m, _exp(e)) for k, e in live.items() if e["kind"] == "set"
            for m in e["data"]}
    got = {(r.db, r.key, r.member, _us(r.expire_at)) for r in P.add_to_set(spark, tables_dir).collect()}
    assert got == want


@pytest.mark.parametrize("op,job", [("rpush", P.append_list), ("lpush", P.push_capped_list)])
def test_lists(spark, case, op, job):
    tables_dir, (dump, cmds) = case
    _, live = run(dump, cmds, {op}, R_US)
    want = {(k[0], k[1], i, v, _exp(e)) for k, e in live.items() if e["kind"] == "list"
            for i, v in enumerate(e["data"])}
    got = {(r.db, r.key, r.pos, r.value, _us(r.expire_at)) for r in job(spark, tables_dir).collect()}
    assert got == want


def test_increment_counter(spark, case):
    tables_dir, (dump, cmds) = case
    _, live = run(dump, cmds, {"incrbyfloat"}, R_US)
    want = {(k[0], k[1]): float(e["data"]) for k, e in live.items()
            if e["kind"] == "string" and e["touched"]}
    got = {(r.db, r.key): r.value for r in P.increment_counter(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    assert all(_close(got[k], want[k]) for k in want)


def test_increment_zset(spark, case):
    tables_dir, (dump, cmds) = case
    _, live = run(dump, cmds, {"zincrby"}, R_US)
    want = {(k[0], k[1], m): s for k, e in live.items()
            if e["kind"] == "zset" and e["touched"] for m, s in e["data"].items()}
    got = {(r.db, r.key, r.member): r.score for r in P.increment_zset(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    assert all(_close(got[k], want[k]) for k in want)


def test_expire_keys(spark, case):
    tables_dir, (dump, cmds) = case
    _, live = run(dump, cmds, {"expire"}, R_US)
    want = {(k[0], k[1], e["kind"], _exp(e)) for k, e in live.items()}
    got = {(r.db, r.key, r.kind, _us(r.expire_at)) for r in P.expire_keys(spark, tables_dir).collect()}
    assert got == want


def test_write_rejects(spark, case):
    tables_dir, (dump, cmds) = case
    store, _ = run(dump, cmds, set(P.WL.ALL_OPS), R_US)
    got = {tuple(r) for r in P.write_rejects(spark, tables_dir).collect()}
    assert got == set(store.rejects)


def test_apply_write_log(spark, case):
    tables_dir, (dump, cmds) = case
    _, live = run(dump, cmds, set(P.WL.ALL_OPS), R_US)
    want = {}
    for k, e in live.items():
        kind, d = e["kind"], e["data"]
        if kind == "string":
            want[(k[0], k[1], None, None)] = (kind, d, None, _exp(e))
        elif kind == "hash":
            for f, v in d.items():
                want[(k[0], k[1], f, None)] = (kind, v, None, _exp(e))
        elif kind == "set":
            for m in d:
                want[(k[0], k[1], m, None)] = (kind, None, None, _exp(e))
        elif kind == "zset":
            for m, s in d.items():
                want[(k[0], k[1], m, None)] = (kind, None, s, _exp(e))
        else:
            for i, v in enumerate(d):
                want[(k[0], k[1], None, i)] = (kind, v, None, _exp(e))
    got = {(r.db, r.key, r.field, r.pos): (r.kind, r.value, r.score, _us(r.expire_at))
           for r in P.apply_write_log(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    for k, (kind, value, score, exp) in want.items():
        g = got[k]
        assert g[0] == kind and g[3] == exp, k
        assert _close(g[2], score), k
        if kind == "string" and value != g[1]:
            assert _close(float(g[1]), float(value)), k
        else:
            assert g[1] == value, k


# --- made-up logs: hot keys, caps and overflows -----------------------------------------

LOG = "seq long, issued_at timestamp, db int, op string, key string, field string, value string, ttl_s int, cap int"


def _merged(spark, dump, log, ops):
    """(live elements, rejects) of the jobs and of the sequential model."""
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    elements = spark.createDataFrame(dump, ELEMENT_SCHEMA)
    rows = [(i, t0 + dt.timedelta(seconds=i), 0, op, key, None, value, ttl, cap)
            for i, (op, key, value, ttl, cap) in enumerate(log)]
    decided, finals = (df.checkpoint() for df in WL.resolve(
        elements.select(*ELEMENT_COLUMNS), spark.createDataFrame(rows, LOG), ops))
    out = WL.final_elements(elements.select(*ELEMENT_COLUMNS), decided, finals, t0 + dt.timedelta(days=1)).collect()
    rejects = sorted(r.seq for r in decided.where("not accepted").collect())
    model_dump = [dict(key=k, kind=kind, field=f, pos=p, value=v, score=s, expire_us=None, db=db)
                  for k, kind, f, p, v, s, _, db in dump]
    cmds = [dict(seq=r[0], t_us=_us(r[1]), db=0, op=r[3], key=r[4], field=r[5], value=r[6], ttl_s=r[7], cap=r[8])
            for r in rows]
    store, live = run(model_dump, cmds, ops, _us(t0 + dt.timedelta(days=1)))
    return out, rejects, live, sorted(r[0] for r in store.rejects)


def test_hot_key_with_many_sets(spark):
    rng = random.Random(3)
    log = [(rng.choice(["set", "incrbyfloat", "expire", "rpush"]), rng.choice("aab"), str(rng.randrange(9)),
            rng.choice([0, 0, 2, 90_000]), None) for _ in range(800)]
    out, rejects, live, expected = _merged(spark, [("a", "string", None, None, "5", None, None, 0)], log, WL.ALL_OPS)
    assert rejects == expected
    strings = {r.key: float(r.value) for r in out if r.kind == "string"}
    assert strings == {k[1]: float(e["data"]) for k, e in live.items() if e["kind"] == "string"}


def test_capped_lists(spark):
    rng = random.Random(4)
    dump = [(k, "list", None, p, f"{k}{p}", None, None, 0) for k in "abc" for p in range(6)]
    log = [("lpush" if k != "c" or rng.random() < 0.7 else "rpush", k, str(i), 0, rng.choice([None, 0, 3, 5, 9]))
           for i, k in enumerate(rng.choices("abcd", k=120))]
    out, _, live, _ = _merged(spark, dump, log, WL.ALL_OPS)
    lists = {}
    for r in sorted((r for r in out if r.kind == "list"), key=lambda r: r.pos):
        lists.setdefault(r.key, []).append((r.pos, r.value))
    assert lists == {k[1]: list(enumerate(e["data"])) for k, e in live.items() if e["data"]}


def test_overflowed_counter_rejects_increments(spark):
    log = [("incrbyfloat", "n", v, 0, None) for v in ("1e308", "1e308", "1")]
    out, rejects, _, expected = _merged(spark, [], log, ("incrbyfloat",))
    assert rejects == expected == [2]
    assert [float(r.value) for r in out] == [float("inf")]
