"""Physical-plan checks and property tests."""

from __future__ import annotations

import datetime as dt

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keycube.operators import keyspace as K
from keycube.operators import writelog as WL
from keycube.plans import keyspace_reads as R
from keycube.plans import live_metrics as L

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, sf_small):
    p = plan(L.signin_users(spark, sf_small))
    assert "BroadcastHashJoin" in p
    assert "Generate" in p
    assert not any(n in p for n in PYTHON_NODES)


def test_metric_plans_stay_on_the_jvm(spark, sf_small):
    for job in (L.cell_members, L.legacy_cell_export, L.daily_cell_retention):
        p = plan(job(spark, sf_small))
        assert not any(n in p for n in PYTHON_NODES), job.__name__


def formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(),
                                                             "formatted")


def test_keyspace_scan_pushdown(spark, sf_small):
    p = formatted(R.read_hashes(spark, sf_small))
    pushed = [line for line in p.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "EqualTo(kind,hash)" in pushed[0] and "EqualTo(db,0)" in pushed[0]
    assert "StringStartsWith(key,user:)" in pushed[0]


def test_top_k_is_take_ordered(spark, sf_small):
    assert "TakeOrderedAndProject" in plan(R.zset_top_k(spark, sf_small))


# --- properties -----------------------------------------------------------------------

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
OPS = ["hset", "zadd", "zincrby", "incrbyfloat", "sadd", "rpush", "lpush"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(OPS), st.sampled_from(["1", "x", "2.5"]),
                          st.integers(0, 50)), min_size=1, max_size=12),
       st.sampled_from([None, "string", "hash", "zset", "set", "list"]),
       st.sampled_from([None, 10, 30]))
@example(cmds=[("zadd", "x", 10)], dump_kind="string", dump_exp_min=10)
def test_aggregate_key_path_agrees_with_fold(spark, cmds, dump_kind, dump_exp_min):
    """Keys without set, expire or lifetime ttl: the aggregate path and the
    ordered replay reach the same decisions and final state."""
    rows = [(i, T0 + dt.timedelta(minutes=m), 0, op, "k", "f", v, 0, 3)
            for i, (op, v, m) in enumerate(sorted(cmds, key=lambda c: c[2]))]
    commands = spark.createDataFrame(
        rows, "seq long, issued_at timestamp, db int, op string, key string, field string, "
              "value string, ttl_s int, cap int")
    prepared = WL.prepare_commands(commands)
    if dump_kind is None:
        dump = spark.createDataFrame([], "db int, key string, dump_kind string, dump_exp_us long")
    else:
        exp = None if dump_exp_min is None else int(
            (T0 + dt.timedelta(minutes=dump_exp_min)).timestamp() * 1_000_000)
        dump = spark.createDataFrame([(0, "k", dump_kind, exp)],
                                     "db int, key string, dump_kind string, dump_exp_us long")
    cols = ["seq", "accepted", "reason", "gen", "creates", "final_kind", "final_exp_us",
            "final_gen"]
    simple = sorted((tuple(r) for r in WL._simple_decisions(prepared, dump).select(*cols)
                     .collect()), key=repr)
    folded = sorted((tuple(r) for r in WL._fold_decisions(prepared, dump).select(*cols)
                     .collect()), key=repr)
    assert simple == folded


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.text("abcAB", min_size=1, max_size=3), st.integers(0, 4)),
                min_size=0, max_size=8, unique_by=lambda x: x[0]),
       st.integers(-6, 6), st.integers(-6, 6))
def test_rank_slices_match_python(spark, members, start, end):
    zset = spark.createDataFrame([(0, "z", m, float(s)) for m, s in members],
                                 "db int, key string, member string, score double")
    ordered = [m for m, _ in sorted(members, key=lambda x: (x[1], x[0].encode()))]
    n = len(ordered)
    lo = max(start + n if start < 0 else start, 0)
    hi = min(end + n if end < 0 else end, n - 1)
    want = ordered[lo:hi + 1] if lo <= hi else []
    got = [r.member for r in K.rank_range(zset, start, end).orderBy("rank").collect()]
    assert got == want
