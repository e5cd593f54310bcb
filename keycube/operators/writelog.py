"""Apply a command log to a keyspace snapshot.

Commands apply one by one in ``seq`` order. A key vanishes once a command's
``issued_at`` reaches its expiry; a later command starts it afresh (empty,
no expiry). ``set`` replaces a key of any kind; the other writers are
rejected on a key of another kind (``wrong_kind``) or when a score or
increment is not a number (``not_a_number``); ``expire`` sets the expiry of
a live key of any kind. Rejected commands change nothing.

The work is split in two levels.

Key level: each key's kind, expiry and *generation* (a new generation starts
whenever the key is created afresh) over time, and whether each command is
accepted. For keys whose commands never move the expiry and never ``set``
(for instance a leaderboard that only receives increments, however hot), the
outcome follows from a few aggregates: the snapshot kind holds until the
snapshot expiry, after which the first valid command fixes the kind for
good. For keys that are only ``set``, the last write decides. The remaining
keys go through a fold over small ``(seq, time, op, ttl)`` tuples, sorted by
sequence, in one ``mapInPandas`` loop per partition. The log of a key with
many commands is cut into segments that are replayed in parallel, each from
the state in which the key reaches it (see ``segments``).

Element level: the final elements of every live key come from aggregations
over the accepted commands of its final generation: last write per hash
field, set unions, the last ``zadd`` plus later increments per member, a base
value plus increments per counter. List positions come from ranks, and caps
from one aggregate per list; only a list with both capped ``lpush`` and
``rpush`` in its final generation is replayed per key. Ranks are taken within
value ranges, so no window orders a whole collection in one task.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keycube.functions.text import is_float_text
from keycube.operators.ranking import bucketed_rank, running_max
from keycube.operators.segments import first_states
from keycube.session import ensure_checkpoint_dir

# Kind written by each collection writer.
OP_KIND = {"set": "string", "incrbyfloat": "string", "hset": "hash", "zadd": "zset",
           "zincrby": "zset", "sadd": "set", "rpush": "list", "lpush": "list"}
# Writers whose positive ttl_s restarts the key's lifetime.
TTL_OPS = ("set", "hset", "zadd", "sadd", "rpush")
NUMERIC_OPS = ("zadd", "zincrby", "incrbyfloat")
ALL_OPS = ("set", "hset", "zadd", "zincrby", "incrbyfloat", "sadd", "rpush", "lpush", "expire")

KEY = ["db", "key"]
MICROS = 1_000_000
# Commands of one key that are replayed in one go, on average.
SEGMENT_ROWS = 20_000

DECISION_SCHEMA = T.StructType([
    T.StructField("db", T.IntegerType()), T.StructField("key", T.StringType()),
    T.StructField("seq", T.LongType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()), T.StructField("gen", T.LongType()),
    T.StructField("creates", T.BooleanType()),
    T.StructField("final_kind", T.StringType()), T.StructField("final_exp_us", T.LongType()),
    T.StructField("final_gen", T.LongType()),
])
REPLAY_SCHEMA = T.StructType([*DECISION_SCHEMA.fields, T.StructField("segment", T.LongType())])


def _op_kind(op: Column) -> Column:
    expr = None
    for name, kind in OP_KIND.items():
        cond = op == name
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr


def prepare_commands(commands: DataFrame, ops=ALL_OPS) -> DataFrame:
    """Commands of the chosen ops with their target kind and number check."""
    return (commands.where(F.col("op").isin(*ops))
            .select("seq", "db", "key", "op", "field", "value",
                    F.coalesce("ttl_s", F.lit(0)).alias("ttl_s"), "cap",
                    F.unix_micros("issued_at").alias("t_us"),
                    _op_kind(F.col("op")).alias("op_kind"),
                    F.when(F.col("op").isin(*NUMERIC_OPS), is_float_text("value"))
                     .otherwise(F.lit(True)).alias("num_ok")))


def snapshot_keys(elements: DataFrame) -> DataFrame:
    """Kind and expiry of every snapshot key."""
    return elements.groupBy(*KEY).agg(F.first("kind").alias("dump_kind"),
                                      F.max(F.unix_micros("expire_at")).alias("dump_exp_us"))


# --- key level: the per-key fold ---------------------------------------------------

def _decision_frame(cols: dict[str, list]) -> pd.DataFrame:
    out = pd.DataFrame({
        "db": pd.array(cols["db"], dtype="Int32"), "key": cols["key"],
        "seq": pd.array(cols["seq"], dtype="Int64"),
        "accepted": pd.array(cols["accepted"], dtype="boolean"), "reason": cols["reason"],
        "gen": pd.array(cols["gen"], dtype="Int64"),
        "creates": pd.array(cols["creates"], dtype="boolean"),
        "final_kind": cols["final_kind"],
        "final_exp_us": pd.array(cols["final_exp_us"], dtype="Int64"),
        "final_gen": pd.array(cols["final_gen"], dtype="Int64"),
        "segment": pd.array(cols["segment"], dtype="Int64"),
    })
    return out


def _fold_sorted(batches):
    """Replay every log segment of a partition whose rows arrive sorted by
    (db, key, segment, seq), the state at its start first (seq -1). State is
    carried across batch boundaries, so a segment may span batches; one Python
    loop serves the whole partition. A generation is numbered after the
    command that created it, so numbers grow from segment to segment; one
    that began before the segment counts as 0."""
    names = REPLAY_SCHEMA.names
    cols = {n: [] for n in names}

    def emit(db, key, seq, accepted, reason, gen, creates, fkind, fexp, fgen):
        for n, v in zip(names, (db, key, seq, accepted, reason, gen, creates, fkind, fexp,
                                fgen, cur[2])):
            cols[n].append(v)

    cur = None
    kind = exp = None
    gen = 0
    for pdf in batches:
        dump_exp = pdf["dump_exp_us"].astype("Int64")
        t_us = pdf["t_us"].astype("Int64")
        for db, key, segment, seq, t, op, ttl, num_ok, dkind, dexp in zip(
                pdf["db"], pdf["key"], pdf["segment"], pdf["seq"], t_us, pdf["op"], pdf["ttl_s"],
                pdf["num_ok"], pdf["dump_kind"], dump_exp):
            if cur != (db, key, segment):
                if cur is not None:
                    emit(cur[0], cur[1], None, None, None, None, None, kind, exp, gen)
                cur = (db, key, segment)
                kind, exp, gen = None, None, 0
            if seq < 0:
                kind = dkind
                exp = None if dexp is pd.NA else int(dexp)
                continue
            t = int(t)
            if kind is not None and exp is not None and t >= exp:
                kind, exp = None, None
            ttl = int(ttl)
            accepted, reason, creates = True, None, False
            if op == "set":
                gen = int(seq) + 1
                creates = True
                kind, exp = "string", (t + ttl * MICROS if ttl > 0 else None)
            elif op == "expire":
                if kind is not None:
                    exp = t + ttl * MICROS
            else:
                want = OP_KIND[op]
                if kind is not None and kind != want:
                    accepted, reason = False, "wrong_kind"
                elif not num_ok:
                    accepted, reason = False, "not_a_number"
                else:
                    if kind is None:
                        gen = int(seq) + 1
                        creates = True
                        kind, exp = want, None
                    if op in TTL_OPS and ttl > 0:
                        exp = t + ttl * MICROS
            emit(db, key, int(seq), accepted, reason, gen if accepted else None, creates,
                 None, None, None)
        if len(cols["db"]) >= 10_000:
            yield _decision_frame(cols)
            cols = {n: [] for n in names}
    if cur is not None:
        emit(cur[0], cur[1], None, None, None, None, None, kind, exp, gen)
    if cols["db"]:
        yield _decision_frame(cols)


def _by_key_sorted(df: DataFrame, order: list[str], key: list[str] = KEY) -> DataFrame:
    """Hash-partition by key with a fixed partition count (so adaptive
    execution does not fold the Python work into one task) and sort each
    partition by key and ``order``.

    The shuffle key is a hash column computed here, which no upstream
    operator can claim to satisfy: a union of inputs that are each
    partitioned by key would otherwise let the planner drop the shuffle
    while a key's rows still sit in different partitions."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (df.withColumn("_part", F.xxhash64(*key)).repartition(n, "_part")
            .sortWithinPartitions(*key, *order).drop("_part"))


def _fold_decisions(cmds: DataFrame, dump_keys: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    ensure_checkpoint_dir(cmds.sparkSession)
    seq = F.col("seq").cast("double")
    sizes = cmds.groupBy(*KEY).agg(F.min(seq).alias("_first"), F.max(seq).alias("_last"),
                                   F.ceil(F.count("*") / segment_rows).alias("_parts"))
    place = F.floor((seq - F.col("_first")) / (F.col("_last") - F.col("_first") + 1) * F.col("_parts"))
    # Keys that are replayed whole have the one segment -1.
    cut = cmds.join(sizes, KEY).withColumn("segment", F.when(F.col("_parts") == 1, F.lit(-1).cast("long"))
                                           .otherwise(F.least(place, F.col("_parts") - 1)))
    expiry = F.when((F.col("op") == "expire") | (F.col("op").isin(*TTL_OPS) & (F.col("ttl_s") > 0)),
                    F.col("t_us") + F.col("ttl_s").cast("long") * MICROS)
    changes = cut.where("_parts > 1").select(
        *KEY, "segment", "seq", "t_us", F.col("op_kind").alias("kind"), expiry.alias("expiry"),
        F.col("num_ok").alias("usable"), (F.col("op") == "set").alias("replaces"))
    whole, in_parts = (dump_keys.join(sizes.where(which), KEY, "left_semi") for which in ("_parts = 1", "_parts > 1"))
    starts = (whole.withColumn("segment", F.lit(-1).cast("long")).unionByName(first_states(changes, in_parts))
              .withColumn("seq", F.lit(-1).cast("long")))
    rows = cut.select(*KEY, "segment", "seq", "t_us", "op", "ttl_s", "num_ok").unionByName(starts, allowMissingColumns=True)
    # Computed once: generations and final states are read from it.
    folded = (_by_key_sorted(rows, ["seq"], [*KEY, "segment"])
              .mapInPandas(_fold_sorted, REPLAY_SCHEMA).checkpoint())
    decisions = folded.where(F.col("seq").isNotNull())
    # A generation may have begun in an earlier segment.
    begun = running_max(decisions.where("segment >= 0"), KEY, "seq", F.when(F.col("creates"), F.col("gen")), "begun")
    decisions = decisions.where("segment = -1").unionByName(
        begun.withColumn("gen", F.when(F.col("accepted"), F.coalesce("begun", F.lit(0).cast("long")))).drop("begun")).drop("segment")
    # Every segment reports a final state; the last one's counts.
    state = F.struct("final_kind", "final_exp_us")
    finals = (folded.where(F.col("seq").isNull()).groupBy(*KEY)
              .agg(F.max_by(state, "segment").alias("_s"), F.max("final_gen").alias("final_gen")))
    return decisions.unionByName(
        finals.select(*KEY, "_s.final_kind", "_s.final_exp_us", "final_gen"), allowMissingColumns=True)


# --- key level: keys whose last write decides ----------------------------------------

def _set_decisions(cmds: DataFrame) -> DataFrame:
    """Keys with no command but ``set``: each is accepted and starts a
    generation, and the last one leaves its expiry."""
    decisions = cmds.select(*KEY, "seq", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"),
                            (F.col("seq") + 1).alias("gen"), F.lit(True).alias("creates"))
    expiry = F.when(F.col("ttl_s") > 0, F.col("t_us") + F.col("ttl_s").cast("long") * MICROS)
    finals = cmds.groupBy(*KEY).agg(F.max_by(F.struct(expiry.alias("e")), "seq")["e"].alias("final_exp_us"),
                                    (F.max("seq") + 1).alias("final_gen"))
    return decisions.unionByName(finals.withColumn("final_kind", F.lit("string")), allowMissingColumns=True)


# --- key level: keys whose kind and expiry follow from aggregates --------------------

def _simple_decisions(cmds: DataFrame, dump_keys: DataFrame) -> DataFrame:
    """Keys with no ``set``, no ``expire`` and no lifetime-restarting ttl.

    Before the snapshot expiry the snapshot kind holds; from it on, the
    first command that would be accepted on an absent key creates the key
    with its kind and no expiry, which then never changes; if all are
    rejected, the key stays absent."""
    c = cmds.join(dump_keys, KEY, "left")
    in_snapshot = F.col("dump_kind").isNotNull() & (
        F.col("dump_exp_us").isNull() | (F.col("t_us") < F.col("dump_exp_us")))
    c = c.withColumn("_phase_a", in_snapshot)
    creators = (c.where(~F.col("_phase_a")).groupBy(*KEY)
                .agg(F.min(F.when(F.col("num_ok"), F.struct("seq", "op_kind"))).alias("_cr"), F.lit(True).alias("_expired")))
    c = c.join(creators, KEY, "left")
    cr_seq, cr_kind = F.col("_cr.seq"), F.col("_cr.op_kind")
    live_kind = (F.when(F.col("_phase_a"), F.col("dump_kind"))
                  .when(cr_seq.isNotNull() & (F.col("seq") >= cr_seq), cr_kind))
    reason = (F.when(live_kind.isNotNull() & (live_kind != F.col("op_kind")), F.lit("wrong_kind"))
               .when(~F.col("num_ok"), F.lit("not_a_number")))
    gen = F.when(F.col("_phase_a"), F.lit(0)).otherwise(cr_seq + 1).cast("long")
    decisions = c.select(
        *KEY, "seq", reason.isNull().alias("accepted"), reason.alias("reason"),
        F.when(reason.isNull(), gen).alias("gen"),
        (cr_seq.isNotNull() & (F.col("seq") == cr_seq)).alias("creates"),
        F.lit(None).cast("string").alias("final_kind"),
        F.lit(None).cast("long").alias("final_exp_us"), F.lit(None).cast("long").alias("final_gen"))
    keys = cmds.select(*KEY).distinct().join(dump_keys, KEY, "left").join(creators, KEY, "left")
    finals = keys.select(
        *KEY, F.lit(None).cast("long").alias("seq"), F.lit(None).cast("boolean").alias("accepted"),
        F.lit(None).cast("string").alias("reason"), F.lit(None).cast("long").alias("gen"),
        F.lit(None).cast("boolean").alias("creates"),
        F.when(F.col("_expired"), cr_kind).otherwise(F.col("dump_kind")).alias("final_kind"),
        F.when(F.col("_expired"), F.lit(None).cast("long"))
         .otherwise(F.col("dump_exp_us")).alias("final_exp_us"),
        F.coalesce(cr_seq + 1, F.lit(0)).cast("long").alias("final_gen"))
    return decisions.unionByName(finals)


def key_decisions(cmds: DataFrame, dump_keys: DataFrame) -> DataFrame:
    """Per command: accepted, reason, generation and whether it created the
    key; per key (rows with NULL seq): final kind, expiry and generation."""
    complex_flag = (F.col("op").isin("set", "expire")
                    | (F.col("op").isin(*TTL_OPS) & (F.col("ttl_s") > 0)))
    per_key = cmds.groupBy(*KEY).agg(
        F.when(F.min(F.col("op") == "set"), "set").when(F.max(complex_flag), "fold").otherwise("simple").alias("_way"))

    def going(way: str, df: DataFrame) -> DataFrame:
        return df.join(per_key.where(F.col("_way") == way).select(*KEY), KEY, "left_semi")

    simple = _simple_decisions(going("simple", cmds), going("simple", dump_keys))
    folded = _fold_decisions(going("fold", cmds), going("fold", dump_keys))
    last_set = _set_decisions(going("set", cmds))
    untouched = dump_keys.join(per_key, KEY, "left_anti").select(
        *KEY, F.lit(None).cast("long").alias("seq"), F.lit(None).cast("boolean").alias("accepted"),
        F.lit(None).cast("string").alias("reason"), F.lit(None).cast("long").alias("gen"),
        F.lit(None).cast("boolean").alias("creates"), F.col("dump_kind").alias("final_kind"),
        F.col("dump_exp_us").alias("final_exp_us"), F.lit(0).cast("long").alias("final_gen"))
    return (simple.unionByName(folded).unionByName(untouched)
            .unionByName(last_set, allowMissingColumns=True))


# --- element level -------------------------------------------------------------------

def _counter_base(elements: DataFrame, cmds: DataFrame, decided: DataFrame) -> DataFrame:
    """Base text of every string generation: the snapshot value (gen 0), the
    creating ``set`` value, or 0 for a counter created by an increment."""
    dump = elements.where(F.col("kind") == "string").select(
        *KEY, F.lit(0).cast("long").alias("gen"), F.col("value").alias("base"))
    created = (decided.where(F.col("creates") & (F.col("op_kind") == "string"))
               .select(*KEY, "gen", F.when(F.col("op") == "set", F.col("value"))
                       .otherwise(F.lit("0")).alias("base")))
    return dump.unionByName(created)


def _reject_increments(decided: DataFrame, bases: DataFrame) -> DataFrame:
    """Reject increments of counters whose current value is not a finite
    number: the generation started from other text, or earlier increments
    overflowed. Nothing else about the key changes."""
    counter = [*KEY, "gen"]
    incr = (F.col("op") == "incrbyfloat") & F.col("accepted")
    decided = decided.join(bases, counter, "left")
    bad_base = incr & ~F.col("creates") & ~is_float_text("base")
    # Only counters whose amounts could overflow together are summed in order.
    amount = F.when(incr, F.col("value").try_cast("double"))
    start = F.coalesce(F.col("base").try_cast("double"), F.lit(0.0))
    at_risk = (decided.where(incr).groupBy(*counter)
               .agg((F.sum(F.abs(amount)) + F.max(F.abs(start))).alias("_most"))
               .where(F.col("_most") == float("inf")).select(*counter))
    before = Window.partitionBy(*counter).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    current = start + F.coalesce(F.sum(amount).over(before), F.lit(0.0))
    overflowed = (decided.where(incr).join(at_risk, counter, "left_semi").select(*KEY, "seq", current.alias("_now"))
                  .where(F.abs("_now") == float("inf")).select(*KEY, "seq", F.lit(True).alias("_over")))
    bad = bad_base | F.col("_over").isNotNull()
    return (decided.join(overflowed, [*KEY, "seq"], "left")
            .withColumn("reason", F.when(bad, F.lit("not_a_number")).otherwise(F.col("reason")))
            .withColumn("accepted", F.col("accepted") & ~bad).drop("base", "_over"))


def resolve(elements: DataFrame, commands: DataFrame, ops=ALL_OPS) -> tuple[DataFrame, DataFrame]:
    """Decide every command; returns (decided commands, final key states).

    ``decided``: the prepared commands with ``accepted``, ``reason``, ``gen``
    and ``creates``. ``finals``: ``db, key, kind, exp_us, gen`` per key."""
    cmds = prepare_commands(commands, ops)
    dump_keys = snapshot_keys(elements)
    # Computed once: every command, final state and counter check reads them.
    ensure_checkpoint_dir(elements.sparkSession)
    dec = key_decisions(cmds, dump_keys).checkpoint()
    decided = cmds.join(dec.where(F.col("seq").isNotNull())
                        .select(*KEY, "seq", "accepted", "reason", "gen", "creates"), [*KEY, "seq"])
    finals = dec.where(F.col("seq").isNull()).select(
        *KEY, F.col("final_kind").alias("kind"), F.col("final_exp_us").alias("exp_us"),
        F.col("final_gen").alias("gen"))
    if "incrbyfloat" in ops:
        decided = _reject_increments(decided, _counter_base(elements, cmds, decided))
    return decided, finals


def _live_finals(finals: DataFrame, result_time: dt.datetime) -> DataFrame:
    r_us = int(result_time.timestamp() * MICROS)
    return finals.where(F.col("kind").isNotNull()
                        & (F.col("exp_us").isNull() | (F.col("exp_us") > r_us)))


def _final_gen_commands(decided: DataFrame, live: DataFrame, kind: str) -> DataFrame:
    return (decided.where(F.col("accepted") & (F.col("op_kind") == kind))
            .join(live.where(F.col("kind") == kind).select(*KEY, F.col("gen").alias("_fg")), KEY)
            .where(F.col("gen") == F.col("_fg")).drop("_fg"))


def _snapshot_elements(elements: DataFrame, live: DataFrame, kind: str) -> DataFrame:
    """Snapshot elements of keys whose final generation is the snapshot's."""
    keep = live.where((F.col("kind") == kind) & (F.col("gen") == 0)).select(*KEY)
    return elements.where(F.col("kind") == kind).join(keep, KEY, "left_semi")


def _strings(elements, decided, live) -> DataFrame:
    cmds = _final_gen_commands(decided, live, "string")
    incr = (cmds.where(F.col("op") == "incrbyfloat")
            .groupBy(*KEY).agg(F.sum(F.col("value").cast("double")).alias("_inc")))
    creator = (cmds.where(F.col("creates"))
               .select(*KEY, F.when(F.col("op") == "set", F.col("value"))
                       .otherwise(F.lit("0")).alias("_base")))
    snap = _snapshot_elements(elements, live, "string").select(*KEY, F.col("value").alias("_base"))
    base = creator.unionByName(snap)
    out = base.join(incr, KEY, "left")
    value = F.when(F.col("_inc").isNull(), F.col("_base")).otherwise(
        (F.col("_base").cast("double") + F.col("_inc")).cast("string"))
    return out.select(*KEY, F.lit("string").alias("kind"), F.lit(None).cast("string").alias("field"),
                      F.lit(None).cast("long").alias("pos"), value.alias("value"),
                      F.lit(None).cast("double").alias("score"),
                      F.col("_inc").isNotNull().alias("incremented"))


def _hashes(elements, decided, live) -> DataFrame:
    cmds = _final_gen_commands(decided, live, "hash").select(*KEY, "field", "value", "seq")
    snap = _snapshot_elements(elements, live, "hash").select(
        *KEY, "field", "value", F.lit(-1).cast("long").alias("seq"))
    last = cmds.unionByName(snap).groupBy(*KEY, "field").agg(
        F.max_by("value", "seq").alias("value"))
    return last.select(*KEY, F.lit("hash").alias("kind"), "field",
                       F.lit(None).cast("long").alias("pos"), "value",
                       F.lit(None).cast("double").alias("score"))


def _sets(elements, decided, live) -> DataFrame:
    cmds = _final_gen_commands(decided, live, "set").select(*KEY, "field")
    snap = _snapshot_elements(elements, live, "set").select(*KEY, "field")
    return cmds.unionByName(snap).distinct().select(
        *KEY, F.lit("set").alias("kind"), "field", F.lit(None).cast("long").alias("pos"),
        F.lit(None).cast("string").alias("value"), F.lit(None).cast("double").alias("score"))


def _join_member(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on ``(db, key, field)`` where a missing field matches a
    missing field."""
    r = right.withColumnRenamed("db", "_rdb").withColumnRenamed("key", "_rkey") \
        .withColumnRenamed("field", "_rfield")
    cond = [left["db"] == r["_rdb"], left["key"] == r["_rkey"],
            left["field"].eqNullSafe(r["_rfield"])]
    return left.join(r, cond, "left").drop("_rdb", "_rkey", "_rfield")


def _zsets(elements, decided, live) -> DataFrame:
    """Per member: the last ``zadd`` score (or the snapshot score, or 0) plus
    every later increment. Aggregations only, so a hot leaderboard spreads
    over tasks and combines map-side."""
    cmds = _final_gen_commands(decided, live, "zset").select(
        *KEY, "field", "seq", "op", F.col("value").cast("double").alias("_v"))
    snap = _snapshot_elements(elements, live, "zset").select(
        *KEY, "field", F.lit(-1).cast("long").alias("seq"), F.lit("zadd").alias("op"),
        F.col("score").alias("_v"))
    rows = cmds.unionByName(snap)
    last_set = (rows.where(F.col("op") == "zadd").groupBy(*KEY, "field")
                .agg(F.max_by("_v", "seq").alias("_base"), F.max("seq").alias("_base_seq")))
    members = _join_member(rows.select(*KEY, "field").distinct(), last_set)
    incs = (_join_member(rows.where(F.col("op") == "zincrby"), last_set)
            .where(F.col("_base_seq").isNull() | (F.col("seq") > F.col("_base_seq")))
            .groupBy(*KEY, "field").agg(F.sum("_v").alias("_inc")))
    out = _join_member(members, incs)
    # An untouched member keeps its stored score as it is (even a missing one).
    score = F.when(F.col("_inc").isNull(), F.col("_base")).otherwise(
        F.coalesce("_base", F.lit(0.0)) + F.col("_inc"))
    return out.select(*KEY, F.lit("zset").alias("kind"), "field",
                      F.lit(None).cast("long").alias("pos"), F.lit(None).cast("string").alias("value"),
                      score.alias("score"))


LIST_ITEM_SCHEMA = T.StructType([
    T.StructField("db", T.IntegerType()), T.StructField("key", T.StringType()),
    T.StructField("pos", T.LongType()), T.StructField("value", T.StringType()),
])


def _replay_lists(batches):
    """Replay the final generation of each list of a partition, rows sorted
    by (db, key, seq, pos) with snapshot items (seq -1) first."""
    out = {"db": [], "key": [], "pos": [], "value": []}

    def flush(cur, items):
        out["db"].extend([cur[0]] * len(items))
        out["key"].extend([cur[1]] * len(items))
        out["pos"].extend(range(len(items)))
        out["value"].extend(items)

    cur, items = None, []
    for pdf in batches:
        cap = pdf["cap"].astype("Int64")
        for db, key, seq, op, value, c in zip(pdf["db"], pdf["key"], pdf["seq"], pdf["op"],
                                              pdf["value"], cap):
            if cur != (db, key):
                if cur is not None:
                    flush(cur, items)
                cur, items = (db, key), []
            if seq < 0 or op == "rpush":
                items.append(value)
            else:
                items.insert(0, value)
                if c is not pd.NA and int(c) > 0:
                    del items[int(c):]
        if len(out["db"]) >= 10_000:
            yield pd.DataFrame({"db": pd.array(out["db"], dtype="Int32"), "key": out["key"],
                                "pos": pd.array(out["pos"], dtype="Int64"), "value": out["value"]})
            out = {"db": [], "key": [], "pos": [], "value": []}
    if cur is not None:
        flush(cur, items)
    if out["db"]:
        yield pd.DataFrame({"db": pd.array(out["db"], dtype="Int32"), "key": out["key"],
                            "pos": pd.array(out["pos"], dtype="Int64"), "value": out["value"]})


def _lists(elements, decided, live) -> DataFrame:
    cmds = _final_gen_commands(decided, live, "list").select(
        *KEY, "seq", "op", "value", "cap")
    snap = _snapshot_elements(elements, live, "list").select(
        *KEY, F.lit(-1).cast("long").alias("seq"), F.lit("snapshot").alias("op"), "value",
        F.lit(None).cast("int").alias("cap"), "pos")
    capped = (F.col("op") == "lpush") & (F.col("cap") > 0)
    # Where items also came in at the tail, what a cap removes depends on when.
    both_ends = (cmds.groupBy(*KEY).agg(F.max(capped).alias("_c"), F.max(F.col("op") == "rpush").alias("_t"))
                 .where("_c and _t").select(*KEY))
    rows = cmds.withColumn("pos", F.lit(None).cast("long")).unionByName(snap)
    replayed = _by_key_sorted(rows.join(both_ends, KEY, "left_semi"), ["seq", "pos"]) \
        .mapInPandas(_replay_lists, LIST_ITEM_SCHEMA)
    plain = rows.join(both_ends, KEY, "left_anti")
    # Others hold head pushes (newest first), then snapshot items, then tail
    # pushes in order.
    n_head = plain.where(F.col("op") == "lpush").groupBy(*KEY).agg(F.count(F.lit(1)).alias("_h"))
    n_snap = plain.where(F.col("op") == "snapshot").groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_s"))
    # Rank among the key's pushes of one side (by seq) or its snapshot items
    # (by pos), in buckets, so one enormous list is ranked by many tasks.
    plain = plain.withColumn("_order", F.when(F.col("op") == "snapshot", F.col("pos"))
                             .otherwise(F.col("seq")))
    ranked = bucketed_rank(plain, [*KEY, "op"], "_order", "_rank")
    ranked = ranked.join(n_head, KEY, "left").join(n_snap, KEY, "left")
    h, s = F.coalesce("_h", F.lit(0)), F.coalesce("_s", F.lit(0))
    pos = (F.when(F.col("op") == "lpush", h - 1 - F.col("_rank"))
            .when(F.col("op") == "snapshot", h + F.col("_rank"))
            .otherwise(h + s + F.col("_rank")))
    # Number head pushes 1, 2, ... and snapshot items 0, -1, ...: a push with a
    # cap leaves the numbers above its own minus the cap.
    number = F.when(F.col("op") == "lpush", F.col("_rank") + 1).otherwise(-F.col("_rank"))
    floors = ranked.where(capped).groupBy(*KEY).agg(F.max(number - F.col("cap")).alias("_floor"))
    kept = ranked.join(floors, KEY, "left").where(F.col("_floor").isNull() | (number > F.col("_floor")))
    positioned = kept.select(*KEY, pos.cast("long").alias("pos"), "value")
    return positioned.unionByName(replayed).select(
        *KEY, F.lit("list").alias("kind"), F.lit(None).cast("string").alias("field"), "pos",
        "value", F.lit(None).cast("double").alias("score"))


def final_elements(elements: DataFrame, decided: DataFrame, finals: DataFrame,
                   result_time: dt.datetime, kinds=("string", "hash", "set", "zset", "list")
                   ) -> DataFrame:
    """Every element of every key alive at ``result_time``, with its key's
    expiry, in the element-table shape (plus ``incremented`` for counters)."""
    live = _live_finals(finals, result_time)
    builders = {"string": _strings, "hash": _hashes, "set": _sets, "zset": _zsets, "list": _lists}
    parts = []
    for kind in kinds:
        part = builders[kind](elements, decided, live)
        if "incremented" not in part.columns:
            part = part.withColumn("incremented", F.lit(False))
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    exp = live.select(*KEY, F.timestamp_micros("exp_us").alias("expire_at"))
    return out.join(exp, KEY).select("db", "key", "kind", "field", "pos", "value", "score",
                                     "expire_at", "incremented")
