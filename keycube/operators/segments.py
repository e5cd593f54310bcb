"""Follow one key's kind and expiry through a long command log in parallel.

What a command does depends on the state that the key arrives in, so a log
cannot simply be cut and its parts replayed. But a whole segment can be
summed up without knowing that state: an absent key leaves it in one known
state, and a live key of a given kind in one that depends only on where its
expiry lies. Segments are summed up side by side; then the short summaries,
and not the commands, are walked in order to find each segment's first state.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("string", "hash", "zset", "set", "list")
ABSENT = (None, None)

# A key of ``kind`` (null: absent) that expires by ``up_to`` (null: whenever)
# leaves the segment as ``then_kind`` and ``then_exp``; the least ``up_to``
# counts, and without any row the key stays as it is.
SUMMARY = "db int, key string, segment long, kind string, up_to long, then_kind string, then_exp long"
STATES = "db int, key string, segment long, dump_kind string, dump_exp_us long"


class _Fate:
    """How a live key of one kind ends, by the expiry that it arrives with."""

    def __init__(self, kind: str):
        self.kind = kind
        self.limits: list[int] = []  # negated, so that they rise
        self.ends: list[tuple] = []
        self.otherwise: tuple | None = None  # None: as it came

    def end(self, expiry: int | None) -> tuple:
        n = 0 if expiry is None else bisect_right(self.limits, -expiry)
        found = self.ends[n - 1] if n else self.otherwise
        return (self.kind, expiry) if found is None else found

    def settle(self, end: tuple) -> None:
        """Every key that is still alive ends alike."""
        self.limits, self.ends, self.otherwise = [], [], end

    def vanish(self, time: int, end: tuple) -> None:
        """Keys that expire by ``time`` end like an absent one."""
        while self.limits and -self.limits[-1] <= time:
            self.limits.pop(), self.ends.pop()
        if (self.ends[-1] if self.ends else self.otherwise) != end:
            self.limits.append(-time), self.ends.append(end)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up segments whose commands arrive last first."""
    place, absent, fates = None, ABSENT, {}

    def summary() -> list[tuple]:
        rows = [(*place, None, None, *absent)]
        for kind, fate in fates.items():
            if fate.otherwise is not None:
                rows.append((*place, kind, None, *fate.otherwise))
            rows += [(*place, kind, -limit, *end) for limit, end in zip(fate.limits, fate.ends)]
        return rows

    for batch in batches:
        out = []
        for db, key, segment, time, kind, expiry, usable, replaces in zip(*(c.to_pylist() for c in batch.columns)):
            if place != (db, key, segment):
                out += summary() if place else []
                place, absent, fates = (db, key, segment), ABSENT, {k: _Fate(k) for k in KINDS}
            if kind and usable:
                absent = fates[kind].end(expiry)
            if replaces:
                for fate in fates.values():
                    fate.settle(absent)
            elif expiry is not None:
                for fate in fates.values():
                    if kind is None or (kind == fate.kind and usable):
                        fate.settle(fate.end(expiry))
            for fate in fates.values():
                fate.vanish(time, absent)
        yield _batch(out, SUMMARY)
    if place:
        yield _batch(summary(), SUMMARY)


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First state of every segment, from summaries in order."""
    place, state, after = None, ABSENT, ABSENT
    for batch in batches:
        out = []
        for db, key, segment, kind, up_to, *then in zip(*(c.to_pylist() for c in batch.columns)):
            if place != (db, key, segment):
                state = after if place and place[:2] == (db, key) else ABSENT
                place, after = (db, key, segment), state
                out.append((*place, *state))
            if kind == state[0] and (up_to is None or (state[1] is not None and state[1] <= up_to)):
                after = tuple(then)
        yield _batch(out, STATES)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)],
                                      [name for name, _ in fields])


def first_states(changes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """State (``dump_kind``, ``dump_exp_us``) in which each key reaches each
    of its segments.

    ``changes``: ``db, key, segment, seq``, the command's time ``t_us``, the
    ``kind`` it writes (null: it only sets the expiry), the ``expiry`` it sets
    (null: none), whether its value is ``usable`` and whether it ``replaces``
    a key of any kind. ``snapshot``: the keys' states before the first one."""
    parts = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    summed = (changes.withColumn("_part", F.xxhash64("db", "key", "segment")).repartition(parts, "_part")
              .sortWithinPartitions("db", "key", "segment", F.desc("seq"))
              .select("db", "key", "segment", "t_us", "kind", "expiry", "usable", "replaces")
              .mapInArrow(_summarise, SUMMARY))
    # The snapshot acts like a segment that turns an absent key into a live one.
    before = snapshot.select("db", "key", F.lit(-1).cast("long").alias("segment"), F.lit(None).cast("string").alias("kind"),
                             F.lit(None).cast("long").alias("up_to"), F.col("dump_kind").alias("then_kind"),
                             F.col("dump_exp_us").alias("then_exp"))
    return (before.unionByName(summed).withColumn("_part", F.xxhash64("db", "key")).repartition(parts, "_part")
            .sortWithinPartitions("db", "key", "segment", F.desc_nulls_first("up_to")).drop("_part")
            .mapInArrow(_walk, STATES).where("segment >= 0"))
