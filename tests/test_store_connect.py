"""Import and export through a caller-supplied client, checked against a
file-backed stand-in store made up for the test (no live store here)."""

from __future__ import annotations

import json
import os

from keycube.connect.store import export_commands, store_export, store_import
from keycube.functions.glob import parse_glob


class FileStore:
    """A stand-in store: the snapshot is a JSON file; sent commands are
    appended as JSON lines to a per-client log file."""

    def __init__(self, root, endpoint):
        self.root, self.endpoint = root, endpoint
        self.log = open(os.path.join(root, f"log-{endpoint}-{os.getpid()}-{id(self)}.jsonl"), "a")

    def _snapshot(self):
        with open(os.path.join(self.root, f"snap-{self.endpoint}.json")) as f:
            return json.load(f)

    def scan(self, pattern, db):
        import re
        rx = re.compile(parse_glob(pattern).regex.replace("(?s)\\A", "").replace("\\z", ""),
                        re.S)
        return sorted({r[0] for r in self._snapshot() if r[1] == db and rx.fullmatch(r[0])})

    def fetch(self, keys, db):
        wanted = set(keys)
        return [tuple(r[0:1] + r[2:]) for r in self._snapshot() if r[1] == db and r[0] in wanted]

    def send(self, commands):
        for c in commands:
            self.log.write(json.dumps(c) + "\n")

    def close(self):
        self.log.close()


def make_factory(root):
    return lambda endpoint: FileStore(root, endpoint)


def test_import_reads_every_endpoint(spark, scratch_dir):
    snap = {"e1": [["a", 0, "string", None, None, "1", None, None],
                   ["h", 0, "hash", "f", None, "v", None, None],
                   ["b", 1, "list", None, 0, "x", None, None]],
            "e2": [["z", 0, "zset", "m", None, None, 2.5, None]]}
    for e, rows in snap.items():
        with open(os.path.join(scratch_dir, f"snap-{e}.json"), "w") as f:
            json.dump(rows, f)
    df = store_import(spark, ["e1", "e2"], [0, 1], make_factory(scratch_dir))
    got = sorted((r.db, r.key, r.kind) for r in df.collect())
    assert got == [(0, "a", "string"), (0, "h", "hash"), (0, "z", "zset"), (1, "b", "list")]


def test_export_sends_each_key_once_in_order(spark, scratch_dir):
    rows = [(0, "l", "list", None, 1, "b", None, None), (0, "l", "list", None, 0, "a", None, None),
            (0, "s", "string", None, None, "v", None, None),
            (2, "z", "zset", "m", None, None, 1.5, None), (2, "z", "zset", "no score", None, None, None, None)]
    df = spark.createDataFrame(rows, "db int, key string, kind string, field string, pos long, "
                                     "value string, score double, expire_at timestamp")
    store_export(df, lambda db, key: "e1", make_factory(scratch_dir))
    sent = []
    for name in os.listdir(scratch_dir):
        if name.startswith("log-"):
            with open(os.path.join(scratch_dir, name)) as f:
                sent += [json.loads(line) for line in f]
    lists = [c for c in sent if c[2] == "l"]
    assert lists == [["del", 0, "l"], ["rpush", 0, "l", "a"], ["rpush", 0, "l", "b"]]
    assert ["set", 0, "s", "v"] in sent and ["zadd", 2, "z", "m", 1.5] in sent


def test_export_commands_table(spark):
    rows = [(0, "l", "list", None, 1, "b", None, None), (0, "l", "list", None, 0, "a", None, None),
            (0, "s", "string", None, None, "v", None, "2026-04-07 00:00:00")]
    df = spark.createDataFrame(rows, "db int, key string, kind string, field string, pos long, "
                                     "value string, score double, expire_at string")
    df = df.withColumn("expire_at", df["expire_at"].cast("timestamp"))
    got = sorted((r.key, r.step, r.op, r.value) for r in export_commands(df).collect())
    assert [g for g in got if g[0] == "l"] == [("l", 0, "del", None), ("l", 1, "rpush", "a"),
                                               ("l", 2, "rpush", "b")]
    s = [g for g in got if g[0] == "s"]
    assert [g[2] for g in s] == ["del", "set", "expireat"]
