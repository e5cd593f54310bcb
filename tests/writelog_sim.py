"""A plain sequential key-value store used as the brute-force reference for
applying a command log: every command is replayed in seq order against
Python dictionaries."""

from __future__ import annotations

import math
import re

FLOAT_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
KINDS = {"set": "string", "incrbyfloat": "string", "hset": "hash", "zadd": "zset",
         "zincrby": "zset", "sadd": "set", "rpush": "list", "lpush": "list"}
TTL_OPS = {"set", "hset", "zadd", "sadd", "rpush"}


def is_number(text) -> bool:
    if text is None or not FLOAT_TEXT.fullmatch(text):
        return False
    try:
        return math.isfinite(float(text))
    except ValueError:
        return False


class Store:
    def __init__(self, dump_rows):
        """dump_rows: dicts with db, key, kind, field, pos, value, score, expire_us."""
        self.keys = {}
        lists = {}
        for r in dump_rows:
            k = (r["db"], r["key"])
            entry = self.keys.setdefault(k, {"kind": r["kind"], "exp": r["expire_us"],
                                             "data": None, "touched": False})
            kind = r["kind"]
            if kind == "string":
                entry["data"] = r["value"]
            elif kind == "hash":
                entry["data"] = entry["data"] or {}
                entry["data"][r["field"]] = r["value"]
            elif kind == "set":
                entry["data"] = entry["data"] or set()
                entry["data"].add(r["field"])
            elif kind == "zset":
                entry["data"] = entry["data"] or {}
                entry["data"][r["field"]] = r["score"]
            elif kind == "list":
                lists.setdefault(k, []).append((r["pos"], r["value"]))
        for k, items in lists.items():
            self.keys[k]["data"] = [v for _, v in sorted(items, key=lambda x: x[0])]
        self.rejects = []

    def _alive(self, k, t):
        e = self.keys.get(k)
        if e is None:
            return None
        if e["exp"] is not None and t >= e["exp"]:
            del self.keys[k]
            return None
        return e

    def apply(self, c):
        k, t, op, ttl = (c["db"], c["key"]), c["t_us"], c["op"], c["ttl_s"] or 0
        e = self._alive(k, t)
        if op == "set":
            self.keys[k] = {"kind": "string", "data": c["value"],
                            "exp": t + ttl * 1_000_000 if ttl > 0 else None, "touched": False}
            return
        if op == "expire":
            if e is not None:
                e["exp"] = t + ttl * 1_000_000
            return
        want = KINDS[op]
        if e is not None and e["kind"] != want:
            self.rejects.append((c["seq"], op, c["db"], c["key"], "wrong_kind"))
            return
        if op in ("zadd", "zincrby", "incrbyfloat") and not is_number(c["value"]):
            self.rejects.append((c["seq"], op, c["db"], c["key"], "not_a_number"))
            return
        if op == "incrbyfloat" and e is not None and not is_number(e["data"]):
            self.rejects.append((c["seq"], op, c["db"], c["key"], "not_a_number"))
            return
        if e is None:
            empty = {"hash": {}, "zset": {}, "set": set(), "list": [], "string": "0"}[want]
            e = self.keys[k] = {"kind": want, "data": empty, "exp": None, "touched": False}
        e["touched"] = True
        d = e["data"]
        if op == "hset":
            d[c["field"]] = c["value"]
        elif op == "sadd":
            d.add(c["field"])
        elif op == "zadd":
            d[c["field"]] = float(c["value"])
        elif op == "zincrby":
            old = d.get(c["field"])
            d[c["field"]] = (0.0 if old is None else old) + float(c["value"])
        elif op == "incrbyfloat":
            e["data"] = repr(float(d) + float(c["value"]))
        elif op == "rpush":
            d.append(c["value"])
        elif op == "lpush":
            d.insert(0, c["value"])
            if c["cap"] is not None and c["cap"] > 0:
                del d[c["cap"]:]
        if op in TTL_OPS and ttl > 0:
            e["exp"] = t + ttl * 1_000_000

    def live(self, t):
        return {k: e for k, e in self.keys.items() if e["exp"] is None or e["exp"] > t}


def run(dump_rows, commands, ops, result_us):
    store = Store(dump_rows)
    for c in sorted(commands, key=lambda c: c["seq"]):
        if c["op"] in ops:
            store.apply(c)
    return store, store.live(result_us)
