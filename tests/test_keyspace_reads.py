"""Keyspace reads against reference SQL, and glob selection against a
brute-force matcher."""

from __future__ import annotations

import re

import pytest

from keycube.functions.glob import glob_match, parse_glob
from keycube.operators import keyspace as K
from keycube.plans import keyspace_reads as R
from oracle import assert_same_rows, duck

NAMES = ["load_keyspace_dump", "keys_by_list", "keys_by_type", "read_strings", "read_hashes",
         "read_lists", "read_sets", "read_zset_members", "read_zset_scores",
         "zset_score_range", "zset_rank_range", "zset_top_k", "zset_member_score",
         "sorted_listing", "lookup_by_keys", "multi_keyspace_read", "collection_stats",
         "merge_zsets", "distinct_values"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf_mid, name):
    job = getattr(R, name)
    assert_same_rows(job(spark, sf_mid), duck(sf_mid), getattr(R, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["load_keyspace_dump", "collection_stats", "zset_rank_range",
                                  "lookup_by_keys"])
def test_odd_tables(spark, odd_dir, name):
    job = getattr(R, name)
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), getattr(R, name.upper() + "_SQL"))


def brute_glob(pattern: str, key: str) -> bool:
    """Character-by-character recursive matcher, written independently."""
    def match(p: int, k: int) -> bool:
        if p == len(pattern):
            return k == len(key)
        c = pattern[p]
        if c == "*":
            return any(match(p + 1, j) for j in range(k, len(key) + 1))
        if k == len(key):
            return False
        if c == "?":
            return match(p + 1, k + 1)
        if c == "\\" and p + 1 < len(pattern):
            return key[k] == pattern[p + 1] and match(p + 2, k + 1)
        if c == "[" and "]" in pattern[p + 1:]:
            q = p + 1
            neg = pattern[q] == "^"
            if neg:
                q += 1
            hit = False
            while pattern[q] != "]":
                a = pattern[q]
                if a == "\\":
                    q += 1
                    a = pattern[q]
                if q + 2 < len(pattern) and pattern[q + 1] == "-" and pattern[q + 2] != "]":
                    lo, hi = sorted((a, pattern[q + 2]))
                    hit |= lo <= key[k] <= hi
                    q += 3
                else:
                    hit |= a == key[k]
                    q += 1
            return (hit != neg) and match(q + 1, k + 1)
        return key[k] == c and match(p + 1, k + 1)
    return match(0, 0)


KEYS = ["ab", "ac", "a*", "a.b", "Ab", "a\nb", "", "{u42}.x", "café", "user:100000017",
        "recent:100000002", "recent:100000004", "a]", "a-", "[x]", "a\\b", "日本"]
PATTERNS = ["a?", "a[^b]", "a\\*", "a.*", "{u42}.*", "*é*", "recent:10000000[0-3]", "*",
            "a*", "?", "a[a-c]", "a[]]", "a[-]", "\\[x\\]", "a\\\\b", "??", "a[c-a]", "",
            "*\n*"]


def test_glob_matches_brute_force(spark):
    df = spark.createDataFrame([(k,) for k in KEYS], "key string")
    for p in PATTERNS:
        got = sorted(r.key for r in df.where(glob_match("key", p)).collect())
        want = sorted(k for k in KEYS if brute_glob(p, k))
        assert got == want, p


def test_glob_examples(spark):
    df = spark.createDataFrame([(k,) for k in ["ab", "ac", "a*", "a.b", "Ab"]], "key string")
    keys = lambda p: sorted(r.key for r in df.where(glob_match("key", p)).collect())
    assert keys("a?") == sorted(["ab", "ac", "a*"])
    assert keys("a[^b]") == sorted(["ac", "a*"])
    assert keys("a\\*") == ["a*"]
    assert keys("a.*") == ["a.b"]


def test_glob_prefix_is_pushed():
    g = parse_glob("recent:10000000[0-3]")
    assert g.prefix == "recent:10000000" and not g.is_literal
    assert parse_glob("a\\*").is_literal and parse_glob("a\\*").literal == "a*"


def test_keys_by_pattern_brute_force(spark, sf_mid):
    live = R.snapshot(spark, sf_mid)
    got = {(r.pattern, r.key) for r in R.keys_by_pattern(spark, sf_mid).collect()}
    keys = {r.key for r in live.where("db = 0").select("key").distinct().collect()}
    want = {(p, k) for p in R.KEY_PATTERNS for k in keys if brute_glob(p, k)}
    assert got == want


RANKS = [((0, -1), "B a c d e"), ((0, 1), "B a"), ((-2, -1), "d e"), ((-99, 0), "B"),
         ((2, 99), "c d e"), ((3, 1), ""), ((0, -99), "")]


@pytest.mark.parametrize("bounds,expected", RANKS)
def test_rank_range_edges(spark, bounds, expected):
    zset = spark.createDataFrame(
        [(0, "z", m, float(s)) for m, s in [("a", 1), ("B", 1), ("c", 2), ("d", 3), ("e", 3)]],
        "db int, key string, member string, score double")
    rows = K.rank_range(zset, *bounds).orderBy("rank").collect()
    assert " ".join(r.member for r in rows) == expected
    full = ["B", "a", "c", "d", "e"]
    assert all(full[r.rank] == r.member for r in rows)


def test_score_range_edges(spark):
    zset = spark.createDataFrame(
        [(0, "z", m, float(s)) for m, s in [("a", 1), ("B", 1), ("c", 2), ("d", 3), ("e", 3)]],
        "db int, key string, member string, score double")
    assert sorted(r.member for r in K.score_range(zset, 2, 3).collect()) == ["c", "d", "e"]
    assert K.score_range(zset, 3, 2).count() == 0


def test_head_slice_uses_group_limit(spark, sf_mid):
    zsets = R._doc_zsets(spark, sf_mid)
    plan = K.rank_range(zsets, 0, 15)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    scan = R.read_zset_members(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"StartsWith\(key#\d+, doc:\)", scan) is not None
