"""Repeated byte strings against a plain table of all strings."""

import random

import numpy as np
import pytest

from keycube.llm.codes import held_earlier
from keycube.llm.repeats import anchors, kept_bytes, repeat_reach, repeated_strings


def plain_covered(texts, length):
    """Covered byte positions of each text."""
    data = [(t or "").encode() for t in texts]
    count = {}
    for d in data:
        for s in range(len(d) - length + 1):
            count[d[s:s + length]] = count.get(d[s:s + length], 0) + 1
    return [sorted({p for s in range(len(d) - length + 1) if count[d[s:s + length]] > 1 for p in range(s, s + length)})
            for d in data]


def test_reach_equals_all_pairs():
    rng = random.Random(4)
    for _ in range(200):
        rows = sorted({("".join(rng.choices("ab", k=rng.randrange(7))), "".join(rng.choices("ab", k=rng.randrange(1, 7))))
                       for _ in range(rng.randrange(2, 25))}, key=lambda r: r[1])
        before, after = [b.encode() for b, _ in rows], [a.encode() for _, a in rows]
        expected = []
        for i in range(len(rows)):
            best = (0, 0)
            for j in range(len(rows)):
                left = next((k for k, (x, y) in enumerate(zip(before[i][::-1], before[j][::-1])) if x != y), min(len(before[i]), len(before[j])))
                right = next((k for k, (x, y) in enumerate(zip(after[i], after[j])) if x != y), min(len(after[i]), len(after[j])))
                if i != j and left + right >= 5:
                    best = (max(best[0], left), max(best[1], right))
            expected.append(best)
        assert repeat_reach(before, after, 5) == expected


def test_each_string_holds_an_anchor_chosen_by_its_content():
    rng = random.Random(5)
    data = bytes(rng.choices(range(97, 123), k=3000))
    at, _ = anchors(data * 2, 100)
    assert all(any(s <= a <= s + 36 for a in at) for s in range(0, 5901, 7))
    assert set(at[(at > 100) & (at < 2800)] + 3000) <= set(at)
    assert len(anchors(data[:99], 100)[0]) == 0


def test_common_codes_are_sent_once(spark):
    """However many documents hold them."""
    docs = spark.range(60).selectExpr("id", "array(7, 1000 + id div 2) AS codes")
    found = held_earlier(docs, lambda codes: (np.array(codes, np.uint64),) * 2, 256, common=2).collect()
    assert [r.code for r in found if r.doc is None] == [7]
    assert sorted((r.code, r.doc) for r in found if r.doc is not None) == [(1000 + i // 2, i) for i in range(60)]


@pytest.mark.parametrize("group_rows", [20_000, 2])
def test_spans_equal_plain_strings(spark, group_rows):
    rng = random.Random(6)
    pieces = ["".join(rng.choices("abcdefgh é", k=rng.randrange(60, 260))) for _ in range(8)]
    texts = ["".join(rng.choices([*pieces, "x", "yz", "ü"], k=rng.randrange(1, 6))) for _ in range(60)]
    texts += [None, "", "z" * 400, texts[0], pieces[0] + "q" * 101, "ab" * 90]
    docs = spark.createDataFrame([(i % 50, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, text_key int")
    found = repeated_strings(docs.withColumn("n", docs.doc_id), 100, group_rows=group_rows)
    rows = found.withColumn("kept", kept_bytes("text", "repeats")).collect()
    expected = {(t, tuple(c)) for t, c in zip(texts, plain_covered(texts, 100))}
    assert len(rows) == len(texts)
    for r in rows:
        covered = tuple(p for s in r.repeats for p in range(s.start, s.stop))
        assert (r.text, covered) in expected
        cut, data = set(covered), (r.text or "").encode()
        assert r.kept == bytes(b for p, b in enumerate(data) if p not in cut)
    assert repeated_strings(docs.limit(0), 100).count() == 0
