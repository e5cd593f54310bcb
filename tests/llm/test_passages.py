"""Repeated passages against a plain window table."""

import random

from keycube.llm.passages import drop_repeated_passages, repeated_passages


def plain_spans(rows, window):
    """Covered word positions of each row, from a table of all windows."""
    words = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, w in words:
        for s in range(len(w) - window + 1):
            key = tuple(w[s:s + window])
            if i is not None:
                first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        covered = {p for s in range(len(w) - window + 1) if i is not None and first[tuple(w[s:s + window])] < i
                   for p in range(s, s + window)}
        out.append((i, len(w), sorted(covered)))
    return sorted(out, key=str)


def test_spans_equal_plain_windows(spark):
    rng = random.Random(11)
    texts = [" ".join(rng.choices("abcdefghij", k=80)) for _ in range(6)]
    rows = []
    for i in range(80):
        a, b = rng.choice(texts).split(), rng.choice(texts).split()
        cut, to = rng.randrange(60), rng.randrange(5, 80)
        rows.append((rng.randrange(60), "  ".join([*rng.choices("xyz", k=rng.randrange(12)), *a[cut:to], *b[:rng.randrange(30)]])))
    rows += [(1, None), (2, ""), (None, texts[0]), (99, texts[0]), (98, "a " * 300), (97, "a " * 200)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id int, text string, block_hits int")
    for window in (8, 11):
        found = repeated_passages(docs, window).collect()
        spans = [(r.doc_id, r.repeats.n_words, [p for s in r.repeats.spans for p in range(s.start, s.stop)]) for r in found]
        assert sorted(spans, key=str) == plain_spans(rows, window)


def test_text_keeps_its_white_space(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "x\n a b c d e\ty  z"), (3, None)], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in drop_repeated_passages(docs, 4).collect()}
    assert kept == {1: "a b c d e", 2: "x\n y  z", 3: None}
    assert drop_repeated_passages(docs.limit(0), 4).columns == docs.columns
    assert drop_repeated_passages(docs.limit(0), 4).count() == 0


def test_passages_are_found_and_cut_by_one_python_process(spark, capsys):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "x a b c d e y")], "doc_id long, text string")
    cut = drop_repeated_passages(docs, 4)
    cut.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted(r.text for r in cut.collect()) == ["a b c d e", "x y"]
