"""Passage search against a plain scan, and its defined odd cases."""

import random

from keycube.llm.contamination import build_searches, drop_contaminated, find_passages, plain_words

ITEMS = [(1, "Alpha beta, gamma delta!"), (2, "one two"), (3, None), (4, "..."), (2, "beta gamma delta epsilon"),
         (5, "x x x x")]


def brute_force(text, items, window):
    words, hit, names = plain_words(text), set(), set()
    for item, body in items:
        pattern = plain_words(body)
        length = min(window, len(pattern))
        for p in range(len(pattern) - length + 1 if length else 0):
            for d in range(len(words) - length + 1):
                if words[d:d + length] == pattern[p:p + length]:
                    hit |= set(range(d, d + length))
                    names.add(str(item))
    return len(words), len(hit), sorted(names)


def test_search_equals_plain_scan(spark):
    rng = random.Random(3)
    vocabulary = "alpha beta gamma delta epsilon one two x Éa".split()
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 5, 40, 300]))), "clash") for i in range(60)]
    docs += [(60, None, "c"), (61, "", "c"), (61, "ALPHA-beta  gamma\n", "c"), (None, "one. two", "c")]
    frame = spark.createDataFrame(docs, "doc_id int, text string, item_text string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    for block_bytes in (1 << 20, 30):  # one block, and several
        found = find_passages(frame, items, window=3, block_bytes=block_bytes).collect()
        assert len(found) == len(docs)
        for row in found:
            hit = sum(s.stop - s.start for s in row.passages.spans)
            assert (row.passages.n_words, hit, row.passages["items"]) == brute_force(row.text, ITEMS, 3)


def test_repeated_words_and_one_word_items():
    search, = build_searches([("a", "x")], 10)
    assert [start for start, _ in search.occurrences([b"x", b"y", b"x"])] == [0, 2]
    search, = build_searches([("a", "x x x")], 10)
    assert [start for start, _ in search.occurrences([b"x"] * 5)] == [0, 1, 2]


def test_clean_documents_stay(spark):
    docs = spark.createDataFrame([(1, "say one two now", 0), (2, "two one", 0), (3, None, 0)],
                                 "doc_id int, text string, passages int")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]
    assert drop_contaminated(docs, items.limit(0)).count() == 3
    assert drop_contaminated(docs.limit(0), items).count() == 0
