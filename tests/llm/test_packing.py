"""Exact round trips of packed documents, and BM25 against its formula."""

import math
import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from keycube.llm import packing
from keycube.llm.packing import Bm25Index, WordTokenizer, pack, packed_documents


@pytest.fixture(scope="module")
def tokenizer_file():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_scores_equal_formula():
    docs = [np.array(d) for d in ([1, 1, 2], [2, 3], [1, 4, 4, 4, 9])]
    mean = sum(map(len, docs)) / 3

    def score(query, doc):
        total = 0
        for term in set(query.tolist()):
            tf, df = doc.tolist().count(term), sum(term in d for d in docs)
            total += math.log1p((3 - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(doc) / mean))
        return total

    index = Bm25Index(docs)
    for q in range(3):
        assert index.scores(q) == pytest.approx([score(docs[q], d) for d in docs])


def test_every_token_is_packed_once_next_to_related_text():
    rng = np.random.default_rng(1)
    docs = [rng.integers(100 * (i % 2), 100 * (i % 2) + 60, rng.integers(1, 70)) for i in range(80)] + [np.arange(700)]
    seen, sequences = defaultdict(list), defaultdict(list)
    for doc, start, length, sequence, offset in pack(docs, 64):
        seen[doc].append((start, length))
        sequences[sequence].append((offset, length, doc))
    for d, pieces in seen.items():
        assert [s for s, _ in sorted(pieces)] == np.cumsum([0, *(n for _, n in sorted(pieces))])[:-1].tolist()
        assert sum(n for _, n in pieces) == len(docs[d])
    assert len(seen) == len(docs)
    sizes = [sum(n for _, n, _ in s) for s in sequences.values()]
    assert all(n & (n - 1) == 0 for n in sizes) and sizes.count(64) == sum(map(len, docs)) // 64
    pure = [len({d % 2 for _, _, d in s if d < 80}) == 1 for s in sequences.values()]
    assert np.mean(pure[:20]) > 0.8


def test_words_in_a_row_equal_the_whole_text(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = WordTokenizer(f.read())
    assert tokenizer.by_word
    for text in ("", " \n", "It's  a Test of\x1f 12 things.", "é ́x ÀÉ <|endoftext|> a\tb\r\nΣΑΣ Σ"):
        assert tokenizer.encode(text).tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids


def test_words_are_known_whatever_their_case_and_marks(tokenizer_file, monkeypatch):
    """Most new words of a corpus are known ones in another guise."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = WordTokenizer(f.read())
    texts = ["Thing, thing\nthing. THING", None, "", "a.. b., A.B it's. É. Éa, İ. İ ﬁ. .", "don't, x1. <|endoftext|>."]
    expected = [tokenizer.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in tokenizer.encode_all(pa.array(texts))] == expected
    assert [w for w in tokenizer.known if w.lower().startswith("thing")] == ["thing"]
    monkeypatch.setattr(packing, "CACHED_WORDS", 3)
    for _ in range(2):
        assert [ids.tolist() for ids in tokenizer.encode_all(pa.array(texts))] == expected


def test_accented_words_are_known_whatever_their_case_and_marks(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = WordTokenizer(f.read())
    texts = ["Élan, élan ÉLAN. élan", "Straße. STRASSE, straße", "e\u0301lan E\u0301LAN. ÿ Ÿ. ×, ÷. x×y"]
    expected = [tokenizer.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in tokenizer.encode_all(pa.array(texts))] == expected
    assert [w for w in tokenizer.known if w.lower().startswith(("é", "straß"))] == ["élan", "straße"]


def test_documents_come_back_whole(spark, tokenizer_file):
    rows = [(i, f"Some words number {i}. " * (i * 7 % 90), 1) for i in range(60)] + [(3, None, 1), (None, "", 1), (4, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, shard int")
    pieces = packed_documents(docs, tokenizer_file, window=256).orderBy("start").collect()
    back = defaultdict(list)
    for p in pieces:
        assert len(p.ids) == p.length
        back[p.doc_id] += p.ids
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = WordTokenizer(f.read())
    for i, text, _ in rows[5:60]:
        assert back[i] == [*tokenizer.encode(text).tolist(), 2]
    assert back[None] == [2]
    assert packed_documents(docs.limit(0), tokenizer_file).count() == 0


def test_related_documents_meet_across_shards(spark, tokenizer_file, monkeypatch):
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = WordTokenizer(f.read()).tokenizer
    words = sorted(w[:-4] for w in tokenizer.get_vocab() if w.endswith("</w>") and w[:-4].isalpha() and len(w) > 10)
    rng = np.random.default_rng(2)
    # Made-up texts: document i draws its words from those of topic i % 20.
    rows = [(i, " ".join(rng.choice(words[i % 20 * 40:i % 20 * 40 + 40], 60))) for i in range(240)]
    monkeypatch.setattr(packing, "SHARD_BYTES", sum(len(t) for _, t in rows) // 12)
    pieces = packed_documents(spark.createDataFrame(rows, "doc_id int, text string"), tokenizer_file, window=256).collect()
    assert len({p.sequence_id >> 32 for p in pieces}) >= 12
    topic = {p.sequence_id: p.doc_id % 20 for p in pieces if p.offset == 0}
    assert np.mean([topic[p.sequence_id] == p.doc_id % 20 for p in pieces if p.offset]) > 0.7
