"""SimHash groups against comparing all pairs, and the anchors' coverage."""

import random

import numpy as np
import pytest
import xxhash

from keycube.llm.simhash import (at_anchors, block_widths, drop_near_duplicates, near_duplicates, near_links,
                                 simhash)


def plain_simhash(text, width):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, max_bits):
    """Smallest member of each value's group, comparing all pairs."""
    root = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits:
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_fingerprint_equals_definition():
    rng = random.Random(5)
    for n in (0, 1, 3, 4, 5, 300, 2000):
        text = " \t".join(rng.choices(["Ab", "c", "É", "dd\x00"], k=n))
        assert simhash(text.encode(), 4) == plain_simhash(text, 4)


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4])
def test_linked_fingerprints_meet(spark, max_bits):
    assert sum(w for w, _ in block_widths(max_bits)) == 64
    rng = np.random.default_rng(max_bits)
    pairs = []
    for a in rng.integers(-2**63, 2**63 - 1, 60).tolist():
        b = a
        for bit in rng.choice(64, max_bits, replace=False).tolist():
            b ^= (1 << bit) if bit < 63 else -2**63
        pairs.append((a, b))
    placed = at_anchors(spark.createDataFrame([(x,) for p in pairs for x in p], "fp long"), max_bits)
    seen = {}
    for row in placed.collect():
        seen.setdefault(row.fp, set()).add((row.block, row.anchor))
    assert all(seen[a] & seen[b] for a, b in pairs)


@pytest.mark.parametrize("cell_rows", [4096, 3])
def test_links_connect_what_pairs_connect(spark, cell_rows):
    rng = random.Random(7)
    seeds = [rng.getrandbits(64) for _ in range(4)]
    near = {s ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(5))}) for s in seeds for _ in range(12)}
    for alone in (rng.getrandbits(64) for _ in range(20)):  # pairs whose only link differs in the top bit
        near |= {alone, alone ^ sum(1 << b for b in (63, *rng.sample(range(63), 3)))}
    prints = [p - (1 << 64) if p >> 63 else p for p in near]  # as signed longs
    links = near_links(spark.createDataFrame([(p,) for p in prints], "fp long"), 4, cell_rows).collect()
    root = {p: p for p in prints}
    for _ in prints:
        for r in links:
            root[r.high] = root[r.low] = min(root[r.high], root[r.low])
    assert root == groups(prints, 4)


def test_groups_of_documents(spark):
    body = " ".join(f"word{i}" for i in range(400))
    rows = [(9, body), (4, body + " more"), (4, body), (7, "quite another text " * 9), (None, body), (1, None), (2, ""),
            (3, " \n")]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, fp int, component int")
    found = {(r.id, r.component) for r in near_duplicates(docs).collect()}
    assert found == {(9, 4), (4, 4), (None, 4), (7, 7), (1, 1), (2, 1), (3, 1)}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    body = " ".join(f"word{i}" for i in range(400))
    rows = [(9, body), (4, body + " more"), (4, body + " more"), (7, "quite another text " * 9), (None, body),
            (None, "first without an id"), (None, "second one, also without"), (3, None), (2, "")]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id long, text string, turn int, id int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id, (r.text or "")[:6]) for r in kept.collect()), key=str)
    assert found == [(2, ""), (4, "word0 "), (7, "quite "), (None, "first "), (None, "second")]
