"""Find test-set passages in documents with Wu-Manber multi-pattern search.

A test item is cut into every run of ``window`` consecutive words; an item of
fewer words is one shorter pattern. For each pattern length the search keeps
a table of shifts: how far the scan may jump when it sees a given pair of
words. Most word pairs of a document occur in no pattern, so most positions
are never looked at. Where the shift is zero, the pair names a bucket of
patterns, split again by their first pair, and a direct comparison decides.

Test items are searched in blocks of bounded size, so neither the driver nor
a task ever holds more than one block's patterns per search step.

Defined results: a null or empty document has no words and no hits; a null
or wordless test item never occurs; items that repeat an id count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keycube.llm.staging import send_few_texts

# Bytes of test text searched for in one step; bounds the pattern tables.
BLOCK_BYTES = 1 << 20

HITS_TYPE = "struct<n_words:bigint,spans:array<struct<start:bigint,stop:bigint>>,items:array<string>>"
_HITS_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
    ("items", pa.list_(pa.string()))])

# Word characters are ASCII letters and digits and everything beyond ASCII;
# letters are lower-cased, all other bytes separate words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words without punctuation, as UTF-8."""
    return text.encode().translate(_WORD_BYTES).split() if text else []


class PassageSearch:
    """Wu-Manber tables for patterns that all have ``length`` words."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]], length: int):
        self.length = length
        self.block = min(2, length)
        self.default = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list]] = {}
        for words, items in patterns.items():
            for stop in range(self.block, length + 1):
                pair = words[stop - self.block:stop]
                self.shift[pair] = min(self.shift.get(pair, self.default), length - stop)
            by_start = self.buckets.setdefault(words[-self.block:], {})
            by_start.setdefault(words[:self.block], []).append((words, items))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start position and test items of every occurrence, left to right."""
        length, block, default, shift = self.length, self.block, self.default, self.shift.get
        stop, n = length, len(words)
        while stop <= n:
            pair = tuple(words[stop - block:stop])
            jump = shift(pair, default)
            if jump:
                stop += jump
                continue
            start = stop - length
            for candidate, items in self.buckets[pair].get(tuple(words[start:start + block]), ()):
                if all(a == b for a, b in zip(candidate, words[start:stop])):
                    yield start, items
            stop += 1


def build_searches(items: list[tuple[str, str]], window: int) -> list[PassageSearch]:
    """One search per pattern length over (item id, text) pairs."""
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item, text in items:
        words = plain_words(text)
        length = min(window, len(words))
        if length:
            patterns = by_length.setdefault(length, {})
            for start in range(len(words) - length + 1):
                patterns.setdefault(tuple(words[start:start + length]), set()).add(item)
    return [PassageSearch(patterns, length) for length, patterns in sorted(by_length.items())]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join overlapping and touching half-open spans."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def _search_step(items: list[tuple[str, str]], window: int):
    """A column function that adds one block's hits to the hits so far."""

    @F.arrow_udf(HITS_TYPE)
    def step(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        searches = build_searches(items, window)
        for texts, before in columns:
            out = []
            for text, known in zip(texts, before):
                words = plain_words(text.as_py())
                known = known.as_py()
                spans = [(s["start"], s["stop"]) for s in known["spans"]] if known else []
                found = set(known["items"]) if known else set()
                for search in searches:
                    for start, names in search.occurrences(words):
                        found |= names
                        stop = start + search.length
                        if spans and spans[-1][0] <= start <= spans[-1][1]:
                            spans[-1] = (spans[-1][0], max(stop, spans[-1][1]))
                        else:
                            spans.append((start, stop))
                out.append({"n_words": len(words), "items": sorted(found),
                            "spans": [{"start": a, "stop": b} for a, b in merge_spans(spans)]})
            yield pa.array(out, _HITS_ARROW)

    return step.asNondeterministic()  # evaluated once, however often its fields are read


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", into: str = "passages",
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a column ``into``: its number of words, the word spans
    covered by occurrences of test passages, and the ids of their items."""
    send_few_texts(docs)
    known = items.select(F.col(item_id).cast("string").alias("item"),
                         F.col(item_text).alias("item_text")).where("item_text is not null")
    total = known.agg(F.sum(F.octet_length("item_text"))).first()[0] or 0
    n_blocks = max(1, -(-total // block_bytes))
    hits = F.lit(None).cast(HITS_TYPE)
    for block in range(n_blocks):
        rows = known.where(F.pmod(F.xxhash64("item", "item_text"), F.lit(n_blocks)) == block)
        step = _search_step([(r.item or "", r.item_text) for r in rows.distinct().collect()], window)
        hits = step(F.col(text), hits)
    return docs.withColumn(into, hits)


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no passage of any test item, columns unchanged."""
    column = "passages"
    while column in docs.columns:
        column += "_"
    found = find_passages(docs, items, window, into=column)
    return found.where(F.size(F.col(column)["spans"]) == 0).drop(column)
