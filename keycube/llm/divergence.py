"""Quality rules for texts: counts of what is wrong, and how far a text
diverges from how its language is usually written.

**References.** Two histograms are taken over all texts of a language: of
character classes (small letters, capitals, digits, punctuation, ...) and of
common words, those that make up at least ``COMMON`` of the language's words.
Which words are common is found in one pass and counted exactly in a second
one. In the first, a task reports only words with half that share of what it
read: a word that is common overall cannot stay below half everywhere, nor can
what its reports leave out amount to more than half.

**Divergence.** A text is held against every reference by the Jensen-Shannon
distance of both histograms, less what chance adds in a text of its length. It
passes if one language is near in both. Texts in a language that the labels do
not know about, in capitals, without sentences or made of markup do not.

**Guards.** Short histograms say little: words are compared from ``MIN_WORDS``
on, characters from ``MIN_CHARS`` on, and a language needs ``REFERENCE_WORDS``
words to be a reference. What cannot be compared passes.

Defined results: a null text is empty, has no words and diverges from nothing;
texts without a language are judged, but are part of no reference. One text
that makes up a third of a language bends its reference, so repeated documents
are best removed before.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keycube.llm.passages import covering
from keycube.llm.staging import send_few_texts, stage

COMMON = 0.002
MIN_WORDS, MIN_CHARS, REFERENCE_WORDS = 30, 200, 1000
# Greatest distance from a reference: of character classes, of common words.
CLASS_LIMIT, WORD_LIMIT = 0.25, 0.25
# Distinct words that a task counts before it reports.
COUNTED_WORDS = 1 << 20

_WORD = re.compile(r"[^\W\d_]+")
_SPACE, _SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
# Unicode categories that fall together; what is not listed is a class of its own.
CLASSES = ["Ll Lo Lm Mn Mc", "Lu Lt", "Nd Nl No", "Zs Zl Zp Cc", "Po Pd", "Ps Pe Pi Pf Pc", "Sm Sc Sk So"]


@cache
def _class_of_code() -> np.ndarray:
    """The class of every code point up to 65,535; higher ones count as symbols."""
    number = {category: i for i, group in enumerate(CLASSES) for category in group.split()}
    table = [number.get(unicodedata.category(chr(code)), len(CLASSES)) for code in range(0xFFFF)]
    return np.array([*table, number["So"]], np.uint8)


def class_counts(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.bincount(_class_of_code()[np.minimum(codes, 0xFFFF)], minlength=len(CLASSES) + 1)


def word_counts(words: Counter, place: dict[str, int]) -> np.ndarray:
    """How often each word of ``place`` occurs, in its order, and last all
    other words."""
    counts = [words.get(word, 0) for word in place]
    return np.array([*counts, words.total() - sum(counts)])


def distance(counts: np.ndarray, reference: np.ndarray) -> float:
    """Jensen-Shannon distance of a histogram from reference shares, less the
    divergence that a sample of its size shows by chance."""
    n = counts.sum()
    shares = counts / n
    middle = (shares + reference) / 2
    both = np.concatenate([shares, reference])
    held = both > 0
    parts = both[held] @ np.log2(both[held] / np.concatenate([middle, middle])[held])
    chance = (np.count_nonzero(reference) - 1) / (8 * np.log(2) * n)
    return max(0.0, parts / 2 - chance) ** 0.5


@dataclass
class Reference:
    """How a language is written: shares of character classes and of common
    words, the last share being that of all other words."""

    classes: np.ndarray
    place: dict[str, int]
    words: np.ndarray


def _common_words(texts: DataFrame, share: float) -> dict[str, dict[str, int]]:
    """For each language, words that may make up ``share`` of all its words."""

    def report(lang: str, counts: Counter) -> pa.RecordBatch:
        total = counts.total()
        rows = [("", total), *((w, n) for w, n in counts.items() if n >= share / 2 * total)]
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(rows)), pa.array([w for w, _ in rows]), pa.array([n for _, n in rows], pa.int64())],
            ["lang", "word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                counts[lang].update(_WORD.findall(text.as_py().lower()))
                if len(counts[lang]) > COUNTED_WORDS:
                    yield report(lang, counts.pop(lang))
        for lang, counted in counts.items():
            yield report(lang, counted)

    reported = stage(texts.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word")
                     .agg(F.sum("n").alias("n")), "reported_words")
    totals = reported.where("word = ''").select("lang", F.col("n").alias("total"))
    large = totals.where(F.col("total") >= REFERENCE_WORDS)
    common: dict[str, dict[str, int]] = {r.lang: {} for r in large.select("lang").collect()}
    likely = reported.where("word <> ''").join(large, "lang").where(F.col("n") >= share / 2 * F.col("total"))
    for row in likely.orderBy("lang", "word").select("lang", "word").collect():
        common[row.lang][row.word] = len(common[row.lang])
    return common


def references(docs: DataFrame, text: str = "text", lang: str = "lang") -> list[Reference]:
    """One reference for each language of the corpus, counted over all texts."""
    send_few_texts(docs)
    texts = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    common = _common_words(texts, COMMON)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                if lang in common:
                    text = text.as_py()
                    words = Counter(_WORD.findall(text.lower()))
                    counts = np.concatenate([class_counts(text), word_counts(words, common[lang])])
                    totals[lang] = totals.get(lang, 0) + counts
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.string()), pa.array(list(totals.values()), pa.list_(pa.int64()))], ["lang", "counts"])

    counted = (texts.mapInArrow(count, "lang string, counts array<bigint>").select("lang", F.posexplode("counts").alias("i", "n"))
               .groupBy("lang", "i").agg(F.sum("n").alias("n")).orderBy("lang", "i").collect())
    histograms: dict[str, list[int]] = defaultdict(list)
    for row in counted:
        histograms[row.lang].append(row.n)
    found = []
    for lang, counts in histograms.items():
        classes, words = np.split(np.array(counts), [len(CLASSES) + 1])
        total = words.sum()
        kept = {w: words[i] for w, i in common[lang].items() if words[i] >= COMMON * total}
        shares = np.array([*kept.values(), total - sum(kept.values())]) / total
        found.append(Reference(classes / classes.sum(), {w: i for i, w in enumerate(kept)}, shares))
    return found


def divergence(text: str, known: list[Reference]) -> tuple[float | None, float | None]:
    """Distances (classes, words) from the reference that is nearest, each by
    its limit; none where the text is too short or nothing is known."""
    classes, counted, found = class_counts(text), Counter(_WORD.findall(text.lower())), []
    for reference in known:
        words = word_counts(counted, reference.place)
        found.append((distance(classes, reference.classes) if len(text) >= MIN_CHARS else None,
                      distance(words, reference.words) if words.sum() >= MIN_WORDS else None))
    return min(found, key=lambda d: max((d[0] or 0) / CLASS_LIMIT, (d[1] or 0) / WORD_LIMIT), default=(None, None))


def faults(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in
    repeated runs of three."""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(_SPACE.decode())]
    repeated = 0
    if len(words) >= 3:
        number = {word: i for i, word in enumerate(set(words))}
        ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        _, pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)
        _, which, count = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
        repeated = int(covering(count[which] > 1, 3, len(words)).sum())
    spaces = len(data) - len(data.translate(None, _SPACE))
    symbols = len(data) - len(data.translate(None, _SYMBOLS))
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated


_FIELDS = [("n_words", "bigint"), ("word_chars", "bigint"), ("n_symbols", "bigint"), ("n_dup_lines", "bigint"),
           ("n_repeat_words", "bigint"), ("class_distance", "double"), ("word_distance", "double")]


def judge(docs: DataFrame, known: list[Reference], text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with a column ``into`` (replaced if there is one): the counts
    of ``faults``, the distances, and ``usual``, whether both are within limits."""
    kinds = pa.struct([(n, pa.float64() if t == "double" else pa.int64()) for n, t in _FIELDS] + [("usual", pa.bool_())])

    def row(text: str) -> dict:
        classes, words = divergence(text, known)
        usual = (classes or 0) <= CLASS_LIMIT and (words or 0) <= WORD_LIMIT
        return dict(zip([n for n, _ in _FIELDS], (*faults(text), classes, words))) | {"usual": usual}

    @F.arrow_udf("struct<" + ",".join(f"{n}:{t}" for n, t in _FIELDS) + ",usual:boolean>")
    def judged(texts: pa.Array) -> pa.Array:
        return pa.array([row(t.as_py() or "") for t in texts], kinds)

    send_few_texts(docs)
    return docs.withColumn(into, judged.asNondeterministic()(text))
