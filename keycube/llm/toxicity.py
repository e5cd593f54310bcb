"""Toxic documents and the sentences that make them so, from document labels.

Multiple-instance learning: only whole documents carry labels, but toxicity
sits in sentences. Each sentence has a probability from a logistic model of
its distinct words and their stems (leading letters, so that inflected forms
count together), and a document is toxic if any sentence is (noisy-or)::

    p(document) = 1 - (1 - leak) * product over sentences of (1 - p(sentence))

The gradient of the document loss reaches every sentence in proportion to its
share of the blame, so training on document labels teaches the model which
sentences offend. The leak absorbs labels that no sentence explains, which
keeps harmless words and long texts innocent.

The model is fitted on a bounded sample of labelled documents and holds at
most ``max_words`` weights; scoring reads every whole text.

Defined results: a null or empty text has no sentences and scores the leak;
labels that are null are not used; without labelled rows every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keycube.llm.samples import sample_texts

# Labelled documents that a model is fitted on.
SAMPLE_ROWS = 5_000
# Log-odds of a sentence that holds no telling word.
SILENT = -12.0

_SENTENCE_END = re.compile(r"[.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")
# Lengths of the stems that are features beside the whole word.
STEMS = (5, 6, 7)


def sentences(text: str | None) -> list[str]:
    return [s for s in (part.strip() for part in _SENTENCE_END.split(text or "")) if s]


def features(words: set[str]) -> list[str]:
    """Whole words, marked by a final space, and stems; one per word and kind."""
    return [w + " " for w in words] + [w[:k] for w in words for k in STEMS if len(w) >= k]


@dataclass
class ToxicityModel:
    """Word weights of the sentence model and the document-level leak."""

    weights: dict[str, float] = field(default_factory=dict)
    leak: float = 0.0

    def __post_init__(self):
        self._roots = {f.strip()[:STEMS[0]] for f in self.weights}

    def _words(self, text: str) -> set[str]:
        """The words that may carry weight."""
        return {w for w in _WORD.findall(text.lower()) if w[:STEMS[0]] in self._roots}

    def sentence_score(self, sentence: str) -> float:
        odds = SILENT + sum(self.weights.get(f, 0.0) for f in features(self._words(sentence)))
        return float(1 / (1 + np.exp(-min(odds, 25.0))))

    def score(self, text: str | None) -> float:
        """Probability that a document is toxic."""
        harmless = np.log1p(-self.leak)
        if text and self._words(text):  # else all sentences are silent
            harmless += sum(np.log1p(-self.sentence_score(s)) for s in sentences(text))
        return float(-np.expm1(harmless))


def _words_by_sentence(text: str | None) -> list[set[str]]:
    return [set(_WORD.findall(s.lower())) for s in sentences(text)]


def _telling_features(texts: list[str | None], labels: np.ndarray, max_words: int, min_docs: int,
                      min_surprise: float = 3.5) -> list[str]:
    """Features whose share among toxic documents stands out most from chance."""
    toxic, everywhere = Counter(), Counter()
    for wanted, counts in ((1, toxic), (0, everywhere)):
        for text, label in zip(texts, labels):
            if label == wanted:
                found = set(features(set().union(*_words_by_sentence(text))))
                counts.update(found if wanted else found & toxic.keys())
    rate, surprise = labels.mean(), {}
    for f, n_toxic in toxic.items():
        n = n_toxic + everywhere[f]
        surprise[f] = (n_toxic - n * rate) / np.sqrt(n * rate * (1 - rate)) if n >= min_docs else 0
    telling = [f for f, z in surprise.items() if z >= min_surprise]
    return sorted(telling, key=lambda f: (-surprise[f], f))[:max_words]


def train(texts: list[str | None], labels: list[int], max_words: int = 1000, min_docs: int = 3,
          steps: int = 300, rate: float = 0.2, sparsity: float = 0.3) -> ToxicityModel:
    """Fit the sentence model to document labels by gradient steps (Adam) on
    the mean log loss, with an L1 penalty that clears uninformative words."""
    y = np.asarray(labels, float)
    if not len(y) or y.min() == y.max():
        return ToxicityModel(leak=0.999 * float(y.mean()) if len(y) else 0.0)
    words = _telling_features(texts, y, max_words, min_docs)
    index = {w: i for i, w in enumerate(words)}
    # Only sentences with a telling word can contribute; one row per such word.
    word_of, sentence_of, doc_of = [], [], []
    for d, text in enumerate(texts):
        for part in _words_by_sentence(text):
            known = [index[f] for f in features(part) if f in index]
            if known:
                word_of += known
                sentence_of += [len(doc_of)] * len(known)
                doc_of.append(d)
    word_of, sentence_of, doc_of = (np.array(a, int) for a in (word_of, sentence_of, doc_of))
    # Start where an average sentence with telling features is a likely suspect.
    start = (-SILENT - 1.0) * len(doc_of) / max(1, len(word_of))
    params = np.append(np.full(len(words), start), -3.0)
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        odds = SILENT + np.bincount(sentence_of, params[word_of], len(doc_of))
        blame = 1 / (1 + np.exp(-np.clip(odds, -30, 20)))
        leak = 1 / (1 + np.exp(-params[-1]))
        harmless = np.log1p(-leak) - np.bincount(doc_of, np.logaddexp(0, np.clip(odds, -30, 20)), len(y))
        p = np.clip(-np.expm1(harmless), 1e-9, 1 - 1e-12)
        slope = 1 - y / p  # of the loss, for each unit of a document's summed hazard
        grad = np.append(np.bincount(word_of, (blame * slope[doc_of])[sentence_of], len(words)) + sparsity * (params[:-1] > 0),
                         leak * slope.sum()) / len(y)
        first = 0.9 * first + 0.1 * grad
        second = 0.99 * second + 0.01 * grad ** 2
        params -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
        params[:-1] = np.maximum(params[:-1], 0)
    weights = {w: float(x) for w, x in zip(words, params) if x > 0.01}
    return ToxicityModel(weights, float(1 / (1 + np.exp(-params[-1]))))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id", text: str = "text",
        rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model from documents and the table of their 0/1 labels."""
    known = labels.where(F.col(label).isNotNull()).select(id_col, F.col(label).alias("y"))
    sample = sample_texts(docs, known, rows, id_col, text)
    return train([r.t for r in sample], [r.y for r in sample])


def toxicity(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Score of each whole text between 0 and 1."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([model.score(t.as_py()) for t in batch], pa.float64())

    return score.asNondeterministic()(text)


def offending_sentences(docs: DataFrame, model: ToxicityModel, text: str = "text", at_least: float = 0.5,
                        into: str = "offending") -> DataFrame:
    """``docs`` with an array of its offending sentences and their scores."""

    @F.arrow_udf("array<struct<sentence:string,score:double>>")
    def locate(texts: pa.Array) -> pa.Array:
        scored = [[{"sentence": s, "score": model.sentence_score(s)} for s in sentences(t.as_py())] for t in texts]
        kept = [[s for s in doc if s["score"] >= at_least] for doc in scored]
        return pa.array(kept, pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())])))

    return docs.withColumn(into, locate(text))
