"""Text quality learnt from trusted examples and unlabelled web text.

Positive-unlabelled learning: nobody needs to label bad text. A small network
over surface measurements of a text (length, repetition, symbols, layout)
minimises the non-negative unbiased risk ::

    prior * L(trusted, good) + max(0, L(unlabelled, bad) - prior * L(trusted, bad))

in which the trusted texts' share is taken out of the unlabelled loss, and the
remainder, an estimate of the loss on bad text, may not turn negative (when a
batch drives it below zero, the step undoes the overfitting instead). The
class prior is the share of good text, estimated from audited rows.

Fitting uses bounded samples; scoring measures every whole text.

Defined results: null and empty texts have all measurements zero and are
scored like any other; without trusted rows every score is the prior.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keycube.llm.samples import sample_texts

# Texts of each kind that a model is fitted on.
SAMPLE_ROWS = 4_000

_LETTERS = re.compile(r"[^\W\d_]")
_SYMBOLS = re.compile(r"[^\w\s.,;:!?'\"()-]")


def measure(text: str | None) -> list[float]:
    """Surface measurements of a whole text, each of order one."""
    text = text or ""
    words = text.split()
    if not words:
        return [0.0] * 12
    n, size = len(words), len(text)
    lengths = np.fromiter(map(len, words), float, n)
    lines = [line for line in text.split("\n") if line.strip()]
    distinct = len(set(words))
    return [
        np.log(n) / 5,
        lengths.mean() / 5,
        lengths.std() / 5,
        distinct / n,
        np.log(n / distinct),
        sum(map(str.__eq__, words, words[1:])) / n * 2,
        min(1.0, len(_SYMBOLS.findall(text)) / n) * 2,
        sum(map(text.count, "0123456789")) / size * 10,
        len(_LETTERS.findall(text)) / size,
        (text.count(".") + text.count("!") + text.count("?")) / n * 10,
        len(set(lines)) / len(lines),
        np.log1p(n / len(lines)) / 3,
    ]


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised measurements."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    def odds(self, x: np.ndarray) -> np.ndarray:
        return np.c_[np.tanh(np.c_[(x - self.mean) / self.scale, np.ones(len(x))] @ self.hidden), np.ones(len(x))] @ self.output

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is good."""
        if not texts:
            return np.empty(0)
        return 1 / (1 + np.exp(-np.clip(self.odds(np.array([measure(t) for t in texts])), -30, 30)))


def train(trusted: list[str | None], unlabelled: list[str | None], prior: float, hidden: int = 16,
          steps: int = 3000, batch: int = 512, rate: float = 0.01, decay: float = 1e-4, seed: int = 0) -> QualityModel:
    """Minimise the non-negative unbiased risk of the log loss by Adam."""
    prior = float(np.clip(prior, 0.001, 0.999))
    good = np.array([measure(t) for t in trusted]).reshape(-1, 12)
    mixed = np.array([measure(t) for t in unlabelled]).reshape(-1, 12)
    if not len(good) or not len(mixed):
        return QualityModel(np.zeros(12), np.ones(12), np.zeros((13, 1)), np.array([0, np.log(prior / (1 - prior))]))
    rng = np.random.default_rng(seed)
    mean, scale = mixed.mean(0), mixed.std(0) + 1e-3
    good, mixed = (np.c_[(x - mean) / scale, np.ones(len(x))] for x in (good, mixed))
    params = [rng.normal(0, 0.3, (13, hidden)), np.zeros(hidden + 1)]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]

    def gradients(x: np.ndarray, sign: int, weight: float) -> tuple[float, list[np.ndarray]]:
        """Mean log loss of calling ``x`` good (sign 1) or bad (-1)."""
        h = np.c_[np.tanh(x @ params[0]), np.ones(len(x))]
        margin = sign * np.clip(h @ params[1], -30, 30)
        slope = -sign / (1 + np.exp(margin)) / len(x) * weight
        back = np.outer(slope, params[1][:-1]) * (1 - h[:, :-1] ** 2)
        return float(np.logaddexp(0, -margin).mean()) * weight, [x.T @ back, h.T @ slope]

    for step in range(1, steps + 1):
        p = good[rng.integers(0, len(good), min(batch, len(good)))]
        u = mixed[rng.integers(0, len(mixed), min(batch, len(mixed)))]
        _, as_good = gradients(p, 1, prior)
        in_mixed, from_mixed = gradients(u, -1, 1.0)
        in_good, from_good = gradients(p, -1, -prior)
        if in_mixed + in_good >= 0:
            grads = [a + b + c for a, b, c in zip(as_good, from_mixed, from_good)]
        else:
            grads = [-b - c for b, c in zip(from_mixed, from_good)]
        for param, grad, (first, second) in zip(params, grads, moments):
            grad = grad + decay * param
            first += 0.1 * (grad - first)
            second += 0.001 * (grad ** 2 - second)
            param -= rate * (1 - step / (steps + 1)) * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(mean, scale, *params)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text: str = "text",
        rows: int = SAMPLE_ROWS) -> QualityModel:
    """A model from documents and a table that marks trusted rows with 1.
    The table's other rows only count towards the class prior."""
    audited = labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull()).select(id_col, F.col(label).alias("y"))
    prior = audited.agg(F.avg("y")).first()[0]
    trusted = sample_texts(docs, audited.where("y = 1").select(id_col), rows, id_col, text)
    web = sample_texts(docs, docs.select(id_col), rows, id_col, text, salt=1)
    return train([r.t for r in trusted], [r.t for r in web], 0.5 if prior is None else prior)


def quality(model: QualityModel, text: Column | str = "text") -> Column:
    """Score of each whole text between 0 and 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts.to_pylist()), pa.float64())

    return score.asNondeterministic()(text)
