"""Language identification with a bidirectional gated recurrent network.

The network reads UTF-8 bytes in both directions and labels every byte
position; a document's probabilities are the mean over all its positions. It
is trained here, in numpy, by backpropagation through time on short windows
of labelled text.

Whole texts are read. A text is cut into windows of ``WINDOW`` bytes, and
windows of many texts advance together, one byte per step, so a very long text
costs no more memory than many short ones.

Defined results: a null text, or one without a letter, is ``und`` with score
0; if no labelled text exists every other text is ``und`` too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from keycube.llm.samples import sample_texts

UNKNOWN = "und"
# Labelled texts per language that a model is fitted on. A text with more
# characters than this gives passages from all over it.
SAMPLE_ROWS = 400
SAMPLE_CHARS = 4096
# Languages that a sample has room for.
LANGUAGES = 100
WINDOW = 128
# Windows that advance together; bounds the memory of a step.
LANES = 4096


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _windows(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes as columns of up to ``WINDOW`` rows, and each column's length."""
    count = -(-len(data) // WINDOW)
    padded = np.zeros(count * WINDOW, np.uint8)
    padded[:len(data)] = data
    lengths = np.full(count, WINDOW)
    lengths[-1:] = len(data) - (count - 1) * WINDOW
    return np.ascontiguousarray(padded.reshape(count, WINDOW).T), lengths


@dataclass
class ByteGru:
    """Weights: per direction a byte table (256, 3H), the recurrent matrix
    (H, 3H; update, reset, candidate) and the output matrix (H, K)."""

    languages: list[str]
    tables: list[np.ndarray]
    recurrent: list[np.ndarray]
    outputs: list[np.ndarray]
    bias: np.ndarray

    @classmethod
    def start(cls, languages: list[str], hidden: int, seed: int) -> ByteGru:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        return cls(languages, [draw(256, 3 * hidden) for _ in range(2)], [draw(hidden, 3 * hidden) for _ in range(2)],
                   [draw(hidden, len(languages)) for _ in range(2)], np.zeros(len(languages), np.float32))

    def _run(self, side: int, data: np.ndarray, keep: bool = False):
        """Hidden states after each byte; side 1 reads backwards."""
        table, u, size = self.tables[side], self.recurrent[side], self.recurrent[side].shape[0]
        state = np.zeros((data.shape[1], size), np.float32)
        states, gates = np.empty((*data.shape, size), np.float32), []
        for t in (range(len(data)) if side == 0 else reversed(range(len(data)))):
            x = table[data[t]]
            zr = _sigmoid(x[:, :2 * size] + state @ u[:, :2 * size])
            z, r = zr[:, :size], zr[:, size:]
            new = np.tanh(x[:, 2 * size:] + (r * state) @ u[:, 2 * size:])
            if keep:
                gates.append((t, state, z, r, new))
            state = state + z * (new - state)
            states[t] = state
        return (states, gates) if keep else states

    def label(self, data: np.ndarray) -> np.ndarray:
        """Language probabilities at every position (steps, windows, K)."""
        scores = self.bias + sum(self._run(side, data) @ self.outputs[side] for side in (0, 1))
        scores = np.exp(scores - scores.max(-1, keepdims=True))
        return scores / scores.sum(-1, keepdims=True)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each whole text."""
        out, owners, columns, lengths = [(UNKNOWN, 0.0)] * len(texts), [], [], []
        sums = np.zeros((len(texts), len(self.languages)))

        def advance() -> None:
            data, sizes = np.concatenate(columns, axis=1), np.concatenate(lengths)
            whose = np.repeat(owners, [len(s) for s in lengths])
            for first in range(0, len(sizes), LANES):
                part = slice(first, first + LANES)
                p = self.label(data[:, part]) * (np.arange(WINDOW)[:, None] < sizes[part])[..., None]
                np.add.at(sums, whose[part], p.sum(0))
            owners.clear(), columns.clear(), lengths.clear()

        waiting = 0
        for i, text in enumerate(texts):
            if text and self.languages and any(map(str.isalpha, text)):
                column, size = _windows(np.frombuffer(text.encode(), np.uint8))
                owners.append(i), columns.append(column), lengths.append(size)
                waiting += len(size)
                if waiting >= LANES:
                    advance()
                    waiting = 0
        if waiting:
            advance()
        for i in np.flatnonzero(sums.sum(1)):
            best = int(sums[i].argmax())
            out[i] = (self.languages[best], float(sums[i, best] / sums[i].sum()))
        return out

    def gradients(self, data: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss over all positions, in the order of
        ``parameters``; ``y`` holds each window's language."""
        (forward, kept0), (backward, kept1) = self._run(0, data, True), self._run(1, data, True)
        scores = self.bias + forward @ self.outputs[0] + backward @ self.outputs[1]
        error = np.exp(scores - scores.max(-1, keepdims=True))
        error /= error.sum(-1, keepdims=True)
        error[:, np.arange(len(y)), y] -= 1
        error /= error.shape[0] * error.shape[1]
        flat = error.reshape(-1, error.shape[-1])
        seen = (data.reshape(-1, 1) == np.arange(256, dtype=np.uint8)).astype(forward.dtype)
        out_tables, out_recurrent, out_outputs = [], [], []
        for side, states, gates in ((0, forward, kept0), (1, backward, kept1)):
            u, size = self.recurrent[side], self.recurrent[side].shape[0]
            d_u, d_input = np.zeros_like(u), np.empty((*data.shape, 3 * size), u.dtype)
            from_output = error @ self.outputs[side].T
            carried = np.zeros_like(states[0])
            for t, before, z, r, new in reversed(gates):
                d_state = from_output[t] + carried
                d_new = d_state * z * (1 - new ** 2)
                d_mixed = d_new @ u[:, 2 * size:].T
                d_z = d_state * (new - before) * z * (1 - z)
                d_r = d_mixed * before * r * (1 - r)
                d_zr = np.concatenate([d_z, d_r], axis=1)
                d_u[:, :2 * size] += before.T @ d_zr
                d_u[:, 2 * size:] += (r * before).T @ d_new
                d_input[t] = np.concatenate([d_zr, d_new], axis=1)
                carried = d_state * (1 - z) + d_mixed * r + d_zr @ u[:, :2 * size].T
            out_tables.append(seen.T @ d_input.reshape(-1, 3 * size))
            out_recurrent.append(d_u)
            out_outputs.append(states.reshape(-1, size).T @ flat)
        return [*out_tables, *out_recurrent, *out_outputs, flat.sum(0)]

    def parameters(self) -> list[np.ndarray]:
        return [*self.tables, *self.recurrent, *self.outputs, self.bias]


def train(texts: list[str], languages: list[str], hidden: int = 8, steps: int = 400, batch: int = 128,
          rate: float = 0.02, seed: int = 0) -> ByteGru:
    """Fit a network to labelled texts; languages count alike."""
    names = sorted(set(languages))
    net = ByteGru.start(names, hidden, seed)
    cut = [_windows(np.frombuffer(t.encode(), np.uint8)) for t in texts]
    whole = [c[:, n == WINDOW] if (n == WINDOW).any() else np.resize(c[:n[0], :1], (WINDOW, 1)) for c, n in cut if len(n)]
    labels = np.repeat([names.index(y) for y, (_, n) in zip(languages, cut) if len(n)], [w.shape[1] for w in whole])
    if len(names) < 2 or not whole:
        return net
    data, rng = np.concatenate(whole, axis=1), np.random.default_rng(seed)
    by_language = [np.flatnonzero(labels == k) for k in range(len(names)) if (labels == k).any()]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in net.parameters()]
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(r, -(-batch // len(by_language))) for r in by_language])
        for param, grad, (first, second) in zip(net.parameters(), net.gradients(data[:, rows], labels[rows]), moments):
            first += 0.1 * (np.clip(grad, -1, 1) - first)
            second += 0.01 * (grad ** 2 - second)
            param -= (rate * (1 - step / (steps + 1)) * (first / (1 - 0.9 ** step))
                      / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return net


def fit(docs: DataFrame, language: str = "lang", id_col: str = "doc_id", text: str = "text",
        rows: int = SAMPLE_ROWS) -> ByteGru:
    """A network from a bounded sample of labelled texts of each language."""
    labelled = docs.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}")).select(id_col, F.col(language).alias("y"))
    # The first ids by hash are chosen. Only about eight times as many are ordered, however common a language is.
    hashed = F.xxhash64(id_col)
    ids = labelled.groupBy("y").agg(F.approx_count_distinct(id_col).alias("ids"))
    first = labelled.join(ids, "y").where((hashed / 2.0 ** 64 + 0.5) * F.col("ids") <= 8 * rows).select(id_col, "y").distinct()
    order = W.partitionBy("y").orderBy(hashed, id_col)
    chosen = first.withColumn("n", F.row_number().over(order)).where(F.col("n") <= rows).drop("n")
    sample = sample_texts(docs, chosen, LANGUAGES * rows, id_col, text, chars=SAMPLE_CHARS)
    return train([r.t or "" for r in sample], [r.y for r in sample])


def language(net: ByteGru, text: Column | str = "text") -> Column:
    """Struct of ``lang`` and ``score`` for each whole text."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def label(texts: pa.Array) -> pa.Array:
        found = net.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return label.asNondeterministic()(text)
