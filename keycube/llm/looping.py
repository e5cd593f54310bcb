"""Find and collapse stretches of a text that repeat one passage over and over.

A *run* is a stretch of consecutive words in which words ``period`` places
apart are equal, at least three periods and ``min_length`` words long, and not
extendable by a neighbouring word. Such loops come from crawlers, templates and
failing generators; collapsing keeps each run's first period.

**Online dyadic square catching.** Words are appended to a text a block at a
time. Every completed block of 8, 16, 32, ... words, aligned to its size, acts
as a catcher: it waits for its own copy. With each appended word, the suffix
that ends there is compared with the one catcher of its size whose distance is
right for that size, by rolling codes. A copy proves a square nearby; its
stretch is then followed word by word to both ends, merges with what is
already known, and grows on while further words are appended. Any run that is
long enough holds a whole catcher and its copy, so none is missed, and codes
that agree by chance are found out when the words are compared.

The work for a text of n words grows with n log n. Texts are independent of
each other, so nothing is shuffled.

Defined results: a null text has no words and no runs; words are what lies
between ASCII white space, compared exactly; runs may overlap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keycube.llm.passages import text_words
from keycube.llm.staging import send_few_texts

# A run holds its passage at least so many times.
REPEATS = 3
# Words appended to a text at once.
APPENDED = 1 << 20

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_LOOPS = pa.struct([("n_words", pa.int64()), ("runs", _RUNS), ("collapsed", pa.string())])
LOOPS_TYPE = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"

_BASE = np.uint64(0x9E3779B97F4A7C15)


class RunCatcher:
    """The runs of a growing sequence of word numbers."""

    def __init__(self, min_length: int = 24):
        if min_length < REPEATS:
            raise ValueError(f"min_length must be at least {REPEATS}")
        self.min_length = min_length
        self.least_block = 1 << (min_length // REPEATS).bit_length() - 1
        self.words = np.empty(0, np.int64)
        self.powers = np.ones(1, np.uint64)  # of the codes' base
        self.sums = np.zeros(1, np.uint64)  # codes of all prefixes
        self.stretches = np.empty((0, 3), np.int64)  # start, stop, period
        self.holder = np.empty(0, np.int64)  # for each word, the stretch around it that reaches furthest

    def append(self, words: np.ndarray) -> None:
        before, n = len(self.words), len(self.words) + len(words)
        self.words = np.concatenate([self.words, words])
        self.holder = np.concatenate([self.holder, np.full(len(words), -1)])
        steps = np.full(n + 1, _BASE)
        steps[0] = 1
        self.powers = np.cumprod(steps, dtype=np.uint64)
        terms = (words.astype(np.uint64) + np.uint64(1)) * self.powers[before:n]
        self.sums = np.concatenate([self.sums, self.sums[-1] + np.cumsum(terms, dtype=np.uint64)])
        for i in np.flatnonzero(self.stretches[:, 1] == before):
            _, stop, period = self.stretches[i]
            self.stretches[i, 1] = self._agree_until(int(stop), int(period))
            self._hold(i)
        size = self.least_block
        while 2 * size <= n:
            # Catchers lie one block back, which suits periods from size to
            # 2 * size - 1; the smallest ones also catch shorter periods.
            for blocks_back in (0, 1) if size == self.least_block else (1,):
                self._merge(*self._caught(size, blocks_back, before), size)
            size *= 2

    def _caught(self, size: int, blocks_back: int, before: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and period of every suffix of ``size`` words, ended by a word
        after ``before``, that equals its catcher."""
        first = max(0, (before - size + 1) // size - blocks_back) * size
        codes = self.sums[first + size:] - self.sums[first:-size]
        rows = -(-len(codes) // size)
        table = np.zeros(rows * size, np.uint64)
        table[:len(codes)] = codes
        table = table.reshape(rows, size)
        shift = self.powers[blocks_back * size:(blocks_back + 1) * size]
        equal = table[blocks_back:] == table[:rows - blocks_back, :1] * shift
        if not blocks_back:
            equal[:, 0] = False  # a catcher is not its own copy
        row, column = np.nonzero(equal)
        at = (row + blocks_back) * size + column
        inside = at < len(codes)
        return (first + at)[inside], (blocks_back * size + column)[inside]

    def _merge(self, starts: np.ndarray, periods: np.ndarray, size: int) -> None:
        """Follow the squares that copies at ``starts`` prove to both ends,
        unless they lie in a stretch that is known."""
        starts, periods = self._unknown(starts, periods, size)
        order = np.lexsort((starts, periods))
        starts, periods = starts[order], periods[order]
        cuts = np.flatnonzero(np.diff(periods)) + 1
        for at, same in zip(np.split(starts, cuts), np.split(periods, cuts)):
            at, _ = self._unknown(at, same, size)
            while len(at):
                period = int(same[0])
                stop = self._agree_until(int(at[0]), period)
                start = self._agree_since(int(at[0]), period) - period
                self.stretches = np.append(self.stretches, [[start, stop, period]], axis=0)
                self._hold(len(self.stretches) - 1)
                at = at[max(1, np.searchsorted(at, stop - size, side="right")):]

    def _unknown(self, starts: np.ndarray, periods: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Copies that are not explained by a stretch with the same period, or
        with one that divides it, around them and their catchers."""
        if not len(starts) or not len(self.stretches):
            return starts, periods
        known = np.zeros(len(starts), bool)
        for at in (starts - periods, starts, starts + size - 1):
            start, stop, period = self.stretches[self.holder[at]].T
            known |= (self.holder[at] >= 0) & (start <= starts - periods) & (starts + size <= stop) & (periods % period == 0)
        return starts[~known], periods[~known]

    def _hold(self, i: int) -> None:
        start, stop, _ = self.stretches[i]
        held = self.holder[start:stop]
        held[(held < 0) | (self.stretches[held, 1] < stop)] = i

    def _agree_until(self, at: int, period: int) -> int:
        """The first position from ``at`` on that differs from the word
        ``period`` places before it."""
        step = 64
        while at < len(self.words):
            later = self.words[at:at + step]
            differ = later != self.words[at - period:at - period + len(later)]
            if differ.any():
                return at + int(differ.argmax())
            at, step = at + len(later), 2 * step
        return at

    def _agree_since(self, at: int, period: int) -> int:
        """The first position of those before ``at`` that agree likewise."""
        step = 64
        while at > period:
            first = max(period, at - step)
            differ = self.words[first:at] != self.words[first - period:at - period]
            if differ.any():
                return at - int(differ[::-1].argmax())
            at, step = first, 2 * step
        return at

    def runs(self) -> list[tuple[int, int, int]]:
        """(start, length, smallest period) of every run so far, in order."""
        least: dict[tuple[int, int], int] = {}
        for start, stop, period in self.stretches.tolist():
            least[start, stop] = min(period, least.get((start, stop), period))
        return sorted((start, stop - start, period) for (start, stop), period in least.items()
                      if stop - start >= max(self.min_length, REPEATS * period))


def find_runs(words: list, min_length: int = 24) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of a list of words."""
    if len(words) < min_length:
        return []
    number = {word: i for i, word in enumerate(set(words))}
    numbers = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    catcher = RunCatcher(min_length)
    for first in range(0, len(words), APPENDED):
        catcher.append(numbers[first:first + APPENDED])
    return catcher.runs()


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words, without what follows the first period of a run."""
    if not runs:
        return words
    kept, last = [], 0
    for start, stop in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[last:start]
        last = max(last, stop)
    return kept + words[last:]


def find_loops(docs: DataFrame, text: str = "text", into: str = "loops", min_length: int = 24) -> DataFrame:
    """``docs`` with a column ``into`` (replaced if there is one): the number
    of words, the runs by start and period, and the collapsed text, its words
    joined by single spaces."""

    def loops(text: str | None) -> dict:
        words = text_words(text)
        runs = find_runs(words, min_length)
        return {"n_words": len(words), "runs": [dict(zip(("start", "length", "period"), r)) for r in runs],
                "collapsed": b" ".join(collapse(words, runs)).decode()}

    @F.arrow_udf(LOOPS_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([loops(t.as_py()) for t in texts], _LOOPS)

    send_few_texts(docs)
    return docs.withColumn(into, find.asNondeterministic()(text))
