"""Whiten vectors along the leading axes of their covariance.

Whitened components have mean zero, variance one and no correlation over the
distinct vectors of the table, which makes embeddings comparable axis by axis.

**Moments.** Each task adds up its vectors, then the products of what is left
once the mean is taken off, and sends one row for each dimension. The driver
sees one matrix, whose size depends on the dimensions and not on the vectors.

**Spectrum slicing.** How many eigenvalues lie below a number follows from the
signs in the LDLᵀ factorisation of the covariance shifted by it. (An orthogonal
change to tridiagonal form, made once, keeps the eigenvalues and makes every
count cheap.) Such counts narrow an interval until it holds only the wanted
eigenvalue; from there, Rayleigh quotient iteration finds value and vector to
machine precision in a few steps. Counts right above and below the result then
certify that it is the k-th largest.

Defined results: vectors that are null, hold null or non-finite entries, or
have another length than most take no part; equal vectors are fitted once.
Integer vectors are centred exactly. Axes along which the vectors do not vary
beyond rounding are left out, so a table may have fewer components than asked
for, or none. Of equal eigenvalues, any axes that span the same space are right.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keycube.llm.staging import stage

_EPS = np.finfo(float).eps


# --- moments ----------------------------------------------------------------------

def usable(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector has finite entries and the most common length."""
    value = F.col(column)
    whole = vectors.where(value.isNotNull() & ~F.exists(
        value, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf"))))
    lengths = whole.where(F.size(value) > 0).groupBy(F.size(value).alias("n")).count()
    most = lengths.orderBy(F.desc("count"), "n").first()
    return whole.where(F.size(value) == (most.n if most else -1))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _add_up(vectors: DataFrame, size: int, of_batch, entry: str = "double") -> np.ndarray:
    """The sum of ``of_batch``, a matrix with a row for each dimension, over
    all batches of vectors. Tasks add up what they see before they send it."""
    schema = f"dimension int, total array<{entry}>"
    lists = pa.list_(pa.float64() if entry == "double" else pa.int64())

    def rows(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
        columns = [pa.array(list(totals), pa.int32()), pa.array(list(totals.values()), lists)]
        return pa.RecordBatch.from_arrays(columns, ["dimension", "total"])

    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + of_batch(_matrix(batch.column(0), size))
        yield rows({} if isinstance(total, int) else dict(enumerate(total)))

    def over_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = part.values.to_numpy(zero_copy_only=False)
                totals[i] = totals[i] + part if i in totals else part
        yield rows(totals)

    found = (vectors.mapInArrow(within_task, schema).repartition("dimension").mapInArrow(over_tasks, schema)
             .orderBy("dimension").collect())
    return np.array([r.total for r in found])


def centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """The rows less their mean; whole numbers are subtracted exactly."""
    return (n * rows - sums) / n


@dataclass
class Moments:
    """How many vectors there are, their sum, and their covariance (divisor n)."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


def moments(vectors: DataFrame) -> Moments:
    """Of the only column, vectors of one length."""
    first = vectors.first()
    if first is None:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    size, n = len(first[0]), vectors.count()
    whole = isinstance(vectors.schema[0].dataType.elementType, T.IntegralType)
    sums = _add_up(vectors, size, lambda rows: rows.sum(axis=0)[:, None], "bigint" if whole else "double")[:, 0]

    def products(rows: np.ndarray) -> np.ndarray:
        apart = centred(rows, n, sums)
        return apart.T @ apart

    return Moments(n, sums, _add_up(vectors, size, products) / n)


# --- spectrum slicing ---------------------------------------------------------------

def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and subdiagonal of a tridiagonal matrix with the same
    eigenvalues as a symmetric one, by reflections."""
    rest, beside = matrix.astype(float), []
    diagonal = list(np.diagonal(rest)[:1])
    while len(rest) > 1:
        mirror, rest = rest[1:, 0].copy(), rest[1:, 1:]
        length = np.linalg.norm(mirror)
        beside.append(length)
        mirror[0] += np.copysign(length, mirror[0])
        if mirror.any():
            mirror /= np.linalg.norm(mirror)
            half = rest @ mirror
            half -= (half @ mirror) * mirror
            rest = rest - 2 * (np.outer(mirror, half) + np.outer(half, mirror))
        diagonal.append(rest[0, 0])
    return np.array(diagonal), np.array(beside)


class Spectrum:
    """The eigenvalues of a symmetric matrix with no negative ones."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.diagonal, beside = tridiagonal(matrix)
        self.squares = np.append(0.0, beside ** 2)
        self.trace = float(np.trace(matrix))
        self.rounding = 4 * len(matrix) * _EPS * self.trace  # eigenvalues closer than this count as equal

    def count_above(self, shift: float) -> int:
        """Eigenvalues above ``shift``: positive pivots of LDLᵀ of the shifted matrix."""
        above, pivot = 0, 1.0
        for entry, square in zip(self.diagonal.tolist(), self.squares.tolist()):
            pivot = entry - shift - square / pivot
            pivot = pivot or _EPS * self.rounding
            above += pivot > 0
        return above

    def isolate(self, k: int) -> tuple[float, float]:
        """An interval around the k-th largest eigenvalue, which holds no
        other one unless they are equal but for rounding."""
        low, high = -self.rounding, self.trace + self.rounding
        while high - low > self.rounding:
            if self.count_above(low) == k and self.count_above(high) == k - 1:
                break
            middle = (low + high) / 2
            low, high = (middle, high) if self.count_above(middle) >= k else (low, middle)
        return low, high

    def eigenpair(self, k: int, found: np.ndarray) -> tuple[float, np.ndarray]:
        """The k-th largest eigenvalue and a unit vector for it, at right
        angles to the columns of ``found``, those of the larger ones."""
        low, high = self.isolate(k)
        identity = np.eye(len(self.matrix))
        while True:
            value = (low + high) / 2
            vector = np.random.default_rng(k).standard_normal(len(self.matrix))
            for _ in range(20):
                try:
                    vector = np.linalg.solve(self.matrix - value * identity, vector)
                except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
                    vector = np.linalg.solve(self.matrix - (value + self.rounding / 8) * identity, vector)
                vector /= np.abs(vector).max()
                for _ in range(2):
                    vector -= found @ (found.T @ vector)
                vector /= np.linalg.norm(vector)
                value = float(vector @ self.matrix @ vector)
                if np.linalg.norm(self.matrix @ vector - value * vector) <= self.rounding:
                    break
            if self.count_above(value - self.rounding) >= k > self.count_above(value + self.rounding):
                return value, vector
            # It went to another eigenvalue: start nearer to the right one.
            if high - low <= self.rounding:
                raise ArithmeticError(f"eigenvalue {k} was not found")
            middle = (low + high) / 2
            low, high = (middle, high) if self.count_above(middle) >= k else (low, middle)


# --- whitening ----------------------------------------------------------------------

@dataclass
class Whitening:
    """The leading axes of a table of vectors, as columns, by falling variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def whiten(self, vector: Column | str) -> Column:
        """The whitened components of a vector of the fitted length."""
        n, sums, scaled = self.n, self.sums, self.axes / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            found = centred(_matrix(vectors, len(sums)), n, sums) @ scaled if len(sums) else np.empty((len(vectors), 0))
            return pa.array(list(found), pa.list_(pa.float64()))

        return project.asNondeterministic()(vector)


def fit(vectors: DataFrame, components: int = 16) -> Whitening:
    """Axes of the only column of ``vectors``, usable ones, each once."""
    known = moments(vectors)
    spectrum = Spectrum(known.covariance)
    axes, values = np.empty((len(known.sums), 0)), []
    for k in range(1, min(components, len(known.sums)) + 1 if spectrum.trace else 1):
        value, axis = spectrum.eigenpair(k, axes)
        if value <= spectrum.rounding:
            break
        values.append(value)
        axes = np.column_stack([axes, axis])
    return Whitening(known.n, known.sums, axes, np.array(values), spectrum.trace)


def whitened(vectors: DataFrame, column: str = "embedding", components: int = 16,
             into: str = "whitened") -> tuple[DataFrame, Whitening, float]:
    """The usable rows with their components in ``into`` (replaced if there is
    one), the fitted axes, and by how much the components' covariance over the
    distinct vectors differs from the identity at most."""
    rows = usable(vectors, column)
    distinct = stage(rows.select(column).distinct(), "distinct_vectors")
    model = fit(distinct, components)
    error = 0.0
    if len(model.variances):
        covariance = moments(distinct.select(model.whiten(column).alias(into))).covariance
        error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return rows.withColumn(into, model.whiten(column)), model, error
