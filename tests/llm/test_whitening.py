"""Whitening against a library eigensolver, equal eigenvalues and odd rows."""

import numpy as np
import pytest

from keycube.llm.whitening import Spectrum, whitened


def matrix_with(values, seed=0):
    basis, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values),) * 2))
    return basis * values @ basis.T


@pytest.mark.parametrize("values", [
    np.arange(1.0, 41), 1 + np.arange(30) * 1e-9, [3.0] * 5 + [1.0] * 4 + [0.0] * 6, [1e12, 1.0, 1e-3, 0.0], [5.0], [2.0, 2.0]])
def test_eigenpairs(values):
    matrix = matrix_with(np.array(values))
    spectrum, found = Spectrum(matrix), np.empty((len(matrix), 0))
    for k, expected in enumerate(sorted(values, reverse=True), 1):
        assert spectrum.count_above(expected + spectrum.rounding) < k <= spectrum.count_above(expected - spectrum.rounding)
        value, vector = spectrum.eigenpair(k, found)
        assert abs(value - expected) <= 2 * spectrum.rounding
        assert np.linalg.norm(matrix @ vector - value * vector) <= 4 * spectrum.rounding
        found = np.column_stack([found, vector])
    assert np.abs(found.T @ found - np.eye(len(matrix))).max() < 1e-12


@pytest.mark.parametrize("shift", [0, 1_000_000])
def test_whitened_vectors(spark, shift):
    rng = np.random.default_rng(3)
    rows = (rng.standard_normal((300, 12)) * np.arange(12, 0, -1) * 9).astype(int) + shift
    table = [(i, r.tolist()) for i, r in enumerate(rows)] + [(900, rows[0].tolist())] * 50
    found, model, error = whitened(spark.createDataFrame(table, "vec_id long, embedding array<bigint>"), components=5)
    distinct = np.unique(rows, axis=0)
    covariance = np.cov(distinct.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    assert model.n == len(distinct) and error < 1e-12
    assert model.variances == pytest.approx(values[::-1][:5], rel=1e-12)
    assert model.total_variance == pytest.approx(np.trace(covariance), rel=1e-12)
    result = {r.vec_id: r.whitened for r in found.collect()}
    expected = (rows - distinct.mean(0)) @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = np.array([result[i] for i in range(300)])
    assert np.abs(got * np.sign(got[0] * expected[0]) - expected).max() < 1e-9
    assert result[900] == result[0]


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, [3.0, 1.0]), (2, [3.0, 1.0]), (None, [0.0, 5.0]), (4, None), (5, []), (6, [1.0, None]),
            (7, [nan, 1.0]), (8, [1.0, -inf]), (9, [1.0])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, Whitened string")
    found, model, error = whitened(table)
    assert sorted(str(r.vec_id) for r in found.collect()) == ["1", "2", "2", "None"]
    assert model.n == 3 and len(model.variances) == 2 and error < 1e-12
    for rows in (table.limit(0), table.where("vec_id = 1")):  # nothing varies
        found, model, error = whitened(rows)
        assert len(model.variances) == 0 and error == 0 and all(r[2] == [] for r in found.collect())
