"""Eigenvectors against the library's, and whitening of odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from salesloom.llm import whitening


def matrices():
    rng = np.random.default_rng(3)
    wide = rng.standard_normal((40, 24))
    yield "plain", wide.T @ wide
    yield "strong first", np.diag(10.0 ** -np.arange(12)) + np.full((12, 12), 1e-3)
    yield "equal values", np.kron(np.eye(5), np.array([[2.0, 1], [1, 2]]))
    yield "low rank", np.outer(wide[0], wide[0]) + np.outer(wide[1], wide[1])
    yield "diagonal", np.diag([3.0, 1, 3, 0, 2])
    yield "one", np.array([[4.0]])
    yield "nothing", np.zeros((3, 3))


@pytest.mark.parametrize("name, matrix", list(matrices()))
def test_components_are_eigenvectors(name, matrix):
    values, vectors = whitening.leading_components(matrix, 8)
    expected = np.linalg.eigvalsh(matrix)[::-1][:8]
    expected = expected[expected > max(expected[0], 1e-300) * 1e-12]
    size = max(abs(matrix).max(), 1e-300)
    assert len(values) == len(expected) and np.allclose(values, expected, atol=1e-13 * size * len(matrix), rtol=0)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * size * len(matrix), rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(1)
    plain = (rng.standard_normal((500, 6)) @ rng.standard_normal((6, 6)) * 50).astype(int) + 10**6
    rows = [(x.tolist(),) for x in plain] + [(plain[0].tolist(),)] * 300  # copies must not bend the axes
    odd = [(None,), ([],), ([None, 1, 2, 3, 4, 5],), ([1, 2],)]
    table = spark.createDataFrame(rows + odd, "vector array<bigint>")
    fit = whitening.fit_whitening(table, count=4)
    distinct = np.unique(plain, axis=0)
    assert fit.count == len(distinct) and fit.sums.tolist() == distinct.sum(0).tolist() and fit.identity_error < 1e-9
    white = np.array([r[0] for r in table.where(fit.known("vector")).select(fit.whiten("vector")).distinct().collect()])
    assert np.allclose(white.T @ white / len(distinct), np.eye(4), atol=1e-9)
    floats = spark.createDataFrame([([1.0, 2.0],), ([3.0, 2.0],), ([float("nan"), 1.0],), ([float("inf"), 1.0],)], "vector array<double>")
    fit = whitening.fit_whitening(floats)
    assert fit.count == 2 and fit.values.tolist() == [1.0] and np.allclose(abs(fit.components[:, 0]), [1, 0])
    assert whitening.fit_whitening(table.limit(0)).count == 0
