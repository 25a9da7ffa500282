"""Eigenvectors against numpy, and whitening of small made-up tables."""

import numpy as np
import pytest

from farpoint.llm import whitening
from farpoint.llm.eigen import leading_eigenvectors


def check(matrix, k=8):
    values, vectors = leading_eigenvectors(matrix, k)
    expected = np.linalg.eigvalsh(matrix)[::-1][:k]
    size = max(np.abs(matrix).max(), 1e-300)
    assert np.abs(values - expected).max() < 1e-13 * size * len(matrix)
    assert np.abs(matrix @ vectors.T - vectors.T * values).max() < 1e-13 * size * len(matrix)
    assert np.abs(vectors @ vectors.T - np.eye(len(vectors))).max() < 1e-12


@pytest.mark.parametrize("size", [1, 2, 3, 10, 64])
def test_eigenvectors_of_random_matrices(size):
    half = np.random.default_rng(size).standard_normal((size, size + 2))
    check(half @ half.T)


def test_equal_eigenvalues():
    turned, _ = np.linalg.qr(np.random.default_rng(0).standard_normal((40, 40)))
    matrix = turned @ np.diag([5.0] * 6 + [2.0] * 14 + [1.0] * 20) @ turned.T
    check((matrix + matrix.T) / 2, 12)
    for plain in (np.zeros((4, 4)), np.eye(5), np.ones((5, 5)), np.diag([3.0, 0, 0, 0]), 1e-200 * np.eye(3)):
        check(plain, 3)


def test_whitened_vectors_are_uncorrelated_despite_a_large_offset(spark):
    r = np.random.default_rng(4)
    values = r.standard_normal((400, 6)) * [5, 4, 3, 2, 1, 0.5] + 1e6
    rows = [(i, v.tolist(), "kept") for i, v in enumerate(values)]
    odd = [(1000, None, ""), (1001, [1.0, None, 1.0, 1.0, 1.0, 1.0], ""), (1002, [float("nan")] * 6, ""), (1003, [float("inf")] * 6, ""), (1004, [], ""), (1005, [1.0], "")]
    table = spark.createDataFrame(rows + odd, "id long, embedding array<double>, whitened string")
    fit = whitening.fit_whitening(table, components=4)
    assert fit.rows == 400
    result = whitening.whiten(table, fit)
    assert result.columns == ["id", "embedding", "whitened"]
    found = np.array([r["whitened"] for r in result.orderBy("id").collect()])
    centred = values - values.mean(0)
    variances, directions = np.linalg.eigh(centred.T @ centred / 400)
    expected = centred @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    assert np.abs(np.abs(found) - np.abs(expected)).max() < 1e-8
    assert whitening.identity_error(result, fit) < 1e-8
    assert fit.total_variance == pytest.approx(variances.sum())


def test_tables_without_variance(spark):
    schema = "id long, embedding array<float>"
    equal = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], schema)
    for table, rows in ((equal, 2), (equal.limit(0), 0)):
        fit = whitening.fit_whitening(table)
        assert (fit.rows, len(fit.variances)) == (rows, 0)
        assert [r["whitened"] for r in whitening.whiten(table, fit).collect()] == [[]] * rows
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(4)], schema)
    assert len(whitening.fit_whitening(line).variances) == 1
