"""Whitening against numpy's eigenvalues, and its exact parts against plain formulas."""

from fractions import Fraction

import numpy as np
import pytest

from ledgerline.llm.whitening import characteristic_polynomial, largest_roots, null_space, whiten


def test_polynomial_and_roots(spark):
    a = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 3]], object)  # roots 3, 3, 1
    assert characteristic_polynomial(spark, a) == [-9, 15, -7, 1]
    (three, twice), (one, once) = largest_roots([-9, 15, -7, 1], 3)
    assert (twice, once) == (2, 1) and abs(three - 3) < Fraction(1, 10**20) and abs(one - 1) < Fraction(1, 10**20)
    plane = null_space(a, three, 2)
    assert np.allclose(a.astype(float) @ plane, 3 * plane, atol=1e-14) and np.allclose(plane.T @ plane, np.eye(2), atol=1e-14)
    assert largest_roots([0, 0, -5, 1], 3)[0][1] == 1 and len(largest_roots([0, 0, -5, 1], 3)) == 1


@pytest.mark.parametrize("size", [1, 3, 40])
def test_equals_a_plain_decomposition(spark, size):
    rng = np.random.default_rng(size)
    x = np.round(rng.normal(size=(300, size)) @ rng.normal(size=(size, size)) + 5, 3)
    x = np.vstack([x, x[:50]])
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "id long, v array<double>, whitened int")
    rows = {r.id: r for r in whiten(df, 5).collect()}
    whole = np.floor(64 * x).astype(int) + 1_000_000
    fit = np.unique(whole, axis=0)
    centred = fit - fit.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    k = min(5, size)
    values, axes = values[::-1], axes[:, ::-1]
    expected = (whole - fit.mean(0)) @ axes[:, :k] / np.sqrt(values[:k])
    found = np.array([rows[i].whitened for i in range(len(x))])
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-6)
    assert np.allclose(rows[0].explained, values[:k] / values.sum()) and rows[0].identity_error < 1e-9
    assert rows[7].n == len(fit) and rows[7].deviation == sum((len(fit) * int(a) - int(b)) ** 2 for a, b in zip(whole[7], fit.sum(0)))


def test_odd_vectors(spark):
    schema = "id long, v array<double>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None), (4, []), (5, [None, 1.0]), (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0])]
    assert [(r.id, r.n, r.whitened) for r in whiten(spark.createDataFrame(rows, schema)).orderBy("id").collect()] == [(1, 1, []), (2, 1, [])]
    rows += [(8, [1e300, -3.0]), (9, [0.5, -1e9]), (10, [1.0])]
    found = whiten(spark.createDataFrame(rows, schema)).orderBy("id").collect()
    assert [r.id for r in found] == [1, 2, 8, 9] and found[0].identity_error < 1e-4
