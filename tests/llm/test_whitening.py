"""Components of a covariance and whitened vectors against dense linear algebra."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidecast.llm.whitening import eigenvalues_above, strongest_components, whiten_vectors


def _with_eigenvalues(values, seed=1):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return (turn * values) @ turn.T


SPECTRA = {
    "spread": np.geomspace(1e4, 1e-2, 40),
    "equal": np.ones(20),
    "clusters": np.repeat([5.0, 4.9999, 2.0, 0.1], 9),
    "few": np.array([3.0, 2.0, 1.0, *[0.0] * 30]),
    "noise": 1 + np.random.default_rng(0).random(64) / 10,
    "one": np.array([7.0]),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_components_are_those_of_a_dense_solver(name):
    matrix = _with_eigenvalues(SPECTRA[name])
    matrix = (matrix + matrix.T) / 2
    values, vectors = strongest_components(matrix, 16)
    expected = np.sort(np.linalg.eigvalsh(matrix))[::-1]
    expected = expected[expected > 1e-9 * expected[0]][:16]
    assert np.allclose(values, expected, rtol=1e-10)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * expected[0] * len(matrix)


def test_inertia_counts_eigenvalues():
    for matrix in (np.array([[0.0, 1.0], [1.0, 0.0]]), np.zeros((3, 3)), _with_eigenvalues(np.arange(-9.5, 10))):
        for shift in (-3.2, 0.1, 4.4):
            assert eigenvalues_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def test_whitened_vectors_follow_their_definition(spark):
    choose = np.random.default_rng(2)
    vectors = (choose.standard_normal((400, 24)) * np.linspace(2, 0.2, 24)).round(3).tolist()
    rows = list(enumerate([*vectors, *vectors[:1] * 200, None, [None] * 24, [math.nan] * 24, [math.inf] * 24, [], [1.0, 2.0], [1.0, 3.0], [4.0] * 7]))
    frame = spark.createDataFrame([*rows, (None, vectors[3]), (7, vectors[7])], "vec_id bigint, embedding array<double>").selectExpr("*", "'x' as steps", "1 as n", "2 as id")
    found = whiten_vectors(frame.repartition(6)).collect()

    steps = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    different = np.unique(steps, axis=0)
    n, sums = len(different), different.sum(0)
    covariance = np.cov(different.T, bias=True)
    variances, components = np.linalg.eigh(covariance)
    expected = ((steps - sums / n) @ components / np.sqrt(variances))[:, ::-1]
    long = [r for r in found if r.n == n]
    assert len(long) == 16 * 602 and sum(r.vec_id is None for r in long) == 16
    for r in long:
        i = 3 if r.vec_id is None else r.vec_id if r.vec_id < 400 else 0
        assert r.deviation == ((n * steps[i] - sums) ** 2).sum()
        assert math.isclose(abs(r.whitened), abs(expected[i, r.component - 1]), rel_tol=1e-7, abs_tol=1e-7)
        assert math.isclose(r.explained, variances[-r.component] / variances.sum(), rel_tol=1e-9) and r.identity_error < 1e-9
    short = [(r.vec_id, r.component, r.n, round(abs(r.whitened), 9)) for r in found if r.n != n]
    assert sorted(short) == [(605, 1, 2, 1.0), (606, 1, 2, 1.0)]


def test_odd_tables_of_vectors(spark):
    kind = "vec_id bigint, embedding array<float>"
    assert whiten_vectors(spark.createDataFrame([], kind)).count() == 0
    assert whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0])] * 3, kind)).count() == 0
    huge = whiten_vectors(spark.createDataFrame([(1, [1e30, 2.0]), (2, [-1e30, 2.0]), (3, [0.0, 2.0])], kind)).collect()
    assert [(r.component, r.n) for r in huge] == [(1, 3)] * 3
