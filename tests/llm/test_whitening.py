"""Whitening against numpy on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from kiosklake.llm import whitening

KIND = "vec_id long, embedding array<float>, n int, x string"


@pytest.mark.parametrize("matrix", ["random", "diagonal", "repeated", "zero", "single"])
def test_eigenvectors_equal_numpy(matrix):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(12, 12))
    turn = np.linalg.qr(base)[0]
    made = {
        "random": base @ base.T,
        "diagonal": np.diag([3.0, 1, 5, 2, 5, 0]),
        "repeated": turn @ np.diag([9.0, 9, 9, 9 - 1e-9, 2, 2, 1, 1, 1, 0, 0, 0]) @ turn.T,
        "zero": np.zeros((5, 5)),
        "single": np.array([[2.0]]),
    }[matrix]
    values, vectors = whitening.leading_eigenvectors(made, 4)
    count = min(4, len(made))
    assert np.allclose(values, np.sort(np.linalg.eigvalsh(made))[::-1][:count], atol=1e-12)
    assert np.allclose(made @ vectors, vectors * values, atol=1e-10)
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-10)


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5] + 1).round(2).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0]) for i in range(50)] + [(None, vectors[1]), (2, vectors[2])]
    # Rows that take no part.
    rows += [(400, None), (401, []), (402, [None] * 6), (403, [float("nan")] * 6), (404, [float("-inf")] * 6), (405, [1.0, 2.0])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], KIND).repartition(5)
    found = whitening.whiten(table).collect()
    x = np.floor(256 * np.array([v for _, v in rows[:352]], np.float32).astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    wanted = np.abs((x - total / n) @ axes / np.sqrt(values))
    assert len(found) == 4 * 352
    by_key = {}
    for (number, _), row, deviation in zip(rows, wanted, ((n * x - total) ** 2).sum(axis=1), strict=False):
        by_key[number] = (row, deviation)
    for r in found:
        row, deviation = by_key[r.vec_id]
        assert (r.n, r.deviation) == (n, deviation)
        assert abs(r.whitened) == pytest.approx(row[r.component - 1], abs=1e-9)
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(np.cov(fit.T, bias=True)))
        assert r.identity_error < 1e-9


def test_nothing_to_whiten(spark):
    assert whitening.whiten(spark.createDataFrame([], KIND)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], 1, "x")] * 3, KIND)).count() == 0


def test_large_entries_keep_exact_deviations(spark):
    rows = [(1, [3.0e6, 0.0], 1, "x"), (2, [-3.0e6, 0.0], 1, "x"), (3, [3.0e7, 1.0], 1, "x")]
    x = [[768000000, 0], [-768000000, 0], [7680000000, 256]]
    found = {r.vec_id: r.deviation for r in whitening.whiten(spark.createDataFrame(rows, KIND)).collect()}
    exact = [sum((3 * a - sum(c)) ** 2 for a, c in zip(row, zip(*x, strict=True), strict=True)) for row in x]
    assert found == {i + 1: d if d < 2**63 else None for i, d in enumerate(exact)}
