"""Whitening against plain linear algebra, exact integers and the definition of whitened data."""

import math
import random

import numpy as np
import pytest

from checkmart.llm import embedding_whitening as ew

SCHEMA = "vec_id long, vector array<float>"


def whitened(spark, vectors):
    table = spark.createDataFrame(list(enumerate(vectors)), SCHEMA).repartition(3)
    model = ew.fit(table)
    rows = ew.whiten(table, model).collect() if model else []
    return model, {(r.vec_id, r.component): r for r in rows}


def integers(vectors):
    return np.array([[math.floor(64 * float(np.float32(c))) for c in v] for v in vectors], dtype=object)


def test_the_characteristic_polynomial_is_exact(spark):
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 10 ** 15]], dtype=object)
    # (x - 1)(x - 3)(x - 10^15), written out
    assert ew.characteristic_polynomial(spark, matrix) == [1, -(10 ** 15 + 4), 4 * 10 ** 15 + 3, -3 * 10 ** 15]


def test_repeated_roots_count_each_time():
    assert [float(r) for r in ew.largest_roots([1, -7, 16, -12], 5)] == pytest.approx([3, 2, 2])  # (x-3)(x-2)^2
    assert ew.largest_roots([1, 0, 0], 5) == []


def test_components_whiten_the_data(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(400, 40)) * np.linspace(0.1, 2, 40)).tolist()
    vectors += [vectors[0]] * 200
    model, rows = whitened(spark, vectors)
    x = integers(vectors)
    n = len(x)
    white = np.array([[rows[i, k].whitened for k in range(1, 33)] for i in range(n)])
    assert np.abs(np.cov(white.T, bias=True) - np.identity(32)).max() < 1e-9
    assert model.identity_error < 1e-9
    values, axes = np.linalg.eigh(np.cov(x.astype(float).T, bias=True))
    assert model.explained == pytest.approx(values[::-1][:32] / values.sum(), rel=1e-9)
    plain = (x - x.mean(axis=0)).astype(float) @ axes[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    assert np.abs(np.abs(white) - np.abs(plain)).max() < 1e-6
    away = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert all(rows[i, 1].deviation == away[i] and rows[i, 1].n == n for i in range(n))


def test_equal_eigenvalues_get_orthogonal_components(spark):
    corners = [[a, b, c] for a in (-1.0, 1.0) for b in (-1.0, 1.0) for c in (-1.0, 1.0)]
    model, rows = whitened(spark, corners)
    assert model.explained == pytest.approx([1 / 3] * 3)
    assert model.identity_error < 1e-12


def test_unusable_and_unvarying_vectors_are_left_out(spark):
    odd = [None, [None, 1.0], [float("nan"), 1.0], [float("inf"), 0.0], [], [1.0], [0.5, 1.0], [2.0, 1.0], [0.5, 1.0]]
    model, rows = whitened(spark, odd)
    assert model.n == 3 and set(rows) == {(6, 1), (7, 1), (8, 1)}  # the second entry never varies
    assert rows[6, 1].explained == 1.0
    assert whitened(spark, [[1.0, 2.0]] * 5) == (None, {})
    assert whitened(spark, [None, []]) == (None, {})


def test_huge_entries_stay_exact(spark):
    rng = random.Random(2)
    vectors = [[float(np.float32(rng.choice([1, 3e13, -2e15, 1e30]))), float(i)] for i in range(50)]
    model, rows = whitened(spark, vectors)
    x = integers(vectors)
    x = np.clip(x, -2 ** 62, 2 ** 62)
    assert model.sums == x.sum(axis=0).tolist()
    assert len(rows) == 100 and rows[0, 1].deviation is None
