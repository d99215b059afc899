"""Whitening against numpy's own eigenvectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm import whitening


def test_components_of_many_sizes():
    rng = np.random.default_rng(1)
    for size, n in [(1, 5), (5, 100), (64, 10), (64, 3000), (200, 1000)]:
        rows = rng.standard_normal((n, size)) * rng.uniform(0.5, 2, size)
        covariance = np.cov(rows.T, bias=True).reshape(size, size)
        values, vectors = whitening.largest_eigenpairs(lambda x: covariance @ x, size, min(16, size))
        assert np.allclose(values, np.linalg.eigvalsh(covariance)[::-1][:16], rtol=0, atol=1e-13 * values[0])
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
        assert np.abs(covariance @ vectors - vectors * values).max() < 1e-13 * values[0]


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    numbers = rng.standard_normal((300, 20)) @ rng.standard_normal((20, 20))
    rows = [(i, v) for i, v in enumerate(numbers.tolist())] + [(1000 + i, numbers[0].tolist()) for i in range(50)]
    odd = [(-1, None), (-2, []), (-3, [None] + [1.0] * 19), (-4, [float("nan")] * 20), (-5, [float("-inf")] * 20)]
    table = spark.createDataFrame([(i, v, "own") for i, v in rows + odd], "vec_id long, v array<double>, Whitened string")
    fixed = table.withColumn("x", whitening.fixed_point(F.col("v")))
    model = whitening.fit(fixed, "x", components=6)
    x = np.floor(numbers * 64)
    values, vectors = np.linalg.eigh(np.cov(np.unique(x, axis=0).T, bias=True))
    expected = np.abs((x - x.mean(0)) @ vectors[:, ::-1][:, :6] / np.sqrt(values[::-1][:6]))
    assert model.n == 300 and model.identity_error < 1e-12 and np.isclose(model.total_variance, values.sum())
    found = {r.vec_id: r for r in whitening.whiten(fixed, "x", model).collect()}
    assert len(found) == len(rows) + len(odd)
    assert all(found[i].whitened is None and found[i].deviation is None for i, _ in odd)
    assert np.allclose(np.abs([found[i].whitened for i in range(300)]), expected, atol=1e-10)
    assert found[1000].whitened == found[0].whitened
    assert found[7].deviation == sum((300 * int(a) - int(s)) ** 2 for a, s in zip(x[7], x.sum(0)))


def test_tables_without_variance(spark):
    same = spark.createDataFrame([([3, 4],)] * 5, "x array<long>")
    model = whitening.fit(same, "x")
    assert model.n == 1 and {tuple(r.whitened) for r in whitening.whiten(same, "x", model).collect()} == {(None, None)}
    empty = same.limit(0)
    assert whitening.whiten(empty, "x", whitening.fit(empty, "x")).count() == 0
    with pytest.raises(Exception, match="must have 2 numbers"):
        whitening.fit(same.union(spark.createDataFrame([([1],)], "x array<long>")), "x")
