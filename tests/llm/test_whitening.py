"""Whitening, against plain integer sums and numpy's covariance."""

import math
import random

import numpy as np
import pytest

from herdbook.llm import whitening


def test_bit_counts_give_exact_products():
    rng = random.Random(1)
    for spread in (1, 5, 10_000, 1 << 40, 1 << 62):
        rows = [[rng.randrange(-spread, spread + 1) for _ in range(3)] for _ in range(130)]
        sums, products = whitening.scatter(np.array(rows, np.int64))
        assert sums.tolist() == [sum(row[i] for row in rows) for i in range(3)]
        assert products.tolist() == [[sum(row[i] * row[j] for row in rows) for j in range(3)] for i in range(3)]


def test_deviations_are_exact_or_null():
    numbers = np.array([[3, -4], [2**31, 2**31], [2**62, 1], [10**9, 2 * 10**9]], np.int64)
    for n in (1, 2, 7, 10**9):
        sums = np.array([5 * n + 1, -3], object)
        plain = [sum((n * x - s) ** 2 for x, s in zip(row, sums.tolist())) for row in numbers.tolist()]
        assert whitening.deviations(numbers, n, sums).to_pylist() == [v if v < 2**63 else None for v in plain]


def test_whitened_vectors_equal_a_plain_computation(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(400, 10)) @ rng.normal(size=(10, 10))).astype(np.float32)
    rows = [(i, vector.tolist(), "x") for i, vector in enumerate(vectors)]
    # Made-up broken vectors, and one of another length.
    odd = [(900, None, "x"), (901, [float("nan")] * 10, "x"), (902, [None] + [0.0] * 9, "x"), (903, [float("inf")] * 10, "x"), (904, [1.0], "x"), (905, [], "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, component string").repartition(5)
    found = whitening.whiten(frame).collect()
    assert len(found) == 400 * 8

    numbers = [[math.floor(1024 * float(c)) + 100_000 for c in vector] for vector in vectors]
    sums = [sum(column) for column in zip(*numbers)]
    x = np.array(numbers, float)
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    white = ((x - x.mean(axis=0)) @ axes / np.sqrt(variances))[:, ::-1]
    got = np.zeros((400, 8))
    for row in found:
        got[row.vec_id, row.component - 1] = row.whitened
        assert row.n == 400 and row.identity_error < 1e-9
        assert row.deviation == sum((400 * value - s) ** 2 for value, s in zip(numbers[row.vec_id], sums))
        assert row.explained == pytest.approx(variances[-row.component] / variances.sum(), rel=1e-9)
    signs = np.sign((got * white[:, :8]).sum(axis=0))
    assert np.allclose(got, white[:, :8] * signs, atol=1e-8)


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0])], schema)).collect()
    assert len(same) == 6 and all(row.whitened is None and row.deviation == 0 and row.explained == 0 for row in same)
    line = whitening.whiten(spark.createDataFrame([(1, [0.0, 5.0]), (2, [1.0, 5.0]), (3, [3e38, 5.0])], schema)).collect()
    assert [row.whitened is None for row in sorted(line, key=lambda r: (r.component, r.vec_id))] == [False] * 3 + [True] * 3
