"""Whitening against sums over all rows in exact arithmetic."""

import math
from fractions import Fraction

import numpy as np
import pytest

from kindred.llm import whitening


def test_products_are_exact():
    rng = np.random.default_rng(3)
    for low, high in ((-5, 5), (0, 1), (7, 8), (-(2**62), 2**62), (-(2**63), 2**63 - 1)):
        x = rng.integers(low, high, (131, 5))
        assert (whitening.products(x) == x.astype(object).T @ x.astype(object)).all()


def test_whitened_vectors(spark):
    """Copies count once, odd vectors stay out, and other columns are kept."""
    rng = np.random.default_rng(5)
    good = (rng.standard_normal((60, 6)) @ rng.standard_normal((6, 6))).astype(np.float32)
    rows = [*good.tolist(), *[good[0].tolist()] * 40]
    odd = [None, [], [math.nan] * 6, [math.inf, *[0.0] * 5], [None] * 6]
    df = spark.createDataFrame([(i, v, -i) for i, v in enumerate(rows + odd)], "vec_id long, embedding array<float>, x long")
    x = np.floor(good.astype(float) * 256).astype(int).astype(object)
    n, sums = 60, x.sum(axis=0)
    covariance = np.array([[float(Fraction(int(n * (x[:, i] * x[:, j]).sum() - sums[i] * sums[j]), n * n)) for j in range(6)] for i in range(6)])
    values = np.linalg.eigvalsh(covariance)[::-1]
    found = {r.vec_id: r for r in whitening.whiten(df).collect()}
    assert all(r.x == -i for i, r in found.items())
    assert all(found[len(rows) + i].white is None for i in range(len(odd)))
    white = np.array([found[i].white.whitened for i in range(60)])
    assert np.allclose(white.T @ white / n, np.eye(4), atol=1e-9)
    assert np.allclose(found[3].white.explained, values[:4] / values.sum())
    assert found[60].white == found[0].white and 0 <= found[0].white.identity_error < 1e-9
    for i in (0, 7, 59):
        assert int(found[i].white.deviation) == sum(int(n * a - s) ** 2 for a, s in zip(x[i], sums, strict=True))
        along = np.array([float(Fraction(int(n * a - s), n)) for a, s in zip(x[i], sums, strict=True)])
        # Components are orthogonal, so the first ones explain at most the whole distance.
        assert (white[i] ** 2 * values[:4]).sum() <= along @ along * (1 + 1e-9)


@pytest.mark.parametrize("rows, whitened", [([[1.0, 2.0]], [None, None]), ([[0.0, 1.0], [1.0, 1.0]], [-1.0, None])])
def test_components_without_variance(spark, rows, whitened):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    first = whitening.whiten(df).orderBy("vec_id").first().white
    assert [w if w is None else -abs(w) for w in first.whitened] == whitened
    assert first.n == len(rows) and first.identity_error < 1e-9


def test_lengths_are_fitted_apart_and_huge_numbers_stay_exact(spark):
    rows = [[1.0], [3.0], [1e300, 0.0], [-1e300, 1.0]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.white for r in whitening.whiten(df, scale=1).collect()}
    assert [found[i].n for i in range(4)] == [2] * 4
    assert int(found[0].deviation) == 4 and found[2].deviation is None
    assert abs(found[2].whitened[0]) == pytest.approx(1)


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert whitening.whiten(df).count() == 0
