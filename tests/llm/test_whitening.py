"""Whitened embeddings against a plain eigendecomposition and exact integers."""

import math

import numpy as np
import pytest

from casafeed.llm.whitening import whiten

FIELDS = "vec_id long, embedding array<double>, n int"


def plainly(vectors):
    """Whole steps, exact deviations, and projections on the eigenvectors of the covariance."""
    width = max(map(len, vectors))
    x = [[math.floor(1024 * c) + 100_000 for c in [*v, *[0.0] * (width - len(v))]] for v in vectors]
    n, sums = len(x), [sum(column) for column in zip(*x, strict=True)]
    deviation = [sum((n * a - s) ** 2 for a, s in zip(row, sums, strict=True)) for row in x]
    centred = np.array([[(n * a - s) / n for a, s in zip(row, sums, strict=True)] for row in x])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    return deviation, centred @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]), values[::-1] / values.sum()


def check(spark, rows, components=8, close=1e-8):
    good = [(i, v) for i, v, _ in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    deviation, whitened, explained = plainly([v for _, v in good])
    got = {(r.vec_id, r.component): r for r in whiten(spark.createDataFrame(rows, FIELDS)).collect()}
    assert set(got) == {(i, c + 1) for i, _ in good for c in range(components)}
    for c in range(components):
        found = np.array([got[i, c + 1].whitened for i, _ in good])
        assert np.abs(found - whitened[:, c] * np.sign(found @ whitened[:, c])).max() < close
    for (i, _), d in zip(good, deviation, strict=True):
        row = got[i, 1]
        assert (row.n, row.deviation) == (len(good), d if d < 2**63 else None)
        assert row.identity_error < 1e-8 and row.explained == pytest.approx(explained[0])


def test_equals_eigenvectors(spark, odd):
    real = spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").collect()
    check(spark, [(i, v, 1) for i, v in real])


def test_odd_vectors(spark):
    random = np.random.default_rng(5)
    # Made-up vectors of very unlike spread, whose last column hardly differs.
    rows = [(i, [*(random.normal(size=9) * 10.0 ** -np.arange(-3, 6, 1)).round(3).tolist(), 0.25], 7) for i in range(200)]
    rows += [(900, None, 1), (901, [1.0, None], 1), (902, [math.nan], 1), (903, [math.inf], 1), (904, [2.0, 3.0], 1), (905, [], 1)]
    check(spark, rows, 8, 1e-6)
    check(spark, [(i, [float(i % 3), float(i % 2), 2.0 * (i % 3)], 1) for i in range(12)], 2)


def test_large_entries_stay_exact(spark):
    check(spark, [(i, [1e13 * i, -1e12 * i * i, 3.0], 1) for i in range(6)], 2, 1e-6)


def test_no_variance(spark):
    for rows in ([], [(1, [1.0, 2.0], 1)], [(i, [1.0], 1) for i in range(5)], [(1, [], 1)], [(1, None, 1)]):
        assert whiten(spark.createDataFrame(rows, FIELDS)).collect() == []
