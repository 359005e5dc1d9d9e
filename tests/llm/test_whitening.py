"""Whitening against numpy's own eigenvectors. All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from quillstream.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, component int"


def table(spark, vectors):
    return spark.createDataFrame([(k, v, "z", 0) for k, v in vectors], SCHEMA)


def covariance(values):
    spread = np.random.default_rng(1).standard_normal((len(values), len(values)))
    q = np.linalg.qr(spread)[0]
    return q @ np.diag(values) @ q.T


@pytest.mark.parametrize("values", [[9, 5, 3, 1, 0.1], [4, 4 - 1e-9, 4 - 2e-9, 1], [2, 2, 2, 1, 1], [1e-7, 1e-8, 0, 0], [5], [0, 0]])
def test_leading_eigenpairs(values):
    v = covariance(values)
    found, vectors = whitening.leading_eigenpairs(v, 4)
    want = sorted((x for x in values if x > 0), reverse=True)[:4]
    assert np.allclose(found, want, rtol=1e-12, atol=1e-14 * max(values))
    assert np.allclose(vectors @ vectors.T, np.eye(len(want)), atol=1e-9)
    assert np.allclose(vectors @ v, found[:, None] * vectors, atol=1e-13 * max(values))


def test_counts_follow_the_eigenvalues():
    v = covariance([7, 3, 3, -2, 0.5])
    assert [whitening.count_above(v, x) for x in (8, 5, 2.9, 0.4, -1, -3)] == [0, 1, 3, 4, 4, 5]
    assert whitening.count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def test_equals_whitening_with_all_eigenvectors(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 6)) * [4, 3, 2, 1, 0.5, 0.2] + 5).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1000 + k, vectors[0].tolist()) for k in range(200)]
    broken = [(2000, None), (2001, [None, *[1.0] * 5]), (2002, [math.nan] * 6), (2003, [math.inf] * 6), (2004, []), (2005, [1.0]),
              (2006, [1e30] * 6)]
    data = table(spark, rows + broken + [(None, vectors[1].tolist())]).repartition(5)
    model = whitening.fit_whitening(data, 4)
    x = np.floor(vectors.astype(float) * 256)
    x = np.unique(x, axis=0)
    v = np.cov(x.T, bias=True)
    e, u = np.linalg.eigh(v)
    assert model.n == len(x) and np.allclose(model.variances, e[::-1][:4], rtol=1e-12)
    assert math.isclose(model.total_variance, np.trace(v), rel_tol=1e-12) and model.identity_error < 1e-9
    got = whitening.whiten(data, model).toPandas()
    assert len(got) == 4 * 501 and got.vec_id.isna().sum() == 4 and set(got.vec_id.dropna()) == {k for k, _ in rows}
    first = got[got.vec_id == 7].sort_values("component")
    own = np.floor(vectors[7].astype(float) * 256)
    want = (own - x.mean(0)) @ u[:, ::-1][:, :4] / np.sqrt(e[::-1][:4])
    assert np.allclose(np.abs(first.whitened), np.abs(want), rtol=1e-9)
    assert set(first.deviation) == {sum(int(model.n * a - s) ** 2 for a, s in zip(own, model.sums))}


def test_large_entries_stay_exact_and_few_vectors_give_few_components(spark):
    far = table(spark, [(1, [8e6, 0.0]), (2, [-8e6, 1.0]), (3, [0.0, 3.0])])
    model = whitening.fit_whitening(far, 4)
    x = np.array([[2048000000, 0], [-2048000000, 256], [0, 768]], object)
    n2v = 3 * (x.T @ x) - np.outer(x.sum(0), x.sum(0))
    assert math.isclose(model.total_variance, (n2v[0, 0] + n2v[1, 1]) / 9, rel_tol=1e-15) and len(model.variances) == 2
    deviations = {r["vec_id"]: r["deviation"] for r in whitening.whiten(far, model).collect()}
    assert deviations == {1: None, 2: None, 3: (3 * 768 - 1024) ** 2}
    alone = table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])
    assert whitening.whiten(alone, whitening.fit_whitening(alone, 4)).count() == 0
    assert whitening.fit_whitening(alone.limit(0), 4) is None and whitening.whiten(alone, None).count() == 0
