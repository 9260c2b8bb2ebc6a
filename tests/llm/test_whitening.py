"""Whitening, compared with a plain eigendecomposition of the covariance."""

from __future__ import annotations

import numpy as np
import pytest

from claimlake.llm.queries import whitened_embeddings
from claimlake.llm.whitening import fit, identity_error, whiten


def _table(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(rows)], "id long, v array<double>")


def _plain(rows):
    x = rows - rows.mean(axis=0)
    e, v = np.linalg.eigh(x.T @ x / len(x))
    return e[::-1], v[:, ::-1]


@pytest.mark.parametrize("n,dimensions,components", [(400, 24, 3), (400, 5, 8), (60, 90, 8)])
def test_equals_the_eigenvectors_of_the_covariance(spark, n, dimensions, components):
    rng = np.random.default_rng(n)
    rows = rng.standard_normal((n, dimensions)) * np.linspace(3, 1, dimensions) + 1e4
    table = _table(spark, rows).repartition(3)
    found = fit(table, "v", components)
    e, v = _plain(rows)
    k = min(components, dimensions)
    assert found.variances == pytest.approx(e[:k], rel=1e-9)
    assert np.abs((found.components * v[:, :k]).sum(axis=0)) == pytest.approx(np.ones(k), abs=1e-9)
    assert found.total_variance == pytest.approx(e.sum())
    assert identity_error(table, "v", found) < 1e-9
    values = np.array([r.whitened for r in whiten(table, "v", found).orderBy("id").collect()])
    want = (rows - rows.mean(axis=0)) @ v[:, :k] / np.sqrt(e[:k])
    assert np.abs(values) == pytest.approx(np.abs(want), abs=1e-6)


def test_equal_deviations_are_all_found(spark):
    rows = np.vstack([np.eye(6), -np.eye(6)])
    found = fit(_table(spark, rows), "v", 4)
    assert found.variances == pytest.approx(np.full(4, 1 / 6))
    assert found.components.T @ found.components == pytest.approx(np.eye(4), abs=1e-12)


def test_few_or_equal_vectors(spark):
    assert fit(_table(spark, []), "v", 3).n == 0
    for rows in ([[1, 2, 3]], [[1, 2, 3]] * 4, [[0, 0]] * 2):
        found = fit(_table(spark, rows), "v", 3)
        assert len(found.variances) == 0 and found.n == len(rows)
        assert [r.whitened for r in whiten(_table(spark, rows), "v", found).collect()] == [[]] * len(rows)
    line = fit(_table(spark, [[1, 2], [2, 4], [3, 6], [3]]), "v", 2)
    assert len(line.variances) == 2  # the last vector ends in a zero


def test_query_on_odd_embeddings(spark, tmp_folder):
    rng = np.random.default_rng(1)
    good = [(i, [float(x) for x in np.float32(rng.standard_normal(6))], 0) for i in range(50)]
    odd = [(50, None, 0), (51, [1.0, None] + [0.0] * 4, 0), (52, [float("nan")] * 6, 0), (53, [float("inf")] + [0.0] * 5, 0), good[0]]
    spark.createDataFrame(good + odd, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_folder}/embeddings.parquet")
    rows = whitened_embeddings(spark, tmp_folder).collect()
    used = good + odd[-1:]
    assert len(rows) == len(used) * 6
    x = np.array([[int(np.floor(1024.0 * c)) + 100000 for c in v] for _, v, _ in used])
    e, v = _plain(x.astype(float))
    sums, n = x.sum(axis=0), len(x)
    deviation = {i: int(((n * r - sums) ** 2).sum()) for (i, _, _), r in zip(used, x)}
    white = {i: (r - sums / n) @ v / np.sqrt(e) for (i, _, _), r in zip(used, x)}
    for r in rows:
        assert r.n == n and r.deviation == deviation[r.vec_id]
        assert abs(r.whitened) == pytest.approx(abs(white[r.vec_id][r.component - 1]), abs=1e-7)
        assert r.explained == pytest.approx(e[r.component - 1] / e.sum()) and r.identity_error < 1e-9
