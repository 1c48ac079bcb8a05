"""Whitening: against numpy's eigenvectors."""

import numpy as np
import pytest

from cohortlens.llm.whitening import one_sided_jacobi, pivoted_cholesky, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, x int"


@pytest.mark.parametrize("size,rank", [(1, 1), (2, 2), (7, 7), (24, 24), (9, 4)])
def test_factor_and_rotations_give_the_eigenvectors(size, rank):
    part = np.random.default_rng(size).normal(size=(size, rank)) * np.logspace(0, -3, rank)
    matrix = part @ part.T
    factor = pivoted_cholesky(matrix)
    assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, matrix)
    values, vectors = one_sided_jacobi(factor)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-8)
    assert np.allclose(vectors.T @ vectors, np.eye(rank)) and np.allclose(vectors * values @ vectors.T, matrix)


def test_equals_numpy_on_distinct_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v) for i, v in enumerate((rng.normal(size=(300, 6)) * [3, 2.5, 2, 1.5, 1, 0.5]).tolist())]
    rows += [(1000 + i, rows[7][1]) for i in range(400)] + [(None, rows[8][1]), (5, rows[9][1])]  # repeats count once
    odd = [(2000, None), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2002, [float("nan")] * 6), (2003, [float("-inf")] * 6),
           (2004, []), (2005, [1.0, 2.0])]
    got = whiten(spark.createDataFrame([(i, v, "a", 1) for i, v in rows + odd], SCHEMA).repartition(5)).toPandas()
    x = np.floor(256 * np.float32([v for _, v in rows]).astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    want = (x - fit.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(got) == 4 * len(rows) and set(got["n"]) == {300} and got["identity_error"].max() < 1e-9
    for c in range(4):
        own = got[got["component"] == c + 1]
        assert np.allclose(np.sort(np.abs(own["whitened"])), np.sort(np.abs(want[:, c])), atol=1e-8)
        assert np.allclose(own["explained"], values[::-1][c] / values.sum())
    exact = ((300 * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert sorted(got[got["component"] == 1]["deviation"]) == sorted(exact)


def test_few_directions_and_no_vectors(spark):
    line = [(i, [float(i), 2.0 * i, 0.0], None, None) for i in range(5)]
    assert {r["component"] for r in whiten(spark.createDataFrame(line, SCHEMA)).collect()} == {1}
    for rows in ([], line[:1], [(1, None, None, None)]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []
