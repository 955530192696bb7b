"""Whitening against numpy's eigenvectors, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tickstream.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_leading_eigenpairs_of_ties_and_odd_sizes():
    random = np.random.default_rng(1)
    for size in (1, 2, 5, 40):
        half = random.standard_normal((size, size))
        values, vectors = whitening.leading_eigenpairs(half @ half.T, 16)
        expected = np.linalg.eigvalsh(half @ half.T)[::-1][:16]
        assert np.allclose(values, expected, rtol=1e-10, atol=1e-12 * expected[0])
        assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    values, vectors = whitening.leading_eigenpairs(np.diag([3.0, 1, 3, 0, 0, 3]), 16)
    assert np.allclose(values, [3, 3, 3, 1])
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-12)
    assert len(whitening.leading_eigenpairs(np.zeros((3, 3)), 16)[0]) == 0


@pytest.mark.parametrize("shift", [0.0, 1000.0])
def test_whitened_components(spark, shift):
    random = np.random.default_rng(2)
    vectors = (random.standard_normal((200, 5)) * [4, 3, 2, 1, 1] + shift).astype(np.float32)
    rows = [(k, [float(x) for x in v], "clash") for k, v in enumerate(vectors)]
    # Copies count once for the fit; damaged vectors have no rows.
    rows += [(1000 + k, rows[7][1], None) for k in range(150)]
    rows += [(2000, None, None), (2001, [], None), (2002, [1.0, None, 1.0, 1.0, 1.0], None), (2003, [float("nan")] * 5, None)]
    rows += [(2004, [float("inf")] * 5, None), (2005, [1.0, 2.0], None)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3)).toPandas()
    points = np.floor(64 * vectors.astype(float)).astype(int)
    distinct = np.unique(points, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = np.cov(distinct.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    expected = (points - sums / n) @ axes[:, ::-1] / np.sqrt(values[::-1])
    assert set(got["vec_id"]) == {*range(200), *range(1000, 1150)}
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    table = got.pivot(index="vec_id", columns="component", values="whitened")
    assert np.allclose(np.abs(table.loc[:199]), np.abs(expected), atol=1e-6)
    assert (table.loc[1000:].to_numpy() == table.loc[1000].to_numpy()).all()
    first = got[(got["component"] == 1) & (got["vec_id"] < 200)].sort_values("vec_id")
    assert [int(x) for x in first["deviation"]] == [int(x) for x in ((n * points - sums) ** 2).sum(axis=1)]
    shares = got.drop_duplicates("component").sort_values("component")["explained"]
    assert np.allclose(shares, values[::-1] / values.sum(), rtol=1e-6)


def test_no_spread_gives_no_rows(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)).count() == 0
