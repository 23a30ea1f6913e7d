"""Whitening against numpy's own eigenvalues and exact sums."""

from __future__ import annotations

import math

import numpy as np
import pytest

from logtables.llm import whitening


@pytest.mark.parametrize("width, rank", [(1, 1), (2, 1), (7, 7), (16, 5), (33, 33)])
def test_components_are_eigenvectors(width, rank):
    rng = np.random.default_rng(width)
    data = rng.standard_normal((200, rank)) @ np.diag(1 / np.arange(1, rank + 1)) @ rng.standard_normal((rank, width))
    scatter = data.T @ data
    factor = whitening.cholesky_factor(scatter)
    assert factor.shape == (width, rank) and np.allclose(factor @ factor.T, scatter)
    found, values = whitening.principal_components(scatter)
    assert np.allclose(values, np.linalg.eigvalsh(scatter)[::-1][:rank], rtol=1e-9)
    assert np.allclose(scatter @ found.T, found.T * values, atol=1e-12 * values[0])
    assert np.allclose(found @ found.T, np.eye(rank), atol=1e-9)
    assert whitening.principal_components(np.zeros((width, width)))[1].size == 0


def test_whitened_vectors_equal_plain_version(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 6)) * [9, 5, 3, 2, 1, 1]).astype(np.float32).tolist()
    odd = [None, [None] * 6, [1.0, float("nan"), *[0.0] * 4], [float("-inf")] * 6]
    rows = [(i, v, "clash") for i, v in enumerate(vectors + vectors[:40] * 3 + odd)] + [(None, vectors[0], "clash")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, component string")
    found = whitening.whiten_vectors(table).toPandas()
    steps = [[math.floor(256 * c) for c in v] for v in vectors]
    n, sums = len({tuple(x) for x in steps}), np.sum(np.unique(steps, axis=0), axis=0)
    centred = np.unique(steps, axis=0) - sums / n
    covariance = centred.T @ centred / n
    values, directions = np.linalg.eigh(covariance)
    assert len(found) == 4 * (300 + 120 + 1) and set(found["n"]) == {n}
    assert found["identity_error"].nunique() == 1 and found["identity_error"].max() < 1e-9
    for k in range(4):
        part = found[(found["component"] == k + 1) & found["vec_id"].notna()].sort_values("vec_id")
        ids = part["vec_id"].astype(int).tolist()
        exact = [sum((n * x - int(s)) ** 2 for x, s in zip(steps[i if i < 300 else (i - 300) % 40], sums)) for i in ids]
        assert part["deviation"].tolist() == exact
        plain = (np.array(steps) - sums / n) @ directions[:, -1 - k] / np.sqrt(values[-1 - k])
        same = part["whitened"].to_numpy()[:300]
        assert np.allclose(same * np.sign(same[0]), plain * np.sign(plain[0]), atol=1e-9)
        assert np.allclose(part["explained"], values[-1 - k] / np.trace(covariance), rtol=1e-9)


def test_tables_without_variance_give_no_rows(spark):
    schema = "vec_id bigint, embedding array<double>"
    assert whitening.whiten_vectors(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    line = whitening.whiten_vectors(spark.createDataFrame([(1, [1.0]), (2, [2.0]), (3, [2.0, 0.0])], schema)).toPandas()
    assert len(line) == 3 and np.allclose(line["explained"], 1.0)
