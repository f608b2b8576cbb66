"""Whitening against a dense eigendecomposition, on small vectors made up for the tests."""

import numpy as np
import pytest

from hourbank.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n int"  # ``n`` clashes with a result column


def by_component(frame, k):
    return frame[frame.component == k].sort_values(["vec_id", "whitened"])


def test_components_equal_a_dense_decomposition(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(300, 12)) * np.arange(1, 13) / 10 + 5
    rows = [(i, v.tolist(), 1) for i, v in enumerate(data)]
    odd = [(900, None, 1), (901, [None] * 12, 1), (902, [float("nan")] * 12, 1), (903, [float("inf")] * 12, 1), (0, rows[0][1], 1), (None, rows[1][1], 1), (5, [2.0, 1.0], 1)]
    got = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA)).toPandas()
    x = np.floor(1024 * np.r_[data, data[:2], [[2.0, 1.0] + [0.0] * 10]])
    ids = np.r_[np.arange(300), 0, -1, 5]
    centred, n = x - x.mean(0), len(x)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 8 * n and (got.n == n).all() and got.identity_error.max() < 1e-9
    got["vec_id"] = got.vec_id.fillna(-1)
    for k in range(1, 9):
        own = by_component(got, k)
        want = centred @ vectors[:, -k] / np.sqrt(values[-k])
        pairs = [sorted(zip(ids, sign * want, strict=True)) for sign in (1, -1)]
        assert min(np.abs(own.whitened - [w for _, w in p]).max() for p in pairs) < 1e-8
        assert np.allclose(own.explained, values[-k] / values.sum(), rtol=1e-10)
    exact = {int(i): sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, x.sum(0), strict=True)) for i, row in zip(ids[:300], x[:300], strict=True)}
    assert all(int(r.deviation) == exact[r.vec_id] for r in got.itertuples() if r.vec_id in exact and r.vec_id not in (0, 5))


def test_equal_variances_give_as_many_components(spark):
    corners = [(2 * i + j, [(0.5 if j else -0.5) * (i == d) for d in range(6)], 1) for i in range(6) for j in range(2)]
    got = whitening.whiten(spark.createDataFrame(corners, SCHEMA), components=4).toPandas()
    assert sorted(got.component.unique()) == [1, 2, 3, 4]
    assert np.allclose(got.explained, 1 / 6) and got.identity_error.max() < 1e-9


def test_tables_without_variance(spark):
    one = spark.createDataFrame([(1, [0.1, 0.2], 1)] * 3, SCHEMA)
    assert whitening.whiten(one).count() == 0 == whitening.whiten(one.limit(0)).count()
    line = spark.createDataFrame([(i, [0.1 * i, 0.0, 0.0], 1) for i in range(5)], SCHEMA)
    assert {r.component for r in whitening.whiten(line).collect()} == {1}


def test_components_too_large_to_add_up_fail(spark):
    with pytest.raises(Exception, match="vector 7 is too large"):
        whitening.whiten(spark.createDataFrame([(1, [0.5], 1), (7, [1e30], 1)], SCHEMA))
