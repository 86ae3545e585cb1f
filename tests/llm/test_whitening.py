"""Whitened vectors against a full eigendecomposition in exact or double arithmetic, on vectors made up for the test."""

import math

import numpy as np
import pytest

from reelhouse.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


def expected(vectors, most=8):
    x = np.array([[math.floor(1024 * float(np.float32(c))) + 100_000 for c in v] for v in vectors], dtype=object)
    n, sums = len(x), x.sum(0)
    deviation = ((n * x - sums) ** 2).sum(1)
    centred = (n * x - sums).astype(float) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:most], axes[:, ::-1][:, :most]
    return deviation, centred @ axes / np.sqrt(values), values / (centred**2).sum() * n


@pytest.mark.parametrize(("rows", "dims"), [(400, 64), (60, 5), (3000, 40)])
def test_equals_a_full_decomposition(spark, rows, dims):
    rng = np.random.default_rng(rows)
    vectors = (rng.standard_normal((rows, dims)) * 0.9 ** np.arange(dims) + 3).tolist()
    odd = [None, [], [None] * dims, [math.nan] * dims, [math.inf] + [0.0] * (dims - 1), [3e38] * dims, [1.0] * (dims + 1)]
    table = [(i, v, "x", 1) for i, v in enumerate(vectors + odd)]
    got = whiten(spark.createDataFrame(table, SCHEMA).repartition(5)).toPandas().sort_values(["vec_id", "component"])
    deviation, white, shares = expected(vectors)
    most = min(8, dims)
    assert len(got) == rows * most and (got.n == rows).all()
    assert got.deviation.tolist() == np.repeat(deviation, most).tolist()
    found = got.whitened.to_numpy().reshape(rows, most)
    signs = np.sign((found * white).sum(0))
    assert np.abs(found * signs - white).max() < 1e-8
    assert np.allclose(got.explained.to_numpy().reshape(rows, most), shares, rtol=1e-9)
    assert got.identity_error.max() < 1e-9


def test_few_directions_and_no_rows(spark):
    line = [(i, [float(i), 2.0 * i, 1.0, 0.0], "x", 1) for i in range(50)]
    got = whiten(spark.createDataFrame(line, SCHEMA)).toPandas()
    assert len(got) == 50 and got.identity_error.max() < 1e-9 and abs(got.explained - 1).max() < 1e-9
    assert whiten(spark.createDataFrame(line[:1] * 9, SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
