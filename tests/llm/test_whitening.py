"""Whitened components against numpy with whole numbers of any size."""

import numpy as np
import pytest

from marketlens.llm import whitening

COLUMNS = "vec_id long, embedding array<float>, n string, deviation int"


def whitened(spark, vectors, **options):
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], COLUMNS).repartition(4)
    return {r.vec_id: r for r in whitening.whiten(table, **options).collect()}


def test_same_as_plain_covariance(spark):
    random = np.random.default_rng(0)
    good = (random.normal(0, 1, (300, 6)) @ random.normal(0, 1, (6, 6)) + [0, 5, -900, 0, 1, 2]).astype(np.float32)
    odd = [None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [], [1.0, 2.0]]
    found = whitened(spark, [*good.tolist(), *odd], components=4)
    assert sorted(found) == list(range(300))

    x = np.floor(64 * good.astype(float)).astype(object) + 1_000_000
    y = 300 * x - x.sum(axis=0)
    assert [int(found[i].deviation) for i in range(300)] == (y * y).sum(axis=1).tolist()
    spread = np.array([[int((y[:, i] * y[:, j]).sum()) / 300**3 for j in range(6)] for i in range(6)])
    values, directions = np.linalg.eigh(spread)
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    want = (y / 300).astype(float) @ directions / np.sqrt(values)
    got = np.array([found[i].whitened for i in range(300)])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9)
    assert np.allclose(found[0].explained, values / np.trace(spread), rtol=1e-9)
    assert found[0].n == 300 and found[0].identity_error < 1e-9
    assert np.abs(np.cov(got.T, bias=True) - np.eye(4)).max() < 1e-9


def test_squares_beyond_64_bits_stay_exact():
    x = np.array([[1 << 39, 3], [(1 << 39) - 1, 5]])
    sums = whitening.pair_squares(x)
    assert sums[0, 0] == sum((2 * int(a)) ** 2 for a in x[:, 0]) and sums[0, 1] == sum((int(a) + int(b)) ** 2 for a, b in x) and sums[1, 0] == 0


@pytest.mark.parametrize("vectors, rows, parts", [([], 0, 0), ([[1.0, 2.0]], 1, 0), ([[1.0, 2.0]] * 3, 3, 0), ([[1.0, 2.0], [3.0, 2.0]], 2, 1), ([None], 0, 0)])
def test_directions_without_variance_have_no_component(spark, vectors, rows, parts):
    found = whitened(spark, vectors)
    assert len(found) == rows and all(len(r.whitened) == parts == len(r.explained) for r in found.values())
