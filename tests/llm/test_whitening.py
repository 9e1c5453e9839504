"""Whitening against numpy on the whole set of vectors."""

from __future__ import annotations

import numpy as np
import pytest

from pairpath.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened int, index string"


def _expected(vectors, components):
    x = np.floor(1024 * np.array(vectors, np.float32).astype(np.float64)).astype(np.int64) + 100_000
    n = len(x)
    centred = x - x.sum(0) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:components]
    y = centred @ directions[:, order] / np.sqrt(values[order])
    return ((n * x - x.sum(0)) ** 2).sum(1), y, values[order] / values.sum()


@pytest.mark.parametrize("n, d, block_values", [(300, 12, 1 << 18), (300, 12, 240), (40, 3, 5)])
def test_coordinates_match_numpy(spark, monkeypatch, n, d, block_values):
    monkeypatch.setattr(whitening, "BLOCK_VALUES", block_values)
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(n, d)) * np.linspace(3, 1, d)).tolist()
    odd = [None, [], [None] * d, [float("nan")] * d, [float("inf")] + [0.0] * (d - 1), [1.0] * (d + 1)]
    vectors += [vectors[0], vectors[0]]
    rows = [(i if i else None, v, 1, "x") for i, v in enumerate(vectors)] + [(-1, v, 1, "x") for v in odd]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    k = min(d, 8)
    deviation, y, explained = _expected(vectors, k)
    table = {}
    for r in got:
        table.setdefault(r.vec_id or 0, {})[r.component] = r
    assert len(got) == len(vectors) * k and sorted(table) == list(range(len(vectors)))
    ours = np.array([[table[i][c + 1].whitened for c in range(k)] for i in range(len(vectors))])
    assert np.abs(ours - y * np.sign((ours * y).sum(0))).max() < 1e-9
    assert [table[i][1].deviation for i in range(len(vectors))] == deviation.tolist()
    assert np.allclose([table[1][c + 1].explained for c in range(k)], explained)
    assert max(r.identity_error for r in got) < 1e-9 and {r.n for r in got} == {len(vectors)}


def test_vectors_without_variance_give_no_rows(spark):
    equal = spark.createDataFrame([(1, [1.0, 2.0], 1, "x"), (2, [1.0, 2.0], 1, "x")], SCHEMA)
    for df in (equal, equal.limit(1), equal.limit(0)):
        assert whitening.whiten(df).collect() == []
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0], 1, "x") for i in range(9)], SCHEMA)
    assert {r.component for r in whitening.whiten(line).collect()} == {1}
