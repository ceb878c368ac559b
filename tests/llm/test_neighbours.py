"""Nearest neighbours against a search through all vectors; all vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from sitelens.llm import neighbours
from sitelens.llm.neighbours import CentroidGraph, nearest_neighbours, usable_vectors

SCHEMA = "vec_id long, embedding array<float>, score int"


def _exact(vectors, queries, k):
    out = {}
    for q in queries:
        scores = [(-float(np.dot(vectors[q], x)), v) for v, x in vectors.items() if v != q]
        out[q] = [(v, -s) for s, v in sorted(scores)[:k]]
    return out


def _search(spark, rows, k=10):
    vectors = usable_vectors(spark.createDataFrame(rows, SCHEMA))
    got = {}
    for row in sorted(nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=k).collect()):
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(got[row.query_id])
    return got


@pytest.mark.parametrize("shard_entries", [40_000, 150])
def test_finds_most_neighbours_in_dense_and_loose_groups(spark, monkeypatch, shard_entries):
    monkeypatch.setattr(neighbours, "SHARD_ENTRIES", shard_entries)
    rng = np.random.default_rng(1)
    middles = rng.normal(size=(20, 16))
    data = np.concatenate([middles[rng.integers(0, 20, 1500)] + 0.3 * rng.normal(size=(1500, 16)),
                           middles[0] + 0.01 * rng.normal(size=(700, 16)), 3 * rng.normal(size=(800, 16))])
    vectors = {i: x.astype(np.float32).astype(float) for i, x in enumerate(data)}
    got = _search(spark, [(i, x.tolist(), 0) for i, x in vectors.items()])
    want = _exact(vectors, [v for v in vectors if v % 20 == 0], 10)
    assert got.keys() == want.keys()
    hits = [len({v for v, _ in got[q]} & {v for v, _ in want[q]}) for q in want]
    assert np.mean(hits) / 10 >= 0.9
    for q, found in got.items():
        assert len(found) == 10 and found == sorted(found, key=lambda pair: (-pair[1], pair[0]))
        assert all(np.isclose(s, np.dot(vectors[q], vectors[v]), rtol=1e-12) for v, s in found)


def test_copies_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 0.0], 0) for i in range(60)] + [(100, [2.0], 0), (101, [0.0, 0.0], 0), (102, None, 0)]
    rows += [(120, [None, 1.0], 0), (140, [float("nan"), 1.0], 0), (160, [], 0), (180, [0.0, float("inf")], 0)]
    got = _search(spark, rows, k=3)
    # A shorter vector counts as ending in zeros, so 100 is [2, 0].
    assert got == {0: [(100, 2.0), (1, 1.0), (2, 1.0)], 20: [(100, 2.0), (0, 1.0), (1, 1.0)],
                   40: [(100, 2.0), (0, 1.0), (1, 1.0)], 100: [(0, 2.0), (1, 2.0), (2, 2.0)]}


def test_few_vectors_and_none(spark):
    assert _search(spark, [(0, [1.0, 1.0], 0), (1, [-1.0, 0.5], 0)]) == {0: [(1, -0.5)]}
    assert _search(spark, [(0, [1.0, 1.0], 0)]) == {}
    assert _search(spark, []) == {}


def test_graph_finds_the_nearest_centroids():
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(800, 8)).astype(np.float32)
    points = rng.normal(size=(50, 8)).astype(np.float32)
    ids, _ = CentroidGraph.build(centroids).nearest(points, 16)
    exact = np.argsort(((points[:, None] - centroids) ** 2).sum(axis=2), axis=1)[:, :10]
    assert np.mean([len(set(a[:10]) & set(b)) for a, b in zip(ids, exact)]) > 9.5
