"""K-means with bounds against a plain version; all vectors are made up for the test."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from sitelens.llm.clustering import integer_vectors, k_means, loosening, reassign


def _plain(vectors, k, rounds):
    """Every vector compared with every centroid in every round, in Python integers."""
    ids = sorted(vectors, key=lambda v: hashlib.sha256(f"1:{v}".encode()).hexdigest())
    centroids = [list(vectors[v]) for v in ids[:k]]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        clusters = {}
        for point in vectors.values():
            clusters.setdefault(nearest(point)[1], []).append(point)
        for i, points in clusters.items():
            centroids[i] = [sum(column) // len(points) for column in zip(*points)]
    found = {v: nearest(point) for v, point in vectors.items()}
    inertia = {}
    for distance, i in found.values():
        inertia[i] = inertia.get(i, 0) + distance
    return sorted((v, i, distance, inertia[i], sum(inertia.values()),
                   hashlib.sha256(",".join(map(str, centroids[i])).encode()).hexdigest())
                  for v, (distance, i) in found.items())


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_clusters_equal_plain_version(spark, spread):
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(6, 8))
    rows = [(i, [float(x) for x in middles[i % 6] + spread * rng.normal(size=8)], i) for i in range(300)]
    rows += [(1000 + i, [0.25] * 8, i) for i in range(100)]
    odd = [(2000, None, 0), (2001, [1.0] * 7, 0), (2002, [1.0] * 7 + [None], 0), (2003, [float("nan")] * 8, 0),
           (2004, [float("-inf")] * 8, 0), (2005, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cluster int")
    got = k_means(integer_vectors(table, size=8), k=16, rounds=3)
    vectors = {i: [int(np.floor(float(np.float32(x)) * 64)) for x in v] for i, v, _ in rows}
    assert sorted(tuple(r) for r in got.collect()) == _plain(vectors, 16, 3)


def test_fewer_vectors_than_clusters_and_none(spark):
    schema = "vec_id long, embedding array<float>"
    few = k_means(integer_vectors(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], schema), size=2))
    assert {(r.vec_id, r.cluster, r.inertia) for r in few.collect()} == {(1, 0, 0), (2, 0, 0)}
    assert k_means(integer_vectors(spark.createDataFrame([], schema))).count() == 0


def test_loosening_holds_for_every_point_of_the_sphere_and_saves_work():
    rng = np.random.default_rng(5)
    old = rng.normal(size=(6, 4)) * 20
    new = old + rng.normal(size=(6, 4))
    radii = np.full(6, 3.0)
    closer = loosening(old, new, radii)
    for i in range(6):
        steps = rng.normal(size=(5000, 4))
        points = old[i] + radii[i] * steps / np.linalg.norm(steps, axis=1, keepdims=True)
        others = [j for j in range(6) if j != i]
        gains = [np.linalg.norm(points - old[j], axis=1) - np.linalg.norm(points - new[j], axis=1) for j in others]
        full = max(np.linalg.norm(new[j] - old[j]) for j in others)
        assert np.max(gains) <= closer[i] < full


def test_vectors_with_clear_bounds_are_not_compared():
    points, centroids = np.array([[0], [9]]), np.array([[0], [10]])
    cluster, upper, lower = reassign(points, np.array([1, 0]), np.array([1.0, 9.0]), np.array([2.0, 1.0]), centroids)
    assert list(cluster) == [1, 1] and list(upper) == [1.0, 1.0] and list(lower) == [2.0, 9.0]
