"""K-means over integer vectors, exact to the last digit.

A vector keeps an upper bound of the distance to its own centroid and a lower bound
of the distance to any other.  While they don't cross, its cluster can't change and no
distance is computed.  When centroids move, lower bounds are loosened by less than the
full move: only as far as planar geometry lets the moved centroid come closer to some
point of the sphere around the vector's cluster.  Vectors still in doubt are compared
with every centroid, in integers.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.session import materialize

STATE = "vec_id long, point array<int>, cluster int, upper double, lower double"
# Larger components could overflow a squared distance held in 64 bits.
LARGEST = 2**26
# Far more than the rounding error of a bound.
SLACK = 1e-9


def integer_vectors(embeddings: DataFrame, size: int = 64, scale: int = 64) -> DataFrame:
    """``(vec_id, point)`` with ``floor(scale * x)`` of each component.

    Only vectors of ``size`` components are kept, and none with a null or non-finite one.
    """
    usable = (F.size("embedding") == size) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    point = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return embeddings.where(usable).select(F.col("vec_id").cast("long"), point.alias("point"))


def loosening(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """How much closer any other centroid can have come to a vector of each cluster.

    Cluster i's vectors lie within ``radii[i]`` of ``old[i]``.  A centroid that moves by d
    comes closer to a point by at most d times the cosine of the angle between its move and
    the direction from the middle of the move to the point.  In the plane of the move and the
    sphere's centre, the sphere lies within asin(radius / distance) of its centre's direction.
    """
    moves = new - old
    lengths = np.linalg.norm(moves, axis=1)
    closer = np.zeros(len(old))
    for i in range(len(old)):
        toward = old[i] - (old + new) / 2
        away = np.linalg.norm(toward, axis=1)
        outside = (away > radii[i]) & (lengths > 0)
        gain = lengths.copy()
        cosine = (toward[outside] * moves[outside]).sum(axis=1) / (away[outside] * lengths[outside])
        angle = np.arccos(np.clip(cosine, -1, 1)) - np.arcsin(radii[i] / away[outside])
        gain[outside] *= np.maximum(np.cos(np.maximum(angle, 0)), 0)
        gain[i] = 0
        closer[i] = gain.max()
    return closer


def _squares(points: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return np.square(points - centroid).sum(axis=1)


def _points(batch: pa.RecordBatch, size: int) -> np.ndarray:
    points = batch.column("point").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)
    if points.size and max(points.max(), -points.min()) > LARGEST:
        raise ValueError(f"a scaled component is larger than {LARGEST}")
    return points


def reassign(points: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray,
             centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroids (ties: the smaller number) and new bounds, given bounds that hold for ``centroids``."""
    cluster, upper, lower = cluster.copy(), upper.copy(), lower.copy()
    doubtful = np.flatnonzero(upper * (1 + SLACK) + SLACK >= lower)
    upper[doubtful] = np.sqrt(np.square(points[doubtful] - centroids[cluster[doubtful]]).sum(axis=1))
    doubtful = doubtful[upper[doubtful] * (1 + SLACK) + SLACK >= lower[doubtful]]
    if len(doubtful):
        squares = np.stack([_squares(points[doubtful], centroid) for centroid in centroids], axis=1)
        cluster[doubtful] = squares.argmin(axis=1)
        squares.sort(axis=1)
        upper[doubtful] = np.sqrt(squares[:, 0])
        lower[doubtful] = np.sqrt(squares[:, 1]) if len(centroids) > 1 else np.inf
    return cluster, upper, lower


def _assign(state: DataFrame, centroids: np.ndarray, drift: np.ndarray, closer: np.ndarray) -> DataFrame:
    """Carry every vector's bounds over a move of the centroids, and its cluster where it changes."""

    def assign(batches):
        for batch in batches:
            points = _points(batch, centroids.shape[1])
            own = batch.column("cluster").to_numpy()
            found = reassign(points, own, batch.column("upper").to_numpy() + drift[own],
                             batch.column("lower").to_numpy() - closer[own], centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("point"), *map(pa.array, found)],
                names=["vec_id", "point", "cluster", "upper", "lower"])

    return materialize(state.mapInArrow(assign, STATE), "clusters")


def _moved(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centroids replaced by the floored means of their vectors, and each cluster's radius before that."""
    sums = [F.sum(F.col("point")[i].cast("long")) for i in range(centroids.shape[1])]
    rows = state.groupBy("cluster").agg(F.count(F.lit(1)), F.max("upper"), *sums).collect()
    moved, radii = centroids.copy(), np.zeros(len(centroids))
    for cluster, n, radius, *totals in rows:
        moved[cluster] = [total // n for total in totals]
        radii[cluster] = radius * (1 + SLACK)
    return moved, radii


def k_means(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Assign each ``(vec_id, point)`` to one of ``k`` clusters after ``rounds`` moves of the centroids.

    Centroids start as the vectors with the smallest SHA-256 of ``seed:vec_id``, or
    all vectors if there are fewer than ``k``.  A cluster without vectors keeps its centroid.
    Columns: ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (its sums over the cluster and over all), ``centroid_sha256`` (of the comma-joined components).

    Equal distances go to the smaller cluster number.  Repeated rows count each.  No
    vectors give no rows.  Every pass reads each vector once; only the centroids and
    their sums reach the driver.
    """
    spark = vectors.sparkSession
    stored = materialize(vectors.select("vec_id", "point"), "points")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = stored.orderBy(F.asc_nulls_last(rank), "point").limit(k).collect()
    columns = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    centroids = np.array([row.point for row in first], dtype=np.int64)
    drift = closer = np.zeros(len(centroids))
    # Bounds that cross, so the first pass compares every vector with every centroid.
    state = stored.select("*", F.lit(0).alias("cluster"), F.lit(0.0).alias("upper"), F.lit(0.0).alias("lower"))
    for _ in range(rounds):
        state = _assign(state, centroids, drift, closer)
        moved, radii = _moved(state, centroids)
        drift, closer = np.linalg.norm(moved - centroids, axis=1), loosening(centroids, moved, radii)
        centroids = moved
    state = _assign(state, centroids, drift, closer)

    def measure(batches):
        for batch in batches:
            own = centroids[batch.column("cluster").to_numpy()]
            squares = np.square(_points(batch, centroids.shape[1]) - own).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("cluster"), pa.array(squares)],
                                             names=["vec_id", "cluster", "distance"])

    measured = materialize(state.mapInArrow(measure, "vec_id long, cluster int, distance long"), "distances")
    inertia = {row[0]: row[1] for row in measured.groupBy("cluster").agg(F.sum("distance")).collect()}
    clusters = spark.createDataFrame(
        [(i, inertia[i], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[i])).encode()).hexdigest())
         for i in inertia], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return measured.join(F.broadcast(clusters), "cluster").select(*columns)
