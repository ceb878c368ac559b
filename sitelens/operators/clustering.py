"""Paint-speed profiles of origins by k-means over (fast, avg, slow) shares.

Lloyd's algorithm with a deterministic start: the first k distinct points in
ascending origin order.  Points stay distributed; each round is one
aggregation that returns at most k centre sums and the number of points whose
nearest centre changed, so only k centres ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.operators.cohorts import Cohort, restrict, MATCH
from sitelens.session import materialize
from sitelens.sources.tables import Sources

DIMS = ["fast", "avg", "slow"]


def nearest(centres: list[tuple[float, float, float]]) -> Column:
    """Index of the nearest centre by Euclidean distance; ties go to the lower index."""
    def dist(c):
        return sum(((F.col(d) - F.lit(float(v))) ** 2 for d, v in zip(DIMS, c)), F.lit(0.0))

    best_idx, best_dist = F.lit(0), dist(centres[0])
    for i, c in enumerate(centres[1:], start=1):
        d = dist(c)
        closer = d < best_dist
        best_idx = F.when(closer, F.lit(i)).otherwise(best_idx)
        best_dist = F.when(closer, d).otherwise(best_dist)
    return best_idx


def profile_points(sources: Sources, cohort: Cohort, month: str) -> DataFrame:
    """``(origin, fast, avg, slow)``: sums over the month's rows whose three shares are non-null."""
    ms = sources.metrics_summary.where(
        (F.col("yyyymm") == month) & F.col("fast_fcp").isNotNull()
        & F.col("avg_fcp").isNotNull() & F.col("slow_fcp").isNotNull())
    rows = restrict(ms.select("origin", "fast_fcp", "avg_fcp", "slow_fcp"), F.col("origin"), cohort)
    return rows.groupBy(F.col(MATCH).alias("origin")).agg(
        F.sum("fast_fcp").alias("fast"), F.sum("avg_fcp").alias("avg"), F.sum("slow_fcp").alias("slow"))


def kmeans(points: DataFrame, k: int = 4, max_rounds: int = 100) -> tuple[DataFrame, list]:
    """Cluster ``(origin, fast, avg, slow)``; returns points with ``idx`` and the final centres."""
    # Stored once (lineage cut), then kept in memory for the rounds.
    pts = materialize(points.select("origin", *DIMS), "kmeans-points").persist()
    starts = (pts.groupBy(*DIMS).agg(F.min("origin").alias("first_origin"))
              .orderBy("first_origin").limit(k).collect())
    centres = [tuple(float(r[d]) for d in DIMS) for r in starts]
    if not centres:
        pts.unpersist()
        return points.select("origin", *DIMS).withColumn("idx", F.lit(None).cast("int")), []
    previous = None
    for _ in range(max_rounds):
        current = nearest(centres)
        changed = F.lit(1) if previous is None else (nearest(previous) != current).cast("int")
        stats = (pts.select(current.alias("idx"), changed.alias("changed"), *DIMS)
                 .groupBy("idx").agg(F.count(F.lit(1)).alias("n"), F.sum("changed").alias("changed"),
                                     *[F.avg(d).alias(d) for d in DIMS])
                 .collect())
        moved = list(centres)
        for row in stats:
            moved[row["idx"]] = tuple(float(row[d]) for d in DIMS)
        n_changed = sum(row["changed"] for row in stats)
        if previous is not None and n_changed == 0:
            break
        previous, centres = centres, moved
    # Store the final assignment so the in-memory points can be released.
    assigned = materialize(pts.withColumn("idx", nearest(centres)), "kmeans-assigned")
    pts.unpersist()
    return assigned, centres


def fcp_profile_clusters(points: DataFrame, k: int = 4, max_rounds: int = 100) -> DataFrame:
    """``(origin, cluster, centre_fast)``; clusters numbered by centre fast share, ascending."""
    assigned, centres = kmeans(points, k, max_rounds)
    if not centres:
        return assigned.select("origin", F.lit(None).cast("int").alias("cluster"),
                               F.lit(None).cast("double").alias("centre_fast"))
    order = sorted(range(len(centres)), key=lambda i: (centres[i][0], i))
    position = {idx: pos for pos, idx in enumerate(order)}
    cluster = F.lit(None).cast("int")
    centre_fast = F.lit(None).cast("double")
    for idx, pos in position.items():
        cluster = F.when(F.col("idx") == idx, F.lit(pos)).otherwise(cluster)
        centre_fast = F.when(F.col("idx") == idx, F.lit(centres[idx][0])).otherwise(centre_fast)
    return assigned.select("origin", cluster.cast("int").alias("cluster"), centre_fast.alias("centre_fast"))
