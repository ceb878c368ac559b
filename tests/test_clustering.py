"""k-means profiles against a plain Python run of the same algorithm."""

from __future__ import annotations

import random

from sitelens.operators.clustering import fcp_profile_clusters


def _lloyd(points, k, rounds=100):
    ordered = sorted(points.items())
    centres = []
    for _, p in ordered:
        if p not in centres:
            centres.append(p)
        if len(centres) == k:
            break
    assign = None
    for _ in range(rounds):
        new = {}
        for o, p in points.items():
            d = [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centres]
            new[o] = min(range(len(centres)), key=lambda i: (d[i], i))
        if new == assign:
            break
        assign = new
        for i in range(len(centres)):
            members = [points[o] for o, j in assign.items() if j == i]
            if members:
                centres[i] = tuple(sum(m[d] for m in members) / len(members) for d in range(3))
    order = sorted(range(len(centres)), key=lambda i: (centres[i][0], i))
    pos = {idx: p for p, idx in enumerate(order)}
    return {o: (pos[i], centres[i][0]) for o, i in assign.items()}


def test_kmeans_matches_plain_lloyd(spark):
    rnd = random.Random(5)
    points = {}
    for i in range(300):
        fast = rnd.choice([0.2, 0.5, 0.8]) + rnd.uniform(-0.1, 0.1)
        avg = rnd.uniform(0, 1 - fast)
        points[f"https://o{i:03d}.example"] = (round(fast, 4), round(avg, 4), round(1 - fast - avg, 4))
    # Repeated points: distinct starts must skip them.
    points["https://o999.example"] = points["https://o000.example"]
    df = spark.createDataFrame([(o, *p) for o, p in points.items()], "origin string, fast double, avg double, slow double")
    got = {r.origin: (r.cluster, r.centre_fast) for r in fcp_profile_clusters(df, 4).collect()}
    want = _lloyd(points, 4)
    assert got.keys() == want.keys()
    for o in want:
        assert got[o][0] == want[o][0]
        assert abs(got[o][1] - want[o][1]) < 1e-9


def test_fewer_distinct_points_than_k(spark):
    df = spark.createDataFrame([("a", 0.5, 0.3, 0.2), ("b", 0.5, 0.3, 0.2), ("c", 0.1, 0.2, 0.7)],
                               "origin string, fast double, avg double, slow double")
    got = {r.origin: r.cluster for r in fcp_profile_clusters(df, 4).collect()}
    assert got == {"a": 1, "b": 1, "c": 0}


def test_profile_job_matches_plain_lloyd_on_the_tables(spark, sf001):
    from sitelens.operators import clustering
    from sitelens.operators import cohorts as co
    from sitelens.sources.periods import latest_field_month
    from sitelens.sources.tables import Sources

    src = Sources.from_dir(spark, sf001)
    month = latest_field_month(src.field_visits, "id")
    cohort = co.base_cohort(src, "id", month)
    points_df = clustering.profile_points(src, cohort, month)
    points = {r.origin: (r.fast, r.avg, r.slow) for r in points_df.collect()}
    got = {r.origin: (r.cluster, r.centre_fast) for r in clustering.fcp_profile_clusters(points_df).collect()}
    want = _lloyd(points, 4)
    assert got.keys() == want.keys()
    for o in want:
        assert got[o][0] == want[o][0]
        assert abs(got[o][1] - want[o][1]) < 1e-9
