"""Rank statistics against a brute-force computation."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from sitelens.operators.quantiles import approx_ranks, exact_ranks, values_at_ranks

PERCENTS = [("p24", 24), ("p49", 49), ("p84", 84), ("p94", 94)]


def _brute(values, h):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    r = max(1, math.ceil(h * len(vals) / 100))
    return float(vals[r - 1])


def _data(seed=7):
    rnd = random.Random(seed)
    rows = []
    # A hot group holding most rows, several small groups, repeated values and nulls.
    for _ in range(3000):
        rows.append(("hot", rnd.choice([None, *range(200)])))
    for g in range(12):
        for _ in range(rnd.randint(1, 40)):
            rows.append((f"g{g}", rnd.choice([None, rnd.randint(0, 10), rnd.random()])))
    rows.append(("all_null", None))
    return [(g, None if v is None else float(v)) for g, v in rows]


def test_exact_ranks_match_brute_force(spark):
    rows = _data()
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {(r.g, r.label): r.value for r in exact_ranks(df, ["g"], "v", PERCENTS).collect()}
    groups = {g for g, _ in rows}
    for g in groups:
        values = [v for k, v in rows if k == g]
        for label, h in PERCENTS:
            assert got[(g, label)] == _brute(values, h), (g, label)
    assert len(got) == len(groups) * len(PERCENTS)


def test_approx_ranks_stay_within_one_percent_of_ranks(spark):
    rows = _data(11)
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.label): r.value for r in approx_ranks(df, ["g"], "v", PERCENTS).collect()}
    for g in {g for g, _ in rows}:
        vals = sorted(v for k, v in rows if k == g and v is not None)
        for label, h in PERCENTS:
            if not vals:
                assert got[(g, label)] is None
                continue
            n = len(vals)
            r = max(1, math.ceil(h * n / 100))
            tol = math.ceil(0.01 * n)
            allowed = set(vals[max(0, r - 1 - tol): r + tol])
            assert got[(g, label)] in allowed, (g, label)


def test_values_at_ranks_on_text_without_groups(spark):
    words = [f"w{i:04d}" for i in range(500)]
    random.Random(3).shuffle(words)
    df = spark.createDataFrame([(w,) for w in words], "w string").repartition(5)
    out = values_at_ranks(df, [], "w", [("k", lambda n: n - F.lit(100))]).first()
    assert out["_v"] == "w0399"
