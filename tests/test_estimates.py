"""Approximate counts, held-out model quality and rank tolerance on the test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sitelens.operators import learning
from sitelens.plans import jobs
from sitelens.sources.tables import Sources


def _within(estimate: int, exact: int) -> bool:
    if exact < 20:
        return abs(estimate - exact) <= 1
    return abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_stay_close(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    src = Sources.from_dir(spark, base)
    exact = {(r.country, r.yyyymm): r.n for r in src.field_visits.groupBy("country", "yyyymm")
             .agg(F.count_distinct("origin").alias("n")).collect()}
    got = {(r.country, r.yyyymm): r.origins for r in jobs.approx_distinct_origins_monthly(spark, base).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)
    exact = {(r.crawl_date, r.app): r.n for r in src.technologies.groupBy("crawl_date", "app")
             .agg(F.count_distinct("url").alias("n")).collect()}
    got = {(r.crawl_date, r.app): r.pages for r in jobs.approx_distinct_pages_by_app(spark, base).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


def _auc(labels, scores):
    pairs = sorted(zip(scores, labels))
    ranks, i = {}, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        for k in range(i, j):
            ranks[k] = (i + j + 1) / 2
        i = j
    pos = [ranks[k] for k, (_, y) in enumerate(pairs) if y == 1]
    n1, n0 = len(pos), len(pairs) - len(pos)
    return (sum(pos) - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_models_beat_their_bars_on_held_out_data(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    src = Sources.from_dir(spark, base)
    pred = jobs.fast_site_classifier(spark, base)
    labels = learning.fast_site_examples(src).select("origin", "label")
    rows = pred.join(labels, "origin").collect()
    assert len(rows) == pred.count()
    assert len(rows) >= 100
    assert _auc([r.label for r in rows], [r.probability for r in rows]) >= 0.65

    reg = jobs.performance_score_regression(spark, base)
    truth = learning.performance_examples(src).where(F.col("crawl_date") == "2019_12_01").select(
        "crawl_date", "url", "fetched_at", "label")
    joined = reg.join(truth, ["crawl_date", "url", "fetched_at"]).select("label", "predicted").collect()
    assert len(joined) >= 200
    mean = sum(r.label for r in joined) / len(joined)
    ss_res = sum((r.label - r.predicted) ** 2 for r in joined)
    ss_tot = sum((r.label - mean) ** 2 for r in joined)
    assert 1 - ss_res / ss_tot >= 0.15
