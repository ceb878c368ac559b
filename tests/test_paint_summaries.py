"""Spans of months answered from stored summaries, against exact ranks and counts."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

from sitelens.operators.cohorts import local_by_month
from sitelens.plans import paint_summaries as ps
from sitelens.plans.ingest import merged_metrics
from sitelens.sources.tables import Sources
from tests.tables import field, listed, write_tables


def test_spans_are_close_to_exact(spark, sf001, workdir):
    src = Sources.from_dir(spark, sf001)
    readings = {}
    for row in local_by_month(src.field_visits, src.country_summary).join(
            merged_metrics(src.metrics_summary), ["yyyymm", "origin"]).where("p75_fcp is not null").collect():
        readings.setdefault(row.country, []).append((row.yyyymm, row.p75_fcp, row.origin))
    got = ps.paint_time_any_period(src, workdir).collect()
    assert len(got) == sum(m * (m + 1) // 2 for m in (len({r[0] for r in rows}) for rows in readings.values()))
    for row in got:
        span = [r for r in readings[row.country] if row.first_month <= r[0] <= row.last_month]
        values, sites, n = sorted(r[1] for r in span), len({r[2] for r in span}), len(span)
        assert row.readings == n and abs(row.sites - sites) <= max(0.05 * sites, 1)
        for value, percent in ((row.median_ms, 49), (row.p75_ms, 74), (row.p95_ms, 94)):
            rank, slack = max(1, math.ceil(percent * n / 100)), math.ceil(0.01 * n)
            assert bisect_left(values, value) + 1 - slack <= rank <= bisect_right(values, value) + slack
        assert row.median_ms <= row.p75_ms <= row.p95_ms


def test_a_new_month_is_added_without_the_old_ones(spark, workdir):
    def tables(months):
        return write_tables(
            spark, field_visits=[field("id", m, "a") for m in months],
            country_summary=[listed(m, "id", "a") for m in months],
            metrics_summary=[{"yyyymm": m, "origin": "a", "p75_fcp": int(m[-1]) or None} for m in months])

    assert ps.add_new_months(tables(["201901", "201910"]), workdir) == ["201901", "201910"]
    # The old months' tables are gone; 201910 had no reading and isn't asked for again.
    assert ps.add_new_months(tables(["201902", "201910"]), workdir) == ["201902"]
    assert ps.add_new_months(tables(["201902"]), workdir) == []
    got = sorted(tuple(r) for r in ps.paint_time_spans(ps.read_summaries(spark, workdir)).collect())
    assert got == [("id", "201901", "201901", 1, 1, 1.0, 1.0, 1.0), ("id", "201901", "201902", 2, 1, 1.0, 2.0, 2.0),
                   ("id", "201902", "201902", 1, 1, 2.0, 2.0, 2.0)]
