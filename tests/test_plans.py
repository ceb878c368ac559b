"""Physical plans keep the shapes that matter at scale."""

from __future__ import annotations

import pytest

from sitelens.plans import jobs
from sitelens.sources.tables import Sources

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(sf001):
    return sf001


def test_lab_reports_parse_json_only_above_the_cohort_join(spark, sf):
    for job in (jobs.lighthouse_monthly, jobs.lighthouse_audits):
        text = plan_text(job(spark, sf))
        join_at = text.index("BroadcastHashJoin")
        assert "from_json" in text
        assert "from_json" not in text[join_at:], job.__name__


def test_scans_push_filters_and_prune_columns(spark, sf):
    text = plan_text(jobs.lighthouse_monthly(spark, sf))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "lighthouse" in line][0]
    assert "PushedFilters:" in scan and "EqualTo(client,mobile)" in scan
    assert "fetched_at" not in scan


def test_top_k_limits_each_task_before_the_shuffle(spark, sf):
    for job in (jobs.heaviest_pages, jobs.top_origins_by_rows):
        text = plan_text(job(spark, sf))
        assert "WindowGroupLimit" in text, job.__name__


def test_no_python_in_report_plans(spark, sf):
    for name in ["cohort_reports", "api_adopted", "fcp_p75_from_histogram", "shared_response_bodies",
                 "tech_co_occurrence", "origin_scorecard", "page_weight_monthly_exact"]:
        text = plan_text(getattr(jobs, name)(spark, sf))
        assert not any(op in text for op in PYTHON_OPERATORS), name


def test_large_cohorts_are_not_broadcast(spark, sf):
    from sitelens.operators import cohorts as co
    from sitelens.operators import reports as rp

    src = Sources.from_dir(spark, sf)
    small = co.base_cohort(src, "id")
    big = co.Cohort(small.origins, small.size, small.approx_bytes, max_broadcast_bytes=0)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(rp.api_adopted(src, big))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text
    # Bodies are reduced to per-page pattern counts before they are shuffled.
    join_at = text.index("SortMergeJoin")
    assert "rlike" in text[join_at:].lower()
