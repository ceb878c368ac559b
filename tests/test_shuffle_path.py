"""Reports give the same rows whether the cohort is broadcast or joined by shuffle."""

from __future__ import annotations

import pytest

from sitelens.operators import cohorts as co
from sitelens.operators import reports as rp
from sitelens.sources.tables import Sources
from tests.helpers import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def cohorts(spark, sf001):
    src = Sources.from_dir(spark, sf001)
    small = co.base_cohort(src, "id")
    big = co.Cohort(small.origins, small.size, small.approx_bytes, max_broadcast_bytes=0)
    return src, small, big


def test_cohort_set_fan_out_without_broadcast(spark, cohorts, sf001):
    src, _, _ = cohorts
    plan = co.plan_cohorts(src, "id", ["WordPress", "React"])
    wide = plan.cohorts
    narrow = co.CohortSet(wide.members, wide.names, wide.size, wide.approx_bytes, 0,
                          co.Cohort(plan.base.origins, plan.base.size, plan.base.approx_bytes, 0))
    for report in (rp.fcp_monthly, rp.api_adopted):
        assert_same_rows(spark_rows(report(src, narrow)), spark_rows(report(src, wide)))
