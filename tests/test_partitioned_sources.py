"""Reports read partitioned table folders the same way as single files, pruning partitions."""

from __future__ import annotations

import os

from sitelens.operators import cohorts as co
from sitelens.operators import reports as rp
from sitelens.sources.tables import Sources
from tests.helpers import assert_same_rows, spark_rows


def test_partitioned_layout_gives_the_same_reports(spark, sf001, workdir):
    flat = Sources.from_dir(spark, sf001)
    paths = dict(flat.paths)
    layouts = {"field_visits": ["country", "yyyymm"], "lighthouse": ["crawl_date", "client"],
               "summary_pages": ["crawl_date", "client"], "response_bodies": ["crawl_date", "client"]}
    for name, keys in layouts.items():
        target = os.path.join(workdir, name)
        flat.table(name).write.partitionBy(*keys).parquet(target)
        paths[name] = target
    parted = Sources(spark, paths)
    base_flat = co.base_cohort(flat, "id")
    base_parted = co.base_cohort(parted, "id")
    assert base_flat.size == base_parted.size
    for report in (lambda s, c: rp.lighthouse_monthly(s, c), lambda s, c: rp.efconn_monthly(s, c, "id"),
                   lambda s, c: rp.page_weight_monthly(s, c, 2019, exact=True),
                   lambda s, c: rp.api_adopted(s, c)):
        assert_same_rows(spark_rows(report(parted, base_parted)), spark_rows(report(flat, base_flat)))
    plan = rp.lighthouse_monthly(parted, base_parted)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "lighthouse" in line][0]
    assert "PartitionFilters: [" in scan and "client" in scan.split("PartitionFilters:")[1]
