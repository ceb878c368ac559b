"""Every job with reference SQL returns the same rows as DuckDB running that SQL.

Checked on the sf0.01 tables and on the small ``odd`` tables, which hold
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from sitelens.plans import jobs, oracle
from tests.helpers import assert_same_rows, duck, duck_rows, spark_rows


@pytest.mark.parametrize("name", oracle.available())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    job = getattr(jobs, name)
    got = spark_rows(job(spark, base))
    want = duck_rows(duck(base), oracle.reference_sql(name))
    assert_same_rows(got, want)
