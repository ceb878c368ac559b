"""The monthly refresh of all countries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sitelens.plans import cohort_pipeline as cp
from sitelens.plans import monthly_run as mr
from sitelens.sources import sinks
from sitelens.sources.tables import Sources
from tests.helpers import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def run(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("monthly"))
    src = Sources.from_dir(spark, sf001)
    listed = mr.monthly_run(src, out, ["WordPress", "Vue.js"])
    return src, out, listed


def _folder(spark, out):
    return f"{out}/runs/{sinks.current_run(spark, out)}"


def test_every_country_cohort_and_report_is_listed(spark, run):
    src, out, listed = run
    countries = src.field_visits.select("country").distinct().count()
    assert listed.count() == listed.select("country", "cohort", "report").distinct().count() == countries * 3 * 6
    audits = listed.where("report = 'lighthouse_audits'").select("rows", "missing", "first_month").distinct().collect()
    assert [tuple(r) for r in audits] == [(33, 0, None)]
    assert listed.where("origins = 0 and rows > 0 and report != 'lighthouse_audits'").count() == 0


@pytest.mark.parametrize("country", ["id", "jp"])
def test_reports_equal_those_of_one_country(spark, run, country):
    src, out, listed = run
    folder = _folder(spark, out)
    stored = mr.read_cohorts(spark, folder).where(F.col("country") == country)
    assert_same_rows(spark_rows(stored.select("country", "cohort", "origin")),
                     spark_rows(cp.build_cohorts(src, country, ["WordPress", "Vue.js"])))
    for name, frame in cp.report_frames(src, country, ["WordPress", "Vue.js"]).items():
        columns = [c for c in frame.columns if c != "cohort"]
        csv = spark.read.option("header", True).csv(f"{folder}/csv/{name}").where(F.col("country") == country)
        jsons = spark.read.json(f"{folder}/json/{name}").where(F.col("country") == country)
        value = columns[-1]
        want = spark_rows(frame.select("cohort", *columns[:-1], F.col(value).cast("double")))
        for got in (csv, jsons):
            assert_same_rows(spark_rows(got.select("cohort", *columns[:-1], F.col(value).cast("double"))), want)
        counts = {r.cohort: r.rows for r in listed.where(
            (F.col("country") == country) & (F.col("report") == name) & (F.col("rows") > 0)).collect()}
        assert counts == {r.cohort: r["count"] for r in frame.groupBy("cohort").count().collect()}


def test_each_cohort_has_one_sorted_file_per_report_and_format(spark, run):
    _, out, listed = run
    folder = _folder(spark, out)
    for row in listed.collect():
        for kind in ("csv", "json"):
            files = [f"{where}/{f}" for where, _, names in os.walk(
                f"{folder}/{kind}/{row.report}/country={row.country}/cohort={row.cohort}") for f in names if f.endswith(kind)]
            assert len(files) == 1
            lines = open(files[0]).read().splitlines()
            assert len(lines) == row.rows + (kind == "csv")
            if kind == "csv":
                shape = cp.SHAPES[row.report]
                assert lines[0] == ",".join(["month"] * shape.has_month + [shape.label, shape.value])
                assert not shape.has_month or lines[1:] == sorted(lines[1:], key=lambda line: line.split(",")[0])


def test_a_stopped_run_leaves_the_last_full_one(spark, run, monkeypatch):
    src, out, listed = run
    before = sinks.current_run(spark, out)

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(mr, "_report_rows", stop)
    with pytest.raises(RuntimeError):
        mr.monthly_run(src, out, ["WordPress", "Vue.js"])
    assert sinks.current_run(spark, out) == before
    assert mr.read_published(spark, out).count() == listed.count()
