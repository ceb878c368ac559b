"""Stored cohorts, stacked reports, exports, loaders and the history merge."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sitelens.functions.naming import CohortNameError
from sitelens.operators import cohorts as co
from sitelens.operators import field_analysis as fa
from sitelens.operators import reports as rp
from sitelens.plans import cohort_pipeline as cp
from sitelens.plans import history, ingest
from sitelens.sources import sinks
from sitelens.sources.periods import EmptySourceError
from sitelens.sources.tables import Sources
from tests.helpers import assert_same_rows, normalized, spark_rows
from tests.tables import A, field, listed, write_tables


@pytest.fixture(scope="module")
def src(spark, sf001):
    return Sources.from_dir(spark, sf001)


def test_build_cohorts_stores_and_replaces_a_country(spark, src, workdir):
    built = cp.build_cohorts(src, "id", out_dir=workdir)
    stored = cp.read_cohorts(spark, workdir, "id")
    assert spark_rows(built) == spark_rows(stored)
    cohorts = {r.cohort for r in stored.select("cohort").distinct().collect()}
    assert "origins" in cohorts
    base = {r.origin for r in stored.where("cohort = 'origins'").collect()}
    for r in stored.where("cohort != 'origins'").collect():
        assert r.origin in base
    appear = spark.read.parquet(os.path.join(workdir, "origin_appearances"))
    assert appear.columns == ["origin", "appearances"]

    # Rebuilding with one technology drops the other cohorts of the country.
    cp.build_cohorts(src, "id", ["WordPress"], out_dir=workdir)
    after = {r.cohort for r in cp.read_cohorts(spark, workdir, "id").select("cohort").distinct().collect()}
    assert after <= {"origins", "wordpress"}


def test_build_cohorts_refuses_bad_input(spark, src, workdir):
    with pytest.raises(CohortNameError):
        cp.build_cohorts(src, "id", ["WordPress", "Origins"], out_dir=workdir)
    with pytest.raises(EmptySourceError):
        cp.build_cohorts(src, "zz", out_dir=workdir)


def test_cohort_reports_base_rows_equal_single_cohort_reports(spark, src):
    frames = cp.report_frames(src, "id")
    base = co.base_cohort(src, "id")
    singles = {
        "lighthouse_monthly": rp.lighthouse_monthly(src, base),
        "efconn_monthly": rp.efconn_monthly(src, base, "id"),
        "fcp_monthly": rp.fcp_monthly(src, base),
        "page_weight_monthly": rp.page_weight_monthly(src, base, 2019),
        "page_weight_med_monthly": rp.page_weight_med_monthly(src, base),
        "lighthouse_audits": rp.lighthouse_audits(src, base),
    }
    for name, frame in frames.items():
        got = spark_rows(frame.where(F.col("cohort") == "origins").drop("cohort"))
        assert_same_rows(got, spark_rows(singles[name]))
    stacked = cp.stack_reports(frames)
    assert stacked.columns == ["report", "cohort", "month", "label", "value"]
    audits = stacked.where("report = 'lighthouse_audits'").groupBy("cohort").count().collect()
    assert len(audits) == 7 and all(r["count"] == 33 for r in audits)


def test_exports_round_trip_and_rerun_replaces(spark, src, workdir):
    first = cp.export_cohort_reports(src, "id", workdir, ["React"])
    assert sinks.current_run(spark, workdir) == first
    csv = sinks.read_export(spark, workdir, "fcp_monthly_react", "csv")
    assert csv.columns == ["month", "fcp", "pct"]
    jsn = sinks.read_export(spark, workdir, "lighthouse_audits", "json")
    assert jsn.count() == 33 and set(jsn.columns) == {"audit", "count"}
    want = cp.report_frames(src, "id", ["React"])["fcp_monthly"].where("cohort = 'react'").drop("cohort")
    got = csv.select("month", "fcp", F.col("pct").cast("double"))
    assert_same_rows(spark_rows(got), spark_rows(want))
    second = cp.export_cohort_reports(src, "id", workdir, ["React"])
    assert second != first and sinks.current_run(spark, workdir) == second


def test_loaders_quarantine_and_replace_only_loaded_partitions(spark, workdir):
    rows = [field("id", "201907", A, "4G"), field("id", "2019-7", A), field("id", "201907", None),
            field("jp", "201906", A)]
    small = write_tables(spark, field_visits=rows)
    ingest.load_field_visits(small, workdir, batch="b1")
    table = spark.read.parquet(os.path.join(workdir, "field_visits"))
    assert table.count() == 2
    bad = spark.read.parquet(os.path.join(workdir, "quarantine", "field_visits"))
    assert sorted(r.reason for r in bad.collect()) == ["month is not six digits", "null origin"]
    # Reloading only 201907 of id leaves jp's month in place.
    again = write_tables(spark, field_visits=[field("id", "201907", A, "3G")])
    ingest.load_field_visits(again, workdir, batch="b2")
    # Partition values are read back as text, as declared.
    loaded = spark.read.schema("origin string, connection string, country string, yyyymm string").parquet(
        os.path.join(workdir, "field_visits"))
    rows = {(r.country, r.yyyymm, r.connection) for r in loaded.collect()}
    assert rows == {("id", "201907", "3G"), ("jp", "201906", None)}


def test_merge_metrics_upserts_by_month(spark, workdir):
    def m(month, origin, fast):
        return {"yyyymm": month, "origin": origin, "fast_fcp": fast}

    ingest.merge_metrics(write_tables(spark, metrics_summary=[m("201906", A, 0.1), m("201907", A, 0.2),
                                                               m("201907", A, 0.3)]).metrics_summary, workdir)
    ingest.merge_metrics(write_tables(spark, metrics_summary=[m("201907", A, 0.5)]).metrics_summary, workdir)
    merged = spark.read.schema("origin string, fast_fcp double, source_rows long, yyyymm string").parquet(
        os.path.join(workdir, "metrics_summary"))
    got = {(r.yyyymm, r.fast_fcp, r.source_rows) for r in merged.collect()}
    assert got == {("201906", 0.1, 1), ("201907", 0.5, 1)}


def test_lighthouse_loader_quarantines_null_and_malformed(spark, sf001):
    src = Sources.from_dir(spark, os.path.join(os.path.dirname(sf001), "odd"))
    good, bad = ingest.lighthouse_score_rows(src.lighthouse)
    total = src.lighthouse.count()
    assert good.count() + bad.count() == total
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"null report", "report is not a JSON object"}
    sample = good.where(F.size("passed_audits") > 1).select("passed_audits").first()
    if sample is not None:
        assert list(sample[0]) == sorted(sample[0])


def test_incremental_history_equals_batch_history(spark, workdir):
    months = ["201901", "201902", "201903", "201904"]
    # a: local, local, gone, local; b: local throughout; c: listed twice in 201902.
    fv = [field("id", m, o) for m in months for o in ["a", "b", "c"]]
    cs = [listed(m, "id", "b") for m in months]
    cs += [listed(m, "id", "a") for m in ["201901", "201902", "201904"]]
    cs += [listed("201903", "id", "a"), listed("201903", "jp", "a")]
    cs += [listed(m, "id", "c") for m in months] + [listed("201902", "id", "c")]
    src = write_tables(spark, field_visits=fv, country_summary=cs)
    for m in months:
        history.merge_month(src, workdir, "id", m)
    history.merge_month(src, workdir, "id", "201904")  # merging a month twice changes nothing
    stored = spark.read.parquet(os.path.join(workdir, "ranges")).select(
        "country", "origin", "valid_from", "valid_to")
    batch = fa.local_origin_history(src.field_visits, src.country_summary)
    assert normalized([tuple(r) for r in stored.collect()]) == normalized([tuple(r) for r in batch.collect()])
    assert ("id", "a", "201901", "201903") in {tuple(r) for r in batch.collect()}
    with pytest.raises(history.MonthOrderError):
        history.merge_month(src, workdir, "id", "201812")


def test_a_failed_export_run_leaves_the_published_run_in_place(spark, workdir):
    good = spark.createDataFrame([("201901", "fast", 0.5)], "month string, fcp string, pct double")
    first = sinks.export_frames({"fcp_monthly": good}, workdir)
    # A frame that fails while it is written, made up for the test.
    broken = good.select("month", "fcp", F.raise_error(F.lit("stop part way")).cast("double").alias("pct"))
    with pytest.raises(Exception):
        sinks.export_frames({"fcp_monthly": good, "fcp_monthly_react": broken}, workdir)
    assert sinks.current_run(spark, workdir) == first
    back = sinks.read_export(spark, workdir, "fcp_monthly", "json")
    assert [tuple(r) for r in back.select("month", "fcp", "pct").collect()] == [("201901", "fast", 0.5)]


def test_loading_a_batch_again_replaces_its_rejects(spark, workdir):
    bad = write_tables(spark, country_summary=[listed("201907", "id", A), listed("2019-7", "id", A)])
    good = write_tables(spark, country_summary=[listed("201907", "id", A)])

    def rejects():
        return {r.batch: r["count"] for r in spark.read.parquet(
            os.path.join(workdir, "quarantine", "country_summary")).groupBy("batch").count().collect()}

    ingest.load_country_summary(bad, workdir, batch="first")
    ingest.load_country_summary(bad, workdir, batch="second")
    assert rejects() == {"first": 1, "second": 1}
    table = ingest.load_country_summary(good, workdir, batch="first")
    assert rejects() == {"second": 1}
    assert [(r.yyyymm, r.origin) for r in table.collect()] == [("201907", A)]


@pytest.mark.parametrize("load", [ingest.load_summary_pages, ingest.load_technologies, ingest.load_response_bodies])
def test_crawl_loaders_store_all_rows_once(spark, src, workdir, load):
    first = spark_rows(load(src, workdir))
    assert first and spark_rows(load(src, workdir)) == first


def test_loader_writes_few_files_however_many_tasks(spark, src, workdir):
    spread = Sources(spark, dict(src.paths))
    spread._cache["field_visits"] = src.field_visits.repartition(24)
    table = ingest.load_field_visits(spread, workdir, batch="b")
    months = src.field_visits.select("country", "yyyymm").distinct().count()
    assert len(table.inputFiles()) == months


def test_history_merged_in_steps_or_again_after_a_stop_is_the_same(spark, workdir):
    src = Sources.from_dir(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    want = spark_rows(fa.local_origin_history(src.field_visits, src.country_summary))
    for last in ("201805", "201806", "201912"):
        part = Sources(spark, dict(src.paths))
        part._cache["field_visits"] = src.field_visits.where(F.col("yyyymm") <= last)
        got = history.merge_months(part, workdir)
    assert_same_rows(spark_rows(got), want)
    # The ranges were written but the months not noted: as if stopped in between.
    whole = f"{workdir}/whole"
    history.merge_months(src, whole)
    stopped = f"{workdir}/stopped"
    spark.read.parquet(f"{whole}/ranges").write.partitionBy("country").parquet(f"{stopped}/ranges")
    assert_same_rows(spark_rows(history.merge_months(src, stopped)), want)
    assert_same_rows(spark_rows(history.merge_months(src, stopped)), want)
