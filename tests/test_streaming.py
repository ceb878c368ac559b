"""Streaming jobs resume after a stop and end with the batch result."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sitelens.functions import lab
from sitelens.operators import cohorts as co
from sitelens.operators import reports as rp
from sitelens.plans import ingest, jobs
from sitelens.sources import periods
from sitelens.sources.schemas import SCHEMAS
from sitelens.sources.tables import Sources
from sitelens.streaming import jobs as sj
from tests.helpers import assert_same_rows, spark_rows
from tests.tables import A, field, listed, write_tables


@pytest.fixture(scope="module")
def src(spark, sf001):
    return Sources.from_dir(spark, sf001)


def _arrive_in_parts(spark, df, parts: int = 3):
    """Split a table into ``parts`` slices; return the folder and a function adding the next slice."""
    folder = tempfile.mkdtemp(prefix="sitelens-arrivals-")
    slices = df.withColumn("_slice", F.abs(F.xxhash64(*df.columns)) % parts)
    state = {"next": 0}

    def add_next():
        i = state["next"]
        slices.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(
            os.path.join(folder, f"part{i}"))
        state["next"] += 1

    return folder, add_next


def _paths():
    root = tempfile.mkdtemp(prefix="sitelens-stream-")
    return sj.StreamPaths(checkpoint=f"{root}/checkpoint", output=f"{root}/output")


def _flat(folder):
    # The stream reads files of sub-folders through a glob pattern.
    return folder + "/*"


def test_efconn_stream_survives_restart(spark, src):
    cohort = co.base_cohort(src, "id")
    folder, add_next = _arrive_in_parts(spark, src.field_visits)
    paths = _paths()
    add_next()
    sj.run_efconn_counts(spark, _flat(folder), cohort, "id", paths)
    add_next()
    add_next()
    got = sj.run_efconn_counts(spark, _flat(folder), cohort, "id", paths)
    want = rp.efconn_monthly(src, cohort, "id")
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_ingest_stream_holds_each_row_once(spark, src):
    folder, add_next = _arrive_in_parts(spark, src.lighthouse)
    paths = _paths()
    add_next()
    sj.run_ingest_lighthouse(spark, _flat(folder), paths)
    add_next()
    add_next()
    got = sj.run_ingest_lighthouse(spark, _flat(folder), paths)
    want = ingest.lighthouse_score_rows(src.lighthouse)[0]
    assert got.count() == want.count()
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_dedup_stream_keeps_each_distinct_row_once(spark, src):
    folder, add_next = _arrive_in_parts(spark, src.technologies, parts=2)
    paths = _paths()
    add_next()
    sj.run_technology_dedup(spark, _flat(folder), paths)
    add_next()
    got = sj.run_technology_dedup(spark, _flat(folder), paths)
    assert got.count() == src.technologies.distinct().count()
    assert got.distinct().count() == got.count()


def test_api_and_audit_streams_drop_late_rows(spark, src):
    cohort = co.base_cohort(src, "id")
    base = os.path.dirname(src.paths["response_bodies"])
    got = sj.run_api_adoption(spark, base, cohort, _paths(), "response_bodies.parquet")
    on_time = src.response_bodies.where(sj.on_time("fetched_at"))
    late_free = Sources(spark, dict(src.paths))
    late_free._cache["response_bodies"] = on_time
    want = rp.api_adoption_monthly(late_free, cohort)
    # The stream reports only crawls that still have on-time rows.
    crawls = {(r.crawl_date, r.client) for r in got.select("crawl_date", "client").distinct().collect()}
    want = want.where(F.concat_ws("|", "crawl_date", "client").isin([f"{a}|{b}" for a, b in crawls]))
    assert_same_rows(spark_rows(got), spark_rows(want))

    audits = sj.run_audit_counts(spark, base, cohort, _paths(), "lighthouse.parquet")
    assert audits.count() % 33 == 0
    assert audits.where(F.col("count") > F.col("pages")).count() == 0


def test_daily_stream_counts_every_row(spark, src):
    base = os.path.dirname(src.paths["summary_pages"])
    got = sj.run_crawl_daily(spark, base, _paths(), "summary_pages.parquet")
    total = got.agg(F.sum("pages")).first()[0]
    assert total == src.summary_pages.count()


def _grow_folder(src, table, time_col, parts):
    """A folder to which successive parts of a table can be added, oldest first."""
    folder = tempfile.mkdtemp(prefix="sitelens-arrivals-")
    dealt = src.table(table).withColumn("_part", F.ntile(parts).over(Window.orderBy(time_col)) - 1)

    def add(i):
        dealt.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")

    return folder, add


def _pairs(reports, pages):
    """The batch form of the stream's join."""
    score = lab.category_score(lab.parse_report("report", categories=["performance"]), "performance")
    apart = F.abs(F.unix_micros("fetched_at") - F.unix_micros("started_at"))
    return reports.join(pages, ["crawl_date", "client", "url"]).where(apart <= 30 * 86400 * 1_000_000).select(
        "crawl_date", "client", "url", "pageid", "fetched_at", lab.hundredfold(score).alias("performance"),
        (F.col("bytesTotal") / 1024.0).alias("weight_kib"))


def test_page_profiles_equal_the_batch_join_after_stops(spark, src):
    folders = {}
    for table, time_col in (("lighthouse", "fetched_at"), ("summary_pages", "started_at")):
        folders[table] = _grow_folder(src, table, time_col, parts=4)
    paths = _paths()
    # Reports arrive up to two parts ahead of their pages, or behind them.
    for reports, pages in (([0, 1], [0]), ([2], [1, 2]), ([], [3]), ([3], [])):
        for i in reports:
            folders["lighthouse"][1](i)
        for i in pages:
            folders["summary_pages"][1](i)
        got = sj.run_page_profiles(spark, _flat(folders["lighthouse"][0]), _flat(folders["summary_pages"][0]), paths,
                                   disorder="400 days")
    assert_same_rows(spark_rows(got), spark_rows(_pairs(src.lighthouse, src.summary_pages)))


def test_page_profiles_by_hand(spark):
    """Retries, repeats, both edges of the 30 days, null urls and scores that are not numbers."""
    def at(day):
        return dt.datetime(2019, 6, 1) + dt.timedelta(days=day)

    key = {"crawl_date": "2019_06_01", "client": "mobile", "url": A + "/"}
    score = '{"categories":{"performance":{"score":%s}}}'
    src = write_tables(
        spark,
        lighthouse=[{**key, "report": score % "0.57", "fetched_at": at(31)}, {**key, "report": score % '"1"', "fetched_at": at(0)},
                    {**key, "report": "{", "fetched_at": at(0)}, {**key, "report": "{", "fetched_at": at(0)},
                    {**key, "url": None, "report": score % "1", "fetched_at": at(0)}],
        summary_pages=[{**key, "pageid": 1, "started_at": at(1), "bytesTotal": 2048},
                       {**key, "pageid": 2, "started_at": at(0), "bytesTotal": None},
                       {**key, "pageid": 3, "started_at": at(1), "client": "desktop"}])
    folder = os.path.dirname(src.paths["lighthouse"])
    got = sj.run_page_profiles(spark, f"{folder}/lighthouse.parquet", f"{folder}/summary_pages.parquet", _paths())
    pairs = sorted(((r.pageid, r.fetched_at, r.performance, r.weight_kib) for r in got.collect()), key=str)
    assert pairs == sorted([(1, at(31), 57.0, 2.0)] + 3 * [(1, at(0), None, 2.0)] + 3 * [(2, at(0), None, None)], key=str)


@pytest.mark.parametrize("name, table", [
    ("stream_ingest_lighthouse", "lighthouse"), ("stream_audit_counts", "lighthouse"),
    ("stream_efconn_counts", "field_visits"), ("stream_api_adoption", "response_bodies"),
    ("stream_technology_dedup", "technologies"), ("stream_crawl_daily", "summary_pages")])
def test_stream_jobs_resume_where_they_stopped(spark, data_root, name, table):
    """A job stopped after half of its table ends with the same rows as one that sees all of it."""
    base = os.path.join(data_root, "odd")
    whole = Sources.from_dir(spark, base)
    folder = tempfile.mkdtemp(prefix="sitelens-arrivals-")
    for other in SCHEMAS:
        if other != table:
            os.symlink(f"{base}/{other}.parquet", f"{folder}/{other}.parquet")
    half = F.pmod(F.xxhash64(*whole.table(table).columns), F.lit(2)) == 0
    if table == "field_visits":
        # The cohort stays as it was first built, so its month has to be there from the start.
        half |= F.col("yyyymm") == periods.latest_field_month(whole.field_visits, "id")
    for i, rows in enumerate((whole.table(table).where(half), whole.table(table).where(~half))):
        written = f"{folder}/_part{i}"
        rows.coalesce(1).write.parquet(written)
        part = next(f for f in os.listdir(written) if f.endswith(".parquet"))
        os.rename(f"{written}/{part}", f"{folder}/{table}.parquet" if i == 0 else f"{folder}/{table}-1.parquet")
        got = getattr(jobs, name)(spark, folder, state_dir=f"{folder}/_state")
    want = getattr(jobs, name)(spark, base)
    assert_same_rows(spark_rows(got), spark_rows(want))


@pytest.mark.parametrize("partitioned", [False, True])
@pytest.mark.parametrize("name, count, rows, total", [
    ("stream_api_adoption", "websites", 11, 1),
    ("stream_page_profiles", "pageid", 1, 1),
    ("stream_audit_counts", "count", 33, 1),
    ("stream_crawl_daily", "pages", 1, 1),
    ("stream_efconn_counts", "counts", 1, 1),
])
def test_stream_jobs_read_tables_stored_as_folders(spark, name, count, rows, total, partitioned):
    page = {"crawl_date": "2019_07_01", "client": "mobile", "url": A + "/", "page": A + "/",
            "fetched_at": dt.datetime(2019, 7, 2), "started_at": dt.datetime(2019, 7, 2)}
    src = write_tables(
        spark, field_visits=[field("id", "201907", A, "4G")], country_summary=[listed("201907", "id", A)],
        lighthouse=[{**page, "report": '{"audits":{"viewport":{"score":1}}}'}],
        summary_pages=[{**page, "pageid": 1, "bytesTotal": 2048}],
        response_bodies=[{**page, "requestid": 1, "body": "<picture>"}])
    folder = os.path.dirname(src.paths["lighthouse"])
    if partitioned:
        folder = tempfile.mkdtemp(prefix="sitelens-partitioned-")
        for table in SCHEMAS:
            keys = {"field_visits": ["country", "yyyymm"], "country_summary": ["yyyymm"], "metrics_summary": ["yyyymm"]}
            src.table(table).write.partitionBy(*keys.get(table, ["crawl_date", "client"])).parquet(f"{folder}/{table}.parquet")
    got = getattr(jobs, name)(spark, folder).collect()
    assert (len(got), sum(r[count] for r in got)) == (rows, total)
    assert all(r[0] is not None for r in got)
