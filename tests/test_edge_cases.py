"""Hand-worked cases for the semantics each report must keep."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sitelens.functions.naming import CohortNameError, checked_cohort_names, cohort_name
from sitelens.operators import cohorts as co
from sitelens.operators import reports as rp
from sitelens.operators.crawl_analysis import url_match_gap
from tests.tables import A, field, listed, write_tables

T0 = dt.datetime(2019, 7, 2, 12, 0, 0)


def _base(sources, country="id"):
    return co.base_cohort(sources, country)


def _cohort_of(spark, origins):
    df = spark.createDataFrame([(o,) for o in origins], "origin string")
    return co.measure_cohort(df)


def test_appearances_count_rows_not_countries(spark):
    src = write_tables(
        spark,
        field_visits=[field("id", "201907", "a")],
        country_summary=[
            listed("201907", "id", "a"), listed("201907", "id", "b"), listed("201907", "jp", "b"),
            listed("201907", "id", "c"), listed("201907", "id", "c"), listed("201907", None, "d"),
            listed("201906", "jp", "a")])
    got = dict(co.origin_appearances(src.field_visits, src.country_summary, "id").collect())
    assert got == {"a": 1, "b": 2, "c": 2, "d": 0}


def test_local_origins_need_exactly_one_listing(spark):
    src = write_tables(
        spark,
        field_visits=[field("id", "201907", o) for o in ["a", "a", "b", "c", "d", "f"]],
        country_summary=[
            listed("201907", "id", "a"), listed("201907", "id", "b"), listed("201907", "jp", "b"),
            listed("201907", "id", "c"), listed("201907", "id", "c"), listed("201907", None, "d")])
    got = [r.origin for r in co.local_origins(src.field_visits, src.country_summary, "id").collect()]
    assert got == ["a"]


def test_technology_cohort_matches_exact_app_name_on_any_client(spark):
    src = write_tables(
        spark,
        field_visits=[field("id", "201907", A)],
        country_summary=[listed("201907", "id", A)],
        lighthouse=[{"crawl_date": "2019_07_01", "client": "mobile", "url": A + "/", "report": "{}",
                     "fetched_at": T0}],
        technologies=[
            {"crawl_date": "2019_07_01", "client": "desktop", "url": A + "/", "app": "React"},
            {"crawl_date": "2019_07_01", "client": "mobile", "url": A + "/", "app": "php"}])
    base = _base(src)
    tech = co.technology_origins(base.origins, src.technologies, "2019_07_01", ["React", "PHP"]).collect()
    assert [(r.app, r.cohort, r.origin) for r in tech] == [("React", "react", A)]
    used = {r.app: r.websites for r in rp.tech_used(src, base, "2019_07_01").collect()}
    assert used == {"php": 1}


def test_url_rules_differ_between_home_page_and_stripped(spark):
    urls = [A + "/", A, A + "//", A + "/x", "http://a.example/", None]
    src = write_tables(
        spark,
        field_visits=[field("id", "201907", A)],
        country_summary=[listed("201907", "id", A)],
        lighthouse=[{"crawl_date": "2019_07_01", "client": "mobile", "url": u, "report": "{}",
                     "fetched_at": T0} for u in urls])
    row = url_match_gap(src, _base(src)).collect()[0]
    assert (row.exact, row.stripped) == (1, 3)


def _pages(year_month: str, totals):
    return [{"pageid": i, "crawl_date": year_month, "client": "mobile", "url": f"https://s{i}.example/",
             "started_at": T0, "bytesTotal": t} for i, t in enumerate(totals)]


@pytest.mark.parametrize("exact", [False, True])
def test_percentile_labels_are_one_rank_lower(spark, exact):
    pages = _pages("2019_07_01", [1024 * v for v in range(1, 101)])
    # Other years and mid-month crawls are left out.
    pages += [dict(pages[0], crawl_date="2018_07_01", pageid=998),
              dict(pages[0], crawl_date="2019_07_15", pageid=999)]
    origins = sorted({p["url"][:-1] for p in pages})
    src = write_tables(
        spark,
        field_visits=[field("id", "201907", o) for o in origins],
        country_summary=[listed("201907", "id", o) for o in origins],
        summary_pages=pages)
    out = {(r.month, r.percentile): r.weight
           for r in rp.page_weight_monthly(src, _base(src), 2019, exact=exact).collect()}
    assert out == {("07_01_mobile", "Pct25th"): 24.0, ("07_01_mobile", "Median"): 49.0,
                   ("07_01_mobile", "Pct75th"): 74.0, ("07_01_mobile", "Pct85th"): 84.0,
                   ("07_01_mobile", "Pct95th"): 94.0}


def _report(categories=None, audits=None):
    doc = {}
    if categories is not None:
        doc["categories"] = {k: ({"score": v} if v != "__missing__" else {}) for k, v in categories.items()}
    if audits is not None:
        doc["audits"] = audits
    return json.dumps(doc)


def _lab_sources(spark, reports, crawl="2019_07_01"):
    rows = [{"crawl_date": crawl, "client": "mobile", "url": A + "/", "report": r, "fetched_at": T0}
            for r in reports]
    return write_tables(spark, field_visits=[field("id", "201907", A)],
                        country_summary=[listed("201907", "id", A)], lighthouse=rows)


FULL = {"performance": 0.57, "accessibility": 0.57, "best-practices": 0.57, "seo": 0.57, "pwa": 0.57}


@pytest.mark.parametrize("exact", [False, True])
def test_incomplete_reports_are_left_out_and_text_scores_are_null(spark, exact):
    reports = [
        _report(dict(FULL, pwa="__missing__", performance=0.1)),
        _report(dict(FULL, pwa=None, performance=0.1)),
        _report(dict(FULL, seo="0.9")),
    ]
    src = _lab_sources(spark, reports)
    got = {r.category: r.score for r in rp.lighthouse_monthly(src, _base(src), exact=exact).collect()}
    assert got == {"Performance": 57.0, "Accessibility": 57.0, "BestPractices": 57.0, "SEO": None,
                   "PWA": 57.0}


def test_audit_passes_only_on_json_numbers_above_zero(spark):
    scores = [1, 0.01, 0, None, "__missing__", True, "1"]
    reports = [_report(FULL, {"is-on-https": ({} if s == "__missing__" else {"score": s})}) for s in scores]
    # A report cut off part way, made up for the test: it is not a JSON object.
    reports.append('{"audits": {"is-on-https": {"score": 1}')
    src = _lab_sources(spark, reports)
    got = {r.audit: r["count"] for r in rp.lighthouse_audits(src, _base(src)).collect()}
    assert len(got) == 33
    assert got["is_on_https"] == 2
    assert sum(got.values()) == 2


def test_fcp_divides_by_distinct_origins(spark):
    src = write_tables(
        spark,
        field_visits=[field("id", "201907", o) for o in ["a", "b"]],
        country_summary=[listed("201907", "id", o) for o in ["a", "b"]],
        metrics_summary=[
            {"yyyymm": "201907", "origin": "a", "fast_fcp": 0.25, "avg_fcp": 0.5, "slow_fcp": None},
            {"yyyymm": "201907", "origin": "a", "fast_fcp": 0.25, "avg_fcp": 0.5, "slow_fcp": None},
            {"yyyymm": "201907", "origin": "b", "fast_fcp": 0.5, "avg_fcp": None, "slow_fcp": None}])
    got = {r.fcp: r.pct for r in rp.fcp_monthly(src, _base(src)).collect()}
    # a's rows are summed, b's null share is skipped, and both count in the divisor.
    assert got == {"fast": 0.5, "avg": 0.5, "slow": None}


def test_null_connection_forms_a_group_with_zero_count(spark):
    src = write_tables(
        spark,
        field_visits=[field("id", "201907", A, "4G"), field("id", "201907", A, "4G"),
                      field("id", "201907", A, None), field("id", "201907", A, "__null_struct__")],
        country_summary=[listed("201907", "id", A)])
    got = {r.name: r.counts for r in rp.efconn_monthly(src, _base(src), "id").collect()}
    assert got == {"4G": 2, None: 0}


def test_repeated_detections_count_as_rows(spark):
    det = {"crawl_date": "2019_07_01", "client": "mobile", "url": A + "/", "app": "WordPress"}
    src = write_tables(spark, field_visits=[field("id", "201907", A)],
                       country_summary=[listed("201907", "id", A)], technologies=[det, det])
    got = [(r.websites, r.app) for r in rp.tech_used(src, _base(src), "2019_07_01").collect()]
    assert got == [(2, "WordPress")]


def test_others_is_null_when_a_term_is_null(spark):
    pages = [dict(p, bytesHtml=10, bytesCSS=10, bytesJS=10, bytesImg=10, bytesFont=10, bytesHtmlDoc=1,
                  bytesFlash=None, bytesJson=1, bytesOther=1) for p in _pages("2019_07_01", [100, 200])]
    src = write_tables(
        spark,
        field_visits=[field("id", "201907", p["url"][:-1]) for p in pages],
        country_summary=[listed("201907", "id", p["url"][:-1]) for p in pages],
        summary_pages=pages)
    got = {r.resources: r.weight for r in rp.page_weight_med_monthly(src, _base(src)).collect()}
    assert len(got) == 6 and got["Others"] is None and got["HTML"] == 10 / 1024


def _bodies_sources(spark, bodies):
    rows = [{"requestid": i, "crawl_date": "2019_07_01", "client": "mobile", "page": A + "/",
             "url": A + "/x.js", "body": b, "truncated": False, "fetched_at": T0} for i, b in enumerate(bodies)]
    return write_tables(spark, field_visits=[field("id", "201907", A)],
                        country_summary=[listed("201907", "id", A)], response_bodies=rows)


def test_anchors_mean_start_of_body_and_dot_skips_only_newline(spark):
    src = _bodies_sources(spark, ["<script async>", "<script\rasync>", "<script\nasync>",
                                  "x\n<script async>", None])
    got = {r.APIs: r.websites for r in rp.api_adopted(src, _base(src)).collect()}
    assert got["script_async"] == 2


def test_overlapping_link_patterns_both_count(spark):
    src = _bodies_sources(spark, ["<link rel=dns-prefetch>"])
    got = {r.APIs: r.websites for r in rp.api_adopted(src, _base(src)).collect()}
    assert got["asset_prefetch"] == 1 and got["dns_preconnect"] == 1 and sum(got.values()) == 2


def test_empty_cohort_gives_zero_rows_for_counts_and_nothing_else(spark):
    src = _lab_sources(spark, [_report(FULL)])
    empty = _cohort_of(spark, [])
    audits = rp.lighthouse_audits(src, empty, "2019_07_01").collect()
    assert len(audits) == 33 and all(r["count"] == 0 for r in audits)
    bodies = _bodies_sources(spark, ["<picture>"])
    apis = rp.api_adopted(bodies, empty, "2019_07_01").collect()
    assert len(apis) == 11 and all(r.websites == 0 for r in apis)
    assert rp.lighthouse_monthly(src, empty).count() == 0
    assert rp.fcp_monthly(src, empty).count() == 0


def test_cohort_names_and_collisions():
    assert cohort_name("Vue.js") == "vue_js"
    assert cohort_name("Google AdSense") == "google_adsense"
    with pytest.raises(CohortNameError):
        checked_cohort_names(["WordPress", "Origins"])
    with pytest.raises(CohortNameError):
        checked_cohort_names(["Vue.js", "vue js"])


def test_missing_country_fails_clearly(spark):
    from sitelens.sources.periods import EmptySourceError, latest_field_month

    src = write_tables(spark, field_visits=[field("jp", "201907", A)])
    with pytest.raises(EmptySourceError):
        latest_field_month(src.field_visits, "id")
    # The lazy form raises when it is evaluated.
    from sitelens.sources.periods import latest_field_month_frame

    with pytest.raises(Exception, match="no field data"):
        latest_field_month_frame(src.field_visits, "id").collect()


def test_duplicate_row_summary_gets_more_tasks_with_more_rows(spark, monkeypatch):
    from sitelens import session
    from sitelens.operators import crawl_analysis

    partitions = []

    def store(df, _name):
        partitions.append(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df

    monkeypatch.setattr(session, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(crawl_analysis, "materialize", store)
    src = write_tables(spark, field_visits=[field("id", "201907", A)] * 3 + [field("id", "201907", f"{A}/{i}") for i in range(7)])
    rows = {r.table_name: (r.rows, r.distinct_rows, r.repeated) for r in crawl_analysis.duplicate_row_summary(src).collect()}
    assert partitions == ["5"] and rows["field_visits"] == (10, 8, 2) and rows["lighthouse"] == (0, 0, 0)


def test_distinct_rows_tell_null_empty_and_similar_texts_apart(spark):
    from sitelens.operators.crawl_analysis import distinct_rows

    rows = [("p1", "abc"), ("p1", "abc"), ("p1", "abd"), ("p2", None), ("p2", None), ("p2", "")]
    counts = distinct_rows(spark.createDataFrame(rows, "page string, body string"), ["body"]).first()
    assert (counts.rows, counts.distinct_rows) == (6, 4)


def test_shared_bodies_count_pages_and_survive_repeated_request_ids(spark):
    from sitelens.operators.crawl_analysis import shared_response_bodies

    rows = [(1, "p1", "lib"), (1, "p1", "lib"), (2, "p2", "lib"), (1, "p3", "own"), (3, "p1", "two"),
            (4, "p1", "two"), (5, "p1", ""), (6, "p2", ""), (7, "p1", None), (8, "p2", None)]
    found = shared_response_bodies(spark.createDataFrame(rows, "requestid long, page string, body string"))
    assert [tuple(r) for r in found.collect()] == [("lib", 3, 2, 3)]


def test_unusual_but_valid_reports_are_parsed_by_content(spark):
    from sitelens.operators.crawl_analysis import report_parse_quality

    reports = [
        '{"categories": 5}',                                   # valid object, no scores
        '{"audits": [], "categories": {"seo": {"score": 1}}}',  # audits of an unexpected type
        _report(dict(FULL), {"is-on-https": 5}),                # audit entry that is not an object
        '[1, 2]',                                              # not an object
        None,
    ]
    src = _lab_sources(spark, reports)
    row = report_parse_quality(src.lighthouse).collect()[0]
    assert (row.rows, row.null_reports, row.malformed, row.incomplete, row.non_numeric) == (5, 1, 1, 2, 0)
    audits = {r.audit: r["count"] for r in rp.lighthouse_audits(src, _base(src)).collect()}
    assert sum(audits.values()) == 0
    scores = {r.category: r.score for r in rp.lighthouse_monthly(src, _base(src)).collect()}
    assert scores["SEO"] == 57.0
