"""Restating published lab scores after late reports."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

from sitelens.functions.catalog import CATEGORIES
from sitelens.plans import restatement as rs
from tests.tables import field, listed, write_tables

B, C = "https://b.example", "https://c.example"


def _report(origin, crawl, performance, days, **other):
    scores = {cid: {"score": 0.5} for cid, _ in CATEGORIES} | {"performance": {"score": performance}} | other
    midnight = dt.datetime.strptime(crawl, "%Y_%m_%d")
    return {"crawl_date": crawl, "client": "mobile", "url": origin + "/", "report": json.dumps({"categories": scores}),
            "fetched_at": midnight + dt.timedelta(days=days)}


def _sources(spark, reports):
    return write_tables(spark, field_visits=[field("id", "201907", B), field("jp", "201906", C)],
                        country_summary=[listed("201907", "id", B), listed("201906", "jp", C)], lighthouse=reports)


def _files(folder):
    return {f"{where}/{name}": os.stat(f"{where}/{name}").st_mtime_ns
            for where, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


REPORTS = [
    *[_report(B, "2019_06_01", x / 100, 1) for x in range(10, 31)],
    *[_report(B, "2019_06_01", 0.9, 30) for _ in range(30)],
    _report(B, "2019_05_01", 0.4, 29.99), _report(C, "2019_05_01", 0.7, 45), _report(C, "2019_05_01", "0.7", 0),
    _report(C, "2019_04_01", 0.3, 2), _report(C, "2019_04_01", 0.8, 99, pwa={"score": None}),
]


def test_only_months_with_late_reports_are_restated(spark, workdir):
    got = rs.restate_lab_scores(_sources(spark, REPORTS), workdir)
    rows = {(r.country, r.month, r.category): tuple(r)[3:] for r in got.collect()}
    assert len(rows) == 10
    scores = sorted([x for x in range(10, 31)] + [90] * 30)
    assert rows["id", "2019_06_01", "Performance"] == (
        51, 30, float(range(10, 31)[math.ceil(0.49 * 21) - 1]), float(scores[math.ceil(0.49 * 51) - 1]))
    assert rows["id", "2019_06_01", "SEO"] == (51, 30, 50.0, 50.0)
    # The only report in time has a score that is not a number.
    assert rows["jp", "2019_05_01", "Performance"] == (2, 1, None, 70.0)
    stored = {(r.country, r.month): (r.published, r.score) for r in rs.read_scores(
        spark, f"{workdir}/lab_scores").where("category = 'Performance'").collect()}
    assert stored == {("id", "2019_06_01"): (20.0, 90.0), ("id", "2019_05_01"): (40.0, 40.0),
                      ("jp", "2019_05_01"): (None, 70.0), ("jp", "2019_04_01"): (30.0, 30.0)}


def test_restating_twice_changes_no_file_and_later_reports_one_month(spark, workdir):
    first = rs.restate_lab_scores(_sources(spark, REPORTS), workdir).collect()
    before = _files(workdir)
    again = rs.restate_lab_scores(_sources(spark, REPORTS), workdir).collect()
    assert sorted(map(str, again)) == sorted(map(str, first)) and _files(workdir) == before
    later = [*REPORTS, _report(C, "2019_04_01", 0.1, 60)]
    rs.restate_lab_scores(_sources(spark, later), workdir)
    touched = before.items() ^ _files(workdir).items()
    assert touched and all("country=jp/month=2019_04_01" in path for path, _ in touched)
