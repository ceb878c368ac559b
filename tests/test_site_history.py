"""Hand-worked cases of version order, technology switches, slowdown alerts and the listing check."""

from __future__ import annotations

import random
import statistics

import pytest

from sitelens import session
from sitelens.operators import field_analysis as fa
from sitelens.operators import technology_history as th
from tests.tables import field, listed, write_tables

B, C = "https://b.example", "https://c.example"


def test_versions_sort_by_value_at_any_length(spark):
    order = [["0", "0.0", "00"], ["0.1"], ["1"], ["5.2", "5.2.0", "05.02.0.0"], ["5.2.0.1"], ["5.10"], ["5.010.1"],
             ["99999999999999999999"], ["100000000000000000000.0"]]
    no_version = ["", ".", "5.", ".5", "5..2", "v5", "5.2\n", "5.2-beta", "٣", None]
    rows = spark.createDataFrame([(v,) for group in order for v in group] + [(v,) for v in no_version], "v string")
    keys = {r.v: r.key for r in rows.select("v", th.version_key("v").alias("key")).collect()}
    assert all(keys[v] is None for v in no_version)
    assert all(len({keys[v] for v in group}) == 1 for group in order)
    firsts = [keys[group[0]] for group in order]
    assert firsts == sorted(set(firsts))


def test_outdated_sites_count_with_their_greatest_version(spark):
    def tech(url, info, crawl="2019_07_15", client="desktop", app="PHP"):
        return {"crawl_date": crawl, "client": client, "url": url, "app": app, "info": info}

    src = write_tables(
        spark, field_visits=[field("id", "201907", B), field("jp", "201901", C)],
        country_summary=[listed("201907", "id", B), listed("201901", "jp", C)],
        technologies=[tech(B + "/", "5.2"), tech(B + "//", "5.9", client="mobile"), tech(C, "5.10.0"), tech("elsewhere", "5.10"),
                      tech(B + "/x", "7"), tech(B, "8", crawl="2019_07_01"), tech(B, "old", app="React"), tech(B, None, app="React")])
    # Version 7 stands on an inner page; it is the newest all the same.
    assert sorted(map(tuple, th.outdated_technology(src).collect())) == [("id", "PHP", "7", 1, 1), ("jp", "PHP", "7", 1, 1)]


def test_technology_steps_equal_a_plain_count(spark):
    rng = random.Random(4)
    crawls = [f"2019_0{m}_01" for m in range(1, 8)]
    apps = {(s, c): {a for a in "PQR" if rng.random() < 0.6} for s in range(12) for c in crawls if rng.random() < 0.8}
    shares = {(s, c): rng.randrange(100) / 100 for s in range(12) for c in crawls if rng.random() < 0.8}
    rows = [{"crawl_date": c, "client": "mobile", "url": f"s{s}/", "app": a} for (s, c), found in apps.items() for a in found]
    src = write_tables(spark, technologies=rows + rows[:5] + [{**rows[0], "client": "desktop", "app": "Z"}], metrics_summary=[
        {"yyyymm": c[:7].replace("_", ""), "origin": f"s{s}", "fast_fcp": x} for (s, c), x in shares.items()])
    want = {}
    for s in range(12):
        seen = [c for c in crawls if apps.get((s, c))]
        for a, b in zip(seen, seen[1:]):
            if (s, a) in shares and (s, b) in shares:
                for app in "PQR":
                    status = {(1, 1): "kept", (0, 1): "adopted", (1, 0): "dropped", (0, 0): "absent"}[
                        app in apps[s, a], app in apps[s, b]]
                    want.setdefault((app, status), []).append((shares[s, a], shares[s, b]))
    got = {(r.app, r.status): (r.steps, r.before, r.after) for r in th.technology_switch_effect(src).collect()}
    assert got.keys() == want.keys() and {status for _, status in got} == {"kept", "adopted", "dropped", "absent"}
    for key, steps in want.items():
        assert got[key] == pytest.approx((len(steps), *map(statistics.fmean, zip(*steps))))


def test_alerts_use_the_whole_history_across_gaps(spark):
    months = ["201801", "201802", "201805", "201806", "201901", "201902", "201903", "201904"]
    series = {"gaps": [0.5, 0.6, 0.5, 0.6, 0.5, 0.6, 0.1, 0.2], "constant": [0.5] * 7 + [0.1],
              "short": [0.5, 0.6, 0.5, 0.6, 0.5, 0.1], "missing": [0.5, 0.6, None, 0.5, 0.6, 0.5, 0.1]}
    rows = spark.createDataFrame([(m, o, x) for o, values in series.items() for m, x in zip(months, values)],
                                 "yyyymm string, origin string, fast_fcp double")
    got = {(r.yyyymm, r.origin): (r.fast_fcp, r.usual, r.spread, r.months) for r in fa.slowdown_alerts(rows).collect()}
    want = {}
    for origin, values in series.items():
        known = [(m, x) for m, x in zip(months, values) if x is not None]
        for i, (month, x) in enumerate(known):
            before = [y for _, y in known[:i]]
            if i >= 6 and len(set(before)) > 1 and x < statistics.fmean(before) - 2 * statistics.stdev(before):
                want[month, origin] = pytest.approx((x, statistics.fmean(before), statistics.stdev(before), i))
    assert got == want and set(want) == {("201903", "gaps")}


def test_listing_errors_and_balance(spark):
    src = write_tables(
        spark, field_visits=[field("id", "201907", o) for o in ["good", "good", "twice", "unlisted", "shared"]]
        + [field("jp", "201907", "shared")],
        country_summary=[listed("201907", "id", "good"), *[listed("201907", "id", "twice")] * 2, listed("201907", "id", "shared"),
                         listed("201907", "jp", "unseen"), listed("201907", None, "unlisted"), listed("201906", "au", "x")])
    rows = fa.listing_reconciliation(src.field_visits, src.country_summary).collect()
    assert all(r.listed - r.only_listed == r.seen - r.only_seen for r in rows)
    assert sorted(map(tuple, rows)) == [
        ("201906", "au", 1, 0, 1, 0, 0, 0), ("201907", "id", 3, 4, 0, 1, 2, 1), ("201907", "jp", 1, 1, 1, 1, 0, 1)]


def test_listing_reconciliation_gets_more_tasks_with_more_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(fa, "materialize", lambda df, _name: df.rdd.getNumPartitions())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for sites in (2, 20):
        src = write_tables(spark, field_visits=[field("id", "201907", f"https://{i}.example") for i in range(sites)],
                           country_summary=[listed("201907", "id", f"https://{i}.example") for i in range(sites)])
        assert fa.listing_reconciliation(src.field_visits, src.country_summary) == sites
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
