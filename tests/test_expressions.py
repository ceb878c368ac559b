"""Column expressions against plain Python versions on many generated strings."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from sitelens.functions import lab
from sitelens.functions.catalog import API_PATTERNS
from sitelens.functions.patterns import body_matches
from sitelens.functions.urls import host_of, origin_of_home_page, strip_trailing_slashes

PIECES = ["<script", "<link", " async", " defer", "preload", "prefetch", "dns-prefetch", "preconnect",
          "<picture>", "srcset=", "IntersectionObserver", "NetworkInformation", ".effectiveType", "x",
          "navigator.serviceWorker.register", "\n", "\r", " ", "﻿", " ", ">", "é", "/", "//"]


def _bodies(n=600, seed=1):
    rnd = random.Random(seed)
    return [None, ""] + ["".join(rnd.choice(PIECES) for _ in range(rnd.randint(1, 8))) for _ in range(n)]


def test_patterns_match_like_python_search(spark):
    bodies = _bodies()
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = df.select("i", *[body_matches("body", rx).alias(label) for label, rx in API_PATTERNS]).collect()
    for row in got:
        body = bodies[row.i]
        for label, rx in API_PATTERNS:
            want = body is not None and re.search(rx, body) is not None
            assert row[label] == want, (label, body)


def _urls(n=400, seed=2):
    rnd = random.Random(seed)
    hosts = ["a.example", "B.Example", "www.c.test", "d.example:8080"]
    tails = ["", "/", "//", "///", "/x", "/x/", "?q=1", "#f", "/index.html", "/r?u=https://other.example/"]
    schemes = ["https://", "http://", ""]
    return [None] + [rnd.choice(schemes) + rnd.choice(hosts) + rnd.choice(tails) for _ in range(n)]


def _host(u: str) -> str:
    after = u.split("://", 1)[1] if "://" in u else u
    return re.match(r"[^/?#]*", after).group(0).lower()


def test_url_rules_match_python(spark):
    urls = _urls()
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, url string")
    rows = df.select("i", strip_trailing_slashes("url").alias("stripped"),
                     origin_of_home_page("url").alias("home_of"), host_of("url").alias("host")).collect()
    for row in rows:
        u = urls[row.i]
        if u is None:
            assert row.stripped is None and row.home_of is None and row.host is None
            continue
        assert row.stripped == u.rstrip("/")
        assert row.home_of == (u[:-1] if u.endswith("/") else None)
        assert row.host == _host(u)


def test_home_page_key_equals_the_concatenation_rule(spark):
    urls = [u for u in _urls(200, 3) if u is not None]
    origins = sorted({u.rstrip("/").split("?")[0].split("#")[0] for u in urls})
    u_df = spark.createDataFrame([(u,) for u in urls], "url string")
    o_df = spark.createDataFrame([(o,) for o in origins], "origin string")
    by_key = u_df.join(o_df, origin_of_home_page("url") == F.col("origin")).count()
    by_concat = sum(1 for u in urls for o in origins if u == o + "/")
    assert by_key == by_concat


def test_malformed_reports_are_rejected(spark):
    good = '{"categories":{"seo":{"score":0.123456789123}}}'
    bad = [good + " xyz", good + "{", good + "}", good + good, good + "," + good, good + ',"x":1', good + ",1", good + "]",
           '{},"r":[' + good, good[:-1], "[" + good + "]", "", good.replace('"', "'"), good.replace("0.123456789123", "NaN")]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate([good, *bad])], "i int, report string")
    parsed = lab.parse_report("report", categories=["seo"])
    got = {r.i: (r.ok, r.score) for r in rows.select(
        "i", lab.parsed_ok(parsed).alias("ok"), lab.hundredfold(lab.category_score(parsed, "seo")).alias("score")).collect()}
    assert got.pop(0) == (True, 12.3456789123)
    assert set(got.values()) == {(False, None)}
