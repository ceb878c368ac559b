"""Technology communities against a plain Python computation of the same definition."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from sitelens.operators.graph import tech_stack_communities
from sitelens.sources.tables import Sources


def _communities(rows, min_lift=1.1):
    pages_of = {}
    for url, app in rows:
        pages_of.setdefault(app, set()).add(url)
    total = len({u for u, _ in rows})
    weights = {}
    for a, b in combinations(sorted(pages_of), 2):
        both = len(pages_of[a] & pages_of[b])
        if both and both * total >= min_lift * len(pages_of[a]) * len(pages_of[b]):
            w = both / (len(pages_of[a]) + len(pages_of[b]) - both)
            weights[(a, b)] = weights[(b, a)] = w
    best = {}
    for (a, b), w in weights.items():
        if a not in best or (-w, b) < (-best[a][1], best[a][0]):
            best[a] = (b, w)
    parent = {a: a for a in pages_of}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, (b, _) in best.items():
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    label = {}
    for a in pages_of:
        members = [x for x in pages_of if find(x) == find(a)]
        label[a] = min(members)
    return label


def test_communities_match_plain_python(spark, sf001):
    src = Sources.from_dir(spark, sf001)
    crawl = src.technologies.where(F.col("client") == "mobile").agg(F.max("crawl_date")).first()[0]
    rows = [(r.url, r.app) for r in src.technologies.where(
        (F.col("crawl_date") == crawl) & (F.col("client") == "mobile")).select("url", "app").distinct().collect()]
    got = {r.app: r.community for r in tech_stack_communities(src.technologies, crawl).collect()}
    assert got == _communities(rows)
