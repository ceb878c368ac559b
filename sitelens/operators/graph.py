"""Communities of technologies deployed together.

Nodes are apps; an edge joins two apps detected on the same pages more often
than chance, weighted by the Jaccard index of their page sets (pairs come
from :func:`sitelens.operators.field_analysis.pair_counts`).  Each app is
linked to the app it is most strongly tied to, and the communities are the
connected components of those links: groups in which every app's closest
partner is also in the group.  Components are found by min-label
propagation, which runs until no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.operators.field_analysis import item_sets, pair_counts
from sitelens.session import materialize


def co_detection_edges(technologies: DataFrame, crawl_date: str, client: str = "mobile",
                       min_lift: float = 1.1) -> DataFrame:
    """Undirected weighted edges ``(src, dst, weight)`` with both directions present.

    Raw co-detection counts are dominated by apps found everywhere, so an edge
    is kept only when the pair is seen together at least
    ``min_lift`` times as often as chance; its weight is the Jaccard index of the
    two apps' page sets.
    """
    rows = technologies.where((F.col("crawl_date") == crawl_date) & (F.col("client") == client))
    distinct = rows.select("url", "app").distinct()
    pages = distinct.groupBy("app").agg(F.count(F.lit(1)).alias("n"))
    total = distinct.select("url").distinct().count()
    pairs = pair_counts(item_sets(rows, "url", "app"), "items", "groups", "a", "b", "both")
    scored = (pairs
              .join(pages.select(F.col("app").alias("a"), F.col("n").alias("na")), "a")
              .join(pages.select(F.col("app").alias("b"), F.col("n").alias("nb")), "b")
              .where(F.col("both") * F.lit(total) >= F.lit(min_lift) * F.col("na") * F.col("nb"))
              .select("a", "b", (F.col("both") / (F.col("na") + F.col("nb") - F.col("both"))).alias("weight")))
    return (scored.select(F.col("a").alias("src"), F.col("b").alias("dst"), "weight")
            .unionByName(scored.select(F.col("b").alias("src"), F.col("a").alias("dst"), "weight")))


def strongest_links(edges: DataFrame) -> DataFrame:
    """Each node's heaviest edge (ties to the smaller neighbour), as undirected ``(src, dst)``."""
    best = edges.groupBy("src").agg(
        F.min_by("dst", F.struct(-F.col("weight"), F.col("dst"))).alias("dst"))
    return best.unionByName(best.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest node reachable through the undirected ``links`` ``(src, dst)``.

    Runs until no label changes.  In each round a node takes its neighbours'
    smallest label and then the label of that label, so chains shorten by a
    growing factor and even long ones need few rounds.  Each round's labels are
    written to the shared checkpoint folder, so the plan stays one round deep.
    """
    labels = materialize(nodes.select("node", F.col("node").alias("label")), "components")
    links = materialize(links.select("src", "dst"), "component-links")
    while True:
        offers = (links.join(labels.withColumnRenamed("node", "src"), "src")
                  .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("offer")))
        lowered = materialize(labels.join(offers, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", "offer").alias("label")), "components")
        jumps = lowered.select(F.col("node").alias("label"), F.col("label").alias("further"))
        updated = materialize(lowered.join(jumps, "label").select(
            "node", "old", F.col("further").alias("label")), "components")
        labels = updated.select("node", "label")
        if updated.where(F.col("old") != F.col("label")).isEmpty():
            return labels


def tech_stack_communities(technologies: DataFrame, crawl_date: str) -> DataFrame:
    """``(app, community, apps, pages)``: each app's community, its size and the app's page count."""
    rows = technologies.where((F.col("crawl_date") == crawl_date) & (F.col("client") == "mobile"))
    pages = rows.select("url", "app").distinct().groupBy("app").agg(F.count(F.lit(1)).alias("pages"))
    edges = co_detection_edges(technologies, crawl_date, "mobile")
    nodes = pages.select(F.col("app").alias("node"))
    labels = connected_components(nodes, strongest_links(edges))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("apps"))
    return (labels.join(sizes, "label").join(pages.withColumnRenamed("app", "node"), "node")
            .select(F.col("node").alias("app"), F.col("label").alias("community"),
                    F.col("apps").cast("long"), F.col("pages").cast("long")))
