"""Classes of like texts, given buckets of texts that may be alike.

In a bucket of up to SMALL texts every pair is compared.  In a larger one each
text is first compared with the bucket's hub, the text that shares most buckets
with others, which joins most of a family at a low cost.  If the bucket still holds
several classes, each text outside its largest class is compared with all texts of
other classes.  Two texts of a bucket are thus compared unless they are already in one
class, so no link between classes is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.operators.graph import connected_components
from sitelens.session import materialize

SMALL = 16
# Texts on either side of one comparison of a large bucket, on average.
PART = 500


def shared_buckets(banded: DataFrame) -> DataFrame:
    """The rows of ``(id, hash, ...)`` whose ``hash`` has several, with their number ``n``."""
    # Counting ids, not rows, lets both sides of the join read one shuffle.  Few hashes are shared, so
    # looking those up spares a sort of all rows.
    dealt = banded.repartition("hash")
    sizes = dealt.groupBy("hash").agg(F.count("id").alias("n")).where("n > 1")
    return materialize(dealt.join(sizes.hint("shuffle_hash"), "hash"), "buckets", release=True)


def first_pairs(members: DataFrame, least: float) -> DataFrame:
    """Pairs ``(a, b)``: all of small buckets, and each text of a large one with the hub.

    ``members`` has ``id``, ``hash``, ``n`` and ``size``.  Pairs whose sizes rule out a
    similarity of ``least`` are left out.
    """
    one = F.struct("id", "size")
    small = members.where(F.col("n") <= SMALL).groupBy("hash").agg(F.collect_list(one).alias("all")).select(
        F.explode("all").alias("x"), "all").select("x", F.explode("all").alias("y")).where("x.id > y.id")
    large = members.where(F.col("n") > SMALL)
    shared = large.groupBy("id").agg(F.sum("n").alias("shared"))
    hubs = large.join(shared, "id").groupBy("hash").agg(F.max(F.struct("shared", "id", "size")).alias("y"))
    stars = large.join(hubs, "hash").where(F.col("id") != F.col("y.id")).select(
        one.alias("x"), F.struct("y.id", "y.size").alias("y"))
    return small.union(stars).where(
        F.least("x.size", "y.size") / F.greatest("x.size", "y.size") >= least).select(
        F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")).distinct()


def links_between(keys: list[np.ndarray], labels: np.ndarray, searching: np.ndarray, least: float,
                  alike: Callable[[int, int], bool]) -> Iterator[tuple[int, int]]:
    """Links that join the classes in ``labels``, from the texts in ``searching`` to any other.

    ``keys`` has each text's distinct shingles.  Texts that share enough of them for a
    Jaccard similarity of ``least`` are linked if ``alike`` confirms it.
    """
    labels = labels.copy()
    sizes = np.array([len(x) for x in keys])
    ends = np.cumsum(sizes)
    every = np.concatenate(keys)
    order = np.argsort(every)
    holders = np.repeat(np.arange(len(keys)), sizes)[order]
    starts = np.concatenate([[True], every[order][1:] != every[order][:-1]])[:len(every)]
    shingle = np.empty(len(every), dtype=np.int64)
    shingle[order] = np.cumsum(starts) - 1
    first = np.flatnonzero(starts)
    last = np.append(first[1:], len(every))
    for a in searching.tolist():
        mine = shingle[ends[a] - sizes[a]:ends[a]]
        both = np.bincount(np.concatenate([holders[i:j] for i, j in zip(first[mine].tolist(), last[mine].tolist())]),
                           minlength=len(keys))
        for b in np.flatnonzero((both / (sizes + sizes[a] - both) >= least) & (labels != labels[a])).tolist():
            if labels[a] != labels[b] and alike(a, b):
                labels[labels == labels[b]] = labels[a]
                yield a, b


def _groups(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``(hash, part, rest_part, id, label, searching)``: what is left to compare in large buckets.

    Within a group each ``searching`` text meets the others.  All texts of a bucket, and
    those outside its largest class, are dealt into parts, and each part of the
    one meets each part of the other.
    """
    labelled = materialize(members.where(F.col("n") > SMALL).join(
        labels, F.col("id") == F.col("node"), "left").select("hash", "id", F.coalesce("label", "id").alias("label")),
        "labelled")
    mixed = labelled.groupBy("hash", "label").agg(F.count("*").alias("n")).groupBy("hash").agg(
        F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("n")).where("n > main.n").select(
        "hash", F.col("main.label").alias("main"), F.ceil(F.col("n") / PART).alias("parts"),
        F.ceil((F.col("n") - F.col("main.n")) / PART).alias("rest_parts"))
    rows = labelled.join(mixed, "hash")

    def dealt(parts: str):
        return F.pmod(F.xxhash64("id"), F.col(parts))

    def each(parts: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))

    return rows.select("hash", dealt("parts").alias("part"), each("rest_parts").alias("rest_part"), "id", "label",
                       F.lit(False).alias("searching")).union(
        rows.where("label != main").select("hash", each("parts").alias("part"), dealt("rest_parts").alias("rest_part"),
                                           "id", "label", F.lit(True).alias("searching")))


def classes(members: DataFrame, links: DataFrame, texts: DataFrame, least: float,
            keys_of: Callable[[str], np.ndarray], alike: Callable[[np.ndarray, np.ndarray], bool]) -> DataFrame:
    """``(node, label)`` of the texts in at least one link; ``label`` is the smallest id of the class.

    ``links`` are the confirmed ones of :func:`first_pairs`, ``texts`` has ``(id, text)``.
    """
    labels = _components(links)
    if members.where(F.col("n") > SMALL).isEmpty():
        return labels

    def run(group: pa.Table) -> pa.Table:
        ids, searching = group.column("id").to_numpy(), group.column("searching").to_numpy()
        keys = [keys_of(text) for text in group.column("text").to_pylist()]
        found = list(links_between(keys, group.column("label").to_numpy(), np.flatnonzero(searching), least,
                                   lambda a, b: alike(keys[a], keys[b])))
        a, b = np.array(found, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    more = materialize(_groups(members, labels).join(texts, "id").groupBy("hash", "part", "rest_part").applyInArrow(
        run, "a long, b long"), "links", release=True)
    return labels if more.isEmpty() else _components(links.union(more))


def _components(links: DataFrame) -> DataFrame:
    both = materialize(links.select(F.col("a").alias("src"), F.col("b").alias("dst")).union(links.select("b", "a")),
                       "both-ways")
    return connected_components(both.select(F.col("src").alias("node")).distinct(), both)
