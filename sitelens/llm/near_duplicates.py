"""Near-duplicate documents by order MinHash.

A document is the list of its five-word shingles, repeats labelled by occurrence.
Each of SKETCHES hash functions picks the two smallest shingles and keeps them in
text order, so documents with equal sketches share content in equal order.
Documents that share a band of sketches are candidates.  An alignment of their
shingles within a band around the diagonal confirms them.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.buckets import SMALL, classes, first_pairs, shared_buckets
from sitelens.llm.hashing import BASES, mix, numbered, window_hashes, words_of
from sitelens.llm.names import unused
from sitelens.session import materialize

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 2
SKETCHES = BANDS * ROWS
_SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64) * np.uint64(BASES[0])) | np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Occurrence-labelled shingles of the lower-cased text; a text of fewer words is one shingle."""
    words = words_of((text or "").lower())
    return numbered(window_hashes(words, min(SHINGLE, max(len(words), 1))))


def order_sketches(keys: np.ndarray) -> np.ndarray:
    """Per hash function, the two smallest shingles combined in text order."""
    out = np.empty(SKETCHES, dtype=np.uint64)
    step = max(1, 2_000_000 // len(keys))
    for at in range(0, SKETCHES, step):
        hashed = keys * _SEEDS[at:at + step, None]
        hashed ^= hashed >> np.uint64(32)
        rows = np.arange(len(hashed))
        first = hashed.argmin(axis=1)
        hashed[rows, first] = np.uint64(2**64 - 1)
        second = hashed.argmin(axis=1)
        early, late = np.minimum(first, second), np.maximum(first, second)
        out[at:at + step] = mix(keys[early] * np.uint64(BASES[1]) + keys[late])
    return out


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles matched in order over shingles in either list; 0 if it cannot reach ``least``.

    Only matches near the diagonal count: a pair that reaches ``least`` has no
    more unmatched shingles than the band is wide.
    """
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    total = len(a) + len(b)
    if len(at_a) < least * (total - len(at_a)):
        return 0.0
    band = total - 2 * least * total / (1 + least)
    near = np.abs(at_a - at_b) <= band
    in_order: list[int] = []  # smallest end of an increasing run of each length
    for position in at_b[near][np.argsort(at_a[near])].tolist():
        k = bisect_left(in_order, position)
        in_order[k:k + 1] = [position]
    similarity = len(in_order) / (total - len(in_order))
    return similarity if similarity >= least else 0.0


def _sketch(docs: DataFrame) -> DataFrame:
    """``(doc_id, content, size, bands)`` of documents with at least one word; ``size`` counts shingles."""

    def run(batches):
        for batch in batches:
            ids, contents, sizes, bands = [], [], [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = " ".join((text or "").lower().split())
                if doc is not None and words:
                    ids.append(doc)
                    contents.append(blake2b(words.encode(), digest_size=16).digest())
                    keys = shingles(words)
                    sizes.append(len(keys))
                    sketches = order_sketches(keys).reshape(BANDS, ROWS)
                    bands.append(mix(sketches[:, 0] * np.uint64(BASES[0]) + sketches[:, 1]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(contents, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "content", "size", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, content binary, size long, bands array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose texts align; ``texts`` has ``(id, text)``."""

    def run(batches):
        for batch in batches:
            known: dict[int, np.ndarray] = {}  # one text often stands in many pairs of a batch
            keep = []
            for a, text_a, b, text_b in zip(*(batch.column(n).to_pylist() for n in ("a", "text_a", "b", "text_b"))):
                if b not in known:
                    known = {b: shingles(text_b)}
                keep.append(aligned_similarity(shingles(text_a), known[b]) > 0)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").mapInArrow(
        run, "a long, b long")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``(doc_id, class_id)`` for every document; ``class_id`` is the smallest ``doc_id`` of its class.

    A class is a connected component of confirmed pairs.  Texts with equal words
    are one class without comparison, and only their first document is compared
    further.  Null texts and texts without words are alone in their class.  Rows
    without ``doc_id`` give no row; repeated ids give one.

    Two candidates are compared unless they are already in one class, so no link
    between classes is left out, however large a bucket is.
    """
    sketched = materialize(_sketch(docs), "sketches")
    firsts = materialize(sketched.groupBy("content").agg(
        F.min("doc_id").alias("first"), F.first("size").alias("size"), F.first("bands").alias("bands")), "contents")
    members = shared_buckets(firsts.select(F.col("first").alias("id"), "size", F.posexplode("bands").alias(
        "band", "sketch")).select("id", "size", F.xxhash64("band", "sketch").alias("hash")))
    pairs = materialize(first_pairs(members, SIMILARITY), "pairs")
    # Only candidates' texts move on from here, and all later steps read this one copy.
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).union(
        members.where(F.col("n") > SMALL).select("id")).distinct()
    texts = materialize(docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(wanted, "id", "left_semi"),
                        "texts", release=True)
    links = materialize(_confirmed(pairs, texts), "links", release=True)
    labels = classes(members, links, texts, SIMILARITY, shingles, lambda a, b: aligned_similarity(a, b) > 0)
    found = sketched.join(firsts.select("content", "first"), "content").join(
        labels, F.col("first") == F.col("node"), "left").groupBy("doc_id").agg(
        F.min(F.coalesce("label", "first")).alias("class_id"))
    every = docs.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct()
    return every.join(found, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each class; rows without ``doc_id`` stay."""
    key = unused(docs, "extra")
    extra = near_duplicate_classes(docs).where("doc_id != class_id").select(F.col("doc_id").alias(key))
    return docs.join(extra, docs["doc_id"] == F.col(key), "left_anti")
