"""Removal of byte passages that an earlier document already holds, by suffix sorting.

1. Phrases of half a window are sampled by content, so equal windows always give
   an equal phrase.  Phrases found in two different texts recur.
2. The text around each recurring phrase is a segment that holds every window the
   phrase stands in.  Equal segments are united under their smallest ``doc_id``.
3. Segments are dealt to shards by phrase, so equal windows always meet.  Each
   shard's suffixes are sorted by induction.  Neighbours that share a whole window
   form a class, and its smallest ``doc_id`` keeps the window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.hashing import BYTE_VALUES, among, anchors, window_hashes
from sitelens.llm.phrases import searched_phrases, text_copies
from sitelens.llm.suffix_sort import repeats_previous, sort_suffixes
from sitelens.session import materialize

WINDOW = 50
# Segment bytes sorted at a time; a shard ends only between two phrases.
SHARD_BYTES = 500_000
# Texts hashed at a time; the arrays of more would not fit a processor's cache.
SLICE = 32
NEVER = np.uint64(2**64 - 1)


def _joined(raw: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, the text of each byte, and each text's first byte."""
    sizes = np.array([len(x) for x in raw], dtype=np.int64)
    return (np.frombuffer(b"".join(raw), dtype=np.uint8), np.repeat(np.arange(len(raw)), sizes),
            np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64))


def _phrases(data: np.ndarray, owner: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the sampled phrases; none runs from one text into the next."""
    size = window // 2
    hashes = window_hashes(BYTE_VALUES[data], size)
    hashes = np.where(owner[:len(hashes)] == owner[len(owner) - len(hashes):], hashes, NEVER)
    at = anchors(hashes, window - size + 1)
    at = at[hashes[at] != NEVER]
    return at, hashes[at]


def _raw_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE):
            part = batch.slice(at, SLICE)
            yield part, [(text or "").encode() for text in part.column("text").to_pylist()]


def _sampled_phrases(docs: DataFrame, window: int) -> DataFrame:
    """``(phrase, content)``: hashes of the sampled phrases and of the text they stand in."""

    def run(batches):
        for part, raw in _raw_slices(batches):
            data, owner, _ = _joined(raw)
            at, hashes = _phrases(data, owner, window)
            content = part.column("content").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(content[owner[at]], pa.int64())],
                names=["phrase", "content"])

    return docs.select("text", F.xxhash64("text").alias("content")).mapInArrow(run, "phrase long, content long")


def _segments(docs: DataFrame, window: int) -> DataFrame:
    """``(phrase, segment, doc_id, start)`` around each recurring phrase of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``phrases``, the hashes of its recurring phrases.
    """
    size = window // 2

    def run(batches):
        for part, raw in _raw_slices(batches):
            data, owner, first = _joined(raw)
            at, hashes = _phrases(data, owner, window)
            known = part.column("phrases")
            wanted = np.concatenate([np.asarray(x.values) for x in known]).view(np.uint64)
            mine = among(hashes, wanted)
            at, hashes = at[mine], hashes[mine]
            of = owner[at]
            ends = first + np.array([len(x) for x in raw])
            start, end = np.maximum(at - (window - size), first[of]), np.minimum(at + window, ends[of])
            long = end - start >= window
            whole = data.tobytes()
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[long].view(np.int64)),
                 pa.array([whole[a:b] for a, b in zip(start[long].tolist(), end[long].tolist())], pa.binary()),
                 pa.array(ids[of[long]], pa.int64()), pa.array((start - first[of])[long], pa.int64())],
                names=["phrase", "segment", "doc_id", "start"])

    return docs.mapInArrow(run, "phrase long, segment binary, doc_id long, start long")


def repeated_windows(segments: list[bytes], owners: np.ndarray, window: int) -> np.ndarray:
    """Per byte of the joined segments, whether a window starts there that a smaller owner has too."""
    data, of, first = _joined(segments)
    left = (first + np.array([len(x) for x in segments]))[of] - np.arange(len(data))
    order = sort_suffixes(data, window)
    order = order[left[order] >= window]
    if not len(order):
        return np.zeros(len(data), dtype=bool)
    heads = np.flatnonzero(~repeats_previous(data, order, window))
    least = np.minimum.reduceat(owners[of[order]], heads)
    out = np.zeros(len(data), dtype=bool)
    out[order] = owners[of[order]] > np.repeat(least, np.diff(np.append(heads, len(order))))
    return out


def _judged(distinct: DataFrame, window: int) -> DataFrame:
    """Distinct segments, by phrase and hash, with the ``runs`` of window starts that a smaller owner has too."""
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))

    def judge(rows: list[tuple[int, bytes, int, int]]) -> pa.RecordBatch:
        phrases, segments, keys, owners = zip(*rows)
        flags = repeated_windows(list(segments), np.array(owners, dtype=np.int64), window)
        # A segment's last byte starts no window, so no run crosses into the next segment.
        edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
        firsts, lasts = edges[::2], edges[1::2] - 1
        begins = np.cumsum([0, *map(len, segments)])
        of = np.searchsorted(begins, firsts, side="right") - 1
        runs = pa.StructArray.from_arrays([pa.array((x - begins[of]).astype(np.int32)) for x in (firsts, lasts)],
                                          fields=list(kind.value_type))
        offsets = np.searchsorted(of, np.arange(len(segments) + 1)).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(phrases, pa.int64()), pa.array(keys, pa.int64()), pa.array(owners, pa.int64()),
             pa.ListArray.from_arrays(pa.array(offsets), runs, type=kind)], names=["phrase", "key", "owner", "runs"])

    def run(batches):
        rows, held = [], 0
        for batch in batches:
            for row in zip(*(batch.column(n).to_pylist() for n in ("phrase", "segment", "key", "owner"))):
                if held > SHARD_BYTES and row[0] != rows[-1][0]:
                    yield judge(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[1])
        if rows:
            yield judge(rows)

    return distinct.select("phrase", "segment", F.xxhash64("segment").alias("key"), "owner").repartition(
        "phrase").sortWithinPartitions("phrase").mapInArrow(
        run, "phrase long, key long, owner long, runs array<struct<first int, last int>>")


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs``.

    Texts are UTF-8 bytes.  Removes each byte inside a run of ``window`` bytes
    that also starts in a document with a smaller ``doc_id``.  Runs are judged on
    the input.  ``n_spans`` counts the stretches removed; ``kept`` holds the
    other bytes.  Null text is empty; rows without ``doc_id`` lose nothing and
    take nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sampled = _sampled_phrases(docs, window)
    recurring = sampled.groupBy("phrase").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a != b")
    by_text = materialize(sampled.join(recurring.select("phrase"), "phrase").groupBy("content").agg(
        F.collect_set("phrase").alias("phrases")), "phrases", release=True)
    copies = materialize(text_copies(docs), "copies")
    searched = docs.join(searched_phrases(copies, by_text), "doc_id")
    segments = materialize(_segments(searched, window), "segments", release=True)
    distinct = segments.groupBy("phrase", "segment").agg(F.min("doc_id").alias("owner"))
    judged = materialize(_judged(distinct, window), "judged", release=True)
    # From here on segments go by their hash, next to the phrase's own.
    here = F.col("start") + F.col("run.first")
    repeated = materialize(segments.select(
        "phrase", F.xxhash64("segment").alias("key"), "doc_id", "start", F.length("segment").alias("size")
    ).join(judged, ["phrase", "key"]).select("doc_id", "start", F.explode(
        F.when(F.col("doc_id") == F.col("owner"), F.col("runs")).otherwise(F.array(F.struct(
            F.lit(0).alias("first"), (F.col("size") - window).alias("last"))))).alias("run")).select(
        "doc_id", F.struct(here.alias("first"), (F.col("start") + F.col("run.last")).alias("last")).alias("run")
    ).groupBy("doc_id").agg(F.collect_set("run").alias("runs")), "repeated", release=True)
    facts = copies.drop("content").join(repeated, "doc_id", "left")

    def run(batches):
        for part, raw in _raw_slices(batches):
            out = []
            for text, doc, copy, found in zip(raw, *(part.column(n) for n in ("doc_id", "is_copy", "runs"))):
                gone = np.zeros(len(text) + 1, dtype=np.int64)
                if copy.as_py() and len(text) >= window:
                    gone[0] = 1
                elif found.is_valid and not copy.as_py():
                    first, last = (np.asarray(found.values.field(n)) for n in ("first", "last"))
                    fits = last + window <= len(text)
                    np.add.at(gone, first[fits], 1)
                    np.add.at(gone, last[fits] + window, -1)
                gone = np.cumsum(gone[:-1]) > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes() if spans else text
                out.append((doc.as_py(), len(text), int(gone.sum()), spans, kept))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(facts, "doc_id", "left").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
