"""Line deduplication: of lines that are alike, one stays in the whole corpus.

Equal lines are grouped first.  Distinct lines get MinHash signatures of their
character shingles.  Lines that share a band are candidates, and the exact Jaccard
similarity of their shingle sets decides.  No two candidates of different
components are left uncompared.  Confirmed links are united across the
cluster, and each component keeps its first line.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.buckets import classes, first_pairs, shared_buckets
from sitelens.llm.hashing import BASES, mix, sorted_distinct, window_hashes
from sitelens.llm.names import unused
from sitelens.session import materialize

SHINGLE = 8
SIMILARITY = 0.8
BANDS, ROWS = 10, 4
# Texts hashed at a time; the arrays of more would not fit a processor's cache.
SLICE = 32
PAIRS = 64
_SEEDS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(BASES[0])) >> np.uint64(32)).astype(
    np.uint32) | np.uint32(1)
LINE = "doc_id long, line int"


def _shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of all lines, one line after the other, and the number of each line's."""
    chars = np.frombuffer("".join(lines).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    lengths = np.array([len(line) for line in lines], dtype=np.int64)
    hashed = window_hashes(mix(chars), SHINGLE)
    # Shingles that would run into the next line are left out.
    whole = np.ones(len(hashed) + SHINGLE, dtype=bool)
    ends = np.cumsum(lengths)
    for back in range(1, SHINGLE):
        whole[(ends - back)[lengths >= back]] = False
    return hashed[whole[:len(hashed)]], np.maximum(lengths - SHINGLE + 1, 0)


def line_bands(lines: list[str]) -> np.ndarray:
    """One row of BANDS hashes per line; every line has at least SHINGLE characters."""
    hashed, sizes = _shingles(lines)
    hashed = (hashed >> np.uint64(32)).astype(np.uint32)
    firsts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    least = np.stack([np.minimum.reduceat(hashed * seed, firsts) for seed in _SEEDS], axis=1).astype(np.uint64)
    bands = np.zeros((len(lines), BANDS), dtype=np.uint64)
    for row in range(ROWS):
        bands = mix(bands * np.uint64(BASES[1]) + least[:, row::ROWS])
    return bands.view(np.int64)


def line_shingles(line: str) -> np.ndarray:
    """Hashes of the distinct shingles of one line."""
    chars = np.frombuffer(line.strip().encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    return sorted_distinct(window_hashes(mix(chars), SHINGLE))


def similarities(a: list[str], b: list[str]) -> np.ndarray:
    """Jaccard similarity of the sets of character shingles of each pair of lines.

    Hashes of 57 bits stand for shingles.  The place in a run of PAIRS pairs stands before them
    and the side of the pair after them, so one sort brings equal shingles of a pair together.
    """
    out = np.zeros(len(a))
    for at in range(0, len(a), PAIRS):
        size = min(PAIRS, len(a) - at)
        hashes, sizes = _shingles([line.strip() for line in a[at:at + size] + b[at:at + size]])
        places = np.arange(size, dtype=np.uint64) << np.uint64(58)
        marks = np.repeat(np.concatenate([places, places | np.uint64(1)]), sizes)
        either = sorted_distinct(hashes >> np.uint64(7) << np.uint64(1) | marks)
        shared = either[1:][either[1:] ^ either[:-1] == 1]
        both, total = (np.bincount((x >> np.uint64(58)).astype(np.int64), minlength=size) for x in (shared, either))
        out[at:at + size] = both / np.maximum(total - both, 1)
    return out


def _lines(docs: DataFrame, with_bands: bool) -> DataFrame:
    """``(doc_id, line, content[, bands])`` of every line that is not blank.

    ``bands`` has the eight bytes of each hash in a row, which costs far less to store than an array.
    """

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                found = [(doc, k, line.strip())
                         for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist())
                         if doc is not None and text for k, line in enumerate(text.split("\n")) if line.strip()]
                arrays = [pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int32()),
                          pa.array([blake2b(x[2].encode(), digest_size=16).digest() for x in found], pa.binary())]
                if with_bands:
                    long = np.array([len(x[2]) >= SHINGLE for x in found], dtype=bool)
                    bands = line_bands([x[2] for x in found if len(x[2]) >= SHINGLE]) if long.any() else np.empty(
                        0, dtype=np.int64)
                    ends = np.concatenate([[0], np.cumsum(long * BANDS * 8)]).astype(np.int32)
                    arrays.append(pa.Array.from_buffers(
                        pa.binary(), len(found), [None, pa.py_buffer(ends), pa.py_buffer(bands.tobytes())]))
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "line", "content", "bands"][:len(arrays)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"{LINE}, content binary" + (", bands binary" if with_bands else ""))


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(id, text)`` of the lines in ``wanted``, which has ``id`` and ``at`` (doc_id and line)."""
    places = wanted.groupBy(F.col("at.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("id", "at.line")).alias("places"))
    # Looking up the places spares a sort of all texts.
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        places.hint("shuffle_hash"), "doc_id").select(
        "places", F.split("text", "\n").alias("lines"))
    return lines.select(F.explode(F.transform("places", lambda x: F.struct(
        x["id"].alias("id"), F.get("lines", x["line"]).alias("text")))).alias("x")).select("x.*").where(
        "text is not null")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line)`` of every line that is like an earlier one; ``line`` counts from 0.

    Lines are compared without white space at their ends.  Lines under SHINGLE
    characters are alike only if equal.  Blank lines, null texts and rows without
    ``doc_id`` are left out.  The first line of a component, by ``doc_id`` and
    place, is not returned.
    """
    distinct = materialize(_lines(docs, True).groupBy("content").agg(
        F.min(F.struct("doc_id", "line")).alias("at"), F.count("*").alias("n"), F.first("bands").alias("bands")
    ).withColumn("id", F.xxhash64("content")), "lines", release=True)
    # Hashes of different bands never meet, so the band itself isn't needed.
    hashes = F.array(*[F.xxhash64(F.substring("bands", 8 * band + 1, 8)) for band in range(BANDS)])
    members = shared_buckets(distinct.where(F.length("bands") > 0).select(
        "id", F.explode(hashes).alias("hash"))).withColumn("size", F.lit(1))
    pairs = materialize(first_pairs(members, SIMILARITY), "line-pairs", release=True)
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    texts = materialize(_texts(docs, distinct.select("id", "at").join(wanted, "id")), "line-texts", release=True)

    @F.pandas_udf("double")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(similarities(a.tolist(), b.tolist()))

    links = materialize(pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").where(
        alike("text_a", "text_b") >= SIMILARITY).select("a", "b"), "line-links")
    # Shared shingles alone decide, so there is nothing further to confirm.
    labels = classes(members, links, texts, SIMILARITY, line_shingles, lambda a, b: True)
    alike_lines = distinct.select("id", "at").join(labels, F.col("id") == F.col("node"))
    first_of = alike_lines.groupBy("label").agg(F.min("at").alias("stays"))
    first_lines = alike_lines.join(first_of, "label").select("id", "stays")
    # The line that stays, for each content that occurs again or follows a similar one.
    stays = distinct.select("content", "n", "at", "id").join(first_lines, "id", "left").select(
        "content", "n", "at", F.coalesce("stays", "at").alias("stays")).where("n > 1 or at != stays")
    return _lines(docs, False).join(stays.select("content", "stays").hint("shuffle_hash"), "content").where(
        F.struct("doc_id", "line") != F.col("stays")).select("doc_id", "line")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` finds, plus ``n_lines_removed``.

    Other lines stay unchanged and in order.  A document that loses all its text
    becomes an empty text.
    """
    key, gone_lines = unused(docs, "of_doc"), unused(docs, "gone_lines")
    removed = repeated_lines(docs).groupBy(F.col("doc_id").alias(key)).agg(F.collect_set("line").alias(gone_lines))

    @F.arrow_udf("string")
    def keep(text: pa.Array, lines: pa.Array) -> pa.Array:
        def one(whole, gone):
            numbers = set(gone)
            return "\n".join(line for k, line in enumerate(whole.split("\n")) if k not in numbers)
        changed = pc.and_(text.is_valid(), lines.is_valid())
        shorter = [one(*x) for x in zip(text.filter(changed).to_pylist(), lines.filter(changed).to_pylist())]
        return pc.replace_with_mask(text, changed, pa.array(shorter, text.type))

    return docs.join(removed.hint("shuffle_hash"), docs["doc_id"] == F.col(key), "left").select(
        *[keep("text", gone_lines).alias("text") if name == "text" else docs[name]
          for name in docs.columns if name != "n_lines_removed"],
        F.coalesce(F.array_size(gone_lines), F.lit(0)).cast("long").alias("n_lines_removed"))
