"""Token files: ids in the fewest bits the vocabulary allows, readable at any document.

A file is a Parquet file whose rows are blocks of whole documents in ascending
``doc_id`` order.  Parquet gives atomic commits, retries and any file system
Spark can reach.  Each block holds the end offsets of its documents and one
payload in which every id takes ``bits`` bits.  Eight ids fill exactly ``bits``
bytes, so numpy reads or writes all ids of a slice at once, from any id on.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.llm.tokens import encoded_slices

BLOCK = "shard int, first long, bits int, n_tokens long, doc_ids array<long>, ends array<long>, payload binary"


def bits_for(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, int(vocabulary - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` at ``bits`` bits each, low bits first; the last group of eight is filled with zeros."""
    lanes = np.zeros(-(-len(ids) // 8) * 8, dtype=np.uint64)
    lanes[:len(ids)] = ids
    lanes = lanes.reshape(-1, 8)
    out = np.zeros((len(lanes), bits), dtype=np.uint8)
    for lane in range(8):
        first, shift = divmod(lane * bits, 8)
        moved = lanes[:, lane] << np.uint64(shift)
        for k in range(-(-(shift + bits) // 8)):
            out[:, first + k] |= (moved >> np.uint64(8 * k)).astype(np.uint8)
    return out.tobytes()


def unpack_bits(payload: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of a payload; reads only the groups of eight that hold them."""
    first, last = start // 8, -(-end // 8)
    rows = np.frombuffer(payload, dtype=np.uint8, count=(last - first) * bits, offset=first * bits)
    rows = rows.reshape(-1, bits)
    out = np.zeros((len(rows), 8), dtype=np.uint64)
    for lane in range(8):
        at, shift = divmod(lane * bits, 8)
        value = np.zeros(len(rows), dtype=np.uint64)
        for k in range(-(-(shift + bits) // 8)):
            value |= rows[:, at + k].astype(np.uint64) << np.uint64(8 * k)
        out[:, lane] = (value >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return out.reshape(-1)[start - 8 * first:end - 8 * first].astype("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode every document, end it with ``end_id`` and write token files to the new folder ``path``.

    ``tokenizer`` is the tokenizer file's content.  A null or empty text gives
    ``end_id`` alone.  Rows with a null ``doc_id`` come first.  Repeated rows are
    all written.
    """
    entries = json.loads(tokenizer)
    ids = [*entries["model"]["vocab"].values(), *(x["id"] for x in entries.get("added_tokens", [])), end_id]
    bits = bits_for(max(ids) + 1)

    def blocks(batches):
        first = 0  # ids of this shard before the block
        for part, encoded in encoded_slices(batches, tokenizer, end_id):
            values = np.frombuffer(b"".join(encoded), dtype="<u4")
            ends = np.cumsum([len(x) // 4 for x in encoded])
            yield pa.RecordBatch.from_pylist([{
                "shard": part.column("shard")[0].as_py(), "first": first, "bits": bits, "n_tokens": len(values),
                "doc_ids": part.column("doc_id").to_pylist(), "ends": ends.tolist(),
                "payload": pack_bits(values, bits)}], schema=pa.schema([
                    ("shard", pa.int32()), ("first", pa.int64()), ("bits", pa.int32()), ("n_tokens", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("payload", pa.binary())]))
            first += len(values)

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .withColumn("shard", F.spark_partition_id()).mapInArrow(blocks, BLOCK).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(path)
    # One row per file: few enough to broadcast, and no document is read for it.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = stored.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))

    def documents(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                ends = np.array([0, *one["ends"].as_py()])
                ids = unpack_bits(one["payload"].as_py(), one["bits"].as_py(), 0, int(ends[-1])).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [one["doc_ids"].values, pa.array([one["shard"].as_py()] * (len(ends) - 1), pa.int32()),
                     pa.array(ends[:-1] + one["first"].as_py(), pa.int64()), pa.array(np.diff(ends), pa.int64()),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(ends, ends[1:])], pa.binary())],
                    names=["doc_id", "shard", "in_shard", "n_tokens", "ids"])

    texts = stored.select("shard", "first", "bits", "doc_ids", "ends", "payload").mapInArrow(
        documents, "doc_id long, shard int, in_shard long, n_tokens long, ids binary")
    return texts.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("in_shard")).alias("start"), "n_tokens", "ids")
