"""Best-fit packing of tokenized documents into sequences of a fixed size.

The plan is made over the histogram of lengths, which has at most one row per
possible length however many documents there are.  Documents then take the
planned places by their rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.llm.tokens import encoded_slices
from sitelens.session import materialize

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode each document, end it with ``end_id`` and cut it into pieces of at most ``size`` ids.

    ``tokenizer`` is the tokenizer file's content.  Only documents longer than
    ``size`` are cut; their last piece may be shorter.  A null or empty text
    gives one piece holding ``end_id`` alone.  ``ids`` holds little-endian
    unsigned 32-bit integers.  Only ``doc_id`` and ``text`` are read.
    """

    def encode(batches):
        for part, encoded in encoded_slices(batches, tokenizer, end_id):
            rows = [(doc, k, at // 4, ids[at:at + 4 * size])
                    for doc, ids in zip(part.column("doc_id").to_pylist(), encoded)
                    for k, at in enumerate(range(0, len(ids), 4 * size))]
            doc, piece, start, ids = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, PIECES)


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts of lengths.

    Returns runs (length, first rank, last rank, first sequence, pieces per
    sequence, offset in the sequence).  A run places equal pieces alike in
    consecutive sequences.  Sequences with equal free space are handled as one
    group, so the work depends on ``size`` and not on how many pieces there are.
    """
    groups: dict[int, list[tuple[int, int]]] = {}
    free_sizes: list[int] = []
    runs, sequences = [], 0

    def leave(free: int, first: int, n: int) -> None:
        if free and n:
            if free not in groups:
                groups[free] = []
                insort(free_sizes, free)
            groups[free].append((first, n))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(free_sizes, length)
            if at < len(free_sizes):
                free = free_sizes[at]
                first, n = groups[free].pop()
                if not groups[free]:
                    del groups[free], free_sizes[at]
            else:
                free, first = size, sequences
                n = -(-left // (size // length))
                sequences += n
            each = free // length
            full = min(n, left // each)
            for here, per in ((full, each), (min(1, n - full), left - full * each)):
                if here and 0 < per <= each and left:
                    runs.append((length, rank, rank + here * per - 1, first, per, size - free))
                    leave(free - per * length, first, here)
                    rank, left, first, n = rank + here * per, left - here * per, first + here, n - here
            leave(free, first, n)
    return runs


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Give each piece a ``sequence_id`` and an ``offset`` in as few sequences of ``size`` as best fit finds.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``size``); further
    columns are kept.  Sequences are filled from offset 0 without gaps.  Repeated
    rows are placed one by one.  No rows give no rows.

    Ranks are taken within blocks of a length, about as many blocks as the
    square root of its pieces, so one very common length is spread over tasks.
    """
    spark = pieces.sparkSession
    stored = materialize(pieces, "pieces")
    counts = {row["length"]: row["count"] for row in stored.groupBy("length").count().collect()}
    block = max(1, isqrt(sum(counts.values())))
    blocks = spark.createDataFrame([(k, -(-n // block)) for k, n in counts.items()], "length long, blocks long")
    runs = spark.createDataFrame(
        plan_sequences(counts, size),
        "length long, first_rank long, last_rank long, first_sequence long, per_sequence long, first_offset long")

    # Both small tables have a number of rows that `size` bounds, so broadcasting them is safe.
    # The caller's columns travel in one struct, so their names cannot clash with those used here.
    dealt = stored.select("length", "doc_id", "piece", F.struct(*pieces.columns).alias("row")).join(
        F.broadcast(blocks), "length").withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "piece"), F.col("blocks"))).drop("blocks")
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "block").count().select(
        "length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "block").orderBy("doc_id", "piece")
    ranked = dealt.withColumn("nth", F.row_number().over(within) - 1).join(starts, ["length", "block"]).withColumn(
        "rank", F.col("before") + F.col("nth"))
    runs = runs.withColumnRenamed("length", "run_length")
    step = F.col("rank") - F.col("first_rank")
    return ranked.join(
        F.broadcast(runs),
        (F.col("length") == F.col("run_length")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank")),
    ).select("row.*",
             (F.col("first_sequence") + F.floor(step / F.col("per_sequence"))).alias("sequence_id"),
             (F.col("first_offset") + step % F.col("per_sequence") * F.col("length")).alias("offset"))
