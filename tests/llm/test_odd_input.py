"""Columns with clashing names, short benchmark items and empty tables.  All texts are made up for these tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sitelens.llm import decontaminate, lines, near_duplicates, packing, quality

NAMES = ["extra", "_extra", "leaked", "_leaked", "facts", "_facts", "of_doc", "gone_lines", "_lines", "_id"]
OPERATORS = {
    "near-duplicates": near_duplicates.drop_near_duplicates,
    "lines": lines.drop_repeated_lines,
    "leaks": lambda docs: decontaminate.drop_leaks(docs, docs.select(F.lit(1).alias("item_id"), F.lit("Yes").alias("text"))),
    "quality": lambda docs: quality.judge(docs, docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_further_columns_keep_their_values(spark, name):
    docs = spark.createDataFrame([(1, "Yes, a first text"), (2, "a second one"), (3, None)], "doc_id long, text string")
    docs = docs.select("*", *[F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in NAMES])
    rows = OPERATORS[name](docs).collect()
    assert sorted(r.doc_id for r in rows) == [1, 2, 3]
    assert all(r[name] == f"{name}{r.doc_id}" for r in rows for name in NAMES)
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_packing_keeps_further_columns(spark):
    names = ["block", "rank", "nth", "before", "row", "run_length"]
    pieces = spark.createDataFrame([(1, 0, 7), (2, 0, 2048), (3, 0, 7)], "doc_id long, piece int, length long").select(
        "*", *[F.lit(name).alias(name) for name in names])
    rows = packing.pack(pieces).collect()
    assert len(rows) == 3 and all(r[name] == name for r in rows for name in names)


def test_short_items_leak_only_as_whole_documents(spark):
    docs = spark.createDataFrame([(1, "Yes, it is so."), (2, " yes! "), (3, "Why is the sky blue at noon?")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "Yes"), (2, "Why is the sky blue"), (3, "...")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.leaks(docs, items).collect()) == [(2, 1), (3, 2)]


def test_line_similarity_matches_sets():
    draw = random.Random(4)
    pairs = [("".join(draw.choices("abé ", k=draw.randint(8, 60))), ) * 2 for _ in range(600)]
    pairs = [(a, b[:draw.randint(8, len(b))] + draw.choice(["", "x", "ab" * 9])) for a, b in pairs]
    for (a, b), found in zip(pairs, lines.similarities(*map(list, zip(*pairs)))):
        one, other = ({t.strip()[i:i + 8] for i in range(len(t.strip()) - 7)} for t in (a, b))
        assert found == pytest.approx(len(one & other) / max(1, len(one | other)))
