"""Benchmark decontamination: find documents that hold a test item, allowing for edits.

A test item with an error budget of e is split into e + 1 pieces.  Whatever e
edits change, one piece stays whole.  An automaton finds all pieces in one pass
over a document, and Myers' bit-parallel edit distance checks the place of each hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.names import unused

# Edits allowed per character of an item.
ERROR_RATE = 0.06
# Characters of items that one pass over the documents searches for.
BLOCK_CHARS = 8_000_000
# Items of fewer words are too common to tell a leak unless they are the whole document.
LEAST_WORDS = 5
_APART = re.compile(r"[\W_]+")


def normal(text: str | None) -> str:
    """Lower-cased words with one space before, between and after them."""
    return f" {_APART.sub(' ', (text or '').lower()).strip()} "


def edit_distance_within(pattern: str, text: str) -> tuple[int, int]:
    """The least edit distance from ``pattern`` to any part of ``text``, and where that part ends."""
    masks: dict[str, int] = {}
    for i, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << i
    size = len(pattern)
    ones, top = (1 << size) - 1, 1 << size - 1
    up, down, score = ones, 0, size
    best, end = size, 0
    for at, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        plus, minus = down | ~(across | up) & ones, up & across
        score += bool(plus & top) - bool(minus & top)
        plus, minus = plus << 1 & ones, minus << 1 & ones
        vertical = equal | down
        up, down = minus | ~(vertical | plus) & ones, plus & vertical
        if score < best:
            best, end = score, at
    return best, end


def _automaton(items: list[tuple[int, str]], rate: float) -> ahocorasick.Automaton:
    pieces: dict[str, list[tuple[int, int]]] = {}
    for k, (_, text) in enumerate(items):
        n = int(len(text) * rate) + 1
        cuts = [len(text) * i // n for i in range(n + 1)]
        for start, end in zip(cuts, cuts[1:]):
            pieces.setdefault(text[start:end], []).append((k, start))
    found = ahocorasick.Automaton()
    for piece, places in pieces.items():
        found.add_word(piece, (len(piece), places))
    found.make_automaton()
    return found


def items_in(text: str, items: list[tuple[int, str]], automaton: ahocorasick.Automaton,
             rate: float = ERROR_RATE) -> Iterator[tuple[int, int]]:
    """``(item_id, distance)`` of each item that stands in the normal ``text`` within its error budget."""
    best: dict[int, int] = {}
    tried = set()
    for end, (length, places) in automaton.iter(text):
        for k, start in places:
            item = items[k][1]
            if item.count(" ") <= LEAST_WORDS and text != item:
                continue
            budget = int(len(item) * rate)
            first = end + 1 - length - start
            # Hits of one copy lie within the budget of each other; one check covers them all.
            cell = first // (budget + 1)
            if best.get(k) == 0 or (k, cell) in tried:
                continue
            tried.add((k, cell))
            first = cell * (budget + 1)
            distance, _ = edit_distance_within(item, text[max(0, first - budget):first + len(item) + 2 * budget + 1])
            if distance <= budget:
                best[k] = min(distance, best.get(k, distance))
    for k, distance in best.items():
        yield items[k][0], distance


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, chars = [], 0
    for row in items.select("item_id", "text").where("item_id is not null").distinct().toLocalIterator():
        text = normal(row["text"])
        if text.strip():
            block.append((row["item_id"], text))
            chars += len(text)
        if chars > BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def leaks(docs: DataFrame, items: DataFrame, rate: float = ERROR_RATE) -> DataFrame:
    """``(doc_id, item_id, distance)`` for each document and test item found in it.

    Case, punctuation and white space don't count.  ``distance`` is in characters
    and at most ``rate`` times the item's length.  Null or wordless texts match
    nothing.  An item of fewer than LEAST_WORDS words, such as "Yes", counts only
    where it is the whole document.  Items are searched in blocks of bounded size, one pass over the
    documents each, so their number is not limited by memory.
    """
    out = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, distance int")
    for block in _blocks(items):
        def search(batches, block=block):
            automaton = _automaton(block, rate)
            for batch in batches:
                rows = [(doc, item, distance)
                        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                        if text for item, distance in items_in(normal(text), block, automaton, rate)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[i] for row in rows], kind)
                     for i, kind in enumerate((pa.int64(), pa.int64(), pa.int32()))],
                    names=["doc_id", "item_id", "distance"])

        out = out.union(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            search, "doc_id long, item_id long, distance int"))
    return out


def drop_leaks(docs: DataFrame, items: DataFrame, rate: float = ERROR_RATE) -> DataFrame:
    """``docs`` without the documents that hold a test item; rows without ``doc_id`` stay."""
    key = unused(docs, "leaked")
    found = leaks(docs, items, rate).select(F.col("doc_id").alias(key)).distinct()
    return docs.join(found, docs["doc_id"] == F.col(key), "left_anti")
