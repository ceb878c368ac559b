"""Removal of word passages that an earlier document already holds.

1. Every document is sampled for phrases of half a window.  Sampling depends on
   content alone, so equal windows always give an equal phrase.  Phrases found in
   two different texts recur.
2. Documents with recurring phrases are searched for them.  The automata are
   sharded like the documents: each holds only the phrases of its slice, so each
   document is read once however many phrases the corpus has.
3. Windows around the phrases found are hashed to 128 bits, and the smallest
   ``doc_id`` of each decides who keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.hashing import BASES, BYTE_VALUES, anchors, span_hashes, window_hashes, word_spans
from sitelens.session import materialize

WINDOW = 50
# Documents whose phrases share one automaton.
SLICE = 64


def split_words(text: str | None) -> tuple[list[bytes], np.ndarray]:
    """The text's words as UTF-8 and their hashes; only ASCII white space parts words."""
    raw = (text or "").encode()
    data = np.frombuffer(raw, dtype=np.uint8)
    starts, ends = word_spans(data)
    return ([raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())],
            span_hashes(BYTE_VALUES[data], starts, ends))


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            yield batch.slice(at, size)


def _sampled_phrases(docs: DataFrame, window: int) -> DataFrame:
    """``(phrase, content)``: hashes of the sampled phrases and of the text they stand in."""
    phrase = window // 2

    def run(batches):
        for part in _slices(batches, 256):
            raw = [(text or "").encode() for text in part.column("text").to_pylist()]
            data = np.frombuffer(b"\n".join(raw), dtype=np.uint8)
            starts, ends = word_spans(data)
            owner = np.searchsorted(np.cumsum([len(x) + 1 for x in raw]), starts, side="right")
            hashes = window_hashes(span_hashes(BYTE_VALUES[data], starts, ends), phrase)
            # A phrase that runs into the next document never counts.
            hashes = np.where(owner[:len(hashes)] == owner[len(owner) - len(hashes):], hashes, np.uint64(2**64 - 1))
            at = anchors(hashes, window - phrase + 1)
            at = at[hashes[at] != np.uint64(2**64 - 1)]
            content = part.column("content").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[at].view(np.int64)), pa.array(content[owner[at]], pa.int64())],
                names=["phrase", "content"])

    return docs.select("text", F.xxhash64("text").alias("content")).mapInArrow(run, "phrase long, content long")


def _located_windows(docs: DataFrame, window: int) -> DataFrame:
    """``(h1, h2, doc_id, start)`` of the windows around every phrase that an automaton finds.

    ``docs`` has ``doc_id``, ``text`` and ``phrases``, the hashes of its recurring phrases.
    """
    phrase = window // 2

    def run(batches):
        for part in _slices(batches, SLICE):
            known = np.unique(np.concatenate([np.asarray(x.values) for x in part.column("phrases")])).view(np.uint64)
            texts = [split_words(text) for text in part.column("text").to_pylist()]
            automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
            for words, hashes in texts:
                for at in np.flatnonzero(np.isin(window_hashes(hashes, phrase), known)).tolist():
                    automaton.add_word(f" {b' '.join(words[at:at + phrase]).decode()} ")
            if not len(automaton):
                continue
            automaton.make_automaton()
            for doc, (words, hashes) in zip(part.column("doc_id").to_pylist(), texts):
                if len(words) < window:
                    continue
                text = f" {b' '.join(words).decode()} "
                ends = np.array([end for end, _ in automaton.iter(text)], dtype=np.int64)
                # Each word ends just before a space; the phrase's last word gives its first.
                spaces = np.cumsum([len(word.decode()) + 1 for word in words])
                first = np.searchsorted(spaces, ends) - phrase + 1
                near = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(near, np.maximum(first - (window - phrase), 0), 1)
                np.add.at(near, first + 1, -1)
                starts = np.flatnonzero(np.cumsum(near)[:len(words) - window + 1])
                one, two = (span_hashes(hashes, starts, starts + window, base).view(np.int64) for base in BASES)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one), pa.array(two), pa.array([doc] * len(starts), pa.int64()),
                     pa.array(starts, pa.int32())], names=["h1", "h2", "doc_id", "start"])

    return docs.mapInArrow(run, "h1 long, h2 long, doc_id long, start int")


def text_copies(docs: DataFrame) -> DataFrame:
    """``(doc_id, content, is_copy)``; a copy has the text of a document with a smaller ``doc_id``."""
    keyed = docs.select(F.col("doc_id").cast("long"), F.md5("text").alias("key"), F.xxhash64("text").alias("content"))
    keyed = keyed.where("doc_id is not null")
    firsts = keyed.groupBy("key").agg(F.min("doc_id").alias("first"))
    return keyed.join(firsts, "key").groupBy("doc_id").agg(
        F.min("content").alias("content"), F.bool_and(F.col("doc_id") != F.col("first")).alias("is_copy"))


def searched_phrases(copies: DataFrame, by_text: DataFrame) -> DataFrame:
    """``(doc_id, phrases)`` of the first document of each text that has recurring phrases.

    Copies lose every window, so they need no search.
    """
    return copies.where("not is_copy").join(by_text, "content").select("doc_id", "phrases")


def drop_repeated_phrases(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)`` for every row of ``docs``.

    Removes each word inside a run of ``window`` words that also starts in a
    document with a smaller ``doc_id``.  Runs are judged on the input.  ``text``
    holds the words that are left, joined by one space.  Null or wordless texts
    give an empty text; rows without ``doc_id`` lose nothing and take nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sampled = _sampled_phrases(docs, window)
    recurring = sampled.groupBy("phrase").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a != b")
    by_text = materialize(sampled.join(recurring.select("phrase"), "phrase").groupBy("content").agg(
        F.collect_set("phrase").alias("phrases")), "phrases", release=True)
    copies = materialize(text_copies(docs), "copies")
    searched = docs.join(searched_phrases(copies, by_text), "doc_id")
    windows = materialize(_located_windows(searched, window), "windows", release=True)
    owners = windows.groupBy("h1", "h2").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where(
        "owner != last").drop("last")
    repeated = windows.join(owners, ["h1", "h2"]).where("doc_id != owner").groupBy("doc_id").agg(
        F.collect_set("start").alias("starts"))
    facts = copies.drop("content").join(repeated, "doc_id", "left")

    def run(batches):
        for part in _slices(batches, 256):
            out = []
            for doc, text, copy, starts in zip(*(part.column(n) for n in ("doc_id", "text", "is_copy", "starts"))):
                words, _ = split_words(text.as_py())
                gone = np.zeros(len(words) + 1, dtype=np.int64)
                if copy.as_py() and len(words) >= window:
                    gone[0] = 1
                elif starts.is_valid and not copy.as_py():
                    at = np.asarray(starts.values)
                    at = at[at + window <= len(words)]
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + window, -1)
                gone = np.cumsum(gone[:-1]) > 0
                kept = b" ".join([words[i] for i in np.flatnonzero(~gone).tolist()]) if gone.any() else b" ".join(words)
                out.append((doc.as_py(), len(words), int(gone.sum()), kept.decode()))
            ids, n, removed, texts = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    return docs.join(facts, "doc_id", "left").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, text string")
