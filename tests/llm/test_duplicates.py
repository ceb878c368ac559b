"""Deduplication operators against brute force; all texts are made up for the tests."""

from __future__ import annotations

import random
import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitelens.llm import lines, near_duplicates, passages, phrases
from sitelens.llm.suffix_sort import sort_suffixes

SCHEMA = "doc_id long, text string, content string, phrases string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents with shared passages, copies, near copies and odd rows; two columns clash with inner names."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    shared = rng.choices(words, k=90)
    rows = []
    for doc in range(40):
        own = rng.choices(words, k=rng.randint(0, 150))
        at = rng.randint(0, len(own))
        part = shared[rng.randint(0, 40):][:rng.randint(45, 70)] if doc % 3 == 0 else []
        rows.append((doc, " ".join(own[:at] + part + own[at:])))
    rows += [(50, rows[7][1]), (51, rows[9][1] + " end"), (52, None), (53, ""), (54, " \n\t "), (55, "a " * 400),
             (56, "a " * 300), (None, rows[7][1])]
    return rows, spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)


def _removed(items, size):
    """Per document, the positions covered by a run that a smaller document also holds."""
    first, out = {}, {}
    for doc, units in sorted(items):
        gone = set()
        for at in range(len(units) - size + 1):
            if first.setdefault(tuple(units[at:at + size]), doc) < doc:
                gone.update(range(at, at + size))
        out[doc] = gone
    return out


def test_repeated_phrases_match_brute_force(corpus):
    rows, docs = corpus
    texts = [(doc, (text or "").split()) for doc, text in rows if doc is not None]
    want = _removed(texts, 50)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in phrases.drop_repeated_phrases(docs).collect()}
    assert sum(map(len, want.values())) > 100
    for doc, words in texts:
        kept = " ".join(w for i, w in enumerate(words) if i not in want[doc])
        assert got[doc] == (len(words), len(want[doc]), kept)
    assert got[None][1] == 0 and len(got) == len(rows)


def test_repeated_passages_match_brute_force(corpus):
    rows, docs = corpus
    texts = [(doc, (text or "").encode()) for doc, text in rows if doc is not None]
    want = _removed(texts, 50)
    got = {r.doc_id: r for r in passages.drop_repeated_passages(docs).collect()}
    for doc, raw in texts:
        gone = want[doc]
        spans = sum(i - 1 not in gone for i in gone)
        kept = bytes(b for i, b in enumerate(raw) if i not in gone)
        assert (got[doc].n_bytes, got[doc].n_removed, got[doc].n_spans, bytes(got[doc].kept)) == (
            len(raw), len(gone), spans, kept)


def test_suffixes_are_sorted():
    rng = np.random.default_rng(1)
    for n in range(60):
        text = rng.integers(97, 97 + 1 + n % 4, n).astype(np.uint8)
        raw, order = text.tobytes(), sort_suffixes(text, 50)
        assert [raw[i:i + 50] for i in order] == sorted(raw[i:i + 50] for i in range(n))


def test_near_duplicate_classes_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(2000)]
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=200)
        for copy in range(4):
            one = list(base)
            for _ in range(copy):
                one[rng.randrange(200)] = "new"
            texts.append(" ".join(one))
    texts += [None, "", "", "short one", "short one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        x, y = ({tuple((t or "").split()[i:i + 5]) for i in range(max(1, len((t or "").split()) - 4))}
                for t in (texts[a], texts[b]))
        if (texts[a] or "").strip() and len(x & y) >= 0.8 * len(x | y):
            label = [label[a] if k == label[b] else k for k in label]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {i: label.index(k) for i, k in enumerate(label)}
    assert near_duplicates.drop_near_duplicates(docs).count() == len(set(label))


def test_copies_that_only_resemble_their_original_are_one_class(spark):
    """Each copy is within 0.8 of the original but not of the other copies; the original isn't the first."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(400)]
    texts = []
    for copy in range(80):
        one = list(base)
        for k, at in enumerate(range(rng.randrange(5, 45), 400, 45)):
            if k < 8:
                one[at] = f"copy{copy}x{k}"
        texts.append(" ".join(one))
    texts[50] = " ".join(base)
    keys = [near_duplicates.shingles(text) for text in texts]
    alike = [near_duplicates.aligned_similarity(keys[0], key) > 0 for key in keys[1:]]
    assert alike[49] and sum(alike) < 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == {0}


def test_few_like_pairs_in_a_large_family_are_found(spark):
    """Variants of one text are alike only if changed in the same six places; six pairs among 900 are."""
    rng = random.Random(6)
    places = [sorted(x) for x in {frozenset(rng.sample(range(10, 290, 7), 6)) for _ in range(894)}]
    family = []
    for copy, changed in enumerate(places + places[:6]):
        one = [f"w{i}" for i in range(300)]
        for at in changed:
            one[at] = f"copy{copy}x{at}"
        family.append(" ".join(one))
    keys = [near_duplicates.shingles(text) for text in family]
    assert near_duplicates.aligned_similarity(keys[0], keys[len(places)]) > 0
    assert not any(near_duplicates.aligned_similarity(keys[0], key) for key in keys[1:len(places)])
    docs = spark.createDataFrame(list(enumerate(family)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert {a: b for a, b in got.items() if a != b} == {len(places) + i: i for i in range(6)}


def test_similar_lines_stay_once(spark):
    line = "the quick brown fox jumps over the lazy dog near the river bank today"
    docs = spark.createDataFrame(
        [(1, f"first\n{line}\n\nsame"), (2, f"{line}!\nother words here"), (3, "same\nsame"), (4, None), (5, "")],
        "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in lines.drop_repeated_lines(docs).collect()}
    assert got == {1: (f"first\n{line}\n\nsame", 0), 2: ("other words here", 1), 3: ("", 2), 4: (None, 0), 5: ("", 0)}


def test_families_of_lines_match_all_candidates(spark):
    """Variants of one template in which many lines, the one with the smallest hash too, are unlike most others."""
    rng = random.Random(4)
    base = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=400)).strip()
    family = []
    for _ in range(60):
        one = list(base)
        for at in rng.sample(range(10, 390), rng.randint(2, 7)):
            one[at] = rng.choice("0123456789")
        family.append("".join(one))
    bands = lines.line_bands(family)
    label = list(range(len(family)))
    for a, b in combinations(range(len(family)), 2):
        if (bands[a] == bands[b]).any() and lines.similarities([family[a]], [family[b]])[0] >= lines.SIMILARITY:
            label = [label[a] if k == label[b] else k for k in label]
    docs = spark.createDataFrame(list(enumerate(family)), "doc_id long, text string")
    got = {r.doc_id for r in lines.repeated_lines(docs).collect()}
    assert got == {i for i, k in enumerate(label) if label.index(k) != i}


def test_bands_of_lines_are_stored_as_bytes(spark):
    """Lines under a shingle's length have none; the lines are made up."""
    docs = spark.createDataFrame([(1, "a line of some length\nshort\nanother line of text")], "doc_id long, text string")
    got = {r.line: bytes(r.bands) for r in lines._lines(docs, True).collect()}
    first, last = lines.line_bands(["a line of some length", "another line of text"])
    assert got == {0: first.tobytes(), 1: b"", 2: last.tobytes()}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    for run in (phrases.drop_repeated_phrases, passages.drop_repeated_passages, lines.drop_repeated_lines,
                near_duplicates.near_duplicate_classes):
        assert run(docs).agg(F.count("*")).first()[0] == 0


def test_comparing_lines_costs_little_more_than_sorting_their_shingles():
    """Each line has its own shingles, so a slow way to tell them apart shows."""
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdefghij", k=330)) for _ in range(256)]
    numbers = np.random.default_rng(5).integers(0, 2**63, 256 * 330).astype(np.uint64)

    def least_time(work):
        took = []
        for _ in range(7):
            start = time.process_time()
            work()
            took.append(time.process_time() - start)
        return min(took)

    assert (lines.similarities(texts, texts) == 1).all()
    assert least_time(lambda: lines.similarities(texts, texts)) < 4 * least_time(
        lambda: np.sort(numbers, kind="stable"))


def test_similarity_of_lines_without_shingles():
    pairs = [("abc", "abc"), ("abcdefgh", "abcdefgh"), ("", "abcdefghi"), ("abcdefghi", "abcdefghX"), ("abcdefghij", "xy")]
    assert lines.similarities(*map(list, zip(*pairs))).tolist() == [0, 1, 0, 1 / 3, 0]
