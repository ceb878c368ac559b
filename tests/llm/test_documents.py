"""Quality rules, decontamination, page text, transcripts, packing and token files; all input is made up."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sitelens.llm import decontaminate, packing, quality, token_files, tokens
from sitelens.llm.html_text import extract_text, main_text
from sitelens.llm.tokens import read_tokenizer
from sitelens.llm.transcripts import parse_transcripts
from sitelens.session import materialize

TEXTS = ["one two three", None, "", "Ünïcode \x01 wörds\x1cand <|endoftext|> marks", "many words " * 900, "one two three"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, length long")


def _ids(text, end):
    found = Tokenizer.from_str(read_tokenizer()).encode(text or "", add_special_tokens=False).ids
    return np.array([*found, end], dtype="<u4")


def test_packing_places_every_piece_without_gaps(docs):
    rows = packing.pack(packing.token_pieces(docs, read_tokenizer(), size=64), size=64).collect()
    for row in rows:
        assert bytes(row.ids) == _ids(TEXTS[row.doc_id], 0)[64 * row.piece:64 * row.piece + 64].tobytes()
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    total = sum(len(_ids(t, 0)) for t in TEXTS)
    assert max(ends.values()) <= 64 and len(ends) == -(-total // 64)


def test_token_files_round_trip(spark, docs, workdir):
    token_files.write_token_files(docs, f"{workdir}/tokens", read_tokenizer())
    got = sorted(token_files.read_token_files(spark, f"{workdir}/tokens").collect())
    start = 0
    for row, text in zip(got, TEXTS, strict=True):
        ids = _ids(text, 2)
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_bits_round_trip_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 101, dtype=np.uint64)
    assert (token_files.unpack_bits(token_files.pack_bits(ids, bits), bits, 13, 90) == ids[13:90]).all()


def test_quality_statistics(spark):
    good = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, good), (2, "a b c " * 30), (3, None), (4, "x #\nx #\n\n" + good)],
                                 "doc_id long, text string")
    # Four texts say little about word shares, so the threshold is low; the test below learns from a real table.
    got = {r.doc_id: r for r in quality.judge(
        docs, docs.where("doc_id = 1").select("doc_id"), threshold=-1.0).collect()}
    assert (got[1].n_words, got[1].n_repeat_words, got[1].kept) == (60, 0, True)
    assert (got[2].n_words, got[2].n_repeat_words, got[2].base_failed) == (90, 90, True)
    assert (got[3].n_words, got[3].kept) == (0, False)
    assert (got[4].n_symbols, got[4].n_dup_lines, got[4].word_chars) == (2, 1, len(good.replace(" ", "")) + 4)
    assert quality.judge(docs.limit(0), docs.select("doc_id").limit(0)).count() == 0


def test_quality_verdicts_match_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    trusted = labels.where("quality = 1 and toxic = 0 and doc_id % 2 = 0").select("doc_id")
    judged = quality.judge(docs, trusted).where("not base_failed").join(labels.where("doc_id % 2 = 1"), "doc_id")
    counts = {(r.quality, r.kept): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    assert counts[1, True] > 0.99 * (counts[1, True] + counts.get((1, False), 0))
    assert counts[0, False] > 0.99 * (counts[0, False] + counts.get((0, True), 0))


def test_leaks_survive_small_edits(spark):
    item = "the benchmark asks which of these seven rivers flows north through the old town"
    docs = spark.createDataFrame([(1, f"before {item} after"), (2, f"So: {item.upper().replace('SEVEN', 'SEVAN')}?"),
                                  (3, "nothing of the kind"), (4, None), (5, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    assert sorted(map(tuple, decontaminate.leaks(docs, items).collect())) == [(1, 7, 0), (2, 7, 1)]
    assert {r.doc_id for r in decontaminate.drop_leaks(docs, items).collect()} == {3, 4, 5}


def test_main_text(spark):
    html = ("<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class='content'><h1>Head</h1>"
            "<p>First, a long&nbsp;text &amp; more.<br>It goes  on.<p>Second <b>one</b>, too.</div>"
            "<div class=comments><p>Nice, post!</p></div><footer>About</footer></body></html>")
    assert main_text(html) == "Head First, a long text & more. It goes on. Second one, too."
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    assert [r.n_chars for r in extract_text(pages).orderBy("page_id").collect()] == [len(main_text(html)), 0, 0]


def test_transcript_roles(spark):
    # A made-up chat; the third turn has no marker.
    told = ["User: How are you?", "Tell me.", "Assistant: Fine.", "", "And what is next?", "Assistant: Rest.", None]
    rows = [("c", i, t) for i, t in enumerate(told)] + [(None, 1, "x"), ("d", None, "x")]
    got = parse_transcripts(spark.createDataFrame(rows, "conv_id string, line long, text string")).orderBy("turn").collect()
    assert [(r.role, r.text) for r in got][:2] == [("user", "How are you?\nTell me."), ("assistant", "Fine.")]
    assert got[-1].rendered == "<|assistant|>\nRest.<|end|>\n"


@pytest.mark.parametrize("slot_bits, piece", [(22, 2**19), (5, 40)])
def test_remembered_words_give_the_tokenizers_own_ids(monkeypatch, slot_bits, piece):
    """Also with words that push each other out of the table, and texts cut between words."""
    monkeypatch.setattr(tokens, "PIECE", piece)
    encoder = tokens.WordEncoder(read_tokenizer(), slot_bits=slot_bits)
    texts = ["", "\n\n", " a  b\tc \x01 d\x01e ", "x" * 300 + " y\n", "日本語 テキスト", "a b " * 200, "end ", *filter(None, TEXTS)]
    for _ in range(2):
        assert encoder.encode(texts) == [_ids(text, 0)[:-1].tobytes() for text in texts]


def test_stored_steps_hand_long_texts_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": pa.array([batch.nbytes], pa.int64())})

    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 500_000).alias("text"))
    found = [row["size"] for row in materialize(texts.mapInArrow(sizes, "size long")).collect()]
    assert sum(found) >= 40 * 500_000 and max(found) < 6_000_000


def test_remembered_words_take_little_memory():
    encoder = tokens.WordEncoder(read_tokenizer())
    assert encoder.hashes.nbytes + encoder.lengths.nbytes + encoder.ids.nbytes < 40_000_000
