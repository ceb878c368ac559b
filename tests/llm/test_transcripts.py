"""Transcripts give the same turns however they are cut.  All chats are made up for these tests."""

from __future__ import annotations

import random

from sitelens.llm.transcripts import MOVE, START, _scores, parse_transcripts, part_turns

PIECES = ["User: How?", "Assistant: So.", "", "  ", "And then?", "More text.", "System: Be kind.", "Note: odd", "Q: Why?", None]


def made_up_chats(seed: int) -> list[tuple[int, int, str | None]]:
    draw = random.Random(seed)
    return [(chat, 3 * line, draw.choice(PIECES)) for chat in range(12) for line in range(draw.randint(1, 40))]


def turns(spark, rows, span):
    lines = spark.createDataFrame(rows, "conv_id long, line long, text string")
    return sorted((r.conv_id, r.turn, r.role, r.text) for r in parse_transcripts(lines, span).collect())


def test_cuts_do_not_change_turns(spark):
    rows = made_up_chats(5)
    whole = turns(spark, rows, 10**6)
    expected = sorted((chat, turn, role, text.strip(" \n\r\t")) for chat in range(12) for turn, role, text in part_turns(
        [line for c, line, _ in rows if c == chat], [text or "" for c, _, text in rows if c == chat]))
    assert whole == expected
    for span in (3, 12, 30):
        assert turns(spark, rows, span) == whole


def test_decoding_finds_the_best_path():
    lines = ["User: How?", "", "So."]
    scores = _scores(lines, False)
    found = max(((sum(MOVE[x, y] + s[y] for x, y, s in zip((START, a, b), (a, b, c), scores)), (a, b, c))
                 for a in range(START) for b in range(START) for c in range(START)))[1]
    numbers = [n for n, state in enumerate(found) if state < 3]
    assert [turn for turn, _, _ in part_turns([0, 1, 2], lines)] == numbers


def test_empty_table_and_further_columns(spark):
    rows = spark.createDataFrame([(1, 5, "User: Hi", "x", 2)], "conv_id long, line int, text string, role string, part int")
    assert [tuple(r)[:4] for r in parse_transcripts(rows).collect()] == [(1, 5, "user", "Hi")]
    assert parse_transcripts(rows.limit(0)).count() == 0
