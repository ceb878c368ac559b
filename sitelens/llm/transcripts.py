"""Chat formatting: recover who speaks in a plain transcript and render its turns in one form.

A hidden Markov model has a state for the first and one for the further lines of
each role.  Speaker markers such as ``User:`` and the look of a line are its
observations, and Viterbi's algorithm finds the best roles, also where markers
are missing, odd or wrong.  Long transcripts are cut into parts: the best scores
from any state to any state of a part are combined first, so the result is that
of one run over the whole while no task holds more than a part.  A transcript of
one part is decoded at once, and its text is shuffled once.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
# Speaker names of each role in transcripts.
NAMES = {
    "system": ("system", "instruction", "instructions", "context"),
    "user": ("user", "human", "customer", "client", "question", "q", "me"),
    "assistant": ("assistant", "ai", "bot", "chatbot", "agent", "model", "answer", "a"),
}
_ROLE_OF = {name: role for role, names in NAMES.items() for name in names}
MARKER = re.compile(r"^\s*[#>*\[(<|]*\s*([^\W\d_]{1,12})\s*[\])>*|]*\s*(?::|>|\]|-\s)\s*[*]*\s*")
# Line numbers that one part of a transcript spans.
PART = 100_000
# States: first line of each role, further lines of each role, and the point before the first line.
START = 2 * len(ROLES)


def _log_model() -> tuple[np.ndarray, np.ndarray]:
    """Transitions between states, and observations (marker of each role, other marker, none) in each state."""
    move = np.full((START + 1, START + 1), 1e-9)
    follows = {"system": (0.01, 0.84, 0.15), "user": (0.005, 0.095, 0.9), "assistant": (0.005, 0.9, 0.095)}
    for k, role in enumerate(ROLES):
        for state in (k, k + 3):
            move[state, :3] = 0.35 * np.array(follows[role])
            move[state, k + 3] = 0.65
    move[START, :3] = 0.2, 0.7, 0.1
    see = np.zeros((START + 1, 5))
    for k in range(3):
        see[k] = 0.01, 0.01, 0.01, 0.03, 0.11
        see[k, k] = 0.84
        see[k + 3] = 0.002, 0.002, 0.002, 0.03, 0.964
    return np.log(move), np.log(np.maximum(see, 1e-12))


MOVE, SEE = _log_model()
# A blank line often parts speakers; users ask more than others.
AFTER_GAP = np.where(np.arange(START + 1) < len(ROLES), np.log(3.0), 0.0)


def _scores(lines: list[str], gap: bool) -> np.ndarray:
    """Log-probability of each line in each state; ``gap`` tells whether a blank line stands before the first."""
    out = np.empty((len(lines), START + 1))
    for i, line in enumerate(lines):
        match = MARKER.match(line)
        role = _ROLE_OF.get(match[1].lower()) if match else None
        out[i] = SEE[:, ROLES.index(role) if role else 3 if match else 4]
        out[i] += AFTER_GAP if gap else 0.0
        if line.rstrip().endswith("?"):
            out[i, [1, 4]] += np.log(2.0)
        gap = not line.strip()
    return out


def part_summary(lines: list[str]) -> np.ndarray:
    """Best log-probability from each state before the part to each state at its end, and 1 if its last line is blank.

    The first matrix is for a part that follows text, the second for one that follows a blank line.
    """
    scores = _scores(lines, False)
    best = np.stack([MOVE + scores[0], MOVE + scores[0] + AFTER_GAP])
    for score in scores[1:]:
        best = (best[..., None] + MOVE).max(axis=-2) + score
    return np.append(best.ravel(), float(not lines[-1].strip()))


def part_borders(summaries: list[np.ndarray]) -> list[tuple[int, int, bool]]:
    """``(state before, state at the end, blank line before)`` of each part of one transcript."""
    gaps = [False, *[summary[-1] == 1 for summary in summaries[:-1]]]
    path = best_path(_only(START), [np.array(summary[:-1]).reshape(2, START + 1, START + 1)[int(gap)]
                                    for summary, gap in zip(summaries, gaps)])
    return list(zip([START, *path], path, gaps))


def best_path(first: np.ndarray, steps: list[np.ndarray], last: int | None = None) -> list[int]:
    """Viterbi: the best state after each step, from scores ``first`` to state ``last`` (None: the best)."""
    best, back = first, []
    for step in steps:
        total = best[:, None] + step
        back.append(total.argmax(axis=0))
        best = total.max(axis=0)
    state = int(best.argmax()) if last is None else last
    path = []
    for came in reversed(back):
        path.append(state)
        state = int(came[state])
    return path[::-1]


def _only(state: int) -> np.ndarray:
    return np.where(np.arange(START + 1) == state, 0.0, -np.inf)


def part_turns(numbers: list[int], lines: list[str], before: int = START, end: int | None = None,
               gap: bool = False) -> list[tuple[int | None, str, str]]:
    """``(number of the first line, role, text)`` of each turn; a turn begun in an earlier part has no number."""
    path = best_path(_only(before), [MOVE + score for score in _scores(lines, gap)], end)
    turns: list[tuple[int | None, str, list[str]]] = []
    for number, line, state in zip(numbers, lines, path):
        if state < len(ROLES) or not turns:
            begun = state >= len(ROLES) and before != START
            match = None if begun else MARKER.match(line)
            text = line[match.end():] if match and match[1].lower() in _ROLE_OF else line
            turns.append((None if begun else int(number), ROLES[state % 3], [text]))
        else:
            turns[-1][2].append(line)
    return [(number, role, "\n".join(text)) for number, role, text in turns]


def parse_transcripts(lines: DataFrame, span: int = PART) -> DataFrame:
    """``(conv_id, turn, role, text, rendered)``, one row per turn of each transcript.

    ``lines`` has ``conv_id``, ``line`` (ascending number, gaps allowed) and
    ``text``.  ``turn`` is the number of the turn's first line.  Speaker markers
    are removed from ``text``.  Null text is a blank line, and repeated line
    numbers are ordered by text.  Rows without ``conv_id`` or ``line`` are left
    out, and so are further columns.

    ``span`` is how many line numbers a part covers.  It bounds what one task
    holds and doesn't change the turns.
    """
    kind = "array<struct<turn: long, role: string, text: string>>"

    @F.pandas_udf(kind)
    def whole(numbers: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([part_turns(*one) for one in zip(numbers, texts)])

    @F.pandas_udf(kind)
    def piece(numbers: pd.Series, texts: pd.Series, before: pd.Series, end: pd.Series, gap: pd.Series) -> pd.Series:
        return pd.Series([part_turns(*one) for one in zip(numbers, texts, before, end, gap)])

    @F.pandas_udf("array<double>")
    def summary(texts: pd.Series) -> pd.Series:
        return pd.Series([part_summary(list(part)) for part in texts])

    @F.pandas_udf("array<struct<before: int, end: int, gap: boolean>>")
    def borders(summaries: pd.Series) -> pd.Series:
        return pd.Series([part_borders(list(parts)) for parts in summaries])

    rows = lines.where("conv_id is not null and line is not null").select(
        "conv_id", F.expr(f"cast(line as bigint) div {span}").alias("part"),
        F.struct(F.col("line").cast("long").alias("line"), F.coalesce("text", F.lit("")).alias("text")).alias("row"))
    several = rows.groupBy("conv_id").agg(F.collect_set("part").alias("parts")).where(F.size("parts") > 1).select(
        "conv_id", F.explode("parts").alias("part"))

    def gathered(how: str) -> DataFrame:
        return rows.join(several, ["conv_id", "part"], how).groupBy("conv_id", "part").agg(
            F.sort_array(F.collect_list("row")).alias("rows"))

    short = gathered("left_anti").select("conv_id", F.inline(whole("rows.line", "rows.text")))

    long = gathered("left_semi")
    ends = long.select("conv_id", F.struct("part", summary("rows.text").alias("summary")).alias("one")).groupBy(
        "conv_id").agg(F.sort_array(F.collect_list("one")).alias("all")).select(
        "conv_id", F.arrays_zip(F.col("all.part").alias("part"), borders("all.summary").alias("border")).alias("all")).select(
        "conv_id", F.inline("all")).select("conv_id", "part", "border.*")
    pieces = long.join(ends, ["conv_id", "part"]).select(
        "conv_id", "part", F.inline(piece("rows.line", "rows.text", "before", "end", "gap")))
    # A part may begin inside a turn of an earlier one; only line numbers are gathered to find it.
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begun = pieces.groupBy("conv_id", "part").agg(F.max("turn").alias("last")).select(
        "conv_id", "part", F.max("last").over(earlier).alias("begun"))
    joined = pieces.join(begun, ["conv_id", "part"]).withColumn("turn", F.coalesce("turn", "begun")).groupBy(
        "conv_id", "turn").agg(F.min_by("role", "part").alias("role"),
                               F.sort_array(F.collect_list(F.struct("part", "text"))).alias("pieces")).select(
        "conv_id", "turn", "role", F.array_join("pieces.text", "\n").alias("text"))
    return short.unionByName(joined).withColumn("text", F.trim("text", F.lit(" \n\r\t"))).withColumn(
        "rendered", F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("<|end|>\n")))
