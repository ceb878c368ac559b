"""The trie of shared openings against a plain version; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from sitelens.llm.prefix_trie import prefix_trie, turn_keys

SCHEMA = "conv_id long, turn long, role string, text string, words int"


def _plain(rows, everyone):
    """Every node by listing all members of every opening."""
    convs = {c: [] for c in everyone}
    for conv, turn, role, text, _ in rows:
        convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(turns)] for c, turns in convs.items()}
    members = {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def totals(node):
        below = [totals(child) for child in children.get(node, [])]
        own = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        return sum(n for n, _ in below) or 1, own + sum(s for _, s in below)

    out = []
    for node, convs_here in members.items():
        ends = ",".join(str(c) for c in sorted(convs_here) if len(convs[c]) == len(node))
        out.append((min(convs_here), len(node), min(members[node[:-1]]) if node else None, len(convs_here),
                    len(children.get(node, [])), *totals(node), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def _rows(seed):
    rng = random.Random(seed)
    rows = [(conv, turn, rng.choice(["user", "assistant"]), rng.choice(["yes", "no  thanks", ""]), 0)
            for conv in range(90) for turn in range(rng.randrange(1, 6))]
    copies = [(conv, turn, "user", f"the same {turn}", 0) for conv in range(100, 160) for turn in range(4)]
    odd = [(200, None, None, None, 0), (200, 3, "user", None, 0), (201, 1, "", "", 0), (201, 2, "user", "", 0)]
    long = [(conv, turn, "user", f"long {turn}", 0) for conv in (300, 301) for turn in range(120)]
    return rows + copies + odd + long


@pytest.mark.parametrize("per_shard", [30, 200, 100_000])
def test_trie_equals_plain_version(spark, per_shard):
    rows = _rows(per_shard)
    everyone = sorted({r[0] for r in rows} | {500, 7})
    table = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in everyone], "conv_id long")
    got = prefix_trie(turn_keys(table), ids, turns_per_shard=per_shard)
    assert sorted((tuple(r) for r in got.collect()), key=str) == _plain(rows, everyone)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(turn_keys(spark.createDataFrame([], SCHEMA))).count() == 0
