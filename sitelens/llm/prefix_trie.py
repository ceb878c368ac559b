"""The trie of shared openings of conversations.

A node is a distinct sequence of first turns, and conversations that start alike
share its nodes.  Conversations are sorted by their turns and dealt to shards at
splitters drawn from a sample.  Only a node that begins a splitter can have members
in several shards, so the splitters' own nodes form a skeleton small enough for
every task.  Each shard finishes all other nodes alone; for skeleton nodes it
gives partial sums, which are reduced and then added up along the skeleton.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = "conv_id long, depth long, parent_conv_id long, " + ", ".join(f"{name} long" for name in SUMS)
SHARD_NODE = f"{NODE}, ends_sha256 string, key binary, parent_key binary, words long, shard int, ends string"
NO_ENDS = hashlib.sha256(b"").hexdigest()
# Paths sampled for each shard; more make the shards more even.
SAMPLED = 32


def turn_keys(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turn, key, words)``: a 16-byte digest of role and text, and the text's number of words.

    A null role or text counts as empty.  Texts go no further than this.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return conversations.select(
        F.col("conv_id").cast("long"), "turn",
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))).alias("key"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))


def _paths(keys: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``(conv_id, path, words)`` with each conversation's turns in order, null turns first."""
    turns = keys.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "key", "words"))).alias("turns"))
    if conversations is not None:
        turns = conversations.select(F.col("conv_id").cast("long")).distinct().join(turns, "conv_id", "left")
    return turns.select("conv_id", F.coalesce("turns.key", F.array().cast("array<binary>")).alias("path"),
                        F.coalesce("turns.words", F.array().cast("array<long>")).alias("words"))


def _splitters(paths: DataFrame, turns_per_shard: int) -> list[tuple[list[bytes], int]]:
    """Places ``(path, conv_id)`` that cut the sorted conversations into shards of about equal size."""
    n, turns = paths.agg(F.count(F.lit(1)), F.sum(F.size("path") + 1)).first()
    shards = -(-(turns or 0) // turns_per_shard)
    if shards < 2:
        return []
    sample = paths.sample(min(1.0, SAMPLED * shards / n), seed=1).select("path", "conv_id").collect()
    sample = sorted(([bytes(key) for key in row.path], row.conv_id) for row in sample)
    step = sum(len(path) + 1 for path, _ in sample) / shards
    found, seen = [], 0
    for path, conv in sample:
        if seen >= step * (len(found) + 1):
            found.append((path, conv))
        seen += len(path) + 1
    return found


def _shared(a: list[bytes], b: list[bytes]) -> int:
    """How many first turns two paths share."""
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(a, b)))


def _skeleton_keys(path: list[bytes], depth: int) -> list[bytes]:
    """Names of the nodes at depths 0 to ``depth`` of ``path``."""
    name, keys = hashlib.md5(), [b"root"]
    for key in path[:depth]:
        name.update(key)
        keys.append(name.digest())
    return keys


def shard_nodes(rows: list[tuple[list[bytes], int, list[int]]], shard: int,
                splitters: list[tuple[list[bytes], int]]) -> list[dict]:
    """The nodes of one shard's ``(path, conv_id, words)`` rows.

    A node that begins the splitter at either end of the shard is on the skeleton.
    It gets a ``key`` and covers only what no deeper skeleton node of the shard covers.
    """
    edges = [path for path, _ in splitters[max(shard - 1, 0):shard + 1]]
    nodes: list[dict] = []
    stack: list[int] = []
    before: list[bytes] = []
    for path, conv, words in sorted(rows):
        del stack[_shared(before, path) + 1:]
        if len(stack) <= len(path):
            bones = max((_shared(path, edge) for edge in edges), default=-1)
            keys = _skeleton_keys(path, bones) if len(stack) <= bones + 1 else []
            for depth in range(len(stack), len(path) + 1):
                nodes.append({
                    "depth": depth, "parent": stack[-1] if stack else None, "conv_id": None, "members": [],
                    "words": words[depth - 1] if depth else 0, **dict.fromkeys(SUMS, 0), "shard": shard,
                    "key": keys[depth] if depth <= bones else None,
                    "parent_key": keys[depth - 1] if 0 < depth <= bones + 1 else None})
                stack.append(len(nodes) - 1)
        nodes[stack[-1]]["members"].append(conv)
        before = path

    # Children come after their parents, so going backwards completes each node before its parent.
    for node in reversed(nodes):
        members = node.pop("members")
        node["n_convs"] += len(members)
        node["conv_id"] = min((x for x in (node["conv_id"], *members[:1]) if x is not None), default=None)
        ends = ",".join(map(str, members))
        if node["key"] is not None:
            node["ends"] = ends or None
            continue
        node["ends_sha256"] = hashlib.sha256(ends.encode()).hexdigest()
        finish(node)
        if node["parent"] is not None:
            add_child(nodes[node["parent"]], node)
    for node in nodes:
        parent = node.pop("parent")
        if parent is not None and node["parent_key"] is None:
            node["parent_conv_id"] = nodes[parent]["conv_id"]
    return nodes


def finish(node: dict) -> None:
    """Complete a node whose children have all been added."""
    node["n_leaves"] = node["n_leaves"] or 1
    node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]


def add_child(node: dict, child: dict) -> None:
    """Add a finished child to its parent's sums."""
    node["n_children"] += 1
    for name in ("n_convs", "n_leaves", "saved_tokens"):
        node[name] += child[name]
    node["conv_id"] = child["conv_id"] if node["conv_id"] is None else min(node["conv_id"], child["conv_id"])


def _end_digests(batches):
    """SHA-256 of each key's joined texts, from rows sorted by key and shard; holds one row at a time."""
    def row(key, digest):
        return pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]})

    current, digest = None, None
    for batch in batches:
        for key, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if key == current:
                digest.update(f",{ends}".encode())
                continue
            if current is not None:
                yield row(current, digest)
            current, digest = key, hashlib.sha256(ends.encode())
    if current is not None:
        yield row(current, digest)


def _skeleton(nodes: DataFrame) -> DataFrame:
    """Complete skeleton nodes, from the partial sums of all shards.

    There are at most as many as the splitters have turns, so they are added up here.
    """
    parts = nodes.where(F.col("key").isNotNull())
    reduced = parts.groupBy("key", "parent_key", "depth", "words").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in SUMS])
    found = {bytes(row.key): row.asDict() for row in reduced.collect()}
    for node in sorted(found.values(), key=lambda node: -node["depth"]):
        finish(node)
        if node["parent_key"] is not None:
            add_child(found[bytes(node["parent_key"])], node)
    for node in found.values():
        parent = node.pop("parent_key")
        node["parent_conv_id"] = None if parent is None else found[bytes(parent)]["conv_id"]
    names = [*NODE.replace(" long", "").split(", "), "key"]
    whole = nodes.sparkSession.createDataFrame(
        [tuple(node[name] for name in names) for node in found.values()], f"{NODE}, key binary")
    ends = (parts.where(F.col("ends").isNotNull()).select("key", "shard", "ends").repartition("key")
            .sortWithinPartitions("key", "shard").mapInArrow(_end_digests, "key binary, ends_sha256 string"))
    return whole.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))


def prefix_trie(keys: DataFrame, conversations: DataFrame | None = None, turns_per_shard: int = 20_000) -> DataFrame:
    """One row per distinct sequence of first turns, from the root of depth 0 down.

    ``keys`` comes from :func:`turn_keys`.  ``conversations`` may name further
    ``conv_id`` without turns; they belong to the root alone.  Columns: ``conv_id``
    (smallest member), ``depth``, ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` and ``saved_tokens`` over the node's subtree, and
    ``ends_sha256`` of the comma-joined ids of the conversations that end there.
    ``saved_tokens`` counts the words that need not be processed again when members share a node.

    Turns with equal ``turn`` are ordered by their digests; null comes first.  No
    conversations give no nodes.  A task holds about ``turns_per_shard`` turns at 16
    bytes each, or one longer conversation.  Copies are dealt to shards by ``conv_id``.
    """
    paths = materialize(_paths(keys, conversations), "paths")
    splitters = _splitters(paths, turns_per_shard)

    def deal(batches):
        for batch in batches:
            places = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            shards = [bisect_right(splitters, place) for place in places]
            yield batch.append_column("shard", pa.array(shards, pa.int32()))

    schema = pa.schema([
        *[(name, pa.int64()) for name in NODE.replace(" long", "").split(", ")], ("ends_sha256", pa.string()),
        ("key", pa.binary()), ("parent_key", pa.binary()), ("words", pa.int64()), ("shard", pa.int32()),
        ("ends", pa.string())])

    def finish_shard(table: pa.Table) -> pa.Table:
        rows = list(zip(*[table.column(name).to_pylist() for name in ("path", "conv_id", "words")]))
        return pa.Table.from_pylist(shard_nodes(rows, table.column("shard")[0].as_py(), splitters), schema)

    dealt = paths.mapInArrow(deal, "conv_id long, path array<binary>, words array<long>, shard int")
    nodes = materialize(dealt.groupBy("shard").applyInArrow(finish_shard, SHARD_NODE), "trie")
    columns = [*NODE.replace(" long", "").split(", "), "ends_sha256"]
    local = nodes.where(F.col("key").isNull())
    if not splitters:
        return local.select(*columns)
    skeleton = materialize(_skeleton(nodes), "skeleton")
    # The skeleton has no more rows than the splitters have turns, which every task above has held.
    above = F.broadcast(skeleton.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above")))
    return local.join(above, "parent_key", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above")).select(*columns).unionByName(skeleton.select(*columns))
