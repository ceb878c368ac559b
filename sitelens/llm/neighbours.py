"""Approximate nearest neighbours by inner product, from balanced posting lists.

Centroids are fitted on a sample; every vector then joins the list of its nearest
centroid and, near a boundary, those of further ones.  A query reads the lists whose
centroids are within a fixed ratio of its nearest one's distance.  That ratio is set
from the exact neighbours of some sampled vectors, so that the wanted share of
neighbours is found.  Centroids are searched through a graph that fits in every task.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.session import materialize

# Sampled vectors for each centroid, and the most that are sampled at all.
PER_CENTROID = 16
MOST_SAMPLED = 2**18
# A vector joins further lists up to this ratio of its nearest centroid's distance.
BOUNDARY = 1.1
# Sampled queries whose exact neighbours set the ratio for all others.
TRIAL_QUERIES = 256
# Entries of posting lists that one group of lists may hold.
SHARD_ENTRIES = 40_000


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, each linked to some others, and the places where a search starts."""

    centroids: np.ndarray
    squares: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, near: int = 16, back: int = 8, far: int = 4) -> "CentroidGraph":
        """Link each centroid to ``near`` ones, to up to ``back`` that it is near to, and to ``far`` random ones.

        Without links back, nothing would lead to a few centroids close together but far from all others.
        """
        n, rng = len(centroids), np.random.default_rng(1)
        near = min(near, n - 1)
        nearest = np.concatenate([_distances(block, centroids).argpartition(near, axis=1)[:, :near + 1]
                                  for block in np.array_split(centroids, -(-n // 1024))])
        source, target = np.repeat(np.arange(n), near + 1), nearest.ravel()
        order = np.lexsort((rng.random(len(source)), target))
        source, target = source[order], target[order]
        nth = np.arange(len(target)) - np.searchsorted(target, target)
        links = np.concatenate([nearest, rng.integers(0, n, (n, back + far))], axis=1)
        links[target[nth < back], near + 1 + nth[nth < back]] = source[nth < back]
        return cls(centroids, (centroids * centroids).sum(axis=1), links, rng.permutation(n)[:2 * isqrt(n) + 1])

    def nearest(self, points: np.ndarray, width: int, step: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of about the ``width`` nearest centroids of each point, nearest first.

        Each step follows the links of the nearest centroids not yet followed.  A search for
        all centroids compares them all.
        """
        if width >= len(self.centroids):
            found, ids = _distances(points, self.centroids), np.arange(len(self.centroids))
            return _nearest_first(np.broadcast_to(ids, found.shape), found)
        width = max(width, step)
        ids = np.full((len(points), width), -1)
        found = np.full(ids.shape, np.inf, dtype=np.float32)
        fresh = np.zeros(ids.shape, dtype=bool)
        rows = np.arange(len(points))
        new = np.broadcast_to(self.entries, (len(points), len(self.entries)))
        while len(rows):
            ids[rows], found[rows], fresh[rows] = self._merge(points[rows], ids[rows], found[rows], fresh[rows], new)
            rows = rows[fresh[rows].any(axis=1)]
            nearest = np.argpartition(np.where(fresh[rows], found[rows], np.inf), step - 1, axis=1)[:, :step]
            fresh[rows[:, None], nearest] = False
            new = self.links[ids[rows[:, None], nearest]].reshape(len(rows), step * self.links.shape[1])
        return _nearest_first(ids, found)

    def _merge(self, points, ids, found, fresh, new):
        """The nearest of the centroids at hand and of ``new`` ones, each once."""
        width = ids.shape[1]
        products = np.matmul(self.centroids[new], points[:, :, None])[:, :, 0]
        squares = self.squares[new] - 2 * products + (points * points).sum(axis=1)[:, None]
        away = np.sqrt(np.maximum(squares, 0))
        # What was dropped from the nearest is never followed twice.
        fresh = np.concatenate([fresh, away < found.max(axis=1, keepdims=True)], axis=1)
        ids, found = np.concatenate([ids, new], axis=1), np.concatenate([found, away], axis=1)
        # Of equal numbers the first stays, which is one already followed if there is any.
        order = np.argsort(ids, axis=1, kind="stable")
        ids, found, fresh = (np.take_along_axis(x, order, axis=1) for x in (ids, found, fresh))
        again = np.zeros(ids.shape, dtype=bool)
        again[:, 1:] = ids[:, 1:] == ids[:, :-1]
        # A number left at infinity would hide the same centroid when it is met again.
        ids[again], found[again], fresh[again] = -1, np.inf, False
        keep = np.argpartition(found, width - 1, axis=1)[:, :width]
        return tuple(np.take_along_axis(x, keep, axis=1) for x in (ids, found, fresh))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1), 0))


def _nearest_first(ids: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(found, axis=1, kind="stable")
    return np.take_along_axis(ids, order, axis=1), np.take_along_axis(found, order, axis=1)


def fit_centroids(sample: np.ndarray, n: int, rounds: int = 4) -> np.ndarray:
    """About ``n`` centroids of equally many sampled points each, then moved to the means of the points nearest to them."""
    parts = [sample]
    while len(parts) < n and len(parts[0]) > 1:
        halves = []
        for part in parts:
            # Cut at the middle of the direction that separates two far points.
            a = part[_distances(part.mean(axis=0, keepdims=True), part)[0].argmax()]
            b = part[_distances(a[None], part)[0].argmax()]
            order = np.argsort(part @ (b - a), kind="stable")
            halves += [part[half] for half in np.array_split(order, 2) if len(half)]
        parts = halves
    centroids = np.stack([part.mean(axis=0) for part in parts])
    for _ in range(rounds):
        own = np.concatenate([_distances(block, centroids).argmin(axis=1)
                              for block in np.array_split(sample, -(-len(sample) // 4096))])
        counts, sums = np.bincount(own, minlength=len(centroids)), np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return np.unique(centroids, axis=0)


def _matrix(column: pa.Array, dtype=np.float64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``(vec_id, vector)`` without null, zero, null-holding and non-finite vectors; shorter ones end in zeros."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = embeddings.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    size = found.agg(F.max(F.size("vector"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0.0).cast("float"), F.lit(size) - F.size("vector"))
    return found.withColumn("vector", F.when(F.size("vector") == size, F.col("vector")).otherwise(
        F.concat("vector", zeros)))


def _on_sphere(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that gives all of them length 1.

    The nearest of them to a query of length 1 is then the one with the largest inner product.
    """
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))
    return np.concatenate([scaled, rest[:, None]], axis=1).astype(np.float32)


def _as_queries(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.concatenate([vectors / lengths, np.zeros_like(lengths)], axis=1).astype(np.float32)


@dataclass(frozen=True)
class ListIndex:
    """Vectors with the posting lists they belong to, and what tasks need to choose lists."""

    entries: DataFrame
    graph: CentroidGraph
    sizes: np.ndarray
    longest: float
    replicas: int

    def lists_for(self, queries: np.ndarray, ratio: float, least: int) -> list[np.ndarray]:
        """The lists each query reads: all within ``ratio`` of the nearest, and enough for ``least`` vectors."""
        chosen: list[np.ndarray] = [None] * len(queries)
        rows, width = np.arange(len(queries)), 64
        while len(rows):
            ids, found = self.graph.nearest(queries[rows], width)
            before = np.cumsum(self.sizes[ids], axis=1) - self.sizes[ids]
            reads = (found <= ratio * found[:, :1]) | (before < self.replicas * least)
            done = ~reads[:, -1] | (width >= len(self.sizes))
            for row, lists, read in zip(rows[done], ids[done], reads[done]):
                chosen[row] = lists[read]
            rows, width = rows[~done], 2 * width
        return chosen


def build_index(vectors: DataFrame, replicas: int = 3) -> ListIndex | None:
    """Put every ``(vec_id, vector)`` into one to ``replicas`` lists; None if there are no vectors."""
    n, longest = vectors.agg(F.count(F.lit(1)), F.max(F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))))).first()
    if not n:
        return None
    wanted = 4 * isqrt(n)
    share = min(1.0, min(PER_CENTROID * wanted, MOST_SAMPLED) / n)
    sample = vectors.sample(share, seed=1).select("vector").toArrow().column("vector").combine_chunks()
    if not len(sample):
        sample = vectors.limit(1).select("vector").toArrow().column("vector").combine_chunks()
    graph = CentroidGraph.build(fit_centroids(_on_sphere(_matrix(sample), longest), wanted))

    def assign(batches):
        for batch in batches:
            ids, found = graph.nearest(_on_sphere(_matrix(batch.column("vector")), longest), max(2 * replicas, 8))
            near = (found <= BOUNDARY * found[:, :1])[:, :replicas]
            near[:, 0] = True
            lists = [row[ok].tolist() for row, ok in zip(ids[:, :replicas], near)]
            yield batch.append_column("lists", pa.array(lists, pa.list_(pa.int32())))

    entries = materialize(vectors.mapInArrow(assign, "vec_id long, vector array<float>, lists array<int>"), "lists")
    sizes = np.zeros(len(graph.centroids), dtype=np.int64)
    for number, count in entries.select(F.explode("lists").alias("list")).groupBy("list").count().collect():
        sizes[number] = count
    return ListIndex(entries, graph, sizes, longest, replicas)


def reading_ratio(index: ListIndex, k: int, recall: float) -> float:
    """The least distance ratio at which sampled queries find ``recall`` of their ``k`` exact neighbours."""
    n = int(index.entries.count())
    trial = index.entries.sample(min(1.0, 2 * TRIAL_QUERIES / n), seed=2).limit(TRIAL_QUERIES).toArrow()
    if not trial.num_rows:
        return 1.0
    ids = trial.column("vec_id").to_numpy()
    queries = _matrix(trial.column("vector").combine_chunks())
    away = _distances(_as_queries(queries), index.graph.centroids)
    away /= np.maximum(away.min(axis=1, keepdims=True), 1e-9)

    def compare(batches):
        for batch in batches:
            scores = queries @ _matrix(batch.column("vector")).T
            scores[ids[:, None] == batch.column("vec_id").to_numpy()] = -np.inf
            best = np.argsort(-scores, axis=1)[:, :k]
            lists = batch.column("lists").to_pylist()
            rows = [(q, float(scores[q, at]), float(away[q, lists[at]].min()))
                    for q in range(len(queries)) for at in best[q] if scores[q, at] > -np.inf]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(zip(*rows) if rows else ([], [], []), (pa.int32(), pa.float64(), pa.float64()))],
                names=["query", "score", "ratio"])

    best = Window.partitionBy("query").orderBy(F.desc("score"))
    exact = index.entries.mapInArrow(compare, "query int, score double, ratio double").withColumn(
        "nth", F.row_number().over(best)).where(F.col("nth") <= k)
    ratios = [row.ratio for row in exact.select("ratio").collect()]
    return float(np.quantile(ratios, recall)) if ratios else 1.0


def _shards(sizes: np.ndarray, graph: CentroidGraph) -> tuple[np.ndarray, np.ndarray]:
    """First shard and number of shards of each list.

    Near lists share a shard, so queries visit few; a list too long for one shard has several of its own.
    """
    coarse = graph.centroids[graph.entries]
    order = np.argsort(_distances(graph.centroids, coarse).argmin(axis=1), kind="stable")
    first, parts = np.zeros(len(sizes), dtype=np.int32), np.ones(len(sizes), dtype=np.int32)
    shard, held = 0, 0
    for number in order:
        if held and held + sizes[number] > SHARD_ENTRIES:
            shard, held = shard + 1, 0
        first[number], parts[number] = shard, max(1, -(-sizes[number] // SHARD_ENTRIES))
        if parts[number] > 1:
            shard, held = shard + parts[number], 0
        else:
            held += sizes[number]
    return first, parts


class _Best:
    """The ``keep`` best entries of each query of a batch."""

    def __init__(self, queries: np.ndarray, keep: int):
        self.queries, self.keep = queries, keep
        self.least = np.full(len(queries), -np.inf)
        self.found = [np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0)]
        self.waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.n_waiting = 0

    def add(self, rows: np.ndarray, vec_ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.queries[rows] @ vectors.T
        least = self.least[rows]
        at, which = np.nonzero(scores >= (least - 1e-12 * np.abs(least))[:, None])
        # Summed row by row, equal vectors get equal scores wherever they stand.
        exact = np.concatenate([(self.queries[rows[at[i:i + 65536]]] * vectors[which[i:i + 65536]]).sum(axis=1)
                                for i in range(0, len(at), 65536)] or [np.empty(0)])
        self.waiting.append((rows[at], vec_ids[which], exact))
        self.n_waiting += len(at)
        if self.n_waiting > 8 * self.keep * len(self.queries):
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep the best of all seen so far: query rows, vec_ids and scores."""
        rows, ids, scores = (np.concatenate(parts) for parts in zip(self.found, *self.waiting))
        order = np.lexsort((ids, -scores, rows))
        rows, ids, scores = rows[order], ids[order], scores[order]
        nth = np.arange(len(rows)) - np.searchsorted(rows, rows)
        last = nth == self.keep - 1
        self.least[rows[last]] = scores[last]
        self.found = [x[nth < self.keep] for x in (rows, ids, scores)]
        self.waiting, self.n_waiting = [], 0
        return tuple(self.found)


def _search(batches, keep: int):
    """Compare queries with the lists of their shard; rows come by shard, its entries before its queries."""
    shard, entries, lists = None, [], None
    for batch in batches:
        kinds = batch.column("shard").to_numpy() * 2 + batch.column("is_query").to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(kinds, prepend=kinds[0] - 1 if len(kinds) else 0))
        for start, end in zip(starts, [*starts[1:], len(kinds)]):
            part = batch.slice(start, end - start)
            if part.column("shard")[0].as_py() != shard:
                shard, entries, lists = part.column("shard")[0].as_py(), [], None
            if not part.column("is_query")[0].as_py():
                entries.append((part.column("lists").flatten().to_numpy(), part.column("vec_id").to_numpy(),
                                _matrix(part.column("vector"))))
                continue
            if lists is None:
                numbers, ids, vectors = (np.concatenate(x) for x in zip(*entries)) if entries else ([], [], [])
                lists = {n: (ids[numbers == n], vectors[numbers == n]) for n in np.unique(numbers)}
            yield from _answers(part, lists, keep)


def _answers(part: pa.RecordBatch, lists: dict, keep: int):
    best = _Best(_matrix(part.column("vector")), keep)
    lengths = part.column("lists").value_lengths().to_numpy()
    rows, numbers = np.repeat(np.arange(part.num_rows), lengths), part.column("lists").flatten().to_numpy()
    order = np.argsort(numbers, kind="stable")
    found, starts = np.unique(numbers[order], return_index=True)
    for number, readers in zip(found, np.split(rows[order], starts[1:])):
        if number in lists:
            best.add(readers, *lists[number])
    rows, ids, scores = best.settle()
    yield pa.RecordBatch.from_arrays(
        [pa.array(part.column("vec_id").to_numpy()[rows]), pa.array(ids, pa.int64()), pa.array(scores)],
        names=["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.98,
                       replicas: int = 3) -> DataFrame:
    """The ``k`` vectors found with the largest inner product for each query, its own ``vec_id`` left out.

    Both tables come from :func:`usable_vectors`.  Columns: ``query_id``, ``rank`` from 1,
    ``vec_id``, ``score`` in double precision; ties go to the smaller ``vec_id``.  ``recall`` is the
    share of exact neighbours that sampled queries must find.  A query with fewer than ``k``
    other vectors gets them all; no vectors or no queries give no rows.

    Only the ``k + 1`` smallest ids of equal vectors can be among a query's ``k`` nearest, so further copies
    are left out before the search.  A group of lists holds a bounded number of entries, and queries
    stream past it.
    """
    spark = vectors.sparkSession
    copies = Window.partitionBy("vector").orderBy("vec_id")
    first = materialize(vectors.withColumn("nth", F.row_number().over(copies)).where(
        F.col("nth") <= k + 1).drop("nth"), "vectors", release=True)
    index = build_index(first, replicas)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    ratio = reading_ratio(index, k, recall)
    first_shard, parts = _shards(index.sizes, index.graph)
    keep = replicas * (k + 1)

    def route(batches):
        """One row per query and shard, with the lists to read there."""
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                rows, shards, lists = [], [], []
                chosen = index_lists(_as_queries(_matrix(batch.column("vector"))), ratio, k + 1)
                for row, numbers in enumerate(chosen):
                    by_shard: dict[int, list[int]] = {}
                    for number in numbers.tolist():
                        for shard in range(first_shard[number], first_shard[number] + parts[number]):
                            by_shard.setdefault(shard, []).append(number)
                    rows += [row] * len(by_shard)
                    shards += by_shard.keys()
                    lists += by_shard.values()
                taken = batch.take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shards, pa.int32()), pa.array([True] * len(rows), pa.bool_()), taken.column("vec_id"),
                     taken.column("vector"), pa.array(lists, pa.list_(pa.int32()))],
                    names=["shard", "is_query", "vec_id", "vector", "lists"])

    # Tasks get the index without its DataFrame.
    index_lists = ListIndex(None, index.graph, index.sizes, index.longest, replicas).lists_for
    schema = "shard int, is_query boolean, vec_id long, vector array<float>, lists array<int>"
    places = spark.createDataFrame([(i, int(s), int(p)) for i, (s, p) in enumerate(zip(first_shard, parts))],
                                   "list int, first int, parts int")
    # One row per centroid, which every task has held already.
    entries = index.entries.withColumn("list", F.explode("lists")).join(F.broadcast(places), "list").select(
        (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))).cast("int").alias("shard"),
        F.lit(False).alias("is_query"), "vec_id", "vector", F.array("list").alias("lists"))
    found = entries.unionByName(queries.mapInArrow(route, schema)).repartition("shard").sortWithinPartitions(
        "shard", "is_query").mapInArrow(lambda batches: _search(batches, keep),
                                        "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.where(F.col("query_id") != F.col("vec_id")).groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score"))
