"""Nearest neighbours by inner product, with balanced posting lists.

Vectors are dealt to lists of about equal size, each with a centroid. A vector
near the boundary of several lists is put into all of them. The centroids are
held in memory as a graph in which every centroid knows its nearest ones, and a
search walks it from the best of a few entry points. A query reads every list
whose centroid is at most so many times as far as the nearest one; the ratio is
measured on a sample, as the least that finds the wanted share of neighbours.

Inner products become distances by one more dimension that gives all indexed
vectors the same length. A query first reads its nearest lists; the others then
return only what is at least as good as the last place found there. Neighbouring
lists are compared together. They are split into parts of bounded size and
queries are dealt to all parts, so a list may hold any share of the vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldhouse.workspace import shared_root

LIST_ROWS = 512  # vectors for each list, before boundary vectors are repeated
MOST_LISTS = 16_384  # bounds the centroids held in memory
SAMPLE_PER_LIST = 32  # vectors from which the centroids are found
SAMPLE_NUMBERS = 1 << 26  # components that the sample holds at most
COPIES, COPY_RATIO = 4, 1.25  # lists of a boundary vector; its distances against the nearest
TRIALS = 512  # sampled queries on which the ratio of the lists to read is measured
FIRST = 0.125  # share of its lists that a query reads first
GROUP_NUMBERS = 1 << 22  # components of the lists that are compared together
PART_ROWS = 1 << 14


def balanced_centroids(sample: np.ndarray, lists: int, seed: int = 7) -> np.ndarray:
    """Centres of equally large cells, by halving the sample along its main contrast again and again."""
    random = np.random.default_rng(seed)
    cells, done = [(sample, lists)], []
    while cells:
        cell, share = cells.pop()
        if share <= 1 or len(cell) < 2:
            done.append(cell.mean(0))
            continue
        one, other = cell[random.choice(len(cell), 2, replace=False)]
        for _ in range(4):
            side = cell @ (one - other) > (one @ one - other @ other) / 2
            if side.all() or not side.any():
                break
            one, other = cell[side].mean(0), cell[~side].mean(0)
        order = np.argsort(cell @ (one - other), kind="stable")
        half = len(cell) * (share // 2) // share
        cells += [(cell[order[:half]], share // 2), (cell[order[half:]], share - share // 2)]
    # In the order found, neighbours stay close; equal ones count once.
    return np.array(list(dict.fromkeys(tuple(c) for c in np.array(done, np.float32).tolist())), np.float32)


@dataclass
class CentroidGraph:
    """Centroids, each linked to its nearest ones, and entry points spread over them."""

    centroids: np.ndarray
    linked: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, links: int = 24) -> CentroidGraph:
        size = (centroids**2).sum(1)
        links = min(links, len(centroids))
        nearest = [
            np.argpartition(size - 2 * centroids[at : at + 1024] @ centroids.T, links - 1, 1)[:, :links]
            for at in range(0, len(centroids), 1024)
        ]
        every = max(1, int(len(centroids) ** 0.5) // 2)
        return cls(centroids, np.concatenate(nearest), np.arange(0, len(centroids), every))

    def gaps(self, vectors: np.ndarray) -> np.ndarray:
        """The distances of all centroids from each vector."""
        squares = (self.centroids**2).sum(1) - 2 * vectors @ self.centroids.T + (vectors**2).sum(1)[:, None]
        return np.sqrt(np.maximum(squares, 0))

    def search(self, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest ``beam`` centroids met for each vector, nearest first, and their distances."""
        beam = min(beam, len(self.centroids))
        rows = np.arange(len(vectors))[:, None]
        squares, size = (self.centroids**2).sum(1), (vectors**2).sum(1)[:, None]

        def ranked(ids: np.ndarray, gaps: np.ndarray, opened: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            order = np.argsort(gaps, 1, kind="stable")[:, :beam]
            return ids[rows, order], gaps[rows, order], opened[rows, order]

        start = squares[self.entries] - 2 * vectors @ self.centroids[self.entries].T
        ids = np.tile(self.entries, (len(vectors), 1))
        ids, gaps, opened = ranked(ids, start, np.zeros(ids.shape, bool))
        while True:
            waiting = np.where(opened | np.isinf(gaps), np.inf, gaps)
            best = waiting.argmin(1)[:, None]
            if np.isinf(waiting[rows, best]).all():
                break
            opened[rows, best] = True
            new = self.linked[ids[rows, best][:, 0]]
            gap = squares[new] - 2 * np.einsum("rd,rld->rl", vectors, self.centroids[new])
            gap[(new[:, :, None] == ids[:, None, :]).any(2)] = np.inf
            ids, gaps, opened = ranked(
                np.hstack([ids, new]), np.hstack([gaps, gap]), np.hstack([opened, np.zeros(new.shape, bool)])
            )
        return ids, np.sqrt(np.maximum(gaps + size, 0))

    def within(
        self, vectors: np.ndarray, ratio: float, usual: float = 0.0, rows: np.ndarray | None = None, enough: int = 0
    ) -> list[np.ndarray]:
        """For each vector the centroids up to ``ratio`` times as far as its nearest one, nearest first.

        A nearest centroid closer than ``usual`` counts as that far: one may lie on the
        vector itself. Where the lists found hold less than ``enough`` of the ``rows``
        of all lists, the next ones are added.
        The graph is searched wider and wider until a centroid beyond the ratio is
        met. A vector that needs a large part of all centroids is compared with all.
        """
        found = [np.zeros(0, int)] * len(vectors)
        left, beam = np.arange(len(vectors)), 32
        while len(left):
            if beam * 8 < len(self.centroids):
                ids, gaps = self.search(vectors[left], beam)
            else:
                gaps = self.gaps(vectors[left])
                ids = np.argsort(gaps, 1, kind="stable")
                gaps = np.take_along_axis(gaps, ids, 1)
            near = gaps <= ratio * np.maximum(gaps[:, :1], usual) + 1e-6
            if rows is not None:
                near |= np.cumsum(rows[ids], 1) - rows[ids] < enough
            done = ~near[:, -1] | (ids.shape[1] == len(self.centroids))
            for row in np.flatnonzero(done):
                found[left[row]] = ids[row][near[row]]
            left, beam = left[~done], beam * 4
        return found

    def lists_of(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The lists that hold each vector: the nearest, and others hardly farther."""
        ids, gaps = self.search(vectors, 16)
        near = gaps[:, :COPIES] <= COPY_RATIO * gaps[:, :1] + 1e-6
        return [i[:COPIES][n] for i, n in zip(ids, near)]


def placed(vectors: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """Vectors with one more component, all as long as the longest; of a query only the direction matters."""
    vectors = vectors.astype(np.float64)
    length = np.sqrt((vectors**2).sum(1))
    if query:
        vectors, extra = vectors * (longest / length)[:, None], np.zeros(len(vectors))
    else:
        extra = np.sqrt(np.maximum(longest**2 - length**2, 0))
    return np.hstack([vectors, extra[:, None]]).astype(np.float32)


def measured_ratio(
    graph: CentroidGraph, sample: np.ndarray, longest: float, share: float, recall: float
) -> tuple[float, float]:
    """The ratio within which a query finds the lists of ``recall`` of its nearest vectors, measured on a sample.

    Also returns how far the nearest centroid usually is.

    ``share`` of the vectors are wanted, so as many are taken as the nearest of the
    sample: they are about as far away as the nearest of all vectors.
    """
    sample = sample[(sample != 0).any(1)]
    trials = sample[:: max(1, len(sample) // TRIALS)]
    wanted = min(max(1, round(share * len(sample))), len(sample) - 1)
    if wanted < 1:
        return np.inf, 0.0
    needed, closest = [], []
    for at in range(0, len(trials), 64):
        own = trials[at : at + 64]
        scores = own @ sample.T
        scores[np.arange(len(own)), np.arange(at, at + len(own)) * max(1, len(sample) // TRIALS)] = -np.inf  # itself
        nearest = np.argpartition(-scores, wanted - 1, 1)[:, :wanted]
        gaps = graph.gaps(placed(own, longest, True))
        lists = graph.lists_of(placed(sample[nearest.ravel()], longest, False))
        least = [gaps[i // wanted][own_lists].min() for i, own_lists in enumerate(lists)]
        needed.append(np.array(least))
        closest.append(gaps.min(1))
    usual = float(np.median(np.concatenate(closest)))
    against = np.repeat(np.maximum(np.concatenate(closest), max(usual, 1e-6)), wanted)
    return max(1.0, float(np.quantile(np.concatenate(needed) / against, recall))), usual


def usable(vector: str) -> Column:
    """Vectors without null or non-finite components and not all zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def with_lists(vectors: DataFrame, graph: CentroidGraph, longest: float, reach: tuple | None = None) -> DataFrame:
    """``vectors`` with the ``lists`` that hold them, or that they read as queries (within ``reach``), nearest first."""

    @F.arrow_udf("array<int>")
    def lists(column: pa.Array) -> pa.Array:
        found, every = [], matrix(column)
        for at in range(0, len(every), 512):
            own = placed(every[at : at + 512], longest, reach is not None)
            found += graph.lists_of(own) if reach is None else graph.within(own, *reach)
        return pa.array(found, pa.list_(pa.int32()))

    return vectors.withColumn("lists", lists(F.col("vector")))


def nearest(
    vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 20,
    recall: float = 0.96, list_rows: int = LIST_ROWS, part_rows: int = PART_ROWS,
) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner products that its lists hold.

    Both tables have the columns ``key`` and ``vector``. A vector never finds
    its own key, nor vectors of another length than its own; ties go to the smaller
    key. Vectors that are null, zero or hold null or non-finite components take no
    part, nor do rows with a null key; of rows that repeat a key, one result stays.
    Centroids, and how many lists to read for about ``recall`` of the neighbours,
    are found from a sample of up to ``SAMPLE_PER_LIST`` vectors for each list; all
    vectors are indexed.

    Columns: ``query_id``, ``rank`` from 1, the key, ``score`` in double precision.
    """
    shared_root(vectors.sparkSession)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))

    def clean(table: DataFrame) -> DataFrame:
        return table.where(usable(vector) & F.col(key).isNotNull()).select(
            F.col(key).alias("key"), F.col(vector).alias("vector"), F.size(vector).alias("width")
        )

    indexed, asked = clean(vectors), clean(queries)
    widths = indexed.groupBy("width").agg(F.count(F.lit(1)).alias("rows"), F.max(norm).alias("longest")).collect()
    kind = vectors.schema[key].dataType.simpleString()
    found = vectors.sparkSession.createDataFrame([], f"query_id {kind}, key {kind}, score double")
    for row in widths:  # nearly always one
        same = F.col("width") == row["width"]
        found = found.unionByName(candidates(
            indexed.where(same), asked.where(same), row["rows"], row["width"], float(row["longest"]), k, recall, list_rows, part_rows
        ))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "key"))
    once = found.groupBy("query_id", "key").agg(F.max("score").alias("score"))
    return once.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", F.col("key").alias(key), "score")


def candidates(
    indexed: DataFrame, asked: DataFrame, rows: int, width: int, longest: float, k: int, recall: float, list_rows: int, part_rows: int
) -> DataFrame:
    """Vectors of one length that may be among a query's nearest: ``query_id, key, score``."""
    lists = int(min(MOST_LISTS, max(1, -(-rows // list_rows))))
    share = min(1.0, min(lists * SAMPLE_PER_LIST, SAMPLE_NUMBERS // width) / rows)
    sample = matrix(indexed.sample(share, 7).select("vector").toArrow().column(0).combine_chunks()).astype(np.float32)
    if not len(sample):
        sample = np.zeros((1, width), np.float32)
    graph = CentroidGraph.build(balanced_centroids(placed(sample, longest, False), lists))
    ratio, usual = measured_ratio(graph, sample, longest, k / rows, recall)

    together = max(1, GROUP_NUMBERS // (list_rows * width))  # lists that are compared together
    stored = with_lists(indexed, graph, longest).checkpoint()
    postings = stored.select("key", "vector", F.explode("lists").alias("list")).withColumn("group", (F.col("list") / together).cast("int"))
    held = np.zeros(len(graph.centroids), np.int64)
    for row in postings.groupBy("list").count().collect():  # one row for each list
        held[row["list"]] = row["count"]
    reach = (ratio, usual, held, COPIES * (k + 1))  # a vector may be in several lists, and the query among them
    asking = with_lists(asked, graph, longest, reach).checkpoint()
    first = F.ceil(F.size("lists") * FIRST).cast("int")

    def read(asking: DataFrame, lists: Column, least: Column) -> DataFrame:
        """The best of some lists of each query, if they reach ``least``."""
        probes = asking.select("key", "vector", least.alias("least"), lists.alias("lists"))
        groups = F.array_distinct(F.transform("lists", lambda i: (i / together).cast("int")))
        probes = probes.withColumn("group", F.explode(groups)).withColumn(
            "lists", F.filter("lists", lambda i: (i / together).cast("int") == F.col("group"))
        )
        return compared(postings, probes, k, part_rows)

    near = read(asking, F.slice("lists", F.lit(1), first), F.lit(float("-inf"))).checkpoint()
    once = near.groupBy("query_id", "key").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "key"))
    last = once.withColumn("rank", place).where(F.col("rank") == k).select(F.col("query_id").alias("key"), F.col("score").alias("reached"))
    rest = F.slice("lists", first + 1, F.greatest(F.size("lists") - first, F.lit(0)))
    return near.unionByName(read(asking.join(last, "key", "left"), rest, F.coalesce("reached", F.lit(float("-inf")))))


def compared(postings: DataFrame, probes: DataFrame, k: int, part_rows: int) -> DataFrame:
    """For each query the ``k`` best vectors in each part of its lists that reach its ``least``."""
    kind = probes.schema["key"].dataType

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        found = ([], [], [])
        if left.num_rows and right.num_rows:
            right = right.take(pa.array(np.argsort(right.column("key").to_numpy(), kind="stable")))
            own, base = (matrix(t.column("vector").combine_chunks()) for t in (left, right))
            ids, names, least = right.column("key").to_numpy(), left.column("key").to_numpy(), left.column("least").to_numpy()
            lists = left.column("lists").combine_chunks()
            starts, readers = lists.offsets.to_numpy(), np.repeat(np.arange(len(own)), np.diff(lists.offsets.to_numpy()))
            wanted = lists.values.to_numpy()[starts[0] : starts[-1]]
            for number in np.unique(wanted):
                held, asking = np.flatnonzero(right.column("list").to_numpy() == number), readers[wanted == number]
                if not len(held):
                    continue
                there = base[held].astype(np.float64)
                for at in range(0, len(asking), 256):
                    some = asking[at : at + 256]
                    scores = own[some].astype(np.float64) @ there.T
                    scores[names[some, None] == ids[held]] = -np.inf
                    floor = least[some]
                    if len(held) > k:
                        floor = np.maximum(floor, np.partition(scores, -k, 1)[:, -k])
                    query, place = np.nonzero((scores >= floor[:, None]) & np.isfinite(scores))
                    found[0].append(some[query])
                    found[1].append(held[place])
                    found[2].append(scores[query, place])
        if not sum(map(len, found[0])):
            return pa.table([pa.array([], t) for t in (left.schema.field("key").type,) * 2 + (pa.float64(),)], ["query_id", "key", "score"])
        query, place, score = map(np.concatenate, found)
        _, same = np.unique(ids, return_inverse=True)  # a vector may be in several lists
        _, single = np.unique(query * len(ids) + same[place], return_index=True)
        query, place, score = query[single], place[single], score[single]
        order = np.lexsort((place, -score, query))  # vectors are in the order of their keys
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order = order[rank < k]
        types = (left.schema.field("key").type, right.schema.field("key").type, pa.float64())
        columns = (names[query[order]], ids[place[order]], score[order])
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["query_id", "key", "score"])

    of_postings, of_probes = parts_of(postings, part_rows), parts_of(probes, part_rows)
    held = dealt(postings, of_postings, of_probes).select(
        "key", "vector", "list", "group", F.col("other").alias("part"), F.col("part").alias("other")
    )
    group = ("group", "part", "other")
    met = dealt(probes, of_probes, of_postings).groupBy(*group).cogroup(held.groupBy(*group))
    return met.applyInArrow(best, f"query_id {kind.simpleString()}, key {kind.simpleString()}, score double")


def parts_of(table: DataFrame, part_rows: int) -> dict[int, int]:
    """Into how many parts each group of lists is split; groups are bounded in number."""
    return {r["group"]: -(-r["count"] // part_rows) for r in table.groupBy("group").count().collect()}


def dealt(table: DataFrame, own: dict[int, int], others: dict[int, int]) -> DataFrame:
    """Each row in one ``part`` of its own side and once for every part of the other (``other``)."""

    def parts(sizes: dict[int, int]) -> Column:
        split = {i: n for i, n in sizes.items() if n > 1}
        if not split:
            return F.lit(1)
        return F.coalesce(F.create_map(*[F.lit(x) for pair in split.items() for x in pair])[F.col("group")], F.lit(1))

    part = F.pmod(F.xxhash64("key"), parts(own)).cast("int")
    return table.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), parts(others) - 1)))
