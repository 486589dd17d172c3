"""Hard negatives: rows nearly as close to an anchor as its positives, but of another label.

Vectors are split into two halves and each half gets its own codebook, so that a
few centroids per half form many cells. A centroid and the radius of its vectors
bound the score of every vector in a cell from above. For each anchor a heap walks
the cells in falling order of that bound and stops as soon as no later cell can
change what was found, so results are exact however well the vectors cluster.

Every task indexes the vectors it reads, a bounded number at a time, and carries
an anchor's best scores on to the next ones. Vectors are never shuffled; a task
returns a handful of rows for each anchor. Anchors are handed to the tasks in
blocks of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldhouse.workspace import new_run_dir

BLOCK_NUMBERS = 1 << 22  # components of the anchors or vectors held at a time
CELL_ROWS = 128
SAMPLE = 4096  # vectors from which a codebook is found


def codebook(half: np.ndarray, size: int, turns: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``size`` centroids of the half vectors, the centroid of each, and the radius around each centroid."""
    sample = half[:: max(1, len(half) // SAMPLE)]
    centroids = sample[np.linspace(0, len(sample) - 1, size).astype(int)]

    def nearest(rows: np.ndarray) -> np.ndarray:
        return ((centroids**2).sum(1) - 2 * rows @ centroids.T).argmin(1)

    for _ in range(turns):
        codes = nearest(sample)
        used = np.unique(codes)
        centroids = np.array([sample[codes == code].mean(0) for code in used])
    codes = nearest(half)
    radii = np.zeros(len(centroids))
    np.maximum.at(radii, codes, np.sqrt(((half - centroids[codes]) ** 2).sum(1)))
    return centroids, codes, radii


class Cells:
    """Integer vectors of one length, ordered by the cells of two half-space codebooks."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.middle = (vectors.shape[1] + 1) // 2
        size = max(1, min(int((len(ids) / CELL_ROWS) ** 0.5), len(ids)))
        floats = vectors.astype(float)
        self.books = [codebook(half, size) for half in (floats[:, : self.middle], floats[:, self.middle :])]
        cells = self.books[0][1] * len(self.books[1][0]) + self.books[1][1]
        order = np.argsort(cells, kind="stable")
        self.bounds = np.searchsorted(cells[order], np.arange(len(self.books[0][0]) * len(self.books[1][0]) + 1))
        self.ids, self.labels, self.floats = ids[order], labels[order], floats[order]
        self.whole = vectors[order]
        self.largest = np.abs(floats).max(initial=0)

    def falling(self, anchor: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Each cell's rows with a bound that none of their scores exceeds, the highest bound first."""
        limits = []
        for half, (centroids, _, radii) in zip((anchor[: self.middle], anchor[self.middle :]), self.books):
            length = np.sqrt((half**2).sum())
            slack = 1e-9 * length * (np.sqrt((centroids**2).sum(1)) + radii) + 1e-6  # for rounding
            limits.append(centroids @ half + length * radii + slack)
        first, second = (np.argsort(-limit, kind="stable") for limit in limits)
        top, low = limits[0][first], limits[1][second]
        heap = [(-(top[0] + low[0]), 0, 0)]
        while heap:
            bound, one, other = heapq.heappop(heap)
            if other + 1 < len(second):
                heapq.heappush(heap, (-(top[one] + low[other + 1]), one, other + 1))
            if other == 0 and one + 1 < len(first):
                heapq.heappush(heap, (-(top[one + 1] + low[0]), one + 1, 0))
            cell = first[one] * len(second) + second[other]
            if self.bounds[cell] < self.bounds[cell + 1]:
                yield -bound, slice(self.bounds[cell], self.bounds[cell + 1])

    def scores(self, rows: slice, anchor: np.ndarray) -> np.ndarray:
        """Exact inner products; as floating-point numbers while these hold every integer that can occur."""
        if self.largest * np.abs(anchor).max(initial=0) * len(anchor) < 2**52:
            return self.floats[rows] @ anchor.astype(float)
        return self.whole[rows].astype(object) @ anchor.astype(object)


@dataclass
class Best:
    """The best ``size`` rows with scores from ``least`` to ``most``, ties to the smaller id."""

    size: int
    least: float = -np.inf
    most: float = np.inf
    best: list[tuple[Any, Any]] = field(default_factory=list)  # (-score, id), best first

    @property
    def needed(self) -> float:
        """The least score that can still change the window."""
        return -self.best[-1][0] if len(self.best) == self.size else self.least

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = np.flatnonzero((scores >= self.needed) & (scores <= self.most))
        if len(fits) > self.size:  # only ties with the last place matter beyond it
            fits = fits[scores[fits] >= np.partition(scores[fits], -self.size)[-self.size]]
        if len(fits):
            self.best = heapq.nsmallest(self.size, [*self.best, *zip((-scores[fits]).tolist(), ids[fits].tolist())])


@dataclass
class Anchor:
    """An anchor and the windows it fills: one of its own label, or one of other labels per positive."""

    id: Any
    label: Any
    vector: np.ndarray
    same_label: bool
    windows: dict[Any, Best]

    def search(self, cells: Cells) -> None:
        exact = self.vector.astype(float)
        for bound, rows in cells.falling(exact):
            needed = min(window.needed for window in self.windows.values())
            if bound < needed:  # every window is certain
                return
            scores = cells.scores(rows, self.vector)
            near = np.flatnonzero(scores >= needed)
            if len(near):
                labels, ids = cells.labels[rows][near], cells.ids[rows][near]
                near = near[(labels == self.label) == self.same_label]
                ids = cells.ids[rows][near]
                other = ids != self.id
                for window in self.windows.values():
                    window.offer(scores[near][other], ids[other])


def by_width(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of the rows, those of each vector length together."""
    widths = rows.column("width").to_numpy()
    for width in np.unique(widths):
        same = rows.filter(pa.array(widths == width)).combine_chunks()
        vectors = pa.concat_arrays([chunk.flatten() for chunk in same.column("vector").chunks])
        yield same.column("id").to_numpy(), same.column("label").to_numpy(), vectors.to_numpy().reshape(-1, width)


def searched(rows: DataFrame, anchors: list[Anchor]) -> DataFrame:
    """What each task finds for the windows of ``anchors``: ``anchor_id, positive_id, id, score``."""
    kind = rows.schema["id"].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def index(waiting: list[pa.RecordBatch]) -> None:
            for ids, labels, vectors in by_width(pa.Table.from_batches(waiting)):
                cells = Cells(ids, labels, vectors)
                for anchor in anchors:
                    if len(anchor.vector) == vectors.shape[1]:
                        anchor.search(cells)

        waiting, held, ids = [], 0, None
        for batch in batches:
            waiting.append(batch)
            ids = batch.schema.field("id").type
            held += len(batch.column("vector").flatten())
            if held >= BLOCK_NUMBERS:
                index(waiting)
                waiting, held = [], 0
        if waiting:
            index(waiting)
        found = [(a.id, positive, i, -s) for a in anchors for positive, w in a.windows.items() for s, i in w.best]
        if found:
            names, types = ["anchor_id", "positive_id", "id", "score"], [ids, ids, ids, pa.int64()]
            columns = [[int(x) for x in c] if t == pa.int64() else c for c, t in zip(zip(*found), types)]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    return rows.mapInArrow(work, f"anchor_id {kind}, positive_id {kind}, id {kind}, score bigint")


def best_of(found: DataFrame, most: int, *groups: str) -> DataFrame:
    """The ``most`` best rows of each group over all tasks, with their ``rank``."""
    place = F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, key: str = "vec_id", label: str = "label", vector: str = "vector",
    positives: int = 5, negatives: int = 5, least_pct: int = 80,
) -> DataFrame:
    """For each anchor and positive the closest rows of other labels that are not closer than the positive.

    Both tables have ``key``, ``label`` and a ``vector`` of integers; closeness is
    the inner product, exact, with ties to the smaller key. An anchor's positives
    are the closest ``positives`` other rows of its label. Their negatives have at
    least ``least_pct`` percent of the positive's score and at most all of it.

    Rows with a null key, label, vector or component take no part, nor do pairs of
    vectors of different lengths. Repeated anchors count once; other rows that
    repeat a key are rows of their own. Other columns are left out.

    Columns: ``anchor_id, positive_id, rank`` (from 1)``, negative_id,
    positive_score, negative_score``.
    """
    spark = vectors.sparkSession

    def clean(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<bigint>").alias("vector"))
        complete = ~F.exists("vector", lambda x: x.isNull()) & (F.size("vector") > 0)
        return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & complete).withColumn("width", F.size("vector"))

    rows, asked = clean(vectors), clean(anchors)
    folder = new_run_dir(spark, "negatives")
    kind = rows.schema["id"].dataType.simpleString()
    blocks = int(asked.agg(F.ceil(F.sum("width") / BLOCK_NUMBERS)).first()[0] or 0)
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).dropDuplicates(["id"]).toArrow()
        queries = [
            Anchor(i, own_label, numbers, True, {i: Best(positives)})
            for ids, labels, numbered in by_width(own) for i, own_label, numbers in zip(ids.tolist(), labels.tolist(), numbered)
        ]
        near: dict[Any, list[tuple[Any, int]]] = {}
        for row in best_of(searched(rows, queries), positives, "anchor_id").collect():  # a few for each anchor of the block
            near.setdefault(row["anchor_id"], []).append((row["id"], row["score"]))
        for query in queries:
            # An integer score s is in the window if least_pct * positive <= 100 * s <= 100 * positive.
            query.same_label = False
            query.windows = {i: Best(negatives, -(-least_pct * s // 100), s) for i, s in near.get(query.id, []) if s >= 0}
        scores = spark.createDataFrame(
            [(a, i, s) for a, found in near.items() for i, s in found], f"anchor_id {kind}, positive_id {kind}, positive_score bigint"
        )
        found = best_of(searched(rows, [q for q in queries if q.windows]), negatives, "anchor_id", "positive_id")
        found.join(scores, ["anchor_id", "positive_id"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.parquet(f"{folder}/block={block}")
    columns = f"anchor_id {kind}, positive_id {kind}, rank int, negative_id {kind}, positive_score bigint, negative_score bigint"
    if not blocks:
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(*[f"{folder}/block={block}" for block in range(blocks)])
