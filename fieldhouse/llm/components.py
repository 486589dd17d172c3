"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldhouse.workspace import shared_root

BUSY_SHARE = 1000  # a class is busy if it holds at least this fraction of the rows


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each linked node with the smallest node of its component (``node``, ``root``).

    Every round first ties a node's larger neighbours to its smallest one, then
    does the same among the smaller ones, until each component is a star. The
    number of rounds grows with the logarithm of the longest chain, and hubs
    are reduced to their smallest neighbour before anything is shuffled. Each
    round is written to the checkpoint folder.
    """
    shared_root(links.sparkSession)
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root")
    edges = edges.distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        larger = larger.where("node != root").distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        tied = larger.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = tied.union(least.select("node", "least")).where("node != root").distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now


def with_classes(rows: DataFrame, classes: DataFrame, name: str, size: str) -> DataFrame:
    """Each row with the columns of its class: ``name`` tells it, ``size`` counts its rows.

    A class may hold any share of the rows. The busiest ones, of which there are
    ``BUSY_SHARE`` at most, are broadcast, so that their rows stay where they are and
    don't meet in one task; the others are joined.
    """
    classes = classes.checkpoint()
    total = classes.agg(F.sum(size)).first()[0] or 0
    busy = F.broadcast(classes.where(F.col(size) * BUSY_SHARE >= total))
    others = rows.join(busy.select(name), name, "left_anti").join(classes, name)
    return rows.join(busy, name).unionByName(others)
