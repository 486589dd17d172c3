"""Snapshots of running results that stay readable while they are replaced.

A result is written in turn to one of two folders, so the one before stays
whole until the new one is complete, and the number of files does not grow
with the number of micro-batches. Results are small and go into one file each,
which appears at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_snapshot(result: DataFrame, path: str, batch_id: int) -> None:
    """Writes the result as of a micro-batch; a replayed batch replaces only its own."""
    numbered = result.withColumn("_batch", F.lit(batch_id).cast("long"))
    numbered.coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/turn={batch_id % 2}")


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete result under ``path``."""
    stored = spark.read.parquet(path)
    latest = stored.agg(F.max("_batch")).first()[0]
    return stored.where(F.col("_batch") == latest).drop("_batch", "turn")
