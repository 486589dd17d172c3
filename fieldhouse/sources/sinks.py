"""Curated Parquet tables: whole-table replacement, optionally partitioned."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldhouse.sources.catalog import register_table


def write_curated(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    table: str | None = None,
    rebalance: bool = True,
) -> None:
    """Replaces the Parquet table at ``path`` with the rows of ``df``.

    Overwrite is pinned to static mode, so every old file and partition goes,
    not just the partitions this load rewrites; a rerun leaves the same rows.
    When ``partition_by`` names a column of ``df`` the table is partitioned by
    it, otherwise it is written unpartitioned. A ``rebalance`` on the
    partition column gives each partition a few evenly sized files, and lets
    adaptive execution split a partition that holds a large share of rows.
    With ``table`` the folder is also registered under that name.
    """
    partitioned = bool(partition_by) and partition_by in df.columns
    if partitioned and rebalance:
        df = df.hint("rebalance", partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partitioned:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    if table:
        register_table(df.sparkSession, table, path, partitioned)
