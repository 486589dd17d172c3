"""Named curated tables in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def quote_name(name: str) -> str:
    """Back-quotes each part of a possibly qualified table name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def register_table(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> None:
    """Points the catalog table ``name`` at the Parquet folder ``path``.

    The table is external: replacing its registration never deletes files.
    An existing registration under ``name`` is replaced only if it is itself
    external; a managed table of that name is left alone and an error
    raised, since dropping it would delete its data. Partitions of a
    partitioned folder are discovered after registration.
    """
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind not in ("EXTERNAL", "TEMPORARY"):
            raise ValueError(f"{name} is a {kind.lower()} table; not replacing it")
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(name)


def read_curated(spark: SparkSession, name: str) -> DataFrame:
    """Reads a curated table by its registered name."""
    return spark.table(name)
