"""Reading the tables of one folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldhouse.sources.billing import read_billing, read_objects, scan_ledger
from fieldhouse.sources.landing import read_landing
from fieldhouse.specs import BATTING_DELIVERIES_SCHEMA, BILLING_DELIVERIES_SCHEMA, SPECS_BY_NAME


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def landing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landing table (``Batting``, ``Salaries``, ...) with its declared schema."""
    return read_landing(spark, folder, SPECS_BY_NAME[name])


def ledger(spark: SparkSession, folder: str, app: str | None = None) -> DataFrame:
    """The billing ledger (or its lines of one app), missing-value tokens nulled and months added."""
    return read_billing(spark, table_path(folder, "billing_lines"), app=app)


def objects(spark: SparkSession, folder: str) -> DataFrame:
    """The landing bucket's object listing."""
    return read_objects(spark, table_path(folder, "storage_objects"))


def charge_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries of identified charges, missing-value tokens nulled."""
    path = table_path(folder, "billing_deliveries")
    return scan_ledger(spark.read.schema(BILLING_DELIVERIES_SCHEMA).parquet(path))


def batting_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered batting lines, as text."""
    return spark.read.schema(BATTING_DELIVERIES_SCHEMA).parquet(table_path(folder, "batting_deliveries"))
