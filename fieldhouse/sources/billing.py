"""The billing ledger and the object-store listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldhouse.functions.text import na_to_null
from fieldhouse.specs import BILLING_SCHEMA, STORAGE_OBJECTS_SCHEMA

# Text columns of the ledger in which missing-value tokens mean null.
LEDGER_TEXT_COLUMNS: tuple[str, ...] = (
    "service", "usage_type", "App", "Env", "Owner", "CostCenter", "resource_id",
)


def scan_ledger(lines: DataFrame) -> DataFrame:
    """The ledger as the cost analysis reads it.

    Missing-value tokens in text columns become null; every other value,
    white space and case variants included, stays as stored. ``CostCenter``
    stays text so codes keep their leading zeros. ``month`` is the first day
    of the calendar month of ``date``.
    """
    cols = [
        na_to_null(F.col(c)).alias(c) if c in LEDGER_TEXT_COLUMNS else F.col(c)
        for c in lines.columns
    ]
    return lines.select(*cols, F.trunc("date", "month").alias("month"))


def _read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A header CSV with the declared columns, in any order; columns it lacks are null."""
    reader = spark.read.option("header", True).option("enforceSchema", False)
    types = {f.name: f.dataType for f in schema.fields}
    stored = reader.csv(path).columns
    declared = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in stored])
    lines = reader.schema(declared).csv(path)
    return lines.select(*[F.col(c) if c in stored else F.lit(None).cast(t).alias(c) for c, t in types.items()])


def read_billing(spark: SparkSession, path: str, fmt: str = "parquet", app: str | None = None) -> DataFrame:
    """Reads ledger lines from ``path`` and applies :func:`scan_ledger`.

    CSV exports are read with the declared schema so that no inference pass
    is needed and cost-center codes are not turned into numbers; columns that
    an export lacks are null. With ``app`` only lines stored with that App are
    read, which lets Parquet skip row groups without any.
    """
    if fmt == "csv":
        lines = _read_csv(spark, path, BILLING_SCHEMA)
    else:
        lines = spark.read.schema(BILLING_SCHEMA).format(fmt).load(path)
    return scan_ledger(lines if app is None else lines.where(F.col("App") == app))


def read_objects(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reads an object-store listing with its declared schema."""
    if fmt == "csv":
        return _read_csv(spark, path, STORAGE_OBJECTS_SCHEMA)
    return spark.read.schema(STORAGE_OBJECTS_SCHEMA).format(fmt).load(path)
