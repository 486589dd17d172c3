"""The daily ingestion job: landing tables to validated, curated Parquet.

Each table is read once. One aggregation does the whole rule chain: every
row is labelled with the first rule it fails, rows are grouped by
(dedup key, label), and each group keeps its row count and its smallest
whole row. The clean rows are the groups with no label. Spark combines the
groups on the map side, so repeated keys and floods of rejected rows with
the same key shrink before the shuffle.

The per-rule counts are observed on the grouped rows right before the
write, in the job's final stage. Spark applies the metrics of each final
task once, even when lost executors force earlier stages to rerun, so the
counts stay exact under failures. The same job writes the table.

Run as a script::

    python -m fieldhouse.plans.ingestion --landing_prefix s3a://landing \
        --curated_prefix s3a://curated --env prod
"""

from __future__ import annotations

import argparse
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fieldhouse.operators.quality import (
    present_columns,
    assert_schema,
    first_failed_step,
    rejected_rows,
    rule_steps,
    spec_for,
)
from fieldhouse.plans.quality import DQ_REJECTED_ROWS_SQL, VALIDATE_BATTING_SQL, summary_sql
from fieldhouse.sources.landing import read_landing
from fieldhouse.sources.sinks import write_curated
from fieldhouse.specs import BATTING, COLLEGEPLAYING, LANDING_TABLES, PEOPLE, SALARIES, SCHOOLS, UNPARSED, TableSpec
from fieldhouse.workspace import new_run_dir

SUMMARY_SCHEMA = (
    "table_name string, rows_read bigint, rows_clean bigint, rows_dropped bigint, "
    "pass_rate double"
)
COUNTS_SCHEMA = "table_name string, step int, rule string, column_name string, dropped bigint"


@dataclass(frozen=True)
class IngestResult:
    """What one table's ingestion observed and where it wrote."""

    table_name: str
    path: str
    rows_read: int
    rows_clean: int
    dropped_by_step: tuple[tuple[int, str, str, int], ...]

    @property
    def rows_dropped(self) -> int:
        return self.rows_read - self.rows_clean

    @property
    def pass_rate(self) -> float:
        return 100.0 * self.rows_clean / self.rows_read if self.rows_read else 0.0

    def summary_row(self):
        return (self.table_name, self.rows_read, self.rows_clean, self.rows_dropped, self.pass_rate)


def curated_path(curated_prefix: str, spec: TableSpec) -> str:
    return f"{curated_prefix.rstrip('/')}/{spec.name}"


def quarantine_path(curated_prefix: str, spec: TableSpec) -> str:
    """Rejected rows live beside the curated tables, under ``_rejected``."""
    return f"{curated_prefix.rstrip('/')}/_rejected/{spec.name}"


def ingest_frame(
    df: DataFrame, spec: TableSpec, path: str, table: str | None = None
) -> IngestResult:
    """Validates ``df`` under ``spec`` and replaces the curated table at ``path``.

    Raises :class:`~fieldhouse.operators.quality.SchemaDriftError` before
    writing anything when the table is too narrow.
    """
    assert_schema(df, spec)
    steps = rule_steps(df, spec)
    keys = present_columns(df, spec.dedup_keys)
    labeled = df.withColumn("_failed", first_failed_step(steps))
    columns = [c for c in df.columns if c != UNPARSED]
    ok = F.col("_failed").isNull()
    if keys:
        # rejected rows are only counted, so none of their content is shuffled
        rest = [c for c in columns if c not in keys]
        aggs = [F.count(F.lit(1)).alias("_n")]
        if rest:
            aggs.append(F.min(F.when(ok, F.struct(*rest))).alias("_kept"))
        grouped = labeled.groupBy(*[F.when(ok, F.col(k)).alias(k) for k in keys], "_failed").agg(*aggs)
        rows = grouped.select(*keys, "_failed", "_n", *(["_kept.*"] if rest else []))
    else:
        rows = labeled.withColumn("_n", F.lit(1))
    partitioned = bool(spec.partition_by) and spec.partition_by in df.columns
    if partitioned:
        rows = rows.hint("rebalance", spec.partition_by)

    row_steps = [s for s in steps if s.passes is not None]
    obs = Observation(f"ingest_{spec.name}_{uuid.uuid4().hex[:8]}")
    observed = rows.observe(
        obs,
        F.sum("_n").alias("rows_read"),
        F.sum(F.when(ok, F.col("_n"))).alias("passing"),
        F.count_if(ok).alias("clean"),
        *[F.sum(F.when(F.col("_failed") == s.step, F.col("_n"))).alias(f"s{s.step}")
          for s in row_steps],
    )
    clean = observed.filter(ok).select(*columns)
    write_curated(clean, path, spec.partition_by, table=table, rebalance=False)

    m = {k: (v or 0) for k, v in obs.get.items()}
    read, passing, n_clean = int(m.get("rows_read", 0)), int(m.get("passing", 0)), int(m.get("clean", 0))
    if not keys:
        n_clean = passing
    dropped = []
    for s in steps:
        n = passing - n_clean if s.passes is None else int(m.get(f"s{s.step}", 0))
        dropped.append((s.step, s.rule, s.column_name, n))
    return IngestResult(spec.name, path, read, n_clean, tuple(dropped))


def ingest_table(
    spark: SparkSession,
    spec: TableSpec | str,
    landing_prefix: str,
    curated_prefix: str,
    fmt: str = "parquet",
    table: str | None = None,
    quarantine: bool = False,
    partition_by: str | None = None,
    infer: bool = False,
    multi_line: bool = False,
) -> IngestResult:
    """Scan, validate and write one landing table.

    ``spec`` is a contract or a landing table name. ``partition_by``
    overrides the contract's partition column. With ``quarantine`` the rows
    failing a not-null or range rule are also written, with the rule they
    failed, beside the curated table. Rows with a value that does not parse as
    declared fail the first rule; their quarantined rows list these values.
    ``infer`` and ``multi_line`` are those of
    :func:`~fieldhouse.sources.landing.read_landing`.
    """
    if isinstance(spec, str):
        spec = spec_for(spec)
    if partition_by is not None:
        spec = replace(spec, partition_by=partition_by)
    df = read_landing(spark, landing_prefix, spec, fmt, infer=infer, multi_line=multi_line, keep_unparsed=True)
    result = ingest_frame(df, spec, curated_path(curated_prefix, spec), table)
    if quarantine:
        write_curated(rejected_rows(df, spec), quarantine_path(curated_prefix, spec), rebalance=False)
    return result


def ingest_all(
    spark: SparkSession,
    landing_prefix: str,
    curated_prefix: str,
    specs=LANDING_TABLES,
    fmt: str = "parquet",
    table_prefix: str | None = None,
    files_named_as_tables: bool = False,
    infer: bool = False,
    multi_line: bool = False,
) -> list[IngestResult]:
    """Ingests the tables in order, stopping at the first failure.

    Landing files are ``<prefix>/<table>.<fmt>`` with the table name in lower
    case (``batting.csv``), or as written (``Batting.csv``) with
    ``files_named_as_tables``. Tables ingested before a failure stay written;
    a rerun replaces them with the same rows.
    """
    results = []
    for spec in specs:
        if files_named_as_tables:
            spec = replace(spec, file_stem=spec.name)
        table = f"{table_prefix}{spec.stem}" if table_prefix else None
        results.append(ingest_table(
            spark, spec, landing_prefix, curated_prefix, fmt, table, infer=infer, multi_line=multi_line
        ))
    return results


def summary_frame(spark: SparkSession, results: list[IngestResult]) -> DataFrame:
    """The quality summary rows of finished ingestions, in ingestion order."""
    return spark.createDataFrame([r.summary_row() for r in results], SUMMARY_SCHEMA)


def counts_frame(spark: SparkSession, results: list[IngestResult]) -> DataFrame:
    """Per-rule drop counts of finished ingestions."""
    rows = [(r.table_name, *d) for r in results for d in r.dropped_by_step]
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


# --- jobs over a landing folder ----------------------------------------------

def _ingest_one(spark: SparkSession, landing_prefix: str, spec: TableSpec) -> DataFrame:
    curated = new_run_dir(spark, "curated")
    return summary_frame(spark, [ingest_table(spark, spec, landing_prefix, curated)])


def ingest_batting(spark: SparkSession, landing_prefix: str) -> DataFrame:
    """Ingests landing Batting into a fresh curated folder; its summary row."""
    return _ingest_one(spark, landing_prefix, BATTING)


def ingest_salaries(spark: SparkSession, landing_prefix: str) -> DataFrame:
    """Ingests landing Salaries into a fresh curated folder; its summary row."""
    return _ingest_one(spark, landing_prefix, SALARIES)


def ingest_people(spark: SparkSession, landing_prefix: str) -> DataFrame:
    """Ingests landing People into a fresh curated folder; its summary row."""
    return _ingest_one(spark, landing_prefix, PEOPLE)


def ingest_schools(spark: SparkSession, landing_prefix: str) -> DataFrame:
    """Ingests landing Schools into a fresh curated folder; its summary row."""
    return _ingest_one(spark, landing_prefix, SCHOOLS)


def ingest_collegeplaying(spark: SparkSession, landing_prefix: str) -> DataFrame:
    """Ingests landing CollegePlaying into a fresh curated folder; its summary row."""
    return _ingest_one(spark, landing_prefix, COLLEGEPLAYING)


def ingest_landing_tables(spark: SparkSession, landing_prefix: str) -> DataFrame:
    """The daily job over all five tables; one summary row per table, in order."""
    curated = new_run_dir(spark, "curated")
    return summary_frame(spark, ingest_all(spark, landing_prefix, curated))


def quarantine_batting(spark: SparkSession, landing_prefix: str) -> DataFrame:
    """Ingests Batting with its quarantine and reads the rejected rows back."""
    curated = new_run_dir(spark, "curated")
    ingest_table(spark, BATTING, landing_prefix, curated, quarantine=True)
    return spark.read.parquet(quarantine_path(curated, BATTING))


def curated_batting_by_name(
    spark: SparkSession, landing_prefix: str, table: str = "curated_batting"
) -> DataFrame:
    """Ingests Batting, registers it as ``table`` and reads it by that name."""
    curated = new_run_dir(spark, "curated")
    ingest_table(spark, BATTING, landing_prefix, curated, table=table)
    return spark.table(table).select(*BATTING.schema.fieldNames())


# --- reference SQL (DuckDB dialect, tables registered under their names) -----

INGEST_LANDING_TABLES_SQL = summary_sql(("Batting", "Salaries", "People", "Schools", "CollegePlaying"))
INGEST_BATTING_SQL = summary_sql(("Batting",))
INGEST_SALARIES_SQL = summary_sql(("Salaries",))
INGEST_PEOPLE_SQL = summary_sql(("People",))
INGEST_SCHOOLS_SQL = summary_sql(("Schools",))
INGEST_COLLEGEPLAYING_SQL = summary_sql(("CollegePlaying",))
QUARANTINE_BATTING_SQL = DQ_REJECTED_ROWS_SQL
CURATED_BATTING_BY_NAME_SQL = VALIDATE_BATTING_SQL


# --- command line ----------------------------------------------------------------

def main(argv=None) -> int:
    parser = argparse.ArgumentParser(description="Ingest the landing tables into curated Parquet.")
    parser.add_argument("--landing_prefix", required=True)
    parser.add_argument("--curated_prefix", required=True)
    parser.add_argument("--env", default="local", help="environment name, recorded only")
    parser.add_argument("--format", default="csv", choices=("csv", "parquet"))
    parser.add_argument("--table_prefix", default=None, help="register tables as <prefix><table>")
    parser.add_argument("--files_named_as_tables", action="store_true",
                        help="landing files are Batting.csv, ... rather than batting.csv, ...")
    parser.add_argument("--infer", action="store_true", help="infer CSV types instead of using the declared ones")
    parser.add_argument("--multi_line", action="store_true", help="CSV fields may hold line breaks")
    args, _unknown = parser.parse_known_args(argv)
    spark = SparkSession.builder.appName(f"fieldhouse-ingestion-{args.env}").getOrCreate()
    results = ingest_all(
        spark, args.landing_prefix, args.curated_prefix, fmt=args.format,
        table_prefix=args.table_prefix, files_named_as_tables=args.files_named_as_tables,
        infer=args.infer, multi_line=args.multi_line,
    )
    for r in results:
        print(
            f"{r.table_name}: {r.rows_clean}/{r.rows_read} rows passed "
            f"({r.pass_rate:.1f}%), {r.rows_dropped} dropped"
        )
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
