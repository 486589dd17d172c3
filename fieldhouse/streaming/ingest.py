"""Continuous ingestion of Batting files arriving in a landing folder.

Two streaming queries read the same folder, each with its own checkpoint:

* the curated writer drops rows that fail a not-null or range rule and keeps
  the first row of each key (playerID, yearID, stint; null parts equal)
  across the whole stream, in Spark's deduplication state (salted, see
  :func:`dedup_stream`), appending new keys to a Parquet table through the
  file sink, whose commit log makes every micro-batch land exactly once;
* the rule counter keeps a running count of rows per first failed rule.

Duplicate rows are the passing rows minus the rows written. Both queries
resume from their checkpoints after a stop without losing or repeating a
row. The deduplication state holds one entry per distinct key; on large
streams choose the RocksDB state store so it lives on local disk instead of
the executor heap.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse.operators.quality import DUPLICATE, present_columns, first_failed_step, rule_steps
from fieldhouse.sources.landing import csv_stream
from fieldhouse.specs import BATTING, TableSpec
from fieldhouse.streaming.snapshots import latest_snapshot, write_snapshot

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class IngestStreamPaths:
    """Checkpoints and outputs of a streaming ingestion."""

    curated: str
    curated_checkpoint: str
    counts: str
    counts_checkpoint: str


def landing_stream(
    spark: SparkSession, source: str, spec: TableSpec = BATTING, fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Files arriving in ``source`` as a stream, read with the table's schema."""
    pace = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    if fmt == "csv":
        return csv_stream(spark, source, spec.schema, pace)
    return spark.readStream.schema(spec.schema).options(**pace).format(fmt).load(source)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keeps streaming state in RocksDB; set before a query first starts."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def dedup_stream(rows: DataFrame, keys, salt_buckets: int = 16) -> DataFrame:
    """The first row of each key across the whole stream, skew-safe.

    A plain streaming deduplication sends every row of a key to one task, so
    a key holding a large share of a micro-batch overloads that task. Here a
    first stage deduplicates on (key, hash of the whole row modulo
    ``salt_buckets``): identical rows collapse at once and the distinct rows
    of a hot key spread over up to ``salt_buckets`` tasks. The second stage
    deduplicates on the key alone and so sees at most ``salt_buckets`` rows
    per key over the whole stream. Both stages keep their state in the
    checkpoint.
    """
    keys = list(keys)
    if salt_buckets <= 1:
        return rows.dropDuplicates(keys)
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(salt_buckets)))
    return salted.dropDuplicates(keys + ["_salt"]).dropDuplicates(keys).drop("_salt")


def start_ingest(
    rows: DataFrame, spec: TableSpec, paths: IngestStreamPaths, available_now: bool = True,
    trigger_seconds: int = 60, partition_by: str | None = None, salt_buckets: int = 16,
):
    """Starts the curated writer and the rule counter; returns both queries.

    The stream appends unpartitioned files by default: a micro-batch is
    small, and splitting each one by season would write a file per season
    per task per batch. Pass ``partition_by`` to partition anyway; the
    daily batch ingestion rewrites the partitioned table in any case. State,
    one entry per key ever seen, is kept in RocksDB rather than executor heap.
    """
    use_rocksdb_state(rows.sparkSession)
    steps = rule_steps(rows, spec)
    keys = present_columns(rows, spec.dedup_keys)
    labeled = rows.withColumn("_failed", first_failed_step(steps))

    clean = labeled.filter(F.col("_failed").isNull()).drop("_failed")
    if keys:
        clean = dedup_stream(clean, keys, salt_buckets)
    writer = (
        clean.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", paths.curated_checkpoint)
        .option("path", paths.curated)
    )
    if partition_by and partition_by in rows.columns:
        writer = writer.partitionBy(partition_by)

    names = {s.step: (s.rule, s.column_name) for s in steps if s.rule != DUPLICATE}
    label_rule = F.lit("passed")
    label_col = F.lit(None).cast("string")
    for step, (rule, column) in names.items():
        label_rule = F.when(F.col("_failed") == step, F.lit(rule)).otherwise(label_rule)
        label_col = F.when(F.col("_failed") == step, F.lit(column)).otherwise(label_col)
    counts = labeled.groupBy("_failed").agg(F.count(F.lit(1)).alias("rows"))

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch.select(
            F.col("_failed").alias("step"),
            label_rule.alias("rule"),
            label_col.alias("column_name"),
            F.col("rows").cast("long").alias("rows"),
        ), paths.counts, batch_id)

    counter = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", paths.counts_checkpoint)
        .foreachBatch(write_counts)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
        counter = counter.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
        counter = counter.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start(), counter.start()


def read_curated_stream_output(spark: SparkSession, paths: IngestStreamPaths, spec: TableSpec = BATTING) -> DataFrame:
    """The rows the curated writer has committed, in the table's column order."""
    return spark.read.schema(spec.schema).parquet(paths.curated).select(*spec.schema.fieldNames())


def rule_counts(spark: SparkSession, paths: IngestStreamPaths, spec: TableSpec = BATTING) -> DataFrame:
    """Rows dropped per rule so far: ``step, rule, column_name, dropped``.

    Every rule of the table is listed, zero counts included. The duplicate
    count is the passing rows minus the rows written, so it is exact when
    both queries have caught up with the same files (as after an
    ``availableNow`` run of both).
    """
    steps = rule_steps(spark.createDataFrame([], spec.schema), spec)
    labels = spark.createDataFrame(
        [(s.step, s.rule, s.column_name) for s in steps], "step int, rule string, column_name string"
    )
    counts = latest_snapshot(spark, paths.counts)
    failed = counts.filter(F.col("step").isNotNull()).select(
        F.col("step").cast("int").alias("step"), F.col("rows").alias("d")
    )
    dup_step = next((s.step for s in steps if s.rule == DUPLICATE), None)
    dropped = failed
    if dup_step is not None:
        passing = counts.filter(F.col("step").isNull()).select(F.col("rows").alias("d"))
        written = read_curated_stream_output(spark, paths, spec).select(F.lit(-1).cast("long").alias("d"))
        dups = passing.unionByName(written).agg(F.sum("d").alias("d")).select(
            F.lit(dup_step).cast("int").alias("step"), "d"
        )
        dropped = failed.unionByName(dups)
    return labels.join(dropped, "step", "left").select(
        "step", "rule", "column_name", F.coalesce(F.col("d"), F.lit(0)).cast("long").alias("dropped")
    ).orderBy("step")
