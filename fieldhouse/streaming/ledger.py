"""Ledger figures kept current as billing lines arrive.

Lines land as files in a folder. Each query reads that folder as a stream,
keeps its running aggregate in Spark's state store (one row per month, per
service pair or per tag: small and bounded by the calendar and the price
list, not by the number of lines) and, after every micro-batch, replaces a
Parquet snapshot of the full current result. Late lines, even months after
their usage date, simply update the month they belong to.

Progress and state live in the checkpoint folder. After a stop or a lost
driver the query resumes from the last committed micro-batch; a batch that
was cut short is replayed and rewrites the same snapshot, so no line is lost
or counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fieldhouse.functions.rounding import ratio
from fieldhouse.functions.text import is_present
from fieldhouse.operators.costs import money_sum, share_of_total
from fieldhouse.operators.governance import threshold_value
from fieldhouse.sources.billing import scan_ledger
from fieldhouse.sources.landing import csv_stream
from fieldhouse.specs import BILLING_SCHEMA, COST_TAGS, DEFAULT_BUDGET, Budget
from fieldhouse.streaming.snapshots import latest_snapshot, write_snapshot

EVENT_SCHEMA = "month date, spend decimal(28,6), threshold decimal(38,6), batch_id int"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its progress and its outputs."""

    checkpoint: str
    output: str

    @property
    def events(self) -> str:
        return f"{self.output.rstrip('/')}_events"


def ledger_stream(
    spark: SparkSession, source: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Arriving ledger files as a stream, read as the cost analysis reads them."""
    pace = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    if fmt == "csv":
        return scan_ledger(csv_stream(spark, source, BILLING_SCHEMA, pace))
    return scan_ledger(spark.readStream.schema(BILLING_SCHEMA).options(**pace).format(fmt).load(source))


def _run(agg: DataFrame, paths: StreamPaths, on_batch, available_now: bool, trigger_seconds: int):
    writer = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(on_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def _snapshot(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch, path, batch_id)
    return write


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Running ``month, total`` over a ledger stream."""
    return lines.groupBy("month").agg(money_sum(F.col("amount")).alias("total"))


def service_totals(lines: DataFrame) -> DataFrame:
    """Running spend per (service, usage_type) over lines carrying both."""
    return (
        lines.filter(F.col("service").isNotNull() & F.col("usage_type").isNotNull())
        .groupBy("service", "usage_type")
        .agg(money_sum(F.col("amount")).alias("amount"))
    )


def tag_counts(lines: DataFrame, tags=COST_TAGS) -> DataFrame:
    """Running count of all lines and of lines carrying each tag."""
    return lines.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(is_present(F.col(t))).alias(f"c{i}") for i, t in enumerate(tags)],
    )


def budget_totals(lines: DataFrame, budget: Budget = DEFAULT_BUDGET) -> DataFrame:
    """Running monthly spend of one application tag value."""
    return lines.filter(F.col("App") == budget.app).groupBy("month").agg(
        money_sum(F.col("amount")).alias("spend")
    )


def start_monthly_spend(
    lines: DataFrame, paths: StreamPaths, available_now: bool = True, trigger_seconds: int = 60
):
    """Starts the monthly-spend query; its snapshot holds ``month, total``."""
    return _run(monthly_totals(lines), paths, _snapshot(paths.output), available_now, trigger_seconds)


def start_spend_by_service(
    lines: DataFrame, paths: StreamPaths, available_now: bool = True, trigger_seconds: int = 60
):
    """Starts the spend-by-service query; shares are taken per snapshot."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(batch.withColumn("pct_of_total", share_of_total("amount")), paths.output, batch_id)
    return _run(service_totals(lines), paths, write, available_now, trigger_seconds)


def start_tag_coverage(
    lines: DataFrame, paths: StreamPaths, tags=COST_TAGS, available_now: bool = True,
    trigger_seconds: int = 60,
):
    """Starts the tag-coverage query; the snapshot has one row per tag."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = [F.struct(F.lit(t).alias("tag"), F.col(f"c{i}").alias("covered")) for i, t in enumerate(tags)]
        per_tag = batch.select("total_rows", F.inline(F.array(*rows)))
        write_snapshot(per_tag.select(
            "tag",
            F.col("covered").cast("long").alias("covered"),
            F.col("total_rows").cast("long").alias("total_rows"),
            ratio(F.col("covered") * 100, F.col("total_rows")).alias("pct"),
            F.when(F.col("covered") == F.col("total_rows"), "OK").otherwise("!!").alias("status"),
        ), paths.output, batch_id)
    return _run(tag_counts(lines, tags), paths, write, available_now, trigger_seconds)


def start_budget_alert(
    lines: DataFrame, paths: StreamPaths, budget: Budget = DEFAULT_BUDGET,
    available_now: bool = True, trigger_seconds: int = 60,
):
    """Starts the budget query.

    Besides the current monthly snapshot, it appends an alert event the
    first time a month's spend goes above the threshold. Only micro-batches in
    which a month crosses write events, under ``batch_id=<n>``; a replayed batch
    ignores and rewrites its own earlier events, so each month alerts exactly once.
    """
    spark = lines.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        current = batch.withColumn("threshold", threshold_value(budget.limit, budget.threshold_pct)).withColumn(
            "alert", F.col("spend") > F.col("threshold")
        ).select("month", "spend", "threshold", "alert").persist()
        write_snapshot(current, paths.output, batch_id)
        earlier = read_alert_events(spark, paths).filter(F.col("batch_id") < batch_id)
        crossing = current.filter("alert").join(earlier.select("month"), "month", "left_anti")
        if not crossing.isEmpty():
            crossing.select("month", "spend", "threshold").coalesce(1).write.mode("overwrite").parquet(
                f"{paths.events}/batch_id={batch_id}"
            )
        current.unpersist()

    return _run(budget_totals(lines, budget), paths, write, available_now, trigger_seconds)


def read_snapshot(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The latest complete result a ledger query has written."""
    return latest_snapshot(spark, paths.output)


def read_alert_events(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Every alert event raised so far, with the micro-batch that raised it."""
    try:
        return spark.read.parquet(paths.events)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
    return spark.createDataFrame([], EVENT_SCHEMA)  # no month has crossed its threshold yet
