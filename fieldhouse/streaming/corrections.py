"""A curated table kept current from deliveries that correct earlier ones.

Batting lines arrive as text, in any order and some of them again. Every
micro-batch is parsed, judged by the table's rules and reduced to the newest
valid line of each key, which is all that is added to the table. Reading the
table takes the newest line of each key once more, so a line that arrives late,
twice or in a replayed micro-batch changes nothing, and no state but the
stream's own progress has to be kept or restored. Every ``fold_every``
micro-batches the table is folded into one line per key, which bounds what a
reader merges.

Rejected lines are kept with their original text, the rule they fail and the
offending column. Counts per rule must not grow when lines are repeated, so each
micro-batch notes the numbers of its lines as bitmaps, one bit for a line; united
over all micro-batches they count every line once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fieldhouse.operators.deliveries import LANDED, LINE, LOAD, label_lines, newest_lines
from fieldhouse.operators.quality import DUPLICATE, UNPARSABLE, rule_steps
from fieldhouse.specs import BATTING, UNPARSED, TableSpec


@dataclass(frozen=True)
class CorrectionPaths:
    """Where the stream keeps its progress and its tables."""

    checkpoint: str
    output: str

    def of(self, table: str) -> str:
        return f"{self.output.rstrip('/')}/{table}"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows under ``path``; none before the first were written."""
    try:
        return spark.read.schema(f"{schema}, batch bigint").parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
    return spark.createDataFrame([], f"{schema}, batch bigint")


def _line_schema(spec: TableSpec) -> str:
    return f"{LOAD} bigint, {LINE} bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spec.schema.fields)


def _newest(spark: SparkSession, paths: CorrectionPaths, spec: TableSpec) -> DataFrame:
    """The newest line of each key among the last fold and what came after it."""
    folded = _stored(spark, paths.of("folds"), "complete boolean").agg(F.max("batch")).first()[0]
    lines = _stored(spark, paths.of("lines"), _line_schema(spec))
    if folded is not None:
        base = spark.read.schema(_line_schema(spec)).parquet(f"{paths.of('folded')}/batch={folded}")
        lines = lines.where(F.col("batch") > folded).drop("batch").unionByName(base)
    return newest_lines(lines, spec)


def read_corrected(spark: SparkSession, paths: CorrectionPaths, spec: TableSpec = BATTING) -> DataFrame:
    """The curated table: one row per key, from its newest valid delivery."""
    return _newest(spark, paths, spec).select(*spec.schema.fieldNames())


def read_rejected(spark: SparkSession, paths: CorrectionPaths, spec: TableSpec = BATTING) -> DataFrame:
    """Every rejected line once: its text as delivered, the failed rule and the column.

    Lines whose text did not parse have the rule ``unparsable``.
    """
    text = ", ".join(f"{c} string" for c in spec.schema.fieldNames())
    schema = f"{LOAD} bigint, {LINE} bigint, {text}, rule string, column_name string"
    return _stored(spark, paths.of("rejected"), schema).drop("batch").dropDuplicates([LOAD, LINE])


def correction_counts(spark: SparkSession, paths: CorrectionPaths, spec: TableSpec = BATTING) -> DataFrame:
    """Lines dropped by each rule so far: ``step, rule, column_name, dropped``.

    A line is charged to the first rule it fails and counts once however often it
    was delivered. ``duplicate`` are the valid lines that a newer one replaced.
    """
    noted = _stored(spark, paths.of("tallies"), f"{LOAD} bigint, step int, bucket bigint, lines binary")
    united = noted.groupBy(LOAD, "step", "bucket").agg(F.bitmap_or_agg("lines").alias("lines"))
    counts = united.groupBy("step").agg(F.sum(F.bitmap_count("lines")).alias("dropped"))
    steps = _steps(spark, spec)
    current = read_corrected(spark, paths, spec).agg((-F.count(F.lit(1))).alias("dropped"))
    last = F.lit(steps[-1].step).cast("int")
    dropped = counts.select(F.coalesce("step", last).alias("step"), "dropped").unionByName(
        current.select(last.alias("step"), "dropped")
    )
    labels = spark.createDataFrame(
        [(s.step, s.rule, s.column_name) for s in steps], "step int, rule string, column_name string"
    )
    return (
        labels.join(dropped, "step", "left").groupBy("step", "rule", "column_name")
        .agg(F.coalesce(F.sum("dropped"), F.lit(0)).cast("long").alias("dropped")).orderBy("step")
    )


def _steps(spark: SparkSession, spec: TableSpec):
    """The rules of delivered lines in order: parsing, the table's own, duplicates."""
    empty = spark.createDataFrame([], f"{_line_schema(spec)}, {UNPARSED} array<string>")
    steps = rule_steps(empty, spec)
    assert steps[-1].rule == DUPLICATE
    return steps


def start_corrections(
    lines: DataFrame, paths: CorrectionPaths, spec: TableSpec = BATTING, fold_every: int = 50,
    available_now: bool = True, trigger_seconds: int = 60,
):
    """Starts keeping the curated table current; returns the query.

    ``lines`` is a stream with ``load_id``, ``line_no`` and the table's columns as
    text. A micro-batch that is replayed after a stop replaces its own files.
    """
    spark = lines.sparkSession
    steps = {s.step: s for s in _steps(spark, spec)}
    columns = spec.schema.fieldNames()
    labels = F.create_map(*[x for n, s in steps.items() for x in (F.lit(n), F.struct(
        F.lit(s.rule).alias("rule"), F.lit(s.column_name).alias("column_name")
    ))])

    def put(rows: DataFrame, table: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{paths.of(table)}/batch={batch_id}")

    def absorb(batch: DataFrame, batch_id: int) -> None:
        labelled = label_lines(batch, spec).persist()
        put(newest_lines(labelled.where("step IS NULL"), spec), "lines", batch_id)
        failed = labelled.where("step IS NOT NULL").withColumn("_label", labels[F.col("step")])
        put(failed.select(
            LOAD, LINE, *[F.col(f"{LANDED}.{c}").alias(c) for c in columns], "_label.rule",
            F.when(F.col("_label.rule") == UNPARSABLE, F.col(UNPARSED)[0]).otherwise(F.col("_label.column_name")).alias("column_name"),
        ), "rejected", batch_id)
        put(labelled.groupBy(LOAD, "step", F.bitmap_bucket_number(LINE).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(LINE)).alias("lines")
        ), "tallies", batch_id)
        labelled.unpersist()
        if (batch_id + 1) % fold_every == 0:
            fold(batch_id)

    def fold(batch_id: int) -> None:
        done = _stored(spark, paths.of("folds"), "complete boolean").where(F.col("batch") == batch_id)
        if done.isEmpty():  # a finished fold is being read and stays as it is
            put(_newest(spark, paths, spec), "folded", batch_id)
            put(spark.range(1).select(F.lit(True).alias("complete")).coalesce(1), "folds", batch_id)

    writer = lines.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(absorb)
    when = {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds} seconds"}
    return writer.trigger(**when).start()
