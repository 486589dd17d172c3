"""Validation of landing tables: width, required columns, ranges, duplicates.

Rules run in a fixed order and a row is charged only to the first rule it
fails. Every rule is a plain column predicate, so one scan labels each row
with its first failed step; the counts, the clean rows and the quarantine
are all derived from that label instead of re-reading the table per rule.

Deduplication keeps one whole row per key, with null key parts equal. The
kept row is the smallest by the remaining columns, so reruns keep the same
row, and it is chosen with a grouped ``min`` that Spark pre-aggregates on
the map side: a key holding a large share of all rows is reduced before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldhouse.functions.conditions import first_match
from fieldhouse.specs import RANGE_RULES, UNPARSED, RangeRule, TableSpec

log = logging.getLogger(__name__)

NOT_NULL = "not_null"
RANGE = "range"
DUPLICATE = "duplicate"
UNPARSABLE = "unparsable"


class SchemaDriftError(ValueError):
    """A landing table is narrower than its contract allows."""


@dataclass(frozen=True)
class Step:
    """One applicable rule of a table, numbered in rule order."""

    step: int
    rule: str
    column_name: str
    passes: Column | None  # None for the duplicate step


# --- single rules -----------------------------------------------------------

def check_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row comparing the table's width with its minimum.

    Only the number of columns is checked; names and types are not, and
    extra columns pass. Row content does not matter.
    """
    spark = df.sparkSession
    n = len(df.columns)
    passed = spec.min_columns is None or n >= spec.min_columns
    schema = "table_name string, min_columns int, n_columns int, passed boolean"
    return spark.createDataFrame([(spec.name, spec.min_columns, n, passed)], schema)


def assert_schema(df: DataFrame, spec: TableSpec) -> None:
    """Raises :class:`SchemaDriftError` when ``df`` is narrower than allowed."""
    width = len([c for c in df.columns if c != UNPARSED])
    if spec.min_columns is not None and width < spec.min_columns:
        raise SchemaDriftError(
            f"{spec.name}: expected at least {spec.min_columns} columns, got {width}"
        )


def present_columns(df: DataFrame, columns) -> list[str]:
    have = set(df.columns)
    kept = [c for c in columns if c in have]
    for c in columns:
        if c not in have:
            log.warning("rule on missing column %r skipped", c)
    return kept


def drop_null_keys(df: DataFrame, columns) -> DataFrame:
    """Rows whose required columns are all non-null; absent columns skipped."""
    cond = F.lit(True)
    for c in present_columns(df, columns):
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def _inside(df: DataFrame, rule: RangeRule) -> Column:
    """'Inside the bounds' as a filter condition that scans can apply; not true for nulls.

    A text column (one bad token makes an inferred column text) is read as a
    number with ``try_cast``, so an unparsable value fails the rule instead
    of stopping the job.
    """
    c = F.col(rule.column)
    if isinstance(df.schema[rule.column].dataType, T.StringType):
        c = c.try_cast("double")
    cond = c.isNotNull()
    if rule.low is not None:
        cond = cond & (c >= rule.low)
    if rule.high is not None:
        cond = cond & (c <= rule.high)
    return cond


def _range_pass(df: DataFrame, rule: RangeRule) -> Column:
    """Null-safe :func:`_inside`, for labelling rows; a null or unparsable value fails."""
    return F.coalesce(_inside(df, rule), F.lit(False))


def filter_ranges(df: DataFrame, rules=RANGE_RULES) -> DataFrame:
    """Rows inside every inclusive bound whose column exists; nulls fail."""
    cond = F.lit(True)
    for rule in rules:
        if rule.column in df.columns:
            cond = cond & _inside(df, rule)
    return df.filter(cond)


def deduplicate(df: DataFrame, keys, order_by=None) -> DataFrame:
    """One whole row per key; null key parts compare equal.

    The row kept is the smallest by ``order_by`` (default: every non-key
    column in schema order, nulls first), so the choice is repeatable. With
    no key column present the input is returned unchanged.
    """
    keys = present_columns(df, keys)
    if not keys:
        return df
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.distinct()
    order = [c for c in order_by if c not in keys] if order_by else rest
    tail = [c for c in rest if c not in order]
    picked = F.min(F.struct(*[F.col(c) for c in order + tail])).alias("_kept")
    return (
        df.groupBy(*keys)
        .agg(picked)
        .select(*keys, "_kept.*")
        .select(*df.columns)
    )


# --- the rule chain ---------------------------------------------------------

def rule_steps(df: DataFrame, spec: TableSpec, rules=RANGE_RULES) -> list[Step]:
    """The table's applicable rules in order: parsing, not-null, ranges, duplicates.

    Parsing is a rule only if the table was read with its unparsed values.
    """
    steps: list[Step] = []
    if UNPARSED in df.columns:
        steps.append(Step(1, UNPARSABLE, "any", F.col(UNPARSED).isNull()))
    for c in present_columns(df, spec.not_null):
        steps.append(Step(len(steps) + 1, NOT_NULL, c, F.col(c).isNotNull()))
    for rule in rules:
        if rule.column in df.columns:
            steps.append(Step(len(steps) + 1, RANGE, rule.column, _range_pass(df, rule)))
    keys = present_columns(df, spec.dedup_keys)
    if keys:
        steps.append(Step(len(steps) + 1, DUPLICATE, ",".join(keys), None))
    return steps


def first_failed_step(steps: list[Step]) -> Column:
    """Number of the first row rule a row fails, or null if it passes all."""
    pairs = [(~s.passes, s.step) for s in steps if s.passes is not None]
    if not pairs:
        return F.lit(None).cast("int")
    return first_match(pairs)


def validate(df: DataFrame, spec: TableSpec, rules=RANGE_RULES) -> DataFrame:
    """The full rule chain: clean rows with the input's columns.

    Raises :class:`SchemaDriftError` before any data is read when the table
    is too narrow. A table without a contract of its own still gets the
    range rules.
    """
    assert_schema(df, spec)
    if UNPARSED in df.columns:
        df = df.filter(F.col(UNPARSED).isNull()).drop(UNPARSED)
    passing = filter_ranges(drop_null_keys(df, spec.not_null), rules)
    return deduplicate(passing, spec.dedup_keys)


def spec_for(table_name: str) -> TableSpec:
    """The contract of a landing table by name; a bare one if it has none.

    A table without a contract of its own is not width-checked, has no
    required or key columns, and still gets the shared range rules.
    """
    from fieldhouse.specs import SPECS_BY_NAME

    return SPECS_BY_NAME.get(table_name) or TableSpec(table_name, None, (), ())


def validate_table(df: DataFrame, table_name: str) -> DataFrame:
    """:func:`validate` under the contract of the landing table ``table_name``."""
    return validate(df, spec_for(table_name))


def rejected_rows(df: DataFrame, spec: TableSpec, rules=RANGE_RULES) -> DataFrame:
    """Rows failing a not-null or range rule, with the first such rule.

    Adds ``rule`` ('not_null' or 'range') and ``column_name``. Duplicates are
    not rejected here; they are resolved by deduplication.
    """
    steps = [s for s in rule_steps(df, spec, rules) if s.passes is not None]
    labeled = df.withColumn("_failed", first_failed_step(steps))
    if not steps:
        none = F.lit(None).cast("string")
        return labeled.filter(F.lit(False)).select(*df.columns, none.alias("rule"), none.alias("column_name"))
    hit = [(F.col("_failed") == s.step, s) for s in steps]
    return labeled.filter(F.col("_failed").isNotNull()).select(
        *df.columns,
        first_match([(h, s.rule) for h, s in hit]).alias("rule"),
        first_match([(h, s.column_name) for h, s in hit]).alias("column_name"),
    )


def _chain_counts(df: DataFrame, spec: TableSpec, rules=RANGE_RULES):
    """One aggregate row of per-step drop counts, and the steps themselves.

    Columns: ``rows_read``, ``passing`` (rows passing all row rules),
    ``clean`` (distinct keys among them) and ``s<n>`` for each row rule.
    """
    steps = rule_steps(df, spec, rules)
    failed = first_failed_step(steps)
    keys = present_columns(df, spec.dedup_keys)
    labeled = df.select(failed.alias("_failed"), *[F.col(k) for k in keys])
    ok = F.col("_failed").isNull()
    aggs = [F.count(F.lit(1)).alias("rows_read"), F.count_if(ok).alias("passing")]
    if keys:
        aggs.append(F.count_distinct(F.when(ok, F.struct(*keys))).alias("clean"))
    else:
        aggs.append(F.count_if(ok).alias("clean"))
    for s in steps:
        if s.passes is not None:
            aggs.append(F.count_if(F.col("_failed") == s.step).alias(f"s{s.step}"))
    return labeled.agg(*aggs), steps


def rule_metrics(df: DataFrame, spec: TableSpec, rules=RANGE_RULES) -> DataFrame:
    """Rows each rule removes, charged to the first rule a row fails.

    One row per applicable rule in order, zero counts included:
    ``table_name, step, rule, column_name, dropped``. For the duplicate step,
    ``dropped`` is the passing rows minus their distinct keys.
    """
    assert_schema(df, spec)
    counts, steps = _chain_counts(df, spec, rules)
    rows = []
    for s in steps:
        dropped = (F.col("passing") - F.col("clean") if s.passes is None
                   else F.col(f"s{s.step}"))
        rows.append(F.struct(
            F.lit(spec.name).alias("table_name"),
            F.lit(s.step).cast("int").alias("step"),
            F.lit(s.rule).alias("rule"),
            F.lit(s.column_name).alias("column_name"),
            dropped.cast("long").alias("dropped"),
        ))
    if not rows:
        schema = "table_name string, step int, rule string, column_name string, dropped bigint"
        return df.sparkSession.createDataFrame([], schema)
    return counts.select(F.inline(F.array(*rows)))


def _pass_rate(clean: Column, read: Column) -> Column:
    return F.when(read > 0, clean.cast("double") * 100.0 / read.cast("double")).otherwise(
        F.lit(0.0)
    )


def quality_summary(df: DataFrame, spec: TableSpec, rules=RANGE_RULES) -> DataFrame:
    """``table_name, rows_read, rows_clean, rows_dropped, pass_rate``.

    ``rows_clean`` is the number of distinct keys among rows passing every
    row rule, which is what :func:`validate` returns. ``pass_rate`` is a
    percentage, 0.0 for an empty table.
    """
    assert_schema(df, spec)
    counts, _ = _chain_counts(df, spec, rules)
    return counts.select(
        F.lit(spec.name).alias("table_name"),
        F.col("rows_read").cast("long").alias("rows_read"),
        F.col("clean").cast("long").alias("rows_clean"),
        (F.col("rows_read") - F.col("clean")).cast("long").alias("rows_dropped"),
        _pass_rate(F.col("clean"), F.col("rows_read")).alias("pass_rate"),
    )


def approx_quality_summary(
    df: DataFrame, spec: TableSpec, precision: int = 14, rules=RANGE_RULES
) -> DataFrame:
    """:func:`quality_summary` with the clean count estimated by HyperLogLog.

    Each task reduces its keys to one small sketch, so nothing is shuffled by
    key. With the default ``precision`` the standard error is below 1%.
    """
    assert_schema(df, spec)
    steps = rule_steps(df, spec, rules)
    ok = first_failed_step(steps).isNull()
    keys = present_columns(df, spec.dedup_keys)
    key = F.xxhash64(F.to_json(F.struct(*(keys or df.columns)), {"ignoreNullFields": "false"}))
    counts = df.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.when(ok, key), precision)), F.lit(0)).alias("clean"),
    )
    return counts.select(
        F.lit(spec.name).alias("table_name"),
        F.col("rows_read").cast("long").alias("rows_read"),
        F.col("clean").cast("long").alias("rows_clean_est"),
        _pass_rate(F.col("clean"), F.col("rows_read")).alias("pass_rate_est"),
    )


def duplicate_keys(df: DataFrame, spec: TableSpec, rules=RANGE_RULES) -> DataFrame:
    """Keys held by two or more rows that pass the not-null and range rules.

    ``n_rows`` counts those rows and ``n_distinct_rows`` the distinct whole
    rows among them (nulls equal). Two grouped aggregations, both combined
    on the map side, so a key with very many rows is never gathered whole.
    """
    steps = rule_steps(df, spec, rules)
    keys = present_columns(df, spec.dedup_keys)
    passing = df.filter(first_failed_step(steps).isNull())
    per_row = passing.groupBy(*passing.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(*keys)
        .agg(
            F.sum("_n").cast("long").alias("n_rows"),
            F.count(F.lit(1)).cast("long").alias("n_distinct_rows"),
        )
        .filter(F.col("n_rows") > 1)
    )


def orphan_keys(children, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null key has no row in ``parent``.

    ``children`` is a sequence of (label, DataFrame, column). One row per
    label: ``label, n_rows`` (rows pointing nowhere) and ``n_keys`` (distinct
    such values). Every child is grouped by key before the one anti-join
    against one scan of the parent, so each key crosses the network once
    however many rows carry it and the join never sees a hot key. Null keys
    are a not-null matter and are not counted.
    """
    keyed = None
    for label, child, column in children:
        part = child.filter(F.col(column).isNotNull()).select(
            F.lit(label).alias("label"), F.col(column).alias("_key")
        )
        keyed = part if keyed is None else keyed.unionByName(part)
    per_key = keyed.groupBy("label", "_key").agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.filter(F.col(parent_column).isNotNull()).select(
        F.col(parent_column).alias("_key")
    ).distinct()
    missing = per_key.join(parents, "_key", "left_anti")
    child_labels = [label for label, _, _ in children]
    counts = missing.groupBy("label").agg(
        F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_keys")
    )
    # Labels without any orphan still get a row of zeros.
    spark = parent.sparkSession
    every = spark.createDataFrame([(lbl,) for lbl in child_labels], "label string")
    return every.join(counts, "label", "left").select(
        "label",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.col("n_keys"), F.lit(0)).cast("long").alias("n_keys"),
    )
