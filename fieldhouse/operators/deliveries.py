"""Records that are delivered again when they change.

A charge or a batting line may arrive several times, later deliveries replacing
earlier ones. Which delivery counts is the largest of an ordered pair (load and
line, or export time), so it depends neither on the order of arrival nor on
repeats, and Spark finds it with a grouped ``max`` that every task starts on its
own rows: a record delivered very often crosses the network once per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldhouse.operators.costs import MONEY, money_sum
from fieldhouse.operators.quality import first_failed_step, rule_steps
from fieldhouse.specs import BATTING, UNPARSED, TableSpec

LOAD, LINE = "load_id", "line_no"
LANDED = "_landed"


# --- batting lines ----------------------------------------------------------

def parse_lines(lines: DataFrame, spec: TableSpec = BATTING) -> DataFrame:
    """Delivered text as the typed columns of ``spec``.

    Empty text is null. A column declared as a number takes an optional minus
    sign and ASCII digits within its range and nothing else, no spaces either.
    ``_unparsed`` names the columns of a line that hold other text (null if none)
    and ``_landed`` keeps the line's fields as delivered.
    """
    typed, wrong = [], []
    for field in spec.schema.fields:
        text = F.when(F.col(field.name) != "", F.col(field.name))
        if isinstance(field.dataType, T.StringType):
            typed.append(text.alias(field.name))
            continue
        value = F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(field.dataType))
        typed.append(value.alias(field.name))
        wrong.append(F.when(text.isNotNull() & value.isNull(), F.lit(field.name)))
    found = F.array_compact(F.array(*wrong))
    return lines.select(
        LOAD, LINE, *typed,
        F.when(F.size(found) > 0, found).alias(UNPARSED),
        F.struct(*spec.schema.fieldNames()).alias(LANDED),
    )


def label_lines(lines: DataFrame, spec: TableSpec = BATTING) -> DataFrame:
    """:func:`parse_lines` with ``step``, the first rule a line fails (null if it passes)."""
    parsed = parse_lines(lines, spec)
    steps = [s for s in rule_steps(parsed, spec) if s.passes is not None]
    return parsed.withColumn("step", first_failed_step(steps))


def newest_lines(passing: DataFrame, spec: TableSpec = BATTING, *also: str) -> DataFrame:
    """For each key (and ``also``) the line of the latest load, and of its last line there.

    Null key parts are equal. Keeps the table's columns, the load and the line number.
    """
    keys = [*spec.dedup_keys, *also]
    rest = [c for c in [LOAD, LINE, *spec.schema.fieldNames()] if c not in keys]
    newest = F.max(F.struct(*([c for c in (LOAD, LINE) if c in rest] + [c for c in rest if c not in (LOAD, LINE)])))
    kept = passing.groupBy(*keys).agg(newest.alias("_newest")).select(*keys, "_newest.*")
    return kept.select(LOAD, LINE, *spec.schema.fieldNames())


def corrected(lines: DataFrame, spec: TableSpec = BATTING) -> DataFrame:
    """The table that results from all deliveries: the newest valid line of each key."""
    labelled = label_lines(lines, spec)
    return newest_lines(labelled.where("step IS NULL"), spec).select(*spec.schema.fieldNames())


def version_history(lines: DataFrame, spec: TableSpec = BATTING) -> DataFrame:
    """Every version that a key had, with the loads between which it was current.

    A load's last valid line of a key is its version; one that changes nothing
    continues the version before it. ``to_load`` is null for the current one. The
    rows with ``from_load <= L`` and ``to_load`` null or above ``L`` are the table
    as it was after load ``L``.
    """
    columns = spec.schema.fieldNames()
    per_load = newest_lines(label_lines(lines, spec).where("step IS NULL"), spec, LOAD)
    loads = Window.partitionBy(*spec.dedup_keys).orderBy(LOAD)
    now = F.struct(*[c for c in columns if c not in spec.dedup_keys])
    before = per_load.withColumn("_before", F.lag(now).over(loads))
    changed = before.where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(now))
    return changed.select(*columns, F.col(LOAD).alias("from_load"), F.lead(LOAD).over(loads).alias("to_load"))


# --- charges ----------------------------------------------------------------

def latest_charges(deliveries: DataFrame, *also: Column) -> DataFrame:
    """Each charge (``line_id``) once, with the values of its latest delivery.

    With ``also``, the latest delivery within each value of those columns.
    """
    values = F.struct("exported_at", "date", "service", "amount")
    latest = deliveries.groupBy("line_id", *also).agg(F.max(values).alias("_latest"))
    return latest.select(*[c for c in latest.columns if c != "_latest"], "_latest.*")


def deduplicated_spend(deliveries: DataFrame) -> DataFrame:
    """Charges and spend per month and service, every charge counted once.

    A month's rows, the one without a service included, add up to its whole spend.
    """
    return latest_charges(deliveries).groupBy(F.trunc("date", "month").alias("month"), "service").agg(
        F.count(F.lit(1)).cast("long").alias("charges"), money_sum(F.col("amount")).alias("spend")
    )


def month_adjustments(deliveries: DataFrame) -> DataFrame:
    """How much each posting month changed the bill of each usage month.

    A charge enters the bill of its month when first delivered; a later delivery
    takes the old amount out of the old month and puts the new one into the new.
    Only a charge's last delivery in each posting month matters, so that is all
    that is kept before charges are compared with themselves.
    """
    posted = F.trunc(F.to_utc_timestamp("exported_at", F.current_timezone()), "month").alias("posted_month")
    states = latest_charges(deliveries, posted).select(
        "line_id", "posted_month", F.trunc("date", "month").alias("month"),
        F.coalesce("amount", F.lit(0)).cast(MONEY).alias("amount"),
    )
    state = F.struct("month", "amount")
    before = states.withColumn("_before", F.lag(state).over(Window.partitionBy("line_id").orderBy("posted_month")))
    moves = before.select("posted_month", F.inline(F.array_compact(F.array(
        state,
        F.when(F.col("_before").isNotNull(), F.struct(
            F.col("_before.month").alias("month"), (-F.col("_before.amount")).cast(MONEY).alias("amount")
        )),
    ))))
    changes = moves.groupBy("month", "posted_month").agg(money_sum(F.col("amount")).alias("change")).where("change != 0")
    so_far = F.sum("change").over(Window.partitionBy("month").orderBy("posted_month"))
    return changes.select("month", "posted_month", "change", so_far.cast(MONEY).alias("spend_after"))
