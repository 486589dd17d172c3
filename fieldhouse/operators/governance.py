"""Declared cost-governance rules evaluated as queries.

A monthly budget on an application tag, and the landing bucket's lifecycle
rule (objects move to cheaper storage classes as they age, then expire).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldhouse.functions.conditions import first_match
from fieldhouse.functions.rounding import ratio
from fieldhouse.operators.costs import money_sum, normalized_tag
from fieldhouse.specs import DEFAULT_BUDGET, LIFECYCLE_TIERS, Budget

THRESHOLD = "decimal(38,6)"


def threshold_value(limit: Decimal, threshold_pct: Decimal) -> Column:
    """The alert level: ``limit * threshold_pct / 100``."""
    return F.lit(Decimal(limit) * Decimal(threshold_pct) / Decimal(100)).cast(THRESHOLD)


def _alerts(grouped, limit, threshold_pct) -> DataFrame:
    agg = grouped.agg(money_sum(F.col("amount")).alias("spend"))
    return agg.withColumn("threshold", threshold_value(limit, threshold_pct)).withColumn(
        "alert", F.col("spend") > F.col("threshold")
    )


def budget_alerts(b: DataFrame, budget: Budget = DEFAULT_BUDGET) -> DataFrame:
    """Per month with a line of ``budget.app``: spend, threshold and alert.

    The app tag is matched exactly (case, spaces and hyphens matter). The
    alert fires when spend is strictly above the threshold.
    """
    lines = b.filter(F.col("App") == budget.app)
    return _alerts(lines.groupBy("month"), budget.limit, budget.threshold_pct).select(
        "month", "spend", "threshold", "alert"
    )


def budget_alerts_folded(b: DataFrame, budget: Budget = DEFAULT_BUDGET) -> DataFrame:
    """:func:`budget_alerts` with App spellings folded together.

    Lines count when their App equals ``budget.app`` after both are folded
    (lower case, no white space, hyphens or underscores), so 'DataPlatform',
    'data-platform' and ' Data-Platform' all fall under one budget.
    """
    lines = b.filter(normalized_tag(F.col("App")) == normalized_tag(F.lit(budget.app)))
    return _alerts(lines.groupBy("month"), budget.limit, budget.threshold_pct).select(
        "month", "spend", "threshold", "alert"
    )


def budget_alerts_by_app(
    b: DataFrame, limit: Decimal = DEFAULT_BUDGET.limit,
    threshold_pct: Decimal = DEFAULT_BUDGET.threshold_pct,
) -> DataFrame:
    """The monthly budget check for every App value at once, one shared limit."""
    lines = b.filter(F.col("App").isNotNull())
    return _alerts(lines.groupBy("App", "month"), limit, threshold_pct).select(
        "App", "month", "spend", "threshold", "alert"
    )


def lifecycle_tiers(
    objects: DataFrame, as_of: dt.date | str = dt.date(2025, 12, 31), tiers=LIFECYCLE_TIERS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Each listing row with its age in days at ``as_of`` and its tier.

    The first tier whose age limit the object is under wins; the last tier
    has no limit. A null creation date gives a null age and tier. The stored
    storage class is ignored. ``keep`` names further columns to pass on.
    """
    age = F.datediff(F.lit(as_of).cast("date"), F.col("created"))
    tier = first_match([
        (F.lit(True) if t.max_age_days is None else F.col("age_days") < t.max_age_days, t.name)
        for t in tiers
    ])
    return objects.withColumn("age_days", age.cast("int")).select(
        "object_key", "bucket", "created", "size_bytes", "age_days",
        F.when(F.col("age_days").isNotNull(), tier).alias("tier"), *keep,
    )


def tier_savings(tiered: DataFrame, tiers=LIFECYCLE_TIERS) -> DataFrame:
    """Per tier present: objects, bytes, share of bytes and cost reduction.

    ``reduction_pct`` is the tier's share times its discount; their sum is
    the weighted reduction of storage cost. The share is taken with a
    window over the few tier rows, after aggregation.
    """
    discount = first_match([(F.col("tier") == t.name, t.discount_pct) for t in tiers])
    agg = tiered.filter(F.col("tier").isNotNull()).groupBy("tier").agg(
        F.count(F.lit(1)).cast("long").alias("objects"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("bytes"),
    )
    share = ratio(F.col("bytes").cast("double") * 100, F.sum("bytes").over(Window.partitionBy()))
    return agg.select(
        "tier", "objects", "bytes", share.alias("share_pct"),
        discount.cast("int").alias("discount_pct"),
    ).withColumn("reduction_pct", F.col("share_pct") * F.col("discount_pct") / 100.0)


def lifecycle_audit(
    objects: DataFrame, as_of: dt.date | str = dt.date(2025, 12, 31), tiers=LIFECYCLE_TIERS
) -> DataFrame:
    """Stored objects per bucket, storage class and the class due at their age.

    ``action`` is what the lifecycle rule still has to do: ``delete`` for expired
    objects, ``transition`` for those in a class before the one due, else
    ``none``; null when the age or the stored class is unknown. An object listed
    several times counts once.
    """
    once = objects.select("bucket", "object_key", "created", "size_bytes", "storage_class").dropDuplicates(
        ["bucket", "object_key"]
    )
    tiered = lifecycle_tiers(once, as_of, tiers, keep=("storage_class",))
    place = {t.name: i for i, t in enumerate(tiers)}
    *stored, expired = tiers

    def rank(column: str) -> Column:
        return first_match([(F.col(column) == t.name, place[t.name]) for t in stored])

    grouped = tiered.groupBy("bucket", "storage_class", F.col("tier").alias("due")).agg(
        F.count(F.lit(1)).cast("long").alias("objects"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("bytes"),
    )
    action = (
        F.when(F.col("due") == expired.name, "delete")
        .when(rank("due") > rank("storage_class"), "transition")
        .when(rank("due") <= rank("storage_class"), "none")
    )
    return grouped.withColumn("action", action)
