"""Cost analytics over a billing ledger of any size.

Every function takes the ledger as read by
:func:`fieldhouse.sources.billing.scan_ledger` (missing-value tokens already
null, ``month`` added) and returns a lazy DataFrame. Totals are grouped or
global aggregates that Spark combines on the map side, so only a handful of
partial sums per task cross the network. Shares of a total are taken with a
window over the *aggregated* rows, never over raw lines. Sums of money stay
``DECIMAL`` so they do not depend on partition order, and an empty sum is 0.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldhouse.functions.conditions import first_match
from fieldhouse.functions.rounding import ratio, round_ratio
from fieldhouse.functions.text import is_present, na_to_null, or_nan, visible_text
from fieldhouse.specs import COST_TAGS, SAVINGS_LEVERS, SavingsLever

MONEY = "decimal(28,6)"
SAVED = "decimal(38,8)"


def money_sum(c: Column) -> Column:
    """Sum of an amount expression, 0 (not null) when nothing is summed."""
    return F.coalesce(F.sum(c), F.lit(0).cast(MONEY)).cast(MONEY)


def amount_where(cond: Column) -> Column:
    """Sum of ``amount`` over lines meeting ``cond`` (a null ``cond`` is false)."""
    return money_sum(F.when(F.coalesce(cond, F.lit(False)), F.col("amount")))


def has_service() -> Column:
    """Lines that carry both a service and a usage type."""
    return F.col("service").isNotNull() & F.col("usage_type").isNotNull()


def is_on_demand(usage_prefix: str = "BoxUsage") -> Column:
    """On-demand compute: usage type starts with ``BoxUsage`` (case-sensitive)."""
    return F.col("usage_type").startswith(usage_prefix)


def is_spot(usage_prefix: str = "SpotUsage") -> Column:
    return F.col("usage_type").startswith(usage_prefix)


def is_service(name: str) -> Column:
    return F.col("service") == name


def share_of_total(amount: str, places: int = 1) -> Column:
    """``100 * amount / total`` rounded half to even; total over all rows."""
    total = F.sum(F.col(amount)).over(Window.partitionBy())
    return round_ratio(F.col(amount) * 100, total, places, half_even=True)


# --- profile and breakdowns -------------------------------------------------

def billing_profile(b: DataFrame) -> DataFrame:
    """``n_records, first_date, last_date`` over every line."""
    return b.agg(
        F.count(F.lit(1)).cast("long").alias("n_records"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def spend_by_service(b: DataFrame) -> DataFrame:
    """Spend per (service, usage_type) and its share, largest first.

    Lines without a service or usage type are left out, also from the total.
    Shares are rounded half to even at one place from the exact ratio.
    """
    agg = b.filter(has_service()).groupBy("service", "usage_type").agg(
        money_sum(F.col("amount")).alias("amount")
    )
    return agg.withColumn("pct_of_total", share_of_total("amount")).orderBy(
        F.col("amount").desc()
    )


def spend_total(b: DataFrame) -> DataFrame:
    """``total_spend`` over lines with a service and a usage type."""
    return b.agg(amount_where(has_service()).alias("total_spend"))


def spend_by_env(b: DataFrame) -> DataFrame:
    """Per ``Env`` value: ``total_spend``, ``line_items`` and ``pct``.

    Env values compare exactly; lines without Env are left out, also from the
    total. ``line_items`` counts lines with an amount.
    """
    agg = b.filter(F.col("Env").isNotNull()).groupBy("Env").agg(
        money_sum(F.col("amount")).alias("total_spend"),
        F.count("amount").cast("long").alias("line_items"),
    )
    return agg.withColumn("pct", share_of_total("total_spend"))


def env_ratio(b: DataFrame, numerator: str = "prod", denominator: str = "dev") -> DataFrame:
    """Spend of one environment over another, unrounded.

    Null when either environment has no line or the denominator spend is 0.
    """
    num, den = F.col("Env") == numerator, F.col("Env") == denominator
    agg = b.agg(
        amount_where(num).alias("num"),
        amount_where(den).alias("den"),
        F.count_if(F.coalesce(num, F.lit(False))).alias("num_lines"),
        F.count_if(F.coalesce(den, F.lit(False))).alias("den_lines"),
    )
    return agg.select(
        F.when((F.col("num_lines") > 0) & (F.col("den_lines") > 0), ratio(F.col("num"), F.col("den")))
        .alias("ratio")
    )


def monthly_spend(b: DataFrame, bar_unit: int = 20) -> DataFrame:
    """Per calendar month: ``total`` and a text-bar length of one per ``bar_unit``.

    Every line counts; months without lines are absent. The bar length is
    the total divided by ``bar_unit``, truncated and never below zero. A length
    beyond the range of INT raises an error; choose a coarser ``bar_unit`` then.
    """
    agg = b.groupBy("month").agg(money_sum(F.col("amount")).alias("total"))
    units = F.greatest(F.floor(F.col("total") / F.lit(bar_unit)), F.lit(0))
    return agg.withColumn("bar_length", units.cast("int"))


def month_over_month(monthly: DataFrame) -> DataFrame:
    """Change against the previous observed month, from :func:`monthly_spend`.

    One row per month after the earliest. Gaps are skipped, not filled.
    ``direction`` is 'UP' for a rise and 'DOWN' otherwise. The window runs
    over the monthly totals, one row per month, never over ledger lines.
    """
    w = Window.orderBy("month")
    prev = monthly.select(
        "month", "total",
        F.lag("month").over(w).alias("prev_month"),
        F.lag("total").over(w).alias("prev_total"),
    ).filter(F.col("prev_month").isNotNull())
    delta = (F.col("total") - F.col("prev_total")).cast("decimal(29,6)")
    return prev.select(
        "month", "prev_month",
        delta.alias("delta"),
        ratio(delta * 100, F.col("prev_total")).alias("pct_change"),
        F.when(delta > 0, F.lit("UP")).otherwise(F.lit("DOWN")).alias("direction"),
    )


def mom_change(b: DataFrame) -> DataFrame:
    """Month-over-month change of ledger spend."""
    return month_over_month(monthly_spend(b))


# --- tag audit --------------------------------------------------------------

def tag_coverage(b: DataFrame, tags=COST_TAGS) -> DataFrame:
    """Per tag: lines where it is present, all lines, percentage and status."""
    agg = b.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(is_present(F.col(t))).alias(f"c{i}") for i, t in enumerate(tags)],
    )
    rows = [
        F.struct(F.lit(t).alias("tag"), F.col(f"c{i}").alias("covered"))
        for i, t in enumerate(tags)
    ]
    per_tag = agg.select(F.col("total_rows"), F.inline(F.array(*rows)))
    return per_tag.select(
        "tag",
        F.col("covered").cast("long").alias("covered"),
        F.col("total_rows").cast("long").alias("total_rows"),
        ratio(F.col("covered") * 100, F.col("total_rows")).alias("pct"),
        F.when(F.col("covered") == F.col("total_rows"), F.lit("OK")).otherwise(F.lit("!!")).alias(
            "status"
        ),
    )


def item_label() -> Column:
    """``service:usage_type(Env)``, a missing part printed as ``nan``."""
    return F.concat(
        or_nan(F.col("service")), F.lit(":"), or_nan(F.col("usage_type")),
        F.lit("("), or_nan(F.col("Env")), F.lit(")"),
    )


def missing_tags(b: DataFrame, tags=COST_TAGS) -> DataFrame:
    """One row per tag and line lacking it: ``tag, item``.

    A narrow transformation: each line expands to the tags it lacks, with
    no shuffle. A line lacking two tags appears under both.
    """
    entries = F.array(*[
        F.struct(F.lit(t).alias("tag"), is_present(F.col(t)).alias("present")) for t in tags
    ])
    return (
        b.select(item_label().alias("item"), F.inline(entries))
        .filter(~F.col("present"))
        .select("tag", "item")
    )


def unattributable_spend(b: DataFrame, tags=("Owner", "CostCenter")) -> DataFrame:
    """Spend on lines missing any of ``tags``, each line counted once."""
    missing = F.lit(False)
    for t in tags:
        missing = missing | ~is_present(F.col(t))
    return b.agg(amount_where(missing).alias("unattributable"))


# --- categories and savings -------------------------------------------------

def _category_sums(b: DataFrame) -> DataFrame:
    """One row: on-demand, spot, EBS, S3 and service-line total spend.

    Categories may overlap, so each is its own conditional sum; all of them
    come from one scan.
    """
    return b.agg(
        amount_where(is_on_demand()).alias("on_demand"),
        amount_where(is_spot()).alias("spot"),
        amount_where(is_service("EC2-Other")).alias("ebs"),
        amount_where(is_service("AmazonS3")).alias("s3"),
        amount_where(has_service()).alias("total"),
    )


def cost_categories(b: DataFrame) -> DataFrame:
    """``category, amount, share`` for on_demand, spot, ebs, s3 and compute.

    Compute is on-demand plus EBS (spot excluded). Shares are of the
    service-line total, unrounded.
    """
    sums = _category_sums(b)
    cats = [
        ("on_demand", F.col("on_demand")),
        ("spot", F.col("spot")),
        ("ebs", F.col("ebs")),
        ("s3", F.col("s3")),
        ("compute", F.col("on_demand") + F.col("ebs")),
    ]
    rows = [F.struct(F.lit(n).alias("category"), c.cast(MONEY).alias("amount")) for n, c in cats]
    return sums.select(F.col("total"), F.inline(F.array(*rows))).select(
        "category", "amount", ratio(F.col("amount") * 100, F.col("total")).alias("share")
    )


def storage_split(b: DataFrame) -> DataFrame:
    """Storage spend (any service), S3 request spend and the S3 total.

    Usage patterns match in any case; a null usage type matches none.
    """
    usage = F.lower(F.col("usage_type"))
    s3 = is_service("AmazonS3")
    return b.agg(
        amount_where(usage.contains("storage")).alias("storage"),
        amount_where(s3 & usage.contains("requests")).alias("requests"),
        amount_where(s3).alias("s3_total"),
    )


def _lever_target(lever: SavingsLever) -> Column:
    if lever.target == "on_demand":
        return amount_where(is_on_demand())
    if lever.target == "s3":
        return amount_where(is_service("AmazonS3"))
    raise ValueError(f"unknown savings target {lever.target!r}")


def _rate(r: Decimal) -> Column:
    return F.lit(r).cast("decimal(3,2)")


def savings(b: DataFrame, lever: SavingsLever) -> DataFrame:
    """``target_spend, savings_low, savings_high`` for one savings lever."""
    target = b.agg(_lever_target(lever).alias("target_spend"))
    return target.select(
        "target_spend",
        (F.col("target_spend") * _rate(lever.rate_low)).cast(SAVED).alias("savings_low"),
        (F.col("target_spend") * _rate(lever.rate_high)).cast(SAVED).alias("savings_high"),
    )


def savings_projections(b: DataFrame, levers=SAVINGS_LEVERS) -> DataFrame:
    """One row per lever: target, rates and savings range, from one scan."""
    targets = b.agg(*[_lever_target(lv).alias(f"t{i}") for i, lv in enumerate(levers)])
    rows = [
        F.struct(
            F.lit(lv.name).alias("lever"),
            F.col(f"t{i}").alias("target_spend"),
            _rate(lv.rate_low).alias("rate_low"),
            _rate(lv.rate_high).alias("rate_high"),
            (F.col(f"t{i}") * _rate(lv.rate_low)).cast(SAVED).alias("savings_low"),
            (F.col(f"t{i}") * _rate(lv.rate_high)).cast(SAVED).alias("savings_high"),
        )
        for i, lv in enumerate(levers)
    ]
    return targets.select(F.inline(F.array(*rows)))


def combined_savings(b: DataFrame, levers=SAVINGS_LEVERS) -> DataFrame:
    """The levers added up, with projected spend and overall reduction.

    Levers that share a base are simply added, as the estimates are, so the
    high case of spot plus idle removes all on-demand spend.
    """
    targets = b.agg(
        amount_where(has_service()).alias("total_spend"),
        *[_lever_target(lv).alias(f"t{i}") for i, lv in enumerate(levers)],
    )
    low = sum((F.col(f"t{i}") * _rate(lv.rate_low) for i, lv in enumerate(levers)), F.lit(0))
    high = sum((F.col(f"t{i}") * _rate(lv.rate_high) for i, lv in enumerate(levers)), F.lit(0))
    step = targets.select(
        "total_spend", low.cast(SAVED).alias("savings_low"), high.cast(SAVED).alias("savings_high")
    )
    return step.select(
        "total_spend", "savings_low", "savings_high",
        (F.col("total_spend") - F.col("savings_high")).cast(SAVED).alias("projected_low"),
        (F.col("total_spend") - F.col("savings_low")).cast(SAVED).alias("projected_high"),
        ratio(F.col("savings_low") * 100, F.col("total_spend")).alias("reduction_low_pct"),
        ratio(F.col("savings_high") * 100, F.col("total_spend")).alias("reduction_high_pct"),
    )


def spend_by_group(b: DataFrame, split_service: str = "AmazonEC2") -> DataFrame:
    """One row per service, except ``split_service`` stays split by usage type.

    Other services get a null usage type. Shares as in :func:`spend_by_service`.
    """
    usage = F.when(F.col("service") == split_service, F.col("usage_type")).alias("usage_type")
    agg = b.filter(has_service()).groupBy(F.col("service"), usage).agg(
        money_sum(F.col("amount")).alias("amount")
    )
    return agg.withColumn("pct_of_total", share_of_total("amount")).orderBy(
        F.col("amount").desc()
    )


# --- delivery checks ------------------------------------------------------------

def duplicate_lines(lines: DataFrame, arrival: str = "exported_at") -> DataFrame:
    """Per month: lines delivered more than once, and the spend they repeat.

    Lines are compared as stored, on every column but the delivery time, by a
    128-bit digest; only the digest, month, amount and delivery time are
    shuffled. Within a group
    of equal lines, ``exact_repeats`` are copies with the same delivery time
    and ``redeliveries`` are later deliveries of the same line;
    ``duplicate_amount`` is the amount of every copy after the first.
    """
    content = F.struct(*[c for c in lines.columns if c != arrival])
    narrow = lines.select(
        F.trunc("date", "month").alias("month"), "amount", F.col(arrival).alias("_arrival"),
        F.unhex(F.md5(F.to_json(content, {"ignoreNullFields": "false"}))).alias("_line"),
    )
    deliveries = narrow.groupBy("month", "amount", "_line", "_arrival").agg(F.count(F.lit(1)).alias("_n"))
    groups = deliveries.groupBy("month", "amount", "_line").agg(
        F.sum("_n").alias("_copies"), F.count(F.lit(1)).alias("_arrivals")
    )
    return groups.groupBy("month").agg(
        F.sum("_copies").cast("long").alias("n_lines"),
        F.count(F.lit(1)).cast("long").alias("n_distinct_lines"),
        F.sum(F.col("_copies") - F.col("_arrivals")).cast("long").alias("exact_repeats"),
        F.sum(F.col("_arrivals") - 1).cast("long").alias("redeliveries"),
        F.coalesce(
            F.sum(F.col("amount") * (F.col("_copies") - 1)), F.lit(0)
        ).cast("decimal(38,6)").alias("duplicate_amount"),
    )


# Delivery-lag buckets in whole days after the usage date: (name, first, last).
LAG_BUCKETS: tuple[tuple[str, int | None, int | None], ...] = (
    ("same_day", None, 0),
    ("1-2_days", 1, 2),
    ("3-7_days", 3, 7),
    ("8-30_days", 8, 30),
    ("31-90_days", 31, 90),
    ("over_90_days", 91, None),
)


def lag_days(arrival: str = "exported_at") -> Column:
    """Whole days from the usage date to delivery, independent of time zone."""
    return F.floor(
        (F.unix_seconds(F.col(arrival)) - F.unix_date(F.col("date")).cast("long") * 86400) / 86400
    ).cast("int")


def delivery_lag(lines: DataFrame, buckets=LAG_BUCKETS, arrival: str = "exported_at") -> DataFrame:
    """How late lines arrive: lines and spend per lag bucket, with shares.

    ``cumulative_pct`` tells how much of the ledger has arrived by the end of
    each bucket, which is how far back a streaming total must stay open.
    """
    lag = lag_days(arrival)
    label = first_match(
        [(lag.isNull(), F.lit(None).cast("string"))]
        + [(F.lit(True) if last is None else lag <= last, name) for name, _, last in buckets]
    )
    agg = lines.groupBy(label.alias("lag_bucket")).agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        money_sum(F.col("amount")).alias("amount"),
    )
    hit = [(F.col("lag_bucket") == name, i, first, last) for i, (name, first, last) in enumerate(buckets)]
    order = first_match([(h, i) for h, i, _, _ in hit])
    bounds_lo = first_match([(h, F.lit(first).cast("int")) for h, _, first, _ in hit])
    bounds_hi = first_match([(h, F.lit(last).cast("int")) for h, _, _, last in hit])
    everything = Window.partitionBy()
    running = Window.orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    return agg.select(
        "lag_bucket", bounds_lo.alias("min_days"), bounds_hi.alias("max_days"), "n_lines", "amount",
        ratio(F.col("n_lines") * 100, F.sum("n_lines").over(everything)).alias("pct_lines"),
        order.alias("_order"),
    ).withColumn(
        "cumulative_pct", ratio(F.sum("n_lines").over(running) * 100, F.sum("n_lines").over(everything))
    ).drop("_order")


def normalized_tag(c: Column) -> Column:
    """A tag value folded for comparison: lower case, without white space,
    hyphens or underscores. Missing values stay null."""
    folded = F.lower(F.regexp_replace(c, r"(?U)[\s_-]+", ""))
    return F.when(is_present(c), folded)


def tag_value_variants(b: DataFrame, tags=COST_TAGS) -> DataFrame:
    """Tag values that are spelled more than one way.

    One row per tag, folded value and stored spelling, for folded values
    that have two or more spellings: ``tag, normalized, variant, n_lines,
    amount, n_variants``. An exact-match filter such as a budget on one
    spelling misses the lines under the others. Lines are expanded to their
    tags and summed per stored value first; folding and the presence test
    then run once per distinct value, and the window over spellings grows
    with the number of distinct tag values, not with lines.
    """
    entries = F.array(*[F.struct(F.lit(t).alias("tag"), F.col(t).alias("variant")) for t in tags])
    per_value = (
        b.select("amount", F.inline(entries))
        .groupBy("tag", "variant")
        .agg(F.count(F.lit(1)).cast("long").alias("n_lines"), money_sum(F.col("amount")).alias("amount"))
    )
    per_variant = per_value.withColumn("normalized", normalized_tag(F.col("variant"))).filter(
        F.col("normalized").isNotNull()
    )
    spellings = Window.partitionBy("tag", "normalized")
    return (
        per_variant.withColumn("n_variants", F.count(F.lit(1)).over(spellings).cast("int"))
        .filter(F.col("n_variants") > 1)
        .select("tag", "normalized", "variant", "n_lines", "amount", "n_variants")
    )


# --- charge-back ------------------------------------------------------------

def chargeback(b: DataFrame, center: str = "CostCenter", owner: str = "Owner") -> DataFrame:
    """Spend per month, cost center and owner, and its share of the month.

    Lines missing either tag can't be charged to anyone; a month's such lines
    share one row with both tags null, so the rows add up to the month's spend.
    Tag values lose surrounding white space only. ``pct_of_month`` is null when
    the month's total is 0.
    """
    chargeable = is_present(F.col(center)) & is_present(F.col(owner))
    rows = b.groupBy(
        "month", *[F.when(chargeable, visible_text(F.col(t))).alias(t) for t in (center, owner)]
    ).agg(F.count(F.lit(1)).cast("long").alias("lines"), money_sum(F.col("amount")).alias("spend"))
    total = F.sum("spend").over(Window.partitionBy("month"))
    return rows.withColumn("pct_of_month", ratio(F.col("spend") * 100, total))


def complete_tags(b: DataFrame, tags=("Owner", "CostCenter"), resource: str = "resource_id") -> DataFrame:
    """Every line with its missing ``tags`` taken from other lines of the same resource.

    A missing tag takes the value in force on the line's date: that of the latest
    date up to it on which a line of the resource carries the tag, else of the
    earliest later one. Of a date's lines the last exported decides, then the
    value first in order. Present values lose surrounding white space only.
    ``<tag>_filled`` tells where a value was taken over.

    Values are first reduced to one for each resource and date. Only lines that
    lack a tag and name a resource are joined with them; all others stay where
    they are, so neither a busy resource nor the lines without one meet in a task.
    """
    own = [visible_text(F.col(t)) for t in tags]
    named = na_to_null(F.col(resource)).isNotNull()
    lacking = named & F.exists(F.array(*own), lambda value: value.isNull())
    # The latest export comes first, so a plain min finds the value and tasks start it on their own lines.
    export = F.coalesce(-F.unix_micros("exported_at"), F.lit(2**63 - 1)).alias("export")
    best = [
        F.min(F.when(value.isNotNull(), F.struct(export, value.alias("value")))).alias(t)
        for t, value in zip(tags, own)
    ]
    known = b.where(named).groupBy(resource, "date").agg(*best)
    dates = Window.partitionBy(resource).orderBy("date")
    until = dates.rowsBetween(Window.unboundedPreceding, 0)
    after = dates.rowsBetween(1, Window.unboundedFollowing)
    in_force = known.select(F.col(resource), "date", *[
        F.coalesce(F.last(f"{t}.value", True).over(until), F.first(f"{t}.value", True).over(after)).alias(f"_{t}") for t in tags
    ])

    def lines(rows: DataFrame, taken: list[Column]) -> DataFrame:
        kept = [c for c in b.columns if c not in tags]
        return rows.select(
            *kept,
            *[F.coalesce(value, other).alias(t) for t, value, other in zip(tags, own, taken)],
            *[(value.isNull() & other.isNotNull()).alias(f"{t}_filled") for t, value, other in zip(tags, own, taken)],
        )

    joined = b.where(lacking).join(in_force, [resource, "date"], "left")
    return lines(b.where(~lacking), [F.lit(None).cast("string")] * len(tags)).unionByName(
        lines(joined, [F.col(f"_{t}") for t in tags])
    )


# --- surges -----------------------------------------------------------------

def spend_surges(b: DataFrame, days: int = 28, factor: int = 2) -> DataFrame:
    """Days on which a service cost over ``factor`` times its mean of the ``days`` before.

    Days without lines count as 0 in the mean but need no row: the window spans
    calendar days and the sum is divided by their number. Dates with a shorter
    ledger before them are left out; a service that is new to an older ledger has
    a mean of 0 and is reported. Compared exactly, in decimals.
    """
    daily = b.groupBy("service", "date").agg(money_sum(F.col("amount")).alias("spend"))
    first = b.agg(F.min("date").alias("first")).select(F.date_add("first", days)).scalar()
    earlier = Window.partitionBy("service").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    before = F.coalesce(F.sum("spend").over(earlier), F.lit(0)).cast("decimal(34,6)")
    surges = daily.where(F.col("service").isNotNull()).withColumn("_before", before).where(
        (F.col("spend") > 0) & (F.col("spend") * days > F.col("_before") * factor) & (F.col("date") >= first)
    )
    return surges.select("date", "service", "spend", (F.col("_before").cast("double") / days).alias("baseline"))
