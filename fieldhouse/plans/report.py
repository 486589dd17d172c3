"""The full cost analysis run: profile, breakdowns, trend, tag audit, savings.

The ledger is scanned once into a small cube: one row per month, service,
usage type, environment and combination of present tags, holding the line
count, the count of lines with an amount, the amount and the date range.
Its size depends on the calendar, the price list and the tag values, not on
the number of lines. The cube is checkpointed to the shared folder, which
cuts the lineage back to the ledger, and every section of the report is
derived from it, so the report costs one pass over the ledger whatever the
number of sections.
"""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse.functions.rounding import ratio
from fieldhouse.functions.text import is_present
from fieldhouse.operators import costs as c
from fieldhouse.plans.tables import ledger
from fieldhouse.sources.billing import read_billing
from fieldhouse.specs import COST_TAGS
from fieldhouse.workspace import shared_root

SECTIONS = (
    "profile", "spend_by_service", "spend_by_env", "env_ratio", "monthly_spend",
    "mom_change", "tag_coverage", "missing_tags", "unattributable_spend",
    "cost_categories", "storage_split", "savings_projections", "combined_savings",
)


def _flag(tag: str) -> str:
    return f"has_{tag}"


def ledger_cube(b: DataFrame, tags=COST_TAGS) -> DataFrame:
    """The ledger grouped by every attribute the report slices on."""
    return b.groupBy(
        "month", "service", "usage_type", "Env", *[is_present(F.col(t)).alias(_flag(t)) for t in tags]
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("amount").alias("amounts"),
        c.money_sum(F.col("amount")).alias("amount"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _missing_items(cube: DataFrame, tags) -> DataFrame:
    entries = F.array(*[
        F.struct(F.lit(t).alias("tag"), F.col(_flag(t)).alias("present")) for t in tags
    ])
    return (
        cube.select(c.item_label().alias("item"), "lines", F.inline(entries))
        .filter(~F.col("present"))
        .groupBy("tag", "item")
        .agg(F.sum("lines").cast("long").alias("lines"))
    )


def _tag_coverage(cube: DataFrame, tags) -> DataFrame:
    agg = cube.agg(
        F.sum("lines").alias("total_rows"),
        *[F.sum(F.when(F.col(_flag(t)), F.col("lines")).otherwise(0)).alias(f"c{i}")
          for i, t in enumerate(tags)],
    )
    rows = [F.struct(F.lit(t).alias("tag"), F.col(f"c{i}").alias("covered")) for i, t in enumerate(tags)]
    return agg.select("total_rows", F.inline(F.array(*rows))).select(
        "tag",
        F.col("covered").cast("long").alias("covered"),
        F.col("total_rows").cast("long").alias("total_rows"),
        ratio(F.col("covered") * 100, F.col("total_rows")).alias("pct"),
        F.when(F.col("covered") == F.col("total_rows"), "OK").otherwise("!!").alias("status"),
    )


def cost_report(b: DataFrame, tags=COST_TAGS) -> dict[str, DataFrame]:
    """Every section of the cost analysis, keyed by section name."""
    shared_root(b.sparkSession)
    cube = ledger_cube(b, tags).checkpoint(eager=True)
    env = cube.filter(F.col("Env").isNotNull()).groupBy("Env").agg(
        c.money_sum(F.col("amount")).alias("total_spend"),
        F.sum("amounts").cast("long").alias("line_items"),
    )
    monthly = c.monthly_spend(cube)
    missing = F.lit(False)
    for t in ("Owner", "CostCenter"):
        missing = missing | ~F.col(_flag(t))
    return {
        "profile": cube.agg(
            F.sum("lines").cast("long").alias("n_records"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        ),
        "spend_by_service": c.spend_by_service(cube),
        "spend_by_env": env.withColumn("pct", c.share_of_total("total_spend")),
        "env_ratio": c.env_ratio(cube),
        "monthly_spend": monthly,
        "mom_change": c.month_over_month(monthly),
        "tag_coverage": _tag_coverage(cube, tags),
        "missing_tags": _missing_items(cube, tags),
        "unattributable_spend": cube.agg(c.amount_where(missing).alias("unattributable")),
        "cost_categories": c.cost_categories(cube),
        "storage_split": c.storage_split(cube),
        "savings_projections": c.savings_projections(cube),
        "combined_savings": c.combined_savings(cube),
    }


def _text(col: str) -> Column:
    return F.col(col).cast("string")


def _long(section: str, df: DataFrame, item: Column, metrics) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), _text(m).alias("value")) for m in metrics])
    return df.select(F.lit(section).alias("section"), item.alias("item"), F.inline(rows))


def report_rows(sections: dict[str, DataFrame]) -> DataFrame:
    """The report as printable rows: ``section, item, metric, value``."""
    s = sections
    none = F.lit(None).cast("string")
    parts = [
        _long("profile", s["profile"], F.lit("ledger"), ("n_records", "first_date", "last_date")),
        _long("spend_by_service", s["spend_by_service"],
              F.concat_ws(":", "service", "usage_type"), ("amount", "pct_of_total")),
        _long("spend_by_env", s["spend_by_env"], F.col("Env"), ("total_spend", "line_items", "pct")),
        _long("env_ratio", s["env_ratio"], F.lit("prod/dev"), ("ratio",)),
        _long("monthly_spend", s["monthly_spend"], _text("month"), ("total", "bar_length")),
        _long("mom_change", s["mom_change"], _text("month"), ("prev_month", "delta", "pct_change", "direction")),
        _long("tag_coverage", s["tag_coverage"], F.col("tag"), ("covered", "total_rows", "pct", "status")),
        _long("missing_tags", s["missing_tags"], F.concat_ws(" ", "tag", "item"), ("lines",)),
        _long("unattributable_spend", s["unattributable_spend"], none, ("unattributable",)),
        _long("cost_categories", s["cost_categories"], F.col("category"), ("amount", "share")),
        _long("storage_split", s["storage_split"], none, ("storage", "requests", "s3_total")),
        _long("savings_projections", s["savings_projections"], F.col("lever"),
              ("target_spend", "rate_low", "rate_high", "savings_low", "savings_high")),
        _long("combined_savings", s["combined_savings"], none,
              ("total_spend", "savings_low", "savings_high", "projected_low", "projected_high",
               "reduction_low_pct", "reduction_high_pct")),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def cost_report_table(spark: SparkSession, folder: str) -> DataFrame:
    """The full cost analysis over the folder's ledger, as printable rows."""
    return report_rows(cost_report(ledger(spark, folder)))


def main(argv=None) -> int:
    """Prints the sections of the cost analysis of one ledger, or writes them in full."""
    parser = argparse.ArgumentParser(description="Cost analysis of a billing ledger.")
    parser.add_argument("--ledger", required=True, help="ledger file or folder")
    parser.add_argument("--format", default="csv", choices=("csv", "parquet"))
    parser.add_argument("--output", help="new folder for every section in full, as Parquet")
    parser.add_argument("--rows", type=int, default=50, help="rows of a section to print")
    args, _unknown = parser.parse_known_args(argv)
    spark = SparkSession.builder.appName("fieldhouse-cost-report").getOrCreate()
    for name, frame in cost_report(read_billing(spark, args.ledger, args.format)).items():
        if args.output:
            frame.write.parquet(f"{args.output.rstrip('/')}/{name}")
        else:
            print(f"== {name} (first {args.rows} rows; --output writes all)")
            frame.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
