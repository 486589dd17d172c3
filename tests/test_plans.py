"""Plan shape: built-in expressions only, one scan per ingestion, pruned reads."""

import os
import tempfile

import pytest

from fieldhouse.operators import quality as q
from fieldhouse.plans import costs, governance, ingestion, quality
from fieldhouse.sources.landing import read_landing
from fieldhouse.specs import BATTING

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "AggregateInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingestion_scans_once(spark, sf0001):
    df = read_landing(spark, sf0001, BATTING)
    seen = []
    orig = ingestion.write_curated

    def spy(frame, path, *args, **kwargs):
        seen.append(plan_text(frame))
        return orig(frame, path, *args, **kwargs)

    ingestion.write_curated = spy
    try:
        ingestion.ingest_frame(df, BATTING, os.path.join(tempfile.mkdtemp(), "Batting"))
    finally:
        ingestion.write_curated = orig
    assert seen[0].count("FileScan parquet") == 1
    assert "CollectMetrics" in seen[0]


def test_ledger_sums_read_two_columns(spark, sf0001):
    text = plan_text(costs.monthly_spend(spark, sf0001))
    assert "ReadSchema: struct<date:date,amount:decimal(18,6)>" in text


def test_aggregates_combine_before_shuffle(spark, sf0001):
    for df in (costs.spend_by_service(spark, sf0001), quality.validate_batting(spark, sf0001),
               governance.storage_tier_savings(spark, sf0001)):
        text = df._jdf.queryExecution().sparkPlan().toString()
        assert "partial_" in text


def test_dedup_uses_aggregation_not_a_full_sort_by_row(spark, sf0001):
    df = q.deduplicate(read_landing(spark, sf0001, BATTING), BATTING.dedup_keys)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "partial_min" in text and "Window" not in text
