"""Results do not depend on how the input is partitioned or ordered."""

import pytest
from pyspark.sql import functions as F

from fieldhouse.operators import costs as c
from fieldhouse.operators import quality as q
from fieldhouse.plans.tables import landing, ledger
from fieldhouse.specs import BATTING, SALARIES


def shuffled(df, n):
    return df.repartition(n, F.rand(seed=n)).sortWithinPartitions(F.rand(seed=n + 1))


@pytest.mark.parametrize("n", [1, 7])
def test_validation_is_partition_invariant(spark, sf0001, n):
    df = landing(spark, sf0001, "Batting")
    base = sorted(q.validate(df, BATTING).collect(), key=str)
    assert sorted(q.validate(shuffled(df, n), BATTING).collect(), key=str) == base
    assert q.quality_summary(shuffled(df, n), BATTING).first() == q.quality_summary(df, BATTING).first()


@pytest.mark.parametrize("n", [1, 5])
def test_cost_figures_are_partition_invariant(spark, sf0001, n):
    b = ledger(spark, sf0001)
    for op in (c.spend_by_service, c.monthly_spend, c.tag_coverage, c.combined_savings):
        assert sorted(op(shuffled(b, n)).collect(), key=str) == sorted(op(b).collect(), key=str)


def test_validation_is_idempotent_on_every_table(spark, sf0001):
    for spec in (BATTING, SALARIES):
        once = q.validate(landing(spark, sf0001, spec.name), spec)
        assert sorted(q.validate(once, spec).collect(), key=str) == sorted(once.collect(), key=str)


def test_dedup_is_idempotent(spark, sf0001):
    df = landing(spark, sf0001, "Batting")
    once = q.deduplicate(df, BATTING.dedup_keys)
    assert once.count() == df.select(*BATTING.dedup_keys).distinct().count()
    assert sorted(q.deduplicate(once, BATTING.dedup_keys).collect(), key=str) == sorted(once.collect(), key=str)
