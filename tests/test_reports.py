"""Charge-back, surges, tags, careers and the lifecycle audit on small tables, and their laws."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from fieldhouse.operators import careers
from fieldhouse.operators import costs as c
from fieldhouse.operators import governance as g
from fieldhouse.plans import careers as career_plans
from fieldhouse.plans import costs, governance
from fieldhouse.plans.tables import table_path
from fieldhouse.sources.billing import scan_ledger
from fieldhouse.specs import SALARIES_SCHEMA, STORAGE_OBJECTS_SCHEMA
from tests.builders import bat, batting, ledger_lines
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def spent(day, amount, service="S3", **more):
    return {"date": dt.date(2025, 1, 1) + dt.timedelta(days=day), "service": service, "amount": D(amount)} | more


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_chargeback_adds_up(spark, folder):
    statement = costs.chargeback_statement(spark, folder).persist()
    months = statement.groupBy("month").agg(F.sum("spend").alias("total"))
    assert rows(months) == rows(costs.monthly_spend(spark, folder).select("month", "total"))
    nobody = statement.where("Owner IS NULL").agg(F.sum("spend")).first()[0]
    assert nobody == costs.unattributable_spend(spark, folder).first()[0]
    assert statement.where("(Owner IS NULL) != (CostCenter IS NULL)").isEmpty()
    statement.unpersist()


def test_chargeback_of_a_month_without_total(spark):
    lines = [spent(0, "5", Owner="a\t", CostCenter="01"), spent(1, "-5", Owner=" ", CostCenter="01")]
    found = c.chargeback(scan_ledger(ledger_lines(spark, lines)))
    assert [r[1:] for r in rows(found)] == [("01", "a", 1, D(5), None), (None, None, 1, D(-5), None)]


def test_surges_count_days_without_lines(spark):
    lines = [spent(0, "28"), spent(27, "2"), spent(28, "2.142857"), spent(29, "0.3"), spent(60, "1"), spent(61, "-1"),
             spent(40, "0.01", "new"), spent(10, "99", "early"), spent(50, "7", None)]
    found = c.spend_surges(scan_ledger(ledger_lines(spark, lines)))
    # Day 28 stays just below twice its mean of 30 / 28; day 29 no longer counts the first day.
    assert sorted(((r[0] - dt.date(2025, 1, 1)).days, r[1], round(r[3], 6)) for r in rows(found)) == [
        (29, "S3", 0.147959), (40, "new", 0.0), (60, "S3", 0.0),
    ]
    exact = [spent(0, "28"), spent(28, "2"), spent(28, "2.000001", "other"), spent(0, "28", "other")]
    assert [r[1] for r in rows(c.spend_surges(scan_ledger(ledger_lines(spark, exact))))] == ["other"]
    assert rows(c.spend_surges(scan_ledger(ledger_lines(spark, [])))) == []


def test_tags_come_from_the_nearest_earlier_date(spark):
    at = dt.datetime(2025, 2, 1)
    lines = [
        spent(1, "1", resource_id="r", Owner="old ", exported_at=at),
        spent(3, "1", resource_id="r", Owner="b", exported_at=at), spent(3, "1", resource_id="r", Owner="a", exported_at=at),
        spent(3, "1", resource_id="r", Owner="0", exported_at=at - dt.timedelta(1)),
        *[spent(n, "9", resource_id="r", Owner=" ", exported_at=at) for n in (0, 2, 3, 9)],
        spent(5, "7", resource_id="NA", exported_at=at), spent(5, "7", exported_at=at), spent(5, "7", resource_id="R", exported_at=at),
    ]
    found = c.complete_tags(ledger_lines(spark, lines))
    filled = found.where("amount = 9").orderBy("date").select("Owner", "Owner_filled", "CostCenter", "CostCenter_filled")
    assert [tuple(r) for r in filled.collect()] == [(o, True, None, False) for o in ("old", "old", "a", "a")]
    assert rows(found.where("amount = 7").select("Owner", "Owner_filled")) == [(None, False)] * 3


def test_completed_tags_keep_every_line(spark, folder):
    before = spark.read.parquet(table_path(folder, "billing_lines"))
    after = costs.billing_tags_completed(spark, folder)
    stored = ["date", "service", "usage_type", "amount", "resource_id", "exported_at"]
    assert before.select(*stored).exceptAll(after.select(*stored)).isEmpty()
    assert before.count() == after.count()


def test_adjustments_add_up_to_the_deduplicated_bill(spark, folder):
    changes = costs.billing_month_adjustments(spark, folder).groupBy("month").agg(F.sum("change").alias("spend"))
    bill = costs.billing_spend_deduplicated(spark, folder).groupBy("month").agg(F.sum("spend").alias("spend"))
    assert rows(changes.where("spend != 0")) == rows(bill.where("spend != 0"))


def test_careers_and_schools_count_everything_once(spark):
    played = batting(spark, [bat("a", 2000, 1, "T", 3, 1, 1), bat("a", 2000, 2, "U", 4, 1, 2), bat("b", 2001, 1, "T", 0, 0, 0)])
    paid = spark.createDataFrame([(2000, "T", "L", "a", 5), (2009, "U", "L", "a", 6), (2000, "T", "L", "c", 9)], SALARIES_SCHEMA)
    people = spark.createDataFrame([("a", "Ann", " A")], "playerID string, nameFirst string, nameLast string")
    assert rows(careers.player_careers(played, paid, people)) == [
        ("a", "Ann", " A", 2000, 2000, 1, 2, 7, 2, 3, 0.286, 11), ("b", None, None, 2001, 2001, 1, 1, 0, 0, 0, None, None),
    ]
    attended = spark.createDataFrame(
        [("a", "x", 1998), ("a", "x", 1999), ("a", "y", 1997), ("c", "x", 1998), ("d", "z", 1998)],
        "playerID string, schoolID string, yearID int",
    )
    schools = spark.createDataFrame([("x", "X")], "schoolID string, name_full string")
    assert rows(careers.school_alumni(attended, schools, played, paid)) == [
        ("x", "X", 2, 1, 3, 20), ("y", None, 1, 1, 3, 11), ("z", None, 1, 0, 0, None),
    ]


def test_tenures_end_with_a_missing_season(spark):
    played = batting(spark, [bat("a", y, s, t, 1, 1, 1) for y, s, t in
                             [(2000, 1, "T"), (2001, 1, "T"), (2001, 2, "U"), (2001, 3, "T"), (2003, 1, "T")]])
    paid = spark.createDataFrame([(y, "T", "L", "a", 5) for y in (2000, 2001, 2002)], SALARIES_SCHEMA)
    assert rows(careers.team_tenures(played, paid)) == [
        ("a", "T", 2000, 2001, 3, 3, 3, 10), ("a", "T", 2003, 2003, 1, 1, 1, None), ("a", "U", 2001, 2001, 1, 1, 1, None),
    ]


def test_tenures_add_up_to_careers(spark, folder):
    sums = [F.sum(x).alias(x) for x in ("AB", "H", "HR")]
    tenures = career_plans.player_team_tenures(spark, folder).groupBy("playerID").agg(*sums)
    assert rows(tenures) == rows(career_plans.player_career_report(spark, folder).select("playerID", "AB", "H", "HR"))


def test_lifecycle_audit_counts_objects_once(spark, folder):
    audit = governance.storage_lifecycle_audit(spark, folder)
    listed = spark.read.parquet(table_path(folder, "storage_objects")).select("bucket", "object_key").distinct()
    assert audit.agg(F.sum("objects")).first()[0] == listed.count()


def test_lifecycle_actions(spark):
    day = dt.date(2025, 12, 31)
    listed = [(str(n), "b", created and day - dt.timedelta(created), 1, stored) for n, (created, stored) in enumerate(
        [(6, "STANDARD"), (7, "STANDARD"), (7, "DEEP_ARCHIVE"), (90, None), (None, "STANDARD"), (1, "GLACIER"), (-9, "STANDARD_IA")]
    )]
    found = g.lifecycle_audit(spark.createDataFrame(listed + listed[:2], STORAGE_OBJECTS_SCHEMA))
    assert {(r.storage_class, r.due): (r.objects, r.action) for r in found.collect()} == {
        ("STANDARD", "STANDARD"): (1, "none"), ("STANDARD", "STANDARD_IA"): (1, "transition"),
        ("DEEP_ARCHIVE", "STANDARD_IA"): (1, "none"), (None, "EXPIRED"): (1, "delete"), ("STANDARD", None): (1, None),
        ("GLACIER", "STANDARD"): (1, None), ("STANDARD_IA", "STANDARD"): (1, "none"),
    }
