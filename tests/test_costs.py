import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.errors import ArithmeticException

from fieldhouse.operators import costs as c
from fieldhouse.operators import governance as g
from fieldhouse.plans.report import cost_report
from fieldhouse.sources.billing import read_billing, scan_ledger
from fieldhouse.specs import Budget
from tests.builders import ledger_lines

# A made-up ledger with round amounts; the expected figures below are worked out by hand.
SAMPLE_CSV = """date,service,usage_type,amount,App,Env,Owner,CostCenter,resource_id,exported_at
2024-03-02,AmazonEC2,BoxUsage:r6.xlarge,300,atlas,prod,core,0042,,
2024-03-09,AmazonEC2,SpotUsage:r6.xlarge,40,atlas,dev,core,0042,,
2024-03-09,AmazonS3,TimedStorage-ByteHrs,100,atlas,prod,core,,,
2024-03-20,EC2-Other,EBS:VolumeUsage.gp2,60,atlas,prod,,0042,,
2024-04-01,AmazonEC2,BoxUsage:r6.xlarge,200,atlas,prod,core,0042,,
2024-04-03,AmazonS3,Requests-Tier2,20,atlas,dev,,0042,,
2024-04-11,AmazonRDS,InstanceUsage,30,atlas,dev,core,0042,,
"""


@pytest.fixture(scope="module")
def sample(spark):
    folder = tempfile.mkdtemp(prefix="ledger-")
    path = os.path.join(folder, "costs.csv")
    with open(path, "w") as f:
        f.write(SAMPLE_CSV)
    return read_billing(spark, path, fmt="csv").cache()


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_profile(sample):
    r = one(c.billing_profile(sample))
    assert (r.n_records, r.first_date, r.last_date) == (7, dt.date(2024, 3, 2), dt.date(2024, 4, 11))


def test_cost_center_stays_text(sample):
    assert dict(sample.dtypes)["CostCenter"] == "string"
    assert sample.filter("CostCenter = '0042'").count() == 6


def test_breakdowns(sample):
    by_service = [(r.usage_type, r.amount, r.pct_of_total) for r in c.spend_by_service(sample).collect()]
    assert by_service == [
        ("BoxUsage:r6.xlarge", D(500), 66.7), ("TimedStorage-ByteHrs", D(100), 13.3),
        ("EBS:VolumeUsage.gp2", D(60), 8.0), ("SpotUsage:r6.xlarge", D(40), 5.3),
        ("InstanceUsage", D(30), 4.0), ("Requests-Tier2", D(20), 2.7)]
    assert one(c.spend_total(sample)).total_spend == D(750)
    env = {r.Env: (r.total_spend, r.line_items, r.pct) for r in c.spend_by_env(sample).collect()}
    assert env == {"prod": (D(660), 4, 88.0), "dev": (D(90), 3, 12.0)}
    assert round(one(c.env_ratio(sample)).ratio, 1) == 7.3


def test_trend(sample):
    months = {r.month: (r.total, r.bar_length) for r in c.monthly_spend(sample).collect()}
    assert months == {dt.date(2024, 3, 1): (D(500), 25), dt.date(2024, 4, 1): (D(250), 12)}
    r = one(c.mom_change(sample))
    assert (r.delta, round(r.pct_change, 1), r.direction) == (D(-250), -50.0, "DOWN")


def test_tag_audit(sample):
    cov = {r.tag: (r.covered, r.total_rows, r.status) for r in c.tag_coverage(sample).collect()}
    assert cov == {"App": (7, 7, "OK"), "Env": (7, 7, "OK"), "Owner": (5, 7, "!!"), "CostCenter": (6, 7, "!!")}
    assert sorted((r.tag, r.item) for r in c.missing_tags(sample).collect()) == [
        ("CostCenter", "AmazonS3:TimedStorage-ByteHrs(prod)"),
        ("Owner", "AmazonS3:Requests-Tier2(dev)"), ("Owner", "EC2-Other:EBS:VolumeUsage.gp2(prod)")]
    assert one(c.unattributable_spend(sample)).unattributable == D(180)


def test_categories_and_savings(sample):
    cats = {r.category: (r.amount, r.share) for r in c.cost_categories(sample).collect()}
    assert {k: v[0] for k, v in cats.items()} == {
        "on_demand": D(500), "spot": D(40), "ebs": D(60), "s3": D(120), "compute": D(560)}
    assert round(cats["compute"][1], 1) == 74.7
    split = one(c.storage_split(sample))
    assert (split.storage, split.requests, split.s3_total) == (D(100), D(20), D(120))
    from fieldhouse.specs import IDLE, LIFECYCLE, SPOT
    assert tuple(one(c.savings(sample, SPOT)))[1:] == (D(300), D(400))
    assert tuple(one(c.savings(sample, LIFECYCLE)))[1:] == (D(48), D(60))
    assert tuple(one(c.savings(sample, IDLE)))[1:] == (D(50), D(100))
    comb = one(c.combined_savings(sample))
    assert (comb.savings_low, comb.savings_high) == (D(398), D(560))
    assert (comb.projected_low, comb.projected_high) == (D(190), D(352))
    assert (round(comb.reduction_low_pct, 1), round(comb.reduction_high_pct, 1)) == (53.1, 74.7)
    assert [r.lever for r in c.savings_projections(sample).collect()] == ["spot", "lifecycle", "idle"]


def test_service_groups(sample):
    assert [r.amount for r in c.spend_by_group(sample).collect()] == [D(500), D(120), D(60), D(40), D(30)]


def test_budget_matches_app_exactly(sample):
    assert g.budget_alerts(sample, Budget(app="Atlas")).count() == 0
    rows = g.budget_alerts(sample, Budget(app="atlas", limit=500)).collect()
    assert sorted((r.month, r.alert) for r in rows) == [(dt.date(2024, 3, 1), True), (dt.date(2024, 4, 1), False)]


def test_report_sections_agree_with_operators(sample):
    report = cost_report(sample)
    assert one(report["profile"]).n_records == 7
    assert sorted(report["spend_by_service"].collect()) == sorted(c.spend_by_service(sample).collect())
    assert sorted(report["tag_coverage"].collect()) == sorted(c.tag_coverage(sample).collect())
    assert one(report["unattributable_spend"]) == one(c.unattributable_spend(sample))
    assert sorted(report["spend_by_env"].collect()) == sorted(c.spend_by_env(sample).collect())


def _line(day, amount, **tags):
    base = {"date": day, "service": "AmazonEC2", "usage_type": "BoxUsage:m5.large",
            "amount": None if amount is None else D(amount), "App": "a", "Env": "prod",
            "Owner": "o", "CostCenter": "1"}
    base.update(tags)
    return base


def test_missing_tag_forms(spark):
    # Made-up lines with white-space-only and token-valued owners.
    day = dt.date(2025, 1, 1)
    lines = scan_ledger(ledger_lines(spark, [
        _line(day, "1", Owner="\t"), _line(day, "1", Owner=" "), _line(day, "1", Owner="NA"),
        _line(day, "1", Owner="", CostCenter=None), _line(day, "1", Owner="Ok"),
    ]))
    cov = {r.tag: r.covered for r in c.tag_coverage(lines).collect()}
    assert cov["Owner"] == 1 and cov["CostCenter"] == 4
    assert one(c.unattributable_spend(lines)).unattributable == D("4")
    assert c.missing_tags(lines).filter("item = 'AmazonEC2:BoxUsage:m5.large(prod)'").count() == 5


def test_null_env_and_no_dev(spark):
    day = dt.date(2025, 1, 1)
    lines = scan_ledger(ledger_lines(spark, [_line(day, "5", Env=None), _line(day, "3")]))
    assert [r.Env for r in c.spend_by_env(lines).collect()] == ["prod"]
    assert one(c.spend_total(lines)).total_spend == D("8")
    assert one(c.env_ratio(lines)).ratio is None


def test_months_and_shares(spark):
    jan, feb = dt.date(2025, 1, 3), dt.date(2025, 2, 3)
    assert c.mom_change(scan_ledger(ledger_lines(spark, [_line(jan, "5")]))).count() == 0
    flat = one(c.mom_change(scan_ledger(ledger_lines(spark, [_line(jan, "5"), _line(feb, "5")]))))
    assert flat.direction == "DOWN" and flat.delta == 0
    shares = scan_ledger(ledger_lines(spark, [_line(jan, "1"), _line(jan, "15", usage_type="Other")]))
    assert sorted(r.pct_of_total for r in c.spend_by_service(shares).collect()) == [6.2, 93.8]
    none = one(c.cost_categories(shares).filter("category = 'spot'"))
    assert none.amount == 0


def test_budget_threshold_is_strict(spark):
    lines = scan_ledger(ledger_lines(spark, [
        _line(dt.date(2025, 1, 2), "80.00", App="x"), _line(dt.date(2025, 2, 2), "80.01", App="x"),
    ]))
    alerts = {r.month.month: r.alert for r in g.budget_alerts(lines, Budget(app="x")).collect()}
    assert alerts == {1: False, 2: True}
    by_app = g.budget_alerts_by_app(lines).collect()
    assert len(by_app) == 2


def test_lifecycle_tier_boundaries(spark):
    as_of = dt.date(2025, 12, 31)
    rows = [(f"k{a}", "b", as_of - dt.timedelta(days=a), 10, "STANDARD") for a in (6, 7, 29, 30, 89, 90)]
    rows.append(("k-null", "b", None, 5, None))
    objs = spark.createDataFrame(rows, "object_key string, bucket string, created date, size_bytes bigint, "
                                       "storage_class string")
    tiers = {r.object_key: r.tier for r in g.lifecycle_tiers(objs, as_of).collect()}
    assert tiers == {"k6": "STANDARD", "k7": "STANDARD_IA", "k29": "STANDARD_IA", "k30": "DEEP_ARCHIVE",
                     "k89": "DEEP_ARCHIVE", "k90": "EXPIRED", "k-null": None}
    sav = {r.tier: r for r in g.tier_savings(g.lifecycle_tiers(objs, as_of)).collect()}
    assert sum(r.share_pct for r in sav.values()) == pytest.approx(100.0)
    assert sav["EXPIRED"].reduction_pct == pytest.approx(100 / 6)


def test_delivery_checks_with_missing_times(spark):
    day = dt.date(2025, 1, 1)
    lines = scan_ledger(ledger_lines(spark, [
        _line(day, "1", exported_at=None), _line(day, "1", exported_at=None),
        _line(day, "2", exported_at=dt.datetime(2025, 1, 2, 3)), _line(day, "2", exported_at=dt.datetime(2025, 3, 9)),
    ]))
    d = one(c.duplicate_lines(lines))
    assert (d.n_lines, d.n_distinct_lines, d.exact_repeats, d.redeliveries) == (4, 2, 1, 1)
    assert d.duplicate_amount == D("3")
    lag = {r.lag_bucket: r.n_lines for r in c.delivery_lag(lines).collect()}
    assert lag == {None: 2, "1-2_days": 1, "31-90_days": 1}


def test_bar_length_is_never_altered(spark):
    huge = scan_ledger(ledger_lines(spark, [_line(dt.date(2025, 1, 1), "999999999999.000000")]))
    with pytest.raises(ArithmeticException):
        c.monthly_spend(huge).collect()
    assert one(c.monthly_spend(huge, bar_unit=1000)).bar_length == 999_999_999


def test_differently_spelled_missing_values_are_different_lines(spark):
    day = dt.date(2025, 1, 1)
    lines = ledger_lines(spark, [_line(day, "5", Owner="NA"), _line(day, "5", Owner="N/A"), _line(day, "5", Owner="NA")])
    d = one(c.duplicate_lines(lines))
    assert (d.n_lines, d.n_distinct_lines, d.exact_repeats, d.redeliveries) == (3, 2, 1, 0)


def test_folded_budget_counts_every_spelling(sample):
    rows = g.budget_alerts_folded(sample, Budget(app="\u00a0At-las")).collect()
    assert sum(r.spend for r in rows) == D(750)


def test_tag_spellings_fold_together(spark):
    day = dt.date(2025, 1, 1)
    # Made-up environment spellings; tokens and blanks are missing, not spellings.
    envs = ["prod", "Prod", " prod", "\tdev", "dev", "NA", "", "test"]
    lines = scan_ledger(ledger_lines(spark, [_line(day, "2", Env=e) for e in envs]))
    got = sorted((r.normalized, r.variant, r.n_lines, r.n_variants)
                 for r in c.tag_value_variants(lines, tags=("Env",)).collect())
    assert got == [("dev", "\tdev", 1, 2), ("dev", "dev", 1, 2),
                   ("prod", " prod", 1, 3), ("prod", "Prod", 1, 3), ("prod", "prod", 1, 3)]
