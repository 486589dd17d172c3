import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldhouse.functions.text import NA_TOKENS
from fieldhouse.operators import quality as q
from fieldhouse.plans.ingestion import ingest_table, quarantine_path
from fieldhouse.plans.tables import ledger
from fieldhouse.sources.billing import read_billing, scan_ledger
from fieldhouse.sources.landing import read_landing
from fieldhouse.specs import BATTING, BATTING_SCHEMA, BILLING_SCHEMA
from tests.builders import bat, batting, ledger_lines


def test_parquet_type_drift_is_read_as_declared(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    # Made-up rows whose at-bats were stored as text, one unparsable.
    df = batting(spark, [bat("a", 2000, 1, "T1", 5, 1, 0), bat("b", 2000, 1, "T1", 7, 1, 0)])
    drifted = df.withColumn("AB", F.when(F.col("playerID") == "b", F.lit("n/a")).otherwise(F.col("AB").cast("string")))
    drifted.write.parquet(os.path.join(folder, "batting.parquet"))
    read = read_landing(spark, folder, BATTING)
    assert read.schema == BATTING_SCHEMA
    assert sorted((r.playerID, r.AB) for r in read.collect()) == [("a", 5), ("b", None)]
    assert [r.playerID for r in q.validate(read, BATTING).collect()] == ["a"]


def test_parquet_keeps_stored_columns(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    batting(spark, [bat("a", 2000, 1, "T1", 5, 1, 0)]).drop("GIDP").withColumn("extra", F.lit(1)).write.parquet(
        os.path.join(folder, "batting.parquet"))
    read = read_landing(spark, folder, BATTING)
    assert "GIDP" not in read.columns and "extra" in read.columns and len(read.columns) == 22


def test_every_missing_value_token_becomes_null(spark):
    day = dt.date(2025, 1, 1)
    base = {"date": day, "amount": D("1"), "exported_at": dt.datetime(2025, 1, 2)}
    rows = [dict(base, service=t, usage_type=t, App=t, Env=t, Owner=t, CostCenter=t, resource_id=t)
            for t in NA_TOKENS]
    # Values that look missing but are kept as stored.
    kept = ["na", " NA", "N/A ", "\t", " ", "none", "0012"]
    rows += [dict(base, service=v, usage_type=v, App=v, Env=v, Owner=v, CostCenter=v, resource_id=v)
             for v in kept]
    out = scan_ledger(ledger_lines(spark, rows))
    text = ["service", "usage_type", "App", "Env", "Owner", "CostCenter", "resource_id"]
    values = [tuple(r[c] for c in text) for r in out.collect()]
    assert values[: len(NA_TOKENS)] == [(None,) * len(text)] * len(NA_TOKENS)
    assert [v[0] for v in values[len(NA_TOKENS):]] == kept
    assert all(r.month == dt.date(2025, 1, 1) for r in out.collect())
    assert dict(out.dtypes)["amount"] == "decimal(18,6)"


def test_text_column_range_rule_uses_numbers(spark):
    schema = T.StructType([T.StructField("yearID", T.StringType())])
    df = spark.createDataFrame([("2000",), ("1799",), ("x",), (None,)], schema)
    assert [r.yearID for r in q.filter_ranges(df).collect()] == ["2000"]


def landed_csv(name, text):
    folder = tempfile.mkdtemp(prefix="landing-")
    with open(os.path.join(folder, name), "w") as file:
        file.write(text)
    return folder


def csv_batting(*changes):
    """Made-up batting lines as CSV, with the stored names of doubles and triples."""
    names = BATTING_SCHEMA.fieldNames()
    lines = [",".join({"doubles": "2B", "triples": "3B"}.get(c, c) for c in names)]
    for change in changes:
        row = {f.name: "T1" if isinstance(f.dataType, T.StringType) else "1" for f in BATTING_SCHEMA.fields}
        lines.append(",".join((row | {"yearID": "2000"} | change)[c] for c in names))
    return "\n".join(lines) + "\n"


def test_csv_batting_is_read_under_declared_names(spark):
    folder = landed_csv("batting.csv", csv_batting({"playerID": '"a\nb"', "2B": "4"}, {"playerID": '""', "teamID": ""}))
    read = read_landing(spark, folder, BATTING, "csv", multi_line=True)
    assert read.schema.names == BATTING_SCHEMA.names and [f.dataType for f in read.schema] == [f.dataType for f in BATTING_SCHEMA]
    assert [(r.playerID, r.teamID, r.doubles) for r in read.collect()] == [("a\nb", "T1", 1), ("", None, 1)]
    inferred = read_landing(spark, folder, BATTING, "csv", infer=True, multi_line=True)
    assert inferred.schema.names == BATTING_SCHEMA.names and inferred.count() == 2


def test_unparsable_values_are_counted_and_quarantined(spark):
    folder = landed_csv("batting.csv", csv_batting({"playerID": "a"}, {"playerID": "b", "GIDP": "x1"}, {"playerID": "c", "GIDP": ""}))
    result = ingest_table(spark, BATTING, folder, folder + "/curated", "csv", quarantine=True)
    assert (result.rows_read, result.rows_clean) == (3, 2)
    assert result.dropped_by_step[0] == (1, "unparsable", "any", 1)
    assert "_unparsed" not in spark.read.parquet(result.path).columns
    rejected = spark.read.parquet(quarantine_path(folder + "/curated", BATTING)).collect()
    assert [(r.playerID, r._unparsed, r.rule) for r in rejected] == [("b", ["GIDP=x1"], "unparsable")]


def test_csv_ledger_without_some_columns_is_read_in_full(spark):
    folder = landed_csv("ledger.csv", "date,service,usage_type,amount,App,Env,Owner,CostCenter\n2025-03-04,S,U,1.5,A,,N/A,0012\n")
    row = read_billing(spark, folder + "/ledger.csv", "csv").collect()[0]
    assert set(row.asDict()) == {*BILLING_SCHEMA.names, "month"}
    assert (row.amount, row.Env, row.Owner, row.CostCenter, row.resource_id) == (D("1.5"), None, None, "0012", None)


def test_filters_reach_the_scan(spark, sf0001):
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    assert "EqualTo(App,DataPlatform)" in plan(ledger(spark, sf0001, app="DataPlatform"))
    batting_table = read_landing(spark, sf0001, BATTING)
    assert "GreaterThanOrEqual(yearID,1800)" in plan(q.filter_ranges(batting_table))
    assert "GreaterThanOrEqual(yearID,1800)" in plan(q.validate(batting_table, BATTING))
