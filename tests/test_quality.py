import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldhouse.operators import quality as q
from fieldhouse.specs import BATTING, BATTING_SCHEMA, SALARIES, SALARIES_SCHEMA
from tests.builders import bat, batting, narrower

# Fifteen made-up Batting rows, one per rule outcome.
EDGE_ROWS = [
    bat("a", 2000, 1, "T1", 10, 3, 1),      # kept
    bat("a", 2000, 1, "T1", 20, 5, 0),      # duplicate key
    bat("a", 2000, 2, "T2", 5, 1, 0),       # kept: second stint
    bat(None, 1700, 1, "T1", 1, 0, 0),      # null playerID only (first rule)
    bat("b", None, 1, "T1", 1, 0, 0),       # null yearID
    bat("c", 2000, 1, None, 1, 0, 0),       # null teamID
    bat("d", 1799, 1, "T1", 1, 0, 0),       # range yearID
    bat("e", 1800, 1, "T1", 1, 0, 0),       # kept
    bat("f", 2100, 1, "T1", 1, 0, 0),       # kept
    bat("g", 2101, 1, "T1", 1, 0, 0),       # range yearID
    bat("h", 2000, 1, "T1", None, 0, 0),    # range AB (null fails)
    bat("i", 2000, 1, "T1", 4, -1, 0),      # range H
    bat("j", 2000, 1, "T1", 4, 1, -1),      # range HR
    bat("k", 2000, None, "T1", 0, 0, 0),    # kept
    bat("k", 2000, None, "T1", 1, 0, 0),    # duplicate: null key parts are equal
]


@pytest.fixture()
def edge(spark):
    return batting(spark, EDGE_ROWS)


def test_summary_of_edge_rows(edge):
    row = q.quality_summary(edge, BATTING).first()
    assert (row.rows_read, row.rows_clean, row.rows_dropped) == (15, 5, 10)
    assert round(row.pass_rate, 1) == 33.3


def test_rule_counts_charge_first_failure(edge):
    got = {(r.rule, r.column_name): r.dropped for r in q.rule_metrics(edge, BATTING).collect()}
    assert got == {
        ("not_null", "playerID"): 1, ("not_null", "yearID"): 1, ("not_null", "teamID"): 1,
        ("range", "yearID"): 2, ("range", "AB"): 1, ("range", "H"): 1, ("range", "HR"): 1,
        ("duplicate", "playerID,yearID,stint"): 2,
    }
    steps = [r.step for r in q.rule_metrics(edge, BATTING).orderBy("step").collect()]
    assert steps == list(range(1, 9))


def test_counts_sum_to_dropped(edge):
    total = sum(r.dropped for r in q.rule_metrics(edge, BATTING).collect())
    row = q.quality_summary(edge, BATTING).first()
    assert total == row.rows_dropped


def test_validate_keeps_one_row_per_key(edge):
    out = q.validate(edge, BATTING)
    keys = sorted((r.playerID, r.stint) for r in out.collect())
    assert keys == [("a", 1), ("a", 2), ("e", 1), ("f", 1), ("k", None)]
    # The smallest remaining row is kept, so the choice never varies.
    assert out.filter((F.col("playerID") == "a") & (F.col("stint") == 1)).first().AB == 10
    assert out.filter(F.col("playerID") == "k").first().AB == 0
    assert out.columns == BATTING_SCHEMA.fieldNames()


def test_validate_is_idempotent(edge):
    once = q.validate(edge, BATTING)
    twice = q.validate(once, BATTING)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_rejected_rows_label_first_rule(edge):
    rows = q.rejected_rows(edge, BATTING).collect()
    assert len(rows) == 8
    by_player = {r.playerID: (r.rule, r.column_name) for r in rows}
    assert by_player[None] == ("not_null", "playerID")
    assert by_player["h"] == ("range", "AB")
    survivors = q.filter_ranges(q.drop_null_keys(edge, BATTING.not_null)).count()
    assert len(rows) + survivors == edge.count()


def test_duplicate_keys(edge):
    rows = {(r.playerID, r.stint): (r.n_rows, r.n_distinct_rows)
            for r in q.duplicate_keys(edge, BATTING).collect()}
    assert rows == {("a", 1): (2, 2), ("k", None): (2, 2)}


def test_narrow_table_raises(spark):
    schema = narrower(BATTING_SCHEMA, "GIDP")
    df = batting(spark, EDGE_ROWS, schema)
    check = q.check_schema(df, BATTING).first()
    assert (check.n_columns, check.passed) == (21, False)
    with pytest.raises(q.SchemaDriftError):
        q.validate(df, BATTING)


def test_extra_columns_pass(spark):
    df = batting(spark, EDGE_ROWS).withColumn("extra", F.lit(1))
    assert q.check_schema(df, BATTING).first().passed
    assert q.validate(df, BATTING).count() == 5


def test_empty_table_pass_rate_is_zero(spark):
    df = batting(spark, [])
    row = q.quality_summary(df, BATTING).first()
    assert (row.rows_read, row.rows_clean, row.pass_rate) == (0, 0, 0.0)


def test_missing_key_column_narrows_key(spark):
    df = batting(spark, EDGE_ROWS).drop("stint").withColumn("pad", F.lit("x"))
    keys = [s.column_name for s in q.rule_steps(df, BATTING) if s.rule == "duplicate"]
    assert keys == ["playerID,yearID"]
    assert q.validate(df, BATTING).count() == 4


def test_text_in_ruled_column_fails_the_rule(spark):
    schema = T.StructType([
        T.StructField(f.name, T.StringType() if f.name == "AB" else f.dataType) for f in BATTING_SCHEMA
    ])
    rows = [dict(r, AB=None if r["AB"] is None else str(r["AB"])) for r in EDGE_ROWS[:3]]
    rows.append(bat("z", 2000, 1, "T1", "n/a", 1, 0))  # made-up unparsable at-bats
    df = batting(spark, rows, schema)
    assert sorted(r.playerID for r in q.validate(df, BATTING).collect()) == ["a", "a"]


def test_salary_rule(spark):
    rows = [(2000, "T1", "AL", "p1", 1), (2000, "T1", "AL", "p2", 0), (2000, "T1", "AL", "p3", -1),
            (2000, "T1", "AL", "p4", None)]
    df = spark.createDataFrame(rows, SALARIES_SCHEMA)
    assert [r.playerID for r in q.validate(df, SALARIES).collect()] == ["p1"]


def test_approx_summary_is_close(edge):
    row = q.approx_quality_summary(edge, BATTING).first()
    assert abs(row.rows_clean_est - 5) <= 1


def test_dates_survive_dedup(spark):
    from fieldhouse.specs import PEOPLE, PEOPLE_SCHEMA

    names = PEOPLE_SCHEMA.fieldNames()
    base = dict.fromkeys(names)
    r1 = dict(base, playerID="p1", weight=80, debut=dt.date(2000, 4, 1))
    r2 = dict(base, playerID="p1", weight=81, debut=dt.date(2000, 4, 1))
    df = spark.createDataFrame([tuple(r[c] for c in names) for r in (r1, r2)], PEOPLE_SCHEMA)
    out = q.validate(df, PEOPLE).collect()
    assert len(out) == 1 and out[0].debut == dt.date(2000, 4, 1)
