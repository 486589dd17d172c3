"""Deliveries that correct earlier ones: streams, versions and charges."""

import datetime as dt
import os
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fieldhouse.operators import deliveries as d
from fieldhouse.plans import deliveries as plans
from fieldhouse.plans.tables import batting_deliveries
from fieldhouse.specs import BATTING, BATTING_DELIVERIES_SCHEMA, BILLING_DELIVERIES_SCHEMA
from fieldhouse.streaming import corrections as c
from tests.conftest import data_root
from tests.reference import compare, duck_over

COLUMNS = BATTING.schema.fieldNames()


def line(load, number, **fields):
    """A delivered line; unnamed counts are 1."""
    values = {n: "1" for n in COLUMNS} | {"playerID": "ann", "yearID": "2001", "teamID": "T", "lgID": "L"} | fields
    return (load, number, *[values[n] for n in COLUMNS])


def frame(spark, rows):
    return spark.createDataFrame(rows, BATTING_DELIVERIES_SCHEMA)


def result(df):
    return sorted(map(tuple, df.collect()), key=repr)


def model(rows):
    """What the rules say, in plain Python: the table, the rejected lines and counts per rule."""
    table, rejected, seen = {}, {}, set()
    for load, number, *text in rows:
        seen.add((load, number))
        row, bad = {}, None
        for name, value in zip(COLUMNS, text):
            if name in ("playerID", "teamID", "lgID") or value in (None, ""):
                row[name] = value or None
            elif re.fullmatch("-?[0-9]+", value) and -(2**31) <= int(value) < 2**31:
                row[name] = int(value)
            else:
                bad = bad or ("unparsable", name)
        if not bad:
            checks = [("not_null", n, row[n] is not None) for n in ("playerID", "yearID", "teamID")]
            checks += [("range", "yearID", 1800 <= (row["yearID"] or 0) <= 2100)]
            checks += [("range", n, row[n] is not None and row[n] >= 0) for n in ("AB", "H", "HR")]
            bad = next(((rule, name) for rule, name, passes in checks if not passes), None)
        if bad:
            rejected[load, number] = (*text, *bad)
            continue
        key = (row["playerID"], row["yearID"], row["stint"])
        table[key] = max(table.get(key, ((-1, -1), None)), ((load, number), tuple(row.values())), key=lambda v: v[0])
    return sorted((v[1] for v in table.values()), key=repr), rejected, len(seen)


ODD = [
    line(1, 1, AB="5"), line(2, 1, AB="7"), line(2, 3, AB="8"), line(2, 2, AB="9"),
    line(3, 1, AB="x1"), line(3, 2, AB="-1"), line(3, 3, AB="12.0"), line(3, 4, AB=" 3"), line(3, 5, AB="٣"),
    line(3, 6, AB="99999999999"), line(3, 7, AB="3\n"), line(3, 8, yearID="1700"), line(3, 9, playerID=""),
    line(1, 2, stint=""), line(2, 4, stint=None), line(1, 3, playerID="Ann", G="-3", SF=None), line(1, 4, teamID=None),
    line(40000, 70000, playerID="bob", AB="007"),
]


def test_newest_valid_line_wins(spark):
    expected, _, _ = model(ODD)
    assert result(d.corrected(frame(spark, ODD * 2))) == expected
    assert result(d.corrected(frame(spark, []))) == []


def run(spark, landing, paths, files=1, **more):
    stream = spark.readStream.schema(BATTING_DELIVERIES_SCHEMA).option("maxFilesPerTrigger", files).parquet(landing)
    c.start_corrections(stream, paths, **more).awaitTermination()


def test_stream_survives_order_repeats_and_restarts(spark, tmp_path):
    rows = ODD + [line(n % 9, 100 + n, playerID=f"p{n % 7}", AB=str(n)) for n in range(60)]
    expected, rejected, lines = model(rows)
    for seed in range(2):
        arrivals = rows + rows[::3]
        random.Random(seed).shuffle(arrivals)
        landing, paths = f"{tmp_path}/in{seed}", c.CorrectionPaths(f"{tmp_path}/at{seed}", f"{tmp_path}/out{seed}")
        for part in range(3):  # the stream stops after each part and goes on with the next
            frame(spark, arrivals[part::3]).repartition(2).write.mode("append").parquet(landing)
            run(spark, landing, paths, fold_every=2)
        assert result(c.read_corrected(spark, paths)) == expected
        found = c.read_rejected(spark, paths)
        assert {(r[0], r[1]): tuple(r[2:]) for r in found.collect()} == rejected
        counts = c.correction_counts(spark, paths).collect()
        for rule in ("not_null", "range", "unparsable"):
            assert sum(r["dropped"] for r in counts if r["rule"] == rule) == sum(v[-2] == rule for v in rejected.values())
        assert counts[-1]["rule"] == "duplicate"
        assert counts[-1]["dropped"] == lines - len(rejected) - len(expected)


def test_replayed_batch_changes_nothing(spark, tmp_path):
    landing, output = f"{tmp_path}/in", f"{tmp_path}/out"
    frame(spark, ODD).write.parquet(landing)
    run(spark, landing, c.CorrectionPaths(f"{tmp_path}/at", output), fold_every=1)
    before = c.correction_counts(spark, c.CorrectionPaths("", output)).collect()
    run(spark, landing, c.CorrectionPaths(f"{tmp_path}/lost", output), fold_every=1)  # all progress lost
    assert c.correction_counts(spark, c.CorrectionPaths("", output)).collect() == before
    assert result(c.read_corrected(spark, c.CorrectionPaths("", output))) == model(ODD)[0]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_versions_rebuild_every_state(spark, name):
    folder = os.path.join(data_root(), name)
    compare(plans.batting_version_history(spark, folder), duck_over(folder), plans.BATTING_VERSION_HISTORY_SQL)
    compare(plans.corrected_batting(spark, folder), duck_over(folder), plans.CORRECTED_BATTING_SQL)
    lines = batting_deliveries(spark, folder)
    history = d.version_history(lines).persist()
    for load in (1, 7, 15):
        then = history.where((F.col("from_load") <= load) & (F.col("to_load").isNull() | (F.col("to_load") > load)))
        assert result(then.select(*COLUMNS)) == result(d.corrected(lines.where(F.col("load_id") <= load)))
    history.unpersist()


def test_version_that_returns_is_a_new_row(spark):
    rows = [line(1, 1, AB="1"), line(2, 1, AB="1"), line(3, 1, AB="2"), line(4, 1, AB="x"), line(5, 1, AB="1")]
    found = d.version_history(frame(spark, rows)).orderBy("from_load").select("AB", "from_load", "to_load")
    assert [tuple(r) for r in found.collect()] == [(1, 1, 3), (2, 3, 5), (1, 5, None)]


def charges(spark, rows):
    full = [(i, dt.date.fromisoformat(day), service, "u", None if amount is None else Decimal(amount), None, None,
             dt.datetime.fromisoformat(at)) for i, day, service, amount, at in rows]
    return spark.createDataFrame(full, BILLING_DELIVERIES_SCHEMA)


CHARGES = [
    (1, "2025-01-31", "S3", "5", "2025-02-01T10:00"), (1, "2025-02-01", "S3", "7", "2025-03-01T10:00"),
    (2, "2025-01-31", "S3", "5", "2025-02-01T10:00"), (3, "2025-01-02", None, None, "2025-01-03T00:00"),
    (4, "2025-01-05", "S3", "9", "2025-01-06T00:00"), (4, "2025-01-05", "S3", "2", "2025-01-07T00:00"),
]


def test_charge_counts_once_in_its_latest_version(spark):
    found = d.deduplicated_spend(charges(spark, CHARGES + CHARGES[:3]))
    assert result(found) == sorted([
        (dt.date(2025, 2, 1), "S3", 1, Decimal("7.000000")), (dt.date(2025, 1, 1), "S3", 2, Decimal("7.000000")),
        (dt.date(2025, 1, 1), None, 1, Decimal("0.000000")),
    ], key=repr)


def test_moved_charge_leaves_its_old_month(spark):
    found = d.month_adjustments(charges(spark, CHARGES + CHARGES[:3])).orderBy("month", "posted_month")
    january, february, march = (dt.date(2025, m, 1) for m in (1, 2, 3))
    assert [tuple(r) for r in found.collect()] == [
        (january, january, Decimal(2), Decimal(2)), (january, february, Decimal(10), Decimal(12)),
        (january, march, Decimal(-5), Decimal(7)), (february, march, Decimal(7), Decimal(7)),
    ]
