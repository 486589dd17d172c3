import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from fieldhouse.operators import costs as c
from fieldhouse.operators import governance as g
from fieldhouse.operators import quality as q
from fieldhouse.sources.billing import scan_ledger
from fieldhouse.specs import BATTING, Budget
from fieldhouse.streaming import ingest, ledger
from fieldhouse.streaming.snapshots import latest_snapshot, write_snapshot
from tests.builders import BATTING_COLUMNS, bat, batting, ledger_lines
from tests.test_quality import EDGE_ROWS


def _line(day, amount, app="x", exported=None, **kw):
    row = {"date": day, "service": "AmazonEC2", "usage_type": "BoxUsage:m5.large", "amount": D(amount),
           "App": app, "Env": "prod", "Owner": "o", "CostCenter": "1",
           "exported_at": exported or dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)}
    row.update(kw)
    return row


# Made-up deliveries: the second one carries a line 60 days late and a repeat.
FIRST = [_line(dt.date(2025, 1, 5), "50"), _line(dt.date(2025, 1, 9), "20"),
         _line(dt.date(2025, 2, 1), "10", Owner="  ")]
SECOND = [_line(dt.date(2025, 1, 20), "15", exported=dt.datetime(2025, 3, 21)),
          _line(dt.date(2025, 2, 1), "10", Owner="  "), _line(dt.date(2025, 2, 2), "75", service=None)]


def _drop(spark, folder, rows, name):
    ledger_lines(spark, rows).write.parquet(os.path.join(folder, name))


def _run(start, spark, source, paths, **kw):
    lines = ledger.ledger_stream(spark, source + "/*", max_files_per_trigger=1)
    start(lines, paths, **kw).awaitTermination()


def test_monthly_spend_resumes_without_double_counting(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(run, "in")
    paths = ledger.StreamPaths(os.path.join(run, "ckpt"), os.path.join(run, "out"))
    _drop(spark, source, FIRST, "a")
    _run(ledger.start_monthly_spend, spark, source, paths)
    first = {r.month: r.total for r in ledger.read_snapshot(spark, paths).collect()}
    assert first == {dt.date(2025, 1, 1): D("70"), dt.date(2025, 2, 1): D("10")}
    _drop(spark, source, SECOND, "b")
    _run(ledger.start_monthly_spend, spark, source, paths)
    _run(ledger.start_monthly_spend, spark, source, paths)  # nothing new: unchanged
    got = sorted((r.month, r.total) for r in ledger.read_snapshot(spark, paths).collect())
    batch = c.monthly_spend(scan_ledger(ledger_lines(spark, FIRST + SECOND)))
    assert got == sorted((r.month, r.total) for r in batch.collect())


def test_service_and_tag_streams_equal_batch(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(run, "in")
    _drop(spark, source, FIRST, "a")
    _drop(spark, source, SECOND, "b")
    everything = scan_ledger(ledger_lines(spark, FIRST + SECOND))
    svc = ledger.StreamPaths(os.path.join(run, "c1"), os.path.join(run, "o1"))
    _run(ledger.start_spend_by_service, spark, source, svc)
    assert sorted(ledger.read_snapshot(spark, svc).collect()) == sorted(c.spend_by_service(everything).collect())
    tags = ledger.StreamPaths(os.path.join(run, "c2"), os.path.join(run, "o2"))
    _run(ledger.start_tag_coverage, spark, source, tags)
    assert sorted(ledger.read_snapshot(spark, tags).collect()) == sorted(c.tag_coverage(everything).collect())


def test_budget_alert_fires_once_per_month(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(run, "in")
    paths = ledger.StreamPaths(os.path.join(run, "ckpt"), os.path.join(run, "out"))
    budget = Budget(app="x")
    _drop(spark, source, FIRST, "a")   # January reaches 70, under 80
    _run(ledger.start_budget_alert, spark, source, paths, budget=budget)
    assert ledger.read_alert_events(spark, paths).count() == 0
    _drop(spark, source, SECOND, "b")  # January reaches 85 with a late line, February 95
    _run(ledger.start_budget_alert, spark, source, paths, budget=budget)
    _drop(spark, source, [_line(dt.date(2025, 1, 30), "5")], "c")
    _run(ledger.start_budget_alert, spark, source, paths, budget=budget)
    events = sorted((e.month, e.spend, e.batch_id) for e in ledger.read_alert_events(spark, paths).collect())
    # Each month alerts once, with the spend that first crossed the threshold.
    assert [m for m, _, _ in events] == [dt.date(2025, 1, 1), dt.date(2025, 2, 1)]
    assert all(s > 80 for _, s, _ in events)
    written = {f for f in os.listdir(paths.events) if f.startswith("batch_id=")}
    assert written == {f"batch_id={b}" for _, _, b in events}  # batches without a crossing write nothing
    final = sorted(ledger.read_snapshot(spark, paths).collect())
    lines = scan_ledger(ledger_lines(spark, FIRST + SECOND + [_line(dt.date(2025, 1, 30), "5")]))
    assert final == sorted(g.budget_alerts(lines, budget).collect())


def test_streaming_ingest_keeps_one_row_per_key(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(run, "in")
    paths = ingest.IngestStreamPaths(*(os.path.join(run, p) for p in ("cur", "c1", "counts", "c2")))
    batting(spark, EDGE_ROWS[:8]).write.parquet(os.path.join(source, "a"))
    later = EDGE_ROWS[8:] + [bat("a", 2000, 1, "T1", 99, 9, 9)]  # a key seen in the first file
    for name, rows in (("a", None), ("b", later)):
        if rows is not None:
            batting(spark, rows).write.parquet(os.path.join(source, name))
        stream = ingest.landing_stream(spark, source + "/*", max_files_per_trigger=1)
        for query in ingest.start_ingest(stream, BATTING, paths):
            query.awaitTermination()
    out = ingest.read_curated_stream_output(spark, paths).collect()
    keys = sorted(((r.playerID, r.yearID, r.stint) for r in out), key=str)
    everything = EDGE_ROWS[:8] + later
    expected = q.validate(batting(spark, everything), BATTING).collect()
    assert keys == sorted(((r.playerID, r.yearID, r.stint) for r in expected), key=str)
    counts = {(r.rule, r.column_name): r.dropped for r in ingest.rule_counts(spark, paths).collect()}
    assert counts[("duplicate", "playerID,yearID,stint")] == 3
    assert counts[("range", "yearID")] == 2
    assert sum(counts.values()) == len(everything) - len(out)


def test_failed_snapshot_leaves_the_previous_result(spark):
    path = tempfile.mkdtemp(prefix="snapshot-") + "/totals"
    for batch in range(5):
        write_snapshot(spark.range(batch, batch + 2), path, batch)
    with pytest.raises(Exception, match="made to fail"):
        write_snapshot(spark.range(9).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), path, 5)
    assert sorted(r.id for r in latest_snapshot(spark, path).collect()) == [4, 5]
    write_snapshot(spark.range(5, 7), path, 5)
    assert sorted(r.id for r in latest_snapshot(spark, path).collect()) == [5, 6]
    assert len(os.listdir(path)) == 2


def written(rows, tmp_path, name, header, sep=","):
    """A CSV landing file with the given header line."""
    folder = tmp_path / name
    folder.mkdir()
    (folder / "part.csv").write_text("\n".join([sep.join(header), *[sep.join(r) for r in rows]]) + "\n")
    return str(folder)


def arrived(stream, tmp_path, name):
    out = f"{tmp_path}/{name}"
    writer = stream.writeStream.option("checkpointLocation", f"{out}-at").option("path", out)
    writer.trigger(availableNow=True).start().awaitTermination()
    return sorted(map(tuple, stream.sparkSession.read.parquet(out).collect()))


def test_csv_stream_takes_stored_and_declared_names(spark, tmp_path):
    names = BATTING_COLUMNS
    rows = [["ann", "2001", "1", "T", "L", *["3"] * 17], ["bob", "2002", "1", "T", "L", "x", *["4"] * 16]]
    stored = [{"doubles": "2B", "triples": "3B"}.get(n, n) for n in names]
    found = [
        arrived(ingest.landing_stream(spark, written(rows, tmp_path, kind, header), fmt="csv"), tmp_path, f"{kind}-out")
        for kind, header in (("declared", names), ("stored", stored))
    ]
    assert found[0] == found[1] == [
        ("ann", 2001, 1, "T", "L", *[3] * 17), ("bob", 2002, 1, "T", "L", None, *[4] * 16),
    ]


def test_csv_stream_stops_at_columns_in_another_order(spark, tmp_path):
    names = [*BATTING_COLUMNS[:-2], BATTING_COLUMNS[-1], BATTING_COLUMNS[-2]]
    folder = written([["ann", "2001", "1", "T", "L", *["3"] * 17]], tmp_path, "mixed", names)
    with pytest.raises(Exception, match="another order"):
        arrived(ingest.landing_stream(spark, folder, fmt="csv"), tmp_path, "mixed-out")


def test_csv_ledger_stream_may_lack_trailing_columns(spark, tmp_path):
    header = ["date", "service", "usage_type", "amount", "App", "Env", "Owner", "CostCenter"]
    folder = written([["2025-01-31", "S3", "NA", "1.5", "a", "", "o", "007"]], tmp_path, "ledger", header)
    (row,) = arrived(ledger.ledger_stream(spark, folder, fmt="csv"), tmp_path, "ledger-out")
    assert row[1:3] == ("S3", None) and str(row[3]) == "1.500000" and row[7] == "007" and row[9] is None
