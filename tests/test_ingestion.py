import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fieldhouse.operators import quality as q
from fieldhouse.plans import ingestion
from fieldhouse.sources.landing import read_landing
from fieldhouse.sources.sinks import write_curated
from fieldhouse.specs import BATTING, BATTING_SCHEMA, LANDING_TABLES
from tests.builders import batting, narrower
from tests.test_quality import EDGE_ROWS


def fresh():
    return tempfile.mkdtemp(prefix="ingest-")


def test_ingest_frame_counts_and_rows(spark):
    df = batting(spark, EDGE_ROWS)
    out = os.path.join(fresh(), "Batting")
    result = ingestion.ingest_frame(df, BATTING, out)
    assert (result.rows_read, result.rows_clean, result.rows_dropped) == (15, 5, 10)
    assert [d[3] for d in result.dropped_by_step] == [1, 1, 1, 2, 1, 1, 1, 2]
    written = spark.read.parquet(out).select(*BATTING_SCHEMA.fieldNames())
    assert sorted(written.collect()) == sorted(q.validate(df, BATTING).collect())


def test_rerun_gives_same_rows(spark, sf0001):
    curated = fresh()
    first = ingestion.ingest_table(spark, BATTING, sf0001, curated)
    rows1 = sorted(spark.read.parquet(first.path).collect(), key=str)
    second = ingestion.ingest_table(spark, BATTING, sf0001, curated)
    rows2 = sorted(spark.read.parquet(second.path).collect(), key=str)
    assert rows1 == rows2 and first.summary_row() == second.summary_row()


def test_narrow_table_fails_without_writing(spark):
    df = batting(spark, EDGE_ROWS, narrower(BATTING_SCHEMA, "GIDP"))
    out = os.path.join(fresh(), "Batting")
    with pytest.raises(q.SchemaDriftError):
        ingestion.ingest_frame(df, BATTING, out)
    assert not os.path.exists(out)


def test_failure_stops_later_tables(spark, sf0001):
    landing = fresh()
    for spec in LANDING_TABLES:
        df = read_landing(spark, sf0001, spec)
        if spec.name == "People":
            df = df.drop("bbrefID")
        df.write.parquet(os.path.join(landing, f"{spec.stem}.parquet"))
    curated = fresh()
    with pytest.raises(q.SchemaDriftError):
        ingestion.ingest_all(spark, landing, curated)
    assert sorted(os.listdir(curated)) == ["Batting", "Salaries"]


def test_second_load_replaces_every_partition(spark):
    out = os.path.join(fresh(), "Batting")
    old = batting(spark, EDGE_ROWS)
    write_curated(old.withColumn("yearID", F.lit(1900)), out, partition_by="yearID")
    new = batting(spark, EDGE_ROWS[:3])
    write_curated(new, out, partition_by="yearID")
    back = spark.read.parquet(out)
    assert sorted(r.yearID for r in back.collect()) == [2000, 2000, 2000]
    assert not any("yearID=1900" in p for p in os.listdir(out))


def test_absent_partition_column_writes_unpartitioned(spark):
    out = os.path.join(fresh(), "t")
    df = batting(spark, EDGE_ROWS).drop("yearID")
    write_curated(df, out, partition_by="yearID")
    assert sorted(spark.read.parquet(out).collect(), key=str) == sorted(df.collect(), key=str)


def test_null_partition_values_round_trip(spark):
    out = os.path.join(fresh(), "t")
    df = batting(spark, EDGE_ROWS)
    write_curated(df, out, partition_by="yearID")
    back = spark.read.schema(BATTING_SCHEMA).parquet(out).select(*BATTING_SCHEMA.fieldNames())
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_csv_landing_with_schema_and_inferred(spark):
    folder = fresh()
    df = batting(spark, EDGE_ROWS)
    df.coalesce(1).write.option("header", True).csv(os.path.join(folder, "batting.csv"))
    typed = read_landing(spark, folder, BATTING, fmt="csv")
    assert typed.schema == BATTING_SCHEMA
    assert sorted(typed.collect(), key=str) == sorted(df.collect(), key=str)
    inferred = read_landing(spark, folder, BATTING, fmt="csv", infer=True)
    assert inferred.count() == 15 and len(inferred.columns) == 22


def test_register_and_read_by_name(spark, sf0001):
    curated = fresh()
    ingestion.ingest_table(spark, BATTING, sf0001, curated, table="test_curated_batting")
    by_name = spark.table("test_curated_batting").select(*BATTING_SCHEMA.fieldNames())
    validated = q.validate(read_landing(spark, sf0001, BATTING), BATTING)
    assert sorted(by_name.collect(), key=str) == sorted(validated.collect(), key=str)


def test_command_line(spark, sf0001):
    curated = fresh()
    assert ingestion.main(["--landing_prefix", sf0001, "--curated_prefix", curated,
                           "--env", "dev", "--format", "parquet", "--unknown", "x"]) == 0
    assert sorted(os.listdir(curated)) == sorted(s.name for s in LANDING_TABLES)


def test_registration_never_replaces_a_managed_table(spark):
    from fieldhouse.sources.catalog import register_table

    spark.range(3).write.saveAsTable("test_managed_keep")
    with pytest.raises(ValueError):
        register_table(spark, "test_managed_keep", fresh())
    assert spark.table("test_managed_keep").count() == 3


def test_empty_table_ingests_with_zero_pass_rate(spark):
    out = os.path.join(fresh(), "Batting")
    result = ingestion.ingest_frame(batting(spark, []), BATTING, out)
    assert (result.rows_read, result.rows_clean, result.pass_rate) == (0, 0, 0.0)
    assert spark.read.schema(BATTING_SCHEMA).parquet(out).count() == 0


def test_tables_by_name(spark, sf0001):
    df = read_landing(spark, sf0001, BATTING)
    assert sorted(q.validate_table(df, "Batting").collect(), key=str) == sorted(
        q.validate(df, BATTING).collect(), key=str)
    # A table without a contract keeps all columns and rows inside the ranges.
    other = df.select("playerID", "yearID", "AB")
    assert q.validate_table(other, "Unknown").count() == q.filter_ranges(other).count()
    result = ingestion.ingest_table(spark, "Salaries", sf0001, fresh(), partition_by="teamID")
    assert any(p.startswith("teamID=") for p in os.listdir(result.path))


def test_csv_files_named_as_tables(spark, sf0001):
    landing = fresh()
    for spec in LANDING_TABLES:
        read_landing(spark, sf0001, spec).write.option("header", True).csv(os.path.join(landing, f"{spec.name}.csv"))
    curated = fresh()
    results = ingestion.ingest_all(spark, landing, curated, fmt="csv", files_named_as_tables=True)
    parquet = ingestion.ingest_all(spark, sf0001, fresh())
    assert [r.summary_row()[:3] for r in results] == [r.summary_row()[:3] for r in parquet]


def test_ingest_without_key_columns_keeps_passing_rows(spark):
    from fieldhouse.specs import SCHOOLS, SCHOOLS_SCHEMA

    rows = [("x", "N", "C", "S", "US"), ("x", "N", "C", "S", "US"), (None, "M", "C", "S", "US")]
    df = spark.createDataFrame(rows, SCHOOLS_SCHEMA).drop("schoolID").withColumn("pad", F.lit(1))
    result = ingestion.ingest_frame(df, SCHOOLS, os.path.join(fresh(), "Schools"))
    assert (result.rows_read, result.rows_clean, result.dropped_by_step) == (3, 3, ())
