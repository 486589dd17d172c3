"""Small hand-made tables for the unit tests."""

from __future__ import annotations

from pyspark.sql import types as T

from fieldhouse.specs import BATTING_SCHEMA, BILLING_SCHEMA

BATTING_COLUMNS = BATTING_SCHEMA.fieldNames()


def batting(spark, rows, schema=BATTING_SCHEMA):
    """Batting rows given as dicts; unnamed columns are null."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schema)


def bat(player, year, stint, team, ab, h, hr, doubles=0, triples=0):
    return {"playerID": player, "yearID": year, "stint": stint, "teamID": team,
            "AB": ab, "H": h, "HR": hr, "doubles": doubles, "triples": triples}


def ledger_lines(spark, rows):
    """Ledger rows as dicts over the ledger schema; unnamed columns are null."""
    names = BILLING_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], BILLING_SCHEMA)


def narrower(schema: T.StructType, drop: str) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != drop])
