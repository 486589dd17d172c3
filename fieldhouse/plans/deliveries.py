"""Jobs over batting lines that are delivered again when corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldhouse.operators import deliveries
from fieldhouse.plans.tables import batting_deliveries
from fieldhouse.specs import BATTING


def corrected_batting(spark: SparkSession, folder: str) -> DataFrame:
    """The newest valid line of each player, season and stint over all deliveries."""
    return deliveries.corrected(batting_deliveries(spark, folder))


def batting_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each player's season and stint, with the loads it was current in."""
    return deliveries.version_history(batting_deliveries(spark, folder))


# --- reference SQL (DuckDB dialect, tables registered under their names) -----

_COLUMNS = BATTING.schema.fieldNames()
_TEXT = ("playerID", "teamID", "lgID")
_NUMBERS = [c for c in _COLUMNS if c not in _TEXT]
_KEY = "playerID, yearID, stint"

# Lines that parse and pass the rules, typed.
PASSING_LINES_SQL = f"""
SELECT DISTINCT load_id, line_no, {', '.join(
    f"nullif({c}, '') AS {c}" if c in _TEXT
    else f"CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END AS {c}"
    for c in _COLUMNS)}
FROM batting_deliveries AS l
WHERE {' AND '.join(
    f"(coalesce(l.{c}, '') = '' OR (regexp_full_match(l.{c}, '-?[0-9]+') AND TRY_CAST(l.{c} AS INTEGER) IS NOT NULL))"
    for c in _NUMBERS)}
  AND l.playerID <> '' AND l.teamID <> '' AND TRY_CAST(nullif(l.yearID, '') AS INTEGER) BETWEEN 1800 AND 2100
  AND {' AND '.join(f"TRY_CAST(nullif(l.{c}, '') AS INTEGER) >= 0" for c in ('AB', 'H', 'HR'))}
"""

CORRECTED_BATTING_SQL = f"""
SELECT {', '.join(_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY load_id DESC, line_no DESC) AS n
    FROM ({PASSING_LINES_SQL})
) WHERE n = 1
"""

BATTING_VERSION_HISTORY_SQL = f"""
WITH v AS (
    SELECT * FROM ({PASSING_LINES_SQL})
    QUALIFY row_number() OVER (PARTITION BY {_KEY}, load_id ORDER BY line_no DESC) = 1
),
c AS (
    SELECT *, struct_pack({', '.join(f"{c} := {c}" for c in _COLUMNS)}) AS now,
           lag(now) OVER (PARTITION BY {_KEY} ORDER BY load_id) AS earlier
    FROM v
)
SELECT {', '.join(_COLUMNS)}, load_id AS from_load,
       lead(load_id) OVER (PARTITION BY {_KEY} ORDER BY load_id) AS to_load
FROM c WHERE earlier IS NULL OR earlier IS DISTINCT FROM now
"""
