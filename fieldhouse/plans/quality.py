"""Quality checks over a landing folder, one job per check.

Each job reads the landing tables it needs with their declared schemas and
returns a lazy DataFrame; nothing is written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse.operators import quality as q
from fieldhouse.plans.tables import landing
from fieldhouse.specs import BATTING, COLLEGEPLAYING, LANDING_TABLES, PEOPLE, SALARIES, SCHOOLS


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _batting(spark: SparkSession, folder: str) -> DataFrame:
    return landing(spark, folder, "Batting")


def landing_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Landing Batting as stored, under its declared schema."""
    return _batting(spark, folder)


def dq_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Width check of the five landing tables, in ingestion order."""
    return _union(q.check_schema(landing(spark, folder, s.name), s) for s in LANDING_TABLES)


def dq_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Batting rows whose required columns are all present."""
    return q.drop_null_keys(_batting(spark, folder), BATTING.not_null)


def dq_range(spark: SparkSession, folder: str) -> DataFrame:
    """Batting rows inside every ruled range."""
    return q.filter_ranges(_batting(spark, folder))


def dq_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One Batting row per (playerID, yearID, stint)."""
    return q.deduplicate(_batting(spark, folder), BATTING.dedup_keys)


def dq_rule_drop_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each rule removes, per landing table, in rule order."""
    return _union(q.rule_metrics(landing(spark, folder, s.name), s) for s in LANDING_TABLES)


def dq_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, clean and dropped, and the pass rate, per landing table."""
    return _union(q.quality_summary(landing(spark, folder, s.name), s) for s in LANDING_TABLES)


def dq_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`dq_summary` with clean counts estimated, for very large tables."""
    return _union(
        q.approx_quality_summary(landing(spark, folder, s.name), s) for s in LANDING_TABLES
    )


def dq_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Batting keys held by more than one passing row."""
    return q.duplicate_keys(_batting(spark, folder), BATTING)


def dq_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Batting rows failing a not-null or range rule, with that rule."""
    return q.rejected_rows(_batting(spark, folder), BATTING)


# Landing references between tables: (child, column, parent, parent column).
REFERENCES = (
    ("Batting", "playerID", "People", "playerID"),
    ("Salaries", "playerID", "People", "playerID"),
    ("CollegePlaying", "playerID", "People", "playerID"),
    ("CollegePlaying", "schoolID", "Schools", "schoolID"),
)


def dq_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per reference between landing tables: rows and keys with no parent row."""
    frames = []
    for parent, pcol in dict.fromkeys((p, pc) for _, _, p, pc in REFERENCES):
        children = [(f"{c}.{col}", landing(spark, folder, c), col)
                    for c, col, p, pc in REFERENCES if (p, pc) == (parent, pcol)]
        counts = q.orphan_keys(children, landing(spark, folder, parent), pcol)
        frames.append(counts.select(
            F.split("label", r"\.").getItem(0).alias("table_name"),
            F.split("label", r"\.").getItem(1).alias("column_name"),
            F.lit(parent).alias("parent_table"), "n_rows", "n_keys",
        ))
    return _union(frames)


def validate_batting(spark: SparkSession, folder: str) -> DataFrame:
    """The clean Batting rows: one per (playerID, yearID, stint)."""
    return q.validate(_batting(spark, folder), BATTING)


def validate_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """The clean Salaries rows: one per (playerID, yearID, teamID)."""
    return q.validate(landing(spark, folder, "Salaries"), SALARIES)


def validate_people(spark: SparkSession, folder: str) -> DataFrame:
    """The clean People rows: one per playerID."""
    return q.validate(landing(spark, folder, "People"), PEOPLE)


def validate_schools(spark: SparkSession, folder: str) -> DataFrame:
    """The clean Schools rows: one per schoolID."""
    return q.validate(landing(spark, folder, "Schools"), SCHOOLS)


def validate_collegeplaying(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct clean CollegePlaying rows."""
    return q.validate(landing(spark, folder, "CollegePlaying"), COLLEGEPLAYING)


# --- reference SQL (DuckDB dialect, tables registered under their names) -----

_BATTING_ROW_RULES = (
    ("not_null", "playerID", "playerID IS NOT NULL"),
    ("not_null", "yearID", "yearID IS NOT NULL"),
    ("not_null", "teamID", "teamID IS NOT NULL"),
    ("range", "yearID", "coalesce(yearID BETWEEN 1800 AND 2100, false)"),
    ("range", "AB", "coalesce(AB >= 0, false)"),
    ("range", "H", "coalesce(H >= 0, false)"),
    ("range", "HR", "coalesce(HR >= 0, false)"),
)

# Landing name, table, minimum width, row rules in order, dedup key.
_SQL_TABLES = (
    ("Batting", "batting", 22, _BATTING_ROW_RULES, ("playerID", "yearID", "stint")),
    ("Salaries", "salaries", 5, (
        ("not_null", "playerID", "playerID IS NOT NULL"),
        ("not_null", "yearID", "yearID IS NOT NULL"),
        ("not_null", "teamID", "teamID IS NOT NULL"),
        ("range", "yearID", "coalesce(yearID BETWEEN 1800 AND 2100, false)"),
        ("range", "salary", "coalesce(salary >= 1, false)"),
    ), ("playerID", "yearID", "teamID")),
    ("People", "people", 24, (("not_null", "playerID", "playerID IS NOT NULL"),), ("playerID",)),
    ("Schools", "schools", 5, (("not_null", "schoolID", "schoolID IS NOT NULL"),), ("schoolID",)),
    ("CollegePlaying", "collegeplaying", 3, (
        ("not_null", "playerID", "playerID IS NOT NULL"),
        ("not_null", "schoolID", "schoolID IS NOT NULL"),
        ("not_null", "yearID", "yearID IS NOT NULL"),
        ("range", "yearID", "coalesce(yearID BETWEEN 1800 AND 2100, false)"),
    ), ("playerID", "schoolID", "yearID")),
)
_SQL_BY_NAME = {t[0]: t for t in _SQL_TABLES}


def _failed_case(rules) -> str:
    whens = " ".join(f"WHEN NOT ({p}) THEN {i}" for i, (_, _, p) in enumerate(rules, 1))
    return f"CASE {whens} END"


def _passing_sql(view: str, rules) -> str:
    return f"SELECT * FROM {view} WHERE " + " AND ".join(f"({p})" for _, _, p in rules)


def _counts_ctes(name: str) -> str:
    _, view, _, rules, keys = _SQL_BY_NAME[name]
    steps = ", ".join(f"count(*) FILTER (WHERE _failed = {i}) AS s{i}" for i in range(1, len(rules) + 1))
    return (
        f"l_{view} AS (SELECT *, {_failed_case(rules)} AS _failed FROM {view}),\n"
        f"c_{view} AS (SELECT count(*) AS n, count(*) FILTER (WHERE _failed IS NULL) AS passing, "
        f"{steps} FROM l_{view}),\n"
        f"k_{view} AS (SELECT count(*) AS clean FROM "
        f"(SELECT DISTINCT {', '.join(keys)} FROM l_{view} WHERE _failed IS NULL))"
    )


def _summary_select(name: str) -> str:
    view = _SQL_BY_NAME[name][1]
    return (
        f"SELECT '{name}' AS table_name, CAST(n AS BIGINT) AS rows_read, "
        f"CAST(clean AS BIGINT) AS rows_clean, CAST(n - clean AS BIGINT) AS rows_dropped, "
        f"CASE WHEN n > 0 THEN CAST(clean AS DOUBLE) * 100.0 / CAST(n AS DOUBLE) ELSE 0.0 END AS pass_rate "
        f"FROM c_{view}, k_{view}"
    )


def summary_sql(names) -> str:
    ctes = ",\n".join(_counts_ctes(n) for n in names)
    return f"WITH {ctes}\n" + "\nUNION ALL\n".join(_summary_select(n) for n in names)


def _rule_counts_sql(names) -> str:
    ctes = ",\n".join(_counts_ctes(n) for n in names)
    parts = []
    for n in names:
        _, view, _, rules, keys = _SQL_BY_NAME[n]
        for i, (rule, col, _) in enumerate(rules, 1):
            parts.append(
                f"SELECT '{n}' AS table_name, CAST({i} AS INTEGER) AS step, '{rule}' AS rule, "
                f"'{col}' AS column_name, CAST(s{i} AS BIGINT) AS dropped FROM c_{view}"
            )
        parts.append(
            f"SELECT '{n}', CAST({len(rules) + 1} AS INTEGER), 'duplicate', '{','.join(keys)}', "
            f"CAST(passing - clean AS BIGINT) FROM c_{view}, k_{view}"
        )
    return f"WITH {ctes}\n" + "\nUNION ALL\n".join(parts)


def _dedup_sql(source: str, keys, columns) -> str:
    rest = [c for c in columns if c not in keys]
    if not rest:
        return f"SELECT DISTINCT * FROM ({source})"
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in rest)
    return (
        f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {', '.join(keys)} ORDER BY {order}) AS _rn FROM ({source})) WHERE _rn = 1"
    )


def _validate_sql(name: str, spec) -> str:
    _, view, _, rules, keys = _SQL_BY_NAME[name]
    return _dedup_sql(_passing_sql(view, rules), keys, spec.schema.fieldNames())


_NAMES = tuple(t[0] for t in _SQL_TABLES)

LANDING_TABLE_SCAN_SQL = "SELECT * FROM batting"

DQ_SCHEMA_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, CAST({w} AS INTEGER) AS min_columns, "
    f"CAST((SELECT count(*) FROM duckdb_columns() WHERE table_name = '{v}') AS INTEGER) AS n_columns, "
    f"(SELECT count(*) FROM duckdb_columns() WHERE table_name = '{v}') >= {w} AS passed"
    for n, v, w, _, _ in _SQL_TABLES
)

DQ_NOT_NULL_SQL = (
    "SELECT * FROM batting WHERE playerID IS NOT NULL AND yearID IS NOT NULL AND teamID IS NOT NULL"
)

DQ_RANGE_SQL = _passing_sql("batting", _BATTING_ROW_RULES[3:])

DQ_DEDUP_SQL = _dedup_sql("SELECT * FROM batting", BATTING.dedup_keys, BATTING.schema.fieldNames())

DQ_REJECTED_ROWS_SQL = f"""
SELECT * EXCLUDE (_failed),
       CASE WHEN _failed <= 3 THEN 'not_null' ELSE 'range' END AS rule,
       CASE _failed {' '.join(f"WHEN {i} THEN '{c}'" for i, (_, c, _) in enumerate(_BATTING_ROW_RULES, 1))} END
           AS column_name
FROM (SELECT *, {_failed_case(_BATTING_ROW_RULES)} AS _failed FROM batting)
WHERE _failed IS NOT NULL
"""

DQ_DUPLICATE_KEYS_SQL = f"""
WITH p AS ({_passing_sql('batting', _BATTING_ROW_RULES)}),
d AS (SELECT *, count(*) AS _n FROM p GROUP BY ALL)
SELECT playerID, yearID, stint, CAST(sum(_n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct_rows
FROM d GROUP BY playerID, yearID, stint HAVING sum(_n) > 1
"""

DQ_RULE_DROP_COUNTS_SQL = _rule_counts_sql(_NAMES)
DQ_SUMMARY_SQL = summary_sql(_NAMES)

VALIDATE_BATTING_SQL = _validate_sql("Batting", BATTING)
VALIDATE_SALARIES_SQL = _validate_sql("Salaries", SALARIES)
VALIDATE_PEOPLE_SQL = _validate_sql("People", PEOPLE)
VALIDATE_SCHOOLS_SQL = _validate_sql("Schools", SCHOOLS)
VALIDATE_COLLEGEPLAYING_SQL = _validate_sql("CollegePlaying", COLLEGEPLAYING)

DQ_ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS table_name, '{col}' AS column_name, '{parent}' AS parent_table, "
    f"CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT c.{col}) AS BIGINT) AS n_keys "
    f"FROM {child.lower()} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent.lower()} p WHERE p.{pcol} = c.{col})"
    for child, col, parent, pcol in REFERENCES
)
