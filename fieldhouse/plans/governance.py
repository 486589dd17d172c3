"""Budget and storage-lifecycle jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fieldhouse.operators import governance as g
from fieldhouse.plans.sqltext import LEDGER_CTE, WHITE_SPACE, present
from fieldhouse.plans.tables import ledger, objects
from fieldhouse.specs import DEFAULT_BUDGET

AS_OF = dt.date(2025, 12, 31)


def budget_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly spend of the DataPlatform app tag against its budget threshold."""
    return g.budget_alerts(ledger(spark, folder, app=DEFAULT_BUDGET.app))


def budget_alert_folded(spark: SparkSession, folder: str) -> DataFrame:
    """The DataPlatform monthly budget check with App spellings folded together."""
    return g.budget_alerts_folded(ledger(spark, folder))


def budget_alert_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly budget check for every app tag value."""
    return g.budget_alerts_by_app(ledger(spark, folder))


def storage_lifecycle_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Each listed object with its age and lifecycle tier."""
    return g.lifecycle_tiers(objects(spark, folder), AS_OF)


def storage_tier_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes, share and cost reduction per lifecycle tier."""
    return g.tier_savings(g.lifecycle_tiers(objects(spark, folder), AS_OF))


def storage_lifecycle_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Objects and bytes whose storage class lags behind their age."""
    return g.lifecycle_audit(objects(spark, folder), AS_OF)


# --- reference SQL (DuckDB dialect, tables registered under their names) -----

BUDGET_ALERT_SQL = f"""
WITH {LEDGER_CTE},
m AS (
    SELECT month, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,6)) AS spend
    FROM ledger WHERE App = 'DataPlatform' GROUP BY month
)
SELECT month, spend, CAST(80 AS DECIMAL(38,6)) AS threshold, spend > 80 AS alert FROM m
"""

BUDGET_ALERT_FOLDED_SQL = f"""
WITH {LEDGER_CTE},
m AS (
    SELECT month, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,6)) AS spend
    FROM ledger
    WHERE {present('App')} AND lower(regexp_replace(App, '[{WHITE_SPACE}_-]+', '', 'g')) = 'dataplatform'
    GROUP BY month
)
SELECT month, spend, CAST(80 AS DECIMAL(38,6)) AS threshold, spend > 80 AS alert FROM m
"""

BUDGET_ALERT_BY_APP_SQL = f"""
WITH {LEDGER_CTE},
m AS (
    SELECT App, month, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,6)) AS spend
    FROM ledger WHERE App IS NOT NULL GROUP BY App, month
)
SELECT App, month, spend, CAST(80 AS DECIMAL(38,6)) AS threshold, spend > 80 AS alert FROM m
"""

_TIERED = """
    SELECT object_key, bucket, created, size_bytes,
           CAST(date_diff('day', created, DATE '2025-12-31') AS INTEGER) AS age_days
    FROM storage_objects
"""

STORAGE_LIFECYCLE_TIERS_SQL = f"""
WITH t AS ({_TIERED})
SELECT object_key, bucket, created, size_bytes, age_days,
       CASE WHEN age_days IS NULL THEN NULL
            WHEN age_days < 7 THEN 'STANDARD'
            WHEN age_days < 30 THEN 'STANDARD_IA'
            WHEN age_days < 90 THEN 'DEEP_ARCHIVE'
            ELSE 'EXPIRED' END AS tier
FROM t
"""

STORAGE_TIER_SAVINGS_SQL = f"""
WITH t AS ({STORAGE_LIFECYCLE_TIERS_SQL}),
g AS (
    SELECT tier, CAST(count(*) AS BIGINT) AS objects,
           CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS bytes
    FROM t WHERE tier IS NOT NULL GROUP BY tier
),
s AS (
    SELECT tier, objects, bytes,
           CASE WHEN sum(bytes) OVER () <> 0
                THEN CAST(bytes AS DOUBLE) * 100 / CAST(sum(bytes) OVER () AS DOUBLE) END AS share_pct,
           CASE tier WHEN 'STANDARD' THEN 0 WHEN 'STANDARD_IA' THEN 45
                     WHEN 'DEEP_ARCHIVE' THEN 95 ELSE 100 END AS discount_pct
    FROM g
)
SELECT tier, objects, bytes, share_pct, CAST(discount_pct AS INTEGER) AS discount_pct,
       share_pct * discount_pct / 100.0 AS reduction_pct
FROM s
"""

STORAGE_LIFECYCLE_AUDIT_SQL = f"""
WITH o AS (SELECT DISTINCT bucket, object_key, created, size_bytes, storage_class FROM storage_objects),
d AS (
    SELECT *, date_diff('day', created, DATE '{AS_OF}') AS age,
           CASE WHEN created IS NULL THEN NULL WHEN age < 7 THEN 'STANDARD' WHEN age < 30 THEN 'STANDARD_IA'
                WHEN age < 90 THEN 'DEEP_ARCHIVE' ELSE 'EXPIRED' END AS due
    FROM o
),
s AS (
    SELECT bucket, storage_class, due, CAST(count(*) AS BIGINT) AS objects,
           CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS bytes
    FROM d GROUP BY ALL
)
SELECT *, CASE
    WHEN due = 'EXPIRED' THEN 'delete'
    WHEN due IS NULL OR storage_class IS NULL
         OR storage_class NOT IN ('STANDARD', 'STANDARD_IA', 'DEEP_ARCHIVE') THEN NULL
    WHEN list_position(['STANDARD', 'STANDARD_IA', 'DEEP_ARCHIVE'], due)
         > list_position(['STANDARD', 'STANDARD_IA', 'DEEP_ARCHIVE'], storage_class) THEN 'transition'
    ELSE 'none' END AS action
FROM s
"""
