"""Cost analysis jobs over a folder holding the billing ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse.operators import costs as c
from fieldhouse.operators import deliveries as d
from fieldhouse.plans.sqltext import LEDGER_CTE, WHITE_SPACE, half_even, na_null, present, unscaled
from fieldhouse.plans.tables import charge_deliveries, ledger, table_path
from fieldhouse.specs import BILLING_SCHEMA, IDLE, LIFECYCLE, SPOT


def billing_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger as the cost analysis reads it: tokens nulled, months added."""
    return ledger(spark, folder)


def billing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Number of ledger lines and the first and last usage dates."""
    # The raw lines suffice: no text column is involved.
    return c.billing_profile(spark.read.parquet(table_path(folder, "billing_lines")))


def spend_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Spend and share per service and usage type, largest first."""
    return c.spend_by_service(ledger(spark, folder))


def spend_total(spark: SparkSession, folder: str) -> DataFrame:
    """Spend over lines with a service and usage type: the savings base."""
    return c.spend_total(ledger(spark, folder))


def spend_by_env(spark: SparkSession, folder: str) -> DataFrame:
    """Spend, line count and share per environment tag value."""
    return c.spend_by_env(ledger(spark, folder))


def env_spend_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Production spend over development spend."""
    return c.env_ratio(ledger(spark, folder))


def monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per calendar month with a text-bar length."""
    return c.monthly_spend(ledger(spark, folder))


def mom_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change of monthly spend against the previous observed month."""
    return c.mom_change(ledger(spark, folder))


def tag_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of lines carrying each cost-allocation tag."""
    return c.tag_coverage(ledger(spark, folder))


def tag_missing_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each line lacking a tag, labelled service:usage_type(Env)."""
    return c.missing_tags(ledger(spark, folder))


def unattributable_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend on lines missing Owner or CostCenter."""
    return c.unattributable_spend(ledger(spark, folder))


def cost_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Spend and share for on-demand, spot, EBS, S3 and compute."""
    return c.cost_categories(ledger(spark, folder))


def storage_request_split(spark: SparkSession, folder: str) -> DataFrame:
    """Storage spend, S3 request spend and the S3 total."""
    return c.storage_split(ledger(spark, folder))


def savings_spot(spark: SparkSession, folder: str) -> DataFrame:
    """Savings range of moving on-demand compute to spot capacity."""
    return c.savings(ledger(spark, folder), SPOT)


def savings_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Savings range of lifecycle rules on all S3 spend."""
    return c.savings(ledger(spark, folder), LIFECYCLE)


def savings_idle(spark: SparkSession, folder: str) -> DataFrame:
    """Savings range of terminating idle clusters."""
    return c.savings(ledger(spark, folder), IDLE)


def savings_projections(spark: SparkSession, folder: str) -> DataFrame:
    """Target spend, rates and savings range of every lever."""
    return c.savings_projections(ledger(spark, folder))


def savings_combined(spark: SparkSession, folder: str) -> DataFrame:
    """All levers together, with projected spend and reduction."""
    return c.combined_savings(ledger(spark, folder))


def spend_by_service_group(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per service, compute instances split by usage type."""
    return c.spend_by_group(ledger(spark, folder))


def billing_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: repeated and re-delivered ledger lines and the spend they repeat."""
    return c.duplicate_lines(spark.read.parquet(table_path(folder, "billing_lines")))


def tag_value_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Cost-allocation tag values spelled more than one way, with their spend."""
    return c.tag_value_variants(ledger(spark, folder))


def billing_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How many days after usage ledger lines arrive, in buckets."""
    return c.delivery_lag(ledger(spark, folder))


def chargeback_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per month, cost center and owner, beside what nobody can be charged for."""
    return c.chargeback(ledger(spark, folder))


def billing_tags_completed(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with missing owners and cost centers taken from lines of the same resource."""
    lines = spark.read.schema(BILLING_SCHEMA).parquet(table_path(folder, "billing_lines"))
    return c.complete_tags(lines).select(
        "date", "service", "usage_type", "amount", "resource_id", "exported_at", "Owner", "CostCenter",
        F.col("Owner_filled").alias("owner_filled"), F.col("CostCenter_filled").alias("cost_center_filled"),
    )


def spend_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a service cost more than twice its mean of the four weeks before."""
    return c.spend_surges(ledger(spark, folder), days=28, factor=2)


def billing_spend_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Charges and spend per month and service, each charge once in its latest version."""
    return d.deduplicated_spend(charge_deliveries(spark, folder))


def billing_month_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """How much each posting month changed the bill of each usage month."""
    return d.month_adjustments(charge_deliveries(spark, folder))


# --- reference SQL (DuckDB dialect, tables registered under their names) -----

BILLING_SCAN_SQL = f"WITH {LEDGER_CTE} SELECT * FROM ledger"

BILLING_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_records, min(date) AS first_date, max(date) AS last_date
FROM billing_lines
"""

SPEND_BY_SERVICE_SQL = f"""
WITH {LEDGER_CTE},
g AS (
    SELECT service, usage_type, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,6)) AS amount
    FROM ledger WHERE service IS NOT NULL AND usage_type IS NOT NULL
    GROUP BY service, usage_type
)
SELECT service, usage_type, amount,
       {half_even(unscaled('amount') + ' * 100', unscaled('sum(amount) OVER ()'), 1)} AS pct_of_total
FROM g ORDER BY amount DESC
"""

SPEND_TOTAL_SQL = f"""
WITH {LEDGER_CTE}
SELECT CAST(coalesce(sum(amount) FILTER (WHERE service IS NOT NULL AND usage_type IS NOT NULL), 0)
            AS DECIMAL(28,6)) AS total_spend
FROM ledger
"""

SPEND_BY_ENV_SQL = f"""
WITH {LEDGER_CTE},
g AS (
    SELECT Env, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,6)) AS total_spend,
           CAST(count(amount) AS BIGINT) AS line_items
    FROM ledger WHERE Env IS NOT NULL GROUP BY Env
)
SELECT Env, total_spend, line_items,
       {half_even(unscaled('total_spend') + ' * 100', unscaled('sum(total_spend) OVER ()'), 1)} AS pct
FROM g
"""

ENV_SPEND_RATIO_SQL = f"""
WITH {LEDGER_CTE},
s AS (
    SELECT count(*) FILTER (WHERE Env = 'prod') AS n_prod,
           count(*) FILTER (WHERE Env = 'dev') AS n_dev,
           coalesce(sum(amount) FILTER (WHERE Env = 'prod'), 0) AS prod,
           coalesce(sum(amount) FILTER (WHERE Env = 'dev'), 0) AS dev
    FROM ledger
)
SELECT CASE WHEN n_prod > 0 AND n_dev > 0 AND dev <> 0
            THEN CAST(prod AS DOUBLE) / CAST(dev AS DOUBLE) END AS ratio
FROM s
"""

MONTHLY_SPEND_SQL = f"""
WITH {LEDGER_CTE},
m AS (SELECT month, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,6)) AS total FROM ledger GROUP BY month)
SELECT month, total, CAST(greatest({unscaled('total')} // 20000000, 0) AS INTEGER) AS bar_length
FROM m
"""

MOM_CHANGE_SQL = f"""
WITH {LEDGER_CTE},
m AS (SELECT month, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,6)) AS total FROM ledger GROUP BY month),
p AS (
    SELECT month, total, lag(month) OVER (ORDER BY month) AS prev_month,
           lag(total) OVER (ORDER BY month) AS prev_total
    FROM m
)
SELECT month, prev_month, CAST(total - prev_total AS DECIMAL(29,6)) AS delta,
       CASE WHEN prev_total <> 0
            THEN CAST(CAST(total - prev_total AS DECIMAL(29,6)) * 100 AS DOUBLE) / CAST(prev_total AS DOUBLE)
       END AS pct_change,
       CASE WHEN total - prev_total > 0 THEN 'UP' ELSE 'DOWN' END AS direction
FROM p WHERE prev_month IS NOT NULL
"""

TAG_COVERAGE_SQL = f"""
WITH {LEDGER_CTE},
t AS (
    SELECT 'App' AS tag, count(*) FILTER (WHERE {present('App')}) AS covered, count(*) AS total_rows FROM ledger
    UNION ALL
    SELECT 'Env', count(*) FILTER (WHERE {present('Env')}), count(*) FROM ledger
    UNION ALL
    SELECT 'Owner', count(*) FILTER (WHERE {present('Owner')}), count(*) FROM ledger
    UNION ALL
    SELECT 'CostCenter', count(*) FILTER (WHERE {present('CostCenter')}), count(*) FROM ledger
)
SELECT tag, CAST(covered AS BIGINT) AS covered, CAST(total_rows AS BIGINT) AS total_rows,
       CASE WHEN total_rows > 0 THEN CAST(covered * 100 AS DOUBLE) / CAST(total_rows AS DOUBLE) END AS pct,
       CASE WHEN covered = total_rows THEN 'OK' ELSE '!!' END AS status
FROM t
"""

TAG_MISSING_ITEMS_SQL = f"""
WITH {LEDGER_CTE},
l AS (
    SELECT coalesce(service, 'nan') || ':' || coalesce(usage_type, 'nan') || '(' || coalesce(Env, 'nan') || ')' AS item,
           App, Env, Owner, CostCenter
    FROM ledger
)
SELECT 'App' AS tag, item FROM l WHERE NOT {present('App')}
UNION ALL SELECT 'Env', item FROM l WHERE NOT {present('Env')}
UNION ALL SELECT 'Owner', item FROM l WHERE NOT {present('Owner')}
UNION ALL SELECT 'CostCenter', item FROM l WHERE NOT {present('CostCenter')}
"""

UNATTRIBUTABLE_SPEND_SQL = f"""
WITH {LEDGER_CTE}
SELECT CAST(coalesce(sum(amount) FILTER (WHERE NOT {present('Owner')} OR NOT {present('CostCenter')}), 0)
            AS DECIMAL(28,6)) AS unattributable
FROM ledger
"""

_CATEGORY_SUMS = """
    SELECT coalesce(sum(amount) FILTER (WHERE starts_with(usage_type, 'BoxUsage')), 0) AS od,
           coalesce(sum(amount) FILTER (WHERE starts_with(usage_type, 'SpotUsage')), 0) AS spot,
           coalesce(sum(amount) FILTER (WHERE service = 'EC2-Other'), 0) AS ebs,
           coalesce(sum(amount) FILTER (WHERE service = 'AmazonS3'), 0) AS s3,
           coalesce(sum(amount) FILTER (WHERE service IS NOT NULL AND usage_type IS NOT NULL), 0) AS total
    FROM ledger
"""

COST_CATEGORIES_SQL = f"""
WITH {LEDGER_CTE},
s AS ({_CATEGORY_SUMS}),
c AS (
    SELECT 'on_demand' AS category, od AS amount, total FROM s
    UNION ALL SELECT 'spot', spot, total FROM s
    UNION ALL SELECT 'ebs', ebs, total FROM s
    UNION ALL SELECT 's3', s3, total FROM s
    UNION ALL SELECT 'compute', od + ebs, total FROM s
)
SELECT category, CAST(amount AS DECIMAL(28,6)) AS amount,
       CASE WHEN total <> 0 THEN CAST(CAST(amount AS DECIMAL(28,6)) * 100 AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM c
"""

STORAGE_REQUEST_SPLIT_SQL = f"""
WITH {LEDGER_CTE}
SELECT CAST(coalesce(sum(amount) FILTER (WHERE contains(lower(usage_type), 'storage')), 0) AS DECIMAL(28,6)) AS storage,
       CAST(coalesce(sum(amount) FILTER (WHERE service = 'AmazonS3' AND contains(lower(usage_type), 'requests')), 0)
            AS DECIMAL(28,6)) AS requests,
       CAST(coalesce(sum(amount) FILTER (WHERE service = 'AmazonS3'), 0) AS DECIMAL(28,6)) AS s3_total
FROM ledger
"""


def _savings_sql(target: str, low: str, high: str) -> str:
    return f"""
WITH {LEDGER_CTE},
s AS ({_CATEGORY_SUMS})
SELECT CAST({target} AS DECIMAL(28,6)) AS target_spend,
       CAST({target} * {low} AS DECIMAL(38,8)) AS savings_low,
       CAST({target} * {high} AS DECIMAL(38,8)) AS savings_high
FROM s
"""


SAVINGS_SPOT_SQL = _savings_sql("od", "0.60", "0.80")
SAVINGS_LIFECYCLE_SQL = _savings_sql("s3", "0.40", "0.50")
SAVINGS_IDLE_SQL = _savings_sql("od", "0.10", "0.20")

SAVINGS_PROJECTIONS_SQL = f"""
WITH {LEDGER_CTE},
s AS ({_CATEGORY_SUMS}),
l AS (
    SELECT 'spot' AS lever, od AS target, 0.60 AS lo, 0.80 AS hi FROM s
    UNION ALL SELECT 'lifecycle', s3, 0.40, 0.50 FROM s
    UNION ALL SELECT 'idle', od, 0.10, 0.20 FROM s
)
SELECT lever, CAST(target AS DECIMAL(28,6)) AS target_spend,
       CAST(lo AS DECIMAL(3,2)) AS rate_low, CAST(hi AS DECIMAL(3,2)) AS rate_high,
       CAST(target * lo AS DECIMAL(38,8)) AS savings_low,
       CAST(target * hi AS DECIMAL(38,8)) AS savings_high
FROM l
"""

SAVINGS_COMBINED_SQL = f"""
WITH {LEDGER_CTE},
s AS ({_CATEGORY_SUMS}),
c AS (
    SELECT CAST(total AS DECIMAL(28,6)) AS total_spend,
           CAST(od * 0.60 + s3 * 0.40 + od * 0.10 AS DECIMAL(38,8)) AS savings_low,
           CAST(od * 0.80 + s3 * 0.50 + od * 0.20 AS DECIMAL(38,8)) AS savings_high
    FROM s
)
SELECT total_spend, savings_low, savings_high,
       CAST(total_spend - savings_high AS DECIMAL(38,8)) AS projected_low,
       CAST(total_spend - savings_low AS DECIMAL(38,8)) AS projected_high,
       CASE WHEN total_spend <> 0 THEN CAST(savings_low * 100 AS DOUBLE) / CAST(total_spend AS DOUBLE) END
           AS reduction_low_pct,
       CASE WHEN total_spend <> 0 THEN CAST(savings_high * 100 AS DOUBLE) / CAST(total_spend AS DOUBLE) END
           AS reduction_high_pct
FROM c
"""

SPEND_BY_SERVICE_GROUP_SQL = f"""
WITH {LEDGER_CTE},
g AS (
    SELECT service, CASE WHEN service = 'AmazonEC2' THEN usage_type END AS usage_type,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(28,6)) AS amount
    FROM ledger WHERE service IS NOT NULL AND usage_type IS NOT NULL
    GROUP BY 1, 2
)
SELECT service, usage_type, amount,
       {half_even(unscaled('amount') + ' * 100', unscaled('sum(amount) OVER ()'), 1)} AS pct_of_total
FROM g ORDER BY amount DESC
"""

BILLING_DUPLICATE_LINES_SQL = """
WITH g AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, amount,
           count(*) AS copies, count(DISTINCT struct_pack(t := exported_at)) AS arrivals
    FROM billing_lines
    GROUP BY date, service, usage_type, amount, App, Env, Owner, CostCenter, resource_id
)
SELECT month, CAST(sum(copies) AS BIGINT) AS n_lines, CAST(count(*) AS BIGINT) AS n_distinct_lines,
       CAST(sum(copies - arrivals) AS BIGINT) AS exact_repeats,
       CAST(sum(arrivals - 1) AS BIGINT) AS redeliveries,
       CAST(coalesce(sum(amount * (copies - 1)), 0) AS DECIMAL(38,6)) AS duplicate_amount
FROM g GROUP BY month
"""

BILLING_DELIVERY_LAG_SQL = """
WITH l AS (
    SELECT CAST(floor((epoch(exported_at) - (date - DATE '1970-01-01') * 86400) / 86400) AS INTEGER) AS lag,
           amount
    FROM billing_lines
),
b AS (
    SELECT CASE WHEN lag <= 0 THEN 0 WHEN lag <= 2 THEN 1 WHEN lag <= 7 THEN 2
                WHEN lag <= 30 THEN 3 WHEN lag <= 90 THEN 4 ELSE 5 END AS k, amount
    FROM l
),
g AS (
    SELECT k, CAST(count(*) AS BIGINT) AS n_lines, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,6)) AS amount
    FROM b GROUP BY k
)
SELECT ['same_day', '1-2_days', '3-7_days', '8-30_days', '31-90_days', 'over_90_days'][k + 1] AS lag_bucket,
       CAST([NULL, 1, 3, 8, 31, 91][k + 1] AS INTEGER) AS min_days,
       CAST([0, 2, 7, 30, 90, NULL][k + 1] AS INTEGER) AS max_days,
       n_lines, amount,
       CAST(n_lines * 100 AS DOUBLE) / CAST(sum(n_lines) OVER () AS DOUBLE) AS pct_lines,
       CAST(sum(n_lines) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 100 AS DOUBLE)
           / CAST(sum(n_lines) OVER () AS DOUBLE) AS cumulative_pct
FROM g
"""


def _variants_part(tag: str) -> str:
    return (
        f"SELECT '{tag}' AS tag, {tag} AS variant, "
        f"lower(regexp_replace({tag}, '[{WHITE_SPACE}_-]+', '', 'g')) AS normalized, amount "
        f"FROM ledger WHERE {present(tag)}"
    )


TAG_VALUE_VARIANTS_SQL = f"""
WITH {LEDGER_CTE},
t AS ({' UNION ALL '.join(_variants_part(t) for t in ('App', 'Env', 'Owner', 'CostCenter'))}),
g AS (
    SELECT tag, normalized, variant, CAST(count(*) AS BIGINT) AS n_lines,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(28,6)) AS amount
    FROM t GROUP BY tag, normalized, variant
),
w AS (SELECT *, CAST(count(*) OVER (PARTITION BY tag, normalized) AS INTEGER) AS n_variants FROM g)
SELECT tag, normalized, variant, n_lines, amount, n_variants FROM w WHERE n_variants > 1
"""


def _trimmed(col: str) -> str:
    return f"regexp_replace({col}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


CHARGEBACK_STATEMENT_SQL = f"""
WITH {LEDGER_CTE},
t AS (
    SELECT month, amount, {present('CostCenter')} AND {present('Owner')} AS known,
           CASE WHEN known THEN {_trimmed('CostCenter')} END AS CostCenter,
           CASE WHEN known THEN {_trimmed('Owner')} END AS Owner
    FROM ledger
),
g AS (
    SELECT month, CostCenter, Owner, CAST(count(*) AS BIGINT) AS lines,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(28,6)) AS spend
    FROM t GROUP BY month, CostCenter, Owner
),
m AS (SELECT month, coalesce(sum(amount), 0) AS total FROM billing_lines, LATERAL (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month) GROUP BY month)
SELECT g.*, CASE WHEN total <> 0 THEN CAST(spend * 100 AS DOUBLE) / CAST(total AS DOUBLE) END AS pct_of_month
FROM g JOIN m USING (month)
"""


def _tag_sql(tag: str) -> str:
    """The value in force for a line, by comparing all lines of its resource."""
    value = f"CASE WHEN {present('o.' + tag)} THEN {_trimmed('o.' + tag)} END"
    return f"""
    SELECT l.id, arg_min({value}, struct_pack(
        later := o.date > l.date,
        days := abs(date_diff('day', o.date, l.date)),
        export := -epoch_us(o.exported_at),
        value := {value})) AS value
    FROM lines l JOIN lines o ON l.resource_id = o.resource_id AND {present('o.' + tag)}
    WHERE NOT {present('l.' + tag)} AND {na_null('l.resource_id')} IS NOT NULL GROUP BY l.id"""


BILLING_TAGS_COMPLETED_SQL = f"""
WITH lines AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM billing_lines),
o AS ({_tag_sql('Owner')}),
c AS ({_tag_sql('CostCenter')})
SELECT date, service, usage_type, amount, resource_id, exported_at,
       CASE WHEN {present('Owner')} THEN {_trimmed('Owner')} ELSE o.value END AS Owner,
       CASE WHEN {present('CostCenter')} THEN {_trimmed('CostCenter')} ELSE c.value END AS CostCenter,
       o.value IS NOT NULL AS owner_filled, c.value IS NOT NULL AS cost_center_filled
FROM lines LEFT JOIN o USING (id) LEFT JOIN c USING (id)
"""

SPEND_SURGES_SQL = f"""
WITH {LEDGER_CTE},
days AS (
    SELECT s.service, CAST(r.d AS DATE) AS date
    FROM (SELECT DISTINCT service FROM ledger WHERE service IS NOT NULL) s,
         (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS d FROM ledger) r
),
spent AS (SELECT service, date, sum(amount) AS amount FROM ledger GROUP BY service, date),
every AS (
    SELECT service, date, CAST(coalesce(amount, 0) AS DECIMAL(28,6)) AS spend
    FROM days LEFT JOIN spent USING (service, date)
),
w AS (
    SELECT *, sum(spend) OVER before AS total, count(*) OVER before AS n
    FROM every WINDOW before AS (PARTITION BY service ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT date, service, spend, CAST(total AS DOUBLE) / 28 AS baseline
FROM w WHERE n = 28 AND spend > 0 AND spend * 28 > 2 * total
"""

_CHARGES = f"""
SELECT DISTINCT ON (line_id) line_id, date, amount, {na_null('service')} AS service
FROM billing_deliveries ORDER BY line_id, exported_at DESC"""

BILLING_SPEND_DEDUPLICATED_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, service, CAST(count(*) AS BIGINT) AS charges,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,6)) AS spend
FROM ({_CHARGES}) GROUP BY 1, 2
"""

# The bill of every month as it stood at the end of every posting month.
BILLING_MONTH_ADJUSTMENTS_SQL = """
WITH d AS (
    SELECT DISTINCT line_id, exported_at, amount, CAST(date_trunc('month', date) AS DATE) AS month,
           CAST(date_trunc('month', exported_at) AS DATE) AS posted_month
    FROM billing_deliveries
),
ends AS (SELECT DISTINCT posted_month FROM d),
latest AS (
    SELECT e.posted_month, d.line_id, arg_max(struct_pack(month := d.month, amount := d.amount), d.exported_at) AS v
    FROM ends e JOIN d ON d.posted_month <= e.posted_month GROUP BY ALL
),
known AS (SELECT posted_month, v.month AS month, sum(v.amount) AS spend FROM latest GROUP BY ALL),
every AS (
    SELECT m.month, e.posted_month, coalesce(k.spend, 0) AS spend
    FROM (SELECT DISTINCT month FROM d) m CROSS JOIN ends e
    LEFT JOIN known k ON k.month = m.month AND k.posted_month = e.posted_month
),
moved AS (SELECT *, spend - coalesce(lag(spend) OVER (PARTITION BY month ORDER BY posted_month), 0) AS change FROM every)
SELECT month, posted_month, CAST(change AS DECIMAL(28,6)) AS change, CAST(spend AS DECIMAL(28,6)) AS spend_after
FROM moved WHERE change <> 0
"""
