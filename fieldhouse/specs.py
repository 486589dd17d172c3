"""Declarative contracts for the landing tables and the cost-analysis presets.

A :class:`TableSpec` says what a landing table must look like before it is
curated: a minimum width, the columns that may not be null, the columns that
identify a row for deduplication, the declared landing schema and the column
the curated copy is partitioned by. Range rules are shared by every table and
apply wherever the ruled column exists.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import types as T


@dataclass(frozen=True)
class RangeRule:
    """Inclusive bounds on one column; either bound may be absent."""

    column: str
    low: int | None = None
    high: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """Quality contract and layout of one landing table."""

    name: str
    min_columns: int | None
    not_null: tuple[str, ...]
    dedup_keys: tuple[str, ...]
    schema: T.StructType | None = None
    partition_by: str | None = None
    file_stem: str | None = None

    @property
    def stem(self) -> str:
        """File or folder name of the table inside a landing prefix."""
        return self.file_stem or self.name.lower()


# Columns of landing files whose names differ from the declared ones.
STORED_NAMES: dict[str, str] = {"2B": "doubles", "3B": "triples"}

# Column that lists the values of a row that did not parse as declared.
UNPARSED = "_unparsed"

# Range rules, applied in this order to any table holding the column.
RANGE_RULES: tuple[RangeRule, ...] = (
    RangeRule("yearID", 1800, 2100),
    RangeRule("salary", 1, None),
    RangeRule("AB", 0, None),
    RangeRule("H", 0, None),
    RangeRule("HR", 0, None),
)


def _struct(spec: str) -> T.StructType:
    """Builds a nullable StructType from 'name type, name type, ...'."""
    kinds = {
        "string": T.StringType(),
        "int": T.IntegerType(),
        "bigint": T.LongType(),
        "date": T.DateType(),
        "timestamp": T.TimestampType(),
        "decimal(18,6)": T.DecimalType(18, 6),
    }
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec):
        name, kind = part.split()
        fields.append(T.StructField(name, kinds[kind], True))
    return T.StructType(fields)


_BATTING_COUNTS = (
    "G AB R H doubles triples HR RBI SB CS BB SO IBB HBP SH SF GIDP".split()
)

BATTING_SCHEMA = _struct(
    "playerID string, yearID int, stint int, teamID string, lgID string, "
    + ", ".join(f"{c} int" for c in _BATTING_COUNTS)
)
SALARIES_SCHEMA = _struct(
    "yearID int, teamID string, lgID string, playerID string, salary bigint"
)
PEOPLE_SCHEMA = _struct(
    "playerID string, birthYear int, birthMonth int, birthDay int, "
    "birthCountry string, birthState string, birthCity string, deathYear int, "
    "deathMonth int, deathDay int, deathCountry string, deathState string, "
    "deathCity string, nameFirst string, nameLast string, nameGiven string, "
    "weight int, height int, bats string, throws string, debut date, "
    "finalGame date, retroID string, bbrefID string"
)
SCHOOLS_SCHEMA = _struct(
    "schoolID string, name_full string, city string, state string, country string"
)
COLLEGEPLAYING_SCHEMA = _struct("playerID string, schoolID string, yearID int")

BILLING_SCHEMA = _struct(
    "date date, service string, usage_type string, amount decimal(18,6), "
    "App string, Env string, Owner string, CostCenter string, "
    "resource_id string, exported_at timestamp"
)
BILLING_DELIVERIES_SCHEMA = _struct(
    "line_id bigint, date date, service string, usage_type string, "
    "amount decimal(18,6), App string, Env string, exported_at timestamp"
)
# Delivered batting lines: a load number and a line number, then text as landed.
BATTING_DELIVERIES_SCHEMA = _struct(
    "load_id bigint, line_no bigint, "
    + ", ".join(f"{c} string" for c in BATTING_SCHEMA.fieldNames())
)
STORAGE_OBJECTS_SCHEMA = _struct(
    "object_key string, bucket string, created date, size_bytes bigint, "
    "storage_class string"
)

BATTING = TableSpec(
    "Batting", 22, ("playerID", "yearID", "teamID"),
    ("playerID", "yearID", "stint"), BATTING_SCHEMA, "yearID",
)
SALARIES = TableSpec(
    "Salaries", 5, ("playerID", "yearID", "teamID"),
    ("playerID", "yearID", "teamID"), SALARIES_SCHEMA, "yearID",
)
PEOPLE = TableSpec("People", 24, ("playerID",), ("playerID",), PEOPLE_SCHEMA)
SCHOOLS = TableSpec("Schools", 5, ("schoolID",), ("schoolID",), SCHOOLS_SCHEMA)
COLLEGEPLAYING = TableSpec(
    "CollegePlaying", 3, ("playerID", "schoolID", "yearID"),
    ("playerID", "schoolID", "yearID"), COLLEGEPLAYING_SCHEMA, "yearID",
)

# The daily ingestion order.
LANDING_TABLES: tuple[TableSpec, ...] = (
    BATTING, SALARIES, PEOPLE, SCHOOLS, COLLEGEPLAYING,
)

SPECS_BY_NAME = {spec.name: spec for spec in LANDING_TABLES}


# --- Cost analysis presets -------------------------------------------------

# The four cost-allocation tags audited for coverage.
COST_TAGS: tuple[str, ...] = ("App", "Env", "Owner", "CostCenter")


@dataclass(frozen=True)
class SavingsLever:
    """A savings estimate: a share of the spend a lever targets."""

    name: str
    target: str  # "on_demand" or "s3"
    rate_low: Decimal
    rate_high: Decimal


SPOT = SavingsLever("spot", "on_demand", Decimal("0.60"), Decimal("0.80"))
LIFECYCLE = SavingsLever("lifecycle", "s3", Decimal("0.40"), Decimal("0.50"))
IDLE = SavingsLever("idle", "on_demand", Decimal("0.10"), Decimal("0.20"))
SAVINGS_LEVERS: tuple[SavingsLever, ...] = (SPOT, LIFECYCLE, IDLE)


@dataclass(frozen=True)
class StorageTier:
    """A lifecycle tier: objects younger than ``max_age_days`` (if set)."""

    name: str
    max_age_days: int | None
    discount_pct: int


# The landing bucket's lifecycle rule: transition after 7 and 30 days,
# expire after 90, and the storage price cut each tier brings.
LIFECYCLE_TIERS: tuple[StorageTier, ...] = (
    StorageTier("STANDARD", 7, 0),
    StorageTier("STANDARD_IA", 30, 45),
    StorageTier("DEEP_ARCHIVE", 90, 95),
    StorageTier("EXPIRED", None, 100),
)


@dataclass(frozen=True)
class Budget:
    """A monthly budget on one application tag value."""

    app: str = "DataPlatform"
    limit: Decimal = Decimal("100")
    threshold_pct: Decimal = Decimal("80")


DEFAULT_BUDGET = Budget()

__all__ = [
    "BATTING", "SALARIES", "PEOPLE", "SCHOOLS", "COLLEGEPLAYING",
    "LANDING_TABLES", "SPECS_BY_NAME", "RANGE_RULES", "RangeRule", "TableSpec",
    "BILLING_SCHEMA", "BILLING_DELIVERIES_SCHEMA", "BATTING_DELIVERIES_SCHEMA", "STORAGE_OBJECTS_SCHEMA", "COST_TAGS", "SavingsLever",
    "SPOT", "LIFECYCLE", "IDLE", "SAVINGS_LEVERS", "StorageTier",
    "LIFECYCLE_TIERS", "Budget", "DEFAULT_BUDGET",
]
