"""Player and school reports over a landing folder, from tables cleaned by their rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldhouse.operators import careers
from fieldhouse.plans.quality import (
    VALIDATE_BATTING_SQL,
    VALIDATE_COLLEGEPLAYING_SQL,
    VALIDATE_PEOPLE_SQL,
    VALIDATE_SALARIES_SQL,
    VALIDATE_SCHOOLS_SQL,
    validate_batting,
    validate_collegeplaying,
    validate_people,
    validate_salaries,
    validate_schools,
)
from fieldhouse.plans.sqltext import half_up


def player_career_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's name, seasons, teams, batting totals and career pay."""
    return careers.player_careers(
        validate_batting(spark, folder), validate_salaries(spark, folder), validate_people(spark, folder)
    )


def school_alumni_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each school's players batted, with their home runs and pay."""
    return careers.school_alumni(
        validate_collegeplaying(spark, folder), validate_schools(spark, folder),
        validate_batting(spark, folder), validate_salaries(spark, folder),
    )


def player_team_tenures(spark: SparkSession, folder: str) -> DataFrame:
    """Each unbroken stay of a player with a team, with totals and pay."""
    return careers.team_tenures(validate_batting(spark, folder), validate_salaries(spark, folder))


# --- reference SQL (DuckDB dialect, tables registered under their names) -----

PLAYER_CAREER_REPORT_SQL = f"""
WITH b AS ({VALIDATE_BATTING_SQL}), s AS ({VALIDATE_SALARIES_SQL}), p AS ({VALIDATE_PEOPLE_SQL}),
g AS (
    SELECT playerID, min(yearID) AS first_year, max(yearID) AS last_year,
           CAST(count(DISTINCT yearID) AS BIGINT) AS seasons, CAST(count(DISTINCT teamID) AS BIGINT) AS teams,
           CAST(sum(AB) AS BIGINT) AS AB, CAST(sum(H) AS BIGINT) AS H, CAST(sum(HR) AS BIGINT) AS HR
    FROM b GROUP BY playerID
)
SELECT playerID, (SELECT nameFirst FROM p WHERE p.playerID = g.playerID) AS nameFirst,
       (SELECT nameLast FROM p WHERE p.playerID = g.playerID) AS nameLast,
       first_year, last_year, seasons, teams, AB, H, HR, {half_up('H', 'AB', 3)} AS BA,
       (SELECT CAST(sum(salary) AS BIGINT) FROM s WHERE s.playerID = g.playerID) AS career_pay
FROM g
"""

SCHOOL_ALUMNI_REPORT_SQL = f"""
WITH b AS ({VALIDATE_BATTING_SQL}), s AS ({VALIDATE_SALARIES_SQL}),
a AS ({VALIDATE_COLLEGEPLAYING_SQL}), c AS ({VALIDATE_SCHOOLS_SQL}),
pairs AS (SELECT DISTINCT schoolID, playerID FROM a)
SELECT schoolID, (SELECT name_full FROM c WHERE c.schoolID = p.schoolID) AS name_full,
       CAST(count(*) AS BIGINT) AS players,
       CAST(count(*) FILTER (WHERE playerID IN (SELECT playerID FROM b)) AS BIGINT) AS batters,
       CAST(coalesce(sum((SELECT sum(HR) FROM b WHERE b.playerID = p.playerID)), 0) AS BIGINT) AS HR,
       CAST(sum((SELECT sum(salary) FROM s WHERE s.playerID = p.playerID)) AS BIGINT) AS career_pay
FROM pairs p GROUP BY schoolID
"""

# A tenure starts in each season whose predecessor has no row, and lasts until the next start.
PLAYER_TEAM_TENURES_SQL = f"""
WITH b AS ({VALIDATE_BATTING_SQL}), s AS ({VALIDATE_SALARIES_SQL}),
y AS (
    SELECT playerID, teamID, yearID, sum(AB) AS AB, sum(H) AS H, sum(HR) AS HR FROM b GROUP BY ALL
),
f AS (
    SELECT playerID, teamID, yearID AS first_year FROM y
    WHERE NOT EXISTS (SELECT 1 FROM y q WHERE q.playerID = y.playerID AND q.teamID = y.teamID AND q.yearID = y.yearID - 1)
),
t AS (SELECT y.*, max(first_year) AS first_year FROM y JOIN f USING (playerID, teamID)
      WHERE first_year <= yearID GROUP BY ALL)
SELECT playerID, teamID, first_year, max(yearID) AS last_year, CAST(sum(AB) AS BIGINT) AS AB,
       CAST(sum(H) AS BIGINT) AS H, CAST(sum(HR) AS BIGINT) AS HR, CAST(sum(pay) AS BIGINT) AS pay
FROM t LEFT JOIN (SELECT playerID, teamID, yearID, sum(salary) AS pay FROM s GROUP BY ALL) USING (playerID, teamID, yearID)
GROUP BY playerID, teamID, first_year
"""
