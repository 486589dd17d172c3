"""What players did over the years: careers, stays with a team, schools attended.

All functions take clean tables, one row per key (see
:func:`fieldhouse.operators.quality.validate`). Every table is reduced to one row
per player (or player, team and season) before it is joined, so no join repeats
a hit, a home run or a dollar, and a player with many rows is summed by every
task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldhouse.functions.rounding import round_ratio


def _total(column: str):
    return F.sum(column).cast("long").alias(column)


def career_pay(salaries: DataFrame) -> DataFrame:
    """All salaries of each player."""
    return salaries.groupBy("playerID").agg(F.sum("salary").cast("long").alias("career_pay"))


def player_careers(batting: DataFrame, salaries: DataFrame, people: DataFrame) -> DataFrame:
    """Each player with batting rows: name, seasons, teams, totals, average and pay.

    Players missing from ``people`` have no name; those without a salary no pay.
    """
    careers = batting.groupBy("playerID").agg(
        F.min("yearID").alias("first_year"), F.max("yearID").alias("last_year"),
        F.size(F.collect_set("yearID")).cast("long").alias("seasons"),
        F.size(F.collect_set("teamID")).cast("long").alias("teams"),
        _total("AB"), _total("H"), _total("HR"),
    )
    named = careers.join(people.select("playerID", "nameFirst", "nameLast"), "playerID", "left")
    return named.join(career_pay(salaries), "playerID", "left").select(
        "playerID", "nameFirst", "nameLast", "first_year", "last_year", "seasons", "teams", "AB", "H", "HR",
        round_ratio(F.col("H"), F.col("AB"), 3).alias("BA"), "career_pay",
    )


def school_alumni(attended: DataFrame, schools: DataFrame, batting: DataFrame, salaries: DataFrame) -> DataFrame:
    """Each school's players: how many batted, their home runs and their pay.

    A player counts once per school attended, with the whole career at each.
    Schools missing from ``schools`` have no name.
    """
    batters = batting.groupBy("playerID").agg(_total("HR"))
    players = attended.select("schoolID", "playerID").distinct()
    careers = players.join(batters, "playerID", "left").join(career_pay(salaries), "playerID", "left")
    per_school = careers.groupBy("schoolID").agg(
        F.count(F.lit(1)).cast("long").alias("players"),
        F.count("HR").cast("long").alias("batters"),
        F.coalesce(F.sum("HR"), F.lit(0)).cast("long").alias("HR"),
        F.sum("career_pay").cast("long").alias("career_pay"),
    )
    return per_school.join(schools.select("schoolID", "name_full"), "schoolID", "left").select(
        "schoolID", "name_full", "players", "batters", "HR", "career_pay"
    )


def team_tenures(batting: DataFrame, salaries: DataFrame) -> DataFrame:
    """Each unbroken run of seasons of a player with a team, with totals and pay.

    A season without a batting row for the team ends a tenure. Salaries of such
    seasons belong to none.
    """
    season = ["playerID", "teamID", "yearID"]
    played = batting.groupBy(*season).agg(_total("AB"), _total("H"), _total("HR"))
    paid = salaries.groupBy(*season).agg(_total("salary"))
    # Consecutive seasons differ from their row number by the same amount.
    run = F.col("yearID") - F.row_number().over(Window.partitionBy("playerID", "teamID").orderBy("yearID"))
    return (
        played.join(paid, season, "left").withColumn("_run", run).groupBy("playerID", "teamID", "_run")
        .agg(
            F.min("yearID").alias("first_year"), F.max("yearID").alias("last_year"),
            _total("AB"), _total("H"), _total("HR"), F.sum("salary").cast("long").alias("pay"),
        )
        .drop("_run")
    )
