"""Rankings of teams and coaches for every season and side a user can choose.

A choice is a season (or null for all seasons) and a side ('home', 'away' or
'both').  Team-match rows are first summed per season, side and name; only
those sums are copied into the choices they belong to, so the rows themselves
are shuffled once however many choices there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.results import LOSS, WIN, count_if
from matchlens.operators import coaches, teams
from matchlens.operators.ranking import rank_within

MEANS = ["avg_goals", "avg_attendance"]


def _per_choice(tm: DataFrame, name: str, sums: dict) -> DataFrame:
    """Sum the measures per choice and name; rows without a name are left out."""
    totals = [F.sum(c).alias(c) for c in sums]
    per_season = (
        tm.where(F.col(name).isNotNull())
        .groupBy("season", "side", F.col(name).alias("name"))
        .agg(*[measure.alias(c) for c, measure in sums.items()])
    )
    seasons = F.array_distinct(F.array(F.col("season"), F.lit(None).cast("int")))
    return (
        per_season.withColumn("season", F.explode(seasons))
        .withColumn("side", F.explode(F.array(F.col("side"), F.lit("both"))))
        .groupBy("season", "side", "name")
        .agg(*totals)
    )


def _metric(name: str, value, keep) -> F.Column:
    return F.when(keep, F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value")))


def rankings_by_choice(tm: DataFrame, min_games: int = 5, k: int = 10) -> DataFrame:
    """Every dashboard ranking for every choice, as (season, side, metric, rank, name, value).

    'avg_goals' and 'avg_attendance' hold every team (the latter only those
    with a positive crowd), lowest first; 'wins' and 'losses' the ``k`` highest
    teams with at least one; 'coach_wins' every coach with ``min_games`` rows
    in the choice.  Ties are ordered by name.
    """
    crowd = F.when(F.col("attendance") > 0, F.col("attendance"))
    team_sums = _per_choice(
        tm,
        "team",
        {
            "goals": F.sum("goals_for"),
            "goal_rows": F.count("goals_for"),
            "crowd": F.sum(crowd),
            "crowd_rows": F.count(crowd),
            "wins": count_if(F.col("result") == WIN),
            "losses": count_if(F.col("result") == LOSS),
        },
    )
    coach_sums = _per_choice(tm, "coach", {"games": F.count("*"), "wins": count_if(F.col("result") == WIN)})
    team_metrics = F.array(
        _metric("avg_goals", F.try_divide("goals", "goal_rows"), F.lit(True)),
        _metric("avg_attendance", F.try_divide("crowd", "crowd_rows"), F.col("crowd_rows") > 0),
        _metric("wins", F.col("wins"), F.col("wins") > 0),
        _metric("losses", F.col("losses"), F.col("losses") > 0),
    )
    long = team_sums.select("season", "side", "name", F.explode(F.array_compact(team_metrics)).alias("m")).select(
        "season", "side", "name", "m.metric", "m.value"
    )
    long = long.unionByName(
        coach_sums.where(F.col("games") >= min_games).select(
            "season", "side", "name", F.lit("coach_wins").alias("metric"), F.col("wins").cast("double").alias("value")
        )
    )
    order = F.when(F.col("metric").isin(MEANS), F.col("value")).otherwise(-F.col("value"))
    # concat_ws skips a null season, which keeps "all seasons" apart from each single one.
    keyed = long.withColumn("_choice", F.concat_ws("/", "metric", "side", "season")).withColumn("_order", order)
    ranked = rank_within(keyed, "_choice", [F.asc_nulls_last("_order"), F.asc("name")])
    return ranked.where(~F.col("metric").isin("wins", "losses") | (F.col("rank") <= k)).select(
        "season", "side", "metric", "rank", "name", "value"
    )


def dashboard(tm: DataFrame, min_games: int = 5, k: int = 10) -> DataFrame:
    """The team rankings and the top coaches of ``tm`` as (metric, rank, name, value)."""
    team_part = teams.league_overview(tm, k).withColumnRenamed("team", "name")
    coach_part = (
        coaches.coach_ranking(tm, min_games, k)
        .where("top_ten")
        .select(
            F.lit("coach_wins").alias("metric"), "rank", F.col("coach").alias("name"), F.col("wins").cast("double").alias("value")
        )
    )
    return team_part.unionByName(coach_part)
