"""Per-team aggregates over the team-match view.

All functions take a team-match DataFrame (see ``matches.team_matches``) so the
caller chooses seasons and sides first; Spark then pushes those filters down.
Group keys are filtered for nulls, and means skip null values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.results import LOSS, WIN, count_if
from matchlens.operators.ranking import rank_within


def with_attendance(tm: DataFrame) -> DataFrame:
    """Rows with a positive crowd; null, zero and negative figures are dropped."""
    return tm.where(F.col("attendance") > 0)


def avg_goals_by_team(tm: DataFrame) -> DataFrame:
    """Mean goals scored per team, lowest first, teams with no scores last."""
    return (
        tm.where(F.col("team").isNotNull())
        .groupBy("team")
        .agg(F.avg("goals_for").alias("avg_goals"))
        .orderBy(F.asc_nulls_last("avg_goals"), F.asc("team"))
    )


def avg_attendance_by_team(tm: DataFrame) -> DataFrame:
    """Mean positive attendance per team, lowest first; a crowd counts for both sides."""
    return (
        with_attendance(tm)
        .where(F.col("team").isNotNull())
        .groupBy("team")
        .agg(F.avg("attendance").alias("avg_attendance"))
        .orderBy(F.asc("avg_attendance"), F.asc("team"))
    )


def result_counts(tm: DataFrame, result: str) -> DataFrame:
    """Number of rows with ``result`` per team; teams without one are absent."""
    name = {WIN: "wins", LOSS: "losses"}.get(result, f"{result}s")
    return tm.where(F.col("result") == result).groupBy("team").agg(F.count("*").alias(name))


def top_teams(tm: DataFrame, result: str, k: int = 10) -> DataFrame:
    """The ``k`` teams with most rows of ``result``; ties at the cut by name.

    Planned as a partial aggregate, one shuffle and a ``TakeOrderedAndProject``.
    """
    counts = result_counts(tm, result)
    measure = counts.columns[1]
    return counts.orderBy(F.desc(measure), F.asc("team")).limit(k)


def team_record(tm: DataFrame) -> DataFrame:
    """Games, wins, draws and losses per team (a null score is a draw)."""
    return tm.groupBy("team").agg(
        F.count("*").alias("games"),
        count_if(F.col("result") == "win").alias("wins"),
        count_if(F.col("result") == "draw").alias("draws"),
        count_if(F.col("result") == "loss").alias("losses"),
    )


def goals_trend_all_teams(tm: DataFrame) -> DataFrame:
    """Mean goals scored per team and season."""
    return tm.groupBy("team", "season").agg(F.avg("goals_for").alias("avg_goals"))


def attendance_trend_all_teams(tm: DataFrame) -> DataFrame:
    """Mean positive attendance per team and season."""
    return with_attendance(tm).groupBy("team", "season").agg(F.avg("attendance").alias("avg_attendance"))


def _team_rows(tm: DataFrame, team: str, season: int | None = None) -> DataFrame:
    rows = tm.where(F.col("team") == F.lit(team))
    return rows if season is None else rows.where(F.col("season") == F.lit(season))


def goals_by_season(tm: DataFrame, team: str) -> DataFrame:
    """One team's mean goals per season, ascending by season."""
    return _team_rows(tm, team).groupBy("season").agg(F.avg("goals_for").alias("avg_goals")).orderBy("season")


def goals_by_round(tm: DataFrame, team: str, season: int) -> DataFrame:
    """One team's mean goals per round of one season."""
    return (
        _team_rows(tm, team, season)
        .groupBy("match_round")
        .agg(F.avg("goals_for").alias("avg_goals"))
        .orderBy("match_round")
    )


def attendance_by_season(tm: DataFrame, team: str) -> DataFrame:
    """One team's mean positive attendance per season (away crowds count)."""
    return (
        with_attendance(_team_rows(tm, team))
        .groupBy("season")
        .agg(F.avg("attendance").alias("avg_attendance"))
        .orderBy("season")
    )


def attendance_by_round(tm: DataFrame, team: str, season: int) -> DataFrame:
    """One team's mean positive attendance per round of one season."""
    return (
        with_attendance(_team_rows(tm, team, season))
        .groupBy("match_round")
        .agg(F.avg("attendance").alias("avg_attendance"))
        .orderBy("match_round")
    )


def own_position(matches: DataFrame, team: str) -> DataFrame:
    """Matches with ``team`` on either side and the team's own reported position."""
    home = F.col("home_team") == F.lit(team)
    away = F.col("away_team") == F.lit(team)
    return matches.where(home | away).withColumn(
        "position", F.when(home, F.col("home_position")).otherwise(F.col("away_position"))
    )


def position_trajectory(matches: DataFrame, team: str, season: int) -> DataFrame:
    """One team's reported position round by round in one season.

    Reads match rows, not the team-match view, so any side choice made
    elsewhere does not apply; repeated rounds stay repeated.
    """
    if season is None:
        raise ValueError("position_trajectory needs one season")
    rows = own_position(matches.where(F.col("season") == F.lit(season)), team)
    return (
        rows.where(F.col("position").isNotNull())
        .select("match_id", "match_round", "position")
        .orderBy("match_round", "match_id")
    )


def position_history_all_teams(matches: DataFrame) -> DataFrame:
    """Reported position of every team after every match it played."""
    sides = matches.withColumn("home", F.explode(F.array(F.lit(True), F.lit(False))))
    rows = sides.select(
        "match_id",
        F.when(F.col("home"), F.col("home_team")).otherwise(F.col("away_team")).alias("team"),
        "competition",
        "group_name",
        "season",
        "match_round",
        F.when(F.col("home"), F.col("home_position")).otherwise(F.col("away_position")).alias("position"),
    )
    return rows.where(F.col("position").isNotNull())


def league_overview(tm: DataFrame, k: int = 10) -> DataFrame:
    """Long table of four team rankings computed in one aggregation pass.

    Metrics: 'avg_goals' (every team, ascending, nulls last), 'avg_attendance'
    (teams with a positive crowd, ascending), 'wins' and 'losses' (the top
    ``k`` teams with at least one, descending).  Ties break by team name.
    The caller applies the season and side choice to ``tm`` first.  Ranks
    within a metric come from one distributed sort over all metrics.
    """
    per_team = tm.where(F.col("team").isNotNull()).groupBy("team").agg(
        F.avg("goals_for").alias("avg_goals"),
        F.avg(F.when(F.col("attendance") > 0, F.col("attendance"))).alias("avg_attendance"),
        F.count_if(F.col("result") == WIN).cast("double").alias("wins"),
        F.count_if(F.col("result") == LOSS).cast("double").alias("losses"),
        F.count_if(F.col("attendance") > 0).alias("crowd_rows"),
    )
    long = per_team.select(
        "team",
        "crowd_rows",
        F.explode(
            F.array(
                F.struct(F.lit("avg_goals").alias("metric"), F.col("avg_goals").alias("value")),
                F.struct(F.lit("avg_attendance").alias("metric"), F.col("avg_attendance").alias("value")),
                F.struct(F.lit("wins").alias("metric"), F.col("wins").alias("value")),
                F.struct(F.lit("losses").alias("metric"), F.col("losses").alias("value")),
            )
        ).alias("m"),
    ).select("team", "crowd_rows", "m.metric", "m.value")
    kept = long.where(
        (F.col("metric") == "avg_goals")
        | ((F.col("metric") == "avg_attendance") & (F.col("crowd_rows") > 0))
        | (F.col("metric").isin("wins", "losses") & (F.col("value") > 0))
    )
    ascending = F.col("metric").isin("avg_goals", "avg_attendance")
    keyed = kept.withColumn("_order", F.when(ascending, F.col("value")).otherwise(-F.col("value")))
    ranked = rank_within(keyed, "metric", [F.asc_nulls_last("_order"), F.asc("team")])
    return ranked.where(ascending | (F.col("rank") <= k)).select(
        "metric", F.col("rank").cast("int").alias("rank"), "team", F.col("value").cast("double").alias("value")
    )


def team_drilldown(matches: DataFrame, tm: DataFrame, team: str, season: int | None, side: str = "both") -> DataFrame:
    """One club's drill-down as a long table of (series, period, match_id, value).

    'goals' and 'attendance' are means per season (all seasons) or per round
    (one season) over the chosen side; 'position' is only for one season,
    ignores the side and gives one row per match with a reported position.
    """
    rows = _team_rows(tm, team, season)
    if side != "both":
        rows = rows.where(F.col("side") == F.lit(side))
    period = "season" if season is None else "match_round"
    goals = rows.groupBy(period).agg(F.avg("goals_for").alias("value")).select(
        F.lit("goals").alias("series"),
        F.col(period).cast("int").alias("period"),
        F.lit(None).cast("bigint").alias("match_id"),
        F.col("value").cast("double"),
    )
    crowd = with_attendance(rows).groupBy(period).agg(F.avg("attendance").alias("value")).select(
        F.lit("attendance").alias("series"),
        F.col(period).cast("int").alias("period"),
        F.lit(None).cast("bigint").alias("match_id"),
        F.col("value").cast("double"),
    )
    out = goals.unionByName(crowd)
    if season is not None:
        pos = position_trajectory(matches, team, season).select(
            F.lit("position").alias("series"),
            F.col("match_round").cast("int").alias("period"),
            F.col("match_id").cast("bigint"),
            F.col("position").cast("double").alias("value"),
        )
        out = out.unionByName(pos)
    return out
