"""Ready-made jobs over the match tables: teams, trends, coaches and reports.

Each job takes a session and the folder holding the Parquet tables, and
returns a lazy DataFrame.  Parameterised analyses take their parameters as
keyword arguments; the defaults are all seasons, both sides and five games
for coaches.  Every overview and coach result can be had for one season or side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens.operators import coach_strength as strength
from matchlens.operators import coaches, dashboard, name_suggestions, names, reports, teams
from matchlens.operators.matches import (
    current_matches,
    team_matches,
    write_curated_matches,
)
from matchlens.operators.merged_table import merge_matches, read_merged_matches
from matchlens.plans import inputs
from matchlens.session import new_work_path
from matchlens.sources.match_csv import (
    PORTUGUESE_COLUMNS,
    conform_matches,
    matches_from_csv,
    read_matches_csv,
    write_matches_csv,
)


# Team names and domains -------------------------------------------------------


def canonical_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.canonical_team_names(inputs.deliveries(spark, data_dir), inputs.aliases(spark, data_dir))


def list_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.list_teams(inputs.deliveries(spark, data_dir), inputs.aliases(spark, data_dir))


def list_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.list_seasons(inputs.deliveries(spark, data_dir))


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.team_name_variants(inputs.deliveries(spark, data_dir), inputs.aliases(spark, data_dir))


def alias_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.alias_conflicts(inputs.aliases(spark, data_dir))


def name_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.name_spelling_groups(inputs.team_rows(spark, data_dir))


def unknown_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_suggestions.unknown_name_suggestions(inputs.deliveries(spark, data_dir), inputs.aliases(spark, data_dir))


# Match views -------------------------------------------------------------------


def upsert_current_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries into a fresh table of current matches, values as delivered."""
    path = new_work_path(spark, "current-matches")
    merge_matches(inputs.deliveries(spark, data_dir), path)
    return read_merged_matches(spark, path)


def curate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean match table partitioned by season and read it back."""
    path = new_work_path(spark, "curated-matches")
    return write_curated_matches(inputs.deliveries(spark, data_dir), inputs.aliases(spark, data_dir), path)


def team_matches_both(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_matches(inputs.matches(spark, data_dir), "both")


def team_matches_home(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_matches(inputs.matches(spark, data_dir), "home")


def team_matches_away(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_matches(inputs.matches(spark, data_dir), "away")


# League overview -----------------------------------------------------------------


def avg_goals_by_team(spark: SparkSession, data_dir: str, season: int | None = None, side: str = "both") -> DataFrame:
    return teams.avg_goals_by_team(inputs.team_rows(spark, data_dir, side, season))


def avg_attendance_by_team(spark: SparkSession, data_dir: str, season: int | None = None, side: str = "both") -> DataFrame:
    return teams.avg_attendance_by_team(inputs.team_rows(spark, data_dir, side, season))


def top_wins(spark: SparkSession, data_dir: str, k: int = 10, season: int | None = None, side: str = "both") -> DataFrame:
    return teams.top_teams(inputs.team_rows(spark, data_dir, side, season), "win", k)


def top_losses(spark: SparkSession, data_dir: str, k: int = 10, season: int | None = None, side: str = "both") -> DataFrame:
    return teams.top_teams(inputs.team_rows(spark, data_dir, side, season), "loss", k)


def team_record(spark: SparkSession, data_dir: str, season: int | None = None, side: str = "both") -> DataFrame:
    return teams.team_record(inputs.team_rows(spark, data_dir, side, season))


def league_overview(spark: SparkSession, data_dir: str, season: int | None = None, side: str = "both") -> DataFrame:
    return teams.league_overview(inputs.team_rows(spark, data_dir, side, season))


def dashboard_all_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every dashboard ranking for every season and side, so that a page view only looks rows up."""
    path = new_work_path(spark, "dashboard")
    dashboard.rankings_by_choice(inputs.team_rows(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def goals_trend_all_teams(spark: SparkSession, data_dir: str, season: int | None = None, side: str = "both") -> DataFrame:
    return teams.goals_trend_all_teams(inputs.team_rows(spark, data_dir, side, season))


def attendance_trend_all_teams(spark: SparkSession, data_dir: str, season: int | None = None, side: str = "both") -> DataFrame:
    return teams.attendance_trend_all_teams(inputs.team_rows(spark, data_dir, side, season))


def position_history_all_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return teams.position_history_all_teams(inputs.matches(spark, data_dir))


# One club -------------------------------------------------------------------------


def busiest_team(spark: SparkSession, data_dir: str) -> tuple[str, int]:
    """The default club of the one-club views and its latest season.

    The club with most team-match rows (ties by name), found by one small
    aggregate; only that one row reaches the driver.
    """
    from pyspark.sql import functions as F

    tm = inputs.team_rows(spark, data_dir)
    row = (
        tm.groupBy("team")
        .agg(F.count("*").alias("rows"), F.max("season").alias("season"))
        .orderBy(F.desc("rows"), F.asc("team"))
        .take(1)
    )
    # Without matches there is no such club, and its views are empty.
    return (row[0]["team"], row[0]["season"]) if row else ("", 0)


def _team_season(spark, data_dir, team, season, need_season):
    if team is None or (need_season and season is None):
        default_team, default_season = busiest_team(spark, data_dir)
        if team is None:
            team = default_team
        if need_season and season is None:
            season = default_season
    return team, season


def goals_by_season(spark: SparkSession, data_dir: str, team: str | None = None) -> DataFrame:
    team, _ = _team_season(spark, data_dir, team, None, False)
    return teams.goals_by_season(inputs.team_rows(spark, data_dir), team)


def goals_by_round(spark: SparkSession, data_dir: str, team: str | None = None, season: int | None = None) -> DataFrame:
    team, season = _team_season(spark, data_dir, team, season, True)
    return teams.goals_by_round(inputs.team_rows(spark, data_dir), team, season)


def attendance_by_season(spark: SparkSession, data_dir: str, team: str | None = None) -> DataFrame:
    team, _ = _team_season(spark, data_dir, team, None, False)
    return teams.attendance_by_season(inputs.team_rows(spark, data_dir), team)


def attendance_by_round(spark: SparkSession, data_dir: str, team: str | None = None, season: int | None = None) -> DataFrame:
    team, season = _team_season(spark, data_dir, team, season, True)
    return teams.attendance_by_round(inputs.team_rows(spark, data_dir), team, season)


def position_trajectory(spark: SparkSession, data_dir: str, team: str | None = None, season: int | None = None) -> DataFrame:
    team, season = _team_season(spark, data_dir, team, season, True)
    return teams.position_trajectory(inputs.matches(spark, data_dir), team, season)


def team_drilldown(
    spark: SparkSession, data_dir: str, team: str | None = None, season: int | None = None, side: str = "both"
) -> DataFrame:
    team, _ = _team_season(spark, data_dir, team, None, False)
    m = inputs.matches(spark, data_dir)
    return teams.team_drilldown(m, team_matches(m), team, season, side)


# Coaches --------------------------------------------------------------------------


def has_coach_data(spark: SparkSession, data_dir: str, season: int | None = None, side: str = "both") -> DataFrame:
    return coaches.has_coach_data(inputs.team_rows(spark, data_dir, side, season))


def coach_record(spark: SparkSession, data_dir: str, season: int | None = None, side: str = "both") -> DataFrame:
    return coaches.coach_record(inputs.team_rows(spark, data_dir, side, season))


def coach_table(
    spark: SparkSession, data_dir: str, min_games: int = 5, season: int | None = None, side: str = "both"
) -> DataFrame:
    return coaches.coach_table(inputs.team_rows(spark, data_dir, side, season), min_games)


def top_coaches(
    spark: SparkSession, data_dir: str, min_games: int = 5, k: int = 10, season: int | None = None, side: str = "both"
) -> DataFrame:
    return coaches.top_coaches(inputs.team_rows(spark, data_dir, side, season), min_games, k)


def coach_ranking(
    spark: SparkSession, data_dir: str, season: int | None = None, side: str = "both", min_games: int = 5
) -> DataFrame:
    if not 1 <= min_games <= 38:
        raise ValueError("min_games must lie between 1 and 38")
    return coaches.coach_ranking(inputs.team_rows(spark, data_dir, side, season), min_games)


def coach_totals(
    spark: SparkSession, data_dir: str, season: int | None = None, side: str = "both", require_win_and_loss: bool = True
) -> DataFrame:
    return coaches.coach_totals(inputs.team_rows(spark, data_dir, side, season), require_win_and_loss)


def team_coach_splits(
    spark: SparkSession, data_dir: str, season: int | None = None, require_both_sides: bool = True
) -> DataFrame:
    return coaches.team_coach_splits(inputs.team_rows(spark, data_dir, season=season), require_both_sides)


def coach_report_omissions(spark: SparkSession, data_dir: str, season: int | None = None, side: str = "both") -> DataFrame:
    return coaches.coach_report_omissions(inputs.team_rows(spark, data_dir, side, season))


def coach_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return coaches.coach_spells(inputs.team_rows(spark, data_dir))


def coach_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return coaches.coach_change_effect(inputs.team_rows(spark, data_dir))


def coach_double_duty(spark: SparkSession, data_dir: str) -> DataFrame:
    return coaches.coach_double_duty(inputs.team_rows(spark, data_dir))


def coach_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    return strength.coach_strength(inputs.matches(spark, data_dir))


# Reports --------------------------------------------------------------------------


def team_season_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.team_season_splits(inputs.team_rows(spark, data_dir))


def write_result_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three result reports under a fresh folder of the shared work area."""
    folder = new_work_path(spark, "result-reports")
    return reports.write_result_reports(inputs.team_rows(spark, data_dir), folder)


# CSV files -----------------------------------------------------------------------------


def match_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current matches as a CSV file under Portuguese column names and read them back.

    Exercises the CSV reader end to end: columns bound by name, integers
    cast from text, optional columns restored.
    """
    path = new_work_path(spark, "match-csv")
    write_matches_csv(current_matches(inputs.deliveries(spark, data_dir)), path, portuguese_names=True, compression="snappy")
    return conform_matches(read_matches_csv(spark, path))


def dashboard_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's rankings from a plain match CSV without match ids or delivery times.

    The file is written from the current matches, values as delivered, under
    the Portuguese column names.
    """
    path = new_work_path(spark, "plain-match-csv")
    current = current_matches(inputs.deliveries(spark, data_dir))
    write_matches_csv(current.select(*PORTUGUESE_COLUMNS.values()), path, portuguese_names=True)
    return dashboard.dashboard(team_matches(matches_from_csv(spark, path, inputs.aliases(spark, data_dir))))
