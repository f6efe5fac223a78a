"""Promotions, relegations and missing fixtures on invented leagues whose outcome is known, and views without matches."""

import pytest

from matchlens.operators import fixtures
from matchlens.operators.matches import team_matches
from matchlens.plans import insights, league
from matchlens.sources.tables import MATCH_SCHEMA, PYRAMID_COLUMNS


def games(spark, rows):
    """(competition, season, home, away) as matches without a group, date or score."""
    return spark.createDataFrame([(i, c, None, s, 1, None, None, None, h, a, *[None] * 7) for i, (c, s, h, a) in enumerate(rows)], MATCH_SCHEMA)


def test_swapped_and_repeated_fixtures(spark):
    full = [("L", 2000, h, a) for h in "ABC" for a in "ABC" if h != a]
    swapped = [("L", 2000, "B", "A") if g[2:] == ("A", "B") else g for g in full] + [("L", 2000, "C", "C"), ("L", 2001, "A", "B")]
    got = fixtures.missing_fixtures(team_matches(games(spark, swapped))).select("season", "home_team", "away_team", "matches", "reverse_matches")
    assert sorted(map(tuple, got.collect())) == [(2000, "A", "B", 0, 2), (2000, "B", "A", 2, 0), (2001, "B", "A", 0, 1)]


def test_points_of_relegated_and_safe_teams(spark):
    rows = [(1, 2000, "A", "B", 1, 0), (1, 2000, "B", "C", 2, 2), (1, 2000, "C", "A", None, None), (1, 2001, "A", "D", 0, 0), (2, 2001, "B", "C", 0, 0), (1, 2002, "D", "E", 0, 0)]
    table = spark.createDataFrame([(i, "X", t, s, 1, None, h, a, g, o) for i, (t, s, h, a, g, o) in enumerate(rows)], ", ".join(map(" ".join, PYRAMID_COLUMNS)))
    assert list(map(tuple, fixtures.points_to_stay_up(table).collect())) == [("X", 1, 2000, 2, 1, 3)]


def test_views_without_matches(spark, tmp_path):
    games(spark, []).write.parquet(f"{tmp_path}/match_results.parquet")
    spark.createDataFrame([], "alias string, canonical string").write.parquet(f"{tmp_path}/team_aliases.parquet")
    for job in (league.goals_by_season, league.goals_by_round, league.position_trajectory, league.coach_double_duty, league.unknown_name_suggestions, insights.match_preview_facts, insights.scoring_breaks):
        assert job(spark, str(tmp_path)).count() == 0
    with pytest.raises(ValueError, match="earlier"):
        insights.outcome_probability_model(spark, str(tmp_path))
