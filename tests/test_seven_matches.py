"""Hand-worked values on seven invented matches."""

import pytest

from fixtures import seven_aliases, seven_matches
from matchlens.operators import coaches, reports, teams
from matchlens.operators.matches import curated_matches, team_matches
from matchlens.plans import league


@pytest.fixture(scope="module")
def tm(spark):
    return team_matches(curated_matches(seven_matches(spark), seven_aliases(spark))).cache()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_mean_goals_skip_null_scores(tm):
    got = as_dict(teams.avg_goals_by_team(tm), "team", "avg_goals")
    assert got == pytest.approx({"Delta": 0.0, "Beta": 0.75, "Gama": 4 / 3, "Alfa": 2.0})
    assert [r["team"] for r in teams.avg_goals_by_team(tm).collect()] == ["Delta", "Beta", "Gama", "Alfa"]


def test_mean_attendance_ignores_zero_and_missing(tm):
    got = as_dict(teams.avg_attendance_by_team(tm), "team", "avg_attendance")
    assert got == pytest.approx({"Gama": 1250.0, "Alfa": 1500.0, "Beta": 2000.0})


def test_top_wins_and_losses(tm):
    assert [tuple(r) for r in teams.top_teams(tm, "win").collect()] == [("Alfa", 3), ("Beta", 1), ("Gama", 1)]
    assert [tuple(r) for r in teams.top_teams(tm, "loss").collect()] == [
        ("Beta", 2), ("Alfa", 1), ("Delta", 1), ("Gama", 1)
    ]


def test_trends_for_one_team(tm):
    assert as_dict(teams.goals_by_season(tm, "Alfa"), "season", "avg_goals") == pytest.approx({2020: 4 / 3, 2021: 4.0})
    assert as_dict(teams.attendance_by_season(tm, "Alfa"), "season", "avg_attendance") == pytest.approx(
        {2020: 2000.0, 2021: 500.0}
    )


def test_position_trajectory_drops_null_positions(spark):
    m = curated_matches(seven_matches(spark), seven_aliases(spark))
    rows = [(r["match_round"], r["position"]) for r in teams.position_trajectory(m, "Alfa", 2020).collect()]
    assert rows == [(1, 1), (4, 2)]
    with pytest.raises(ValueError):
        teams.position_trajectory(m, "Alfa", None)


def test_coach_record_counts_null_score_as_draw(tm):
    got = {r["coach"]: (r["games"], r["wins"], r["losses"]) for r in coaches.coach_record(tm).collect()}
    assert got == {"Ana": (5, 3, 1), "Bo": (3, 1, 1), "Cy": (3, 1, 1), "Di": (1, 0, 1), "Ed": (1, 0, 1)}


def test_coach_table_threshold_is_inclusive(tm):
    rows = [tuple(r) for r in coaches.coach_table(tm, 5).collect()]
    assert rows == [("Ana", 5, 3, 60.0, "60.0%")]


def test_team_season_splits_are_zero_not_null(tm):
    got = {
        r["team"]: tuple(r)[2:]
        for r in reports.team_season_splits(tm).where("season = 2020").collect()
    }
    assert got == {"Alfa": (1, 0, 0, 1, 0, 1), "Beta": (0, 1, 1, 0, 0, 1), "Gama": (1, 0, 0, 0, 1, 0)}


def test_team_coach_splits_drop_one_sided_pairs(tm):
    got = {(r["team"], r["coach"]): tuple(r)[2:] for r in coaches.team_coach_splits(tm).collect()}
    assert got == {
        ("Alfa", "Ana"): (1, 1, 0, 2, 0, 1),
        ("Beta", "Bo"): (0, 1, 0, 1, 0, 1),
        ("Gama", "Cy"): (1, 0, 1, 0, 1, 0),
    }


def test_coach_totals_need_a_win_and_a_loss(tm):
    got = {r["coach"]: tuple(r)[1:] for r in coaches.coach_totals(tm).collect()}
    assert got == {"Ana": (3, 1, 8, 3), "Bo": (1, 1, 3, 3), "Cy": (1, 1, 4, 4)}


def test_team_record_laws(tm):
    got = {r["team"]: tuple(r)[1:] for r in teams.team_record(tm).collect()}
    assert got == {"Alfa": (5, 3, 1, 1), "Beta": (4, 1, 1, 2), "Delta": (1, 0, 0, 1), "Gama": (4, 1, 2, 1)}
    assert sum(v[1] for v in got.values()) == sum(v[3] for v in got.values())


def test_has_coach_data_on_empty_input(spark, tm):
    assert coaches.has_coach_data(tm).first()["has_coach"] is True
    assert coaches.has_coach_data(tm.limit(0)).first()["has_coach"] is False
    assert coaches.coach_ranking(tm.where("coach is null")).count() == 0


def test_season_and_side_choice(spark, tmp_path):
    """Jobs over stored tables count the chosen rows only."""
    seven_matches(spark).write.parquet(f"{tmp_path}/match_results.parquet")
    seven_aliases(spark).write.parquet(f"{tmp_path}/team_aliases.parquet")
    rows = lambda job, **choice: sorted(map(tuple, job(spark, str(tmp_path), **choice).collect()))
    assert rows(league.top_wins, season=2020) == [("Alfa", 2), ("Gama", 1)]
    assert rows(league.top_wins, season=2021, side="away") == [("Alfa", 1), ("Beta", 1)]
    assert rows(league.avg_goals_by_team, season=2021, side="home") == [("Alfa", None), ("Delta", 0.0), ("Gama", 0.0)]
    assert rows(league.coach_record, season=2020, side="home") == [("Ana", 1, 1, 0, 100.0), ("Bo", 1, 0, 0, 0.0), ("Cy", 1, 1, 0, 100.0), ("Di", 1, 0, 1, 0.0)]


def test_reports_without_the_rules_that_leave_rows_out(tm):
    assert {r["coach"] for r in coaches.coach_totals(tm).collect()} < {r["coach"] for r in coaches.coach_totals(tm, require_win_and_loss=False).collect()} == {"Ana", "Bo", "Cy", "Di", "Ed"}
    pairs = {(r["team"], r["coach"]) for r in coaches.team_coach_splits(tm, require_both_sides=False).collect()}
    assert ("Delta", "Ed") in pairs and ("Delta", "Ed") not in {(r["team"], r["coach"]) for r in coaches.team_coach_splits(tm).collect()}
