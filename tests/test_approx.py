"""Approximate aggregates stay inside their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from matchlens.operators import stats
from matchlens.operators.matches import current_matches
from matchlens.plans import inputs


@pytest.fixture(scope="module", params=["small", "odd"])
def data(request, spark, small_dir, data_root):
    import os

    d = small_dir if request.param == "small" else os.path.join(data_root, "odd")
    return d


def rank_ok(values, value, q):
    values = sorted(values)
    n = len(values)
    bound = max(1, math.ceil(0.01 * n))
    target = q * n
    ranks = [i for i, v in enumerate(values) if v == value]
    return any(abs(r - target) <= bound or abs(r + 1 - target) <= bound for r in ranks)


def test_median_attendance_rank_error(spark, data):
    tm = inputs.team_rows(spark, data)
    exact = {}
    for r in tm.where(F.col("attendance") > 0).select("team", "attendance").collect():
        exact.setdefault(r["team"], []).append(r["attendance"])
    got = {r["team"]: r["median_attendance"] for r in stats.approx_median_attendance_by_team(tm).collect()}
    assert set(got) == set(exact)
    for team, value in got.items():
        assert rank_ok(exact[team], value, 0.5), team


def test_quantiles_rank_error(spark, data):
    m = current_matches(inputs.deliveries(spark, data))
    exact = {}
    for r in m.where(F.col("attendance") > 0).select("competition", "season", "attendance").collect():
        exact.setdefault((r["competition"], r["season"]), []).append(r["attendance"])
    for r in stats.approx_attendance_quantiles(m).collect():
        values = exact[(r["competition"], r["season"])]
        assert r["p10"] <= r["p50"] <= r["p90"]
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            assert rank_ok(values, v, q)


def test_distinct_counts_within_five_percent(spark, data):
    m = inputs.matches(spark, data)
    teams, coaches = {}, {}
    for r in m.select("season", "home_team", "away_team", "home_coach", "away_coach").collect():
        teams.setdefault(r["season"], set()).update([r["home_team"], r["away_team"]])
        coaches.setdefault(r["season"], set()).update(c for c in (r["home_coach"], r["away_coach"]) if c is not None)
    for r in stats.approx_distinct_teams_by_season(m).collect():
        assert abs(r["teams"] - len(teams[r["season"]])) <= 0.05 * len(teams[r["season"]])
        assert abs(r["coaches"] - len(coaches[r["season"]])) <= 0.05 * max(1, len(coaches[r["season"]]))


def test_merged_sketches_answer_for_any_seasons(spark, data):
    tm = inputs.team_rows(spark, data)
    sketches = stats.attendance_sketches(tm).checkpoint()
    for chosen in ("season % 2 = 0", "side = 'home'", "season > 2010 and side = 'away'"):
        crowds = {}
        for r in tm.where(chosen).where("attendance > 0").select("team", "attendance").collect():
            crowds.setdefault(r.team, []).append(r.attendance)
        got = {r.team: r for r in stats.attendance_from_sketches(sketches.where(chosen), "team").collect()}
        assert set(got) == set(crowds)
        for team, values in crowds.items():
            assert got[team].crowds == len(values)
            assert all(rank_ok(values, got[team][f"p{q}"], q / 100) for q in (10, 50, 90))
