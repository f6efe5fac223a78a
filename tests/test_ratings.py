"""Ratings compared with direct computations written in plain Python and NumPy."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchlens.operators import ratings
from matchlens.plans import inputs


@pytest.fixture(scope="module")
def matches(spark, small_dir):
    return inputs.matches(spark, small_dir).cache()


def scored_rows(matches):
    return [
        r.asDict()
        for r in matches.where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()).collect()
    ]


@pytest.mark.parametrize("years", [1, 4, 100])
def test_elo_equals_date_by_date_loop(spark, matches, years):
    rows = [r for r in scored_rows(matches) if r["match_date"] is not None]
    rows.sort(key=lambda r: (r["match_date"], r["match_id"]))
    rating, games = {}, {}
    by_date = {}
    for r in rows:
        by_date.setdefault(r["match_date"], []).append(r)
    for day in sorted(by_date):
        delta = {}
        for r in by_date[day]:
            h, a = r["home_team"], r["away_team"]
            rh, ra = rating.get(h, 1500.0), rating.get(a, 1500.0)
            e = 1 / (1 + 10 ** ((ra - rh) / 400))
            s = 1.0 if r["home_goals"] > r["away_goals"] else 0.5 if r["home_goals"] == r["away_goals"] else 0.0
            delta[h] = delta.get(h, 0) + 20 * (s - e)
            delta[a] = delta.get(a, 0) - 20 * (s - e)
            games[h] = games.get(h, 0) + 1
            games[a] = games.get(a, 0) + 1
        for t, d in delta.items():
            rating[t] = rating.get(t, 1500.0) + d
    got = {r["team"]: (r["rating"], r["matches"]) for r in ratings.elo_ratings(matches, years).collect()}
    assert set(got) == set(rating)
    for team, (value, n) in got.items():
        assert value == pytest.approx(rating[team], abs=1e-9)
        assert n == games[team]


def test_elo_without_dated_results_is_empty(matches):
    assert ratings.elo_ratings(matches.withColumn("match_date", F.lit(None).cast("date"))).collect() == []


def test_colley_solves_the_system_and_averages_half(spark, matches):
    got = ratings.colley_ratings(matches).collect()
    by_table = {}
    for r in got:
        by_table.setdefault((r["competition"], r["group_name"], r["season"]), {})[r["team"]] = r["rating"]
    rows = scored_rows(matches)
    for key, table in list(by_table.items())[:25]:
        assert sum(table.values()) / len(table) == pytest.approx(0.5)
        teams = sorted(table)
        idx = {t: i for i, t in enumerate(teams)}
        c = 2 * np.eye(len(teams))
        b = np.ones(len(teams))
        for r in rows:
            if (r["competition"], r["group_name"], r["season"]) != key:
                continue
            i, j = idx[r["home_team"]], idx[r["away_team"]]
            c[i, i] += 1
            c[j, j] += 1
            c[i, j] -= 1
            c[j, i] -= 1
            if r["home_goals"] != r["away_goals"]:
                w, l_ = (i, j) if r["home_goals"] > r["away_goals"] else (j, i)
                b[w] += 0.5
                b[l_] -= 0.5
        expected = np.linalg.solve(c, b)
        assert [table[t] for t in teams] == pytest.approx(list(expected))


def test_poisson_fit_is_a_stationary_point(spark, matches):
    got = ratings.poisson_team_strength(matches).collect()
    assert got
    by_table = {}
    for r in got:
        by_table.setdefault((r["competition"], r["group_name"], r["season"]), []).append(r)
    rows = scored_rows(matches)
    for key, teams in list(by_table.items())[:20]:
        att = {r["team"]: r["attack"] for r in teams}
        dfn = {r["team"]: r["defence"] for r in teams}
        mu, home = teams[0]["mu"], teams[0]["home"]
        assert sum(att.values()) == pytest.approx(0, abs=1e-8)
        assert sum(dfn.values()) == pytest.approx(0, abs=1e-8)
        # Score equations: expected goals equal observed goals in total, at home, and per team.
        exp_total = obs_total = exp_home = obs_home = 0.0
        for r in rows:
            if (r["competition"], r["group_name"], r["season"]) != key:
                continue
            lh = math.exp(mu + home + att[r["home_team"]] - dfn[r["away_team"]])
            la = math.exp(mu + att[r["away_team"]] - dfn[r["home_team"]])
            exp_total += lh + la
            obs_total += r["home_goals"] + r["away_goals"]
            exp_home += lh
            obs_home += r["home_goals"]
        assert exp_total == pytest.approx(obs_total, rel=1e-6)
        assert exp_home == pytest.approx(obs_home, rel=1e-6)


def test_poisson_leaves_out_tables_without_a_maximum(spark):
    from matchlens.sources.tables import MATCH_SCHEMA
    import datetime as dt

    # Invented table where 'C' never scores: no finite maximum.
    rows = []
    for i, (h, a, hg, ag) in enumerate([("A", "B", 2, 1), ("B", "C", 1, 0), ("C", "A", 0, 3), ("A", "C", 1, 0)]):
        rows.append((i, "T", None, 2020, i + 1, dt.date(2020, 1, i + 1), None, None, h, a, hg, ag, None, None, None, None,
                     dt.datetime(2020, 1, i + 1)))
    frame = spark.createDataFrame(rows, MATCH_SCHEMA)
    assert ratings.poisson_team_strength(frame).count() == 0


def _largest_exponent(table, ridge):
    """Largest fitted log mean in absolute value, with a penalty of ``ridge`` on squared parameters."""
    teams = sorted({t for row in table for t in row[:2]})
    x, y = [], []
    for home, away, home_goals, away_goals in table:
        for scorer, conceder, at_home, goals in ((home, away, 1, home_goals), (away, home, 0, away_goals)):
            x.append([1.0, at_home, *[t == scorer for t in teams], *[-(t == conceder) for t in teams]])
            y.append(goals)
    x, y = np.array(x, dtype=float), np.array(y, dtype=float)
    beta = np.zeros(x.shape[1])
    for _ in range(200):
        mean = np.exp(x @ beta)
        step = np.linalg.solve(x.T @ (x * mean[:, None]) + ridge * np.eye(len(beta)), x.T @ (y - mean) - ridge * beta)
        beta += step * min(1.0, 1.0 / np.abs(step).max())
    return np.abs(x @ beta).max()


def test_poisson_keeps_exactly_the_tables_with_a_maximum():
    # Random invented tables of four teams that meet once.  Without a maximum, fitted means run away as the penalty shrinks.
    rng = np.random.default_rng(5)
    kept = 0
    for _ in range(80):
        table = [(h, a, *rng.poisson(1.0, 2)) for h, a in ["AB", "CA", "AD", "BC", "DB", "CD"]]
        frame = pd.DataFrame([(h, a, 1, hg, ag) for h, a, hg, ag in table], columns=["home_team", "away_team", "n", "hg", "ag"])
        runs_away = _largest_exponent(table, 1e-9) > _largest_exponent(table, 1e-6) + 1
        fitted = ratings._poisson_fit(frame) is not None
        assert fitted != runs_away, table
        kept += fitted
    assert 10 < kept < 70
