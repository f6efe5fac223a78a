"""Coach effects against a dense solution, and title odds against full enumeration on tiny tables."""

import itertools
import math
import random

import numpy as np
import pytest

import fixtures
from matchlens.operators.matches import team_matches
from matchlens.operators.title_odds import goal_chances, title_odds
from matchlens.sources.tables import MATCH_SCHEMA


def dense_effects(rows):
    names = sorted({("t", r[c]) for r in rows for c in ("home_team", "away_team")} | {("c", r[c]) for r in rows for c in ("home_coach", "away_coach")})
    place = {name: i for i, name in enumerate(names)}
    x, y = np.zeros((len(rows), len(names) + 1)), np.zeros(len(rows))
    x[:, -1] = 1
    for i, r in enumerate(rows):
        y[i] = r["home_goals"] - r["away_goals"]
        for kind, what in (("t", "team"), ("c", "coach")):
            x[i, place[kind, r[f"home_{what}"]]] += 1
            x[i, place[kind, r[f"away_{what}"]]] -= 1
    penalty = 10 * np.eye(len(names) + 1)
    penalty[-1, -1] = 0
    solution = np.linalg.solve(x.T @ x + penalty, x.T @ y)
    return {name: solution[i] for (kind, name), i in place.items() if kind == "c"}


def exact_odds(table, half, win=3, draw=1):
    """Enumerate all scores up to 9 goals a side."""
    early = [m for m in table if m[0] <= half and m[3] is not None]
    teams = sorted({t for m in table for t in m[1:3]})
    mean = lambda values, usual: np.mean(values) if values else usual
    home, away = np.mean([m[3] for m in early]), np.mean([m[4] for m in early])
    chance = lambda k, m: math.exp(-m) * m**k / math.factorial(k)
    options = []
    for _, h, a, _, _ in (m for m in table if m[0] > half):
        mh = (mean([m[3] for m in early if m[1] == h], home) + mean([m[3] for m in early if m[2] == a], home)) / 2
        ma = (mean([m[4] for m in early if m[2] == a], away) + mean([m[4] for m in early if m[1] == h], away)) / 2
        options.append([(h, a, i, j, chance(i, mh) * chance(j, ma)) for i in range(10) for j in range(10)])
    odds = dict.fromkeys(teams, 0.0)
    for play in itertools.product(*options):
        total = {t: [0, 0, 0] for t in teams}
        for h, a, i, j in [m[1:] for m in early] + [p[:4] for p in play]:
            for t, gf, ga in ((h, i, j), (a, j, i)):
                total[t][0] += win if gf > ga else draw * (gf == ga)
                total[t][1] += gf - ga
                total[t][2] += gf
        odds[min(teams, key=lambda t: ([-v for v in total[t]], t))] += math.prod(p[4] for p in play)
    return odds


def test_title_odds_equal_enumeration(spark):
    pick, rows, want = random.Random(5), [], {}
    for season in range(2000, 2012):
        goals = lambda: pick.choice([0, 0, 1, 1, 2, 3])
        table = [(1, "A", "Bé", goals(), goals()), (1, "C", "B", None if season % 3 == 0 else goals(), 0), (2, "B", "A", goals(), goals()), (3, "C", "A", goals(), goals()), (4, "Bé", "C", None, None)]
        table = [(r, h, a, g, None if g is None else x) for r, h, a, g, x in table]
        want |= {(season, t): p for t, p in exact_odds(table, 2).items()}
        rows += [(len(rows) + i, "X", "g" if season % 2 else None, season, r, None, None, None, h, a, g, x, *[None] * 5) for i, (r, h, a, g, x) in enumerate(table)]
    rows += [(900, "X", None, 1990, 1, None, None, None, "A", "B", 1, 0, *[None] * 5), (901, "Y", None, 1990, 4, None, None, None, "A", "B", 1, 0, *[None] * 5)]
    matches = spark.createDataFrame(rows, MATCH_SCHEMA)
    got = title_odds(team_matches(matches), fixtures.competitions(spark)).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples():
        assert r.title_probability == pytest.approx(want[r.season, r.team], abs=0.04)
    assert np.allclose(got.groupby("season").title_probability.sum(), 1)
    assert got.groupby("season").champion.sum().eq(1).all()
    assert got.groupby("season").position.max().eq(4).all()


def test_goal_chances_are_poisson_sums():
    chances = goal_chances(np.array([[0.0, 1.3], [40.0, 2.5]]))
    for mean, got in zip((0.0, 1.3, 40.0, 2.5), chances.reshape(4, -1)):
        want = np.cumsum([math.exp(-mean) * mean**k / math.factorial(k) for k in range(len(got))])
        assert np.allclose(got, want, atol=1e-9)
