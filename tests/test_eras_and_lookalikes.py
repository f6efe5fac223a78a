"""Scoring eras against all possible cuts, and look-alike crests against a comparison of all pairs."""

from fractions import Fraction

import numpy as np

from matchlens.functions.png import encode_rgb_png
from matchlens.operators.crests import crest_lookalikes, crest_pixels
from matchlens.operators.scoring_eras import cut_eras, scoring_breaks
from matchlens.plans import inputs


def all_cuts(n, shortest):
    yield [n]
    for first in range(shortest, n - shortest + 1):
        for rest in all_cuts(n - first, shortest):
            yield [first, *[first + c for c in rest]]


def test_cuts_equal_exhaustive_search():
    rng = np.random.default_rng(1)
    for trial in range(60):
        n, shortest, penalty = int(rng.integers(1, 18)), int(rng.integers(1, 5)), int(rng.integers(0, 5))
        goals = rng.integers(0, 3, n) + (np.arange(n) > n // 2) * int(rng.integers(0, 4))

        def cost(cuts):
            parts = [[int(g) for g in goals[a:b]] for a, b in zip([0, *cuts], cuts)]
            return sum(sum(g * g for g in p) - Fraction(sum(p) ** 2, len(p)) + penalty for p in parts)

        want = min(all_cuts(n, shortest), key=lambda cuts: (cost(cuts), len(cuts), cuts))
        assert cut_eras(goals, shortest, penalty) == want


def test_eras_hold_each_game_once(spark, small_dir):
    tm = inputs.team_rows(spark, small_dir)
    rows = tm.where("goals_for is not null and match_date is not null").toPandas().sort_values(["match_date", "match_id", "side"])
    got = scoring_breaks(tm, shortest=10, penalty=4.0).toPandas().sort_values(["team", "era"])
    assert len(got) > got.team.nunique() == rows.team.nunique()
    for team, eras in got.groupby("team"):
        own = rows[rows.team == team]
        at = np.concatenate([[0], eras.games.cumsum()])
        assert at[-1] == len(own) and eras.era.tolist() == list(range(1, len(eras) + 1))
        assert np.allclose(eras.avg_goals, [own.goals_for[a:b].mean() for a, b in zip(at, at[1:])])
        assert eras.first_date.tolist() == own.match_date.iloc[at[:-1]].tolist() and eras.last_date.tolist() == own.match_date.iloc[at[1:] - 1].tolist()


def test_lookalikes_equal_all_pairs(spark, small_dir):
    rng, files = np.random.default_rng(2), {}
    for i in range(12):
        picture = rng.integers(0, 255, (5 + i, 9, 3)) // (1 + i % 3)
        files[f"{i}"] = picture
        files[f"{i} twice"] = picture.repeat(2, 0).repeat(2, 1)
        files[f"{i} near"] = np.clip(picture + rng.integers(-8, 9, picture.shape), 0, 255)
        files[f"{i} lighter"] = np.clip(picture + 7 + i % 4, 0, 255)
    content = [(name, encode_rgb_png(p.shape[1], p.shape[0], p), None, 0) for name, p in files.items()] + [("broken", b"no picture", None, 0)]
    table = spark.createDataFrame(content, "path string, content binary, modified_at timestamp, length long").unionByName(inputs.crest_files(spark, small_dir))

    def cells(width, height, rgb):
        # Enlarged so that every cell is made of whole pixels.
        large = np.asarray(rgb, np.int64).reshape(height, width, 3).repeat(8, 0).repeat(8, 1)
        return large.reshape(8, height, 8, width, 3).sum((1, 3)).ravel() / (height * width)

    means = {r.path: cells(r.width, r.height, r.rgb) for r in crest_pixels(table).collect()}
    want = {(a, b): d for a in means for b in means if a < b and (d := np.abs(means[a] - means[b]).max()) < 8.5}
    got = crest_lookalikes(table).toPandas()
    assert set(zip(got.path_a, got.path_b)) ^ set(want) == set() and len(got) == len(want) > 30
    assert all(abs(want[r.path_a, r.path_b] - r.difference) < 1e-9 for r in got.itertuples())
    assert all(r.difference == 0 for r in got.itertuples() if r.path_b == f"{r.path_a} twice")


def test_only_alike_pictures_leave_the_comparison(spark):
    # Made-up crests of one grey value on average, every second pixel lighter than the other by another amount.
    files = []
    for i in range(60):
        picture = np.full((8, 8, 3), 120)
        picture[:, ::2] += 2 * i
        picture[:, 1::2] -= 2 * i
        files.append((f"{i:02}", encode_rgb_png(8, 8, picture)))
    pairs = crest_lookalikes(spark.createDataFrame(files, "path string, content binary"))
    assert "Join" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert {(int(r.path_a), int(r.path_b), r.difference) for r in pairs.collect()} == {(i, j, 2.0 * (j - i)) for i in range(60) for j in range(i + 1, min(60, i + 5))}
