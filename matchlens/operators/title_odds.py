"""Chances of finishing first, estimated half-way through every season, next to who did.

The second half of each league table is played many times with Poisson scores.  Spark prepares each table's standings, goal
rates and open matches; the draws of one table then run in bulk in one task.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.results import count_if
from matchlens.operators.standings import TABLE_KEY, _null_safe_join, competition_points, final_standings
from matchlens.session import ship_code

#: With so many draws, an estimate is off by more than 0.04 once in some million cases.
DRAWS = 4000


#: Goals are drawn from lists of this length.
LISTED = 4096


def goal_chances(means: np.ndarray) -> np.ndarray:
    """For each Poisson mean, the chance of at most 0, 1, 2 and so on goals, up to a number that is practically never passed."""
    if (means < 0).any():
        raise ValueError("expected goals can't be negative")
    highest = means.max(initial=0)
    goals = np.arange(int(highest + 8 * highest**0.5) + 12)
    logs = goals * np.log(np.maximum(means, 1e-300))[..., None] - means[..., None] - np.cumsum(np.log(np.maximum(goals, 1)))
    chances = np.minimum(np.exp(logs).cumsum(-1), 1)
    chances[..., -1] = 1
    return chances


def first_places(teams: pd.DataFrame, matches: pd.DataFrame, draws: int, seed: int) -> np.ndarray:
    """Each team's share of draws in which it finishes first.

    ``teams`` is in order of name and has ``points``, ``goals_for`` and ``goals_against`` so far; ``matches`` has the places
    of both teams and the expected goals.
    """
    rng = np.random.default_rng(seed)
    win, draw = (int(teams[c].iat[0]) for c in ("points_win", "points_draw"))
    chances = goal_chances(matches[["mean_home", "mean_away"]].to_numpy(float).reshape(-1, 2))
    goals = np.arange(chances.shape[2])
    # Points count first, then goal difference, then goals scored, then the name: one number holds the first three.
    most = int(teams[["goals_for", "goals_against"]].to_numpy().max()) + len(matches) * len(goals) + 1
    margin = np.concatenate([goals, -goals[:0:-1]])
    worth = (win * (margin > 0) + draw * (margin == 0)) * 2 * most * most + margin * most
    start = teams["points"] * 2 * most * most + (teams["goals_for"] - teams["goals_against"]) * most + teams["goals_for"]
    order = np.repeat(start.to_numpy(np.int64)[:, None], draws, 1)
    for home, away, chance in zip(matches["home"], matches["away"], chances):
        # Each number of goals fills its share of a list; the random shift makes the rounding right on average.
        shares = np.floor(chance * LISTED + rng.random((2, 1))).astype(np.int64)
        scored, conceded = (np.repeat(goals, np.diff(s, prepend=0)).take(rng.integers(0, LISTED, draws, dtype=np.uint16).astype(np.intp)) for s in shares)
        ahead = scored - conceded
        order[home] += worth.take(ahead) + scored
        order[away] += worth.take(-ahead) + conceded
    return np.bincount(order.argmax(0), minlength=len(teams)) / draws


def title_odds(tm: DataFrame, competitions: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Every team's points, position and chance of the title after half of the rounds, and whether it came first.

    Matches of later rounds count as open, played or not.  Expected home goals are the mean of what the home team scores at
    home and what the away team concedes away, in the first half; a team without such matches takes the table's mean.
    Away goals mirror this.  Tables without a score in the first half are left out.  Draws start from a checksum of the
    table's name, so estimates can be repeated.
    """
    ship_code(tm.sparkSession)
    half = tm.groupBy(*TABLE_KEY).agg(F.floor(F.max("match_round") / 2).alias("half"))
    rows = _null_safe_join(tm, half, TABLE_KEY)
    early = F.col("match_round") <= F.col("half")
    goals = [F.when(early, F.col(c)).alias(c) for c in ("goals_for", "goals_against")]
    first_half = rows.select(*[c for c in tm.columns if c not in ("goals_for", "goals_against")], *goals)

    counted = F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull()
    sums = []
    for side in ("home", "away"):
        here = counted & (F.col("side") == side)
        sums += [count_if(here).alias(f"{side}_games"), *[F.coalesce(F.sum(F.when(here, F.col(c))), F.lit(0)).alias(f"{side}_{c}") for c in ("goals_for", "goals_against")]]
    rates = first_half.groupBy(*TABLE_KEY, "team").agg(*sums)
    teams = _null_safe_join(final_standings(first_half, competitions), rates, [*TABLE_KEY, "team"])
    champions = final_standings(tm, competitions).select(*TABLE_KEY, "team", (F.col("position") == 1).alias("champion"))
    teams = _null_safe_join(teams, champions, [*TABLE_KEY, "team"])
    teams = teams.join(competition_points(competitions), "competition", "left").fillna({"points_win": 3, "points_draw": 1})
    # Aliases make these columns new ones to Spark, so that it can tell the two sides of the grouping apart.
    to_play = rows.where(~early & (F.col("side") == "home")).select(*[F.col(c).alias(c) for c in [*TABLE_KEY, "team", "opponent"]])

    def play(key, teams: pd.DataFrame, matches: pd.DataFrame) -> pd.DataFrame:
        games = teams["home_games"].sum()
        if not games:
            return teams.head(0).assign(title_probability=0.0)[columns]
        teams = teams.sort_values("team", key=lambda names: names.str.encode("utf-8"), ignore_index=True)
        place = pd.Series(teams.index, teams["team"])
        home, away = matches["team"].map(place).to_numpy(), matches["opponent"].map(place).to_numpy()
        means = {c: teams[f"home_{c}"].sum() / games for c in ("goals_for", "goals_against")}

        def rate(side, what):
            usual = means[what] if side == "home" else means["goals_against" if what == "goals_for" else "goals_for"]
            played = teams[f"{side}_games"].to_numpy()
            return np.where(played > 0, teams[f"{side}_{what}"].to_numpy() / np.maximum(played, 1), usual)

        open_matches = pd.DataFrame({
            "home": home,
            "away": away,
            "mean_home": (rate("home", "goals_for")[home] + rate("away", "goals_against")[away]) / 2,
            "mean_away": (rate("away", "goals_for")[away] + rate("home", "goals_against")[home]) / 2,
        })
        seed = zlib.crc32(repr(tuple(map(str, key))).encode())
        return teams.assign(title_probability=first_places(teams, open_matches, draws, seed))[columns]

    columns = [*TABLE_KEY, "team", "points", "position", "title_probability", "champion"]
    schema = "competition string, group_name string, season int, team string, points bigint, position int, title_probability double, champion boolean"
    return teams.groupBy(*TABLE_KEY).cogroup(to_play.groupBy(*TABLE_KEY)).applyInPandas(play, schema)
