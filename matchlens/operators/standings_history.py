"""League tables as they were known at any past moment.

Every delivered version of a match holds from its delivery until the next one.  Each end adds or takes away that version's
goals and points, so running sums give each team's totals after every change.  One task goes through the moments of one
league table, puts its teams in order at each, and returns only the periods in which a team stood the same.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.operators.matches import clean_team_names, distinct_versions
from matchlens.operators.standings import TABLE_KEY, competition_points
from matchlens.session import ship_code

TOTALS = ["matches", "played", "goals_for", "goals_against", "points"]
SHOWN = ["played", "goals_for", "goals_against", "points", "position"]
#: So many places of teams are worked out at a time, however long a table's history is.
PLACES = 500_000
#: The end of a period that still holds.
OPEN = 2**63 - 1


def _changes(deliveries: DataFrame, aliases: DataFrame, competitions: DataFrame) -> DataFrame:
    """By how much each version of a match changes its two teams' totals, at its delivery and at the next one's."""
    versions = distinct_versions(deliveries.select("match_id", "updated_at", *TABLE_KEY, "home_team", "away_team", "home_goals", "away_goals"))
    versions = clean_team_names(versions, aliases).join(competition_points(competitions), "competition", "left")
    scored = (F.col("home_goals") + F.col("away_goals")).isNotNull()

    def side(a, b):
        goals, against = F.col(f"{a}_goals"), F.col(f"{b}_goals")
        points = F.when(goals > against, F.coalesce("points_win", F.lit(3))).when(goals == against, F.coalesce("points_draw", F.lit(1)))
        values = {"goals_for": F.when(scored, goals), "goals_against": F.when(scored, against), "points": points}
        return F.struct(F.col(f"{a}_team").alias("team"), *[F.coalesce(v, F.lit(0)).alias(k) for k, v in values.items()])

    ends = F.array(F.struct(F.unix_micros("updated_at").alias("at"), F.lit(1).alias("matches")), F.struct(F.unix_micros("next_at").alias("at"), F.lit(-1).alias("matches")))
    rows = versions.select(*TABLE_KEY, scored.cast("int").alias("played"), F.explode(F.array(side("home", "away"), side("away", "home"))).alias("s"), ends.alias("ends"))
    return rows.select(*TABLE_KEY, "played", "s.*", F.explode("ends").alias("e")).select(*TABLE_KEY, "played", "team", "goals_for", "goals_against", "points", "e.*").where("at is not null")


def team_periods(changes: pd.DataFrame) -> pd.DataFrame:
    """The periods in which each team of one table stood the same: (team, valid_from, valid_to, ``SHOWN``)."""
    names = np.array(sorted(changes["team"].unique(), key=lambda name: name.encode()), dtype=object)
    team = pd.Series(range(len(names)), names)[changes["team"]].to_numpy()
    moments, moment = np.unique(changes["at"].to_numpy(), return_inverse=True)
    sign = changes["matches"].to_numpy(np.int64)
    values = np.stack([sign, *(changes[c].to_numpy(np.int64) * sign for c in TOTALS[1:])])
    order = np.argsort(moment, kind="stable")
    moment, team, values = moment[order], team[order], values[:, order]

    totals, before, found = np.zeros((len(TOTALS), 1, len(names)), np.int64), np.zeros((len(SHOWN), 1, len(names)), np.int64), []
    step = max(1, PLACES // len(names))
    for begin in range(0, len(moments), step):
        size = min(step, len(moments) - begin)
        rows = slice(*np.searchsorted(moment, [begin, begin + size]))
        change = np.zeros((len(TOTALS), size, len(names)), np.int64)
        for total, value in zip(change, values[:, rows]):
            np.add.at(total, (moment[rows] - begin, team[rows]), value)
        sums = change.cumsum(1) + totals
        totals = sums[:, -1:]
        matches, played, scored, conceded, points = sums
        # Teams without a known match have left the table and stand behind all others.
        by_place = np.lexsort((-scored, conceded - scored, -points, matches <= 0), axis=1)
        position = np.empty_like(by_place)
        np.put_along_axis(position, by_place, np.arange(1, len(names) + 1)[None, :], 1)
        state = np.stack([played, scored, conceded, points, position]) * (matches > 0)
        differs = (state != np.concatenate([before, state[:, :-1]], 1)).any(0)
        before = state[:, -1:]
        at, who = np.nonzero(differs)
        found.append(np.vstack([who, moments[begin + at], state[:, at, who]]))
    who, since, *state = (found := np.concatenate(found, 1))[:, np.lexsort((found[1], found[0]))]
    until = np.append(np.where(who[1:] == who[:-1], since[1:], OPEN), OPEN)
    periods = pd.DataFrame({"team": names[who], "valid_from": since, "valid_to": until, **dict(zip(SHOWN, state))})
    return periods[periods["position"] > 0]


def standings_as_known(deliveries: DataFrame, aliases: DataFrame, competitions: DataFrame) -> DataFrame:
    """Every team's place in its tables, with the period in which it stood so by the deliveries up to then.

    One row per table, team and longest unbroken period with the same games, goals, points and position.  ``valid_from``
    is the delivery time that begins it and ``valid_to`` the one that ends it, null while it holds.  Filtering by a moment
    gives the tables as they could be published then.
    """
    ship_code(deliveries.sparkSession)
    schema = "competition string, group_name string, season int, team string, valid_from bigint, valid_to bigint, played bigint, goals_for bigint, goals_against bigint, points bigint, position int"

    def periods(key, changes: pd.DataFrame) -> pd.DataFrame:
        return team_periods(changes).assign(**dict(zip(TABLE_KEY, key)))[[*TABLE_KEY, "team", "valid_from", "valid_to", *SHOWN]]

    found = _changes(deliveries, aliases, competitions).groupBy(*TABLE_KEY).applyInPandas(periods, schema)
    valid_to = F.timestamp_micros(F.nullif("valid_to", F.lit(OPEN)))
    return found.withColumns({"valid_from": F.timestamp_micros("valid_from"), "valid_to": valid_to})
