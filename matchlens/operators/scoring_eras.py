"""Find when a club's scoring level changed lastingly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.session import ship_code

#: Costs this close are equal; they differ by rounding alone.
CLOSE = 1e-9


def cut_eras(goals: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Where each era ends in the cut of least squared differences from the era's mean plus ``penalty`` per era.

    Of equal cuts, the one with fewest eras counts, then the one whose first era that differs is shorter.  The best cut of
    the games from i on is found for every i, from the last to the first.  An end that is worse at i than starting anew there
    stays worse for all eras that begin ``shortest`` games earlier, and is not tried for them again.
    """
    n = len(goals)
    if n < 2 * shortest:
        return [n]
    total, squares = (np.concatenate([[0], np.cumsum(x, dtype=np.int64)]) for x in (goals, goals.astype(np.int64) ** 2))
    cost, eras, end = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    cost[n] = 0
    ends, tried_from = np.array([n]), np.array([-1])
    for i in range(n - shortest, -1, -1):
        if i + shortest < n and np.isfinite(cost[i + shortest]):
            ends, tried_from = np.append(ends, i + shortest), np.append(tried_from, -1)
        kept = tried_from < i
        ends, tried_from = ends[kept], tried_from[kept]
        spread = squares[ends] - squares[i] - (total[ends] - total[i]) ** 2 / (ends - i) + cost[ends]
        best = np.flatnonzero(spread <= spread.min() + CLOSE)
        first = best[np.lexsort((ends[best], eras[ends[best]]))[0]]
        cost[i], eras[i], end[i] = spread[first] + penalty, eras[ends[first]] + 1, ends[first]
        worse = (spread > cost[i] + CLOSE) & (tried_from < 0)
        tried_from[worse] = i - shortest
    cuts, at = [], 0
    while at < n:
        at = int(end[at])
        cuts.append(at)
    return cuts


def scoring_breaks(tm: DataFrame, shortest: int = 38, penalty: float = 15.0) -> DataFrame:
    """Each team's history cut into eras of a steady scoring level: (team, era, first_date, last_date, games, avg_goals).

    Eras have at least ``shortest`` games with a score and date, a full season.  They may run across seasons and competitions.
    A change must lower the squared errors by more than ``penalty`` to begin a new one.  Each task holds one team's games.
    """
    ship_code(tm.sparkSession)
    schema = "team string, era int, first_date date, last_date date, games bigint, avg_goals double"

    def eras(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["match_date", "match_id", "side"], ignore_index=True)
        goals = rows["goals_for"].to_numpy(np.int64)
        cuts = cut_eras(goals, shortest, penalty)
        out = [(rows["team"][0], k, rows["match_date"][a], rows["match_date"][b - 1], b - a, goals[a:b].mean()) for k, (a, b) in enumerate(zip([0, *cuts], cuts), 1)]
        return pd.DataFrame(out, columns=["team", "era", "first_date", "last_date", "games", "avg_goals"])

    rows = tm.select("team", "match_date", "match_id", "side", "goals_for").where(F.col("goals_for").isNotNull() & F.col("match_date").isNotNull())
    return rows.groupBy("team").applyInPandas(eras, schema)
