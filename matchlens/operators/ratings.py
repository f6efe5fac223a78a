"""Team ratings: Colley and Poisson strengths per league table, Elo over all results.

Colley and Poisson are solved per table.  Spark first reduces each table's
matches to sufficient statistics (one row per team pair), so the grouped
NumPy solve sees at most teams x teams rows however many seasons of matches
there are.  Elo is a sequential recurrence over dates; it is run per
connected component of the "played each other" graph, streaming each
component's matches in date order and holding only the ratings in memory.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.operators.stats import scored
from matchlens.session import new_work_path, ship_code

TABLE_KEY = ["competition", "group_name", "season"]


def _pair_stats(matches: DataFrame) -> DataFrame:
    """Per table and (home, away) pair: matches, goals and results."""
    return (
        scored(matches)
        .groupBy(*TABLE_KEY, "home_team", "away_team")
        .agg(
            F.count("*").alias("n"),
            F.sum("home_goals").cast("double").alias("hg"),
            F.sum("away_goals").cast("double").alias("ag"),
            F.count_if(F.col("home_goals") > F.col("away_goals")).alias("hw"),
            F.count_if(F.col("home_goals") < F.col("away_goals")).alias("aw"),
        )
    )


# Colley -----------------------------------------------------------------------------

COLLEY_SCHEMA = "competition string, group_name string, season int, team string, rating double"


def _colley_solve(pdf: pd.DataFrame) -> pd.DataFrame:
    teams = sorted(set(pdf["home_team"]) | set(pdf["away_team"]))
    index = {t: i for i, t in enumerate(teams)}
    size = len(teams)
    c = 2.0 * np.eye(size)
    b = np.ones(size)
    h = pdf["home_team"].map(index).to_numpy()
    a = pdf["away_team"].map(index).to_numpy()
    n = pdf["n"].to_numpy(dtype=float)
    hw = pdf["hw"].to_numpy(dtype=float)
    aw = pdf["aw"].to_numpy(dtype=float)
    np.add.at(c, (h, h), n)
    np.add.at(c, (a, a), n)
    np.add.at(c, (h, a), -n)
    np.add.at(c, (a, h), -n)
    np.add.at(b, h, (hw - aw) / 2.0)
    np.add.at(b, a, (aw - hw) / 2.0)
    rating = np.linalg.solve(c, b)
    first = pdf.iloc[0]
    return pd.DataFrame(
        {
            "competition": first["competition"],
            "group_name": first["group_name"],
            "season": int(first["season"]),
            "team": teams,
            "rating": rating,
        }
    )


def colley_ratings(matches: DataFrame) -> DataFrame:
    """Colley rating of every team of every table, from wins and losses alone.

    Solves (2 + n_i) r_i - sum_j n_ij r_j = 1 + (w_i - l_i) / 2 per table;
    draws count in n but not in w or l.  Ratings of a table average 0.5.
    """
    ship_code(matches.sparkSession)
    stats = _pair_stats(matches).select(*TABLE_KEY, "home_team", "away_team", "n", "hw", "aw")
    return stats.groupBy(*TABLE_KEY).applyInPandas(_colley_solve, COLLEY_SCHEMA)


# Poisson ------------------------------------------------------------------------------

POISSON_SCHEMA = (
    "competition string, group_name string, season int, team string, "
    "attack double, defence double, mu double, home double"
)


def _has_maximum(scorer, conceder, at_home, goals, size: int) -> bool:
    """Whether the Poisson likelihood of a table has exactly one finite maximum.

    It has none when parameters can move for ever without lowering the
    likelihood: the expected goals of every pairing that scored stay as they
    are, and those of goalless pairings never rise.  Such a move assigns a
    change to each team's attack and defence and to the home effect (which can
    be scaled to -1, 0 or 1), so it solves a system of difference constraints.
    Shortest paths over attacks and defences decide it: without a home effect
    every node must reach every other, and with one a negative cycle must rule
    the move out.
    """
    defence = size + conceder
    scored = goals > 0
    for home in (-1.0, 1.0):
        shift = home * at_home
        far = np.full((2 * size, 2 * size), np.inf)
        np.fill_diagonal(far, 0.0)
        np.minimum.at(far, (defence, scorer), -shift)
        np.minimum.at(far, (scorer[scored], defence[scored]), shift[scored])
        for via in range(2 * size):
            # The lower bound keeps negative cycles from growing beyond what a float holds.
            far = np.maximum(np.minimum(far, far[:, [via]] + far[[via], :]), -4.0 * size)
        if np.isinf(far).any() or not (np.diag(far) < 0).any():
            return False
    return True


def _poisson_fit(pdf: pd.DataFrame):
    """Maximum likelihood of the independent Poisson model for one table.

    Home goals ~ Poisson(exp(mu + home + attack_h - defence_a)), away goals
    ~ Poisson(exp(mu + attack_a - defence_h)), attack and defence summing to
    zero.  Newton's method on the concave log-likelihood with step halving,
    until no step raises it.  Returns None when there is no single maximum.
    """
    teams = sorted(set(pdf["home_team"]) | set(pdf["away_team"]))
    size = len(teams)
    if size < 2:
        return None
    index = {t: i for i, t in enumerate(teams)}
    h = pdf["home_team"].map(index).to_numpy()
    a = pdf["away_team"].map(index).to_numpy()
    n = pdf["n"].to_numpy(dtype=float)
    hg = pdf["hg"].to_numpy(dtype=float)
    ag = pdf["ag"].to_numpy(dtype=float)

    # Effect coding: the last team's attack and defence are minus the sum of the others.
    def coding(idx):
        m = np.zeros((len(idx), size - 1))
        for row, t in enumerate(idx):
            if t < size - 1:
                m[row, t] = 1.0
            else:
                m[row, :] = -1.0
        return m

    att_h, att_a, def_h, def_a = coding(h), coding(a), coding(h), coding(a)
    ones = np.ones((len(n), 1))
    zeros = np.zeros((len(n), 1))
    # Observations: home-goal rows then away-goal rows; columns mu, home, attack, defence.
    x = np.vstack(
        [
            np.hstack([ones, ones, att_h, -def_a]),
            np.hstack([ones, zeros, att_a, -def_h]),
        ]
    )
    y = np.concatenate([hg, ag])
    w = np.concatenate([n, n])
    at_home = np.repeat([1.0, 0.0], len(n))
    if not _has_maximum(np.concatenate([h, a]), np.concatenate([a, h]), at_home, y, size):
        return None
    beta = np.zeros(x.shape[1])
    beta[0] = np.log(y.sum() / w.sum())

    def loglik(b):
        eta = x @ b
        return float(np.sum(y * eta - w * np.exp(eta)))

    current = loglik(beta)
    while True:
        expected = w * np.exp(x @ beta)
        step = np.linalg.solve(x.T @ (x * expected[:, None]), x.T @ (y - expected))
        size_of_step = 1.0
        while size_of_step > 1e-12 and not loglik(beta + size_of_step * step) > current:
            size_of_step /= 2.0
        if size_of_step <= 1e-12:
            # Rounding hides any further gain; the last full step still sharpens the parameters.
            beta = beta + step
            break
        beta = beta + size_of_step * step
        current = loglik(beta)
    attack = np.append(beta[2 : 2 + size - 1], -beta[2 : 2 + size - 1].sum())
    defence = np.append(beta[2 + size - 1 :], -beta[2 + size - 1 :].sum())
    return teams, attack, defence, float(beta[0]), float(beta[1])


def _poisson_table(pdf: pd.DataFrame) -> pd.DataFrame:
    empty = pd.DataFrame(columns=["competition", "group_name", "season", "team", "attack", "defence", "mu", "home"])
    fit = _poisson_fit(pdf)
    if fit is None:
        return empty
    teams, attack, defence, mu, home = fit
    first = pdf.iloc[0]
    return pd.DataFrame(
        {
            "competition": first["competition"],
            "group_name": first["group_name"],
            "season": int(first["season"]),
            "team": teams,
            "attack": attack,
            "defence": defence,
            "mu": mu,
            "home": home,
        }
    )


def poisson_team_strength(matches: DataFrame) -> DataFrame:
    """Attack and defence strengths per team and table by maximum likelihood."""
    ship_code(matches.sparkSession)
    stats = _pair_stats(matches).select(*TABLE_KEY, "home_team", "away_team", "n", "hg", "ag")
    return stats.groupBy(*TABLE_KEY).applyInPandas(_poisson_table, POISSON_SCHEMA)


# Elo ------------------------------------------------------------------------------------

ELO_START = 1500.0
ELO_K = 20.0
ELO_SCHEMA = "team string, rating double, matches bigint"


def team_components(matches: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Connected components of the graph whose edges join teams that met.

    Minimum-label propagation over the distinct team pairs, one join and
    aggregate per round until no label changes; lineage is cut every round
    with a reliable checkpoint in the shared folder.  Returns (team, component).
    """
    edges = matches.select("home_team", "away_team").distinct()
    links = edges.select(F.col("home_team").alias("src"), F.col("away_team").alias("dst")).unionByName(
        edges.select(F.col("away_team").alias("src"), F.col("home_team").alias("dst"))
    )
    if checkpoint:
        links = links.checkpoint()
    labels = links.select(F.col("src").alias("team")).distinct().withColumn("component", F.col("team"))
    while True:
        offers = links.join(labels.withColumnRenamed("team", "dst"), "dst").select(
            F.col("src").alias("team"), "component"
        )
        updated = (
            labels.unionByName(offers).groupBy("team").agg(F.min("component").alias("component"))
        )
        if checkpoint:
            updated = updated.checkpoint()
        changed = updated.join(labels.withColumnRenamed("component", "old"), "team").where(
            F.col("component") != F.col("old")
        )
        labels = updated
        if not changed.take(1):
            break
    return labels


def _elo_stream(batches):
    """Run Elo through one or more components whose rows arrive sorted by date.

    Rows without an away team come first and tell a team's rating and number of matches so far.
    """
    ratings: dict[str, float] = {}
    games: dict[str, int] = {}
    pending: list[tuple] = []
    current_key = None

    def settle(rows):
        delta: dict[str, float] = {}
        for home, away, hg, ag in rows:
            rh = ratings.get(home, ELO_START)
            ra = ratings.get(away, ELO_START)
            expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
            score = 1.0 if hg > ag else (0.5 if hg == ag else 0.0)
            change = ELO_K * (score - expected)
            delta[home] = delta.get(home, 0.0) + change
            delta[away] = delta.get(away, 0.0) - change
            games[home] = games.get(home, 0) + 1
            games[away] = games.get(away, 0) + 1
        for team, d in delta.items():
            ratings[team] = ratings.get(team, ELO_START) + d

    for pdf in batches:
        known = pdf["away_team"].isna()
        for team, rating, matches in pdf.loc[known, ["home_team", "rating", "matches"]].itertuples(index=False):
            ratings[team], games[team] = rating, int(matches)
        pdf = pdf[~known]
        for comp, day, home, away, hg, ag in zip(
            pdf["component"], pdf["match_date"], pdf["home_team"], pdf["away_team"], pdf["home_goals"], pdf["away_goals"]
        ):
            key = (comp, day)
            if key != current_key:
                settle(pending)
                pending = []
                current_key = key
            pending.append((home, away, hg, ag))
    settle(pending)
    if ratings:
        yield pd.DataFrame(
            {
                "team": list(ratings),
                "rating": [ratings[t] for t in ratings],
                "matches": [games[t] for t in ratings],
            }
        )


def elo_ratings(matches: DataFrame, years: int = 10) -> DataFrame:
    """Elo rating of every team after all its scored, dated matches.

    Every team starts at 1500; dates are processed in order, all matches of a
    date use the ratings from before it, K = 20, no home bonus.

    History is cut into periods of ``years`` calendar years, which follow one
    another.  Within a period, teams that no chain of matches links do not
    influence each other, so each such group is a task of its own.  A task
    therefore never holds more than one period of one group, however long the
    history is, and keeps one rating per team.
    """
    spark = matches.sparkSession
    ship_code(spark)
    period = F.floor(F.year("match_date") / years).cast("int")
    played = scored(matches).where(F.col("match_date").isNotNull()).withColumn("period", period)
    folder = new_work_path(spark, "elo")
    columns = ["match_date", "match_id", "home_team", "away_team", "home_goals", "away_goals"]
    played.select("period", *columns).write.parquet(f"{folder}/played")
    played = spark.read.parquet(f"{folder}/played")

    sides = [F.struct("period", F.col(side).alias("team")).alias(side) for side in ("home_team", "away_team")]
    groups = team_components(played.select(*sides)).select("team.period", "team.team", F.col("component.team").alias("component"))
    tagged = played.join(groups.withColumnRenamed("team", "home_team"), ["period", "home_team"])
    tagged.repartition("period", "component").write.partitionBy("period").parquet(f"{folder}/tagged")
    tagged = spark.read.schema("component string, match_date date, match_id long, home_team string, away_team string, home_goals int, away_goals int, period int").parquet(f"{folder}/tagged")

    ratings = spark.createDataFrame([], ELO_SCHEMA)
    for row in played.select("period").distinct().orderBy("period").collect():
        now = F.col("period") == row["period"]
        start = ratings.join(groups.where(now), "team").select("component", F.col("team").alias("home_team"), "rating", "matches")
        rows = tagged.where(now).drop("period").unionByName(start, allowMissingColumns=True)
        # A missing date sorts first, so ratings arrive before the matches.
        ordered = rows.repartition("component").sortWithinPartitions("component", "match_date", "match_id")
        idle = ratings.join(groups.where(now), "team", "left_anti")
        path = f"{folder}/ratings/{row['period']}"
        ordered.mapInPandas(_elo_stream, ELO_SCHEMA).unionByName(idle).write.parquet(path)
        ratings = spark.read.schema(ELO_SCHEMA).parquet(path)
    return ratings
