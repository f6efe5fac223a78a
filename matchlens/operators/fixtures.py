"""Completeness of a season's fixtures, and what it took to stay in a division."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.operators.standings import TABLE_KEY, _null_safe_join
from matchlens.session import new_work_path


def missing_fixtures(tm: DataFrame) -> DataFrame:
    """Ordered pairs of a league table's teams that do not have exactly one match: (..., matches, reverse_matches).

    In a full season every team meets every other once at home.  A missing match beside two of the reverse pair suggests
    swapped grounds.  The pairs that should exist are about as many as the matches themselves.  Matches are counted once
    per two teams, for both grounds together; these counts are stored, as they also name the teams of each table.
    """
    home = tm.where(F.col("side") == "home")
    low, high = F.least("team", "opponent").alias("low"), F.greatest("team", "opponent").alias("high")
    met = home.select(*TABLE_KEY, low, high, (F.col("team") <= F.col("opponent")).cast("long").alias("at_low"))
    path = new_work_path(tm.sparkSession, "fixture-counts")
    counted = met.groupBy(*TABLE_KEY, "low", "high").agg(F.sum("at_low").alias("at_low"), F.sum(1 - F.col("at_low")).alias("at_high"))
    counted.write.parquet(path)
    held = tm.sparkSession.read.schema(counted.schema).parquet(path)

    teams = held.select(*TABLE_KEY, F.col("low").alias("team")).unionAll(held.select(*TABLE_KEY, "high")).distinct()
    due = _null_safe_join(teams.withColumnRenamed("team", "low"), teams.withColumnRenamed("team", "high"), TABLE_KEY).where("low < high")
    none = F.lit(0).cast("long")
    both = held.where("low < high").unionByName(due.select(*TABLE_KEY, "low", "high", none.alias("at_low"), none.alias("at_high")))
    pairs = both.groupBy(*TABLE_KEY, "low", "high").agg(F.sum("at_low").alias("at_low"), F.sum("at_high").alias("at_high")).where("at_low != 1 or at_high != 1")
    grounds = [("low", "high"), ("high", "low")]
    fixtures = F.array(*[F.struct(F.col(a).alias("home_team"), F.col(b).alias("away_team"), F.col(f"at_{a}").alias("matches"), F.col(f"at_{b}").alias("reverse_matches")) for a, b in grounds])
    return pairs.select(*TABLE_KEY, F.explode(fixtures).alias("f")).select(*TABLE_KEY, "f.*").where("matches != 1")


def points_to_stay_up(results: DataFrame) -> DataFrame:
    """Per division and season with relegated teams: how many went down, their most points, and the fewest of safe teams.

    ``results`` holds matches of countries whose divisions exchange teams.  A team went down if the best division in which
    it plays in the season after is a lower one; teams that pause are neither relegated nor safe.
    """
    sides = F.explode(F.array(*[F.struct(F.col(f"{a}_team").alias("team"), (F.col(f"{a}_goals") - F.col(f"{b}_goals")).alias("margin")) for a, b in (("home", "away"), ("away", "home"))]))
    won = F.when(F.col("margin") > 0, 3).when(F.col("margin") == 0, 1).otherwise(0)
    rows = results.select("country", "tier", "season", sides.alias("s")).select("country", "tier", "season", "s.*")
    seasons = rows.groupBy("country", "tier", "season", "team").agg(F.sum(won).alias("points"))
    after = seasons.groupBy("country", (F.col("season") - 1).alias("season"), "team").agg(F.min("tier").alias("next_tier"))
    fate = seasons.join(after, ["country", "season", "team"])
    down = F.col("next_tier") > F.col("tier")
    return fate.groupBy("country", "tier", "season").agg(
        F.count_if(down).alias("relegated"), F.max(F.when(down, F.col("points"))).alias("most_relegated"), F.min(F.when(~down, F.col("points"))).alias("fewest_safe")
    ).where("relegated > 0")
