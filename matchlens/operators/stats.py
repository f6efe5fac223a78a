"""Match statistics: home advantage, scorelines, crowds, margins, pairs, runs and form.

Top-k and run computations are partitioned so that no single competition or
club ends up whole in one task: per-group top-k is taken in two phases over
hash-salted sub-groups, and runs are found within (team, season).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.results import count_if, result_points


def scored(matches: DataFrame) -> DataFrame:
    """Matches with a final score (both goal columns non-null)."""
    return matches.where(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())


def home_advantage(matches: DataFrame) -> DataFrame:
    """Per competition and season: result shares and mean goals of home and away sides."""
    n = F.count("*")
    return (
        scored(matches)
        .groupBy("competition", "season")
        .agg(
            n.alias("matches"),
            (F.count_if(F.col("home_goals") > F.col("away_goals")) / n).alias("home_win_share"),
            (F.count_if(F.col("home_goals") == F.col("away_goals")) / n).alias("draw_share"),
            (F.count_if(F.col("home_goals") < F.col("away_goals")) / n).alias("away_win_share"),
            F.avg("home_goals").alias("home_goals_avg"),
            F.avg("away_goals").alias("away_goals_avg"),
        )
    )


def scoreline_frequencies(matches: DataFrame) -> DataFrame:
    """How often each final score occurs; shares are over all scored matches.

    The total is a scalar subquery, computed once and broadcast as a value.
    """
    s = scored(matches)
    total = s.agg(F.count("*").cast("double")).scalar()
    return (
        s.groupBy("home_goals", "away_goals")
        .agg(F.count("*").alias("matches"))
        .withColumn("share", F.col("matches") / total)
    )


def attendance_by_stadium(matches: DataFrame) -> DataFrame:
    """Per stadium (exactly as stored): matches with a positive crowd, mean and largest."""
    return (
        matches.where(F.col("stadium").isNotNull() & (F.col("attendance") > 0))
        .groupBy("stadium")
        .agg(
            F.count("*").alias("matches"),
            F.avg("attendance").alias("avg_attendance"),
            F.max("attendance").alias("max_attendance"),
        )
    )


def top_k_per_group(frame: DataFrame, group: list[str], order: list, k: int, salt_of: str, salts: int = 64) -> DataFrame:
    """Exact top-``k`` rows per ``group`` under ``order``, with a ``rank`` column.

    Phase one keeps the top ``k`` inside each (group, salt) sub-group, where
    the salt hashes ``salt_of``; the true top ``k`` of a group is always among
    those survivors.  Phase two ranks the at most ``salts * k`` survivors per
    group.  A group holding a large share of the rows is thus spread over
    ``salts`` tasks instead of one.
    """
    salted = frame.withColumn("_salt", F.pmod(F.xxhash64(salt_of), F.lit(salts)))
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= k)


def biggest_wins(matches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` widest winning margins in each competition.

    Ordered by margin, then total goals (both descending), then date (nulls
    last) and match id.
    """
    s = scored(matches).withColumn("margin", F.abs(F.col("home_goals") - F.col("away_goals")).cast("int"))
    order = [
        F.desc("margin"),
        F.desc(F.col("home_goals") + F.col("away_goals")),
        F.asc_nulls_last("match_date"),
        F.asc("match_id"),
    ]
    top = top_k_per_group(s, ["competition"], order, k, "match_id")
    return top.select(
        "competition", "rank", "match_id", "season", "home_team", "away_team", "home_goals", "away_goals", "margin"
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """All-time record of every unordered pair that met; team_a sorts first."""
    s = scored(matches).where(F.col("home_team") != F.col("away_team"))
    a_home = F.col("home_team") < F.col("away_team")
    pairs = s.select(
        F.least("home_team", "away_team").alias("team_a"),
        F.greatest("home_team", "away_team").alias("team_b"),
        F.when(a_home, F.col("home_goals")).otherwise(F.col("away_goals")).alias("ga"),
        F.when(a_home, F.col("away_goals")).otherwise(F.col("home_goals")).alias("gb"),
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count("*").alias("games"),
        count_if(F.col("ga") > F.col("gb")).alias("team_a_wins"),
        count_if(F.col("ga") == F.col("gb")).alias("draws"),
        count_if(F.col("ga") < F.col("gb")).alias("team_b_wins"),
        F.sum("ga").cast("bigint").alias("team_a_goals"),
        F.sum("gb").cast("bigint").alias("team_b_goals"),
    )


def _season_rows(tm: DataFrame) -> DataFrame:
    return tm.where(
        F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull() & F.col("match_date").isNotNull()
    )


def team_streaks(tm: DataFrame) -> DataFrame:
    """Longest winning, unbeaten and losing runs of each team in each season.

    Played matches (with a score and a date) in date order, then match id.
    One window pass over each (team, season): a row's current run length is
    its index minus the index of the latest row that broke the run; the
    longest run is the greatest such length.
    """
    rows = _season_rows(tm)
    order = Window.partitionBy("team", "season").orderBy("match_date", "match_id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flags = {
        "win": F.col("result") == "win",
        "unbeaten": F.col("result") != "loss",
        "loss": F.col("result") == "loss",
    }
    indexed = rows.withColumn("_i", F.row_number().over(order))
    runs = indexed.select(
        "team",
        "season",
        *[
            (F.col("_i") - F.coalesce(F.max(F.when(~cond, F.col("_i"))).over(upto), F.lit(0))).alias(f"_{name}")
            for name, cond in flags.items()
        ],
    )
    return runs.groupBy("team", "season").agg(
        F.count("*").alias("games"),
        *[F.max(f"_{name}").cast("int").alias(f"longest_{name}_run") for name in flags]
    )


def team_form_last5(tm: DataFrame, games: int = 5) -> DataFrame:
    """For every played team-match, points from the team's previous ``games`` matches of the season."""
    rows = _season_rows(tm).withColumn("_pts", result_points("result"))
    w = Window.partitionBy("team", "season").orderBy("match_date", "match_id").rowsBetween(-games, -1)
    return rows.select(
        "match_id",
        "team",
        "season",
        "match_date",
        F.count("_pts").over(w).cast("int").alias("form_games"),
        F.coalesce(F.sum("_pts").over(w), F.lit(0)).cast("int").alias("form_points"),
    )


# Approximate aggregates -------------------------------------------------------------

# percentile_approx accuracy: relative rank error is 1 / accuracy, well inside 1%.
QUANTILE_ACCURACY = 10000
# HyperLogLog++ relative standard deviation; 1% keeps a 5% bound beyond 4 sigma.
DISTINCT_RSD = 0.01


def approx_median_attendance_by_team(tm: DataFrame) -> DataFrame:
    """Approximate median positive attendance per team (rank error well under 1%)."""
    return (
        tm.where(F.col("attendance") > 0)
        .groupBy("team")
        .agg(F.percentile_approx("attendance", 0.5, QUANTILE_ACCURACY).cast("int").alias("median_attendance"))
    )


def attendance_sketches(tm: DataFrame, size: int = 800) -> DataFrame:
    """A small summary of the positive crowds of each team, season and side: (team, season, side, sketch).

    Stored once, the summaries answer for any set of seasons and sides without reading matches again, since sketches can be
    merged.  With 800 entries, a quantile's rank is off by half a percent at most in nearly all cases.
    """
    sketch = F.kll_sketch_agg_bigint(F.col("attendance").cast("bigint"), F.lit(size))
    return tm.where(F.col("attendance") > 0).groupBy("team", "season", "side").agg(sketch.alias("sketch"))


def attendance_from_sketches(sketches: DataFrame, *by: str) -> DataFrame:
    """Number of crowds and their approximate 10th, 50th and 90th percentile per ``by``, from stored sketches."""
    merged = sketches.groupBy(*by).agg(F.kll_merge_agg_bigint("sketch").alias("sketch"))
    quantile = lambda share: F.kll_sketch_get_quantile_bigint("sketch", F.lit(share))
    return merged.select(*by, F.kll_sketch_get_n_bigint("sketch").alias("crowds"), *[quantile(q / 100).alias(f"p{q}") for q in (10, 50, 90)])


def approx_attendance_quantiles(matches: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of positive attendance per competition and season."""
    q = F.percentile_approx("attendance", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)), QUANTILE_ACCURACY)
    return (
        matches.where(F.col("attendance") > 0)
        .groupBy("competition", "season")
        .agg(q.alias("q"))
        .select(
            "competition",
            "season",
            F.col("q")[0].cast("int").alias("p10"),
            F.col("q")[1].cast("int").alias("p50"),
            F.col("q")[2].cast("int").alias("p90"),
        )
    )


def approx_distinct_teams_by_season(matches: DataFrame) -> DataFrame:
    """Approximate distinct teams and coaches (as delivered) active in each season."""
    sides = matches.select(
        "season",
        F.explode(
            F.array(
                F.struct(F.col("home_team").alias("team"), F.col("home_coach").alias("coach")),
                F.struct(F.col("away_team").alias("team"), F.col("away_coach").alias("coach")),
            )
        ).alias("s"),
    )
    return sides.groupBy("season").agg(
        F.approx_count_distinct("s.team", DISTINCT_RSD).cast("bigint").alias("teams"),
        F.approx_count_distinct("s.coach", DISTINCT_RSD).cast("bigint").alias("coaches"),
    )
