"""Coach records, rankings and spells.

Coach names are used exactly as delivered: no trimming and no alias, so two
spellings of a name are two coaches.  Rows without a coach are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.results import count_if, format_pct, result_points, win_pct
from matchlens.operators.ranking import with_positions


def has_coach_data(tm: DataFrame) -> DataFrame:
    """One row: whether any team-match row names a coach (false when there are no rows)."""
    return tm.agg((F.count("coach") > 0).alias("has_coach"))


def coach_record(tm: DataFrame) -> DataFrame:
    """Per coach across all clubs: games, wins, losses and win percentage."""
    return (
        tm.where(F.col("coach").isNotNull())
        .groupBy("coach")
        .agg(
            F.count("*").alias("games"),
            count_if(F.col("result") == "win").alias("wins"),
            count_if(F.col("result") == "loss").alias("losses"),
        )
        .withColumn("win_pct", win_pct("wins", "games"))
    )


def coach_table(tm: DataFrame, min_games: int = 5) -> DataFrame:
    """Coaches with at least ``min_games`` games, most wins first, with a formatted rate."""
    return (
        coach_record(tm)
        .where(F.col("games") >= F.lit(min_games))
        .select("coach", "games", "wins", "win_pct", format_pct("win_pct").alias("win_pct_label"))
        .orderBy(F.desc("wins"), F.asc("coach"))
    )


def top_coaches(tm: DataFrame, min_games: int = 5, k: int = 10) -> DataFrame:
    """Coach and wins of the first ``k`` rows of the coach table."""
    return coach_table(tm, min_games).limit(k).select("coach", "wins")


def coach_ranking(tm: DataFrame, min_games: int = 5, k: int = 10) -> DataFrame:
    """Qualifying coaches ranked by wins, with games, rate and a top-``k`` flag.

    The caller applies the season and side choice to ``tm`` first, so the
    games threshold counts only the chosen rows.  Ranks come from a
    distributed global sort, not a single-task window.  Without coach data the
    ranking is empty.
    """
    table = coach_record(tm).where(F.col("games") >= F.lit(min_games))
    ranked = with_positions(table, [F.desc("wins"), F.asc("coach")], "_pos").withColumn(
        "rank", (F.col("_pos") + 1).cast("int")
    )
    return ranked.select(
        "coach",
        "games",
        "wins",
        "win_pct",
        format_pct("win_pct").alias("win_pct_label"),
        "rank",
        (F.col("rank") <= k).alias("top_ten"),
    )


def coach_totals(tm: DataFrame, require_win_and_loss: bool = True) -> DataFrame:
    """Career wins, losses and goals per coach, for coaches with a win and a loss or for all.

    Computed from team-match rows (draws included in the goal sums), not
    from per-club splits, so no one-sided pair is lost.
    """
    totals = (
        tm.where(F.col("coach").isNotNull())
        .groupBy("coach")
        .agg(
            count_if(F.col("result") == "win").alias("wins"),
            count_if(F.col("result") == "loss").alias("losses"),
            F.coalesce(F.sum("goals_for"), F.lit(0)).cast("bigint").alias("goals_for"),
            F.coalesce(F.sum("goals_against"), F.lit(0)).cast("bigint").alias("goals_against"),
        )
    )
    return totals.where((F.col("wins") > 0) & (F.col("losses") > 0)) if require_win_and_loss else totals


def coach_report_omissions(tm: DataFrame) -> DataFrame:
    """What the coach reports leave out, one row per omitted entry and missing thing.

    The club and coach splits need a home and an away row of the pair; the
    coach totals need a win and a loss of the coach.  Each entry comes with its
    whole record, so nobody has to look up what the reports hide.
    """
    record = [
        F.count("*").alias("games"),
        *[count_if(F.col("result") == r).alias(c) for r, c in (("win", "wins"), ("draw", "draws"), ("loss", "losses"))],
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("goals_for", "goals_against")],
    ]
    sides = [count_if(F.col("side") == s).alias(s) for s in ("home", "away")]
    pairs = tm.where(F.col("coach").isNotNull()).groupBy("team", "coach").agg(*record, *sides)
    measures = ["games", "wins", "draws", "losses", "goals_for", "goals_against"]
    totals = pairs.groupBy("coach").agg(*[F.sum(c).alias(c) for c in measures])

    def missing(needs: dict[str, str]) -> F.Column:
        return F.explode(F.array_compact(F.array(*[F.when(F.col(c) == 0, F.lit(name)) for name, c in needs.items()])))

    one_sided = pairs.select(
        F.lit("team_coach_splits").alias("report"),
        "team",
        "coach",
        missing({"home": "home", "away": "away"}).alias("missing"),
        *measures,
    )
    one_result = totals.select(
        F.lit("coach_totals").alias("report"),
        F.lit(None).cast("string").alias("team"),
        "coach",
        missing({"win": "wins", "loss": "losses"}).alias("missing"),
        *measures,
    )
    return one_sided.unionByName(one_result)


SPLIT_COUNTS = ["home_wins", "home_draws", "home_losses", "away_wins", "away_draws", "away_losses"]


def split_counts() -> list:
    """The six side-by-result counts, zero (never null) for an empty cell."""
    out = []
    for name in SPLIT_COUNTS:
        side, result = name.split("_")
        result = {"wins": "win", "draws": "draw", "losses": "loss"}[result]
        out.append(count_if((F.col("side") == side) & (F.col("result") == result)).alias(name))
    return out


def team_coach_splits(tm: DataFrame, require_both_sides: bool = True) -> DataFrame:
    """Per club and coach, home and away wins, draws and losses, for pairs with home and away games or for all."""
    both_sides = (F.col("_home_rows") > 0) & (F.col("_away_rows") > 0)
    return (
        tm.where(F.col("coach").isNotNull())
        .groupBy("team", "coach")
        .agg(
            *split_counts(),
            count_if(F.col("side") == "home").alias("_home_rows"),
            count_if(F.col("side") == "away").alias("_away_rows"),
        )
        .where(both_sides if require_both_sides else F.lit(True))
        .select("team", "coach", *SPLIT_COUNTS)
    )


def _runs(rows: DataFrame, block: list[str], order: list) -> DataFrame:
    """Number maximal runs of equal ``coach`` inside each ``block`` in ``order``."""
    w = Window.partitionBy(*block).orderBy(*order)
    changed = F.coalesce(F.lag("coach").over(w) != F.col("coach"), F.lit(True))
    return rows.withColumn("_new", changed.cast("int")).withColumn("run", F.sum("_new").over(w))


def _spell_rows(tm: DataFrame) -> DataFrame:
    return tm.where(F.col("coach").isNotNull() & F.col("match_date").isNotNull()).select(
        "team", "season", "coach", "match_date", "match_id", "result", "goals_for", "goals_against"
    )


def coach_spells(tm: DataFrame) -> DataFrame:
    """Contiguous spells of each coach at each club, with their results.

    Per team, rows are ordered by match date and id; a spell is a maximal run
    with the same coach.  To keep every window small even for a club with a
    huge history, runs are first found inside (team, calendar year) blocks --
    calendar years never interleave in date order -- and the resulting
    spell pieces are then joined across block edges in a second, much smaller
    pass over the pieces.
    """
    rows = _spell_rows(tm).withColumn("block", F.year("match_date"))
    pieces = (
        _runs(rows, ["team", "block"], [F.col("match_date"), F.col("match_id")])
        .groupBy("team", "block", "run")
        .agg(
            F.first("coach").alias("coach"),
            F.min(F.struct("match_date", "match_id")).alias("first_key"),
            F.max("match_date").alias("last_date"),
            F.count("*").alias("games"),
            count_if(F.col("result") == "win").alias("wins"),
            count_if(F.col("result") == "draw").alias("draws"),
            count_if(F.col("result") == "loss").alias("losses"),
        )
    )
    spells = _runs(pieces, ["team"], [F.col("first_key")])
    return spells.groupBy("team", "run").agg(
        F.first("coach").alias("coach"),
        F.min("first_key.match_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("games").cast("bigint").alias("games"),
        F.sum("wins").cast("bigint").alias("wins"),
        F.sum("draws").cast("bigint").alias("draws"),
        F.sum("losses").cast("bigint").alias("losses"),
    ).select("team", "coach", "first_date", "last_date", "games", "wins", "draws", "losses")


def coach_double_duty(tm: DataFrame) -> DataFrame:
    """Coach names in charge of two clubs on the same days: usually two people, whose records are counted as one.

    One row per coach and pair of clubs with the first, last and number of days that spells at both cover.  Spells are cut
    at the turn of each year, so that only spells of one name and year are compared, and no day counts twice.
    """
    spells = coach_spells(tm).select("coach", "team", "first_date", "last_date")
    # Spells of one coach at one club touch if two matches were played on a day; they are joined into one.
    before = Window.partitionBy("coach", "team").orderBy("first_date", "last_date").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.coalesce(F.col("first_date") > F.max("last_date").over(before), F.lit(True)).cast("int")
    run = F.sum("starts").over(before.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = spells.withColumn("starts", starts).withColumn("run", run).groupBy("coach", "team", "run").agg(F.min("first_date").alias("a"), F.max("last_date").alias("b"))
    years = joined.withColumn("year", F.explode(F.sequence(F.year("a"), F.year("b"))))
    pieces = years.select(
        "coach", "year", "team", F.greatest("a", F.make_date("year", F.lit(1), F.lit(1))).alias("a"), F.least("b", F.make_date("year", F.lit(12), F.lit(31))).alias("b")
    )
    other = pieces.select("coach", "year", F.col("team").alias("team_b"), F.col("a").alias("c"), F.col("b").alias("d"))
    both = pieces.join(other, ["coach", "year"]).where((F.col("team") < F.col("team_b")) & (F.col("a") <= F.col("d")) & (F.col("c") <= F.col("b")))
    shared = both.select("coach", F.col("team").alias("team_a"), "team_b", F.greatest("a", "c").alias("first_day"), F.least("b", "d").alias("last_day"))
    days = F.sum(F.datediff("last_day", "first_day") + 1).cast("bigint")
    return shared.groupBy("coach", "team_a", "team_b").agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), days.alias("days"))


def coach_change_effect(tm: DataFrame, window_games: int = 5) -> DataFrame:
    """Points per game just before and just after each in-season coach change.

    Spells are taken per team and season.  ``ppg_before`` averages the last
    ``window_games`` scored matches of the outgoing spell, ``ppg_after`` the
    first ``window_games`` of the incoming one (3 for a win, 1 for a draw).
    """
    order = [F.col("match_date"), F.col("match_id")]
    rows = _runs(_spell_rows(tm), ["team", "season"], order)
    scored = F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull()
    rows = rows.withColumn("_scored", scored)
    by_scored = Window.partitionBy("team", "season", "run", "_scored")
    rows = (
        rows.withColumn("_asc", F.row_number().over(by_scored.orderBy(*order)))
        .withColumn("_desc", F.row_number().over(by_scored.orderBy(*[c.desc() for c in order])))
        .withColumn("_pts", result_points("result").cast("double"))
    )
    spells = rows.groupBy("team", "season", "run").agg(
        F.first("coach").alias("coach"),
        F.min("match_date").alias("first_date"),
        F.avg(F.when(F.col("_scored") & (F.col("_asc") <= window_games), F.col("_pts"))).alias("ppg_first"),
        F.avg(F.when(F.col("_scored") & (F.col("_desc") <= window_games), F.col("_pts"))).alias("ppg_last"),
    )
    w = Window.partitionBy("team", "season").orderBy("run")
    return (
        spells.withColumn("old_coach", F.lag("coach").over(w))
        .withColumn("ppg_before", F.lag("ppg_last").over(w))
        .where(F.col("run") > 1)
        .select(
            "team",
            "season",
            "old_coach",
            F.col("coach").alias("new_coach"),
            F.col("first_date").alias("change_date"),
            "ppg_before",
            F.col("ppg_first").alias("ppg_after"),
        )
    )
