"""The match table: current versions, clean team names, and the team-match view.

A provider may deliver the same match many times (exact repeats and later
corrections).  Every analysis starts from the *current* version of each match
(latest ``updated_at`` per ``match_id``) with team names stripped and mapped
through the alias list, and most start from the *team-match* view, which turns
each match into one row per side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.results import match_result
from matchlens.functions.text import strip_outer_whitespace

MATCH_FIELDS = [
    "match_id",
    "competition",
    "group_name",
    "season",
    "match_round",
    "match_date",
    "stadium",
    "attendance",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "home_coach",
    "away_coach",
    "home_position",
    "away_position",
    "updated_at",
]

TEAM_MATCH_FIELDS = [
    "match_id",
    "side",
    "competition",
    "group_name",
    "season",
    "match_round",
    "match_date",
    "stadium",
    "attendance",
    "team",
    "opponent",
    "goals_for",
    "goals_against",
    "coach",
    "result",
]


def current_matches(deliveries: DataFrame) -> DataFrame:
    """One row per ``match_id``: the delivery with the latest ``updated_at``.

    Written as ``row_number() = 1`` over ``match_id`` by ``updated_at``
    descending.  Spark plans it with a partial window group limit before the
    shuffle, so each map task forwards at most one row per match (a match
    delivered very many times never lands whole in one task), and columns a
    later step does not use are pruned from the scan.  Rows equal in
    (match_id, updated_at) are copies, so the pick is deterministic.
    """
    latest = Window.partitionBy("match_id").orderBy(F.col("updated_at").desc())
    return (
        deliveries.withColumn("_version_rank", F.row_number().over(latest))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def distinct_versions(deliveries: DataFrame) -> DataFrame:
    """Every version of each match once, with ``next_at``, the time of the next one, and whether it ``is_current``.

    Copies of a version have the same time and follow one another, so one sort per match finds copies and successors alike.
    """
    following = F.lead(F.struct(F.col("updated_at").alias("at"))).over(Window.partitionBy("match_id").orderBy("updated_at"))
    return (
        deliveries.withColumn("_next", following)
        .where(F.col("_next").isNull() | ~F.col("_next.at").eqNullSafe(F.col("updated_at")))
        .withColumns({"next_at": F.col("_next.at"), "is_current": F.col("_next").isNull()})
        .drop("_next")
    )


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """Alias list reduced to one target per alias, so joins never multiply rows.

    The list is hand-kept and tiny next to the matches, so it is always
    broadcast: a million aliases take about 100 MB.  Joining by a shuffle would
    move every match once for each of its two teams.
    """
    return F.broadcast(aliases.groupBy("alias").agg(F.min("canonical").alias("canonical")))


def clean_name(frame: DataFrame, column: str, lookup: DataFrame, out: str | None = None) -> DataFrame:
    """Strip ``column`` of outer white space and replace a whole-value alias match.

    Matching is exact (case- and accent-sensitive) and applied once.  The
    lookup is joined through a subquery alias, so cleaning several columns
    against the same lookup builds one broadcast that Spark reuses.
    """
    out = out or column
    key = f"__{column}_key"
    name = f"__lookup_{column}"
    stripped = frame.withColumn(key, strip_outer_whitespace(column))
    lk = lookup.alias(name)
    joined = stripped.join(lk, F.col(key) == F.col(f"{name}.alias"), "left")
    cleaned = F.coalesce(F.col(f"{name}.canonical"), F.col(key)).alias(out)
    if out in frame.columns:
        return joined.select(*[cleaned if c == out else F.col(c) for c in frame.columns])
    return joined.select(*[F.col(c) for c in frame.columns], cleaned)


def clean_team_names(matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Clean both team columns of a match table; every other value stays as delivered."""
    lookup = alias_lookup(aliases)
    out = clean_name(matches, "home_team", lookup)
    return clean_name(out, "away_team", lookup)


def curated_matches(deliveries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Current version of each match with canonical team names (lazy)."""
    return clean_team_names(current_matches(deliveries), aliases).select(*MATCH_FIELDS)


def write_curated_matches(deliveries: DataFrame, aliases: DataFrame, path: str) -> DataFrame:
    """Write the curated match table partitioned by season and return it read back.

    Partitioning by season lets later season filters prune whole folders.
    Every task that chose current versions writes its matches straight to the
    folders of their seasons, so whole rows are shuffled once, and a large
    season is spread over many tasks instead of one.
    """
    curated_matches(deliveries, aliases).write.mode("overwrite").partitionBy("season").parquet(path)
    spark = deliveries.sparkSession
    return spark.read.parquet(path).select(*MATCH_FIELDS)


def team_matches(matches: DataFrame, side: str = "both", with_position: bool = False) -> DataFrame:
    """One row per team per match, from that team's point of view.

    ``side`` is 'home', 'away' or 'both' (a home and an away row per match).
    ``with_position`` adds the side's reported league ``position``.
    The 'both' view is built in one pass over the matches by exploding the two
    side labels and choosing each column with ``when``, which keeps column
    pruning intact for the Parquet scan below.
    """
    if side not in ("home", "away", "both"):
        raise ValueError(f"side must be 'home', 'away' or 'both', not {side!r}")
    if side == "both":
        framed = matches.withColumn("side", F.explode(F.array(F.lit("home"), F.lit("away"))))
        home = F.col("side") == "home"

        def pick(h: str, a: str):
            return F.when(home, F.col(h)).otherwise(F.col(a))

    else:
        framed = matches.withColumn("side", F.lit(side))
        first = side == "home"

        def pick(h: str, a: str):
            return F.col(h) if first else F.col(a)

    out = framed.select(
        "match_id",
        "side",
        "competition",
        "group_name",
        "season",
        "match_round",
        "match_date",
        "stadium",
        "attendance",
        pick("home_team", "away_team").alias("team"),
        pick("away_team", "home_team").alias("opponent"),
        pick("home_goals", "away_goals").alias("goals_for"),
        pick("away_goals", "home_goals").alias("goals_against"),
        pick("home_coach", "away_coach").alias("coach"),
        *([pick("home_position", "away_position").alias("position")] if with_position else []),
    )
    return out.withColumn("result", match_result("goals_for", "goals_against"))


def filter_season(frame: DataFrame, season: int | None) -> DataFrame:
    """Keep one season, or all when ``season`` is None."""
    return frame if season is None else frame.where(F.col("season") == F.lit(season))


def filter_side(frame: DataFrame, side: str) -> DataFrame:
    if side not in ("home", "away", "both"):
        raise ValueError(f"side must be 'home', 'away' or 'both', not {side!r}")
    return frame if side == "both" else frame.where(F.col("side") == F.lit(side))
