"""Data quality of match deliveries: corrections, lateness, defect counts and rule checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.text import has_outer_whitespace, strip_outer_whitespace
from matchlens.operators.matches import alias_lookup, clean_name, current_matches
from matchlens.sources.feed_csv import TYPED_COLUMNS, parse_feed_lines


def correction_log(deliveries: DataFrame) -> DataFrame:
    """Matches delivered in more than one version, and what the last version changed.

    Versions are distinct ``updated_at`` values (exact repeats count once);
    the first and last versions are compared with null equal to null.
    """
    value = F.struct("home_goals", "away_goals", "attendance")
    per_match = deliveries.groupBy("match_id").agg(
        F.count_distinct("updated_at").alias("versions"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
        F.min_by(value, "updated_at").alias("first"),
        F.max_by(value, "updated_at").alias("last"),
    )
    same_score = F.col("first.home_goals").eqNullSafe(F.col("last.home_goals")) & F.col("first.away_goals").eqNullSafe(
        F.col("last.away_goals")
    )
    return per_match.where(F.col("versions") >= 2).select(
        "match_id",
        F.col("versions").cast("bigint"),
        "first_updated_at",
        "last_updated_at",
        (~same_score).alias("score_changed"),
        (~F.col("first.attendance").eqNullSafe(F.col("last.attendance"))).alias("attendance_changed"),
    )


def late_deliveries(deliveries: DataFrame, days: int = 7) -> DataFrame:
    """Per competition and season, matches first delivered more than ``days`` after play.

    The first delivery is the least ``updated_at`` of the match; competition,
    season and date come from its latest version.  The delay is counted in
    whole days from the start (UTC) of the match date, rounded down.
    """
    latest = F.struct("competition", "season", "match_date")
    per_match = deliveries.groupBy("match_id").agg(
        F.min("updated_at").alias("first_at"), F.max_by(latest, "updated_at").alias("v")
    )
    delay = F.floor(
        (F.unix_seconds("first_at") - F.unix_date("v.match_date").cast("bigint") * F.lit(86400)) / F.lit(86400)
    ).cast("int")
    return (
        per_match.select(F.col("v.competition").alias("competition"), F.col("v.season").alias("season"), delay.alias("d"))
        .groupBy("competition", "season")
        .agg(
            F.count("*").alias("matches"),
            F.count("d").alias("dated"),
            F.count_if(F.col("d") > days).cast("bigint").alias("late"),
            F.max("d").alias("max_delay_days"),
        )
    )


def _is_alias(frame: DataFrame, column: str, aliases: DataFrame, out: str) -> DataFrame:
    known = alias_lookup(aliases).select(F.col("alias").alias(f"_{out}"), F.lit(True).alias(out))
    keyed = frame.withColumn(f"_{out}", strip_outer_whitespace(column))
    return keyed.join(known, f"_{out}", "left").drop(f"_{out}").fillna(False, subset=[out])


def _as_int(cond):
    return F.when(cond, 1).otherwise(0)


def data_quality_summary(deliveries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per competition and season, counts of the known defects in the deliveries.

    Rows equal in (match_id, updated_at) are copies, so repeats are rows
    minus distinct (match_id, updated_at) pairs.  Counting first per match
    and then per competition keeps both shuffles partially aggregated.
    """
    flagged = _is_alias(_is_alias(deliveries, "home_team", aliases, "home_alias"), "away_team", aliases, "away_alias")
    row = flagged.select(
        "competition",
        "season",
        "match_id",
        "updated_at",
        _as_int(F.col("home_goals").isNull() | F.col("away_goals").isNull()).alias("null_score"),
        _as_int(F.col("attendance").isNull() | (F.col("attendance") <= 0)).alias("bad_attendance"),
        (_as_int(has_outer_whitespace("home_team")) + _as_int(has_outer_whitespace("away_team"))).alias("padded_names"),
        (_as_int(F.col("home_alias")) + _as_int(F.col("away_alias"))).alias("alias_names"),
        (_as_int(F.col("home_coach").isNull()) + _as_int(F.col("away_coach").isNull())).alias("null_coach"),
    )
    sums = ["null_score", "bad_attendance", "padded_names", "alias_names", "null_coach"]
    per_match = row.groupBy("competition", "season", "match_id").agg(
        F.count("*").alias("rows"),
        F.count_distinct("updated_at").alias("versions"),
        *[F.sum(c).alias(c) for c in sums],
    )
    return per_match.groupBy("competition", "season").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        (F.sum("rows") - F.sum("versions")).cast("bigint").alias("repeats"),
        F.count_if(F.col("versions") >= 2).cast("bigint").alias("corrected"),
        *[F.sum(c).cast("bigint").alias(c) for c in sums],
    )


def deliveries_with_broken_rules(deliveries: DataFrame, aliases: DataFrame, competitions: DataFrame) -> DataFrame:
    """Deliveries that break basic rules, as delivered, with the list of ``rules`` each breaks.

    Rules: 'same_team' (both sides clean to one club), 'half_score' (one goal
    missing), 'negative_goals', 'negative_attendance' (below zero, including
    the -1 'unknown' marker), 'bad_round' (round below 1), 'bad_position'
    (position below 1), 'date_outside_season' (played neither in the season's
    year nor in the next) and 'unknown_competition'.  Exact repeats of a
    delivery count once.
    """
    codes = competitions.select(F.col("code").alias("competition"), F.lit(True).alias("_known")).dropDuplicates(
        ["competition"]
    )
    lookup = alias_lookup(aliases)
    named = clean_name(clean_name(deliveries, "home_team", lookup, "_home"), "away_team", lookup, "_away")
    year = F.year("match_date")
    rules = [
        ("same_team", F.col("_home") == F.col("_away")),
        ("half_score", F.col("home_goals").isNull() != F.col("away_goals").isNull()),
        ("negative_goals", (F.col("home_goals") < 0) | (F.col("away_goals") < 0)),
        ("negative_attendance", F.col("attendance") < 0),
        ("bad_round", F.col("match_round") < 1),
        ("bad_position", (F.col("home_position") < 1) | (F.col("away_position") < 1)),
        ("date_outside_season", (year != F.col("season")) & (year != F.col("season") + 1)),
        ("unknown_competition", F.col("_known").isNull()),
    ]
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return (
        named.join(codes, "competition", "left")
        .withColumn("rules", broken)
        .where(F.size("rules") > 0)
        .select(*deliveries.columns, "rules")
        .dropDuplicates(["match_id", "updated_at"])
    )


def validate_match_rows(deliveries: DataFrame, aliases: DataFrame, competitions: DataFrame, quarantine: str) -> DataFrame:
    """Write violating deliveries to the table ``quarantine``; return one row per delivery and broken rule."""
    deliveries_with_broken_rules(deliveries, aliases, competitions).write.mode("overwrite").parquet(quarantine)
    held = deliveries.sparkSession.read.parquet(quarantine)
    return held.select("match_id", "updated_at", F.explode("rules").alias("rule"))


def feed_reconciliation(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every value of the valid feed lines that differs from the current match, as text.

    Only columns that the file's header names are compared; empty text counts
    as null.  ``outdated`` tells that an earlier delivery of the match had the
    feed's value, so the feed is merely behind.  A match that was never
    delivered gives one row with the field 'match_id'.
    """
    fields = [name for name, _ in TYPED_COLUMNS[3:]]

    def text(column: str) -> F.Column:
        return F.nullif(F.col(column).cast("string"), F.lit(""))

    feed = parse_feed_lines(lines).where(F.col("reason").isNull())
    # Only matches that the feed names are gathered, each with its current values and all that it ever had.
    values = F.struct(*[text(c).alias(c) for c in fields])
    history = (
        deliveries.join(feed.select("match_id"), "match_id", "left_semi")
        .groupBy(F.col("match_id").alias("_delivered"))
        .agg(F.max_by(values, "updated_at").alias("_match"), F.collect_set(values).alias("_versions"))
    )

    def compared(c: str) -> F.Column:
        # A value that differs from the current one can only come from an earlier delivery.
        outdated = F.exists("_versions", lambda version: version[c].eqNullSafe(text(c)))
        now = F.col("_match")[c]
        return F.when(
            F.col("_delivered").isNotNull() & F.array_contains("header", c) & ~text(c).eqNullSafe(now),
            F.struct(F.lit(c).alias("field"), text(c).alias("feed_value"), now.alias("match_value"), outdated.alias("outdated")),
        )

    unknown = F.when(
        F.col("_delivered").isNull(),
        F.struct(
            F.lit("match_id").alias("field"),
            text("match_id").alias("feed_value"),
            F.lit(None).cast("string").alias("match_value"),
            F.lit(False).alias("outdated"),
        ),
    )
    return (
        feed.join(history, F.col("match_id") == F.col("_delivered"), "left")
        .select("file_name", "line_number", "match_id", F.explode(F.array_compact(F.array(unknown, *map(compared, fields)))).alias("d"))
        .select("file_name", "line_number", "match_id", "d.*")
    )


def attendance_outliers(matches: DataFrame, factor: float = 5.0, min_matches: int = 3) -> DataFrame:
    """Current matches whose crowd is implausibly large for their stadium.

    A crowd is flagged when it exceeds ``factor`` times the median positive
    crowd of the same stadium (stadiums with at least ``min_matches``
    crowds), the typical footprint of a figure keyed in ten times too large.
    The per-stadium medians are approximate (rank error under 0.01%) and
    computed with one partially aggregated pass; the join back to the
    matches is against one row per stadium.
    """
    crowds = matches.where(F.col("stadium").isNotNull() & (F.col("attendance") > 0))
    medians = crowds.groupBy("stadium").agg(
        F.percentile_approx("attendance", 0.5, 10000).alias("stadium_median"),
        F.count("*").alias("stadium_matches"),
    )
    flagged = crowds.join(medians.where(F.col("stadium_matches") >= min_matches), "stadium").where(
        F.col("attendance") > F.lit(factor) * F.col("stadium_median")
    )
    return flagged.select(
        "match_id",
        "competition",
        "season",
        "stadium",
        "attendance",
        F.col("stadium_median").cast("int").alias("stadium_median"),
        (F.col("attendance") / F.col("stadium_median")).alias("ratio"),
    )
