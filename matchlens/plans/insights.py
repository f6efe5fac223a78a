"""Ready-made jobs: match statistics, ratings, data quality, raw feed and crests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens.operators import crests, match_previews, names, quality, ratings, scoring_eras, stats
from matchlens.operators.matches import current_matches
from matchlens.plans import inputs
from matchlens.session import new_work_path
from matchlens.sources import feed_csv


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_matches(inputs.deliveries(spark, data_dir))


# Match statistics ---------------------------------------------------------------------


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.home_advantage(_current(spark, data_dir))


def scoreline_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.scoreline_frequencies(_current(spark, data_dir))


def attendance_by_stadium(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.attendance_by_stadium(_current(spark, data_dir))


def biggest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.biggest_wins(inputs.matches(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.head_to_head(inputs.matches(spark, data_dir))


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.team_streaks(inputs.team_rows(spark, data_dir))


def team_form_last5(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.team_form_last5(inputs.team_rows(spark, data_dir))


def approx_median_attendance_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_median_attendance_by_team(inputs.team_rows(spark, data_dir))


def approx_attendance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_attendance_quantiles(_current(spark, data_dir))


def attendance_levels_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store attendance sketches per team, season and side, and sum them up per team."""
    path = new_work_path(spark, "attendance-sketches")
    stats.attendance_sketches(inputs.team_rows(spark, data_dir)).write.parquet(path)
    return stats.attendance_from_sketches(spark.read.parquet(path), "team")


def approx_distinct_teams_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_distinct_teams_by_season(inputs.matches(spark, data_dir))


# Ratings ----------------------------------------------------------------------------------


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.elo_ratings(inputs.matches(spark, data_dir))


def colley_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.colley_ratings(inputs.matches(spark, data_dir))


def poisson_team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.poisson_team_strength(inputs.matches(spark, data_dir))


# Data quality -----------------------------------------------------------------------------


def correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.correction_log(inputs.deliveries(spark, data_dir))


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_deliveries(inputs.deliveries(spark, data_dir))


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality_summary(inputs.deliveries(spark, data_dir), inputs.aliases(spark, data_dir))


def validate_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deliveries that break a basic rule to a fresh quarantine table and list what each breaks."""
    return quality.validate_match_rows(
        inputs.deliveries(spark, data_dir),
        inputs.aliases(spark, data_dir),
        inputs.competitions(spark, data_dir),
        new_work_path(spark, "quarantined-deliveries"),
    )


# Raw CSV feed -------------------------------------------------------------------------------


def ingest_feed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed, write the typed table and the quarantine, return the typed table."""
    folder = new_work_path(spark, "feed-ingest")
    return feed_csv.write_feed_tables(inputs.feed_lines(spark, data_dir), folder)


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_csv.quarantine_feed_lines(inputs.feed_lines(spark, data_dir))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.feed_reconciliation(inputs.feed_lines(spark, data_dir), inputs.deliveries(spark, data_dir))


# Crests --------------------------------------------------------------------------------------


def _teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.list_teams(inputs.deliveries(spark, data_dir), inputs.aliases(spark, data_dir))


def crest_file_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return crests.crest_file_teams(inputs.crest_files(spark, data_dir))


def crest_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    return crests.crest_pixels(inputs.crest_files(spark, data_dir))


def crest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return crests.crest_catalog(inputs.crest_files(spark, data_dir), _teams(spark, data_dir))


def crest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return crests.crest_coverage(inputs.crest_files(spark, data_dir), _teams(spark, data_dir))


# Models ---------------------------------------------------------------------------------------


def outcome_probability_model(spark: SparkSession, data_dir: str, test_season: int | None = None) -> DataFrame:
    """Outcome probabilities for the latest season that has an earlier season to learn from.

    By default the predicted season is the second most recent one (the most
    recent may still be under way).
    """
    from pyspark.sql import functions as F

    from matchlens.operators import models
    from matchlens.operators.matches import team_matches
    from matchlens.sources.tables import MATCH_SCHEMA

    # The matches are read for the seasons, for both teams' form and for the features, so their clean results are stored once.
    path = new_work_path(spark, "match-results")
    inputs.matches(spark, data_dir).select("match_id", "season", "home_team", "away_team", "home_goals", "away_goals").write.parquet(path)
    m = spark.read.schema(MATCH_SCHEMA).parquet(path)
    if test_season is None:
        seasons = [r["season"] for r in m.select("season").distinct().orderBy(F.desc("season")).take(2)]
        if len(seasons) < 2:
            raise ValueError("outcomes can only be predicted for a season that has an earlier one to learn from")
        test_season = seasons[-1]
    return models.outcome_probabilities(m, team_matches(m), test_season)


def attendance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    from matchlens.operators import models

    return models.attendance_forecast(inputs.matches(spark, data_dir))


def attendance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current matches with a crowd far above their stadium's median."""
    return quality.attendance_outliers(_current(spark, data_dir))


def crest_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return crests.crest_lookalikes(inputs.crest_files(spark, data_dir))


# Previews and eras --------------------------------------------------------------------


def match_preview_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_previews.match_preview_facts(inputs.deliveries(spark, data_dir), inputs.aliases(spark, data_dir))


def scoring_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring_eras.scoring_breaks(inputs.team_rows(spark, data_dir))
