"""Shared inputs of the ready-made jobs: the tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens.operators.matches import curated_matches, filter_season, team_matches
from matchlens.sources.tables import (
    read_competitions,
    read_crest_files,
    read_feed_lines,
    read_match_results,
    read_team_aliases,
)


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_match_results(spark, data_dir)


def aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_team_aliases(spark, data_dir)


def competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_competitions(spark, data_dir)


def crest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_crest_files(spark, data_dir)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_lines(spark, data_dir)


def matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every match with canonical team names."""
    return curated_matches(deliveries(spark, data_dir), aliases(spark, data_dir))


def team_rows(spark: SparkSession, data_dir: str, side: str = "both", season: int | None = None) -> DataFrame:
    """The team-match view of the current matches, of one side and season or of all."""
    return team_matches(filter_season(matches(spark, data_dir), season), side)
