"""Readers for the league tables stored as Parquet.

Each reader reads the documented columns by name with their documented
types, so a reordered or wider file still binds correctly, and column pruning
and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MATCH_COLUMNS = [
    ("match_id", "bigint"),
    ("competition", "string"),
    ("group_name", "string"),
    ("season", "int"),
    ("match_round", "int"),
    ("match_date", "date"),
    ("stadium", "string"),
    ("attendance", "int"),
    ("home_team", "string"),
    ("away_team", "string"),
    ("home_goals", "int"),
    ("away_goals", "int"),
    ("home_coach", "string"),
    ("away_coach", "string"),
    ("home_position", "int"),
    ("away_position", "int"),
    ("updated_at", "timestamp"),
]

MATCH_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in MATCH_COLUMNS)

ALIAS_COLUMNS = [("alias", "string"), ("canonical", "string")]

COMPETITION_COLUMNS = [
    ("code", "string"),
    ("name", "string"),
    ("country", "string"),
    ("tier", "int"),
    ("format", "string"),
    ("points_win", "int"),
    ("points_draw", "int"),
    ("first_season", "int"),
]

CREST_COLUMNS = [
    ("path", "string"),
    ("modified_at", "timestamp"),
    ("length", "bigint"),
    ("content", "binary"),
]

PYRAMID_COLUMNS = [
    ("match_id", "bigint"),
    ("country", "string"),
    ("tier", "int"),
    ("season", "int"),
    ("match_round", "int"),
    ("match_date", "date"),
    ("home_team", "string"),
    ("away_team", "string"),
    ("home_goals", "int"),
    ("away_goals", "int"),
]

FEED_LINE_COLUMNS = [("file_name", "string"), ("line_number", "int"), ("line", "string")]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _schema(columns) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns)


def _read(spark: SparkSession, data_dir: str, name: str, columns) -> DataFrame:
    """Read a table with its documented schema.

    Parquet binds columns by name, so extra columns are ignored and an
    absent optional column reads as nulls; no schema inference pass is made.
    """
    return spark.read.schema(_schema(columns)).parquet(table_path(data_dir, name))


def read_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered match record, including repeats and corrections."""
    return _read(spark, data_dir, "match_results", MATCH_COLUMNS)


def read_team_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hand-kept alias list, as stored (it may hold repeated rows)."""
    return _read(spark, data_dir, "team_aliases", ALIAS_COLUMNS)


def read_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "competitions", COMPETITION_COLUMNS)


def read_crest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crest image files as a binary file listing returns them."""
    return _read(spark, data_dir, "crest_files", CREST_COLUMNS)


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV feed files, one row per physical line."""
    return _read(spark, data_dir, "match_feed_lines", FEED_LINE_COLUMNS)


def read_pyramid_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches of countries whose divisions exchange teams after every season."""
    return _read(spark, data_dir, "pyramid_results", PYRAMID_COLUMNS)


def read_crest_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Crest PNG files of a folder (recursively) with the same columns as ``crest_files``.

    Spark's binary file source lists and reads the files in parallel.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.png")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return files.select(
        "path", F.col("modificationTime").alias("modified_at"), F.col("length").cast("bigint"), "content"
    )
