"""Result reports: home/away splits per team and season, and the CSV report sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.operators.coaches import SPLIT_COUNTS, coach_totals, split_counts, team_coach_splits
from matchlens.session import new_work_path


def team_season_splits(tm: DataFrame) -> DataFrame:
    """Per season and team: wins, draws and losses at home and away (zeros, not nulls)."""
    return tm.groupBy("season", "team").agg(*split_counts()).select("season", "team", *SPLIT_COUNTS)


def write_report(df: DataFrame, path: str, zero_as_empty: bool = False) -> None:
    """Store a result table as a headed UTF-8 CSV folder.

    ``zero_as_empty`` writes zero counts as empty cells, the layout some
    spreadsheet-made reports use; by default zeros are written as 0.
    """
    out = df
    if zero_as_empty:
        out = df.select(
            *[
                F.nullif(F.col(f.name), F.lit(0)).alias(f.name) if f.dataType.typeName() in ("long", "integer") else F.col(f.name)
                for f in df.schema.fields
            ]
        )
    out.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(path)


REPORTS = ("team_season_splits", "team_coach_splits", "coach_totals")
REPORT_COLUMNS = ["season", "side", "team", "coach", "goals_for", "goals_against", "result"]


def result_reports(tm: DataFrame) -> dict[str, DataFrame]:
    """The three result reports, keyed by name."""
    return {
        "team_season_splits": team_season_splits(tm),
        "team_coach_splits": team_coach_splits(tm),
        "coach_totals": coach_totals(tm),
    }


def write_result_reports(tm: DataFrame, folder: str) -> DataFrame:
    """Write the three result reports as CSV folders ``<folder>/<report>``.

    The split reports leave cells of zero empty, as people read them for what
    happened where; the coach totals hold every number.  Returns one row per
    report with the number of data rows read back from the written files,
    which checks the round trip.  The columns that the reports use are stored
    first, so that all three share one pass over the matches.
    """
    spark = tm.sparkSession
    path = new_work_path(spark, "report-rows")
    tm.select(*REPORT_COLUMNS).write.parquet(path)
    tm = spark.read.parquet(path)
    written = []
    for name, frame in result_reports(tm).items():
        path = f"{folder.rstrip('/')}/{name}"
        write_report(frame, path, zero_as_empty=name.endswith("_splits"))
        written.append((name, spark.read.option("header", True).csv(path).count()))
    return spark.createDataFrame(written, "report string, rows bigint")
