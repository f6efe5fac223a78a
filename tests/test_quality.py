"""Attendance outliers: flagged crowds exceed the stated multiple of their stadium's median."""

import datetime as dt

from pyspark.sql import functions as F

from matchlens.operators.matches import current_matches
from matchlens.operators.quality import attendance_outliers, deliveries_with_broken_rules
from matchlens.plans import inputs
from matchlens.sources.tables import MATCH_SCHEMA


def test_tenfold_crowd_is_flagged(spark):
    # Invented crowds: one stadium with a figure keyed in ten times too large.
    crowds = [("North", 100), ("North", 110), ("North", 90), ("North", 1050), ("South", 500), ("South", 40)]
    rows = [
        (i, "L1", None, 2020, i, dt.date(2020, 1, i), stadium, att, "A", "B", 1, 0, None, None, None, None,
         dt.datetime(2020, 1, i))
        for i, (stadium, att) in enumerate(crowds, start=1)
    ]
    got = attendance_outliers(spark.createDataFrame(rows, MATCH_SCHEMA)).collect()
    assert [(r["match_id"], r["stadium"]) for r in got] == [(4, "North")]


def test_flags_respect_the_bound_on_real_tables(spark, small_dir):
    m = current_matches(inputs.deliveries(spark, small_dir))
    out = attendance_outliers(m)
    assert out.where(F.col("attendance") <= 5 * F.col("stadium_median")).count() == 0
    assert out.select("match_id").distinct().count() == out.count()


def test_season_dates_and_repeats(spark):
    # Invented deliveries: played the year before, in, after and two years after the season; the first comes twice.
    rows = [
        (i, "L1", None, 2020, 1, dt.date(year, 3, 1), "North", 10, "A", "B", 1, 0, None, None, 1, 2, dt.datetime(2023, 1, 1))
        for i, year in [(1, 2019), (1, 2019), (2, 2020), (3, 2021), (4, 2022)]
    ]
    aliases = spark.createDataFrame([], "alias string, canonical string")
    competitions = spark.createDataFrame([("L1",)], "code string")
    got = deliveries_with_broken_rules(spark.createDataFrame(rows, MATCH_SCHEMA), aliases, competitions)
    assert sorted((r["match_id"], r["rules"]) for r in got.collect()) == [
        (1, ["date_outside_season"]),
        (4, ["date_outside_season"]),
    ]
