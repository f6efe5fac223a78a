"""Stream jobs: corrections retract, repeats and stale deliveries change nothing, restarts neither lose nor repeat.

Deliveries are invented by the test and written as small Parquet files into a
watched folder, in two waves with a stop and restart between them.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from matchlens.operators.reports import team_season_splits
from matchlens.sources.tables import MATCH_SCHEMA


def delivery(mid, hour, home, away, hg, ag, rnd=1, att=100):
    when = dt.datetime(2020, 1, 1) + dt.timedelta(hours=hour)
    return (mid, "L1", None, 2020, rnd, dt.date(2020, 1, 1), "Arena", att, home, away, hg, ag, "C1", "C2", 1, 2, when)


WAVE_ONE = [
    delivery(1, 1, "Alfa", "Beta", 2, 0),
    delivery(2, 2, " Beta", "Gama", 1, 1, rnd=2),
    delivery(3, 3, "Gama", "Alfa FC", None, None, rnd=2),
]
WAVE_TWO = [
    delivery(1, 1, "Alfa", "Beta", 2, 0),  # exact repeat
    delivery(1, 10, "Alfa", "Beta", 0, 3),  # correction flips the result
    delivery(3, 12, "Gama", "Alfa FC", 1, 2, rnd=2),  # late score
    delivery(2, 0, " Beta", "Gama", 5, 0, rnd=2),  # older than the stored version: ignored
    delivery(4, 13, "Delta", "Alfa", 0, 0, rnd=3),
]


@pytest.fixture()
def folders():
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    watch = os.path.join(base, "watch")
    os.makedirs(watch)
    return base, watch


def arrive(spark, watch, rows, name):
    spark.createDataFrame(rows, MATCH_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(watch, name))


def all_deliveries(spark):
    return spark.createDataFrame(WAVE_ONE + WAVE_TWO, MATCH_SCHEMA)


def aliases(spark):
    return spark.createDataFrame([("Alfa FC", "Alfa")], "alias string, canonical string")


def rows(df, order):
    return sorted(tuple(r) for r in df.select(*order).collect())


def test_totals_stay_right_when_epochs_are_gathered_or_replayed(spark, folders, monkeypatch):
    from matchlens.streaming import versions

    monkeypatch.setattr(versions, "WHOLE", 2)
    count = lambda changes: changes.groupBy("season").agg(F.sum("sign").alias("matches"), F.sum(F.col("sign") * F.col("home_goals")).alias("goals"))
    update = versions.totals_updater(["season", "home_goals"], ["season"], count, folders[0])
    for epoch in range(6):
        batch = spark.createDataFrame([delivery(1, epoch, "Alfa", "Beta", epoch, 0), delivery(10 + epoch, 1, "Gama", "Beta", 1, 0)], MATCH_SCHEMA)
        for _ in range(2):
            update(batch, epoch)
        assert rows(versions.read_totals(spark, folders[0], ["season"]), ["matches", "goals"]) == [(epoch + 2, 2 * epoch + 1)]
