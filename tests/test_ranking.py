"""Distributed global positions equal a plain sorted order."""

import random

from pyspark.sql import functions as F

from matchlens.operators.ranking import rank_within, with_positions


def test_positions_match_sorted_order(spark):
    random.seed(3)
    rows = [(f"k{i:05d}", random.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, wins int").repartition(7)
    got = {r["key"]: r["position"] for r in with_positions(df, [F.desc("wins"), F.asc("key")]).collect()}
    want = {k: i for i, (k, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_rank_within_groups(spark):
    random.seed(4)
    rows = [(random.choice("abc"), f"t{i:04d}", random.random()) for i in range(1000)]
    df = spark.createDataFrame(rows, "metric string, team string, value double").repartition(5)
    got = {(r["metric"], r["team"]): r["rank"] for r in rank_within(df, "metric", [F.asc("value"), F.asc("team")]).collect()}
    want = {}
    for m in "abc":
        ordered = sorted((r for r in rows if r[0] == m), key=lambda r: (r[2], r[1]))
        want.update({(m, r[1]): i + 1 for i, r in enumerate(ordered)})
    assert got == want
