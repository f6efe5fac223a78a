"""Small invented inputs built by the tests themselves."""

from __future__ import annotations

import datetime as dt

from matchlens.sources.tables import MATCH_SCHEMA

# Seven invented matches; 'Alfa FC' is an old spelling of 'Alfa' and ' Beta' is padded.
SEVEN = [
    (2020, 1, "2020-05-01", "North", 1000, "Alfa FC", "Beta", 2, 0, "Ana", "Bo", 1, 3),
    (2020, 2, "2020-05-08", "South", 0, " Beta", "Gama", 1, 1, "Bo", "Cy", 3, 2),
    (2020, 3, "2020-05-15", "East", None, "Gama", "Alfa", 3, 1, "Cy", "Ana", 1, None),
    (2020, 4, "2020-05-22", "South", 3000, "Beta", "Alfa", 0, 1, "Di", "Ana", 3, 2),
    (2021, 1, "2021-05-01", "North", 500, "Alfa", "Gama", None, None, "Ana", None, 2, 1),
    (2021, 2, "2021-05-08", "East", 2000, "Gama", "Beta", 0, 2, "Cy", "Bo", 3, 1),
    (2021, 3, "2021-05-15", "West", None, "Delta", "Alfa", 0, 4, "Ed", "Ana", 4, 1),
]


def seven_matches(spark):
    rows = []
    for i, r in enumerate(SEVEN, start=1):
        season, rnd, day, stadium, att, home, away, hg, ag, hc, ac, hp, ap = r
        date = dt.date.fromisoformat(day)
        rows.append(
            (i, "X", None, season, rnd, date, stadium, att, home, away, hg, ag, hc, ac, hp, ap,
             dt.datetime.combine(date, dt.time(20)))
        )
    return spark.createDataFrame(rows, MATCH_SCHEMA)


def seven_aliases(spark):
    return spark.createDataFrame([("Alfa FC", "Alfa")], "alias string, canonical string")


def competitions(spark):
    return spark.createDataFrame(
        [("X", "Test league", None, 1, "league", 3, 1, 2020)],
        "code string, name string, country string, tier int, format string, points_win int, points_draw int, first_season int",
    )
