"""CSV match files: by-name binding, reordered and absent columns, integers written as 13.0."""

import datetime as dt
import os
import tempfile

import pytest

from matchlens.operators import coaches, teams
from matchlens.operators.matches import team_matches
from matchlens.sources.match_csv import conform_matches, matches_from_csv, read_matches_csv, write_matches_csv
from matchlens.sources.tables import MATCH_SCHEMA


def write(text):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "m.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_portuguese_names_reordered_and_float_integers(spark):
    # Invented rows under the Portuguese column names.
    path = write(
        "gols_visitante,time_mandante,time_visitante,gols_mandante,ano_campeonato,rodada,data,estadio,publico\n"
        "0.0,Alfa FC,Beta,2.0,2020.0,1,2020-05-01,\"Arena, Norte\",13.0\n"
        ",Grêmio Sul, Beta,,2020,2,2020-05-08,Sul,\n"
    )
    rows = conform_matches(read_matches_csv(spark, path)).orderBy("match_round").collect()
    assert rows[0]["season"] == 2020 and rows[0]["home_goals"] == 2 and rows[0]["attendance"] == 13
    assert rows[0]["stadium"] == "Arena, Norte" and rows[0]["home_coach"] is None and rows[0]["home_position"] is None
    assert rows[1]["home_team"] == "Grêmio Sul" and rows[1]["home_goals"] is None


def test_missing_required_column_is_an_error(spark):
    path = write("season,match_round,home_team\n2020,1,Alfa\n")
    with pytest.raises(ValueError):
        conform_matches(read_matches_csv(spark, path))


def test_rankings_from_a_plain_file_without_ids(spark):
    # Invented matches; two records are equal and both count.
    path = write(
        "ano_campeonato,rodada,data,estadio,publico,time_mandante,time_visitante,gols_mandante,gols_visitante,"
        "tecnico_mandante,tecnico_visitante,colocacao_mandante,colocacao_visitante\n"
        "2020,1,2020-05-01,Norte,100,Alfa FC,Beta,2,0,Ana,Bia,1,2\n"
        "2020,1,2020-05-01,Norte,100,Alfa FC,Beta,2,0,Ana,Bia,1,2\n"
        "2020,2,2020-05-08,\"Arena \"\"Sul\"\"\nde Beta\",,Beta,Alfa ,1.0,0.0,Bia,Ana,2,1\n"
    )
    aliases = spark.createDataFrame([("Alfa FC", "Alfa")], "alias string, canonical string")
    matches = matches_from_csv(spark, path, aliases)
    assert 'Arena "Sul"\nde Beta' in [r["stadium"] for r in matches.collect()]
    tm = team_matches(matches)
    assert [tuple(r) for r in teams.top_teams(tm, "win").collect()] == [("Alfa", 2), ("Beta", 1)]
    assert [tuple(r) for r in coaches.top_coaches(tm, min_games=3).collect()] == [("Ana", 2), ("Bia", 1)]


def test_written_matches_come_back_unchanged(spark):
    # Invented match whose texts hold every character that CSV treats specially.
    when = dt.datetime(2020, 5, 1, 12, 30, 15, 123456)
    row = (7, "L1", None, 2020, 1, dt.date(2020, 5, 1), 'A, "B"\r\nC\\', None, " Alfa ", "Be\nta", 1, None, "\\", '"', 1, None, when)
    matches = spark.createDataFrame([row], MATCH_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "matches")
    write_matches_csv(matches, path, portuguese_names=True)
    assert conform_matches(read_matches_csv(spark, path)).collect() == matches.collect()


def test_one_file_is_read_in_parts(spark):
    """Parts of a made-up file begin within quoted texts, and still every record comes back whole."""
    when = dt.datetime(2020, 5, 1)
    texts = ["plain", "two\nlines", 'a "quoted"\r\n\n"text", \n', "\n\n", None, "," * 70]
    rows = [(i, "L1", None, 2020, i, dt.date(2020, 5, 1), texts[i % 6], i, "A", "B", 1, 0, "x\ny" if i % 5 == 0 else "x", None, 1, 2, when) for i in range(150)]
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "matches")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for kept in (rows, [r for r in rows if r[0] % 6 in (0, 5) and r[0] % 5]):
        matches = spark.createDataFrame(kept, MATCH_SCHEMA)
        path = f"{folder}-{len(kept)}"
        write_matches_csv(matches.coalesce(1), path)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
        try:
            assert spark.read.text(path).rdd.getNumPartitions() > 9
            assert sorted(conform_matches(read_matches_csv(spark, path)).collect(), key=lambda r: r.match_id) == matches.collect()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
