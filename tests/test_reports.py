"""Result reports written as CSV folders: empty cells for zeros in the splits, and the same rows read back."""

import csv
import glob
import tempfile

import fixtures
from matchlens.operators.matches import clean_team_names, team_matches
from matchlens.operators.reports import result_reports, write_result_reports
from matchlens.plans import inputs


def cells(folder, name):
    rows = []
    for path in glob.glob(f"{folder}/{name}/*.csv"):
        with open(path, encoding="utf-8", newline="") as file:
            rows += list(csv.DictReader(file))
    return rows


def test_report_csv_round_trip(spark, small_dir):
    tm = inputs.team_rows(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/reports"
    summary = write_result_reports(tm, folder)
    assert summary.columns == ["report", "rows"]
    rows = dict(map(tuple, summary.collect()))
    for name, frame in result_reports(tm).items():
        zero = "" if name.endswith("_splits") else "0"
        want = sorted([zero if v == 0 else str(v) for v in r] for r in frame.collect())
        assert sorted(list(r.values()) for r in cells(folder, name)) == want
        assert rows[name] == len(want) > 0


def test_cells_of_seven_matches(spark):
    tm = team_matches(clean_team_names(fixtures.seven_matches(spark), fixtures.seven_aliases(spark)))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/reports"
    write_result_reports(tm, folder)
    alfa = [r for r in cells(folder, "team_season_splits") if (r["season"], r["team"]) == ("2020", "Alfa")]
    assert list(alfa[0].values()) == ["2020", "Alfa", "1", "", "", "1", "", "1"]
    assert {"coach": "Bo", "wins": "1", "losses": "1", "goals_for": "3", "goals_against": "3"} in cells(folder, "coach_totals")
