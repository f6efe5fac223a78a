"""Coach spells stitched across calendar-year edges; rows without a coach do not break a run."""

import datetime as dt

from matchlens.operators.coaches import coach_spells
from matchlens.operators.matches import team_matches
from matchlens.sources.tables import MATCH_SCHEMA


def test_spell_across_new_year_and_returning_coach(spark):
    # Invented fixtures of team A (home side) with its coaches.
    games = [
        (1, "2019-12-20", "X", 2, 0),
        (2, "2020-01-05", "X", 1, 1),
        (3, "2020-01-12", None, 0, 1),
        (4, "2020-01-19", "X", 0, 2),
        (5, "2020-02-01", "Y", 3, 0),
        (6, "2020-03-01", "X", 1, 0),
    ]
    rows = [
        (mid, "L1", None, 2019, mid, dt.date.fromisoformat(day), None, None, "A", f"B{mid}", hg, ag, coach, "Z",
         None, None, dt.datetime.fromisoformat(day))
        for mid, day, coach, hg, ag in games
    ]
    tm = team_matches(spark.createDataFrame(rows, MATCH_SCHEMA)).where("team = 'A'")
    got = sorted(
        (r["coach"], str(r["first_date"]), str(r["last_date"]), r["games"], r["wins"], r["draws"], r["losses"])
        for r in coach_spells(tm).collect()
    )
    assert got == [
        ("X", "2019-12-20", "2020-01-19", 3, 1, 1, 1),
        ("X", "2020-03-01", "2020-03-01", 1, 1, 0, 0),
        ("Y", "2020-02-01", "2020-02-01", 1, 1, 0, 0),
    ]


def test_change_effect_uses_last_and_first_five_scored(spark):
    from matchlens.operators.coaches import coach_change_effect

    # Invented season of team A: seven games under X (one unscored), then three under Y.
    scores = [(1, 0), (0, 0), (0, 1), (2, 1), (None, None), (3, 0), (0, 0), (1, 1), (2, 0), (0, 1)]
    coaches = ["X"] * 7 + ["Y"] * 3
    rows = []
    for i, ((hg, ag), coach) in enumerate(zip(scores, coaches), start=1):
        day = dt.date(2020, 3, 1) + dt.timedelta(days=7 * i)
        rows.append((i, "L1", None, 2020, i, day, None, None, "A", f"B{i}", hg, ag, coach, "Z", None, None,
                     dt.datetime.combine(day, dt.time(20))))
    tm = team_matches(spark.createDataFrame(rows, MATCH_SCHEMA)).where("team = 'A'")
    (change,) = coach_change_effect(tm).collect()
    first_under_y = dt.date(2020, 3, 1) + dt.timedelta(days=7 * 8)
    assert (change["old_coach"], change["new_coach"], change["change_date"]) == ("X", "Y", first_under_y)
    # Last five scored under X: draw, loss, win, win, draw -> 1 + 0 + 3 + 3 + 1 over 5.
    assert change["ppg_before"] == (1 + 0 + 3 + 3 + 1) / 5
    # First games under Y: draw, win, loss -> 4 over 3.
    assert change["ppg_after"] == 4 / 3
