"""Column expressions: white space, results, percentages, percent-decoding."""

import pytest
from pyspark.sql import functions as F

from matchlens.functions.results import format_pct, match_result, win_pct
from matchlens.functions.text import UNICODE_WHITESPACE, percent_decode, strip_outer_whitespace


def test_whitespace_set_is_unicode_white_space():
    assert len(UNICODE_WHITESPACE) == 29
    assert all(ch.isspace() for ch in UNICODE_WHITESPACE)
    assert "\t" in UNICODE_WHITESPACE and " " in UNICODE_WHITESPACE and "　" in UNICODE_WHITESPACE


def test_strip_removes_tabs_and_no_break_spaces(spark):
    values = [" Alfa\t", "  Beta  ", "　Gama ", "In ner", "\t"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strip_outer_whitespace("v")).collect()]
    assert got == [v.strip() for v in values]


def test_null_score_is_a_draw(spark):
    df = spark.createDataFrame([(2, 1), (1, 2), (1, 1), (None, None), (None, 1)], "a int, b int")
    got = [r[0] for r in df.select(match_result("a", "b")).collect()]
    assert got == ["win", "loss", "draw", "draw", "draw"]


@pytest.mark.parametrize(
    "wins,games",
    [(1, 16), (3, 5), (1, 1), (0, 7), (29, 200), (3, 20), (1, 3), (2, 3), (7, 200), (123, 400)],
)
def test_format_pct_matches_exact_binary_rounding(spark, wins, games):
    df = spark.createDataFrame([(wins, games)], "w int, g int").select(win_pct("w", "g").alias("p"))
    row = df.select("p", format_pct("p").alias("label")).first()
    assert row["label"] == f"{row['p']:.1f}%"


def test_format_pct_examples(spark):
    df = spark.createDataFrame([(6.25,), (60.0,), (100.0,), (0.15,)], "p double")
    assert [r[0] for r in df.select(format_pct("p")).collect()] == ["6.2%", "60.0%", "100.0%", "0.1%"]


def test_percent_decode_keeps_plus(spark):
    df = spark.createDataFrame([("Gr%C3%AAmio+Alfa%20FC",)], "v string")
    assert df.select(percent_decode("v")).first()[0] == "Grêmio+Alfa FC"


def test_format_pct_over_many_ratios(spark):
    pairs = [(w, g) for g in range(1, 201) for w in range(0, g + 1)]
    df = spark.createDataFrame(pairs, "w int, g int").select(win_pct("w", "g").alias("p"))
    got = df.select("p", format_pct("p").alias("label")).collect()
    bad = [(r["p"], r["label"]) for r in got if r["label"] != f"{r['p']:.1f}%"]
    assert not bad, bad[:5]


def test_format_pct_near_halves(spark):
    import random

    random.seed(7)
    values = [k / 20 for k in range(0, 2001)] + [random.uniform(0, 100) for _ in range(2000)]
    values += [v + d for v in (0.15, 0.25, 14.45, 6.25, 99.95) for d in (-1e-15, 0.0, 1e-15)]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    got = df.select("p", format_pct("p").alias("label")).collect()
    bad = [(r["p"], r["label"]) for r in got if r["label"] != f"{r['p']:.1f}%"]
    assert not bad, bad[:5]
