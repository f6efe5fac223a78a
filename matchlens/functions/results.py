"""Result, points and percentage expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIN, DRAW, LOSS = "win", "draw", "loss"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def match_result(goals_for: Column | str, goals_against: Column | str) -> Column:
    """'win' with more goals, 'loss' with fewer, otherwise 'draw'.

    A missing score compares as neither more nor fewer, so it is a draw.
    """
    gf, ga = _c(goals_for), _c(goals_against)
    return F.when(gf > ga, F.lit(WIN)).when(gf < ga, F.lit(LOSS)).otherwise(F.lit(DRAW))


def count_if(cond: Column) -> Column:
    """Count of rows where ``cond`` holds; zero (never null) for an empty group."""
    return F.count_if(cond).cast("bigint")


def result_points(result: Column | str, points_win: Column | int = 3, points_draw: Column | int = 1) -> Column:
    r = _c(result)
    pw = points_win if isinstance(points_win, Column) else F.lit(points_win)
    pd_ = points_draw if isinstance(points_draw, Column) else F.lit(points_draw)
    return F.when(r == WIN, pw).when(r == DRAW, pd_).otherwise(F.lit(0))


def win_pct(wins: Column | str, games: Column | str) -> Column:
    """Wins over games times 100, unrounded (a rate of wins, not of points)."""
    return _c(wins).cast("double") / _c(games).cast("double") * F.lit(100.0)


def _split(a: Column) -> tuple[Column, Column]:
    """Dekker's split of a double into a high and a low half, each exact in 26 bits."""
    c = F.lit(134217729.0) * a
    hi = c - (c - a)
    return hi, a - hi


def _tenths_half_even(x: Column) -> Column:
    """round(10 * x) to an integer, half to even, decided on the exact binary value of x.

    10 * x is computed exactly as p + err (Dekker's two-product), so a
    product that lands on .5 only after rounding is told apart from a true tie.
    """
    ten = F.lit(10.0)
    p = x * ten
    ah, al = _split(x)
    bh, bl = _split(ten)
    err = ((ah * bh - p) + ah * bl + al * bh) + al * bl
    n = F.rint(p)
    frac = p - n
    exact_tie_even = F.rint(p)
    return (
        F.when((frac == 0.5) & (err > 0), n + 1)
        .when((frac == 0.5) & (err < 0), n)
        .when((frac == -0.5) & (err < 0), n - 1)
        .when((frac == -0.5) & (err > 0), n)
        .otherwise(exact_tie_even)
        .cast("bigint")
    )


def format_pct(pct: Column | str) -> Column:
    """One decimal and a percent sign, rounded from the exact binary value of the double.

    Exact halves go to the even digit: 6.25 gives '6.2%', while a double
    stored just below 0.15 gives '0.1%' (Spark's own formatting rounds the
    shortest decimal form half up and would give '0.2%').  Computed with
    exact double arithmetic, so it stays inside generated code.
    """
    x = _c(pct)
    tenths = _tenths_half_even(x)
    whole = F.abs(tenths) / F.lit(10)
    sign = F.when(tenths < 0, F.lit("-")).otherwise(F.lit(""))
    text = F.concat(
        sign, F.floor(whole).cast("string"), F.lit("."), F.pmod(F.abs(tenths), F.lit(10)).cast("string"), F.lit("%")
    )
    return F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string")).otherwise(text)
