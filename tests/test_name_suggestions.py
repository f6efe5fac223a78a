"""Suggested name pairs against a comparison of all pairs."""

import random
import re

from matchlens.operators.name_suggestions import LONG, _share_a_rest, close_texts, unknown_name_suggestions
from matchlens.operators.names import plain_spelling
from matchlens.plans import inputs


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_close_texts_equal_all_pairs(spark):
    pick = random.Random(2)
    texts = {"".join(pick.choice("abc ") for _ in range(pick.randint(0, 9))) for _ in range(250)}
    got = [frozenset(r) for r in close_texts(spark.createDataFrame([(t,) for t in texts], "form string")).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {frozenset((a, b)) for a in texts for b in texts if a < b and distance(a, b) <= 2}


def test_suggestions_equal_all_pairs(spark, small_dir):
    deliveries, aliases = inputs.deliveries(spark, small_dir), inputs.aliases(spark, small_dir)
    lookup = {r.alias: r.canonical for r in aliases.collect()}
    games = [(r.home_team, r.away_team) for r in deliveries.select("home_team", "away_team").distinct().collect()]
    names = {n.strip() for g in games for n in g} | {c.strip() for c in lookup.values()}
    team = {n: lookup.get(n, n) for n in names}
    met = {frozenset((team[a.strip()], team[b.strip()])) for a, b in games}
    core = lambda form: [w for w in re.split(r"[\s-]+", form) if len(w) > 2]
    want = set()
    for a in names:
        for b in names:
            f, g = plain_spelling(a), plain_spelling(b)
            if a < b and (distance(f, g) <= 2 or core(f) and core(f) == core(g)) and (team[a] == team[b] or frozenset((team[a], team[b])) not in met):
                want.add((a, b, team[a] == team[b]))
    got = [tuple(r) for r in unknown_name_suggestions(deliveries, aliases).collect()]
    assert len(got) == len(want) > 0 and set(got) == want


def test_common_words_bring_no_names_together(spark):
    names = [f"sociedade esportiva {a}{b}{c}" for a in ("ba", "ce", "di") for b in ("fo", "gu", "la") for c in ("me", "ni", "po", "ru")]
    candidates = _share_a_rest(spark.createDataFrame([(n,) for n in names], "form string")).where("form != other").distinct()
    # Half of these pairs differ in four letters or more; they are never compared.
    assert all(distance(*pair) <= 4 for pair in candidates.collect())


def test_close_texts_of_any_length(spark):
    pick = random.Random(5)
    texts = set()
    for length in (LONG - 2, LONG, LONG + 1, LONG + 2, LONG + 3, 90):
        base = "".join(pick.choice("abcdefgh") for _ in range(length))
        texts |= {base, base[1:], base[:-2], base[:20] + "x" + base[21:], base[:9] + "yy" + base[9:], base[:5] + "zzz" + base[5:]}
    got = {frozenset(r) for r in close_texts(spark.createDataFrame([(t,) for t in texts], "form string")).collect()}
    assert got == {frozenset((a, b)) for a in texts for b in texts if a < b and distance(a, b) <= 2}
