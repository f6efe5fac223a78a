"""Pairs of team names that may be one club, to complete the hand-kept alias list."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions.text import strip_outer_whitespace
from matchlens.operators.matches import alias_lookup, clean_name
from matchlens.operators.names import plain_spelling, raw_team_values
from matchlens.session import ship_code

EDITS = 2
#: Longer texts are compared by pieces, since the ways to remove two characters grow with the square of the length.
LONG = 48


def _pieces(length: Column) -> Column:
    """Where a text of this length is cut into ``EDITS + 1`` pieces: (number, start, size)."""
    parts = EDITS + 1
    cut = lambda i: F.floor(length * i / parts).cast("int")
    return F.array(*[F.struct(F.lit(i).alias("piece"), (cut(i) + 1).alias("start"), (cut(i + 1) - cut(i)).alias("size")) for i in range(parts)])


def _share_a_piece(texts: DataFrame) -> DataFrame:
    """Pairs of texts that may be close: (form, other).

    A text cut into one piece more than there are edits keeps one piece whole, and edits move it by as many places at most.
    """
    length = F.length("form")
    stored = texts.select(F.col("form").alias("other"), length.alias("size"), F.explode(_pieces(length)).alias("p"))
    stored = stored.select("other", "size", "p.piece", F.substr("other", F.col("p.start"), F.col("p.size")).alias("part"))
    shorter = F.explode(F.sequence(F.greatest(length - EDITS, F.lit(0)), length))
    asked = texts.select("form", shorter.alias("size")).select("form", "size", F.explode(_pieces(F.col("size"))).alias("p"))
    moved = F.explode(F.sequence(F.greatest(F.col("p.start") - EDITS, F.lit(1)), F.col("p.start") + EDITS))
    asked = asked.select("form", "size", "p.piece", "p.size", moved.alias("start")).toDF("form", "size", "piece", "width", "start")
    asked = asked.select("form", "size", "piece", F.substr("form", F.col("start"), F.col("width")).alias("part")).distinct()
    return asked.join(stored, ["size", "piece", "part"]).select("form", "other")


def _share_a_rest(texts: DataFrame) -> DataFrame:
    """Pairs of texts that may be close: (form, other), the longer one first.

    Two texts that two edits tell apart become equal when two characters of the longer one and two at most of the other are
    removed.  What is left is nearly the whole text, so common words alone never bring texts together.
    """
    # Names are short but each has hundreds of rests, so all tasks share in making them, and neither side is ever broadcast.
    texts = texts.repartition(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    text, length = F.col("form"), F.length("form")
    without = lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1))
    without_two = lambda i, j: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1, j - i - 1), F.substr(text, j + 1))
    places = lambda first, last: F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    one = F.transform(places(F.lit(1), length), lambda i: F.xxhash64(without(i)))
    two = F.flatten(F.transform(places(F.lit(1), length - 1), lambda i: F.transform(F.sequence(i + 1, length), lambda j: F.xxhash64(without_two(i, j)))))
    most = F.when(length > 1, two).when(length == 1, one).otherwise(F.array(F.xxhash64(text)))
    asked = texts.select("form", F.explode(F.array_distinct(most)).alias("rest"))
    stored = texts.select(text.alias("other"), F.explode(F.array_distinct(F.concat(F.array(F.xxhash64(text)), one, two))).alias("rest"))
    return asked.hint("merge").join(stored, "rest").select("form", "other")


def close_texts(texts: DataFrame) -> DataFrame:
    """All pairs of the distinct texts in ``form`` that at most ``EDITS`` edits tell apart: (form, other), each once."""
    length = F.length("form")
    near = (F.levenshtein("form", "other", EDITS) >= 0) & ((F.length("form") > F.length("other")) | ((F.length("form") == F.length("other")) & (F.col("form") < F.col("other"))))
    # A pair is found by its rests if the shorter text is not long, else by its pieces.
    rests, pieces = _share_a_rest(texts.where(length <= LONG + EDITS)), _share_a_piece(texts.where(length > LONG))
    return rests.where(near).unionByName(pieces.where(near)).distinct()


def unknown_name_suggestions(deliveries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Pairs of different team names that look like one club: (name_a, name_b, known).

    Names are compared without accents, in lower case and evenly spaced.  They match if two edits at most tell them apart,
    or if they are equal without their words of one or two letters, such as FC.  Clubs that ever met are two clubs.
    ``known`` pairs are already mapped to one name.
    """
    ship_code(deliveries.sparkSession)

    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(plain_spelling)

    lookup = alias_lookup(aliases)
    values = raw_team_values(deliveries).unionByName(aliases.select(F.col("canonical").alias("raw_name"))).distinct()
    names = values.select(strip_outer_whitespace("raw_name").alias("name")).where("name != ''").distinct()
    words = F.filter(F.split("form", r"[\s-]+"), lambda w: F.length(w) > 2)
    names = clean_name(names, "name", lookup, out="team").withColumn("form", plain("name")).withColumn("core", F.array_join(words, " ")).checkpoint()

    left, right = (names.select(F.col("name").alias(f"name_{x}"), F.col("team").alias(f"team_{x}"), F.col("form").alias(f"form_{x}"), F.col("core").alias(f"core_{x}")) for x in "ab")
    forms = names.select("form").distinct()
    close = close_texts(forms).toDF("form_a", "form_b")
    close = close.unionByName(close.select(F.col("form_b").alias("form_a"), F.col("form_a").alias("form_b"))).unionByName(forms.select(F.col("form").alias("form_a"), F.col("form").alias("form_b")))
    by_edits = left.join(close, "form_a").join(right, "form_b")
    by_words = left.join(right, (F.col("core_a") == F.col("core_b")) & (F.col("core_a") != ""))
    columns = ["name_a", "name_b", "team_a", "team_b"]
    pairs = by_edits.select(columns).unionByName(by_words.select(columns)).where(F.col("name_a") < F.col("name_b")).distinct()

    met = deliveries.select("home_team", "away_team").distinct()
    met = clean_name(clean_name(met, "home_team", lookup), "away_team", lookup).select(F.least("home_team", "away_team").alias("low"), F.greatest("home_team", "away_team").alias("high")).where("low != high").distinct()
    rivals = (F.least("team_a", "team_b") == F.col("low")) & (F.greatest("team_a", "team_b") == F.col("high"))
    return pairs.join(met, rivals, "left_anti").select("name_a", "name_b", (F.col("team_a") == F.col("team_b")).alias("known"))
