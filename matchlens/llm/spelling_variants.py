"""Group the spelling variants of words: each word points to a much commoner word that is one edit away.

Comparing all pairs of a vocabulary is out of reach, and so is writing out every string one edit away from a word.  Words
are therefore first spelled in a reduced alphabet of a few symbols, in which a word has few neighbours.  Joining these
neighbours with the reduced vocabulary brings every near pair together, with some others that a comparison of the original
words sorts out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.llm.flat_text import distinct_spans, slices, word_spans
from matchlens.session import shared_dir, ship_code

#: The letters of words: a to z, and U+00C0 to U+00FF as they are.
LETTERS = "".join(map(chr, [*range(97, 123), *range(0xC0, 0x100)]))
SYMBOLS = "01234567"

#: Words of more letters than this have too many neighbours and are brought together by halves.
LONG = 32

#: Maps A-Z to a-z and every byte that is no ASCII letter to a blank.
ASCII = np.full(256, 32, np.uint8)
ASCII[97:123] = ASCII[65:91] = np.arange(97, 123)


def count_words(docs: DataFrame, letters: int = 5) -> DataFrame:
    """How often each word of at least ``letters`` letters occurs in all texts: (word, n)."""
    ship_code(docs.sparkSession)

    def count(batches):
        for _, data, bounds in slices(batches):
            # U+00C0 to U+00FF are the characters whose first byte is C3.
            accented = data == 0xC3
            accented[1:] |= accented[:-1].copy()
            spelled = np.where(accented, data, ASCII[data])
            codes, strings = distinct_spans(spelled, *word_spans(spelled, bounds))
            n = np.bincount(codes, minlength=len(strings))
            used = np.flatnonzero(n)
            words = strings.take(pa.array(used)).cast(pa.string())
            batch = pa.RecordBatch.from_arrays([words, pa.array(n[used])], ["word", "n"])
            yield batch.filter(pc.greater_equal(pc.utf8_length(words), letters))

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def reduced(word: Column) -> Column:
    """The word in the reduced alphabet: each letter becomes the symbol of its code modulo 8."""
    return F.translate(word, LETTERS, "".join(SYMBOLS[ord(x) % len(SYMBOLS)] for x in LETTERS))


def _without(form: Column, at: Column, put: Column | None = None) -> Column:
    parts = [F.substr(form, F.lit(1), at - 1), *([] if put is None else [put]), F.substr(form, at + 1)]
    return F.concat(*parts)


def neighbourhood(form: Column) -> Column:
    """The reduced words at most one edit away, of which each pair needs only one side's.

    These are the word itself, every removal, and every replacement by a later symbol.  An insertion is the other word's
    removal, and a replacement by an earlier symbol is the other word's by a later one.
    """
    places = F.sequence(F.lit(1), F.length(form))
    removals = F.transform(places, lambda i: _without(form, i))
    symbols = F.array(*map(F.lit, SYMBOLS))
    later = lambda i: F.filter(symbols, lambda s: s > F.substr(form, i, F.lit(1)))
    replacements = F.flatten(F.transform(places, lambda i: F.transform(later(i), lambda s: _without(form, i, s))))
    return F.concat(F.array(form), F.array_distinct(removals), replacements)


def _halves(word: Column, length: Column) -> list[Column]:
    """The first and the last half of a word of ``length`` letters; one edit leaves one of them as it is."""
    half = F.floor(length / 2).cast("int")
    return [F.concat(F.lit("<"), F.left(word, half)), F.concat(F.lit(">"), F.right(word, half))]


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of distinct words (word, n) that one inserted, removed or replaced letter tells apart, each once.

    Returns (word, n, other, other_n).  Words of more than ``LONG`` letters meet by an equal first or last half instead.
    """
    word, size = F.col("word"), F.length("word")
    form = reduced(word)
    halves = _halves(word, size)
    asked = F.when(size <= LONG, neighbourhood(form)).otherwise(F.array_distinct(F.array(*halves, *_halves(word, size - 1))))
    stored = F.when(size < LONG, F.array(form)).when(size == LONG, F.array(form, *halves)).otherwise(F.array(*halves))
    left = words.select("word", "n", F.explode(asked).alias("key"))
    right = words.select(word.alias("other"), F.col("n").alias("other_n"), F.explode(stored).alias("key"))
    # The longer word finds the shorter.  Words of one length find each other if they are long or equal in the reduced
    # alphabet, so only one of them counts.
    gap = size - F.length("other")
    once = (gap > 0) | (gap == 0) & ((size <= LONG) & (form != reduced(F.col("other"))) | (word < F.col("other")))
    found = left.join(right, "key").where(once & (F.levenshtein("word", "other", 1) == 1))
    pairs = found.select("word", "n", "other", "other_n")
    # Long words may share both halves.
    return pairs.where(size <= LONG).unionByName(pairs.where(size > LONG).distinct())


def follow(links: DataFrame) -> DataFrame:
    """Follow links (word, form) to the end: (word, root).  Each round doubles the steps taken.

    Links must not form a circle.  Here they cannot, as each leads to a commoner word.
    """
    roots, moved = links.select("word", F.col("form").alias("root")).checkpoint(), True
    while moved:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        moved = bool(steps.where("moved").take(1))
        roots = steps.select("word", "root")
    return roots


def spelling_variants(docs: DataFrame, letters: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """The words of all texts, each with the commoner word that it is probably meant to be.

    Words are runs of Latin letters, with A-Z in lower case, of at least ``letters`` letters that occur at least ``least``
    times.  A word's ``form`` is the commonest word one edit away (ties: the first in code-point order), if that occurs at
    least ``ratio`` times as often; ``root`` is where following forms ends.  Returns (word, form, root, n, n_near, form_n).
    Null and empty texts hold no words, repeated texts count each time, and a table without words gives no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2")
    shared_dir(docs.sparkSession)
    words = count_words(docs, letters).where(F.col("n") >= least).checkpoint()
    pairs = near_pairs(words)
    sides = F.explode(F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))))
    near = pairs.select(sides.alias("side")).select("side.*").groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("low"), "other")).alias("best"))
    commoner = -F.col("best.low") >= ratio * F.col("n")
    known = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(commoner, F.col("best.other")).alias("form"), F.when(commoner, -F.col("best.low")).alias("form_n"),
    ).checkpoint()
    roots = follow(known.where(F.col("form").isNotNull()))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
