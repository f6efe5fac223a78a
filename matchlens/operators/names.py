"""Team-name domains: spellings, canonical names, and checks of the alias list."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.results import WIN, count_if
from matchlens.operators.matches import alias_lookup, clean_name
from matchlens.session import ship_code


def raw_team_values(deliveries: DataFrame) -> DataFrame:
    """Every home and away team value of every delivery, one row per occurrence."""
    return deliveries.select(F.col("home_team").alias("raw_name")).unionAll(deliveries.select(F.col("away_team").alias("raw_name")))


def canonical_team_names(deliveries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map each distinct raw spelling to its cleaned, canonical team name.

    Distinct spellings are found first (a partially aggregated shuffle of few
    keys), so the cleaning join touches one row per spelling, not per match.
    """
    spellings = raw_team_values(deliveries).distinct()
    return clean_name(spellings, "raw_name", alias_lookup(aliases), out="team").select("raw_name", "team")


def list_teams(deliveries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every canonical team appearing on either side of any delivered match."""
    return canonical_team_names(deliveries, aliases).select("team").distinct()


def list_seasons(deliveries: DataFrame) -> DataFrame:
    """The seasons present in the match table, ascending."""
    return deliveries.select("season").distinct().orderBy("season")


def team_name_variants(deliveries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per canonical team with two or more raw spellings: spellings and occurrences.

    Occurrences are counted per spelling with a map-side combined aggregate
    before names are cleaned, so a very common team never becomes one hot
    group of raw rows.
    """
    per_spelling = raw_team_values(deliveries).groupBy("raw_name").agg(F.count("*").alias("occurrences"))
    cleaned = clean_name(per_spelling, "raw_name", alias_lookup(aliases), out="team")
    return (
        cleaned.groupBy("team")
        .agg(F.count("raw_name").alias("spellings"), F.sum("occurrences").cast("bigint").alias("occurrences"))
        .where(F.col("spellings") >= 2)
    )


def alias_conflicts(aliases: DataFrame) -> DataFrame:
    """Problems in the alias list that would make a one-pass replacement unsafe.

    One row per alias and problem: 'repeated' (identical row more than once),
    'two_targets' (more than one canonical), 'chain' (its canonical is itself
    an alias) and 'self' (alias equals canonical).  Empty means safe.
    """
    pairs = aliases.groupBy("alias", "canonical").agg(F.count("*").alias("copies"))
    per_alias = pairs.groupBy("alias").agg(
        F.max("copies").alias("max_copies"),
        F.count("canonical").alias("targets"),
        F.max(F.col("alias") == F.col("canonical")).alias("is_self"),
    )
    repeated = per_alias.where(F.col("max_copies") > 1).select("alias", F.lit("repeated").alias("problem"))
    two_targets = per_alias.where(F.col("targets") > 1).select("alias", F.lit("two_targets").alias("problem"))
    selfs = per_alias.where(F.col("is_self")).select("alias", F.lit("self").alias("problem"))
    known = aliases.select(F.col("alias").alias("target")).distinct()
    chains = (
        pairs.join(known, pairs["canonical"] == known["target"], "left_semi")
        .select("alias", F.lit("chain").alias("problem"))
        .distinct()
    )
    return repeated.unionByName(two_targets).unionByName(chains).unionByName(selfs)


def plain_spelling(name: str) -> str:
    """``name`` without accents, in lower case, with single inner spaces and no outer white space."""
    letters = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return " ".join(letters.lower().split())


def name_spelling_groups(tm: DataFrame) -> DataFrame:
    """Teams and coaches whose record is split over spellings that differ only in case, accents or spacing.

    One row per group of at least two names, for a person to review; nothing
    is renamed.  ``preferred`` is the spelling with most rows.  Rows are counted
    per team and coach together, then per name, so no match row is doubled and
    only distinct names pass through Python, which Spark needs here because it
    has no function for Unicode decomposition.
    """
    ship_code(tm.sparkSession)

    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(plain_spelling)

    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("name")) for k in ("team", "coach")])
    per_pair = tm.groupBy("team", "coach").agg(F.count("*").alias("games"), count_if(F.col("result") == WIN).alias("wins"))
    per_name = (
        per_pair.select(F.explode(kinds).alias("n"), "games", "wins")
        .select("n.kind", "n.name", "games", "wins")
        .where(F.col("name").isNotNull())
        .groupBy("kind", "name")
        .agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))
    )
    most_rows_first = F.struct((-F.col("games")).alias("order"), "name")
    groups = (
        per_name.withColumn("plain", plain("name"))
        .where(F.col("plain") != "")
        .groupBy("kind", "plain")
        .agg(
            F.min(most_rows_first)["name"].alias("preferred"),
            F.array_sort(F.collect_list("name")).alias("spellings"),
            F.sum("games").alias("games"),
            F.sum("wins").alias("wins"),
        )
    )
    return groups.where(F.size("spellings") > 1).select("kind", "preferred", "spellings", "games", "wins")
