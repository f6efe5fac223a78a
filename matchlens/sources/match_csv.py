"""Headed CSV match files: read by column name, conform types, write reports.

A match CSV may come with the column names of this library or with their
Portuguese equivalents (ano_campeonato, rodada, time_mandante, ...); both
are accepted.  Columns are read as text (no schema inference pass) and cast by
name, so the column order does not matter.  Integers written with a zero
fraction such as ``13.0`` are accepted.  Optional columns (attendance,
coaches, positions, group) may be absent and come back as nulls; a missing
required column is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.operators.matches import clean_team_names, curated_matches
from matchlens.sources.tables import MATCH_COLUMNS

# Portuguese match-file column names, mapped to ours.
PORTUGUESE_COLUMNS = {
    "ano_campeonato": "season",
    "rodada": "match_round",
    "data": "match_date",
    "estadio": "stadium",
    "publico": "attendance",
    "time_mandante": "home_team",
    "time_visitante": "away_team",
    "gols_mandante": "home_goals",
    "gols_visitante": "away_goals",
    "tecnico_mandante": "home_coach",
    "tecnico_visitante": "away_coach",
    "colocacao_mandante": "home_position",
    "colocacao_visitante": "away_position",
}

REQUIRED = {"season", "match_round", "match_date", "stadium", "home_team", "away_team", "home_goals", "away_goals"}
# Quotes inside text are doubled, and white space, line breaks and backslashes are part of the text.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
INTEGERS = {"season", "match_round", "attendance", "home_goals", "away_goals", "home_position", "away_position"}


def _records(lines: DataFrame) -> DataFrame:
    """Put lines that a quoted text spans together again: (record), without each file's header.

    A line continues a record if an odd number of quotes comes before it in the file.  Each part of a file counts its own
    quotes, and only these sums and the place of the last record are passed on from part to part.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    in_file = Window.partitionBy("file").orderBy("block")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes")).select("file", "block", F.coalesce(F.sum("quotes").over(before), F.lit(0)).alias("earlier"))
    in_part = Window.partitionBy("file", "block").orderBy("at")
    open_quotes = F.col("earlier") + F.coalesce(F.sum(quotes).over(in_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    begins = F.when(open_quotes % 2 == 0, F.struct("block", "at"))
    placed = lines.join(parts, ["file", "block"]).withColumn("begins", begins).withColumn("record", F.last("begins", ignorenulls=True).over(in_part)).drop("begins", "earlier")
    last = placed.groupBy("file", "block").agg(F.max("record").alias("last")).select("file", "block", F.max("last").over(before).alias("carried"))
    whole = placed.join(last, ["file", "block"]).groupBy("file", F.coalesce("record", "carried").alias("record")).agg(F.sort_array(F.collect_list(F.struct("block", "at", "value"))).alias("lines"))
    first = lines.groupBy("file").agg(F.min(F.struct("block", "at")).alias("record"))
    text = F.regexp_replace(F.array_join("lines.value", "\n"), "\r$", "")
    return whole.join(first, ["file", "record"], "left_anti").select(text.alias("record")).where("record != ''")


def read_matches_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed UTF-8 CSV match files as text columns (no type inference).

    One large file is read by many tasks.  If quoted text holds line breaks, which one look at the lines tells, records are
    first put together from their lines.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    if not lines.where(quotes % 2 == 1).take(1):
        return spark.read.options(**CSV_OPTIONS).csv(path)
    names = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path).columns
    lines = lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"), "value")
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
    options = {k: str(v) for k, v in CSV_OPTIONS.items() if k != "header"}
    return _records(lines).select(F.from_csv("record", schema, options).alias("r")).select("r.*")


def conform_matches(frame: DataFrame) -> DataFrame:
    """Rename known columns, cast by name and add absent optional columns as nulls."""
    renamed = frame
    for old, new in PORTUGUESE_COLUMNS.items():
        if old in renamed.columns and new not in renamed.columns:
            renamed = renamed.withColumnRenamed(old, new)
    missing = REQUIRED - set(renamed.columns)
    if missing:
        raise ValueError(f"match file lacks required columns: {sorted(missing)}")
    out = []
    for name, kind in MATCH_COLUMNS:
        if name not in renamed.columns:
            out.append(F.lit(None).cast(kind).alias(name))
        elif name in INTEGERS or kind == "bigint":
            text = F.trim(F.col(name).cast("string"))
            out.append(F.when(text.rlike(r"^[+-]?[0-9]+(\.0+)?$"), F.regexp_extract(text, r"^([+-]?[0-9]+)", 1).try_cast(kind)).alias(name))
        elif kind == "date":
            out.append(F.to_date(F.col(name).cast("string")).alias(name))
        elif kind == "timestamp":
            out.append(F.col(name).cast("timestamp").alias(name))
        else:
            out.append(F.col(name).cast(kind).alias(name))
    return renamed.select(*out)


def write_matches_csv(matches: DataFrame, path: str, portuguese_names: bool = False, compression: str = "none") -> None:
    """Write a match table as headed UTF-8 CSV, optionally under the Portuguese column names.

    ``compression`` is any that Spark's CSV files support; the reader finds it by the file names.
    """
    out = matches
    if portuguese_names:
        back = {v: k for k, v in PORTUGUESE_COLUMNS.items()}
        out = matches.select(*[F.col(c).alias(back.get(c, c)) for c in matches.columns])
    out.write.mode("overwrite").options(**CSV_OPTIONS, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", compression=compression).csv(path)


def matches_from_csv(spark: SparkSession, path: str, aliases: DataFrame) -> DataFrame:
    """The match table of headed CSV files, with canonical team names.

    Files with match ids and delivery times may hold several versions of a
    match, of which the latest counts.  In plain files without them every
    record is one match, even when two records are equal.
    """
    raw = read_matches_csv(spark, path)
    matches = conform_matches(raw)
    if {"match_id", "updated_at"} <= set(raw.columns):
        return curated_matches(matches, aliases)
    return clean_team_names(matches, aliases)
