"""Steps that turn a table of documents into a cleaner one with the same columns.

Each takes any table with doc_id and text, keeps its other columns, and counts a null text as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.near_duplicates import near_duplicate_groups
from matchlens.llm.passages import without_repeats
from matchlens.llm.quality_classifier import classify_quality, fit_quality_model
from matchlens.llm.secret_scan import redact_secrets


def with_length(docs: DataFrame) -> DataFrame:
    """Bring n_chars, where there is one, in line with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the documents that a classifier learned from ``labels`` rejects."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    return classify_quality(rows, fit_quality_model(docs, labels), ["document"]).where("predicted = 1").select("document.*")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest doc_id of each group that shares 80 of 100 five-word shingles.

    Rows that share a doc_id are one document and stay or go together.
    """
    gone = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut what repeats 100 bytes or more of an earlier document; shorter common phrases stay."""
    return with_length(without_repeats(docs, 100))


def hide_secrets(docs: DataFrame) -> DataFrame:
    """Replace credentials by a mark."""
    return with_length(redact_secrets(docs))
