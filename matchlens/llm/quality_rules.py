"""Keep or drop documents by fixed limits and by boosted trees over text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm import boosted_trees
from matchlens.llm.flat_text import slices
from matchlens.llm.text_statistics import COUNTS, SHARES, document_statistics, statistics
from matchlens.session import ship_code

#: How a better text changes with each statistic: more symbols or repetition never raise the score.
DIRECTIONS = {"symbol_share": -1, "dup_line_share": -1, "repeat_share": -1, "upper_share": -1, "same_as_last_share": -1}


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Up to ``rows`` labelled documents, chosen by a hash of doc_id, as (doc_id, text, quality).

    The chosen labels are at most ``rows`` pairs of numbers, so they are sent to every task and no text is shuffled.
    """
    chosen = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_quality_trees(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> boosted_trees.Trees | None:
    """Fit trees to ``labels.quality`` on at most ``sample_rows`` labelled documents; None without both labels."""
    sample = document_statistics(labelled_sample(docs, labels, sample_rows), ["quality"]).toPandas().sort_values(["doc_id", "quality"])
    y = sample["quality"].to_numpy(float)
    if len(set(y)) < 2:
        return None
    return boosted_trees.fit(sample[SHARES].to_numpy(float), y, np.array([DIRECTIONS.get(x, 0) for x in SHARES]))


def apply_quality_rules(
    docs: DataFrame, trees: boosted_trees.Trees | None, min_words: int = 10, max_repeat_percent: int = 20
) -> DataFrame:
    """Judge every text: doc_id, the counts, base_failed, score and kept.

    ``base_failed`` marks texts with too few words or too many repeated ones; these are dropped.  The trees decide
    about the others; without trees all others are kept.  A null text counts as empty and fails.
    """
    ship_code(docs.sparkSession)

    def work(batches):
        for rows, data, bounds in slices(batches):
            found = statistics(data, bounds)
            failed = (found["n_words"] < min_words) | (100 * found["n_repeat_words"] > max_repeat_percent * found["n_words"])
            score = trees.score(np.stack([found[x] for x in SHARES], 1)) if trees else np.ones(rows.num_rows)
            columns = [pa.array(found[x].astype(np.int64)) for x in COUNTS] + [pa.array(failed), pa.array(score), pa.array(~failed & (score >= 0.5))]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], ["doc_id", *COUNTS, "base_failed", "score", "kept"])

    kinds = ", ".join(["doc_id long", *(f"{x} long" for x in COUNTS), "base_failed boolean, score double, kept boolean"])
    return docs.select("doc_id", "text").mapInArrow(work, kinds)
