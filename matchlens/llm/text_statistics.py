"""Statistics of whole texts that tell prose from junk, worked out on arrays for many documents at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from matchlens.llm.flat_text import distinct_spans, mix, per_row, slices, word_spans
from matchlens.session import ship_code

#: Characters that prose seldom holds.
SYMBOLS = b"#*$%&|<>"

#: Bytes of text at a time; each takes many numbers.
SLICE = 1 << 20

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["word_length", "symbol_share", "dup_line_share", "repeat_share", "upper_share", "digit_share", "mark_share", "same_as_last_share", "distinct_share", "words_per_line", "longest_word"]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    if not len(keys):
        return np.zeros(0, bool)
    order = np.argsort(keys)
    ranked = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    out = np.empty(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out


def statistics(data: np.ndarray, bounds: np.ndarray, window: int = 5) -> dict[str, np.ndarray]:
    """Counts and shares per row of flat text; all are 0 for a text without words.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the text; ``n_repeat_words`` counts the
    words inside windows of five words that occur twice or more in the text.
    """
    counts = lambda which: per_row(which[data], bounds)
    table = lambda chosen: np.isin(np.arange(256), np.frombuffer(chosen, np.uint8))
    starts, ends = word_spans(data, bounds)
    words = np.searchsorted(starts, bounds)
    n_words = np.diff(words)
    out = {"n_words": n_words}
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    sizes = points[ends] - points[starts]
    out["word_chars"] = per_row(sizes, words)
    out["n_symbols"] = counts(table(SYMBOLS))

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))[: len(line_starts)]
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_ends = line_ends - (data[line_ends - 1] == 10)
    lines = np.searchsorted(line_starts, bounds)
    n_lines = np.diff(lines)
    codes, _ = distinct_spans(data, line_starts, line_ends)
    row = np.repeat(np.arange(len(n_lines)), n_lines)
    distinct_lines = np.unique(row.astype(np.int64) << 32 | codes) >> 32
    out["n_dup_lines"] = n_lines - np.bincount(distinct_lines, minlength=len(n_lines))

    codes, _ = distinct_spans(data, starts, ends)
    row = np.repeat(np.arange(len(n_words)), n_words)
    keys = mix(row.astype(np.uint64))
    full = len(codes) - window + 1
    covered = np.zeros(len(codes), bool)
    if full > 0:
        keys = keys[:full]
        for k in range(window):
            keys = mix(keys ^ codes[k : k + full].astype(np.uint64))
        inside = row[:full] == row[window - 1 :]
        at = np.flatnonzero(inside)
        at = at[_repeated(keys[at])]
        for k in range(window):
            covered[at + k] = True
    out["n_repeat_words"] = per_row(covered, words)

    same = np.zeros(len(codes), bool)
    same[1:] = (codes[1:] == codes[:-1]) & (row[1:] == row[:-1])
    different = np.bincount(np.unique(row.astype(np.int64) << 32 | codes) >> 32, minlength=len(n_words))
    chars = per_row((data & 0xC0) != 0x80, bounds)
    longest = np.zeros(len(n_words), np.int64)
    filled = np.flatnonzero(n_words)
    if len(filled):
        longest[filled] = np.maximum.reduceat(sizes, words[filled])
    share = lambda a, b: a / np.maximum(b, 1)
    out |= {
        "word_length": share(out["word_chars"], n_words),
        "symbol_share": share(out["n_symbols"], out["word_chars"]),
        "dup_line_share": share(out["n_dup_lines"], n_lines),
        "repeat_share": share(out["n_repeat_words"], n_words),
        "upper_share": share(counts(table(bytes(range(65, 91)))), chars),
        "digit_share": share(counts(table(b"0123456789")), chars),
        "mark_share": share(counts(table(b"!?.,;:'\"()[]{}+=/_~^\\-")), chars),
        "same_as_last_share": share(per_row(same, words), n_words),
        "distinct_share": share(different, np.sqrt(np.maximum(n_words, 1))),
        "words_per_line": share(n_words, n_lines),
        "longest_word": longest.astype(float),
    }
    return out


STATISTICS_SCHEMA = ", ".join([*(f"{x} long" for x in COUNTS), *(f"{x} double" for x in SHARES)])


def document_statistics(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The statistics of each text beside doc_id and the columns named in ``keep``; a null text counts as empty."""
    ship_code(docs.sparkSession)
    kept = ["doc_id", *(keep or [])]

    def work(batches):
        for rows, data, bounds in slices(batches, limit=SLICE):
            found = statistics(data, bounds)
            columns = [pa.array(found[x].astype(np.int64)) for x in COUNTS] + [pa.array(found[x].astype(float)) for x in SHARES]
            yield pa.RecordBatch.from_arrays([*(rows.column(x) for x in kept), *columns], [*kept, *COUNTS, *SHARES])

    schema = StructType(docs.select(kept).schema.fields + StructType.fromDDL(STATISTICS_SCHEMA).fields)
    return docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(work, schema)
