"""Find passages of benchmark items in documents with a multi-pattern search that skips most of a text.

The patterns are all runs of ten consecutive words of the items.  The search looks at the last three words of a possible
match.  A table tells how far they lie at least from the end of any pattern, and the search moves on by as many words.
Only where that is nothing does a hash of the last words pick patterns to compare, word by word, with the text.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.flat_text import LOWER, distinct_spans, flat, slices, word_spans
from matchlens.llm.shared_files import mapped, write_parts
from matchlens.session import new_work_path, ship_code

BLOCK = 3
TEXT_PER_INDEX = 4 << 20
#: So many places of a text are searched one after the other; all such stretches of a slice advance together.
STRETCH = 256

#: Keeps 0-9, a-z and all bytes beyond ASCII, turns A-Z into a-z and everything else into blanks.
WORD_BYTES = np.where(np.isin(LOWER, [*range(48, 58), *range(97, 123), *range(128, 256)]), LOWER, 32).astype(np.uint8)


def _hash(codes: np.ndarray, ends: np.ndarray, words: int) -> np.ndarray:
    """A 64-bit hash of the ``words`` codes up to and with each end."""
    out = np.zeros(len(ends), np.uint64)
    for back in range(words):
        out = (out ^ codes[ends - back].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


@dataclass
class Patterns:
    """Distinct patterns of one length, with the shift table, the hash buckets and the items of each pattern."""

    length: int
    patterns: np.ndarray
    shifts: np.ndarray
    buckets: np.ndarray
    item_starts: np.ndarray
    items: np.ndarray

    @classmethod
    def build(cls, codes: np.ndarray, starts: np.ndarray, owners: np.ndarray, length: int) -> Patterns:
        patterns, place = np.unique(codes[starts[:, None] + np.arange(length)], axis=0, return_inverse=True)
        pairs = np.unique(np.stack([place.ravel(), owners], 1), axis=0)
        size = 1 << int(np.ceil(np.log2(4 * len(starts) + 16)))
        text, block = patterns.ravel(), min(BLOCK, length)
        shifts = np.full(size, length - block + 1, np.uint8)
        first = np.arange(len(patterns)) * length
        for end in range(block - 1, length):
            np.minimum.at(shifts, _hash(text, first + end, block) & np.uint64(size - 1), length - 1 - end)
        bucket = (_hash(text, first + length - 1, length) & np.uint64(size - 1)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        pattern_order = np.empty(len(order), np.int64)
        pattern_order[order] = np.arange(len(order))
        pairs[:, 0] = pattern_order[pairs[:, 0]]
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        edges = np.searchsorted(bucket[order], np.arange(size + 1))
        return cls(length, patterns[order], shifts, edges, np.searchsorted(pairs[:, 0], np.arange(len(patterns) + 1)), pairs[:, 1])

    def search(self, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence within the texts between the bounds: (place of the last word, pattern)."""
        room = np.maximum(np.diff(bounds) - self.length + 1, 0)
        parts = -(-room // STRETCH)
        row = np.repeat(np.arange(len(room)), parts)
        at = bounds[row] + self.length - 1 + STRETCH * (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts))
        stop = np.minimum(at + STRETCH, bounds[row + 1])
        mask, block, found = np.uint64(len(self.shifts) - 1), min(BLOCK, self.length), []
        while len(at):
            shift = self.shifts[_hash(codes, at, block) & mask]
            if len(ends := at[shift == 0]):
                found.append(self._compare(codes, ends))
            at = at + np.maximum(shift, 1)
            left = at < stop
            at, stop = at[left], stop[left]
        ends, patterns = zip(*found) if found else ([np.zeros(0, np.int64)],) * 2
        return np.concatenate(ends), np.concatenate(patterns)

    def _compare(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bucket = (_hash(codes, ends, self.length) & np.uint64(len(self.shifts) - 1)).astype(np.int64)
        pattern, last, hits = self.buckets[bucket], self.buckets[bucket + 1], []
        while (left := pattern < last).any():
            ends, pattern, last = ends[left], pattern[left], last[left]
            same = (codes[ends[:, None] + np.arange(1 - self.length, 1)] == self.patterns[pattern]).all(1)
            hits.append((ends[same], pattern[same]))
            pattern = pattern + 1
        return tuple(map(np.concatenate, zip(*hits))) if hits else (ends[:0], pattern[:0])


def build_index(batch: pa.RecordBatch, window: int) -> dict:
    """All that a search for the items of a batch (item_id, text) needs."""
    data, bounds = flat(batch.column("text"))
    data = WORD_BYTES[data]
    starts, ends = word_spans(data, bounds)
    codes, strings = distinct_spans(data, starts, ends)
    edges = np.searchsorted(starts, bounds)
    sizes, tables = np.diff(edges), []
    for length in np.unique(np.minimum(sizes[sizes > 0], window)).tolist():
        rows = np.flatnonzero(sizes >= window if length == window else sizes == length)
        many = sizes[rows] - length + 1
        owners = np.repeat(rows, many)
        within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        tables.append(Patterns.build(codes, edges[owners] + within, owners, length))
    return {"ids": batch.column("item_id").to_pylist(), "words": strings, "tables": tables}


@lru_cache(maxsize=2)
def _load(path: str) -> dict:
    return pickle.loads(mapped(path))


def store_indexes(items: DataFrame, window: int) -> list[str]:
    """Write indexes of about ``TEXT_PER_INDEX`` bytes of items each to the shared folder; returns their paths."""
    spark = items.sparkSession
    folder = new_work_path(spark, "benchmark")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def build(batches):
        from pyspark import TaskContext

        for k, (part, _, _) in enumerate(slices(batches, limit=TEXT_PER_INDEX)):
            path = f"{folder}/{TaskContext.get().partitionId():06d}-{k:06d}"
            write_parts(path, [pickle.dumps(build_index(part, window), 5)])
            yield pa.RecordBatch.from_pydict({"path": [path]})

    rows = items.select(F.col("item_id").cast("string").alias("item_id"), "text").repartition(-(-size // TEXT_PER_INDEX) or 1)
    return sorted(r.path for r in rows.mapInArrow(build, "path string").collect())


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """What each document shares with benchmark items (item_id, text) in runs of ``window`` words.

    Words are runs of 0-9, A-Z in lower case, a-z and all characters beyond ASCII.  An item with fewer words than a window
    is searched for as a whole.  Returns (doc_id, n_words, n_hit, item_ids, spans): the words, those inside an occurrence,
    the ids of the items that occur, in order as strings, and the occurrences as byte ranges of the text in UTF-8.
    Null and empty texts hold no words, items without words are never found, and repeated items and ids count once.  An item
    without an id marks words but is not listed.

    Each task searches its texts for one index of bounded size after the other, so neither table is shuffled.
    """
    ship_code(docs.sparkSession)
    paths = store_indexes(benchmark, window)

    def work(batches):
        for part, data, bounds in slices(batches):
            data = WORD_BYTES[data]
            starts, ends = word_spans(data, bounds)
            numbers, strings = distinct_spans(data, starts, ends)
            edges = np.searchsorted(starts, bounds)
            change = np.zeros(len(starts) + 1, np.int64)
            items: dict[int, set[str]] = {}
            for path in paths:
                index = _load(path)
                # Words that no item holds get a code of their own.
                known = pc.fill_null(pc.index_in(strings, index["words"]), len(index["words"])).to_numpy(zero_copy_only=False)
                codes = known[numbers] if len(numbers) else numbers
                for table in index["tables"]:
                    last, pattern = table.search(codes, edges)
                    np.add.at(change, last + 1 - table.length, 1)
                    np.add.at(change, last + 1, -1)
                    rows = np.searchsorted(edges, last, "right") - 1
                    for row, p in np.unique(np.stack([rows, pattern], 1), axis=0).tolist():
                        ids = table.items[table.item_starts[p] : table.item_starts[p + 1]].tolist()
                        items.setdefault(row, set()).update(i for i in map(index["ids"].__getitem__, ids) if i is not None)
            hit = np.cumsum(change[:-1]) > 0
            total = np.append(0, np.cumsum(hit))
            first, final = hit.copy(), hit.copy()
            first[1:] &= ~hit[:-1]
            final[:-1] &= ~hit[1:]
            # Occurrences end with their text.
            inner = edges[1:-1][(edges[1:-1] > 0) & (edges[1:-1] < len(hit))]
            first[inner], final[inner - 1] = hit[inner], hit[inner - 1]
            first, final = np.flatnonzero(first), np.flatnonzero(final)
            own = bounds[np.searchsorted(edges, first, "right") - 1]
            spans = pa.StructArray.from_arrays([pa.array(starts[first] - own), pa.array(ends[final] - own)], ["start", "end"])
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"),
                "n_words": np.diff(edges),
                "n_hit": total[edges[1:]] - total[edges[:-1]],
                "item_ids": pa.array([sorted(items.get(i, ())) for i in range(part.num_rows)], pa.list_(pa.string())),
                "spans": pa.ListArray.from_arrays(pa.array(np.searchsorted(first, edges), pa.int32()), spans),
            })

    schema = "doc_id long, n_words long, n_hit long, item_ids array<string>, spans array<struct<start: long, end: long>>"
    return docs.select("doc_id", "text").mapInArrow(work, schema)
