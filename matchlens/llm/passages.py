"""Remove passages that an earlier document holds already, byte for byte.

Windows of ``length`` bytes are grouped by hashes, in up to three steps, and a group that cannot hold a repeated window
is dropped after each.  What is left are the windows that occur in several documents, but for collisions of 64-bit hashes.

The first key of a window is the smallest hash among its short substrings.  Neighbouring windows mostly share it, so
whole runs of windows are grouped at once.  The second key is a hash of the run's text.  Runs that agree in both are
equal, and every window of the later one is a repeat.  Only where runs share the first key but not the second, at the
ends of common passages, the single windows are compared by their own hashes.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.flat_text import mix, per_row, slices
from matchlens.llm.hash_arrays import Table, block_schema, blocks, build, shard_count, shard_of, width_of
from matchlens.session import new_work_path, ship_code

SLICE = 1 << 20
STEP = np.uint64(0x9E3779B97F4A7C15)
LAST_ID = 2**63 - 1
GATHERED = 1 << 20


class Windows:
    """Hashes of all substrings whose length is a power of two, from which those of any length follow."""

    def __init__(self, data: np.ndarray, length: int):
        self.levels = [mix(np.arange(1, 257, dtype=np.uint64))[data]]
        while 2 << len(self.levels) - 1 <= length:
            half = self.levels[-1]
            self.levels.append(self._joined(half[: -(1 << len(self.levels) - 1)], half[1 << len(self.levels) - 1 :]))

    @staticmethod
    def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        out = a * STEP
        out += b
        out ^= out >> np.uint64(31)
        return out

    def at(self, starts: np.ndarray | slice, length: int) -> np.ndarray:
        """Hashes of the substrings of ``length`` bytes that begin at ``starts``."""
        out, done = None, 0
        for k in reversed(range(length.bit_length())):
            if length >> k & 1:
                level = self.levels[k]
                part = level[starts + done] if isinstance(starts, np.ndarray) else level[done : done + starts.stop]
                out, done = part if out is None else self._joined(out, part), done + (1 << k)
        return out


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


class Runs:
    """Runs of neighbouring windows that share their first digit, none across two rows."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, length: int, part: int):
        self.length, count = length, len(data) - length + 1
        empty = np.zeros(0, np.int64)
        self.first, self.last, self.row, self.digit, self.text = empty, empty, empty, empty.astype(np.uint64), empty.astype(np.uint64)
        if count <= 0:
            return
        self.windows = Windows(data, length)
        low = _smallest(self.windows.at(slice(0, len(data) - part + 1), part), length - part + 1)
        new = np.ones(count, bool)
        new[1:] = low[1:] != low[:-1]
        new[bounds[:-1][bounds[:-1] < count]] = True
        past = np.maximum(bounds[1:] - length + 1, bounds[:-1])
        new[past[past < count]] = True
        first = np.flatnonzero(new)
        last = np.append(first[1:], count) - 1
        row = np.searchsorted(bounds, first, "right") - 1
        inside = first + length <= bounds[row + 1]
        first, last, row = first[inside], last[inside], row[inside]
        # Long runs of periodic text are cut, so that their two outer windows cover them.
        pieces = (last - first) // length + 1
        which = np.repeat(np.arange(len(first)), pieces)
        step = np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = first[which] + step * length
        self.first, self.last, self.row = begin, np.minimum(begin + length - 1, last[which]), row[which]
        self.digit = mix(low[self.first])
        self.text = mix(self.windows.at(self.first, length) ^ mix(self.windows.at(self.last, length) + (self.last - self.first).astype(np.uint64)))

    def single(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All windows of the chosen runs: (start, row, hash)."""
        sizes = self.last[chosen] - self.first[chosen] + 1
        starts = np.repeat(self.first[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return starts, np.repeat(self.row[chosen], sizes), mix(self.windows.at(starts, self.length)) if len(starts) else np.zeros(0, np.uint64)


def _outer(digit: np.ndarray, key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the rows that agree in digit and key, those with the smallest and the largest doc_id."""
    order = np.lexsort((doc, key))
    digit, key, doc = digit[order], key[order], doc[order]
    new = np.ones(len(doc) + 1, bool)
    new[1:-1] = (key[1:] != key[:-1]) | (digit[1:] != digit[:-1])
    keep = new[:-1] | new[1:]
    return digit[keep], key[keep], doc[keep]


def _gathered(found):
    """Join the (digit, key, doc_id) arrays of a task, so that a text in very many documents leaves it as two rows."""
    parts, size = [], 0
    for columns in found:
        parts.append(columns)
        size += len(columns[0])
        if size > GATHERED:
            parts = [_outer(*map(np.concatenate, zip(*parts)))]
            size = len(parts[0][0])
            if size > GATHERED // 2:
                yield parts.pop()
                size = 0
    if parts:
        yield _outer(*map(np.concatenate, zip(*parts)))


def _run_classes(shard: int, digit: np.ndarray, text: np.ndarray, doc: np.ndarray) -> tuple[list[np.ndarray], list[int]]:
    """For each run text that matters: the smallest doc_id, and whether its windows must be compared one by one."""
    order = np.lexsort((doc, text, digit))
    digit, text, doc = digit[order], text[order], doc[order]
    group = np.append(True, digit[1:] != digit[:-1])
    kind = group | np.append(True, text[1:] != text[:-1])
    first = np.flatnonzero(kind)
    last = np.append(first[1:], len(doc)) - 1
    starts = np.flatnonzero(group[first])
    low, high = doc[first], doc[last]
    several = (np.diff(np.append(starts, len(first))) > 1) & (np.minimum.reduceat(low, starts) < np.maximum.reduceat(high, starts))
    mixed = np.repeat(several, np.diff(np.append(starts, len(first))))
    keep = np.flatnonzero(mixed | (low < high))
    keep = keep[np.argsort(text[first][keep], kind="stable")]
    return [text[first][keep], low[keep], mixed[keep].astype(np.uint8)], []


def _first_documents(shard: int, key: np.ndarray, doc: np.ndarray) -> tuple[list[np.ndarray], list[int]]:
    """The smallest doc_id of each window that several documents hold."""
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    last = np.append(first[1:], len(doc)) - 1
    keep = doc[first] < doc[last]
    return [key[first][keep], doc[first][keep]], []


@lru_cache(2)
def _tables(folder: str) -> tuple[Table, Table]:
    return Table(f"{folder}/runs", [np.uint64, np.int64, np.uint8]), Table(f"{folder}/windows", [np.uint64, np.int64])


class RepeatFinder:
    """The sorted windows of a table of documents; finds what each document repeats of earlier ones."""

    def __init__(self, docs: DataFrame, length: int = 50, part: int = 24):
        spark = docs.sparkSession
        ship_code(spark)
        self.length, self.part, self.shards = length, min(part, length), shard_count(docs)
        self.folder = new_work_path(spark, "passages")
        shards, width, part, folder = self.shards, width_of(self.shards), self.part, self.folder
        rows = docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"), "text")

        def each_run(batches):
            for chunk, data, bounds in slices(batches, limit=SLICE):
                found, doc = Runs(data, bounds, length, part), chunk.column("doc_id").to_numpy()
                yield found.digit, found.text, doc[found.row]

        def runs(batches):
            for digit, text, doc in _gathered(each_run(batches)):
                yield from blocks(shard_of(digit, shards), width, digit.astype(np.uint32), text, doc)

        build(rows.mapInArrow(runs, block_schema(3)), f"{folder}/runs", shards, [np.uint32, np.uint64, np.int64], _run_classes)

        def each_window(batches):
            table, _ = _tables(folder)
            for chunk, data, bounds in slices(batches, limit=SLICE):
                found, doc = Runs(data, bounds, length, part), chunk.column("doc_id").to_numpy()
                known, _, (low, mixed) = table.find(shard_of(found.digit, shards), found.text)
                _, row, key = found.single(np.flatnonzero(known & (mixed > 0) & (low == doc[found.row])))
                yield key, key, doc[row]

        def windows(batches):
            for _, key, doc in _gathered(each_window(batches)):
                yield from blocks(shard_of(key, shards), width, key, doc)

        build(rows.mapInArrow(windows, block_schema(2)), f"{folder}/windows", shards, [np.uint64, np.int64], _first_documents)

    def removed(self):
        """A function for tasks: (data, bounds, doc_ids) to a mask of the bytes that repeat an earlier document."""
        folder, shards, length, part = self.folder, self.shards, self.length, self.part

        def mask(data: np.ndarray, bounds: np.ndarray, doc: np.ndarray) -> np.ndarray:
            runs, singles = _tables(folder)
            found, change = Runs(data, bounds, length, part), np.zeros(len(data) + 1, np.int64)
            own = doc[found.row]
            known, _, (low, mixed) = runs.find(shard_of(found.digit, shards), found.text)
            whole = known & (low < own)
            np.add.at(change, found.first[whole], 1)
            np.add.at(change, found.last[whole] + length, -1)
            start, row, key = found.single(np.flatnonzero(known & (mixed > 0) & ~whole))
            known, _, (low,) = singles.find(shard_of(key, shards), key)
            start = start[known & (low < doc[row])]
            np.add.at(change, start, 1)
            np.add.at(change, start + length, -1)
            return np.cumsum(change[:-1]) > 0

        return mask


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """What each text repeats of documents with a smaller doc_id.

    A byte counts as removed if a string of ``length`` bytes covers it that also begins in such a document.  Columns:
    doc_id, n_bytes, n_removed, n_spans (unbroken runs of removed bytes) and kept_sha256 (of the other bytes).  A null
    text is empty.  Rows that share a doc_id do not count as earlier than each other; a null doc_id comes last.
    """
    mask = RepeatFinder(docs, length).removed()

    def work(batches):
        for rows, data, bounds in slices(batches, limit=SLICE):
            gone = mask(data, bounds, rows.column("place").to_numpy())
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            edges = bounds[:-1][bounds[:-1] < len(data)]
            begins[edges] = gone[edges]
            kept = memoryview(data[~gone])
            ends = np.cumsum(np.diff(bounds) - per_row(gone, bounds)).tolist()
            digests = [hashlib.sha256(kept[a:b]).hexdigest() for a, b in zip([0, *ends[:-1]], ends)]
            columns = [pa.array(np.diff(bounds)), pa.array(per_row(gone, bounds)), pa.array(per_row(begins, bounds)), pa.array(digests)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(LAST_ID)).alias("place"))
    return rows.mapInArrow(work, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """The same rows with repeated passages cut out of ``text``; characters are kept or cut whole."""
    mask = RepeatFinder(docs, length).removed()

    def work(batches):
        for rows, data, bounds in slices(batches, limit=SLICE):
            gone = mask(data, bounds, rows.column("matchlens_place").to_numpy())
            starts = np.flatnonzero((data & 0xC0) != 0x80)
            # A character goes only if all its bytes go.
            gone = np.repeat(np.logical_and.reduceat(gone, starts), np.diff(np.append(starts, len(data)))) if len(starts) else gone
            content = data[~gone].tobytes()
            ends = np.cumsum(np.diff(bounds) - per_row(gone, bounds)).tolist()
            valid = rows.column("text").is_valid().to_pylist()
            texts = [content[a:b].decode() if known else None for known, a, b in zip(valid, [0, *ends[:-1]], ends)]
            at = rows.schema.get_field_index("text")
            yield rows.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["matchlens_place"])

    placed = docs.withColumn("matchlens_place", F.coalesce("doc_id", F.lit(LAST_ID)))
    return placed.mapInArrow(work, docs.schema)
