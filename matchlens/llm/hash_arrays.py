"""Large tables of 64-bit keys, counted by Spark and kept as sorted arrays that every worker maps into memory.

Tasks send packed blocks of keys to the shard that their top bits name.  Each shard is sorted and counted in one task
and becomes one file in the shared folder.  The number of shards follows the input, so no shard grows with it.  Where
there are very many shards, blocks first go to groups of neighbouring shards and are cut there, like the digits of a
radix sort, so the number of blocks follows the input too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.shared_files import mapped, write_parts

TEXT_PER_SHARD = 32 << 20
FAN_OUT = 2048
JOINED_BYTES = 64 << 20


def shard_count(docs: DataFrame, text_per_shard: int = TEXT_PER_SHARD) -> int:
    """One shard for each 32 MB of text."""
    return -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // text_per_shard)


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Equal ranges of the keys' upper halves."""
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def width_of(shards: int) -> int:
    """How many neighbouring shards share a block, so that no task makes more than ``FAN_OUT`` blocks at a time."""
    width = 1
    while -(-shards // width) > FAN_OUT:
        width *= FAN_OUT
    return width


def blocks(shard: np.ndarray, width: int, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each ``width`` neighbouring shards that occur, with their values of each column packed.

    Where several shards share a row, ``each`` tells the shard of every value.
    """
    if not len(shard):
        return
    order = np.argsort(shard, kind="stable")
    shard = shard[order].astype(np.int32)
    names, first = np.unique(shard // width, return_index=True)
    last = np.append(first[1:], len(shard))
    pack = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(first, last)], pa.binary())
    each = pack(shard) if width > 1 else pa.nulls(len(names), pa.binary())
    packed = [pack(c[order]) for c in columns]
    yield pa.RecordBatch.from_arrays([pa.array((names * width).astype(np.int32)), each, *packed], ["shard", "each", *(f"c{k}" for k in range(len(columns)))])


def block_schema(columns: int) -> str:
    return ", ".join(["shard int, each binary", *(f"c{k} binary" for k in range(columns))])


def _unpacked(column: pa.ChunkedArray | pa.Array, kind) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), kind)


def split(rows: DataFrame, shards: int, width: int, kinds: list) -> DataFrame:
    """Cut blocks of many shards into blocks of ``width`` shards.

    The blocks of one group of shards go to several tasks.  A task joins what it gets before it cuts, so the blocks
    stay large and their number follows the size of the data.
    """

    def work(batches):
        held, size = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                held.append(batch.slice(row, 1))
                size += sum(len(x[0].as_buffer() or b"") for x in held[-1].columns[1:])
                if size > JOINED_BYTES:
                    yield from cut(held)
                    held, size = [], 0
        yield from cut(held)

    def cut(held):
        if held:
            table = pa.Table.from_batches(held)
            yield from blocks(_unpacked(table.column("each"), np.int32), width, *(_unpacked(table.column(f"c{k}"), kind) for k, kind in enumerate(kinds)))

    groups = -(-shards // (width * FAN_OUT))
    dealt = rows.repartition(shards, "shard", F.pmod(F.xxhash64("c0"), F.lit(-(-shards // groups))))
    return dealt.mapInArrow(work, block_schema(len(kinds)))


def build(rows: DataFrame, folder: str, shards: int, kinds: list, reduce: Callable[..., tuple[list[np.ndarray], list[int]]], facts: int = 0) -> DataFrame:
    """Gather each shard's columns, of the given numpy types, and store what ``reduce`` makes of them.

    ``reduce`` gets the shard number and the columns, and returns the arrays to store and ``facts`` numbers about
    them.  Returns (shard, n, f0, f1, ...) with the length of the stored arrays, one row for each shard.  A shard
    without values has an empty file, so a missing file is always an error.
    """

    def work(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        columns = [_unpacked(table.column(f"c{k}"), kind) for k, kind in enumerate(kinds)]
        arrays, numbers = reduce(shard, *columns) if len(columns[0]) else ([columns[0]], [0] * facts)
        write_parts(f"{folder}/{shard:06d}", arrays)
        return pa.table({"shard": pa.array([shard], pa.int32()), "n": [len(arrays[0])], **{f"f{k}": pa.array([int(x)]) for k, x in enumerate(numbers)}})

    width = width_of(shards)
    while width > 1:
        width //= FAN_OUT
        rows = split(rows, shards, width, kinds)
    every = rows.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    rows = rows.drop("each").unionByName(every, allowMissingColumns=True).repartition(shards, "shard")
    schema = ", ".join(["shard int, n long", *(f"f{k} long" for k in range(facts))])
    return rows.groupBy("shard").applyInArrow(work, schema).checkpoint()


class Table:
    """The stored arrays of all shards; files are mapped when they are first asked for."""

    def __init__(self, folder: str, kinds: list):
        self.folder, self.kinds, self.open = folder, [np.dtype(k) for k in kinds], {}

    def arrays(self, shard: int) -> list[np.ndarray]:
        if shard not in self.open:
            data = mapped(f"{self.folder}/{shard:06d}")
            n, at, parts = len(data) // sum(k.itemsize for k in self.kinds), 0, []
            for kind in self.kinds:
                parts.append(np.asarray(data[at : at + n * kind.itemsize]).view(kind))
                at += n * kind.itemsize
            self.open[shard] = parts
        return self.open[shard]

    def find(self, shard: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Look keys up in the first array of their shards: (found, place in the shard, the other arrays' values)."""
        found, place = np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        values = [np.zeros(len(keys), kind) for kind in self.kinds[1:]]
        order = np.argsort(shard, kind="stable")
        names, first = np.unique(shard[order], return_index=True)
        for name, a, b in zip(names.tolist(), first, np.append(first[1:], len(order))):
            own, (stored, *others) = order[a:b], self.arrays(name)
            if not len(stored):
                continue
            at = np.minimum(np.searchsorted(stored, keys[own]), len(stored) - 1)
            hit = stored[at] == keys[own]
            found[own], place[own] = hit, at
            for out, other in zip(values, others):
                out[own[hit]] = other[at[hit]]
        return found, place, values


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    if not len(keys):
        return keys, counts.astype(np.int64)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts[order].astype(np.int64), first)


class Tally:
    """Counts of keys within one task, given out whenever they are many."""

    def __init__(self, most: int = 1_500_000):
        self.most, self.parts, self.size = most, [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> bool:
        """Take in counts; True when it is time to call ``take``."""
        self.parts.append((keys, counts))
        self.size += len(keys)
        if self.size > self.most and len(self.parts) > 1:
            merged = summed(*map(np.concatenate, zip(*self.parts)))
            self.parts, self.size = [merged], len(merged[0])
        return self.size > self.most // 2

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        parts, self.parts, self.size = self.parts, [], 0
        return summed(*map(np.concatenate, zip(*parts))) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
