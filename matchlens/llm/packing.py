"""Packing documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.flat_text import LOWER, SPACE, distinct, slices
from matchlens.llm.piece_cache import PieceCache, spread
from matchlens.session import ship_code

#: ASCII letters, and other visible ASCII characters save the apostrophe, which may begin a piece like 's.
ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True
ASCII_MARK = np.zeros(256, bool)
ASCII_MARK[33:127] = True
ASCII_MARK[39] = False
ASCII_MARK &= ~ASCII_LETTER

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@cache
def _word_cache(path: str) -> PieceCache:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return PieceCache(lambda pieces: [x.ids for x in tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)])


def _encoded(path: str, end_id: int, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all rows, each with the end id, and where each row's ids start.

    The vocabulary is for lower-case text and drops white space, so a token never goes on past white space, nor from
    a letter to a mark.  Texts are cut there, and each distinct string is tokenized once per worker.
    """
    data = LOWER[data]
    space = SPACE[data]
    first = np.ones(len(data), bool)
    first[1:] = space[1:] != space[:-1]
    first[1:] |= ASCII_LETTER[data[:-1]] & ASCII_MARK[data[1:]]
    first[bounds[:-1][bounds[:-1] < len(data)]] = True
    cuts = np.append(np.flatnonzero(first), len(data))
    codes, strings = distinct(data, cuts)
    found, at = spread(_word_cache(path).look_up(strings), codes)
    at = at[np.searchsorted(cuts, bounds)] // 4
    return np.insert(found.view(np.uint32), at[1:], end_id), at + np.arange(len(at))


def token_pieces(docs: DataFrame, capacity: int = 4096, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Tokenize each text and cut those longer than ``capacity`` ids: (doc_id, piece, start, length, ids_crc32).

    A null or empty text is one piece that holds the end id.  Repeated rows give repeated pieces.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ship_code(docs.sparkSession)

    def work(batches):
        for rows, data, bounds in slices(batches):
            ids, at = _encoded(path, end_id, data, bounds)
            sizes = np.diff(at)
            count = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start = piece * capacity
            length = np.minimum(capacity, sizes[row] - start)
            view, begin = memoryview(ids).cast("B"), at[row] + start
            crc = [zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
            columns = [rows.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(work, PIECES)


def best_fit(lengths: np.ndarray, capacities: tuple[float, float, float], rule: str = "dot") -> tuple[np.ndarray, np.ndarray]:
    """Put items, longest first, into bins under three capacities: tokens, documents and attention cost.

    An item needs ``(length, 1, length ** 2)``.  Among the open bins with room for all three, ``dot`` takes the one
    whose need, weighted by how scarce each capacity is over all items, leaves least of it: the smallest weighted
    dot-product of the item with the bin's residual.  ``norm`` takes the smallest weighted norm of what would be left.
    Returns each item's bin and its place in the bin.
    """
    caps = np.array(capacities, float)
    lengths = lengths.astype(np.int64)
    order = np.argsort(-lengths, kind="stable")
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], 1) / caps
    weights = needs.sum(0) / max(needs.sum(), 1e-12)
    bins, places = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room = np.empty((3, 1024))
    names, used = np.empty(1024, np.int64), np.empty(1024, np.int64)
    n, made = 0, 0
    smallest = needs[order[-1]] if len(order) else None
    slack = 1e-12
    for i in order.tolist():
        need = needs[i]
        fits = (room[0, :n] >= need[0] - slack) & (room[1, :n] >= need[1] - slack) & (room[2, :n] >= need[2] - slack)
        open_bins = np.flatnonzero(fits)
        if len(open_bins):
            left = room[:, open_bins]
            score = (weights * need) @ left if rule == "dot" else weights @ (left - need[:, None]) ** 2
            at = int(open_bins[np.argmin(score)])
        else:
            if n == len(names):
                room, names, used = np.concatenate([room, room], 1), np.concatenate([names, names]), np.concatenate([used, used])
            at, n = n, n + 1
            room[:, at], names[at], used[at] = 1, made, 0
            made += 1
        bins[i], places[i] = names[at], used[at]
        used[at] += lengths[i]
        room[:, at] -= need
        if (room[:, at] < smallest - slack).any():
            n -= 1
            room[:, at], names[at], used[at] = room[:, n], names[n], used[n]
    return bins, places


def pack(
    pieces: DataFrame,
    capacity: int = 4096,
    max_documents: int | None = None,
    max_attention: int | None = None,
    rule: str = "dot",
    group_rows: int = 20_000,
) -> DataFrame:
    """Assign pieces (doc_id, piece, length, ...) to sequences; adds sequence_id and offset.

    Pieces are dealt at random into groups of about ``group_rows``, each of which is packed by itself, so no task
    grows with the input and only the last few sequences of a group stay part empty.  The optional limits hold the
    number of pieces and the sum of squared lengths of a sequence; by default the token capacity implies them.  A
    piece that exceeds a capacity alone is an error.  An empty input gives an empty result.
    """
    capacities = (float(capacity), float(max_documents or capacity), float(max_attention or capacity**2))
    ship_code(pieces.sparkSession)
    pieces = pieces.persist()
    groups = max(1, round(pieces.count() / group_rows))

    def work(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table.column("length").to_numpy()
        if len(lengths) and (lengths[0] > capacities[0] or lengths[0] ** 2 > capacities[2]):
            raise ValueError(f"a piece of {lengths[0]} tokens does not fit into any sequence")
        bins, places = best_fit(lengths, capacities, rule)
        group = table.column("group").to_numpy()
        table = table.drop_columns(["group"])
        return table.append_column("sequence_id", pa.array(group * 2**32 + bins)).append_column("offset", pa.array(places))

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    kinds = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    return dealt.groupBy("group").applyInArrow(work, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, capacity: int = 4096, tokenizer: str | None = None) -> DataFrame:
    """Tokenize documents and pack them into as few sequences of ``capacity`` ids as best fit finds."""
    return pack(token_pieces(docs, capacity, tokenizer), capacity)
