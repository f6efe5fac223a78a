"""Token ids in compact binary files: patched frame-of-reference blocks with an index of their starts.

A file holds the ids of a run of documents.  Ids are cut into blocks of 256.  Each block stores its values less the
block's minimum, packed at the smallest width that fits 98 of 100 of them; the high bits of the others stand in a list
of exceptions.  The index, which gives the width, minimum and place of each block, comes last, before five
counts.  So any range of ids can be read without the rest.

    blocks | block starts uint64 | doc_id int64 and first id uint64 of each document | minima uint32 |
    high bits uint32 of exceptions | their places in their blocks uint8 | exceptions of each block uint8 | widths uint8 |
    five uint64 counts: words, exceptions, blocks, documents, ids
"""

from __future__ import annotations

import os
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.llm.byte_bpe import piece_starts
from matchlens.llm.flat_text import distinct, slices
from matchlens.llm.piece_cache import PieceCache, spread
from matchlens.llm.shared_files import mapped, write_parts
from matchlens.session import new_work_path, ship_code

BLOCK = 256
LANES = 64
FIT = 0.98


def _bits(values: np.ndarray) -> np.ndarray:
    """How many bits each value takes."""
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Pack rows of 64 values into ``width`` words of 64 bits each."""
    out = np.zeros((len(values), width), np.uint64)
    for lane in range(LANES if width else 0):
        word, shift = divmod(lane * width, 64)
        out[:, word] |= values[:, lane] << np.uint64(shift)
        if shift + width > 64:
            out[:, word + 1] |= values[:, lane] >> np.uint64(64 - shift)
    return out


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(words), LANES), np.uint64)
    for lane in range(LANES if width else 0):
        word, shift = divmod(lane * width, 64)
        out[:, lane] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            out[:, lane] |= words[:, word + 1] << np.uint64(64 - shift)
    return out & np.uint64((1 << width) - 1)


class Writer:
    """Collects documents' ids and gives the file's parts; ``add`` packs whole blocks at once."""

    def __init__(self):
        self.rest = np.zeros(0, np.uint32)
        self.blocks, self.widths, self.minima, self.exceptions = [], [], [], []
        self.docs, self.firsts, self.n = [], [], 0

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> None:
        self.docs.append(doc_ids.astype(np.int64))
        self.firsts.append((self.n + bounds[:-1]).astype(np.uint64))
        self.n += len(ids)
        ids = np.concatenate([self.rest, ids])
        whole = len(ids) // BLOCK * BLOCK
        self._write(ids[:whole])
        self.rest = ids[whole:]

    def _write(self, ids: np.ndarray) -> None:
        if not len(ids):
            return
        rows = ids.reshape(-1, BLOCK)
        low = rows.min(1)
        rest = rows - low[:, None]
        width = np.partition(_bits(rest), int(BLOCK * FIT) - 1, axis=1)[:, int(BLOCK * FIT) - 1]
        high = rest >> width[:, None].astype(np.uint32) if width.max() < 32 else np.where(width[:, None] < 32, rest >> (width[:, None] & 31), 0)
        row, place = np.nonzero(high)
        self.exceptions.append((np.bincount(row, minlength=len(rows)).astype(np.uint8), place.astype(np.uint8), high[row, place].astype(np.uint32)))
        words = [None] * len(rows)
        for w in np.unique(width):
            same = np.flatnonzero(width == w)
            kept = (rest[same].astype(np.uint64) & np.uint64((1 << int(w)) - 1)).reshape(-1, LANES)
            for at, block in zip(same.tolist(), _pack(kept, int(w)).reshape(len(same), -1)):
                words[at] = block
        self.blocks.append(np.concatenate(words) if words else np.zeros(0, np.uint64))
        self.widths.append(width)
        self.minima.append(low)

    def parts(self) -> list[np.ndarray]:
        """All parts of the file, once every document is added."""
        if len(self.rest):
            self._write(np.concatenate([self.rest, np.full(-len(self.rest) % BLOCK, self.rest[0], np.uint32)]))
            self.rest = self.rest[:0]
        joined = lambda x, kind: np.concatenate([np.zeros(0, kind), *x]).astype(kind)
        widths = joined(self.widths, np.uint8)
        starts = np.concatenate([[0], np.cumsum(widths.astype(np.uint64) * (BLOCK // LANES))]).astype(np.uint64)
        each, places, high = (joined([x[k] for x in self.exceptions], kind) for k, kind in enumerate((np.uint8, np.uint8, np.uint32)))
        docs = joined(self.docs, np.int64)
        counts = np.array([int(starts[-1]), len(high), len(widths), len(docs), self.n], np.uint64)
        return [*self.blocks, starts, docs, joined(self.firsts, np.uint64), joined(self.minima, np.uint32), high, places, each, widths, counts]


class Reader:
    """Reads ranges of ids from a file's bytes."""

    def __init__(self, data: np.ndarray):
        words, exceptions, blocks, docs, self.n = data[-40:].view(np.uint64).tolist()
        at = 0

        def take(count: int, kind) -> np.ndarray:
            nonlocal at
            part = data[at : at + count * np.dtype(kind).itemsize]
            at += len(part)
            return part.view(kind)

        self.words, self.starts = take(words, np.uint64), take(blocks + 1, np.uint64).astype(np.int64)
        self.doc_ids, self.firsts = take(docs, np.int64), np.append(take(docs, np.uint64).astype(np.int64), self.n)
        self.minima, self.high, self.places = take(blocks, np.uint32), take(exceptions, np.uint32), take(exceptions, np.uint8)
        self.patches = np.concatenate([[0], np.cumsum(take(blocks, np.uint8), dtype=np.int64)])
        self.widths = take(blocks, np.uint8)

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids from number ``first`` up to ``last``, unpacking only the blocks that hold them."""
        a, b = first // BLOCK, -(-last // BLOCK)
        if first >= last:
            return np.zeros(0, np.uint32)
        widths, out = self.widths[a:b], np.empty((b - a, BLOCK), np.uint32)
        for w in np.unique(widths).tolist():
            same = np.flatnonzero(widths == w)
            size = w * BLOCK // LANES
            words = self.words[self.starts[a:b][same][:, None] + np.arange(size)]
            out[same] = _unpack(words.reshape(-1, w) if w else np.zeros((len(same) * BLOCK // LANES, 0), np.uint64), w).reshape(-1, BLOCK)
        flat = out.reshape(-1)
        i, j = self.patches[a], self.patches[b]
        block = np.repeat(np.arange(b - a), np.diff(self.patches[a : b + 1]))
        flat[block * BLOCK + self.places[i:j]] |= self.high[i:j] << widths[block]
        out += self.minima[a:b, None]
        return flat[first - a * BLOCK : last - a * BLOCK]


@cache
def _library_cache(path: str) -> PieceCache:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return PieceCache(lambda pieces: [x.ids for x in tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)])


def _encoded(path: str, end_id: int, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all rows, each with the end id, and where each row's ids start."""
    cuts = np.append(piece_starts(data, bounds), len(data))
    codes, pieces = distinct(data, cuts)
    found, at = spread(_library_cache(path).look_up(pieces), codes)
    at = at[np.searchsorted(cuts, bounds)] // 4
    return np.insert(found.view(np.uint32), at[1:], end_id), at + np.arange(len(at))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Tokenize all texts and write their ids to files in ``folder``, in ascending order of doc_id.

    The tokenizers library encodes every distinct piece of text once per worker.  Texts are range-partitioned by
    doc_id, so the files follow each other.  Rows with the same doc_id keep the order of their texts; a null doc_id
    comes first and is stored as the smallest 64-bit integer.  A null or empty text is the end id alone.  Returns the
    list of files: (path, part, n_docs, n_tokens).
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    spark = docs.sparkSession
    ship_code(spark)
    rows = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), "text")
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def work(batches):
        from pyspark import TaskContext

        part, out = TaskContext.get().partitionId(), Writer()
        for chunk, data, bounds in slices(batches):
            out.add(chunk.column("doc_id").to_numpy(), *_encoded(path, end_id, data, bounds))
        count = sum(map(len, out.docs))
        if count:
            name = f"{folder}/part-{part:06d}.ids"
            write_parts(name, out.parts())
            yield pa.RecordBatch.from_pydict({"path": [name], "part": [part], "n_docs": [count], "n_tokens": [out.n]})

    return rows.mapInArrow(work, "path string, part long, n_docs long, n_tokens long").checkpoint()


def read_token_files(files: DataFrame, with_ids: bool = False) -> DataFrame:
    """Read files of token ids back, one row per document.

    Columns: doc_id, start (ids of all documents before it), n_tokens, ids_crc32, and ids when asked for.
    """
    ship_code(files.sparkSession)
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)))

    def work(batches):
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                reader = Reader(mapped(path))
                for a in range(0, len(reader.doc_ids), 500):
                    firsts = reader.firsts[a : a + 501]
                    ids = reader.ids(int(firsts[0]), int(firsts[-1]))
                    at = firsts - firsts[0]
                    view = memoryview(ids).cast("B")
                    crc = [zlib.crc32(view[4 * x : 4 * y]) for x, y in zip(at[:-1].tolist(), at[1:].tolist())]
                    columns = {"doc_id": pa.array(reader.doc_ids[a : a + 500]), "start": firsts[:-1] + before, "n_tokens": np.diff(firsts), "ids_crc32": pa.array(crc, pa.int64())}
                    columns["doc_id"] = pc.if_else(pc.equal(columns["doc_id"], -(2**63)), pa.scalar(None, pa.int64()), columns["doc_id"])
                    if with_ids:
                        columns["ids"] = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.astype(np.int32)))
                    yield pa.RecordBatch.from_pydict(columns)

    kinds = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    spread_out = placed.select("path", "before").repartition(files.sparkSession.sparkContext.defaultParallelism * 2)
    return spread_out.mapInArrow(work, kinds)


def token_file_index(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write all texts' ids to files in the shared folder and return what the files hold per document."""
    return read_token_files(write_token_files(docs, new_work_path(docs.sparkSession, "token-ids"), tokenizer))
