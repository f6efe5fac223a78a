"""Byte-level BPE encoding and decoding with the splitting of texts done on whole arrays."""

from __future__ import annotations

import base64
import hashlib
import os
import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchlens.llm.flat_text import distinct, slices
from matchlens.llm.piece_cache import PieceCache, spread
from matchlens.session import ship_code

#: Classes of codepoints: other visible ones, letters, numbers, the blank, other white space.
OTHER, LETTER, NUMBER, BLANK, WHITE = range(5)

#: The characters of the Unicode property White_Space except the blank, as inclusive ranges.
WHITE_SPACE = [(0x09, 0x0D), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000)]

#: The split pattern of the vocabulary, which ``piece_starts`` applies; tiktoken wants it too.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def codepoint_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    for first, last in WHITE_SPACE:
        table[first : last + 1] = WHITE
    table[0x20] = BLANK
    return table


def _classes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each codepoint of UTF-8 text starts, and its class."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[starts]
    table = codepoint_classes()
    classes = table[lead]
    wide = np.flatnonzero(lead >= 0x80)
    if len(wide):
        at, first = starts[wide], lead[wide]
        size = 2 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        point = (first & (0x7F >> size)).astype(np.uint32)
        for k in (1, 2, 3):
            more = size > k
            point[more] = point[more] << 6 | data[at[more] + k] & 0x3F
        classes[wide] = table[point]
    return starts, classes


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The byte positions at which the matches of ``PATTERN`` start; every row starts anew.

    The pattern is a small automaton.  Which state it is in depends on its last codepoints only: the transition
    functions of two neighbours, and of an apostrophe with up to two letters, compose to constants.  So the scan
    over all positions ends after these few array steps instead of walking through the text.
    """
    starts, kind = _classes(data)
    n = len(starts)
    row = np.zeros(n + 1, bool)
    row[np.searchsorted(starts, bounds)] = True
    white = kind >= BLANK
    cut = np.ones(n, bool)
    before = kind[:-1]
    # White space goes on, but its last character before visible text is a match or belongs to that text.
    follows = np.zeros(n, bool)
    follows[:-1] = ~white[1:] & ~row[1:n]
    cut[1:] = np.where(white[1:], ~white[:-1] | follows[1:], (before != BLANK) & (before != kind[1:]))
    cut |= row[:n]
    mark = np.flatnonzero((data[starts] == 0x27) & cut)
    letter = np.zeros((3, len(mark)), np.uint8)
    letter[0] = 1
    for k in (1, 2):
        inside = mark + k < n
        inside[inside] &= ~row[mark[inside] + k] & (letter[k - 1][inside] > 0)
        letter[k][inside] = data[starts[mark[inside] + k]]
    one = np.isin(letter[1], np.frombuffer(b"stmd", np.uint8))
    pair = letter[1].astype(np.int64) << 8 | letter[2]
    two = np.isin(pair, [int.from_bytes(x, "big") for x in (b"re", b"ve", b"ll")])
    short = mark[one | two]
    end = short + np.where(two[one | two], 3, 2)
    cut[short + 1] = False
    cut[end[end < n]] = True
    return starts[cut]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encodes and decodes batches of texts with a file of merge ranks."""

    def __init__(self, path: str):
        import tiktoken

        ranks = read_ranks(path)
        merge = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
        self.cache = PieceCache(lambda pieces: [merge(x) for x in pieces])
        strings = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            strings[rank] = token
        self.strings = pa.array(strings, pa.binary())
        self.decimals = pa.array([b"%d " % i for i in range(len(strings))], pa.binary())

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all rows, where each row's ids start, and how many bytes of text each piece covers."""
        cuts = np.append(piece_starts(data, bounds), len(data))
        codes, pieces = distinct(data, cuts)
        ids, at = spread(self.cache.look_up(pieces), codes)
        return ids.view(np.uint32), at[np.searchsorted(cuts, bounds)] // 4, np.diff(cuts)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that the ids stand for, and where the bytes of each id start."""
        return spread(self.strings, ids)


@cache
def _codec(path: str) -> ByteBpe:
    return ByteBpe(path)


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_texts(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Encode each text; returns (doc_id, ids, byte_starts).

    ``ids`` is an array of token ids and ``byte_starts`` holds where each token's bytes start in the text.  A null
    or empty text gives empty arrays.  Other columns are not read; repeated rows are encoded each.
    """
    path = ranks or ranks_path()
    ship_code(docs.sparkSession)

    def work(batches):
        codec = _codec(path)
        for rows, data, bounds in slices(batches):
            ids, at, _ = codec.encode(data, bounds)
            places = codec.decode(ids)[1]
            places = places[:-1] - np.repeat(bounds[:-1], np.diff(at))
            lists = [pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(x.astype(kind))) for x, kind in ((ids, np.int32), (places, np.int64))]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *lists], ["doc_id", "ids", "byte_starts"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, ids array<int>, byte_starts array<long>")


def decode_ids(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """Turn the ``ids`` of each row back into text; returns (doc_id, text), a null where ids is null."""
    path = ranks or ranks_path()
    ship_code(encoded.sparkSession)

    def work(batches):
        codec = _codec(path)
        for batch in batches:
            texts = [None if x is None else codec.decode(np.array(x, np.int64))[0].tobytes().decode() for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(work, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Encode and decode each text and return digests of both, without moving the ids.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by blanks), decoded_sha256 (of the decoded
    bytes).  A null text counts as empty.
    """
    path = ranks or ranks_path()
    ship_code(docs.sparkSession)

    def work(batches):
        codec = _codec(path)
        for rows, data, bounds in slices(batches):
            ids, at, _ = codec.encode(data, bounds)
            digests = []
            for strings, left in ((codec.decimals, 1), (codec.strings, 0)):
                out, places = spread(strings, ids)
                ends = places[at]
                view = memoryview(out)
                digests.append([hashlib.sha256(view[a : max(a, b - left)]).hexdigest() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())])
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(at)), *map(pa.array, digests)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
