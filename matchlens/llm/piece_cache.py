"""Token ids of text pieces, each worked out once per worker."""

from __future__ import annotations

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from matchlens.llm.flat_text import hashes


class PieceCache:
    """Keeps the ids of pieces as packed arrays sorted by the pieces' hashes.

    ``encode`` takes a list of byte strings and returns a list of id lists.  Beyond ``limit`` pieces the cache
    starts anew, which costs time but changes no result.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], limit: int = 3_000_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.keys, self.ids = np.zeros(0, np.uint64), pa.array([], pa.binary())

    def look_up(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """The ids of each piece as little-endian unsigned 32-bit integers."""
        keys = hashes(pieces)
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        new = np.flatnonzero(~known)
        if len(new):
            if len(self.keys) + len(new) > self.limit:
                self._clear()
                new = np.arange(len(keys))
            found = self.encode(pieces.take(pa.array(new)).to_pylist())
            ids = pa.array([array("I", x).tobytes() for x in found], pa.binary())
            merged = np.concatenate([self.keys, keys[new]])
            order = np.argsort(merged, kind="stable")
            self.keys, self.ids = merged[order], pa.concat_arrays([self.ids, ids]).take(pa.array(order))
            at = np.searchsorted(self.keys, keys)
        return self.ids.take(pa.array(at))


def spread(strings: pa.BinaryArray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay out ``strings[codes]`` one after the other: (bytes, where each one starts)."""
    if not len(codes):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    out = strings.cast(pa.large_binary()).take(pa.array(codes))
    _, offsets, data = out.buffers()
    bounds = np.frombuffer(offsets, np.int64)[out.offset : out.offset + len(out) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), bounds
