"""Exact search for the vectors with the highest inner product, skipping those that summaries rule out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.shared_files import mapped, write_parts
from matchlens.session import new_work_path, ship_code

CHUNK = 8192
SEGMENTS = (1, 4, 16)


def summaries(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of equal segments of each vector, scaled so that their products bound inner products.

    The inner product of two segments is that of their means plus that of their deviations from them, and the latter
    is at most the product of the deviations' norms.  So is the sum over all segments, and finer ones bound closer.
    """
    parts = np.array_split(x, min(segments, x.shape[1]), axis=1)
    means = np.stack([p.mean(1) * np.sqrt(p.shape[1]) for p in parts], 1)
    norms = np.stack([np.sqrt(((p - p.mean(1, keepdims=True)) ** 2).sum(1)) for p in parts], 1)
    return np.concatenate([means, norms], 1)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The exact inner products of 64-bit integer vectors, in the fastest type that holds every sum on the way."""
    peak = max(map(abs, (int(queries.min(initial=0)), int(queries.max(initial=0))))) * max(map(abs, (int(vectors.min(initial=0)), int(vectors.max(initial=0)))))
    peak *= queries.shape[1]
    if peak < 2**53:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    if peak < 2**63:
        return queries @ vectors.T
    exact = queries.astype(object) @ vectors.astype(object).T
    if max(map(abs, (exact.min(), exact.max()))) >= 2**63:
        raise OverflowError("an inner product does not fit into 64 bits")
    return exact.astype(np.int64)


#: Stands for no score.
NONE = np.iinfo(np.int64).min


class Best:
    """The k best candidates of each query so far; equal scores go to the smaller id."""

    def __init__(self, queries: np.ndarray, k: int):
        self.queries, self.k = queries, k
        self.levels = [summaries(queries.astype(float), s) for s in SEGMENTS]
        self.scores = np.full((len(queries), k), NONE)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def offer(self, ids: np.ndarray, vectors: np.ndarray, own: np.ndarray) -> None:
        """Take in candidates in ascending order of id; ``own`` holds each query's own row among them, or -1."""
        # The slack covers the rounding of bounds, which is relative to the vectors' lengths.
        lengths = np.linalg.norm(self.queries.astype(float), axis=1, keepdims=True)
        worst, slack = self.scores[:, -1:].astype(float), 1e-6 + 1e-9 * lengths * np.linalg.norm(vectors.astype(float), axis=1).max(initial=0)
        for segments, level in zip(SEGMENTS, self.levels):
            bound = level @ summaries(vectors.astype(float), segments).T
            left = (bound + slack >= worst).any(0)
            ids, vectors, place = ids[left], vectors[left], np.cumsum(left) - 1
            own = np.where((own >= 0) & left[own], place[own], -1) if len(left) else own
            if not len(ids):
                return
        score = inner_products(self.queries, vectors)
        mine = np.flatnonzero(own >= 0)
        score[mine, own[mine]] = NONE
        if len(ids) > self.k:
            kth = np.partition(score, -self.k, axis=1)[:, -self.k][:, None]
            above = score > kth
            level = score == kth
            keep = above | level & (np.cumsum(level, 1) <= self.k - above.sum(1, keepdims=True))
            at = np.nonzero(keep)[1].reshape(len(score), self.k)
            score, ids = np.take_along_axis(score, at, 1), ids[at]
        else:
            ids = np.broadcast_to(ids, score.shape)
        scores, ids = np.concatenate([self.scores, score], 1), np.concatenate([self.ids, ids], 1)
        order = np.lexsort((ids, ~scores), axis=1)[:, : self.k]
        self.scores, self.ids = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _read(path: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    data = mapped(path)
    n = len(data) // (8 + 8 * width)
    return data[: 8 * n].view(np.int64), data[8 * n :].view(np.int64).reshape(n, width)


def search(vectors: DataFrame, k: int = 20, every: int = 20, scale: int = 64, group_rows: int = 1_000_000) -> DataFrame:
    """For each vector whose vec_id is divisible by ``every``, its ``k`` best partners among all other rows.

    Components become ``floor(scale * x)``; the score is the integer inner product.  Returns (query_id, rank, vec_id,
    score).  Scores are exact; the job ends with an error if one does not fit into 64 bits.  Rows with a null or non-finite value take no part; shorter vectors count as padded with zeros.  A row is
    no partner of itself, but a repeated row is another row.

    The integer vectors are written to files in the shared folder.  A task maps one file's queries and runs them
    against a group of files, so no vector is shuffled, and the best of all groups are merged at the end.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    usable = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(usable).select("vec_id", "embedding")
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    folder = new_work_path(spark, "vectors")

    def store(batches):
        from pyspark import TaskContext

        ids, parts = [], []
        for batch in batches:
            column, sizes = batch.column("embedding"), pc.list_value_length(batch.column("embedding")).to_numpy()
            part = np.zeros((batch.num_rows, width), np.int64)
            values = np.floor(scale * column.flatten().to_numpy().astype(float))
            if np.abs(values).max(initial=0) >= 2**63:
                raise OverflowError("a component does not fit into 64 bits")
            part[np.arange(width) < sizes[:, None]] = values
            ids.append(batch.column("vec_id").to_numpy())
            parts.append(part)
        if ids:
            joined = np.concatenate(ids)
            order = np.argsort(joined, kind="stable")
            path = f"{folder}/{TaskContext.get().partitionId():06d}"
            write_parts(path, [joined[order], np.concatenate(parts)[order]])
            yield pa.RecordBatch.from_pydict({"path": [path], "n": [len(joined)]})

    if not width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    files = rows.mapInArrow(store, "path string, n long").checkpoint()
    groups = max(1, -(-(files.agg(F.sum("n")).first()[0] or 0) // group_rows))
    grouped = files.groupBy(F.pmod(F.xxhash64("path"), F.lit(groups)).alias("group")).agg(F.collect_list("path").alias("against"))
    work_list = files.select("path", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")).join(grouped, "group")

    def compare(batches):
        for batch in batches:
            for path, against in zip(batch.column("path").to_pylist(), batch.column("against").to_pylist()):
                ids, own = _read(path, width)
                chosen = np.flatnonzero(ids % every == 0)
                for a in range(0, len(chosen), 512):
                    rows = chosen[a : a + 512]
                    best = Best(np.asarray(own[rows]), k)
                    for other in sorted(against):
                        other_ids, values = _read(other, width)
                        for b in range(0, len(other_ids), CHUNK):
                            inside = (rows >= b) & (rows < b + CHUNK) & (other == path)
                            best.offer(other_ids[b : b + CHUNK], values[b : b + CHUNK], np.where(inside, rows - b, -1))
                    found = np.nonzero(best.scores > NONE)
                    # Repeated queries are told apart by their row.
                    yield pa.RecordBatch.from_pydict({"path": [path] * len(found[0]), "row": rows[found[0]], "query_id": ids[rows][found[0]], "vec_id": best.ids[found], "score": best.scores[found]})

    found = work_list.repartition(max(1, min(2000, spark.sparkContext.defaultParallelism * 2)), "path", "group").mapInArrow(compare, "path string, row long, query_id long, vec_id long, score long")
    top = found.groupBy("path", "row", "query_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("low"), "vec_id"))).alias("best"))
    best = top.select("query_id", F.posexplode(F.slice("best", 1, k)).alias("at", "best"))
    return best.select("query_id", (F.col("at") + 1).alias("rank"), F.col("best.vec_id"), (-F.col("best.low")).alias("score"))
