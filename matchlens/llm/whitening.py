"""Whiten integer vectors: centred, uncorrelated components of variance one, from an exact covariance.

For two dimensions, Var(a + b) = Var(a) + Var(b) + 2 Cov(a, b).  So Spark only sums squares of centred values, for every
dimension and for the sum of every pair of dimensions, and differences of these give all covariances.  The values are
integers, so every sum is exact and does not depend on how the rows are dealt out.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.session import new_work_path, ship_code

ROWS = 4096


def _blocks(batches):
    """The vectors of all batches as matrices of at most ``ROWS`` rows, with their batch slices."""
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            part = batch.slice(first, ROWS)
            values = part.column("x").flatten().to_numpy(zero_copy_only=False)
            yield part, values.reshape(part.num_rows, -1)


def _exact(values: np.ndarray, most: int) -> np.ndarray:
    """The integers in a type that holds results up to ``most``: 64 bits, or Python's own integers beyond."""
    return values if most < 2**63 else values.astype(object)


def _peak(values: np.ndarray) -> int:
    return max(abs(int(values.min())), abs(int(values.max()))) if values.size else 0


def _total(fit: DataFrame, sums) -> dict[tuple[int, int], int]:
    """Add up what ``sums`` makes of each block, an array of exact integers for each first index i: {(i, j): sum}.

    Each task gives out one row for each pair, and their number depends on the dimensions alone.
    """

    def work(batches):
        total: dict[int, np.ndarray] = {}
        for _, x in _blocks(batches):
            for i, row in sums(x):
                total[i] = total.get(i, 0) + row.astype(object)
        for i, row in total.items():
            ij = [pa.array([i] * len(row), pa.int32()), pa.array(range(len(row)), pa.int32())]
            yield pa.RecordBatch.from_arrays([*ij, pa.array(list(map(Decimal, row)), pa.decimal128(38, 0))], ["i", "j", "s"])

    found = fit.mapInArrow(work, "i int, j int, s decimal(38, 0)").groupBy("i", "j").agg(F.sum("s").alias("s"))
    return {(r.i, r.j): int(r.s) for r in found.collect()}


@dataclass
class Whitening:
    """What whitening needs: for each dimension the whole part of its mean and the rest, and the scaled components."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    weights: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the distance of each value from its mean, exact."""
        y = x - self.centre
        return _exact(y, (_peak(y) + 1) * self.n) * self.n - self.rest

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (self.centred(x) / self.n).astype(float) @ self.weights


def covariance(fit: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The covariance matrix of integer vectors ``x``, each entry rounded once, and the means as (whole part, rest / n)."""
    sums = _total(fit, lambda x: [(0, _exact(x, _peak(x) * len(x)).sum(0))])
    width = len(sums)
    centre, rest = zip(*(divmod(sums[0, j], n) for j in range(width)))
    middle = np.array(centre, np.int64)

    def squares(x):
        y = x - middle
        y = _exact(y, 4 * _peak(y) ** 2 * len(y))
        yield 0, (y * y).sum(0)
        for i in range(width - 1):
            pair = y[:, i + 1 :] + y[:, i : i + 1]
            yield i + 1, (pair * pair).sum(0)

    q = _total(fit, squares)
    # n * n times the variance of a dimension or of a pair's sum; what the whole part of the mean leaves goes off here.
    own = [n * q[0, i] - rest[i] ** 2 for i in range(width)]
    matrix = np.diag([v / n**2 for v in own])
    for i in range(width):
        for j in range(i + 1, width):
            both = n * q[i + 1, j - i - 1] - (rest[i] + rest[j]) ** 2
            matrix[i, j] = matrix[j, i] = (both - own[i] - own[j]) / (2 * n**2)
    return matrix, middle, np.array(rest, np.int64)


def fit_whitening(fit: DataFrame, components: int = 16) -> Whitening | None:
    """Find the ``components`` directions of largest variance of the integer vectors ``x``, which all have one length.

    Only sums reach the driver, one for each pair of dimensions.  Directions without variance get weights of NaN.
    ``identity_error`` is measured on the whitened vectors: the largest entry of their covariance minus the identity.
    """
    n = fit.count()
    if not n:
        return None
    matrix, centre, rest = covariance(fit, n)
    values, vectors = np.linalg.eigh(matrix)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    flat = values <= len(matrix) * np.finfo(float).eps * max(np.trace(matrix), 0)
    model = Whitening(n, centre, rest, vectors / np.sqrt(np.where(flat, np.nan, values)), values / (np.trace(matrix) or np.nan))
    kept = int((~flat).sum())

    def products(batches):
        total = np.zeros((kept, kept))
        for _, x in _blocks(batches):
            z = model.whiten(x)[:, :kept]
            total += z.T @ z
        i, j = np.indices(total.shape, np.int32)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, (i.ravel(), j.ravel(), total.ravel()))), ["i", "j", "s"])

    if kept:
        cov = fit.mapInArrow(products, "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s"))
        off = F.abs(F.col("s") / n - (F.col("i") == F.col("j")).cast("double"))
        model.identity_error = cov.agg(F.max(off)).first()[0]
    return model


def integer_vectors(vectors: DataFrame, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """(vec_id, x) with each component as ``floor(scale * c) + offset``.

    Rows whose vector is null or holds a null or non-finite component are left out.  Shorter vectors count as padded with
    zeros.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    rows = vectors.where(F.col("embedding").isNotNull() & finite)
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    whole = F.transform("embedding", lambda c: F.floor(scale * c.cast("double")) + offset)
    padding = F.array_repeat(F.lit(offset).cast("long"), F.lit(width) - F.size("embedding"))
    return rows.select("vec_id", F.concat(whole, padding).alias("x"))


def whiten_vectors(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whiten integer vectors (vec_id, x), fitted on each distinct vector once.

    Returns one row for each vector and component: (vec_id, component, n, deviation, whitened, explained, identity_error).
    ``n`` counts the distinct vectors, ``deviation`` is the squared length of n * x minus their sum (null beyond 64 bits),
    and ``explained`` is the component's share of the variance.  Components without variance are null in ``whitened``.
    Copies of a vector get equal rows; an empty table and vectors without components give no rows.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    path = new_work_path(spark, "distinct-vectors")
    # A vector that occurs very often is reduced to one row in each task before the shuffle.
    vectors.select("x").where(F.size("x") > 0).distinct().write.parquet(path)
    model = fit_whitening(spark.read.parquet(path), components)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)

    def work(batches):
        k = model.weights.shape[1]
        for part, x in _blocks(batches):
            far = model.centred(x)
            far = _exact(far, _peak(far) ** 2 * x.shape[1])
            deviation = [d if d < 2**63 else None for d in (far * far).sum(1).tolist()]
            columns = {
                "vec_id": part.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(x) * k, model.n)),
                "deviation": pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), k))),
                "whitened": pa.array(model.whiten(x).ravel(), from_pandas=True),
                "explained": pa.array(np.tile(model.explained, len(x)), from_pandas=True),
                "identity_error": pa.array([model.identity_error] * (len(x) * k), pa.float64()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return vectors.where(F.size("x") > 0).select("vec_id", "x").mapInArrow(work, schema)
