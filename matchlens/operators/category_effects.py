"""A ridge regression on columns of names, such as teams and stadiums, whose number grows with the data.

Every name has an unknown effect.  The equations hold one entry per two names that occur together, so they are kept as a
sparse table and solved by conjugate gradients: each step joins that table with the current guess, and only a few sums are
gathered.  A dense solver would return one number per name from every task in every step.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.session import new_work_path


class Effects(NamedTuple):
    """``names`` holds (category, name, effect); a prediction is ``constant`` plus effects plus ``slopes`` times the numbers."""

    names: DataFrame
    constant: float
    slopes: list[float]


def stored(frame: DataFrame, purpose: str = "category-effects") -> DataFrame:
    """Store the rows under the work folder and read them back, since they are read many times."""
    path = new_work_path(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _sum(column) -> F.Column:
    return F.coalesce(F.sum(column), F.lit(0.0)).cast("double")


def _equations(rows: DataFrame, categories: list[str], sums: dict[str, F.Column]) -> tuple[DataFrame, DataFrame]:
    """Each name with an ``id`` and its ``sums``, and the number of rows ``n`` that two ids share.

    Rows with the same names are summed up first.
    """
    cells = stored(rows.groupBy(*categories).agg(*[column.alias(c) for c, column in sums.items()]))
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("name")) for c in categories]))
    per_name = cells.select(named.alias("of"), *sums).groupBy("of.category", "of.name").agg(*[F.sum(c).alias(c) for c in sums])
    names = stored(per_name.withColumn("id", F.monotonically_increasing_id()))
    numbered = cells.select(*categories, "n")
    for c in categories:
        ids = names.where(F.col("category") == c).select(F.col("name").alias(c), F.col("id").alias(f"{c}_id"))
        numbered = numbered.join(ids, c).drop(c)
    pairs = [F.struct(F.col(f"{a}_id").alias("id"), F.col(f"{b}_id").alias("other")) for a in categories for b in categories if a != b]
    shared = numbered.select(F.explode(F.array(*pairs)).alias("pair"), "n").select("pair.*", "n")
    # All entries of an id are in one task, so that a step moves about one sum per id.
    return names, stored(shared.repartition("id").groupBy("id", "other").agg(F.sum("n").alias("n")))


def fit_effects(
    rows: DataFrame, categories: list[str], numbers: list[str], target: str, penalty: float = 0.1, tolerance: float = 1e-6
) -> Effects:
    """Fit ``target`` by the names in at least two ``categories`` and the ``numbers``, none of them null.

    Least is half the mean squared error plus half of ``penalty`` times the squared effects, with all columns and the target
    scaled to a standard deviation of 1.  Predictions of ``rows`` are within ``tolerance`` of the exact solution's, as a root
    mean square.  The current guess is broadcast: a million names take less than 100 MB.
    """
    columns = [F.lit(1.0), *[F.col(c).cast("double") for c in numbers], F.col(target)]
    k = len(columns) - 1
    total = rows.agg(*[_sum(a * b) for i, a in enumerate(columns) for b in columns[i:]]).first()
    moments = np.zeros((k + 1, k + 1))
    moments[np.triu_indices(k + 1)] = total
    moments += np.triu(moments, 1).T
    n = max(moments[0, 0], 1.0)
    means = moments[0] / n
    centred = moments - n * np.outer(means, means)
    deviation = np.sqrt(max(centred[k, k], 0.0) / n)
    strength = penalty / (deviation or 1.0)

    # The constant and the slopes are at their best values for any effects, which takes these columns out of the equations.
    own = centred[:k, :k] + strength * np.diag(np.diag(centred)[:k])
    own[0, 0] = n
    own[np.diag_indices(k)] = np.where(np.diag(own) > 0, np.diag(own), 1.0)
    lower = np.linalg.cholesky(own)
    turn = np.linalg.inv(lower)
    sides = turn @ np.array([0.0, *centred[1:k, k]])

    sums = {"n": F.count("*").cast("double")} | {f"c{i}": F.sum(columns[i] - F.lit(float(means[i]))) for i in range(1, k)}
    names, shared = _equations(rows, categories, sums | {"b": F.sum(columns[k] - F.lit(float(means[k])))})
    plain = [F.col("n"), *[F.col(f"c{i}") for i in range(1, k)]]
    leans = [f"lean{i}" for i in range(k)]
    turned = [sum((plain[j] * float(turn[i, j]) for j in range(i + 1)), F.lit(0.0)) for i in range(k)]
    # A name in all rows says nothing.
    spread = F.col("n") * (1 - F.col("n") / n)
    state = names.where(F.col("n") < n).select(
        "id", (F.col("n") + strength * spread).alias("own"), ((1 + strength) * spread).alias("scale"),
        *[t.alias(c) for t, c in zip(turned, leans)],
        (F.col("b") - sum((t * float(s) for t, s in zip(turned, sides)), F.lit(0.0))).alias("r"),
        *[F.lit(0.0).alias(c) for c in ("x", "p", "s")],
    )
    kept = ["id", "own", "scale", *leans]
    alpha, before = 0.0, None
    while True:
        guess = state.withColumn("u", F.col("r") / F.col("scale"))
        other = F.broadcast(guess.select(F.col("id").alias("other"), "u"))
        times = shared.join(other, "other").groupBy("id").agg(F.sum(F.col("n") * F.col("u")).alias("w"))
        state = stored(guess.join(times, "id", "left").withColumn("w", F.coalesce("w", F.lit(0.0)) + F.col("own") * F.col("u")))
        gamma, delta, *found = state.agg(*[_sum(F.col(a) * F.col(b)) for a, b in (("r", "u"), ("w", "u"), *[(c, "u") for c in leans], *[(c, "x") for c in leans])]).first()
        lean, held = found[:k], np.array(found[k:])
        # The scaled equations have no eigenvalue below strength / (1 + strength), which bounds the distance to the solution.
        if gamma <= tolerance**2 * n * strength / (1 + strength):
            break
        delta -= sum(v * v for v in lean)
        beta = gamma / before if before else 0.0
        alpha = gamma / (delta - beta * gamma / alpha if before else delta)
        before = gamma
        w = F.col("w") - sum((F.col(c) * v for c, v in zip(leans, lean)), F.lit(0.0))
        step = state.withColumn("p", F.col("u") + beta * F.col("p")).withColumn("s", w + beta * F.col("s"))
        state = step.select(*kept, (F.col("r") - alpha * F.col("s")).alias("r"), (F.col("x") + alpha * F.col("p")).alias("x"), "p", "s")
    constant, *slopes = turn.T @ (sides - held)
    constant += means[k] - float(np.dot(slopes, means[1:k]))
    effects = names.join(state.select("id", F.col("x").alias("effect")), "id").select("category", "name", "effect")
    return Effects(effects, float(constant), [float(s) for s in slopes])
