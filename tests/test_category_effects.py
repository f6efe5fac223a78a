"""Effects of names are those of the ridge regression solved directly."""

import numpy as np
import pytest

from matchlens.operators.category_effects import fit_effects


@pytest.mark.parametrize("only_one_ground", [False, True])
def test_effects_equal_the_direct_solution(spark, only_one_ground):
    rng = np.random.default_rng(5)
    n, sizes = 400, {"home": 12, "away": 12, "ground": 1 if only_one_ground else 7}
    codes = {c: rng.integers(0, k, n) for c, k in sizes.items()}
    year = rng.integers(2001, 2009, n)
    y = 5 + 0.1 * (year - 2000) + sum(rng.normal(size=k)[codes[c]] for c, k in sizes.items()) + rng.normal(size=n)
    rows = [(*[f"{c}{codes[c][i]}" for c in sizes], int(year[i]), float(y[i])) for i in range(n)]
    fit = fit_effects(spark.createDataFrame(rows, [*sizes, "year", "y"]), list(sizes), ["year"], "y", penalty=0.1)

    x = np.column_stack([codes[c] == v for c, k in sizes.items() for v in range(k)] + [year]).astype(float)
    centred = x - x.mean(0)
    ridge = centred.T @ centred + 0.1 / y.std() * n * np.diag(x.var(0))
    expected = y.mean() + centred @ np.linalg.lstsq(ridge, centred.T @ (y - y.mean()), rcond=None)[0]

    effect = {(r["category"], r["name"]): r["effect"] for r in fit.names.collect()}
    found = [fit.constant + fit.slopes[0] * r[3] + sum(effect.get((c, v), 0.0) for c, v in zip(sizes, r)) for r in rows]
    assert np.allclose(found, expected, atol=1e-5)
