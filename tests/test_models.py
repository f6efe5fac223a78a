"""Learned models beat naive baselines on held-out data."""

import math

from pyspark.sql import functions as F

from matchlens.operators import models
from matchlens.operators.matches import team_matches
from matchlens.plans import inputs


def test_outcome_model_beats_uniform_guess(spark, data_root):
    import os

    m = inputs.matches(spark, os.path.join(data_root, "sf0.01")).cache()
    predictions = models.outcome_probabilities(m, team_matches(m), 2025)
    sums = predictions.select((F.col("p_home_win") + F.col("p_draw") + F.col("p_away_win")).alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-9 for r in sums)
    assert predictions.count() == m.where("season = 2025").count()
    quality = models.outcome_log_loss(predictions).first()
    assert quality["matches"] > 100
    assert quality["log_loss"] < math.log(3)


def test_attendance_forecast_beats_mean(spark, data_root):
    import os

    m = inputs.matches(spark, os.path.join(data_root, "sf0.01"))
    predictions = models.attendance_forecast(m)
    err = models.forecast_error(predictions).first()
    assert err["matches"] > 100
    assert err["mae_log"] < err["baseline_mae_log"]
