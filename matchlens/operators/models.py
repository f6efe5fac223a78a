"""Learned models on match data.

* ``outcome_probabilities``: a multinomial logistic regression that gives
  home-win, draw and away-win probabilities for each match of a season,
  trained only on earlier seasons.  Features are both teams' form in their
  previous season (points, goals scored and conceded per game, and whether
  the team played then), so nothing from the predicted season leaks in.
* ``attendance_forecast``: a linear model of log attendance from the teams,
  the stadium, the season and the round, scored on held-out matches chosen by
  a hash of the match id (stable whatever the partitioning).

Features are built with joins and aggregates.  Outcomes are learned with Spark
ML, crowds with a sparse regression, as each team and stadium has a coefficient.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.results import count_if
from matchlens.operators.category_effects import fit_effects, stored
from matchlens.session import new_work_path

OUTCOMES = ["home_win", "draw", "away_win"]


def season_form(tm: DataFrame) -> DataFrame:
    """Per team and season: points, goals for and against per scored game."""
    s = tm.where(F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull())
    return s.groupBy("team", "season").agg(
        ((count_if(F.col("result") == "win") * 3 + count_if(F.col("result") == "draw")) / F.count("*")).alias("ppg"),
        F.avg("goals_for").alias("gfpg"),
        F.avg("goals_against").alias("gapg"),
    )


def _previous_form(matches: DataFrame, form: DataFrame, side: str) -> DataFrame:
    prev = form.select(
        F.col("team").alias(f"{side}_team"),
        (F.col("season") + 1).alias("season"),
        F.col("ppg").alias(f"{side}_ppg"),
        F.col("gfpg").alias(f"{side}_gfpg"),
        F.col("gapg").alias(f"{side}_gapg"),
    )
    joined = matches.join(prev, [f"{side}_team", "season"], "left")
    return joined.withColumn(f"{side}_known", F.col(f"{side}_ppg").isNotNull().cast("double")).fillna(
        0.0, subset=[f"{side}_ppg", f"{side}_gfpg", f"{side}_gapg"]
    )


FORM_FEATURES = [
    f"{side}_{name}" for side in ("home", "away") for name in ("ppg", "gfpg", "gapg", "known")
]


def outcome_features(matches: DataFrame, tm: DataFrame) -> DataFrame:
    """Matches with previous-season form of both teams and the outcome label, null without a score."""
    form = season_form(tm)
    with_home = _previous_form(matches, form, "home")
    both = _previous_form(with_home, form, "away")
    label = (
        F.when(F.col("home_goals") > F.col("away_goals"), 0.0)
        .when(F.col("home_goals") == F.col("away_goals"), 1.0)
        .when(F.col("home_goals") < F.col("away_goals"), 2.0)
    )
    return both.withColumn("label", label)


def outcome_probabilities(matches: DataFrame, tm: DataFrame, test_season: int) -> DataFrame:
    """Probabilities of home win, draw and away win for each match of ``test_season``.

    The model is fitted on the scored matches of all earlier seasons only.
    Matches not yet played are predicted too; their ``outcome`` is null.
    Fitting reads the features several times, so they are stored first.
    """
    spark = matches.sparkSession
    path = new_work_path(spark, "outcome-features")
    columns = ["match_id", "season", "home_team", "away_team", *FORM_FEATURES, "label"]
    outcome_features(matches, tm).where(F.col("season") <= test_season).select(columns).write.parquet(path)
    data = spark.read.parquet(path)
    train = data.where((F.col("season") < test_season) & F.col("label").isNotNull())
    test = data.where(F.col("season") == test_season)
    assembler = VectorAssembler(inputCols=FORM_FEATURES, outputCol="features")
    model = Pipeline(
        stages=[assembler, LogisticRegression(family="multinomial", maxIter=100, regParam=0.01)]
    ).fit(train)
    scored_test = model.transform(test).withColumn("p", vector_to_array("probability"))
    actual = F.element_at(F.array(*[F.lit(o) for o in OUTCOMES]), F.col("label").cast("int") + 1)
    return scored_test.select(
        "match_id",
        "season",
        "home_team",
        "away_team",
        F.col("p")[0].alias("p_home_win"),
        F.col("p")[1].alias("p_draw"),
        F.col("p")[2].alias("p_away_win"),
        actual.alias("outcome"),
    )


def outcome_log_loss(predictions: DataFrame) -> DataFrame:
    """Mean log loss and accuracy over the predicted matches with a score (one row)."""
    predictions = predictions.where(F.col("outcome").isNotNull())
    p_true = (
        F.when(F.col("outcome") == "home_win", F.col("p_home_win"))
        .when(F.col("outcome") == "draw", F.col("p_draw"))
        .otherwise(F.col("p_away_win"))
    )
    best = F.greatest("p_home_win", "p_draw", "p_away_win")
    return predictions.agg(
        F.count("*").alias("matches"),
        F.avg(-F.log(F.greatest(p_true, F.lit(1e-15)))).alias("log_loss"),
        F.avg((p_true == best).cast("double")).alias("accuracy"),
    )


ATTENDANCE_INPUTS = ["home_team", "away_team", "stadium"]


def _holdout(frame: DataFrame, holdout_share: float) -> tuple[DataFrame, DataFrame]:
    bucket = F.pmod(F.xxhash64("match_id"), F.lit(1000)) < int(holdout_share * 1000)
    return frame.where(~bucket), frame.where(bucket)


def attendance_forecast(matches: DataFrame, holdout_share: float = 0.2) -> DataFrame:
    """Held-out matches with their attendance and the model's prediction.

    Trained on matches with a positive crowd outside the held-out share;
    the target is log(1 + attendance), predictions are turned back into
    head counts.  A team or stadium without a match to learn from has no effect.
    """
    columns = ["match_id", "season", "match_round", *ATTENDANCE_INPUTS, "attendance"]
    crowds = matches.where(F.col("attendance") > 0).fillna("(none)", subset=ATTENDANCE_INPUTS).select(columns)
    train, test = _holdout(stored(crowds, "attendance-rows"), holdout_share)
    numbers = ["season", "match_round"]
    fit = fit_effects(train.withColumn("label", F.log1p("attendance")), ATTENDANCE_INPUTS, numbers, "label", penalty=0.1)
    prediction = F.lit(fit.constant) + sum((F.col(c) * slope for c, slope in zip(numbers, fit.slopes)), F.lit(0.0))
    for c in ATTENDANCE_INPUTS:
        effects = fit.names.where(F.col("category") == c).select(F.col("name").alias(c), F.col("effect").alias(f"{c}_effect"))
        test = test.join(effects, c, "left")
        prediction += F.coalesce(f"{c}_effect", F.lit(0.0))
    return test.select(
        "match_id",
        "season",
        "home_team",
        "away_team",
        "stadium",
        "attendance",
        F.expm1(prediction).alias("predicted_attendance"),
    )


def forecast_error(predictions: DataFrame) -> DataFrame:
    """Mean absolute error of the log forecast and of a constant (mean) baseline."""
    log_actual = F.log1p("attendance")
    log_pred = F.log1p("predicted_attendance")
    mean_log = F.lit(predictions.agg(F.avg(log_actual)).first()[0])
    return predictions.agg(
        F.count("*").alias("matches"),
        F.avg(F.abs(log_actual - log_pred)).alias("mae_log"),
        F.avg(F.abs(log_actual - mean_log)).alias("baseline_mae_log"),
    )
