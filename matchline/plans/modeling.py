"""Model jobs: holdout, standardisation, fitting, scoring, evaluation and picks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchline.functions.columns import pick_percentage, pick_summary, pick_winner, sigmoid
from matchline.operators import features as feat
from matchline.operators import model as mdl
from matchline.plans.context import DEFAULT_END, DEFAULT_START, DEFAULT_VAL_YEARS, Tables

# Fixed scoring coefficients of the rule-of-thumb scorer: intercept and per-feature
# weights on the unscaled features.
FIXED_INTERCEPT = 0.15
FIXED_WEIGHTS = {
    "spread_line": -0.12,
    "home_prev_win_pct": 0.6,
    "away_prev_win_pct": -0.6,
    "rest_diff": 0.01,
}

# Regularisation strengths compared by the sweep.
SWEEP_C = (0.01, 0.1, 1.0, 10.0, 100.0)


def linear_probability(intercept: float, weights: Mapping[str, float]):
    """``sigmoid(intercept + sum(w * x))`` over unscaled feature columns."""
    z = F.lit(float(intercept))
    for name, w in weights.items():
        z = z + F.lit(float(w)) * F.col(name)
    return sigmoid(z)


def picks(scored: DataFrame) -> DataFrame:
    """Pick and percentage per game, ordered by season, week, game_id."""
    return scored.select(
        "season",
        "week",
        "game_id",
        "away_team",
        "home_team",
        pick_winner(F.col("p_home"), F.col("home_team"), F.col("away_team")).alias("pred_winner"),
        pick_percentage(F.col("p_home")).alias("win_prob"),
    ).orderBy("season", "week", "game_id")


def split_frame(spark: SparkSession, data_dir: str, start: int = DEFAULT_START, end: int = DEFAULT_END,
                val_years: int = DEFAULT_VAL_YEARS) -> DataFrame:
    t = Tables(spark, data_dir)
    frame = feat.training_frame(t.schedules, t.betting_lines, t.teams, start, end)
    return mdl.with_split(frame, val_years)


def season_holdout(spark: SparkSession, data_dir: str, val_years: int = DEFAULT_VAL_YEARS) -> DataFrame:
    """Each training-frame row tagged train or validation by season."""
    return split_frame(spark, data_dir, val_years=val_years).select("game_id", "season", "split")


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen features standardised with the training split's moments."""
    frame = split_frame(spark, data_dir).checkpoint()
    moments = mdl.population_moments(frame.where(F.col("split") == mdl.TRAIN))
    return mdl.standardize(frame, moments, keep=["game_id"])


def score_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-win probability of every training-frame game under the fixed coefficients."""
    t = Tables(spark, data_dir)
    frame = feat.training_frame(t.schedules, t.betting_lines, t.teams, DEFAULT_START, DEFAULT_END)
    return frame.select(
        "game_id", "season", "home_win",
        linear_probability(FIXED_INTERCEPT, FIXED_WEIGHTS).alias("p_home"),
    )


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and log loss of the fixed-coefficient scorer on the two latest seasons."""
    frame = split_frame(spark, data_dir)
    scored = frame.where(F.col("split") == mdl.VALIDATION).withColumn(
        "p_home", linear_probability(FIXED_INTERCEPT, FIXED_WEIGHTS)
    )
    return mdl.evaluate(scored)


def weekly_picks(spark: SparkSession, data_dir: str, season: int = 2025, week: int = 10) -> DataFrame:
    """Picks of one week from the fixed-coefficient scorer."""
    t = Tables(spark, data_dir)
    frame = feat.inference_frame(t.schedules, t.betting_lines, t.teams, season, week)
    return picks(frame.withColumn("p_home", linear_probability(FIXED_INTERCEPT, FIXED_WEIGHTS)))


def pick_summary_lines(spark: SparkSession, data_dir: str, season: int = 2025, week: int = 10) -> DataFrame:
    """One printable line per pick."""
    p = weekly_picks(spark, data_dir, season, week)
    return p.select(
        "game_id",
        pick_summary(F.col("away_team"), F.col("home_team"), F.col("pred_winner"), F.col("win_prob")).alias(
            "summary"
        ),
    )


def fitted(spark: SparkSession, data_dir: str, C: float = 1.0, start: int = DEFAULT_START,
           end: int = DEFAULT_END, val_years: int = DEFAULT_VAL_YEARS):
    """The split frame (checkpointed) and the model fitted on its training rows."""
    frame = split_frame(spark, data_dir, start, end, val_years).checkpoint()
    model = mdl.fit(frame.where(F.col("split") == mdl.TRAIN), C=C)
    return frame, model


def fit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training split and score every row of the frame."""
    frame, model = fitted(spark, data_dir)
    return mdl.score(model, frame, keep=["game_id", "split"])


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, scale and weight of each feature, plus the intercept."""
    _, model = fitted(spark, data_dir)
    return spark.createDataFrame(
        mdl.coefficients(model),
        "position int, feature string, mean double, scale double, weight double",
    )


def _validation_scores(spark: SparkSession, data_dir: str, C: float = 1.0):
    frame, model = fitted(spark, data_dir, C=C)
    val = frame.where(F.col("split") == mdl.VALIDATION)
    return mdl.score(model, val, keep=["game_id", "season", "home_win"]), model


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout row count, accuracy and log loss of the fitted model."""
    scored, _ = _validation_scores(spark, data_dir)
    return mdl.evaluate(scored)


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted versus observed home-win rate by probability band on the holdout."""
    scored, _ = _validation_scores(spark, data_dir)
    return mdl.calibration(scored)
