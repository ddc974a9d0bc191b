"""End-to-end jobs: train and save the model, publish weekly picks, and the stores around them.

The two production jobs take explicit locations: ``train_model_job`` writes the
model artifact and the metrics file, ``weekly_prediction_job`` reads them and
writes a new pick file per run.  The ``*_query`` helpers run a job into a fresh
folder under the cluster's shared checkpoint folder and return what it stored.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchline.functions.columns import hit, log_loss_term, pick_winner
from matchline.operators import features as feat
from matchline.operators import grouped_logit as glogit
from matchline.operators import model as mdl
from matchline.operators import quotes
from matchline.plans import modeling
from matchline.plans.context import (
    DEFAULT_END,
    DEFAULT_PREDICT_SEASON,
    DEFAULT_PREDICT_WEEK,
    DEFAULT_START,
    DEFAULT_VAL_YEARS,
    Tables,
)
from matchline.plans.reports import season_bounds
from matchline.sources import canonical, sinks
from matchline.sources.tables import run_dir

TRAINING_COLUMNS = [*feat.KEYS, "home_win", *feat.FEATURES]


@dataclass(frozen=True)
class ArtifactPaths:
    """Where a training run stores its model and metrics."""

    model: str
    metrics: str

    @staticmethod
    def under(folder: str) -> "ArtifactPaths":
        return ArtifactPaths(os.path.join(folder, "model"), os.path.join(folder, "metrics.json"))


def train_model_job(
    spark: SparkSession,
    data_dir: str,
    artifacts: ArtifactPaths,
    start: int = DEFAULT_START,
    end: int = DEFAULT_END,
    val_years: int = DEFAULT_VAL_YEARS,
) -> DataFrame:
    """Build the training frame, hold out the last seasons, fit, save, evaluate.

    Returns the one-row metrics frame as read back from the metrics file.
    Raises ``ValueError`` for ``val_years < 1`` and ``EmptyTrainingSplit`` when
    nothing is left to train on.
    """
    frame, model = modeling.fitted(spark, data_dir, 1.0, start, end, val_years)
    sinks.save_model(model.pipeline, artifacts.model)
    val = frame.where(F.col("split") == mdl.VALIDATION)
    metrics = mdl.evaluate(mdl.score(model, val, keep=["home_win"]))
    sinks.write_metrics(metrics, artifacts.metrics)
    return sinks.read_metrics(spark, artifacts.metrics)


def score_week(spark: SparkSession, data_dir: str, model_path: str, season: int, week: int | None) -> DataFrame:
    """Picks for one week (or the whole season with ``week=None``) from a saved model."""
    t = Tables(spark, data_dir)
    frame = feat.inference_frame(t.schedules, t.betting_lines, t.teams, season, week)
    model = sinks.load_model(model_path)
    return modeling.picks(mdl.score(model, frame))


def weekly_prediction_job(
    spark: SparkSession,
    data_dir: str,
    artifacts: ArtifactPaths,
    out_dir: str,
    season: int = DEFAULT_PREDICT_SEASON,
    week: int = DEFAULT_PREDICT_WEEK,
    run_time: datetime | None = None,
) -> tuple[DataFrame, str, float | None]:
    """Score one week with the saved model and publish the picks.

    Returns (picks as written, output path, stored accuracy or None).  A
    missing model is fatal; a missing or malformed metrics file is not.
    """
    accuracy = sinks.read_accuracy(spark, artifacts.metrics)
    picks = score_week(spark, data_dir, artifacts.model, season, week)
    path = sinks.write_predictions(picks, out_dir, season, week, run_time or datetime.now())
    return sinks.read_predictions(spark, path), path, accuracy


def train_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with the defaults into a fresh folder; return the holdout metrics."""
    return train_model_job(spark, data_dir, ArtifactPaths.under(run_dir(spark, "train")))


def _trained(spark: SparkSession, data_dir: str) -> ArtifactPaths:
    paths = ArtifactPaths.under(run_dir(spark, "train"))
    train_model_job(spark, data_dir, paths)
    return paths


def weekly_prediction_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with the defaults, then publish the default week's picks."""
    paths = _trained(spark, data_dir)
    picks, _, _ = weekly_prediction_job(spark, data_dir, paths, run_dir(spark, "picks"))
    return picks


def predictions_sink(spark: SparkSession, data_dir: str, season: int = 2024, week: int = 5,
                     run_time: datetime | None = None) -> DataFrame:
    """Write one week's fixed-coefficient picks as a pick file and read it back."""
    picks = modeling.weekly_picks(spark, data_dir, season, week)
    path = sinks.write_predictions(picks, run_dir(spark, "picks"), season, week, run_time or datetime.now())
    return sinks.read_predictions(spark, path)


def metrics_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fixed-coefficient evaluation metrics and read them back."""
    path = os.path.join(run_dir(spark, "metrics"), "metrics.json")
    sinks.write_metrics(modeling.evaluate_predictions(spark, data_dir), path)
    return sinks.read_metrics(spark, path)


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, load and score the validation rows with the loaded model."""
    frame, model = modeling.fitted(spark, data_dir)
    path = os.path.join(run_dir(spark, "model"), "model")
    sinks.save_model(model.pipeline, path)
    loaded = sinks.load_model(path)
    val = frame.where(F.col("split") == mdl.VALIDATION)
    return mdl.score(loaded, val, keep=["game_id"])


def build_feature_table(spark: SparkSession, data_dir: str, path: str,
                        start: int | None = None, end: int | None = None) -> DataFrame:
    """Write the training frame of start..end (default: every season) partitioned by season.

    Features are computed over every season and then cut to the ones asked for, so a
    rebuilt season has the same history as in a full build.
    """
    t = Tables(spark, data_dir)
    lo, hi = season_bounds(t.schedules)
    frame = feat.training_frame(t.schedules, t.betting_lines, t.teams, lo, hi)
    wanted = F.col("season").between(lo if start is None else int(start), hi if end is None else int(end))
    sinks.write_season_partitions(frame.where(wanted), path)
    return sinks.read_season_partitions(spark, path, TRAINING_COLUMNS)


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for every season into a fresh folder and read it back."""
    path = os.path.join(run_dir(spark, "features"), "training_frame")
    return build_feature_table(spark, data_dir, path)


def grade_weekly_picks(spark: SparkSession, data_dir: str, season: int = 2024) -> DataFrame:
    """Grade every week's picks of a season against the results.

    A week's picks only use history from earlier games of the season, so one
    season-wide inference frame gives every week's picks in a single plan.
    """
    paths = _trained(spark, data_dir)
    picks = score_week(spark, data_dir, paths.model, season, None)
    games = canonical.played(
        canonical.regular_season(canonical.schedule(Tables(spark, data_dir).schedules, [season]))
    ).select("game_id", "home_team", "away_team", "home_score", "away_score")
    g = picks.drop("home_team", "away_team").join(games, "game_id", "inner")
    winner = (
        F.when(F.col("home_score") > F.col("away_score"), F.col("home_team"))
        .when(F.col("away_score") > F.col("home_score"), F.col("away_team"))
    )
    correct = F.when(F.col("pred_winner") == winner, 1).otherwise(0)
    return (
        g.groupBy("week")
        .agg(
            F.count(F.lit(1)).alias("graded"),
            F.sum(correct).cast("bigint").alias("correct"),
            F.avg("win_prob").alias("mean_win_prob"),
        )
        .select("week", "graded", "correct", (F.col("correct") / F.col("graded")).alias("accuracy"),
                "mean_win_prob")
    )


def score_upcoming_games(spark: SparkSession, data_dir: str, season: int = DEFAULT_PREDICT_SEASON) -> DataFrame:
    """Picks for every not-yet-played regular-season game of the season, in one run."""
    paths = _trained(spark, data_dir)
    picks = score_week(spark, data_dir, paths.model, season, None)
    unplayed = (
        canonical.regular_season(canonical.schedule(Tables(spark, data_dir).schedules, [season]))
        .where(F.col("home_score").isNull() | F.col("away_score").isNull())
        .select("game_id")
    )
    return picks.join(unplayed, "game_id", "left_semi").orderBy("season", "week", "game_id")


def upcoming_picks_shared_history(spark: SparkSession, data_dir: str, season: int = DEFAULT_PREDICT_SEASON) -> DataFrame:
    """Train on played games and score the season's coming ones, with features from one shared history."""
    t = Tables(spark, data_dir)
    frame = feat.shared_history_frame(t.schedules, t.betting_lines, t.teams, DEFAULT_START, season).checkpoint()
    played = canonical.played(canonical.schedule(t.schedules)).select("game_id")
    known = frame.where(F.col("season").between(DEFAULT_START, DEFAULT_END)).join(played, "game_id", "left_semi")
    split = mdl.with_split(known, DEFAULT_VAL_YEARS)
    model = mdl.fit(split.where(F.col("split") == mdl.TRAIN))
    scored = mdl.score(model, frame.where(F.col("season") == season).join(played, "game_id", "left_anti"))
    sides = [f"{side}_{c}" for side in ("home", "away") for c in ("recent_win_pct_3", "recent_pdpg_3")]
    winner = pick_winner(F.col("p_home"), F.col("home_team"), F.col("away_team"))
    return scored.select(
        "season", "week", "game_id", "away_team", "home_team", *sides, "home_days_rest", "away_days_rest", "p_home", winner.alias("pred_winner")
    )


def _fold_metrics(scored: DataFrame, group: str) -> DataFrame:
    y, p = F.col("home_win"), F.col("p_home")
    return scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(hit(y, p)).alias("accuracy"),
        F.avg(log_loss_term(y, p)).alias("log_loss"),
    )


def _counts_frame(spark: SparkSession, models: dict, name: str, dtype: str) -> DataFrame:
    return spark.createDataFrame([(k[0], m.n) for k, m in models.items()], f"{name} {dtype}, n_train bigint")


def rolling_season_backtest(spark: SparkSession, data_dir: str, first: int = 2012, last: int = DEFAULT_END,
                            start: int = DEFAULT_START) -> DataFrame:
    """Walk-forward: for each season S, fit on all earlier seasons and score S.

    All folds are fitted together: each training row is expanded into the
    folds it belongs to (every later season up to ``last``) and one grouped
    Newton solve fits every fold per pass over the data.  Seasons with no
    earlier rows, no rows of their own, or a single label in training are
    left out.
    """
    t = Tables(spark, data_dir)
    frame = feat.training_frame(t.schedules, t.betting_lines, t.teams, start, last).checkpoint()
    folds = F.sequence(F.greatest(F.col("season") + 1, F.lit(int(first))), F.lit(int(last)))
    train = frame.where(F.col("season") < int(last)).withColumn("fold", F.explode(folds))
    models = glogit.fit_grouped(train, ["fold"], feat.FEATURES)
    test = frame.where(F.col("season").between(int(first), int(last))).withColumn("fold", F.col("season"))
    scored = glogit.score_grouped(test, models, ["fold"], feat.FEATURES, keep=["fold", "home_win"])
    metrics = _fold_metrics(scored, "fold").join(_counts_frame(spark, models, "fold", "int"), "fold")
    return metrics.select(
        F.col("fold").alias("season"), "n_train", F.col("n_rows").alias("n_test"), "accuracy", "log_loss"
    )


def regularization_sweep(spark: SparkSession, data_dir: str, cs=modeling.SWEEP_C) -> DataFrame:
    """Holdout metrics and weight norm for several regularisation strengths, fitted together."""
    frame = modeling.split_frame(spark, data_dir).checkpoint()
    grid = F.explode(F.array(*[F.lit(float(c)) for c in cs]))
    train = frame.where(F.col("split") == mdl.TRAIN).withColumn("c", grid)
    models = glogit.fit_grouped(train, ["c"], feat.FEATURES, C={(float(c),): float(c) for c in cs})
    val = frame.where(F.col("split") == mdl.VALIDATION).withColumn("c", grid)
    scored = glogit.score_grouped(val, models, ["c"], feat.FEATURES, keep=["c", "home_win"])
    norms = spark.createDataFrame([(k[0], glogit.weight_norm(m)) for k, m in models.items()],
                                  "c double, l2_norm double")
    return _fold_metrics(scored, "c").join(norms, "c").select("c", "accuracy", "log_loss", "l2_norm")


def train_per_league(spark: SparkSession, data_dir: str, val_years: int = DEFAULT_VAL_YEARS,
                     min_seasons: int = 3) -> DataFrame:
    """One model per league, each holding out its own last seasons, all fitted together.

    Leagues with fewer than ``min_seasons`` seasons, or whose training rows
    hold a single label, are skipped.  The (league, season) table used for the
    holdout has one row per league season.
    """
    t = Tables(spark, data_dir)
    lo, hi = season_bounds(t.schedules)
    frame = feat.training_frame(t.schedules, t.betting_lines, t.teams, lo, hi)
    leagues = canonical.schedule(t.schedules).select("game_id", "league")
    frame = frame.join(leagues, "game_id", "left")
    seasons = frame.select("league", "season").distinct()
    w = Window.partitionBy("league").orderBy(F.desc("season"))
    ranked = seasons.select(
        "league", "season",
        F.row_number().over(w).alias("_recency"),
        F.count(F.lit(1)).over(Window.partitionBy("league")).alias("_n_seasons"),
    )
    tagged = frame.join(ranked, ["league", "season"]).where(F.col("_n_seasons") >= min_seasons).withColumn(
        "split", F.when(F.col("_recency") <= val_years, F.lit(mdl.VALIDATION)).otherwise(F.lit(mdl.TRAIN))
    ).checkpoint()
    models = glogit.fit_grouped(tagged.where(F.col("split") == mdl.TRAIN), ["league"], feat.FEATURES)
    val = tagged.where(F.col("split") == mdl.VALIDATION)
    scored = glogit.score_grouped(val, models, ["league"], feat.FEATURES, keep=["league", "home_win"])
    return _fold_metrics(scored, "league").join(_counts_frame(spark, models, "league", "string"), "league").select(
        "league", "n_train", F.col("n_rows").alias("n_val"), "accuracy", "log_loss"
    )


def ingest_line_quotes(spark: SparkSession, data_dir: str, table_path: str, quarantine_path: str) -> DataFrame:
    """Validate the quote feed, quarantine failing rows, store clean quotes by season.

    The clean table holds one row per valid quote id; quarantined rows keep
    their failed checks (rows of unknown games land in the null-season
    partition).  Both tables are partitioned by season and a run replaces only
    the seasons it covers, so re-running is idempotent.  Returns the clean
    table read back.
    """
    t = Tables(spark, data_dir)
    checked = quotes.quote_checks(t.line_quotes, t.schedules, t.sportsbooks)
    valid, bad = quotes.split_valid(checked)
    sinks.write_season_partitions(valid, table_path)
    sinks.write_season_partitions(bad, quarantine_path)
    return sinks.read_season_partitions(spark, table_path, list(quotes.QUOTE_COLUMNS))


def line_quotes_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the quote feed into a fresh folder and return the clean table."""
    folder = run_dir(spark, "quotes")
    return ingest_line_quotes(spark, data_dir, os.path.join(folder, "line_quotes"),
                              os.path.join(folder, "quarantine"))
