"""Audits of what is stored: stale features, reruns of picks, the model against the market and against its last release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchline.functions.columns import implied_probability
from matchline.operators import features as feat
from matchline.operators import model as mdl
from matchline.operators import updates
from matchline.plans import jobs, modeling
from matchline.plans.context import DEFAULT_END, Tables
from matchline.plans.published import run_time
from matchline.plans.reports import season_bounds
from matchline.sources import canonical, sinks

#: Feature values closer than this count as equal.
SAME_VALUE = 1e-9


def changed_cells(before: DataFrame, after: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per key and column whose value differs: ``column_name, stored_value, new_value``.

    The frames are joined once, and only the changed cells of a row are turned into rows.
    """
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").cast("double").alias("stored_value"), F.col(f"new.{c}").cast("double").alias("new_value")) for c in columns]
    differs = lambda cell: F.abs(cell["stored_value"] - cell["new_value"]) > SAME_VALUE
    both = before.alias("old").join(after.alias("new"), keys)
    return both.select(*keys, F.inline(F.filter(F.array(*cells), differs)))


def stale_feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training value that changes once the status feed's corrections and postponements are applied."""
    t = Tables(spark, data_dir)
    corrected = ["home_score", "away_score", "gameday"]
    merged = updates.merge_into_schedule(canonical.schedule(t.schedules), t.schedule_updates).select("game_id", *corrected)
    schedules = t.schedules.withColumn("game_id", F.col("game_id").cast("string"))
    updated = schedules.drop(*corrected).join(merged, "game_id")
    first, last = season_bounds(t.schedules)
    stored, new = (feat.training_frame(s, t.betting_lines, t.teams, first, last) for s in (schedules, updated))
    return changed_cells(stored, new, ["season", "game_id"], ["home_win", *feat.FEATURES])


def pick_history(spark: SparkSession, folder: str) -> DataFrame:
    """All pick files below ``folder`` as one table, with each run's time and whether it changed the pick.

    The time comes from the end of a file's name.  A game's runs follow each other by time, and one
    without a time, the first of a season, comes first.
    """
    stored = spark.read.schema(sinks.PREDICTIONS_SCHEMA).option("header", True).option("recursiveFileLookup", True).csv(folder)
    # An output is a file or a folder of part files; its own name starts with the week.
    name = F.regexp_extract("_metadata.file_path", r"(week_\d+_\d+_predictions[^/]*)", 1)
    runs = stored.select(name.alias("file_name"), *stored.columns).withColumn("run_at", run_time(F.col("file_name")))
    before = F.lag("pred_winner").over(Window.partitionBy("game_id").orderBy(F.asc_nulls_first("run_at"), "file_name"))
    changed = F.coalesce(F.col("previous_winner") != F.col("pred_winner"), F.lit(False))
    return runs.withColumn("previous_winner", before).select(
        "file_name", "run_at", *stored.columns, "previous_winner", changed.alias("pick_changed")
    )


def market_probabilities(quotes: DataFrame) -> DataFrame:
    """(game_id, p_home): the mean over the books of what their last moneylines before the game imply."""
    home, away = F.col("q.moneyline_home"), F.col("q.moneyline_away")
    priced = quotes.where((F.col("status") == "open") & ~F.col("in_play") & (F.col("moneyline_home") != 0) & (F.col("moneyline_away") != 0))
    last = priced.groupBy("game_id", "book_id").agg(F.max(F.struct("quoted_at", "quote_id", "moneyline_home", "moneyline_away")).alias("q"))
    share = implied_probability(home) / (implied_probability(home) + implied_probability(away))
    return last.groupBy("game_id").agg(F.avg(share).alias("p_home"))


def model_versus_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and log loss of the model and of the betting market on the same held-out games."""
    t = Tables(spark, data_dir)
    frame, model = modeling.fitted(spark, data_dir)
    held_out = mdl.score(model, frame.where(F.col("split") == mdl.VALIDATION), keep=["game_id", "home_win"])
    market = market_probabilities(t.line_quotes).withColumnRenamed("p_home", "p_market")
    played = canonical.played(canonical.schedule(t.schedules)).select("game_id")
    games = held_out.join(played, "game_id", "left_semi").join(market, "game_id").checkpoint()
    rows = [mdl.evaluate(games, p=p).select(F.lit(who).alias("forecaster"), F.col("n_rows").alias("n_games"), "accuracy", "log_loss") for who, p in (("model", "p_home"), ("market", "p_market"))]
    return rows[0].unionByName(rows[1])


def release_model(spark: SparkSession, data_dir: str, artifacts: jobs.ArtifactPaths, end: int = DEFAULT_END) -> DataFrame:
    """Train a new release in place of the stored one; per metric the previous and the current value.

    The old metrics are read before training overwrites them.  A missing or malformed file leaves
    ``previous`` and ``change`` null.
    """
    previous = sinks.read_metrics(spark, artifacts.metrics).first()
    current = jobs.train_model_job(spark, data_dir, artifacts, end=end).first()
    rows = [(name, previous[name], current[name]) for name in ("accuracy", "log_loss")]
    table = spark.createDataFrame(rows, "metric string, previous double, current double")
    return table.withColumn("change", F.col("current") - F.col("previous"))
