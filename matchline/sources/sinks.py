"""Outputs: weekly pick files, the metrics file, the model artifact and the feature table."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("season", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("game_id", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("pred_winner", T.StringType()),
        T.StructField("win_prob", T.DoubleType()),
    ]
)

METRICS_SCHEMA = T.StructType(
    [T.StructField("accuracy", T.DoubleType()), T.StructField("log_loss", T.DoubleType())]
)


def predictions_name(season: int, week: int, run_time: datetime) -> str:
    """``week_SEASON_WEEK_predictions_YYYYmmdd_HHMMSS``: a new name per run."""
    return f"week_{int(season)}_{int(week)}_predictions_{run_time.strftime('%Y%m%d_%H%M%S')}"


def write_predictions(picks: DataFrame, out_dir: str, season: int, week: int, run_time: datetime) -> str:
    """Write picks as headed CSV, rows ordered by season, week, game_id.

    The global sort range-partitions the rows, so the part files hold
    consecutive key ranges in file-name order.  The per-run name means a
    second run never overwrites the first (``errorifexists``).
    """
    path = os.path.join(out_dir, predictions_name(season, week, run_time))
    (
        picks.select(*[f.name for f in PREDICTIONS_SCHEMA.fields])
        .orderBy("season", "week", "game_id")
        .write.mode("errorifexists")
        .option("header", True)
        .csv(path)
    )
    return path


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """The stored picks in the order they were published."""
    stored = spark.read.schema(PREDICTIONS_SCHEMA).option("header", True).csv(path)
    return stored.orderBy("season", "week", "game_id")


def write_metrics(metrics: DataFrame, path: str) -> None:
    """Overwrite the metrics file with the one-row (accuracy, log_loss) frame."""
    metrics.select("accuracy", "log_loss").coalesce(1).write.mode("overwrite").json(path)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The stored metrics as one row; both NULL if the file is missing or malformed."""
    try:
        rows = spark.read.schema(METRICS_SCHEMA).option("mode", "PERMISSIVE").option("multiLine", True).json(path).limit(1).collect()
    except AnalysisException:
        rows = []
    row = rows[0] if rows else (None, None)
    return spark.createDataFrame([tuple(row)], METRICS_SCHEMA)


def read_accuracy(spark: SparkSession, path: str) -> float | None:
    """The stored accuracy, or None when it cannot be read."""
    return read_metrics(spark, path).first()["accuracy"]


def save_model(model: PipelineModel, path: str) -> None:
    """Save scaler and classifier together, replacing any earlier artifact."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved model; a missing artifact is an error."""
    return PipelineModel.load(path)


def write_season_partitions(frame: DataFrame, path: str) -> None:
    """Store a frame partitioned by season, replacing only the seasons it contains.

    Dynamic partition overwrite makes a rebuild of some seasons leave the
    others untouched and makes re-running the same build idempotent.  Rows are
    not funnelled into one task per season; each task sorts its own rows by
    season so it keeps one open file at a time.
    """
    (
        frame.sortWithinPartitions("season")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("season")
        .parquet(path)
    )


def read_season_partitions(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a season-partitioned table back with ``columns`` in their original order."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("int") if c == "season" else F.col(c) for c in columns])
