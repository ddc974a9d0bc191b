"""The scheduled refresh cycle that keeps features, model and picks current.

One run:

1. ingest the quote feed into the clean, season-partitioned quote table;
2. merge the status feed into the schedule (finals, corrections, postponements)
   and store the refreshed schedule;
3. compute the features of every season with the full history and compare them
   with the stored ones, which finds every effect of a changed result, line or team;
4. retrain when there is no model yet or features changed, then overwrite the
   feature partitions of the changed seasons, and the stored schedule last, so a
   run that failed half-way is repeated by the next one;
5. publish the picks of the next week that still has unplayed games.

Everything it stores lives under one state folder, so running it again with
no new feed data changes nothing.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from matchline.operators import features as feat
from matchline.operators import model as mdl
from matchline.operators import updates
from matchline.plans import jobs, modeling
from matchline.plans.context import DEFAULT_VAL_YEARS, Tables
from matchline.plans.reports import season_bounds
from matchline.sources import canonical, sinks
from matchline.sources.tables import run_dir


@dataclass(frozen=True)
class RefreshState:
    folder: str

    @property
    def quotes(self) -> str:
        return os.path.join(self.folder, "line_quotes")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.folder, "quarantine")

    @property
    def schedule(self) -> str:
        return os.path.join(self.folder, "schedules")

    @property
    def features(self) -> str:
        return os.path.join(self.folder, "features")

    @property
    def artifacts(self) -> jobs.ArtifactPaths:
        return jobs.ArtifactPaths.under(os.path.join(self.folder, "model"))

    @property
    def picks(self) -> str:
        return os.path.join(self.folder, "picks")


def refreshed_schedule(raw_schedules: DataFrame, status_feed: DataFrame) -> DataFrame:
    """The raw schedule with scores and dates replaced by the feed's latest values."""
    merged = updates.merge_into_schedule(canonical.schedule(raw_schedules), status_feed)
    m = merged.select(
        "game_id",
        F.col("home_score").alias("_hs"),
        F.col("away_score").alias("_as"),
        F.col("gameday").alias("_gd"),
        F.col("status").alias("feed_status"),
    )
    out = raw_schedules.withColumn("game_id", F.col("game_id").cast("string")).join(m, "game_id", "left")
    replace = {"home_score": "_hs", "away_score": "_as"}
    if "gameday" in raw_schedules.columns:
        replace["gameday"] = "_gd"
    for col, src in replace.items():
        out = out.withColumn(col, F.col(src))
    return out.drop("_hs", "_as", "_gd")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _model_exists(path: str) -> bool:
    try:
        sinks.load_model(path)
    except Exception:
        return False
    return True


def changed_seasons(new: DataFrame, old: DataFrame | None) -> list[int]:
    """Seasons with a feature row that differs from the stored table (all on a first run).

    A season that has left the schedule keeps its stored rows and does not count as changed.
    """
    if old is None:
        return sorted(r["season"] for r in new.select("season").distinct().collect())
    cols = jobs.TRAINING_COLUMNS
    old = old.join(new.select("season").distinct(), "season", "left_semi")
    both = new.select(*cols, F.lit(1).alias("_n")).union(old.select(*cols, F.lit(-1).alias("_n")))
    diff = both.groupBy(*cols).agg(F.sum("_n").alias("_n")).where("_n != 0")
    return sorted(r["season"] for r in diff.select("season").distinct().collect())


def next_week(schedule: DataFrame) -> tuple[int, int] | None:
    """(season, week) to publish: the first week after the latest played week of the latest season.

    Postponed games keep an old week unplayed forever, so "the earliest week
    with an unplayed game" would be stuck; a week counts as upcoming only when
    it lies after every week that already has a result.
    """
    games = canonical.regular_season(canonical.schedule(schedule))
    unplayed = F.col("home_score").isNull() | F.col("away_score").isNull()
    latest = games.agg(F.max("season")).first()[0]
    if latest is None:
        return None
    row = (
        games.where(F.col("season") == latest)
        .agg(
            F.max(F.when(~unplayed, F.col("week"))).alias("played"),
            F.min(F.when(unplayed, F.col("week"))).alias("first_open"),
        )
        .first()
    )
    if row["first_open"] is None:
        return None
    after = (
        games.where((F.col("season") == latest) & unplayed & (F.col("week") > F.lit(row["played"] or 0)))
        .agg(F.min("week"))
        .first()[0]
    )
    return int(latest), int(after if after is not None else row["first_open"])


def refresh_cycle(
    spark: SparkSession,
    data_dir: str,
    state: RefreshState,
    run_time: datetime | None = None,
    val_years: int = DEFAULT_VAL_YEARS,
) -> DataFrame:
    """Run one cycle; returns the published picks (empty when nothing is left to play)."""
    t = Tables(spark, data_dir)
    run_time = run_time or datetime.now()

    # 1. quotes
    jobs.ingest_line_quotes(spark, data_dir, state.quotes, state.quarantine)

    # 2. schedule with the status feed merged in
    schedule = refreshed_schedule(t.schedules, t.schedule_updates).checkpoint()

    # 3. features of every season, compared with the stored ones
    first, last = season_bounds(schedule)
    frame = feat.training_frame(schedule, t.betting_lines, t.teams, first, last).checkpoint()
    stored = _read_or_none(spark, state.features)
    changed = changed_seasons(frame, stored)

    # 4. retrain when needed; only then store what the next run compares with
    if changed or not _model_exists(state.artifacts.model):
        split = mdl.with_split(frame, val_years).checkpoint()
        fitted = mdl.fit(split.where(F.col("split") == mdl.TRAIN))
        sinks.save_model(fitted.pipeline, state.artifacts.model)
        games = canonical.played(canonical.schedule(schedule)).select("game_id")
        val = split.where(F.col("split") == mdl.VALIDATION).join(games, "game_id", "left_semi")
        sinks.write_metrics(mdl.evaluate(mdl.score(fitted, val, keep=["home_win"])), state.artifacts.metrics)
    if changed:
        sinks.write_season_partitions(frame.where(F.col("season").isin(changed)), state.features)
    schedule.write.mode("overwrite").parquet(state.schedule)

    # 5. next week's picks
    target = next_week(schedule)
    if target is None:
        return spark.createDataFrame([], sinks.PREDICTIONS_SCHEMA)
    season, week = target
    frame = feat.inference_frame(schedule, t.betting_lines, t.teams, season, week)
    picks = modeling.picks(mdl.score(sinks.load_model(state.artifacts.model), frame))
    path = sinks.write_predictions(picks, state.picks, season, week, run_time)
    return sinks.read_predictions(spark, path)


def weekly_refresh_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cycle twice on a fresh state folder (the second run finds nothing changed)."""
    state = RefreshState(run_dir(spark, "refresh"))
    refresh_cycle(spark, data_dir, state, datetime(2025, 11, 10, 12, 0, 0))
    return refresh_cycle(spark, data_dir, state, datetime(2025, 11, 10, 12, 0, 1))
