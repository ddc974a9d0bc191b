"""Season reports over the schedule, lines and team tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchline.operators import features as feat
from matchline.operators import ratings, reports
from matchline.plans.context import Tables
from matchline.sources import canonical
from matchline.sources.tables import run_dir


def _games(t: Tables) -> DataFrame:
    return canonical.schedule(t.schedules)


def _lines_one(t: Tables) -> DataFrame:
    return canonical.lines_one_per_game(canonical.betting_lines(t.betting_lines))


def division_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season standings with a rank inside each division."""
    t = Tables(spark, data_dir)
    return reports.division_standings(_games(t), canonical.team_dimension(t.teams))


def home_win_rate_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home win rate per league and season."""
    return reports.home_win_rate_by_season(_games(Tables(spark, data_dir)))


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time record of every pair of teams that have met."""
    return reports.head_to_head_records(_games(Tables(spark, data_dir)))


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest winning run of every team."""
    return reports.win_streaks(_games(Tables(spark, data_dir)))


def season_travel_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kilometres each team travels to its regular-season away games, per season."""
    t = Tables(spark, data_dir)
    return reports.season_travel_km(_games(t), canonical.team_dimension(t.teams))


def ats_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Against-the-spread record per team and season."""
    t = Tables(spark, data_dir)
    return reports.ats_records(_games(t), _lines_one(t))


def over_under_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overs and unders against the closing total per league and season."""
    t = Tables(spark, data_dir)
    return reports.over_under_results(_games(t), _lines_one(t))


def spread_win_rate_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home win rate per three-point spread band."""
    t = Tables(spark, data_dir)
    return reports.spread_win_rate_buckets(_games(t), _lines_one(t))


def biggest_upsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five biggest outright underdog wins per season."""
    t = Tables(spark, data_dir)
    return reports.biggest_upsets(_games(t), _lines_one(t))


def season_bounds(raw_schedules: DataFrame) -> tuple[int, int]:
    """Earliest and latest season in the schedule (one small aggregate)."""
    row = raw_schedules.agg(F.min("season").alias("lo"), F.max("season").alias("hi")).first()
    return int(row["lo"]), int(row["hi"])


def feature_summary_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of every model feature per season, to spot drift and broken inputs."""
    t = Tables(spark, data_dir)
    lo, hi = season_bounds(t.schedules)
    frame = feat.training_frame(t.schedules, t.betting_lines, t.teams, lo, hi)
    return reports.feature_summary(frame)


def league_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and scoring of every league season."""
    return reports.league_season_summary(_games(Tables(spark, data_dir)))


def orphan_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Betting lines matching no scheduled game, with a repaired id where one exists."""
    t = Tables(spark, data_dir)
    return reports.orphan_lines(t.betting_lines, t.schedules)


def quarantine_schedule(spark: SparkSession, data_dir: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write clean schedule rows unchanged and failing rows with their issues; return the issue list.

    Both outputs are written with overwrite, so re-running replaces them.
    """
    t = Tables(spark, data_dir)
    clean, quarantined, issues = reports.schedule_quality(t.schedules, t.teams)
    clean.write.mode("overwrite").parquet(clean_path)
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    return issues


def schedule_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (game, problem) pair found by the schedule checks; clean and failing rows are stored apart."""
    folder = run_dir(spark, "schedule-quality")
    return quarantine_schedule(spark, data_dir, os.path.join(folder, "clean"), os.path.join(folder, "quarantine"))


def team_power_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team's rating per season: its scoring margin, adjusted for the strength of its opponents."""
    games = canonical.regular_season(canonical.schedule(Tables(spark, data_dir).schedules))
    return ratings.team_power_ratings(canonical.played(games))
