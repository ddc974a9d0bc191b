"""Defaults shared by the jobs and a small accessor for a data folder's tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matchline.sources.canonical import first_team_source
from matchline.sources.tables import read_table

# Seasons the model trains on by default, the holdout size, and the week scored by default.
DEFAULT_START = 2010
DEFAULT_END = 2024
DEFAULT_VAL_YEARS = 2
DEFAULT_PREDICT_SEASON = 2025
DEFAULT_PREDICT_WEEK = 1


@dataclass(frozen=True)
class Tables:
    """Handles on the input tables of one data folder.

    Reads are lazy; only the team property probes its sources for a first row.
    """

    spark: SparkSession
    data_dir: str
    # Team tables to try in order; the first that loads and has a row is used.
    team_sources: tuple[str, ...] = ("teams",)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def schedules(self) -> DataFrame:
        return self.read("schedules")

    @property
    def betting_lines(self) -> DataFrame:
        return self.read("betting_lines")

    @property
    def teams(self) -> DataFrame:
        """Canonical team rows from the first usable team source (empty if there is none)."""
        return first_team_source(self.spark, [lambda n=n: self.read(n) for n in self.team_sources])

    @property
    def sportsbooks(self) -> DataFrame:
        return self.read("sportsbooks")

    @property
    def line_quotes(self) -> DataFrame:
        return self.read("line_quotes")

    @property
    def schedule_updates(self) -> DataFrame:
        return self.read("schedule_updates")
