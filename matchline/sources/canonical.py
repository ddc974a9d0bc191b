"""Canonical, typed views of the raw schedules, betting lines and team tables.

Every job goes through these so that alias resolution, lenient casts and the
missing-value rules live in one place.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from matchline.functions.aliases import (
    CONFERENCE_ALIASES,
    DIVISION_ALIASES,
    GAME_DATE_ALIASES,
    LATITUDE_ALIASES,
    LONGITUDE_ALIASES,
    SPREAD_ALIASES,
    TEAM_ALIASES,
    column_or_null,
    data_type_of,
    first_present,
)
from matchline.functions.columns import lenient_double, micros_since_epoch, to_event_time

SCHEDULE_COLUMNS = (
    "game_id",
    "season",
    "week",
    "game_type",
    "game_dt",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
    "spread_line",
)

TEAM_COLUMNS = ("team", "conference", "division", "latitude", "longitude")


def _optional(df: DataFrame, name: str, data_type: T.DataType):
    return F.col(name) if name in df.columns else F.lit(None).cast(data_type)


def schedule(raw: DataFrame, seasons: Iterable[int] | None = None) -> DataFrame:
    """Typed schedule: one row per raw row, optionally only the listed seasons.

    ``game_id`` becomes text so numeric and textual ids join alike; scores and
    lines become doubles with NaN and junk as NULL; ``game_dt`` is the first
    present date column parsed to a midnight ``timestamp_ntz`` (NULL when the
    text is not a date).  ``league``, ``total_line`` and the raw ``gameday``
    text ride along for the reports.  The season filter sits directly on the
    scan so it reaches Parquet as a pushed filter (or a partition filter).
    """
    df = raw
    if seasons is not None:
        df = df.where(F.col("season").isin(sorted(set(seasons))))
    date_col = first_present(df, GAME_DATE_ALIASES)
    if date_col is None:
        game_dt = F.lit(None).cast("timestamp_ntz")
        gameday = F.lit(None).cast("string")
    else:
        game_dt = to_event_time(F.col(date_col), data_type_of(df, date_col))
        gameday = F.col(date_col).cast("string")
    return df.select(
        F.col("game_id").cast("string").alias("game_id"),
        _optional(df, "league", T.StringType()).alias("league"),
        F.col("season").cast("int").alias("season"),
        F.col("week").cast("int").alias("week"),
        # A schedule without game types holds only games that count.
        (F.col("game_type").cast("string") if "game_type" in df.columns else F.lit("REG")).alias("game_type"),
        game_dt.alias("game_dt"),
        gameday.alias("gameday"),
        F.col("home_team").alias("home_team"),
        F.col("away_team").alias("away_team"),
        lenient_double(F.col("home_score")).alias("home_score"),
        lenient_double(F.col("away_score")).alias("away_score"),
        lenient_double(_optional(df, "spread_line", T.DoubleType())).alias("spread_line"),
        lenient_double(_optional(df, "total_line", T.DoubleType())).alias("total_line"),
    )


def has_date_column(raw: DataFrame) -> bool:
    return first_present(raw, GAME_DATE_ALIASES) is not None


def regular_season(games: DataFrame) -> DataFrame:
    """Games whose type is exactly ``REG`` (case-sensitive)."""
    return games.where(F.col("game_type") == "REG")


def played(games: DataFrame) -> DataFrame:
    """Games with both scores present (NaN already counts as missing)."""
    return games.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


def has_favorite_column(raw_lines: DataFrame) -> bool:
    """Whether the lines name a favourite; this picks the favourite rule for the whole table."""
    return {"team_favorite_id", "game_id"} <= set(raw_lines.columns)


def betting_lines(raw: DataFrame, seasons: Iterable[int] | None = None) -> DataFrame:
    """Typed betting lines, one row per raw row (repeats kept).

    ``spread_line`` is the first present spread alias, taken for the whole
    table; ``game_id`` is kept exactly as stored.  With ``seasons`` and a
    ``season`` column, only those seasons are read (a filter pushed to the
    scan); the feature frames read every line, so a game's lines are reduced
    together whatever season a line row carries.
    """
    if seasons is not None and "season" in raw.columns:
        raw = raw.where(F.col("season").isin(sorted(set(seasons))))
    spread = column_or_null(raw, SPREAD_ALIASES, T.DoubleType())
    return raw.select(
        # Lines without a game id match no game, which leaves the schedule's own spread.
        _optional(raw, "game_id", T.StringType()).cast("string").alias("game_id"),
        lenient_double(spread).alias("spread_line"),
        _optional(raw, "team_favorite_id", T.StringType()).cast("string").alias("team_favorite_id"),
        lenient_double(_optional(raw, "total_close", T.DoubleType())).alias("total_close"),
        _optional(raw, "updated_at", T.TimestampNTZType()).cast("timestamp_ntz").alias("updated_at"),
    )


def lines_one_per_game(lines: DataFrame) -> DataFrame:
    """Exactly one line per ``game_id`` (exact text), resolving repeats and corrections.

    The kept row is the latest ``updated_at``, then the smallest spread, then
    the smallest favourite, NULLs last in each.  This is a grouped aggregate of
    ``min(struct(order keys, payload))``: partial aggregation collapses repeats
    map-side, so a game with many lines cannot overload one task the way a
    window sort would.
    """
    ts = F.col("updated_at")
    order_and_payload = F.struct(
        ts.isNull().alias("k1"),
        (-micros_since_epoch(ts)).alias("k2"),
        F.col("spread_line").isNull().alias("k3"),
        F.col("spread_line").alias("k4"),
        F.col("team_favorite_id").isNull().alias("k5"),
        F.col("team_favorite_id").alias("k6"),
        F.col("total_close").alias("total_close"),
        ts.alias("updated_at"),
    )
    best = lines.where(F.col("game_id").isNotNull()).groupBy("game_id").agg(
        F.min(order_and_payload).alias("b")
    )
    return best.select(
        "game_id",
        F.col("b.k4").alias("spread_line"),
        F.col("b.k6").alias("team_favorite_id"),
        F.col("b.updated_at").alias("updated_at"),
        F.col("b.total_close").alias("total_close"),
    )


def team_rows(raw: DataFrame) -> DataFrame:
    """Canonical five-column team rows, one per raw row."""
    return raw.select(
        column_or_null(raw, TEAM_ALIASES, T.StringType()).cast("string").alias("team"),
        column_or_null(raw, CONFERENCE_ALIASES, T.StringType()).cast("string").alias("conference"),
        column_or_null(raw, DIVISION_ALIASES, T.StringType()).cast("string").alias("division"),
        lenient_double(column_or_null(raw, LATITUDE_ALIASES, T.DoubleType())).alias("latitude"),
        lenient_double(column_or_null(raw, LONGITUDE_ALIASES, T.DoubleType())).alias("longitude"),
    )


TEAM_SCHEMA = T.StructType(
    [
        T.StructField("team", T.StringType()),
        T.StructField("conference", T.StringType()),
        T.StructField("division", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)


def first_team_source(spark, loaders) -> DataFrame:
    """Canonical team rows from the first source that loads and has a row.

    ``loaders`` are callables returning a raw team DataFrame (a table read, a
    file in another format...).  A source whose path is missing or that is empty
    is skipped, and any other error is raised; with none left the result is an empty five-column table, which
    downstream gives 0 for the rivalry flags and the travel distance.  The
    emptiness probe reads at most one row per source.
    """
    for load in loaders:
        try:
            raw = load()
            if raw.limit(1).count() == 0:
                continue
        except FileNotFoundError:
            continue
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                continue
            raise
        return team_rows(raw)
    return spark.createDataFrame([], TEAM_SCHEMA)


def team_dimension(raw: DataFrame) -> DataFrame:
    """One row per team: conference, division and home coordinates.

    Exact repeats collapse; a team with different rows keeps the first by
    conference, division, latitude, longitude (ascending, NULLs last).  Text is
    kept exactly, so case and trailing spaces still matter downstream.
    """
    rows = team_rows(raw).where(F.col("team").isNotNull())
    key = F.struct(
        F.col("conference").isNull().alias("n1"),
        F.col("conference").alias("conference"),
        F.col("division").isNull().alias("n2"),
        F.col("division").alias("division"),
        F.col("latitude").isNull().alias("n3"),
        F.col("latitude").alias("latitude"),
        F.col("longitude").isNull().alias("n4"),
        F.col("longitude").alias("longitude"),
    )
    best = rows.groupBy("team").agg(F.min(key).alias("b"))
    return best.select(
        "team",
        F.col("b.conference").alias("conference"),
        F.col("b.division").alias("division"),
        F.col("b.latitude").alias("latitude"),
        F.col("b.longitude").alias("longitude"),
    )


def team_conflicts(raw: DataFrame) -> DataFrame:
    """Teams whose canonical rows disagree (exact repeats alone do not count)."""
    rows = team_rows(raw).where(F.col("team").isNotNull())
    per_team = rows.groupBy("team").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*TEAM_COLUMNS[1:])).alias("n_distinct"),
    )
    return per_team.where(F.col("n_distinct") > 1)
