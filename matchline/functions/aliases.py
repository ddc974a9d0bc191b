"""Column-name aliases of the input tables.

Feeds name the same field differently.  The first candidate present in a table
wins for the whole column (it is not a per-row coalesce).  Resolution happens
while the plan is built, from ``df.columns``; nothing is evaluated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Candidate names per canonical column, in priority order.
TEAM_ALIASES = ("team", "team_abbr", "abbr", "team_short")
CONFERENCE_ALIASES = ("team_conf", "conference", "conf")
DIVISION_ALIASES = ("team_division", "division", "div")
LATITUDE_ALIASES = ("team_lat", "lat", "latitude")
LONGITUDE_ALIASES = ("team_lng", "lon", "lng", "longitude")
SPREAD_ALIASES = ("spread_line", "spread", "spread_close", "spread_open", "spread_line_close")
GAME_DATE_ALIASES = (
    "game_date",
    "gameday",
    "game_datetime",
    "start_time",
    "start_time_utc",
    "game_time",
)


def first_present(df: DataFrame, candidates: Sequence[str]) -> str | None:
    """Name of the first candidate column present in ``df``, or None."""
    present = set(df.columns)
    return next((c for c in candidates if c in present), None)


def column_or_null(df: DataFrame, candidates: Sequence[str], data_type: T.DataType) -> Column:
    """The first present candidate, or a typed NULL literal when none is."""
    name = first_present(df, candidates)
    if name is None:
        return F.lit(None).cast(data_type)
    return F.col(name)


def data_type_of(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType
