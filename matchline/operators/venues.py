"""The home venue of each team in a given season.

Relocated teams have several rows in the team table, each valid from a first season on.
The rows of a team are reduced to one before the join: a small sorted array of its
venues.  The venue in force is then picked from it per game, so a game never meets more
than one row per side, whatever the table repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchline.functions.aliases import LATITUDE_ALIASES, LONGITUDE_ALIASES, TEAM_ALIASES, column_or_null
from matchline.functions.columns import haversine_km, lenient_double

#: Stands for a first season that is not known: earlier than any.
BEFORE_ALL = -(10**9)


def venues_by_team(raw: DataFrame) -> DataFrame:
    """(team, venues, first): every different venue of a team, newest first, and its earliest one.

    Venues of one season are ordered by latitude, then longitude, missing ones last.
    """
    latitude = lenient_double(column_or_null(raw, LATITUDE_ALIASES, T.DoubleType()))
    longitude = lenient_double(column_or_null(raw, LONGITUDE_ALIASES, T.DoubleType()))
    since = F.coalesce(column_or_null(raw, ("first_season",), T.IntegerType()).cast("int"), F.lit(BEFORE_ALL))
    place = [latitude.isNull().alias("a"), latitude.alias("latitude"), longitude.isNull().alias("b"), longitude.alias("longitude")]
    team = column_or_null(raw, TEAM_ALIASES, T.StringType()).cast("string")
    rows = raw.select(team.alias("team"), F.struct((-since).alias("age"), *place).alias("venue"), F.struct(since.alias("since"), *place).alias("first"))
    return rows.where(F.col("team").isNotNull()).groupBy("team").agg(
        F.sort_array(F.collect_set("venue")).alias("venues"), F.min("first").alias("first")
    )


def _in_force(season: Column, name: str) -> Column:
    """A coordinate of the newest venue that is not newer than the season, else of the earliest one."""
    begun = F.filter("venues", lambda venue: -venue["age"] <= season)
    return F.when(F.size(begun) > 0, F.get(begun, F.lit(0))[name]).otherwise(F.col("first")[name])


def venue_in_force(games: DataFrame, raw_teams: DataFrame) -> DataFrame:
    """Both sides' home coordinates in the season of each game, and the journey between them in km.

    Coordinates are those of one row, missing ones included; the distance is then 0.
    """
    teams = venues_by_team(raw_teams)
    for side in ("home", "away"):
        places = [_in_force(F.col("season"), c).alias(f"{side}_{c}") for c in ("latitude", "longitude")]
        games = games.join(teams.withColumnRenamed("team", f"{side}_team"), f"{side}_team", "left").select(*games.columns, *places)
    distance = haversine_km(*(F.col(f"{side}_{c}") for side in ("away", "home") for c in ("latitude", "longitude")))
    return games.select(
        "game_id", "season", "home_latitude", "home_longitude", "away_latitude", "away_longitude", distance.alias("away_travel_km")
    )
