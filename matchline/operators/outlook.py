"""Playing out the rest of a season from the win probabilities of its coming games."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Played-out seasons per league; a chance is then within 0.011 of the true one in 99.8 % of cases.
SEASONS_PLAYED_OUT = 20_000
#: Played-out seasons of a league in one group, which holds one number per team for each.
SEASONS_AT_ONCE = 5_000

P1, P2, P3, P5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))


def _uniform(seed: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Numbers from 0 to below 1 by xxHash64 of the trials; they depend on game and trial alone, so a lost task draws the same again."""
    mixed = seed + P5 + np.uint64(4) ^ trials * P1
    mixed = (mixed << np.uint64(23) | mixed >> np.uint64(41)) * P2 + P3
    mixed = (mixed ^ mixed >> np.uint64(33)) * P2
    mixed = (mixed ^ mixed >> np.uint64(29)) * P3
    return ((mixed ^ mixed >> np.uint64(32)) >> np.uint64(11)) * 2.0**-53


def _shares(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of the seasons from ``first`` to ``last`` each team of a league finishes top, shared places as fractions."""
    rows = pa.Table.from_batches(batches)
    league, first, last = key
    trials = np.arange(first.as_py(), last.as_py() + 1, dtype=np.uint64)
    standing = np.asarray(rows.column("seed").is_null())
    teams = rows.column("home_team").filter(pa.array(standing)).to_pylist()
    row_of = {team: row for row, team in enumerate(teams)}
    wins = np.repeat(rows.column("wins").to_numpy()[standing].astype(np.int32)[:, None], len(trials), axis=1)
    coming = rows.filter(pa.array(~standing)).select(["home_team", "away_team", "seed", "p_home"])
    for home, away, seed, p_home in zip(*(c.to_pylist() for c in coming.columns)):
        home_won = _uniform(np.array([seed]).view(np.uint64), trials) < (p_home or 0.0)
        wins[row_of[home]] += home_won
        wins[row_of[away]] += ~home_won
    top = wins == wins.max(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array([league.as_py()] * len(teams), pa.string()), pa.array(teams, pa.string()), pa.array(top @ (1 / top.sum(axis=0)))], ["league", "team", "share"])


def season_outlook(games: DataFrame, trials: int = SEASONS_PLAYED_OUT) -> DataFrame:
    """(league, team, wins, games_left, expected_wins, top_chance) of every team with a game.

    ``games`` holds one season: league, game_id, both teams and scores, and ``p_home`` for the games
    without a score.  Each of ``trials`` played-out seasons draws a winner for every coming game; teams
    level at the top share the first place.  A league that has finished needs no draw and is exact.
    """
    margin = F.col("home_score") - F.col("away_score")
    side = lambda team, won, chance: F.struct(F.col(team).alias("team"), F.coalesce(won.cast("int"), F.lit(0)).alias("won"), F.when(margin.isNull(), chance).alias("chance"))
    sides = F.array(side("home_team", margin > 0, F.col("p_home")), side("away_team", margin < 0, 1 - F.col("p_home")))
    table = games.select("league", F.inline(sides)).groupBy("league", "team").agg(
        F.sum("won").alias("wins"), F.count("chance").alias("games_left"), F.coalesce(F.sum("chance"), F.lit(0.0)).alias("to_come")
    ).checkpoint()

    left = table.groupBy("league").agg(F.when(F.sum("games_left") > 0, trials).otherwise(1).alias("trials"))
    standing = table.selectExpr("league", "team AS home_team", "NULL AS away_team", "wins", "NULL AS seed", "NULL AS p_home")
    coming = games.where(margin.isNull()).selectExpr("league", "home_team", "away_team", "NULL AS wins", "xxhash64(game_id) AS seed", "p_home")
    # Every group gets the league's table and coming games, and plays out its own share of the seasons.
    lots = left.select("league", F.explode(F.sequence(F.lit(1), "trials", F.lit(SEASONS_AT_ONCE))).alias("first"), "trials")
    lots = lots.select("league", "first", F.least(F.col("first") + SEASONS_AT_ONCE - 1, "trials").alias("last"))
    played_out = standing.unionByName(coming).join(lots, "league").groupBy("league", "first", "last")
    shares = played_out.applyInArrow(_shares, "league string, team string, share double").groupBy("league", "team").agg(F.sum("share").alias("share"))
    chance = F.coalesce(F.col("share") / F.col("trials"), F.lit(0.0))
    return table.join(left, "league").join(shares, ["league", "team"], "left").select(
        "league", "team", "wins", "games_left", (F.col("wins") + F.col("to_come")).alias("expected_wins"), chance.alias("top_chance")
    )
