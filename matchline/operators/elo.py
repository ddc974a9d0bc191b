"""Elo ratings of both sides just before each game.

A rating depends on every earlier game of all teams that a chain of games links, so such
a group's games can only be replayed one after the other.  Groups are independent of each
other: each is replayed by one task, which reads its games in order and keeps one number
per team, however many games there are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START_RATING = 1500.0
STEP = 20.0
SCALE = 400.0


def linked_teams(games: DataFrame) -> DataFrame:
    """(team, group): teams that a chain of games links share a group, named after its first team.

    Names travel one game further per step, so the steps are as many as the longest chain.
    """
    sides = F.array(F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opp")),
                    F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opp")))
    pairs = games.select(F.inline(sides)).distinct().checkpoint()
    groups = pairs.groupBy("team").agg(F.min(F.least("team", "opp")).alias("group")).checkpoint()
    while True:
        reached = pairs.join(groups.withColumnRenamed("team", "opp"), "opp").groupBy("team").agg(F.min("group").alias("reached"))
        step = groups.join(reached, "team").select("team", F.least("group", "reached").alias("group"), (F.col("reached") < F.col("group")).alias("moved")).checkpoint()
        groups = step.drop("moved")
        if step.where("moved").isEmpty():
            return groups


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ratings before each game; the rows come group by group, each in the order of play."""
    ratings, current = defaultdict(lambda: START_RATING), None
    for batch in batches:
        before = []
        for group, home, away, result in zip(*(batch.column(c).to_pylist() for c in ("group", "home_team", "away_team", "result"))):
            if group != current:
                ratings.clear()
                current = group
            before.append((ratings[home], ratings[away]))
            if result is not None:
                expected = 1.0 / (1.0 + 10.0 ** ((ratings[away] - ratings[home]) / SCALE))
                ratings[home] += STEP * (result - expected)
                ratings[away] -= STEP * (result - expected)
        homes, aways = zip(*before) if before else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("game_id"), pa.array(homes, pa.float64()), pa.array(aways, pa.float64())], ["game_id", "home_elo", "away_elo"]
        )


def pre_game_ratings(games: DataFrame) -> DataFrame:
    """(game_id, home_elo, away_elo) of every game, played or not, in the order of season, week and game id."""
    margin = F.col("home_score") - F.col("away_score")
    result = F.when(margin > 0, 1.0).when(margin < 0, 0.0).when(margin == 0, 0.5)
    groups = linked_teams(games).withColumnRenamed("team", "home_team")
    rows = games.join(groups, "home_team").select("group", "season", "week", "game_id", "home_team", "away_team", result.alias("result"))
    in_order = rows.repartition("group").sortWithinPartitions("group", "season", "week", "game_id")
    return in_order.mapInArrow(_replay, "game_id string, home_elo double, away_elo double")
