"""Team ratings by scoring margin, adjusted for the strength of the opponents.

Within a season the ratings minimise the squared difference between each game's margin
and the difference of its two teams' ratings.  That is a sparse linear system with one
equation per team: its games times its rating, less its opponents' ratings, is its total
margin.  Conjugate gradients solve it for all seasons at once.  A step is one join of the
pairings with the current residuals and one sum per team, so the work is spread like any
other aggregate; only two numbers per season come back to steer the next step.  The joins
are shuffled: broadcasting the residuals would pass them all through the driver at every step.

Teams that no chain of games links have no common scale.  Starting from zero, the steps
never leave the space in which each linked group's ratings add up to zero, which is the
solution with the smallest ratings.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchline.operators import history

#: Length of the residual, relative to that of the margins, at which a season is solved.
TOLERANCE = 1e-11
KEY = ["season", "team"]


def pairings(played: DataFrame) -> DataFrame:
    """(season, team, opp, games, margin): both directions of every pair of teams that met."""
    log = history.team_game_log(played, keep=("season",))
    return log.groupBy("season", "team", "opp").agg(F.count(F.lit(1)).alias("games"), F.sum("margin").alias("margin"))


def _opponents_sum(pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
    """Per team the sum of its opponents' values, once per game."""
    of_opponent = values.select("season", F.col("team").alias("opp"), F.col(name).alias("_value"))
    return pairs.join(of_opponent.hint("merge"), ["season", "opp"]).groupBy(*KEY).agg(F.sum(F.col("games") * F.col("_value")).alias("_sum"))


def _per_season(values: dict[int, float]) -> Column:
    return F.create_map(*map(F.lit, chain.from_iterable(values.items())))[F.col("season")]


def team_power_ratings(played: DataFrame, max_steps: int = 500) -> DataFrame:
    """(season, team, games, avg_margin, opponent_rating, rating) of every team with a played game."""
    pairs = pairings(played).checkpoint()
    totals = pairs.groupBy(*KEY).agg(F.sum("games").alias("games"), F.sum("margin").alias("total"))
    state = totals.select(
        *KEY, "games", "total", F.lit(0.0).alias("rating"), F.col("total").alias("left"), F.lit(0.0).alias("step"), F.lit(0.0).alias("image")
    )
    alpha: dict[int, float] = {}
    beta: dict[int, float] = {}
    before: dict[int, float] = {}
    first: dict[int, float] = {}
    for _ in range(max_steps):
        # ``ahead`` is the system applied to what is left of the margins.
        opponents = _opponents_sum(pairs, state, "left")
        state = state.join(opponents.hint("merge"), KEY).withColumn("ahead", F.col("games") * F.col("left") - F.col("_sum")).drop("_sum").checkpoint()
        sums = state.groupBy("season").agg(F.sum(F.col("left") ** 2).alias("left"), F.sum(F.col("left") * F.col("ahead")).alias("ahead"))
        open_seasons = {}
        for season, left, ahead in sums.collect():
            first.setdefault(season, left)
            if left > TOLERANCE**2 * first[season] and ahead > 0:
                open_seasons[season] = left, ahead
        if not open_seasons:
            break
        for season in first:
            if season not in open_seasons:  # solved: further steps change nothing
                alpha[season] = beta[season] = 0.0
                continue
            left, ahead = open_seasons[season]
            beta[season] = left / before[season] if season in before else 0.0
            alpha[season] = left / (ahead - beta[season] * left / alpha[season] if season in before else ahead)
            before[season] = left
        a, b = _per_season(alpha), _per_season(beta)
        moved = state.select(
            *KEY, "games", "total", "rating", "left", (F.col("left") + b * F.col("step")).alias("step"), (F.col("ahead") + b * F.col("image")).alias("image")
        )
        state = moved.withColumn("rating", F.col("rating") + a * F.col("step")).withColumn("left", F.col("left") - a * F.col("image"))
    else:
        raise RuntimeError(f"ratings did not converge in {max_steps} steps")
    return state.join(_opponents_sum(pairs, state, "rating").hint("merge"), KEY).select(
        *KEY, "games", (F.col("total") / F.col("games")).alias("avg_margin"), (F.col("_sum") / F.col("games")).alias("opponent_rating"), "rating"
    )
