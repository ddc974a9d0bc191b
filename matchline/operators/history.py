"""Per-team history: the game log, season totals, priors, form and rest.

A game is two sides.  Unpivoting it into a home row and an away row (one scan,
``inline`` of a two-element array) turns every per-team question into a
partitioned window or a grouped aggregate over that log.

Window frames always exclude the current game, which is what keeps a game's
own result out of its features.  Order inside a team is event time ascending
with NULL times last, then ``game_id`` byte order, so ties (two games on one
day) resolve the same way on every run and every partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchline.functions.columns import synthetic_game_time, whole_days_between

FORM_WINDOW = 3
FIRST_GAME_REST_DAYS = 14


def label(games: DataFrame) -> DataFrame:
    """Add ``home_win``: 1 when both scores are present and home scored more, else 0."""
    won = F.col("home_score").isNotNull() & F.col("away_score").isNotNull() & (
        F.col("home_score") > F.col("away_score")
    )
    return games.withColumn("home_win", F.when(won, 1).otherwise(0))


def with_event_time(games: DataFrame, date_column_present: bool = True) -> DataFrame:
    """Keep parsed dates, or fall back to a synthetic week-based time.

    The fallback applies only when no game of the frame has a usable date.
    That is one existence probe (``limit(1)``), which stops at the first dated
    game instead of scanning the table.
    """
    if date_column_present:
        any_dated = games.where(F.col("game_dt").isNotNull()).limit(1).count() > 0
        if any_dated:
            return games
    return games.withColumn("game_dt", synthetic_game_time(F.col("season"), F.col("week")))


def team_game_log(games: DataFrame, keep: Sequence[str] = ("season", "week", "game_dt")) -> DataFrame:
    """Two rows per game, one per side, with points for/against, win and margin.

    ``win`` is 1 only when both points are present and ``points_for`` is larger;
    ``margin`` counts a missing side as 0, so an unplayed game is a 0-margin
    non-win that still occupies a history slot.
    """
    home = F.struct(
        F.lit("home").alias("side"),
        F.col("home_team").alias("team"),
        F.col("away_team").alias("opp"),
        F.col("home_score").alias("points_for"),
        F.col("away_score").alias("points_against"),
    )
    away = F.struct(
        F.lit("away").alias("side"),
        F.col("away_team").alias("team"),
        F.col("home_team").alias("opp"),
        F.col("away_score").alias("points_for"),
        F.col("home_score").alias("points_against"),
    )
    keep = [c for c in keep if c in games.columns]
    log = games.select("game_id", *keep, F.inline(F.array(home, away)))
    pf, pa = F.col("points_for"), F.col("points_against")
    won = pf.isNotNull() & pa.isNotNull() & (pf > pa)
    return log.withColumn("win", F.when(won, 1).otherwise(0)).withColumn(
        "margin", F.coalesce(pf, F.lit(0.0)) - F.coalesce(pa, F.lit(0.0))
    )


def team_season_totals(log: DataFrame) -> DataFrame:
    """Games (played or not), wins and points per team and season.

    Partial aggregation on the map side keeps the shuffle at one row per
    (season, team, partition) however skewed the teams are.
    """
    return (
        log.where(F.col("team").isNotNull() & F.col("season").isNotNull())
        .groupBy("season", "team")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.sum("win").cast("bigint").alias("wins"),
            F.coalesce(F.sum("points_for"), F.lit(0.0)).alias("pf"),
            F.coalesce(F.sum("points_against"), F.lit(0.0)).alias("pa"),
        )
    )


def lookback_seasons(years: Iterable[int]) -> list[int]:
    """The requested seasons plus the one before the earliest."""
    ys = sorted(set(int(y) for y in years))
    if not ys:
        return []
    return sorted(set(ys) | {ys[0] - 1})


def prior_season_strength(regular_games: DataFrame, years: Iterable[int]) -> DataFrame:
    """Previous-season win share and points per game, filed under season + 1.

    ``regular_games`` are typed regular-season games; only the look-back set of
    seasons is read.  A team absent from season S has no row for S + 1, and an
    older season is never used instead.
    """
    seasons = lookback_seasons(years)
    log = team_game_log(regular_games.where(F.col("season").isin(seasons)), keep=("season",))
    totals = team_season_totals(log)
    return totals.select(
        (F.col("season") + 1).alias("season"),
        "team",
        (F.col("wins") / F.col("games")).alias("prev_win_pct"),
        ((F.col("pf") - F.col("pa")) / F.col("games")).alias("prev_pdpg"),
    )


def _team_order(by_season: bool):
    parts = ["team", "season"] if by_season else ["team"]
    return Window.partitionBy(*parts).orderBy(F.asc_nulls_last("game_dt"), F.asc("game_id"))


def recent_form_columns(by_season: bool = False, window: int = FORM_WINDOW) -> list[Column]:
    """Mean win and margin over the team's previous ``window`` sides (0.0 when none).

    Single-window form, partitioned by team (or team-season).  ``side_history``
    computes the same values with team history split into yearly chunks.
    """
    trailing = _team_order(by_season).rowsBetween(-window, -1)
    return [
        F.coalesce(F.avg("win").over(trailing), F.lit(0.0)).alias(f"recent_win_pct_{window}"),
        F.coalesce(F.avg("margin").over(trailing), F.lit(0.0)).alias(f"recent_pdpg_{window}"),
    ]


def rest_days_column(by_season: bool = False, default: int = FIRST_GAME_REST_DAYS) -> Column:
    """Whole days since the team's previous side; ``default`` when there is none.

    The default applies before the floor at 0 (``greatest(NULL, 0)`` would be 0).
    """
    prev = F.lag("game_dt").over(_team_order(by_season))
    return _rest_from(prev, default)


def _rest_from(prev: Column, default: int) -> Column:
    days = F.coalesce(whole_days_between(prev, F.col("game_dt")), F.lit(default))
    return F.greatest(days, F.lit(0)).cast("double").alias("days_rest")


# Chunk of a side inside its team's history: the calendar year of its event
# time, undated sides last.  Chunks are monotone in the side order.
_UNDATED_CHUNK = 9999


def side_history(
    log: DataFrame,
    by_season: bool = False,
    window: int = FORM_WINDOW,
    default: int = FIRST_GAME_REST_DAYS,
) -> DataFrame:
    """Form and rest of every side, with a team's history split into chunks.

    A team's sides are partitioned by (team, chunk) - the season for
    season-scoped history, the calendar year of the game otherwise - so one
    team with a long history never lands in a single task.  Within a chunk, a
    trailing window gives the partial sums.  The first ``window`` sides of a
    chunk also need the sides just before it.  Those are the last ``window``
    sides of the team's previous ``window`` chunks, since each chunk holds at
    least one side.  They come from a small table of chunk tails (``window``
    rows per team-chunk), looked up with one join that keeps the log's
    partitioning.  The result equals a single window over the whole team.
    """
    chunk = F.col("season") if by_season else F.coalesce(F.year("game_dt"), F.lit(_UNDATED_CHUNK))
    x = log.select("game_id", "side", "team", "season", "game_dt", "win", "margin", chunk.alias("_chunk"))
    w = Window.partitionBy("team", "_chunk").orderBy(F.asc_nulls_last("game_dt"), F.asc("game_id"))
    w_desc = Window.partitionBy("team", "_chunk").orderBy(F.desc_nulls_first("game_dt"), F.desc("game_id"))
    trailing = w.rowsBetween(-window, -1)
    x = x.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.row_number().over(w_desc).alias("_rd"),
        F.sum("win").over(trailing).alias("_sw"),
        F.sum("margin").over(trailing).alias("_sm"),
        F.count("win").over(trailing).alias("_n"),
        F.lag("game_dt").over(w).alias("_prev"),
    )
    if by_season:
        hk = F.lit(0)
        halo_win = halo_margin = F.lit(0.0)
        prev = F.col("_prev")
    else:
        # Order key of a side (undated last, then time, then id); sorted descending = newest first.
        key = F.struct(
            F.col("game_dt").isNull().alias("undated"), F.col("game_dt").alias("t"), F.col("game_id").alias("g")
        )
        tails = (
            x.where(F.col("_rd") <= window)
            .groupBy("team", "_chunk")
            .agg(F.collect_list(F.struct(key.alias("k"), "game_dt", "win", "margin")).alias("_tail"))
        )
        before = Window.partitionBy("team").orderBy("_chunk").rowsBetween(-window, -1)
        halo = tails.select(
            "team",
            "_chunk",
            F.slice(
                F.sort_array(F.flatten(F.collect_list("_tail").over(before)), asc=False), 1, window
            ).alias("_halo"),
        )
        x = x.join(halo, ["team", "_chunk"], "left")
        hk = F.when(F.col("_rn") <= window, F.least(F.lit(window + 1) - F.col("_rn"), F.size("_halo")))
        hk = F.coalesce(F.when(F.col("_halo").isNotNull(), hk), F.lit(0))
        taken = F.slice(F.col("_halo"), 1, hk)
        halo_win = F.coalesce(F.aggregate(taken, F.lit(0.0), lambda a, s: a + s["win"]), F.lit(0.0))
        halo_margin = F.coalesce(F.aggregate(taken, F.lit(0.0), lambda a, s: a + s["margin"]), F.lit(0.0))
        prev = F.when(F.col("_rn") == 1, F.get(F.col("_halo"), 0)["game_dt"]).otherwise(F.col("_prev"))
    n = F.col("_n") + hk
    return x.select(
        "game_id",
        "side",
        "team",
        "season",
        F.when(n > 0, (F.coalesce(F.col("_sw"), F.lit(0)) + halo_win) / n)
        .otherwise(F.lit(0.0))
        .alias(f"recent_win_pct_{window}"),
        F.when(n > 0, (F.coalesce(F.col("_sm"), F.lit(0.0)) + halo_margin) / n)
        .otherwise(F.lit(0.0))
        .alias(f"recent_pdpg_{window}"),
        _rest_from(prev, default),
    )


def form_of_played(log: DataFrame, window: int = FORM_WINDOW) -> DataFrame:
    """(game_id, side, form) where form covers the team's last ``window`` played games before each side.

    Games without a result take no place in the window, but have a form themselves.  Each side gets
    the number of played games before it, counted per calendar year and added up over the years.  A
    played game then counts for the sides that have it among their last ``window``.
    """
    played = (F.col("points_for").isNotNull() & F.col("points_against").isNotNull()).cast("int")
    x = log.select("game_id", "side", "team", "win", "margin", "game_dt", played.alias("_played"), F.coalesce(F.year("game_dt"), F.lit(_UNDATED_CHUNK)).alias("_chunk"))
    years = x.groupBy("team", "_chunk").agg(F.sum("_played").alias("_n"))
    years = years.select("team", "_chunk", (F.sum("_n").over(Window.partitionBy("team").orderBy("_chunk")) - F.col("_n")).alias("_earlier"))
    inside = F.sum("_played").over(Window.partitionBy("team", "_chunk").orderBy(F.asc_nulls_last("game_dt"), F.asc("game_id"))) - F.col("_played")
    x = x.withColumn("_inside", inside).join(years, ["team", "_chunk"]).withColumn("_before", F.col("_earlier") + F.col("_inside"))
    counts_for = F.explode(F.sequence(F.col("_before") + 1, F.col("_before") + window))
    form = x.where("_played = 1").select("team", "win", "margin", counts_for.alias("_before")).groupBy("team", "_before").agg(
        F.avg("win").alias(f"recent_win_pct_{window}"), F.avg("margin").alias(f"recent_pdpg_{window}")
    )
    return x.select("game_id", "side", "team", "_before").join(form, ["team", "_before"], "left").drop("team", "_before").fillna(0.0)
