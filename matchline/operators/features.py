"""Point-in-time features per game and the training / inference frames.

Plan shape (the same for training and for one week of inference):

1. typed regular-season games of the requested seasons (pushed-down scan);
2. the team game log (two rows per game, no shuffle);
3. form and rest: one exchange by (team, year) - (team, season) for
   season-scoped history - with a small tails lookup for the sides just
   before each chunk (see ``history.side_history``);
4. per-side lookups - previous-season strength on (season, team) and the team
   dimension on team.  Both are small per team; adaptive execution turns them
   into broadcast joins when their runtime size is under the threshold and
   keeps sort-merge joins otherwise;
5. fold the two sides back into one row per game with a ``groupBy(game_id)``;
6. join the games, the folded sides and one line per game - all three hash
   partitioned on ``game_id``, so the joins need no further exchange.

Every join is a left join onto a side that is unique in its key, so the frame
always has exactly one row per game.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchline.functions.columns import haversine_km
from matchline.operators import history
from matchline.sources import canonical

FEATURES = (
    "spread_line",
    "home_favorite",
    "home_prev_win_pct",
    "home_prev_pdpg",
    "away_prev_win_pct",
    "away_prev_pdpg",
    "home_recent_win_pct_3",
    "home_recent_pdpg_3",
    "away_recent_win_pct_3",
    "away_recent_pdpg_3",
    "home_days_rest",
    "away_days_rest",
    "rest_diff",
    "divisional_game",
    "conference_game",
    "away_travel_km",
)

CONTEXT_FEATURES = FEATURES[6:]

KEYS = ("season", "week", "game_id", "home_team", "away_team")

SIDE_VALUES = (
    "recent_win_pct_3",
    "recent_pdpg_3",
    "days_rest",
    "prev_win_pct",
    "prev_pdpg",
    "conference",
    "division",
    "latitude",
    "longitude",
)


def fold_sides(sides: DataFrame, values: Iterable[str]) -> DataFrame:
    """One row per game with ``home_<v>`` and ``away_<v>`` for each side value."""
    aggs = []
    for side in ("home", "away"):
        for v in values:
            aggs.append(F.max(F.when(F.col("side") == side, F.col(v))).alias(f"{side}_{v}"))
    return sides.groupBy("game_id").agg(*aggs)


def side_features(
    games: DataFrame,
    teams: DataFrame,
    priors: DataFrame | None,
    by_season: bool,
    form_of_played: bool = False,
    only: DataFrame | None = None,
) -> DataFrame:
    """Every per-side input of the model, folded to one row per game.

    ``games`` must already carry ``game_dt`` (see ``history.with_event_time``).
    With ``form_of_played`` games without a result take no place in the form.
    ``only`` holds the ids of the games wanted, if not all are; the others count as history.
    """
    log = history.team_game_log(games, keep=("season", "game_dt"))
    sides = history.side_history(log, by_season=by_season)
    if form_of_played:
        form = history.form_of_played(log)
        sides = sides.drop(*set(form.columns) - {"game_id", "side"}).join(form, ["game_id", "side"])
    if only is not None:
        sides = sides.join(only, "game_id", "left_semi")
    if priors is not None:
        sides = sides.join(priors, ["season", "team"], "left")
    else:
        sides = sides.withColumn("prev_win_pct", F.lit(None).cast("double")).withColumn(
            "prev_pdpg", F.lit(None).cast("double")
        )
    sides = sides.join(teams, "team", "left")
    return fold_sides(sides, SIDE_VALUES)


def _same_non_null(a: Column, b: Column) -> Column:
    return F.when(a.isNotNull() & b.isNotNull() & (a == b), 1).otherwise(0)


def context_columns() -> list[Column]:
    """The ten non-betting features from a folded side frame."""
    zero = F.lit(0.0)
    home_rest = F.coalesce(F.col("home_days_rest"), zero)
    away_rest = F.coalesce(F.col("away_days_rest"), zero)
    return [
        F.coalesce(F.col("home_recent_win_pct_3"), zero).alias("home_recent_win_pct_3"),
        F.coalesce(F.col("home_recent_pdpg_3"), zero).alias("home_recent_pdpg_3"),
        F.coalesce(F.col("away_recent_win_pct_3"), zero).alias("away_recent_win_pct_3"),
        F.coalesce(F.col("away_recent_pdpg_3"), zero).alias("away_recent_pdpg_3"),
        home_rest.alias("home_days_rest"),
        away_rest.alias("away_days_rest"),
        (home_rest - away_rest).alias("rest_diff"),
        _same_non_null(F.col("home_division"), F.col("away_division")).cast("double").alias(
            "divisional_game"
        ),
        _same_non_null(F.col("home_conference"), F.col("away_conference")).cast("double").alias(
            "conference_game"
        ),
        haversine_km(
            F.col("away_latitude"),
            F.col("away_longitude"),
            F.col("home_latitude"),
            F.col("home_longitude"),
        ).alias("away_travel_km"),
    ]


def rivalry_flags(games: DataFrame, teams: DataFrame) -> DataFrame:
    """``divisional_game`` / ``conference_game`` from the team dimension (exact text)."""
    dims = teams.select("team", "conference", "division")
    h = dims.select(
        F.col("team").alias("home_team"),
        F.col("conference").alias("home_conference"),
        F.col("division").alias("home_division"),
    )
    a = dims.select(
        F.col("team").alias("away_team"),
        F.col("conference").alias("away_conference"),
        F.col("division").alias("away_division"),
    )
    g = games.select("game_id", "home_team", "away_team").join(h, "home_team", "left").join(
        a, "away_team", "left"
    )
    return g.select(
        "game_id",
        _same_non_null(F.col("home_division"), F.col("away_division")).alias("divisional_game"),
        _same_non_null(F.col("home_conference"), F.col("away_conference")).alias("conference_game"),
    )


def travel_distance(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Great-circle km from the away team's home to the home team's (0 if unknown)."""
    coords = teams.select("team", "latitude", "longitude")
    h = coords.select(
        F.col("team").alias("home_team"),
        F.col("latitude").alias("home_latitude"),
        F.col("longitude").alias("home_longitude"),
    )
    a = coords.select(
        F.col("team").alias("away_team"),
        F.col("latitude").alias("away_latitude"),
        F.col("longitude").alias("away_longitude"),
    )
    g = games.select("game_id", "home_team", "away_team").join(h, "home_team", "left").join(
        a, "away_team", "left"
    )
    return g.select(
        "game_id",
        haversine_km(
            F.col("away_latitude"),
            F.col("away_longitude"),
            F.col("home_latitude"),
            F.col("home_longitude"),
        ).alias("away_travel_km"),
    )


def attach_lines(games: DataFrame, lines_one: DataFrame) -> DataFrame:
    """Spread and favourite per game: the line's spread, else the schedule's, else 0.0.

    ``lines_one`` must have one row per ``game_id``; lines matching no game
    drop out of the left join.
    """
    ln = lines_one.select(
        "game_id",
        F.col("spread_line").alias("_line_spread"),
        F.col("team_favorite_id"),
        F.col("total_close").alias("_line_total"),
    )
    return games.join(ln, "game_id", "left").withColumn(
        "spread_line",
        F.coalesce(F.col("_line_spread"), F.col("spread_line"), F.lit(0.0)),
    )


def home_favorite_column(use_favorite_id: bool) -> Column:
    """Favourite rule, chosen for the whole table.

    With a favourite column: the named favourite equals ``home_team`` exactly
    (NULL or no line gives 0).  Without one: ``spread_line < 0``.
    """
    if use_favorite_id:
        cond = F.col("team_favorite_id").isNotNull() & (F.col("team_favorite_id") == F.col("home_team"))
    else:
        cond = F.col("spread_line") < 0
    return F.when(cond, 1).otherwise(0)


def _assemble(
    games: DataFrame,
    lines_one: DataFrame,
    use_favorite_id: bool,
    folded: DataFrame,
    with_label: bool,
) -> DataFrame:
    g = attach_lines(games, lines_one).withColumn("home_favorite", home_favorite_column(use_favorite_id))
    g = g.join(folded, "game_id", "left")
    zero = F.lit(0.0)
    feature_cols = [
        F.col("spread_line").cast("double").alias("spread_line"),
        F.col("home_favorite").cast("double").alias("home_favorite"),
        F.coalesce(F.col("home_prev_win_pct"), zero).alias("home_prev_win_pct"),
        F.coalesce(F.col("home_prev_pdpg"), zero).alias("home_prev_pdpg"),
        F.coalesce(F.col("away_prev_win_pct"), zero).alias("away_prev_win_pct"),
        F.coalesce(F.col("away_prev_pdpg"), zero).alias("away_prev_pdpg"),
        *context_columns(),
    ]
    label_cols = ["home_win"] if with_label else []
    return g.select(*KEYS, *label_cols, *feature_cols)


def training_frame(
    raw_schedules: DataFrame,
    raw_lines: DataFrame,
    raw_teams: DataFrame,
    start: int,
    end: int,
    scope: str = "all",
    played_only: bool = False,
    only: DataFrame | None = None,
) -> DataFrame:
    """Keys, label and the sixteen features for every regular-season game of start..end.

    History for form and rest runs across the loaded seasons; previous-season
    strength comes from start - 1 .. end.  ``scope="season"`` starts form and rest
    anew each season, as the weekly frame does.  With ``played_only`` games without
    a result are left out; otherwise they count as home losses.  With ``only``, a table of
    game ids, the frame has just these games, with their full history.
    """
    if scope not in ("all", "season"):
        raise ValueError(f"scope must be all or season, not {scope}")
    years = list(range(int(start), int(end) + 1))
    reg = canonical.regular_season(canonical.schedule(raw_schedules, history.lookback_seasons(years)))
    if played_only:
        reg = canonical.played(reg)
    games = history.with_event_time(
        reg.where(F.col("season").between(int(start), int(end))),
        canonical.has_date_column(raw_schedules),
    )
    games = history.label(games)
    priors = history.prior_season_strength(reg, years)
    teams = canonical.team_dimension(raw_teams)
    folded = side_features(games, teams, priors, by_season=scope == "season", only=only)
    if only is not None:
        games = games.join(only, "game_id", "left_semi")
    lines_one = canonical.lines_one_per_game(canonical.betting_lines(raw_lines))
    return _assemble(games, lines_one, canonical.has_favorite_column(raw_lines), folded, True)


def shared_history_frame(
    raw_schedules: DataFrame, raw_lines: DataFrame, raw_teams: DataFrame, start: int, end: int
) -> DataFrame:
    """The training frame's columns for played and coming games alike, from one history of results.

    Form and previous-season strength know played games only; rest counts from the last game, played
    or not.  A coming game thus has the features that it would have had as a training row.
    """
    years = list(range(int(start), int(end) + 1))
    reg = canonical.regular_season(canonical.schedule(raw_schedules, history.lookback_seasons(years)))
    games = reg.where(F.col("season").between(int(start), int(end)))
    games = history.label(history.with_event_time(games, canonical.has_date_column(raw_schedules)))
    priors = history.prior_season_strength(canonical.played(reg), years)
    folded = side_features(games, canonical.team_dimension(raw_teams), priors, by_season=False, form_of_played=True)
    lines_one = canonical.lines_one_per_game(canonical.betting_lines(raw_lines))
    return _assemble(games, lines_one, canonical.has_favorite_column(raw_lines), folded, True)


def inference_frame(
    raw_schedules: DataFrame,
    raw_lines: DataFrame,
    raw_teams: DataFrame,
    season: int,
    week: int | None,
) -> DataFrame:
    """The sixteen features for one week, history from that season's regular games only.

    The week is selected after the season-wide windows, so later weeks never
    change earlier games and a season opener has form 0 and rest 14.  With
    ``week=None`` every game of the season is returned.
    """
    season = int(season)
    reg = canonical.regular_season(canonical.schedule(raw_schedules, [season - 1, season]))
    games = history.with_event_time(
        reg.where(F.col("season") == season), canonical.has_date_column(raw_schedules)
    )
    priors = history.prior_season_strength(reg, [season])
    teams = canonical.team_dimension(raw_teams)
    folded = side_features(games, teams, priors, by_season=True)
    target = games if week is None else games.where(F.col("week") == int(week))
    lines = canonical.betting_lines(raw_lines).join(target.select("game_id"), "game_id", "left_semi")
    lines_one = canonical.lines_one_per_game(lines)
    return _assemble(target, lines_one, canonical.has_favorite_column(raw_lines), folded, False)


def conform(df: DataFrame, with_label: bool = True) -> DataFrame:
    """Project keys, label and the sixteen features in model order.

    Absent features become 0.0, present ones are cast to double with NULLs as
    0.0 - the guarantee the model relies on.
    """
    cols = [c for c in KEYS if c in df.columns]
    if with_label and "home_win" in df.columns:
        cols.append("home_win")
    feats = []
    for f in FEATURES:
        if f in df.columns:
            feats.append(F.coalesce(F.col(f).try_cast("double"), F.lit(0.0)).alias(f))
        else:
            feats.append(F.lit(0.0).alias(f))
    return df.select(*cols, *feats)
