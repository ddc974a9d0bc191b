"""Game-level jobs: scans, labels, history and the feature frames.

Each function takes a session and a data folder and returns a lazy DataFrame;
nothing is collected.  Parameters default to the model's standard run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchline.operators import features, history, venues
from matchline.plans.context import DEFAULT_END, DEFAULT_START, Tables
from matchline.sources import canonical


def _years(start: int, end: int) -> list[int]:
    return list(range(int(start), int(end) + 1))


def schedule_scan(spark: SparkSession, data_dir: str, seasons=range(2009, 2025)) -> DataFrame:
    """Typed schedule for the listed seasons, all game types."""
    games = canonical.schedule(Tables(spark, data_dir).schedules, seasons)
    return games.select(*canonical.SCHEDULE_COLUMNS)


def regular_season_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season rows of the schedule, columns copied unchanged."""
    raw = Tables(spark, data_dir).schedules
    return raw.where(F.col("game_type") == "REG").select(
        "game_id", "season", "week", "home_team", "away_team", "home_score", "away_score"
    )


def week_slice(spark: SparkSession, data_dir: str, season: int = 2025, week: int = 10) -> DataFrame:
    """The regular-season games one weekly run scores."""
    raw = Tables(spark, data_dir).schedules
    return raw.where(
        (F.col("season") == season) & (F.col("week") == week) & (F.col("game_type") == "REG")
    ).select("game_id", "season", "week", "home_team", "away_team", "gameday")


def game_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``home_win`` for every regular-season game (ties and unplayed games are 0)."""
    reg = canonical.regular_season(canonical.schedule(Tables(spark, data_dir).schedules))
    return history.label(reg).select("game_id", "season", "home_win")


def event_times(raw_schedules: DataFrame) -> DataFrame:
    """Event time of every game, with the synthetic fallback when no date is usable."""
    games = canonical.schedule(raw_schedules)
    games = history.with_event_time(games, canonical.has_date_column(raw_schedules))
    return games.select("game_id", "game_dt")


def game_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of every game from its date column."""
    return event_times(Tables(spark, data_dir).schedules)


def team_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per regular-season game, one per side."""
    reg = canonical.regular_season(canonical.schedule(Tables(spark, data_dir).schedules))
    log = history.team_game_log(reg, keep=("season", "week"))
    return log.select(
        "game_id", "season", "week", "side", "team", "opp",
        "points_for", "points_against", "win", "margin",
    )


def team_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season games, wins and points per team and season."""
    reg = canonical.regular_season(canonical.schedule(Tables(spark, data_dir).schedules))
    return history.team_season_totals(history.team_game_log(reg, keep=("season",)))


def prior_season_strength(
    spark: SparkSession, data_dir: str, start: int = DEFAULT_START, end: int = DEFAULT_END
) -> DataFrame:
    """Previous-season strength per team, filed under the following season."""
    years = _years(start, end)
    reg = canonical.regular_season(
        canonical.schedule(Tables(spark, data_dir).schedules, history.lookback_seasons(years))
    )
    return history.prior_season_strength(reg, years)


def prior_season_join(
    spark: SparkSession, data_dir: str, start: int = DEFAULT_START, end: int = DEFAULT_END
) -> DataFrame:
    """Both sides' previous-season strength on every regular-season game."""
    years = _years(start, end)
    reg = canonical.regular_season(
        canonical.schedule(Tables(spark, data_dir).schedules, history.lookback_seasons(years))
    )
    priors = history.prior_season_strength(reg, years)
    games = reg.where(F.col("season").between(int(start), int(end)))
    hp = priors.select(
        "season",
        F.col("team").alias("home_team"),
        F.col("prev_win_pct").alias("home_prev_win_pct"),
        F.col("prev_pdpg").alias("home_prev_pdpg"),
    )
    ap = priors.select(
        "season",
        F.col("team").alias("away_team"),
        F.col("prev_win_pct").alias("away_prev_win_pct"),
        F.col("prev_pdpg").alias("away_prev_pdpg"),
    )
    joined = games.join(hp, ["season", "home_team"], "left").join(ap, ["season", "away_team"], "left")
    zero = F.lit(0.0)
    return joined.select(
        "game_id",
        "season",
        *[
            F.coalesce(F.col(c), zero).alias(c)
            for c in ("home_prev_win_pct", "home_prev_pdpg", "away_prev_win_pct", "away_prev_pdpg")
        ],
    )


def _regular_with_time(raw: DataFrame, start: int, end: int) -> DataFrame:
    reg = canonical.regular_season(canonical.schedule(raw, _years(start, end)))
    return history.with_event_time(reg, canonical.has_date_column(raw))


def recent_form(
    spark: SparkSession, data_dir: str, start: int = DEFAULT_START, end: int = DEFAULT_END
) -> DataFrame:
    """Form over each team's previous three sides, history across seasons."""
    games = _regular_with_time(Tables(spark, data_dir).schedules, start, end)
    log = history.team_game_log(games, keep=("season", "game_dt"))
    return history.side_history(log, by_season=False).select(
        "game_id", "side", "team", "recent_win_pct_3", "recent_pdpg_3"
    )


def recent_form_by_season(
    spark: SparkSession, data_dir: str, start: int = DEFAULT_START, end: int = 2025
) -> DataFrame:
    """Form over each team's previous three sides of the same season."""
    games = _regular_with_time(Tables(spark, data_dir).schedules, start, end)
    log = history.team_game_log(games, keep=("season", "game_dt"))
    return history.side_history(log, by_season=True).select(
        "game_id", "side", "team", "season", "recent_win_pct_3", "recent_pdpg_3"
    )


def rest_days(
    spark: SparkSession, data_dir: str, start: int = DEFAULT_START, end: int = DEFAULT_END
) -> DataFrame:
    """Days of rest of both sides before every regular-season game."""
    games = _regular_with_time(Tables(spark, data_dir).schedules, start, end)
    log = history.team_game_log(games, keep=("season", "game_dt"))
    sides = history.side_history(log, by_season=False).select("game_id", "side", "days_rest")
    folded = features.fold_sides(sides, ["days_rest"])
    return folded.select(
        "game_id",
        "home_days_rest",
        "away_days_rest",
        (F.col("home_days_rest") - F.col("away_days_rest")).alias("rest_diff"),
    )


def betting_lines_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Betting lines in canonical columns, one row per stored row."""
    return canonical.betting_lines(Tables(spark, data_dir).betting_lines).select(
        "game_id", "spread_line", "team_favorite_id"
    )


def betting_lines_one_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one betting line per game id."""
    lines = canonical.betting_lines(Tables(spark, data_dir).betting_lines)
    return canonical.lines_one_per_game(lines).select(
        "game_id", "spread_line", "team_favorite_id", "updated_at"
    )


def _lines_joined(raw_schedules, raw_lines, start, end) -> DataFrame:
    games = canonical.regular_season(canonical.schedule(raw_schedules, _years(start, end)))
    lines_one = canonical.lines_one_per_game(canonical.betting_lines(raw_lines))
    return features.attach_lines(games, lines_one)


def lines_join(
    spark: SparkSession, data_dir: str, start: int = DEFAULT_START, end: int = DEFAULT_END
) -> DataFrame:
    """Spread and favourite of every regular-season game, one row per game."""
    t = Tables(spark, data_dir)
    return _lines_joined(t.schedules, t.betting_lines, start, end).select(
        "game_id", "spread_line", "team_favorite_id"
    )


def home_favorites(raw_schedules: DataFrame, raw_lines: DataFrame, start: int, end: int) -> DataFrame:
    """``home_favorite`` per game under the rule the lines table supports."""
    g = _lines_joined(raw_schedules, raw_lines, start, end)
    rule = features.home_favorite_column(canonical.has_favorite_column(raw_lines))
    return g.select("game_id", "spread_line", rule.alias("home_favorite"))


def favorite_by_id(
    spark: SparkSession, data_dir: str, start: int = DEFAULT_START, end: int = DEFAULT_END
) -> DataFrame:
    """Games where the home team is the named favourite."""
    t = Tables(spark, data_dir)
    return home_favorites(t.schedules, t.betting_lines, start, end).select("game_id", "home_favorite")


def team_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per team with conference, division and coordinates."""
    return canonical.team_dimension(Tables(spark, data_dir).teams)


def team_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams whose dimension rows disagree."""
    return canonical.team_conflicts(Tables(spark, data_dir).teams)


def rivalry_flags(
    spark: SparkSession, data_dir: str, start: int = DEFAULT_START, end: int = DEFAULT_END
) -> DataFrame:
    """Divisional and conference flags of every regular-season game."""
    t = Tables(spark, data_dir)
    games = canonical.regular_season(canonical.schedule(t.schedules, _years(start, end)))
    return features.rivalry_flags(games, canonical.team_dimension(t.teams))


def travel_distance(
    spark: SparkSession, data_dir: str, start: int = DEFAULT_START, end: int = DEFAULT_END
) -> DataFrame:
    """Away team's great-circle travel to every regular-season game."""
    t = Tables(spark, data_dir)
    games = canonical.regular_season(canonical.schedule(t.schedules, _years(start, end)))
    return features.travel_distance(games, canonical.team_dimension(t.teams))


def context_features(
    spark: SparkSession, data_dir: str, start: int = DEFAULT_START, end: int = DEFAULT_END
) -> DataFrame:
    """The ten non-betting features of every regular-season game."""
    t = Tables(spark, data_dir)
    games = _regular_with_time(t.schedules, start, end)
    folded = features.side_features(games, canonical.team_dimension(t.teams), None, by_season=False)
    g = games.select("game_id").join(folded, "game_id", "left")
    return g.select("game_id", *features.context_columns())


def training_frame(
    spark: SparkSession, data_dir: str, start: int = DEFAULT_START, end: int = DEFAULT_END
) -> DataFrame:
    """Keys, label and the sixteen features of every regular-season game."""
    t = Tables(spark, data_dir)
    return features.training_frame(t.schedules, t.betting_lines, t.teams, start, end)


def inference_frame(
    spark: SparkSession, data_dir: str, season: int = 2025, week: int = 10
) -> DataFrame:
    """The sixteen features of one week, history from that season only."""
    t = Tables(spark, data_dir)
    return features.inference_frame(t.schedules, t.betting_lines, t.teams, season, week)


def venue_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where both sides of every regular-season game were at home in its season, and the distance."""
    t = Tables(spark, data_dir)
    games = canonical.regular_season(canonical.schedule(t.schedules)).select("game_id", "season", "home_team", "away_team")
    return venues.venue_in_force(games, t.read("teams"))
