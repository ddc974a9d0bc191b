"""Season reports over games: standings, records, streaks, betting results, quality checks.

Inputs are the canonical frames of ``matchline.sources.canonical`` (typed
scores with NaN as NULL, one line per game, one row per team).  Every report
is a grouped aggregate - partial aggregation on the map side, so a hot key
cannot overload a task.  The streak scan windows over (team, season) and
stitches seasons through a per-team summary table; the per-group top-k ranks
inside hash slices first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchline.functions.columns import haversine_km, text_date_to_ntz
from matchline.operators import history
from matchline.operators.features import FEATURES
from matchline.operators.topk import top_k_per_group
from matchline.sources import canonical


def _played_types(games: DataFrame, types: tuple[str, ...]) -> DataFrame:
    return canonical.played(games.where(F.col("game_type").isin(list(types))))


def division_standings(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Regular-season record per team and season, ranked inside its division.

    Rank order: win share (ties count half) descending, point difference
    descending, team code ascending; ranks are never shared.  The rank window
    is partitioned by (season, division), which is bounded by the number of
    teams in a division.
    """
    log = history.team_game_log(_played_types(games, ("REG",)), keep=("season",))
    rec = log.groupBy("season", "team").agg(
        F.sum(F.when(F.col("points_for") > F.col("points_against"), 1).otherwise(0)).cast("bigint").alias("wins"),
        F.sum(F.when(F.col("points_for") < F.col("points_against"), 1).otherwise(0)).cast("bigint").alias("losses"),
        F.sum(F.when(F.col("points_for") == F.col("points_against"), 1).otherwise(0)).cast("bigint").alias("ties"),
        F.sum("points_for").alias("points_for"),
        F.sum("points_against").alias("points_against"),
        F.count(F.lit(1)).alias("_games"),
    )
    rec = rec.join(teams.select("team", "division"), "team", "left").withColumn(
        "win_pct", (F.col("wins") + 0.5 * F.col("ties")) / F.col("_games")
    )
    w = Window.partitionBy("season", "division").orderBy(
        F.desc("win_pct"), F.desc(F.col("points_for") - F.col("points_against")), F.asc("team")
    )
    return rec.select(
        "season", "team", "division", "wins", "losses", "ties", "points_for", "points_against", "win_pct",
        F.row_number().over(w).alias("division_rank"),
    )


def home_win_rate_by_season(games: DataFrame) -> DataFrame:
    """Share of played regular-season games the home team wins, per league and season."""
    g = _played_types(games, ("REG",))
    return g.groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.when(F.col("home_score") > F.col("away_score"), 1).otherwise(0)).cast("bigint").alias("home_wins"),
        F.sum(F.when(F.col("home_score") == F.col("away_score"), 1).otherwise(0)).cast("bigint").alias("ties"),
    ).withColumn("home_win_rate", F.col("home_wins") / F.col("games"))


def head_to_head_records(games: DataFrame) -> DataFrame:
    """All-time record of every pair that has met in played REG and POST games."""
    g = _played_types(games, ("REG", "POST"))
    a_home = F.col("home_team") < F.col("away_team")
    a_pts = F.when(a_home, F.col("home_score")).otherwise(F.col("away_score"))
    b_pts = F.when(a_home, F.col("away_score")).otherwise(F.col("home_score"))
    g = g.select(
        F.least("home_team", "away_team").alias("team_a"),
        F.greatest("home_team", "away_team").alias("team_b"),
        a_pts.alias("ap"),
        b_pts.alias("bp"),
        "season",
    )
    return g.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.when(F.col("ap") > F.col("bp"), 1).otherwise(0)).cast("bigint").alias("a_wins"),
        F.sum(F.when(F.col("bp") > F.col("ap"), 1).otherwise(0)).cast("bigint").alias("b_wins"),
        F.sum(F.when(F.col("ap") == F.col("bp"), 1).otherwise(0)).cast("bigint").alias("ties"),
        F.sum("ap").alias("a_points"),
        F.sum("bp").alias("b_points"),
        F.max("season").alias("last_season"),
    )


def win_streaks(games: DataFrame) -> DataFrame:
    """Each team's longest run of consecutive wins (played REG and POST, across seasons).

    Games are ordered by season, week, game_id, so a team's history splits
    exactly into seasons.  Within each (team, season) a window numbers the games
    and counts non-wins so far; the wins sharing a count form one run.  Runs
    that reach back into earlier seasons are stitched with a per-team table of
    season summaries (one row per team-season): the streak running into a
    season's first game is the suffix run of the latest earlier season that had
    a non-win, plus every all-win season since.  The earliest longest run wins
    ties.
    """
    log = history.team_game_log(_played_types(games, ("REG", "POST")), keep=("season", "week"))
    w = Window.partitionBy("team", "season").orderBy("week", "game_id")
    log = log.select(
        "team", "season", "game_id", "win",
        F.row_number().over(w).alias("pos"),
        F.sum(1 - F.col("win")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
    )
    runs = (
        log.where(F.col("win") == 1)
        .groupBy("team", "season", "run")
        .agg(
            F.count(F.lit(1)).alias("length"),
            F.min(F.struct("pos", "game_id")).alias("first"),
            F.max(F.struct("pos", "game_id")).alias("last"),
        )
    )
    seasons = log.groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("pos", "game_id")).alias("opener"),
        F.max(F.struct("pos", "game_id")).alias("closer"),
    )
    # A run's start as (season, position, game) so starts compare across seasons.
    tail = runs.select(
        "team", "season", F.col("length").alias("suffix_len"),
        F.struct(F.col("season").alias("s"), F.col("first.pos").alias("p"), F.col("first.game_id").alias("g"))
        .alias("suffix_start"),
        F.col("last.pos").alias("_end"),
    )
    head = runs.where(F.col("run") == 0).select("team", "season", F.col("length").alias("prefix_len"))
    summary = (
        seasons.join(head, ["team", "season"], "left")
        .join(tail.join(seasons.select("team", "season", "n"), ["team", "season"])
              .where(F.col("_end") == F.col("n")).drop("_end", "n"), ["team", "season"], "left")
        .select(
            "team", "season", "n",
            F.struct(F.col("season").alias("s"), F.col("opener.pos").alias("p"), F.col("opener.game_id").alias("g"))
            .alias("opener"),
            F.coalesce("prefix_len", F.lit(0)).alias("prefix_len"),
            F.coalesce("suffix_len", F.lit(0)).alias("suffix_len"), "suffix_start",
        )
        .withColumn("all_wins", F.col("prefix_len") == F.col("n"))
    )
    # Streak at the end of each season: group seasons by the latest one with a non-win.
    by_team = Window.partitionBy("team").orderBy("season")
    upto = by_team.rowsBetween(Window.unboundedPreceding, 0)
    summary = summary.withColumn("grp", F.sum(F.when(F.col("all_wins"), 0).otherwise(1)).over(upto))
    in_grp = Window.partitionBy("team", "grp").orderBy("season")
    grp_upto = in_grp.rowsBetween(Window.unboundedPreceding, 0)
    first_of_grp = F.first(F.struct("all_wins", "suffix_len", "suffix_start", "opener")).over(grp_upto)
    wins_since = F.sum(F.when(F.col("all_wins"), F.col("n")).otherwise(0)).over(grp_upto)
    # The first all-win season after the group's non-win season opens the streak when that season's suffix is empty.
    first_all_win_opener = F.first(F.when(F.col("all_wins"), F.col("opener")), ignorenulls=True).over(grp_upto)
    summary = summary.select(
        "*",
        F.when(first_of_grp["all_wins"], wins_since)
        .otherwise(first_of_grp["suffix_len"] + wins_since)
        .alias("end_len"),
        F.when(first_of_grp["all_wins"], first_of_grp["opener"])
        .when(first_of_grp["suffix_len"] > 0, first_of_grp["suffix_start"])
        .otherwise(first_all_win_opener)
        .alias("end_start"),
    )
    carry = summary.select(
        "team", "season",
        F.coalesce(F.lag("end_len").over(by_team), F.lit(0)).alias("carry_len"),
        F.lag("end_start").over(by_team).alias("carry_start"),
    )
    # Candidate runs: within-season runs, with the season-opening run extended by the carried streak.
    carried = (F.col("run") == 0) & (F.col("carry_len") > 0)
    own_start = F.struct(F.col("season").alias("s"), F.col("first.pos").alias("p"), F.col("first.game_id").alias("g"))
    cand = runs.join(carry, ["team", "season"], "left").select(
        "team",
        F.when(F.col("run") == 0, F.col("length") + F.col("carry_len")).otherwise(F.col("length")).alias("length"),
        F.when(carried, F.col("carry_start")).otherwise(own_start).alias("start"),
        F.col("last.game_id").alias("end_game_id"),
    )
    # Longest first; among equals the earliest start (smallest season, then position).
    best = cand.groupBy("team").agg(
        F.max(
            F.struct(
                "length",
                (-F.col("start.s")).alias("k1"),
                (-F.col("start.p")).alias("k2"),
                F.col("start.g").alias("start_game_id"),
                "end_game_id",
            )
        ).alias("b")
    )
    teams = seasons.select("team").distinct()
    out = teams.join(best, "team", "left")
    return out.select(
        "team",
        F.coalesce(F.col("b.length"), F.lit(0)).cast("int").alias("longest_streak"),
        F.col("b.start_game_id").alias("start_game_id"),
        F.col("b.end_game_id").alias("end_game_id"),
    )


def season_travel_km(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Away games, kilometres travelled and games with unknown locations, per team and season."""
    reg = games.where(F.col("game_type") == "REG")
    coords = teams.select("team", "latitude", "longitude")
    h = coords.select(F.col("team").alias("home_team"), F.col("latitude").alias("hl"), F.col("longitude").alias("hg"))
    a = coords.select(F.col("team").alias("away_team"), F.col("latitude").alias("al"), F.col("longitude").alias("ag"))
    g = reg.select("season", "home_team", "away_team").join(h, "home_team", "left").join(a, "away_team", "left")
    unknown = F.col("hl").isNull() | F.col("hg").isNull() | F.col("al").isNull() | F.col("ag").isNull()
    return g.groupBy("season", F.col("away_team").alias("team")).agg(
        F.count(F.lit(1)).alias("away_games"),
        F.sum(haversine_km(F.col("al"), F.col("ag"), F.col("hl"), F.col("hg"))).alias("travel_km"),
        F.sum(F.when(unknown, 1).otherwise(0)).cast("bigint").alias("unknown_games"),
    )


def with_line(games: DataFrame, lines_one: DataFrame) -> DataFrame:
    """Games with ``spread`` (line, else schedule) and ``total`` (line, else schedule)."""
    ln = lines_one.select(
        "game_id", F.col("spread_line").alias("_ls"), F.col("total_close").alias("_lt")
    )
    return games.join(ln, "game_id", "left").select(
        *games.columns,
        F.coalesce(F.col("_ls"), F.col("spread_line")).alias("spread"),
        F.coalesce(F.col("_lt"), F.col("total_line")).alias("total"),
    )


def ats_records(games: DataFrame, lines_one: DataFrame) -> DataFrame:
    """Covers, failures and pushes against the spread per team and season."""
    g = with_line(_played_types(games, ("REG",)), lines_one).where(F.col("spread").isNotNull())
    adj = F.col("home_score") - F.col("away_score") + F.col("spread")
    g = g.select("season", "home_team", "away_team", adj.alias("adj"))
    sides = g.select(
        "season",
        F.inline(
            F.array(
                F.struct(F.col("home_team").alias("team"), F.col("adj").alias("m")),
                F.struct(F.col("away_team").alias("team"), (-F.col("adj")).alias("m")),
            )
        ),
    )
    return sides.groupBy("season", "team").agg(
        F.sum(F.when(F.col("m") > 0, 1).otherwise(0)).cast("bigint").alias("covers"),
        F.sum(F.when(F.col("m") < 0, 1).otherwise(0)).cast("bigint").alias("fails"),
        F.sum(F.when(F.col("m") == 0, 1).otherwise(0)).cast("bigint").alias("pushes"),
    )


def over_under_results(games: DataFrame, lines_one: DataFrame) -> DataFrame:
    """Overs, unders and pushes against the closing total per league and season."""
    g = with_line(_played_types(games, ("REG", "POST")), lines_one).where(F.col("total").isNotNull())
    pts = F.col("home_score") + F.col("away_score")
    return g.groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.when(pts > F.col("total"), 1).otherwise(0)).cast("bigint").alias("overs"),
        F.sum(F.when(pts < F.col("total"), 1).otherwise(0)).cast("bigint").alias("unders"),
        F.sum(F.when(pts == F.col("total"), 1).otherwise(0)).cast("bigint").alias("pushes"),
    )


def spread_win_rate_buckets(games: DataFrame, lines_one: DataFrame, width: float = 3.0) -> DataFrame:
    """Observed home win rate per spread band ``[low, low + width)``."""
    g = with_line(_played_types(games, ("REG",)), lines_one).where(F.col("spread").isNotNull())
    low = (F.floor(F.col("spread") / width) * width).cast("double")
    return (
        g.groupBy(low.alias("bucket_low"))
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.sum(F.when(F.col("home_score") > F.col("away_score"), 1).otherwise(0)).cast("bigint").alias("home_wins"),
        )
        .withColumn("home_win_rate", F.col("home_wins") / F.col("games"))
    )


def biggest_upsets(games: DataFrame, lines_one: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` outright underdog wins per season by spread size, then margin, then game id."""
    g = with_line(_played_types(games, ("REG", "POST")), lines_one).where(
        F.col("spread").isNotNull() & (F.col("spread") != 0)
    )
    home_dog = F.col("spread") > 0
    dog_won = F.when(home_dog, F.col("home_score") > F.col("away_score")).otherwise(
        F.col("away_score") > F.col("home_score")
    )
    ups = g.where(dog_won).select(
        "season",
        "game_id",
        F.when(home_dog, F.col("home_team")).otherwise(F.col("away_team")).alias("underdog"),
        "spread",
        F.abs(F.col("home_score") - F.col("away_score")).alias("margin"),
    )
    order = [F.desc(F.abs(F.col("spread"))), F.desc("margin"), F.asc("game_id")]
    ranked = top_k_per_group(ups, ["season"], order, k, rank_col="upset_rank")
    return ranked.select(
        "season", F.col("upset_rank").cast("int").alias("upset_rank"), "game_id", "underdog", "spread", "margin"
    )


def feature_summary(frame: DataFrame) -> DataFrame:
    """n, mean, population deviation, min, max and exact zeros per season and feature."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES])
    long = frame.select("season", F.inline(pairs))
    return long.groupBy("season", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.sum(F.when(F.col("value") == 0.0, 1).otherwise(0)).cast("bigint").alias("zeros"),
    )


def league_season_summary(games: DataFrame) -> DataFrame:
    """Size and scoring of every league season."""
    is_played = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    size = games.groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.sum(F.when(F.col("game_type") == "REG", 1).otherwise(0)).cast("bigint").alias("n_reg"),
        F.sum(F.when(is_played, 1).otherwise(0)).cast("bigint").alias("n_played"),
        F.sum(F.when(is_played & (F.col("home_score") == F.col("away_score")), 1).otherwise(0))
        .cast("bigint")
        .alias("n_ties"),
        F.avg(F.when(is_played, F.col("home_score") + F.col("away_score"))).alias("avg_points"),
    )
    teams = (
        games.select("league", "season", F.explode(F.array("home_team", "away_team")).alias("team"))
        .groupBy("league", "season")
        .agg(F.count_distinct("team").alias("n_teams"))
    )
    return size.join(teams, ["league", "season"], "left")


def repaired_game_id(game_id):
    """Drop white space around it, upper-case and turn a ``-`` at position 5 into ``_``."""
    t = F.upper(F.regexp_replace(game_id, r"^\s+|\s+$", ""))
    return F.when(F.substring(t, 5, 1) == "-", F.overlay(t, F.lit("_"), 5, 1)).otherwise(t)


def orphan_lines(raw_lines: DataFrame, raw_schedules: DataFrame) -> DataFrame:
    """Line ids matching no game exactly, with a repaired id when one matches."""
    ids = raw_schedules.select(F.col("game_id").cast("string").alias("game_id")).distinct()
    lines = raw_lines.select(F.col("game_id").cast("string").alias("game_id")).where(F.col("game_id").isNotNull())
    orphans = lines.join(ids, "game_id", "left_anti").groupBy("game_id").agg(F.count(F.lit(1)).alias("n_rows"))
    fixed = orphans.withColumn("_cand", repaired_game_id(F.col("game_id")))
    known = ids.select(F.col("game_id").alias("_cand"), F.col("game_id").alias("repaired_game_id"))
    return fixed.join(known, "_cand", "left").select("game_id", "n_rows", "repaired_game_id")


SCHEDULE_ISSUES = ("bad_date", "nan_score", "one_score", "self_play", "unknown_team", "duplicate_id")


def schedule_issues(raw_schedules: DataFrame, raw_teams: DataFrame) -> DataFrame:
    """Raw schedule rows with an ``issues`` array (empty when the row is clean)."""
    team_codes = canonical.team_rows(raw_teams).select("team").where(F.col("team").isNotNull()).distinct()
    dup = raw_schedules.groupBy("game_id").agg(F.count(F.lit(1)).alias("_n"))
    s = raw_schedules.join(dup, "game_id", "left")
    s = s.join(
        team_codes.select(F.col("team").alias("home_team"), F.lit(True).alias("_hk")), "home_team", "left"
    ).join(team_codes.select(F.col("team").alias("away_team"), F.lit(True).alias("_ak")), "away_team", "left")
    hs, as_ = F.col("home_score").cast("double"), F.col("away_score").cast("double")
    h_missing = hs.isNull() | F.isnan(hs)
    a_missing = as_.isNull() | F.isnan(as_)
    date_col = "gameday" if "gameday" in raw_schedules.columns else None
    bad_date = text_date_to_ntz(F.col(date_col).cast("string")).isNull() if date_col else F.lit(True)
    checks = {
        "bad_date": bad_date,
        "nan_score": F.isnan(hs) | F.isnan(as_),
        "one_score": h_missing != a_missing,
        "self_play": F.col("home_team") == F.col("away_team"),
        "unknown_team": F.col("_hk").isNull() | F.col("_ak").isNull(),
        "duplicate_id": F.col("_n") > 1,
    }
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()]
    issues = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return s.withColumn("issues", issues).drop("_n", "_hk", "_ak")


def schedule_quality(raw_schedules: DataFrame, raw_teams: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(clean rows, quarantined rows with their issues, one row per game and issue)."""
    checked = schedule_issues(raw_schedules, raw_teams)
    clean = checked.where(F.size("issues") == 0).select(*raw_schedules.columns)
    quarantined = checked.where(F.size("issues") > 0)
    issue_rows = quarantined.select(
        F.col("game_id").cast("string").alias("game_id"), F.explode("issues").alias("issue")
    ).distinct()
    return clean, quarantined, issue_rows
