"""The books' quote feed: validation, de-duplication and market summaries.

The feed is the largest table and is skewed: one game can hold a tenth of all
quotes and a few books most of them.  So every "latest / earliest quote per
key" is a grouped ``max``/``min`` over a struct whose leading fields
are the ordering keys - partial aggregation reduces each key to one row per
map task before the shuffle - never a window sort over a whole key.  Redelivered
copies repeat the whole row, so ``max``/``min`` are unaffected by them and only
counts and averages need an explicit de-duplication by ``quote_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchline.functions.columns import implied_probability

# Plausible ranges: a spread outside [-60, 60] or a total outside [0, 200] is a feed glitch.
SPREAD_LIMIT = 60.0
TOTAL_MIN, TOTAL_MAX = 0.0, 200.0

QUOTE_COLUMNS = (
    "quote_id", "game_id", "season", "book_id", "quoted_at", "received_at", "in_play", "status",
    "spread_home", "total_points", "moneyline_home", "moneyline_away",
)


def spread_in_range(c: Column) -> Column:
    return c.isNotNull() & (c >= -SPREAD_LIMIT) & (c <= SPREAD_LIMIT)


def open_in_range(quotes: DataFrame) -> DataFrame:
    """Open quotes with a plausible spread, in play or not."""
    return quotes.where((F.col("status") == "open") & spread_in_range(F.col("spread_home")))


def usable_pre_game(quotes: DataFrame) -> DataFrame:
    """Open, pre-game quotes with a plausible spread."""
    return open_in_range(quotes).where(F.col("in_play") == F.lit(False))


def distinct_quotes(quotes: DataFrame) -> DataFrame:
    """One row per ``quote_id`` (copies are identical; one shuffle on the quote id)."""
    return quotes.dropDuplicates(["quote_id"])


def closing_line_per_book(quotes: DataFrame) -> DataFrame:
    """Each book's last usable pre-game quote per game (latest quoted_at, then quote_id)."""
    last = usable_pre_game(quotes).groupBy("game_id", "book_id").agg(
        F.max(F.struct("quoted_at", "quote_id", "spread_home", "total_points")).alias("q")
    )
    return last.select(
        "game_id",
        "book_id",
        F.col("q.spread_home").alias("closing_spread"),
        F.col("q.total_points").alias("closing_total"),
        F.col("q.quoted_at").alias("closing_at"),
    )


def consensus_closing_line(closing: DataFrame) -> DataFrame:
    """Median, range and population deviation of the books' closing spreads per game.

    A game has at most one row per book, so the exact median's buffer is
    bounded by the number of books.
    """
    return closing.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("n_books"),
        F.median("closing_spread").alias("consensus_spread"),
        F.min("closing_spread").alias("min_spread"),
        F.max("closing_spread").alias("max_spread"),
        F.stddev_pop("closing_spread").alias("spread_stddev"),
    )


def line_movement(quotes: DataFrame) -> DataFrame:
    """Opening and closing usable spread per game across all books.

    Two levels of plain aggregation: per (game, book) the first and last quote
    and the distinct quote count (a single distinct aggregate, planned as a
    two-phase aggregate keyed by (game, book, quote) - no row expansion), then
    per game the earliest first, the latest last, the summed counts and the
    number of books.  A hot game is spread over its books in the first level.
    """
    per_book = usable_pre_game(quotes).groupBy("game_id", "book_id").agg(
        F.min(F.struct("quoted_at", "quote_id", "spread_home")).alias("o"),
        F.max(F.struct("quoted_at", "quote_id", "spread_home")).alias("c"),
        F.count_distinct("quote_id").alias("n"),
    )
    agg = per_book.groupBy("game_id").agg(
        F.min("o").alias("o"),
        F.max("c").alias("c"),
        F.sum("n").alias("n_quotes"),
        F.count(F.lit(1)).alias("n_books"),
    )
    return agg.select(
        "game_id",
        F.col("o.spread_home").alias("opening_spread"),
        F.col("c.spread_home").alias("closing_spread"),
        (F.col("c.spread_home") - F.col("o.spread_home")).alias("spread_move"),
        "n_quotes",
        "n_books",
    )


def book_closing_accuracy(closing: DataFrame, played_games: DataFrame, books: DataFrame) -> DataFrame:
    """Mean absolute error of each book's closing spread against the final margin."""
    g = played_games.select("game_id", "home_score", "away_score")
    pairs = closing.join(g, "game_id", "inner")
    resid = F.col("closing_spread") + F.col("home_score") - F.col("away_score")
    per_book = pairs.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(F.abs(resid)).alias("mean_abs_error"),
        F.avg(F.when(resid > 0, 1.0).otherwise(0.0)).alias("home_cover_rate"),
    )
    return per_book.join(books.select("book_id", "book_name"), "book_id", "left").select(
        "book_id", "book_name", "games", "mean_abs_error", "home_cover_rate"
    )


def book_overround(quotes: DataFrame, books: DataFrame) -> DataFrame:
    """Average built-in margin of each book's open moneyline quotes."""
    q = distinct_quotes(
        quotes.where(
            (F.col("status") == "open")
            & F.col("moneyline_home").isNotNull()
            & F.col("moneyline_away").isNotNull()
            & (F.col("moneyline_home") != 0)
            & (F.col("moneyline_away") != 0)
        ).select("quote_id", "book_id", "moneyline_home", "moneyline_away")
    )
    over = implied_probability(F.col("moneyline_home")) + implied_probability(F.col("moneyline_away")) - 1.0
    per_book = q.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("n_quotes"), F.avg(over).alias("avg_overround")
    )
    return per_book.join(books.select("book_id", "book_name"), "book_id", "left").select(
        "book_id", "book_name", "n_quotes", "avg_overround"
    )


def quotes_per_game(quotes: DataFrame) -> DataFrame:
    """Distinct quote ids per game, any status."""
    return quotes.groupBy("game_id").agg(F.count_distinct("quote_id").alias("n_quotes"))


def approx_distinct_games_per_book(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct games each book quoted."""
    return quotes.groupBy("book_id").agg(
        F.approx_count_distinct("game_id", rsd=rsd).cast("double").alias("approx_games")
    )


def approx_spread_quantiles(quotes: DataFrame, games: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of open, plausible spreads per season.

    ``percentile_approx`` keeps a bounded sketch per group, so a season with
    most of the quotes costs no more memory than any other.
    """
    q = distinct_quotes(open_in_range(quotes).select("quote_id", "game_id", "spread_home"))
    q = q.join(games.select("game_id", "season"), "game_id", "inner")
    pct = F.percentile_approx("spread_home", [0.1, 0.5, 0.9], accuracy)
    return q.groupBy("season").agg(pct.alias("p")).select(
        "season",
        F.col("p")[0].alias("p10"),
        F.col("p")[1].alias("p50"),
        F.col("p")[2].alias("p90"),
    )


def quote_checks(quotes: DataFrame, games: DataFrame, books: DataFrame) -> DataFrame:
    """Quotes with their matched ``season`` and an array of failed checks (empty when valid).

    Game and book lookups are left joins against dimension tables keyed by id;
    adaptive execution broadcasts them when small and splits the hot game's
    partition when they are not.
    """
    g = games.select(F.col("game_id").cast("string").alias("game_id"), "season", F.lit(True).alias("_g"))
    b = books.select("book_id", F.lit(True).alias("_b")).distinct()
    q = quotes.join(g, "game_id", "left").join(b, "book_id", "left")
    sp, tot = F.col("spread_home"), F.col("total_points")
    checks = {
        "unknown_game": F.col("_g").isNull(),
        "unknown_book": F.col("_b").isNull(),
        "received_before_quoted": ~F.coalesce(F.col("received_at") >= F.col("quoted_at"), F.lit(False)),
        "spread_out_of_range": sp.isNotNull() & ((sp < -SPREAD_LIMIT) | (sp > SPREAD_LIMIT)),
        "total_out_of_range": tot.isNotNull() & ((tot < TOTAL_MIN) | (tot > TOTAL_MAX)),
    }
    flags = [F.when(cond, F.lit(name)) for name, cond in checks.items()]
    return q.withColumn("failed_checks", F.filter(F.array(*flags), lambda x: x.isNotNull())).drop("_g", "_b")


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid quotes, one row per distinct quote id; quarantined rows with their failed checks).

    Few quotes are copies, so the rows are dealt out by quote id first: reducing them before
    the shuffle as well would sort the whole feed once more and remove next to nothing.
    """
    valid = distinct_quotes(checked.where(F.size("failed_checks") == 0).select(*QUOTE_COLUMNS).repartition("quote_id"))
    bad = checked.where(F.size("failed_checks") > 0)
    return valid, bad
