"""Jobs over the books' quote feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchline.operators import line_latency, quotes
from matchline.operators.topk import top_k
from matchline.plans.context import Tables
from matchline.sources import canonical


def closing_line_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book's closing spread and total per game."""
    return quotes.closing_line_per_book(Tables(spark, data_dir).line_quotes)


def consensus_closing_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median closing spread across books per game, with its spread of opinion."""
    return quotes.consensus_closing_line(quotes.closing_line_per_book(Tables(spark, data_dir).line_quotes))


def line_movement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move from the first to the last usable pre-game spread per game."""
    return quotes.line_movement(Tables(spark, data_dir).line_quotes)


def book_closing_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close each book's closing spread comes to the final margin."""
    t = Tables(spark, data_dir)
    closing = quotes.closing_line_per_book(t.line_quotes)
    played = canonical.played(canonical.schedule(t.schedules))
    return quotes.book_closing_accuracy(closing, played, t.sportsbooks)


def book_overround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average moneyline margin per book."""
    t = Tables(spark, data_dir)
    return quotes.book_overround(t.line_quotes, t.sportsbooks)


def top_quoted_games(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most heavily quoted games."""
    per_game = quotes.quotes_per_game(Tables(spark, data_dir).line_quotes)
    ranked = top_k(per_game, [F.desc("n_quotes"), F.asc("game_id")], k, rank_col="quote_rank")
    return ranked.select(F.col("quote_rank").cast("int").alias("quote_rank"), "game_id", "n_quotes")


def approx_distinct_games_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate count of distinct games each book quoted."""
    return quotes.approx_distinct_games_per_book(Tables(spark, data_dir).line_quotes)


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate spread percentiles per season."""
    t = Tables(spark, data_dir)
    return quotes.approx_spread_quantiles(t.line_quotes, t.schedules)


def quote_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct quotes the feed validation quarantines, per failed check."""
    t = Tables(spark, data_dir)
    checked = quotes.quote_checks(t.line_quotes, t.schedules, t.sportsbooks)
    failed = checked.where(F.size("failed_checks") > 0).select(
        F.explode("failed_checks").alias("failed_check"), "quote_id"
    )
    return failed.groupBy("failed_check").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("quote_id").alias("n_quotes")
    )


def book_line_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each book's line takes to follow the market's moves."""
    t = Tables(spark, data_dir)
    return line_latency.book_line_latency(t.line_quotes, t.sportsbooks)
