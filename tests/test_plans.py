"""Physical plans stay on the JVM and never funnel a whole table into one partition."""

import pytest

from matchline.operators import quotes
from matchline.plans import games, market, refresh
from matchline.plans.context import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_column_pruning_reaches_the_quote_scan(spark, data_root):
    plan = _plan(market.closing_line_per_book(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<quote_id:bigint,game_id:string,book_id:bigint,quoted_at:timestamp_ntz," in plan
    assert "moneyline" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(status), IsNotNull(in_play), EqualTo(status,open)" in plan


def test_valid_quotes_are_sorted_once(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    valid, _ = quotes.split_valid(quotes.quote_checks(t.line_quotes, t.schedules, t.sportsbooks))
    assert _plan(valid).count("Sort [quote_id") == 1


def test_changed_seasons_count_repeated_rows(spark):
    """Made-up features: 2020 has a row twice that was stored once, 2021 another value, 2023 left the schedule."""
    columns = refresh.jobs.TRAINING_COLUMNS
    row = lambda season, value: (season, *[value] * (len(columns) - 1))
    table = lambda *rows: spark.createDataFrame(rows, ", ".join(f"{c} int" for c in columns))
    new = table(row(2020, 1), row(2020, 1), row(2021, 2), row(2022, None), row(2024, 1))
    old = table(row(2020, 1), row(2021, 1), row(2022, None), row(2023, 1))
    assert refresh.changed_seasons(new, old) == [2020, 2021, 2024]
