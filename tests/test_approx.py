"""Approximate quote statistics stay within their stated error against exact brute force."""

import math

import duckdb
import pytest

from matchline.plans import market


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_games_per_book_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r["book_id"]: r["approx_games"] for r in market.approx_distinct_games_per_book(spark, data_dir).collect()}
    exact = dict(duckdb.sql(
        f"SELECT book_id, count(DISTINCT game_id) FROM '{data_dir}/line_quotes.parquet' GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    for book, n in exact.items():
        assert abs(got[book] - n) <= 0.05 * n, (book, got[book], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spread_quantiles_by_rank(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r["season"]: r for r in market.approx_spread_quantiles(spark, data_dir).collect()}
    values = duckdb.sql(f"""
        SELECT s.season, list(q.spread_home ORDER BY q.spread_home)
        FROM (SELECT DISTINCT quote_id, game_id, spread_home FROM '{data_dir}/line_quotes.parquet'
              WHERE status = 'open' AND spread_home BETWEEN -60 AND 60) q
        JOIN '{data_dir}/schedules.parquet' s ON s.game_id = q.game_id GROUP BY 1""").fetchall()
    assert set(got) == {s for s, _ in values}
    for season, vals in values:
        n = len(vals)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            v = got[season][col]
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert v in vals
            # Some rank the value occupies is within 1% of n of the exact rank.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (season, q, v, lo, hi, target)
