"""Chunked team history equals one window over each team's whole history."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from matchline.operators import history


@pytest.mark.parametrize("seed", [1, 2])
def test_chunked_history_equals_single_window(spark, seed):
    rnd = random.Random(seed)
    teams = ["A", "B", "C", "D"]
    rows = []
    for i in range(400):
        h, a = rnd.sample(teams, 2)
        day = datetime(2000, 1, 1) + timedelta(days=rnd.randrange(0, 365 * 12), hours=rnd.choice([0, 13, 20]))
        dt = None if rnd.random() < 0.05 else day  # some undated games
        hs = None if rnd.random() < 0.1 else float(rnd.randrange(0, 40))
        rows.append((f"g{i:04d}", day.year, dt, h, a, hs, float(rnd.randrange(0, 40))))
    # Two games of one team on one day, and a team with one lone year, exercise the chunk edges.
    rows.append(("z0001", 2005, datetime(2005, 6, 1), "A", "E", 10.0, 3.0))
    rows.append(("z0002", 2005, datetime(2005, 6, 1), "E", "A", 1.0, 3.0))
    games = spark.createDataFrame(
        rows, "game_id string, season int, game_dt timestamp_ntz, home_team string, away_team string, "
              "home_score double, away_score double")
    log = history.team_game_log(games, keep=("season", "game_dt"))
    want = log.select("game_id", "side", *history.recent_form_columns(False), history.rest_days_column(False))
    got = history.side_history(log, by_season=False).select(
        "game_id", "side", "recent_win_pct_3", "recent_pdpg_3", "days_rest")
    w = {(r[0], r[1]): tuple(r[2:]) for r in want.collect()}
    g = {(r[0], r[1]): tuple(r[2:]) for r in got.collect()}
    assert w.keys() == g.keys()
    for k in w:
        assert g[k] == pytest.approx(w[k], abs=1e-9), k
    assert got.where(F.col("days_rest") < 0).count() == 0
