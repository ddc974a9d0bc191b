"""Hand-worked eight-game fixture: every feature checked against values worked out by hand."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from matchline.functions.columns import haversine_km, pick_percentage
from matchline.operators import features as feat
from matchline.operators import history
from matchline.sources import canonical

# The games, lines and teams below are made up for the test.
SCHED = "game_id string, season int, week int, game_type string, gameday string, home_team string, " \
        "away_team string, home_score double, away_score double"
GAMES = [
    ("g1", 2023, 1, "REG", "2023-09-10", "AAA", "BBB", 24.0, 17.0),
    ("g2", 2023, 2, "REG", "2023-09-17", "CCC", "AAA", 20.0, 20.0),
    ("g3", 2023, 3, "REG", "2023-09-21", "BBB", "CCC", 10.0, 13.0),
    ("g4", 2023, 4, "POST", "2024-01-14", "AAA", "CCC", 30.0, 0.0),
    ("g5", 2024, 1, "REG", "2024-09-08", "BBB", "AAA", 21.0, 14.0),
    ("g6", 2024, 2, "REG", "2024-09-15", "AAA", "DDD", 28.0, 7.0),
    ("g7", 2024, 3, "REG", "2024-09-22", "CCC", "AAA", None, None),
    ("g8", 2024, 4, "REG", "2024-09-29", "AAA", "BBB", None, None),
]
LINES = [("g1", -3.5), ("g2", 2.0), ("g3", 0.0), ("g5", -1.0), ("g6", -7.0), ("g8", -2.5)]
TEAMS = [
    ("AAA", "X", "X-North", 40.0, -74.0),
    ("BBB", "X", "X-North", 42.0, -71.0),
    ("CCC", "X", "X-South", 34.0, -118.0),
    ("DDD", "Y", "Y-North", None, None),
]
TEAM_SCHEMA = "team string, conference string, division string, latitude double, longitude double"

# game: home_win, spread, favourite, home prior, away prior, home form, away form, rest (h, a, diff), div, conf, km
EXPECTED = {
    "g1": (1, -3.5, 1, (0, 0), (0, 0), (0, 0), (0, 0), (14, 14, 0), 1, 1, 335.876),
    "g2": (0, 2.0, 0, (0, 0), (0, 0), (0, 0), (1, 7), (14, 7, 7), 0, 1, 3923.607),
    "g3": (0, 0.0, 0, (0, 0), (0, 0), (0, -7), (0, 0), (11, 4, 7), 0, 1, 4159.380),
    "g5": (1, -1.0, 1, (0, -5), (0.5, 3.5), (0, -5), (0.5, 3.5), (353, 357, -4), 1, 1, 335.876),
    "g6": (1, -7.0, 1, (0.5, 3.5), (0, 0), (1 / 3, 0), (0, 0), (7, 14, -7), 0, 0, 0.0),
    "g7": (0, 0.0, 0, (0.5, 1.5), (0.5, 3.5), (0.5, 1.5), (1 / 3, 14 / 3), (367, 7, 360), 0, 1, 3923.607),
    "g8": (0, -2.5, 1, (0.5, 3.5), (0, -5), (1 / 3, 14 / 3), (1 / 3, -1), (7, 21, -14), 1, 1, 335.876),
}
INFERENCE_2024 = {
    "g5": ((0, 0), (0, 0), (14, 14, 0)),
    "g6": ((0, -7), (0, 0), (7, 14, -7)),
    "g7": ((0, 0), (0.5, 7), (14, 7, 7)),
    "g8": ((1 / 3, 14 / 3), (1, 7), (7, 21, -14)),
}


@pytest.fixture()
def tables(spark):
    return (
        spark.createDataFrame(GAMES, SCHED),
        spark.createDataFrame(LINES, "game_id string, spread double"),
        spark.createDataFrame(TEAMS, TEAM_SCHEMA),
    )


def _rows(df):
    return {r["game_id"]: r for r in df.collect()}


def test_training_frame_by_hand(tables):
    sched, lines, teams = tables
    got = _rows(feat.training_frame(sched, lines, teams, 2023, 2024))
    assert set(got) == set(EXPECTED)
    for gid, (win, spread, fav, hp, ap, hf, af, rest, div, conf, km) in EXPECTED.items():
        r = got[gid]
        assert r["home_win"] == win, gid
        assert r["spread_line"] == spread and r["home_favorite"] == fav, gid
        assert (r["home_prev_win_pct"], r["home_prev_pdpg"]) == pytest.approx(hp), gid
        assert (r["away_prev_win_pct"], r["away_prev_pdpg"]) == pytest.approx(ap), gid
        assert (r["home_recent_win_pct_3"], r["home_recent_pdpg_3"]) == pytest.approx(hf), gid
        assert (r["away_recent_win_pct_3"], r["away_recent_pdpg_3"]) == pytest.approx(af), gid
        assert (r["home_days_rest"], r["away_days_rest"], r["rest_diff"]) == pytest.approx(rest), gid
        assert (r["divisional_game"], r["conference_game"]) == (div, conf), gid
        assert r["away_travel_km"] == pytest.approx(km, abs=1e-3), gid
        assert all(r[f] is not None for f in feat.FEATURES)


def test_inference_frame_uses_the_season_only(tables):
    sched, lines, teams = tables
    got = _rows(feat.inference_frame(sched, lines, teams, 2024, None))
    assert set(got) == set(INFERENCE_2024)
    for gid, (hf, af, rest) in INFERENCE_2024.items():
        r = got[gid]
        assert (r["home_recent_win_pct_3"], r["home_recent_pdpg_3"]) == pytest.approx(hf), gid
        assert (r["away_recent_win_pct_3"], r["away_recent_pdpg_3"]) == pytest.approx(af), gid
        assert (r["home_days_rest"], r["away_days_rest"], r["rest_diff"]) == pytest.approx(rest), gid
    week = _rows(feat.inference_frame(sched, lines, teams, 2024, 3))
    assert set(week) == {"g7"}
    assert week["g7"]["away_recent_pdpg_3"] == pytest.approx(7.0)


def test_priors_by_hand(spark, tables):
    sched, _, _ = tables
    reg = canonical.regular_season(canonical.schedule(sched))
    got = {(r["season"], r["team"]): (r["prev_win_pct"], r["prev_pdpg"])
           for r in history.prior_season_strength(reg, [2024, 2025]).collect()}
    assert got[(2024, "AAA")] == pytest.approx((0.5, 3.5))
    assert got[(2024, "BBB")] == pytest.approx((0.0, -5.0))
    assert got[(2024, "CCC")] == pytest.approx((0.5, 1.5))
    assert (2024, "DDD") not in got
    assert got[(2025, "AAA")] == pytest.approx((0.25, 3.5))
    assert got[(2025, "DDD")] == pytest.approx((0.0, -21.0))


def test_duplicate_line_does_not_multiply_rows(spark, tables):
    sched, lines, teams = tables
    doubled = lines.unionByName(spark.createDataFrame([("g1", -4.0)], "game_id string, spread double"))
    got = _rows(feat.training_frame(sched, doubled, teams, 2023, 2024))
    assert len(got) == 7
    assert got["g5"]["home_days_rest"] == 353.0


def test_spread_in_both_tables_prefers_the_line(spark, tables):
    sched, lines, teams = tables
    with_spread = sched.withColumn("spread_line", F.lit(-6.0))
    got = _rows(feat.training_frame(with_spread, lines, teams, 2023, 2024))
    assert got["g1"]["spread_line"] == -3.5
    assert got["g7"]["spread_line"] == -6.0


def test_null_favourite_gives_zero(spark, tables):
    sched, _, teams = tables
    lines = spark.createDataFrame([("g6", -7.0, None)], "game_id string, spread double, team_favorite_id string")
    assert _rows(feat.training_frame(sched, lines, teams, 2023, 2024))["g6"]["home_favorite"] == 0.0


def test_same_day_games_and_time_of_day(spark):
    rows = [
        ("a", 2024, 1, "REG", datetime(2024, 9, 8, 20, 0), "AAA", "BBB", 1.0, 0.0),
        ("b", 2024, 2, "REG", datetime(2024, 9, 15, 13, 0), "AAA", "CCC", 1.0, 0.0),
        ("c", 2024, 2, "REG", datetime(2024, 9, 15, 13, 0), "DDD", "AAA", 1.0, 0.0),
    ]
    sched = spark.createDataFrame(rows, SCHED.replace("gameday string", "start_time timestamp_ntz"))
    teams = spark.createDataFrame([], TEAM_SCHEMA)
    lines = spark.createDataFrame([], "game_id string, spread double")
    got = _rows(feat.training_frame(sched, lines, teams, 2024, 2024))
    assert got["b"]["home_days_rest"] == 6.0
    assert got["c"]["away_days_rest"] == 0.0
    assert got["a"]["divisional_game"] == 0.0 and got["a"]["away_travel_km"] == 0.0


def test_bad_date_sorts_last_and_synthetic_dates(spark):
    rows = [
        ("a", 2024, 1, "REG", "x", "AAA", "BBB", 1.0, 0.0),
        ("b", 2024, 2, "REG", "2024-09-15", "AAA", "CCC", 1.0, 0.0),
    ]
    sched = spark.createDataFrame(rows, SCHED)
    empty_t = spark.createDataFrame([], TEAM_SCHEMA)
    empty_l = spark.createDataFrame([], "game_id string, spread double")
    got = _rows(feat.training_frame(sched, empty_l, empty_t, 2024, 2024))
    assert got["b"]["home_days_rest"] == 14.0
    assert got["a"]["home_days_rest"] == 14.0
    assert got["a"]["home_recent_win_pct_3"] == 1.0
    no_dates = canonical.schedule(sched.drop("gameday").where(F.col("game_id") == "a").withColumn("week", F.lit(3)))
    dt = history.with_event_time(no_dates, date_column_present=False).first()["game_dt"]
    assert dt == datetime(2024, 1, 22)


def test_nan_score_is_missing(spark):
    rows = [("a", 2024, 1, "REG", "2024-09-08", "AAA", "BBB", float("nan"), 10.0)]
    sched = canonical.schedule(spark.createDataFrame(rows, SCHED))
    assert history.label(sched).first()["home_win"] == 0
    log = {r["side"]: r for r in history.team_game_log(sched).collect()}
    assert log["home"]["win"] == 0 and log["away"]["win"] == 0
    assert log["home"]["margin"] == -10.0


def test_distance_and_rounding(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 180.0), (None, 0.0, 0.0, 1.0)],
                               "a double, b double, c double, d double")
    km = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert km[0] == pytest.approx(111.194927, abs=1e-6)
    assert km[1] == pytest.approx(20015.086796, abs=1e-6)
    assert km[2] == 0.0
    p = spark.createDataFrame([(0.5225,), (0.5,), (0.3,)], "p double")
    pct = [r[0] for r in p.select(pick_percentage(F.col("p"))).collect()]
    assert pct == [52.2, 50.0, 70.0]
    assert not any(math.isnan(x) for x in km)
