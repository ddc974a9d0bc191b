import numpy as np
import pytest

from matchline.operators.ratings import team_power_ratings
from matchline.plans import reports

GAME = "game_id string, season int, home_team string, away_team string, home_score double, away_score double"


def least_squares(games):
    """(season, team) -> rating, by a dense solver that picks the smallest solution."""
    out = {}
    for season in {g[1] for g in games}:
        rows = [g for g in games if g[1] == season]
        teams = sorted({t for g in rows for t in g[2:4]})
        system = np.zeros((len(rows), len(teams)))
        for i, (_, _, home, away, *_) in enumerate(rows):
            system[i, teams.index(home)] += 1
            system[i, teams.index(away)] -= 1
        found = np.linalg.lstsq(system, np.array([g[4] - g[5] for g in rows]), rcond=None)[0]
        out |= {(season, t): r for t, r in zip(teams, found)}
    return out


def check(rows, games):
    want = least_squares(games)
    assert {(r.season, r.team) for r in rows} == set(want)
    for r in rows:
        assert r.rating == pytest.approx(want[r.season, r.team], abs=1e-7)
        assert r.rating == pytest.approx(r.avg_margin + r.opponent_rating, abs=1e-7)


def test_two_groups_a_repeated_pairing_and_a_draw(spark):
    games = [("a", 1, "A", "B", 7.0, 0.0), ("b", 1, "B", "A", 3.0, 0.0), ("c", 1, "B", "C", 10.0, 10.0), ("d", 1, "X", "Y", 0.0, 5.0), ("e", 2, "A", "B", 1.0, 1.0)]
    rows = team_power_ratings(spark.createDataFrame(games, GAME)).collect()
    check(rows, games)
    assert {(r.season, r.team): r.games for r in rows}[1, "B"] == 3
    assert team_power_ratings(spark.createDataFrame([], GAME)).count() == 0


def test_sample_tables(spark, sf):
    played = spark.read.parquet(f"{sf}/schedules.parquet").where("game_type = 'REG' AND NOT isnan(home_score) AND home_score IS NOT NULL AND away_score IS NOT NULL AND NOT isnan(away_score)")
    games = [tuple(r) for r in played.select("game_id", "season", "home_team", "away_team", "home_score", "away_score").collect()]
    check(reports.team_power_ratings(spark, sf).collect(), games)


def test_no_step_broadcasts_the_teams(spark):
    games = [("a", 1, "A", "B", 7.0, 0.0), ("b", 1, "B", "C", 3.0, 0.0)]
    ratings = team_power_ratings(spark.createDataFrame(games, GAME))
    assert len(ratings.collect()) == 3
    assert "Broadcast" not in ratings._jdf.queryExecution().executedPlan().toString()
