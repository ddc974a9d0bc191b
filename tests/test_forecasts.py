"""Season outlook, lead times of publication and Elo ratings, against plain Python."""

from collections import Counter, defaultdict
from itertools import product
from statistics import median

import pytest

from matchline.operators import elo, outlook
from matchline.plans.context import Tables
from matchline.sources import canonical

GAMES = "league string, game_id string, home_team string, away_team string, home_score double, away_score double, p_home double"


def test_outlook_matches_all_possible_ends(spark):
    """A made-up season: one league with five games to come, and one that ended with two teams level."""
    left = [("a", "b", 0.7), ("b", "c", 0.4), ("c", "a", 0.55), ("d", "a", 0.2), ("b", "d", 0.9)]
    rows = [("L", f"g{i}", h, a, None, None, p) for i, (h, a, p) in enumerate(left)]
    rows += [("L", "g8", "d", "c", 3.0, 1.0, 0.5), ("L", "g9", "a", "d", 2.0, 2.0, 0.5)]
    rows += [("M", "m1", "x", "y", 1.0, 0.0, 0.5), ("M", "m2", "y", "x", 1.0, 0.0, 0.5), ("M", "m3", "z", "x", 0.0, 0.0, 0.5)]
    want = defaultdict(float, {"x": 0.5, "y": 0.5})
    for ends in product((True, False), repeat=len(left)):
        chance, wins = 1.0, Counter({"d": 1})
        for home_won, (home, away, p) in zip(ends, left):
            chance *= p if home_won else 1 - p
            wins[home if home_won else away] += 1
        top = [team for team, n in wins.items() if n == max(wins.values())]
        for team in top:
            want[team] += chance / len(top)
    got = {r.team: r for r in outlook.season_outlook(spark.createDataFrame(rows, GAMES)).collect()}
    assert set(got) == set("abcdxyz") and all(abs(r.top_chance - want[team]) < 0.015 for team, r in got.items())
    assert (got["x"].top_chance, got["y"].top_chance, got["z"].top_chance) == (0.5, 0.5, 0.0)
    assert (got["d"].wins, got["d"].games_left, got["d"].expected_wins) == (1, 2, pytest.approx(1.3))
    assert sum(r.top_chance for r in got.values()) == pytest.approx(2.0)


def test_played_out_seasons_are_not_shuffled(spark):
    rows = [("L", "g1", "a", "b", None, None, 0.7), ("L", "g2", "b", "a", 3.0, 1.0, 0.5)]
    got = outlook.season_outlook(spark.createDataFrame(rows, GAMES))
    assert {r.team: r.top_chance for r in got.collect()} == {"a": pytest.approx(0.35, abs=0.01), "b": pytest.approx(0.65, abs=0.01)}
    assert "trial#" not in got._jdf.queryExecution().executedPlan().toString()


def test_elo_ratings_match_a_plain_replay(spark, sf):
    games = canonical.schedule(Tables(spark, sf).schedules)
    rating, want = defaultdict(lambda: 1500.0), {}
    for g in sorted(games.collect(), key=lambda g: (g.season, g.week, g.game_id.encode())):
        home, away = rating[g.home_team], rating[g.away_team]
        want[g.game_id] = (home, away)
        if g.home_score is not None and g.away_score is not None:
            result = 0.5 if g.home_score == g.away_score else float(g.home_score > g.away_score)
            gain = 20 * (result - 1 / (1 + 10 ** ((away - home) / 400)))
            rating[g.home_team], rating[g.away_team] = home + gain, away - gain
    got = {r.game_id: (r.home_elo, r.away_elo) for r in elo.pre_game_ratings(games).collect()}
    assert got.keys() == want.keys() and all(got[g] == pytest.approx(want[g]) for g in want)


def test_chains_of_games_link_teams(spark):
    pairs = [("d", "e"), ("c", "d"), ("b", "c"), ("a", "b"), ("y", "x")]
    groups = elo.linked_teams(spark.createDataFrame(pairs, "home_team string, away_team string"))
    assert {r.team: r.group for r in groups.collect()} == dict.fromkeys("abcde", "a") | dict.fromkeys("xy", "x")
