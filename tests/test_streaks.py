"""Season-stitched win streaks equal a brute-force scan of each team's whole history."""

import random

import pytest

from matchline.operators import reports
from matchline.sources import canonical

SCHED = ("game_id string, league string, season int, week int, game_type string, gameday string, "
         "home_team string, away_team string, home_score double, away_score double")


def _brute(rows):
    hist = {}
    for gid, _, season, week, gtype, _, h, a, hs, as_ in rows:
        if gtype not in ("REG", "POST") or hs is None or as_ is None:
            continue
        hist.setdefault(h, []).append((season, week, gid, hs > as_))
        hist.setdefault(a, []).append((season, week, gid, as_ > hs))
    out = {}
    for team, games in hist.items():
        games.sort()
        best, cur, start = (0, None, None), 0, None
        for season, week, gid, won in games:
            if won:
                if cur == 0:
                    start = gid
                cur += 1
                if cur > best[0]:
                    best = (cur, start, gid)
            else:
                cur = 0
        out[team] = best
    return out


@pytest.mark.parametrize("seed", [3, 4, 5])
def test_streaks_match_brute_force(spark, seed):
    # A random schedule made up for the test.
    rnd = random.Random(seed)
    teams = ["A", "B", "C", "D", "E"]
    rows = []
    for i in range(500):
        season = rnd.randrange(2000, 2012)
        h, a = rnd.sample(teams, 2)
        # Strong and weak teams make long streaks that cross seasons.
        p_home = 0.9 if h in ("A", "B") else 0.3
        hs = None if rnd.random() < 0.03 else (30.0 if rnd.random() < p_home else 10.0)
        as_ = 20.0 if rnd.random() > 0.05 else 30.0
        rows.append((f"g{i:04d}", "L", season, rnd.randrange(1, 20), rnd.choice(["REG", "REG", "POST", "PRE"]),
                     None, h, a, hs, as_))
    df = canonical.schedule(spark.createDataFrame(rows, SCHED))
    got = {r["team"]: (r["longest_streak"], r["start_game_id"], r["end_game_id"])
           for r in reports.win_streaks(df).collect()}
    assert got == _brute(rows)
