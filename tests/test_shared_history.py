"""Coming games get their features from played games only, checked side by side in plain Python."""

import pytest

from matchline.plans import jobs
from matchline.plans.context import Tables
from matchline.sources import canonical


def side_values(games):
    """(game, side) -> (win share, margin, days of rest), walking through each team's games in order."""
    by_team, out = {}, {}
    for g in games:
        for side, own, other in (("home", g.home_score, g.away_score), ("away", g.away_score, g.home_score)):
            by_team.setdefault(g[f"{side}_team"], []).append((g.game_dt is None, str(g.game_dt), g.game_id, side, g.game_dt, own, other))
    for sides in by_team.values():
        results, last = [], None
        for at, (_, _, game, side, day, own, other) in enumerate(sorted(sides)):
            form = results[-3:]
            rest = max((day - last).days, 0) if at and day and last else 14
            out[game, side] = (sum(w for w, _ in form) / max(len(form), 1), sum(m for _, m in form) / max(len(form), 1), rest)
            last = day
            if own is not None and other is not None:
                results.append((own > other, own - other))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_form_and_rest_of_coming_games(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    games = canonical.regular_season(canonical.schedule(Tables(spark, data_dir).schedules, range(2010, 2026))).collect()
    want = side_values(games)
    coming = {g.game_id for g in games if g.season == 2025 and None in (g.home_score, g.away_score)}
    rows = jobs.upcoming_picks_shared_history(spark, data_dir).collect()
    assert {r.game_id for r in rows} == coming and len(rows) == len(coming) > 0
    for r in rows:
        for side in ("home", "away"):
            got = r[f"{side}_recent_win_pct_3"], r[f"{side}_recent_pdpg_3"], r[f"{side}_days_rest"]
            assert got == pytest.approx(want[r.game_id, side]), (r, side)
        assert 0 < r.p_home < 1 and r.pred_winner == (r.home_team if r.p_home >= 0.5 else r.away_team)
