"""Replayed weekly runs against one weekly frame per run, built from tables cut at the run's time."""

import pytest

from matchline.operators import features as feat
from matchline.plans.context import Tables


def test_frame_of_some_games_keeps_their_history(spark, sf):
    t = Tables(spark, sf)
    whole = feat.training_frame(t.schedules, t.betting_lines, t.teams, 2024, 2025).checkpoint()
    some = whole.where("season = 2025 AND week = 9")
    frame = feat.training_frame(t.schedules, t.betting_lines, t.teams, 2024, 2025, only=some.select("game_id"))
    assert sorted(frame.collect()) == sorted(some.collect()) and some.count() > 0
