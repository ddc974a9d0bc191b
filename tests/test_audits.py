"""Audits of stored features, picks and models."""

import statistics
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from matchline.plans import audits, jobs, modeling
from matchline.sources import sinks


def test_only_changed_cells_are_listed(spark):
    before = spark.createDataFrame([(1, "a", 1, 2.0), (1, "b", 0, 5.0)], "season int, game_id string, x int, y double")
    after = spark.createDataFrame([(1, "a", 0, 2.0 + 1e-12), (1, "b", 1, 5.5)], "season int, game_id string, x int, y double")
    rows = audits.changed_cells(before, after, ["season", "game_id"], ["x", "y"]).collect()
    assert sorted(tuple(r)[1:] for r in rows) == [("a", "x", 1.0, 0.0), ("b", "x", 0.0, 1.0), ("b", "y", 5.0, 5.5)]


def test_pick_history_of_files_in_any_folder(spark, tmp_path):
    """Made-up picks: the first run of a season has no time, and the third changes its mind."""
    header, row = "season,week,game_id,away_team,home_team,pred_winner,win_prob", "2024,1,g,AWY,HOM,{},61.5"
    for name, winner in (("week_2024_1_predictions.csv", "HOM"), ("week_2024_1_predictions_20240903_080000.csv", "HOM")):
        (tmp_path / name).write_text(f"{header}\n{row.format(winner)}\n")
    picks = spark.createDataFrame([(2024, 1, "g", "AWY", "HOM", "AWY", 52.0)], sinks.PREDICTIONS_SCHEMA)
    sinks.write_predictions(picks, str(tmp_path), 2024, 1, datetime(2024, 9, 4, 7))
    rows = audits.pick_history(spark, str(tmp_path)).orderBy(F.asc_nulls_first("run_at")).collect()
    assert [(r.run_at, r.pred_winner, r.previous_winner, r.pick_changed) for r in rows] == [
        (None, "HOM", None, False), (datetime(2024, 9, 3, 8), "HOM", "HOM", False), (datetime(2024, 9, 4, 7), "AWY", "HOM", True),
    ]
    assert rows[2].file_name == "week_2024_1_predictions_20240904_070000" and rows[0].win_prob == 61.5


def test_market_probabilities(spark):
    at = lambda hour: datetime(2024, 1, 1, hour)
    quotes = [  # made-up quotes: two books, the first with an older, a later in-play and a closed one
        (1, "g", 1, at(1), False, "open", 500, -700), (2, "g", 1, at(2), False, "open", -150, 130), (3, "g", 1, at(3), True, "open", 900, -900),
        (4, "g", 1, at(4), False, "closed", 900, -900), (5, "g", 2, at(2), False, "open", 100, -120), (6, "g", 2, at(3), False, "open", 0, -120),
    ]
    table = spark.createDataFrame(quotes, "quote_id long, game_id string, book_id long, quoted_at timestamp_ntz, in_play boolean, status string, moneyline_home int, moneyline_away int")
    first, second = 0.6 / (0.6 + 100 / 230), 0.5 / (0.5 + 120 / 220)
    assert audits.market_probabilities(table).first().p_home == pytest.approx(statistics.mean([first, second]))


def test_both_forecasters_see_the_same_games(spark, sf):
    rows = {r.forecaster: r for r in audits.model_versus_market(spark, sf).collect()}
    assert rows["model"].n_games == rows["market"].n_games > 0
    assert all(0 <= r.accuracy <= 1 and r.log_loss > 0 for r in rows.values())


def test_a_release_is_compared_with_the_one_before(spark, sf, tmp_path):
    paths = jobs.ArtifactPaths.under(str(tmp_path))
    first = {r.metric: r for r in audits.release_model(spark, sf, paths, end=2023).collect()}
    assert first["accuracy"].previous is None and first["accuracy"].change is None
    second = {r.metric: r for r in audits.release_model(spark, sf, paths).collect()}
    for name, r in second.items():
        assert r.previous == first[name].current and r.change == r.current - r.previous
    assert second["accuracy"].current == modeling.evaluate_model(spark, sf).first().accuracy
