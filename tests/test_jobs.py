"""Jobs with side effects: stores round-trip exactly, re-runs are idempotent, failures are clear."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from matchline.operators import model as mdl
from matchline.plans import jobs, modeling
from matchline.plans.sql import reference_sql
from matchline.sources import sinks
from tests.oracle import assert_same_rows


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="matchline-test-")


def test_line_quotes_ingest_matches_reference_sql(spark, sf):
    assert_same_rows(jobs.line_quotes_ingest(spark, sf), reference_sql("line_quotes_ingest"), sf)


def test_ingest_quarantines_with_reasons(spark, sf, out_dir):
    table, quarantine = os.path.join(out_dir, "q"), os.path.join(out_dir, "bad")
    jobs.ingest_line_quotes(spark, sf, table, quarantine)
    bad = spark.read.parquet(quarantine)
    reasons = {r["r"] for r in bad.select(F.explode("failed_checks").alias("r")).distinct().collect()}
    assert reasons and reasons <= {
        "unknown_game", "unknown_book", "received_before_quoted", "spread_out_of_range", "total_out_of_range"
    }


def test_predictions_file_roundtrip_and_naming(spark, data_root, out_dir):
    data_dir = f"{data_root}/sf0.1"
    picks = modeling.weekly_picks(spark, data_dir, 2024, 5)
    expected = picks.collect()
    assert expected, "2024 week 5 has games at this scale"
    t1, t2 = datetime(2024, 10, 1, 9, 30, 0), datetime(2024, 10, 1, 9, 30, 1)
    p1 = sinks.write_predictions(picks, out_dir, 2024, 5, t1)
    p2 = sinks.write_predictions(picks, out_dir, 2024, 5, t2)
    assert os.path.basename(p1) == "week_2024_5_predictions_20241001_093000"
    assert p1 != p2 and os.path.isdir(p1) and os.path.isdir(p2)
    back = sinks.read_predictions(spark, p1).collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in expected]
    # The text on disk is headed, ordered and keeps one decimal.
    lines = []
    for name in sorted(os.listdir(p1)):
        if name.startswith("part-"):
            with open(os.path.join(p1, name)) as fh:
                lines += [ln.rstrip("\n") for ln in fh if not ln.startswith("season,")]
    keys = [tuple(ln.split(",")[:3]) for ln in lines]
    assert keys == sorted(keys, key=lambda k: (int(k[0]), int(k[1]), k[2]))
    assert all(50.0 <= r["win_prob"] <= 100.0 and round(r["win_prob"], 1) == r["win_prob"] for r in back)


def test_metrics_file_tolerates_missing_and_malformed(spark, out_dir):
    missing = sinks.read_metrics(spark, os.path.join(out_dir, "nope.json")).collect()
    assert [tuple(r) for r in missing] == [(None, None)]
    bad = os.path.join(out_dir, "bad.json")
    with open(bad, "w") as fh:
        fh.write("this is not json\n")
    assert [tuple(r) for r in sinks.read_metrics(spark, bad).collect()] == [(None, None)]
    path = os.path.join(out_dir, "metrics.json")
    sinks.write_metrics(spark.createDataFrame([(0.5, 0.7)], "accuracy double, log_loss double"), path)
    sinks.write_metrics(spark.createDataFrame([(0.6, 0.65)], "accuracy double, log_loss double"), path)
    assert [tuple(r) for r in sinks.read_metrics(spark, path).collect()] == [(0.6, 0.65)]


def test_feature_table_rebuilds_only_listed_seasons(spark, sf, out_dir):
    path = os.path.join(out_dir, "features")
    full = jobs.build_feature_table(spark, sf, path, 2016, 2024)
    before = sorted(tuple(r) for r in full.collect())
    again = jobs.build_feature_table(spark, sf, path, 2016, 2024)
    assert sorted(tuple(r) for r in again.collect()) == before
    # A season rebuilt alone has the history of a full build.
    partial = jobs.build_feature_table(spark, sf, path, 2024, 2024)
    assert sorted(tuple(r) for r in partial.collect()) == before


def test_stored_picks_and_metrics_are_read_as_published(spark, out_dir):
    rows = [(2024, w, f"g{w}{g}", "A", "B", "A", 60.0) for w in (9, 3) for g in range(40)]
    picks = spark.createDataFrame(rows, sinks.PREDICTIONS_SCHEMA)
    path = sinks.write_predictions(picks.repartition(8), out_dir, 2024, 3, datetime(2024, 1, 1))
    assert [(r["week"], r["game_id"]) for r in sinks.read_predictions(spark, path).collect()] == sorted((r[1], r[2]) for r in rows)
    with open(os.path.join(out_dir, "indented.json"), "w") as file:
        file.write('{\n  "accuracy": 0.7,\n  "log_loss": 0.6\n}\n')
    assert tuple(sinks.read_metrics(spark, os.path.join(out_dir, "indented.json")).first()) == (0.7, 0.6)


def test_train_save_load_predict(spark, sf, out_dir):
    paths = jobs.ArtifactPaths.under(out_dir)
    metrics = jobs.train_model_job(spark, sf, paths).first()
    assert 0.0 <= metrics["accuracy"] <= 1.0 and metrics["log_loss"] > 0
    frame, model = modeling.fitted(spark, sf)
    val = frame.where(F.col("split") == mdl.VALIDATION)
    direct = {r["game_id"]: r["p_home"] for r in mdl.score(model, val, keep=["game_id"]).collect()}
    loaded = sinks.load_model(paths.model)
    again = {r["game_id"]: r["p_home"] for r in mdl.score(loaded, val, keep=["game_id"]).collect()}
    assert direct.keys() == again.keys()
    assert max(abs(direct[k] - again[k]) for k in direct) < 1e-4
    picks, path, accuracy = jobs.weekly_prediction_job(
        spark, sf, paths, os.path.join(out_dir, "picks"), 2025, 1, datetime(2025, 9, 1, 8, 0, 0)
    )
    assert accuracy == pytest.approx(metrics["accuracy"])
    assert os.path.basename(path) == "week_2025_1_predictions_20250901_080000"
    rows = picks.collect()
    assert all(r["pred_winner"] in (r["home_team"], r["away_team"]) for r in rows)


def test_missing_model_is_fatal(spark, sf, out_dir):
    with pytest.raises(Exception):
        jobs.weekly_prediction_job(spark, sf, jobs.ArtifactPaths.under(os.path.join(out_dir, "none")),
                                   os.path.join(out_dir, "picks"), 2025, 1).collect()


def test_training_requires_a_training_split(spark, sf, out_dir):
    with pytest.raises(ValueError):
        jobs.train_model_job(spark, sf, jobs.ArtifactPaths.under(out_dir), 2024, 2024, val_years=5)
    with pytest.raises(ValueError):
        jobs.train_model_job(spark, sf, jobs.ArtifactPaths.under(out_dir), 2016, 2024, val_years=0)


def test_schedule_quarantine_splits_rows(spark, data_root, out_dir):
    from matchline.plans import reports

    data_dir = f"{data_root}/odd"
    clean_p, bad_p = os.path.join(out_dir, "clean"), os.path.join(out_dir, "bad")
    issues = reports.quarantine_schedule(spark, data_dir, clean_p, bad_p).collect()
    raw = spark.read.parquet(f"{data_dir}/schedules.parquet")
    clean, bad = spark.read.parquet(clean_p), spark.read.parquet(bad_p)
    assert clean.count() + bad.count() == raw.count()
    assert clean.columns == raw.columns
    assert {r["game_id"] for r in issues} == {r["game_id"] for r in bad.select("game_id").collect()}
    assert clean.exceptAll(raw).count() == 0


def test_refresh_cycle_is_stable_on_rerun(spark, sf, out_dir):
    from matchline.plans import refresh

    state = refresh.RefreshState(out_dir)
    first = refresh.refresh_cycle(spark, sf, state, datetime(2025, 11, 10, 12, 0, 0)).collect()
    features = sorted(tuple(r) for r in spark.read.parquet(state.features).collect())
    second = refresh.refresh_cycle(spark, sf, state, datetime(2025, 11, 10, 12, 0, 1)).collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in second]
    assert sorted(tuple(r) for r in spark.read.parquet(state.features).collect()) == features
    assert first and all(r["season"] == first[0]["season"] and r["week"] == first[0]["week"] for r in first)
    assert len(os.listdir(state.picks)) == 2


def test_command_line_train_and_predict(spark, sf, out_dir, capsys):
    from matchline.__main__ import main

    assert main(["train", "--data", sf, "--out", out_dir]) == 0
    assert "Validation accuracy:" in capsys.readouterr().out
    assert main(["predict", "--data", sf, "--out", out_dir, "--season", "2025", "--week", "3"]) == 0
    out = capsys.readouterr().out
    assert "  ->  " in out and "Saved predictions to" in out
    assert any(n.startswith("week_2025_3_predictions_") for n in os.listdir(os.path.join(out_dir, "picks")))


def test_a_season_that_left_the_schedule_is_no_change(spark):
    from matchline.plans import refresh

    rows = lambda *seasons: spark.createDataFrame(
        [(season, *[week] * (len(jobs.TRAINING_COLUMNS) - 1)) for season, week in seasons],
        ", ".join(f"{c} {'int' if c == 'season' else 'double'}" for c in sorted(jobs.TRAINING_COLUMNS, key=lambda c: c != "season")),
    )
    stored = rows((2022, 1.0), (2023, 1.0), (2024, 1.0))
    assert refresh.changed_seasons(rows((2023, 1.0), (2024, 1.0)), stored) == []
    assert refresh.changed_seasons(rows((2023, 1.0), (2024, 2.0), (2025, 1.0)), stored) == [2024, 2025]
    assert refresh.changed_seasons(rows((2023, 1.0), (2024, 1.0)), None) == [2023, 2024]
