"""Properties of the feature frame: no leakage, one row per game, independent of partitioning."""

import pytest
from pyspark.sql import functions as F

from matchline.operators import features as feat
from matchline.operators.features import FEATURES

KEY_FEATURES = [f for f in FEATURES if f not in ("spread_line", "home_favorite")]


def _frame(spark, data_root, schedules=None):
    d = f"{data_root}/sf0.01"
    sched = schedules if schedules is not None else spark.read.parquet(f"{d}/schedules.parquet")
    lines = spark.read.parquet(f"{d}/betting_lines.parquet")
    teams = spark.read.parquet(f"{d}/teams.parquet")
    return feat.training_frame(sched, lines, teams, 2016, 2024)


def test_changing_a_result_never_changes_that_game_or_earlier_ones(spark, data_root):
    d = f"{data_root}/sf0.01"
    sched = spark.read.parquet(f"{d}/schedules.parquet")
    target = (
        sched.where((F.col("season") == 2020) & (F.col("game_type") == "REG") & F.col("home_score").isNotNull())
        .orderBy("gameday", "game_id")
        .first()
    )
    flipped = sched.withColumn(
        "home_score",
        F.when(F.col("game_id") == target["game_id"], F.col("away_score") + 30).otherwise(F.col("home_score")),
    )
    before = {r["game_id"]: r for r in _frame(spark, data_root).collect()}
    after = {r["game_id"]: r for r in _frame(spark, data_root, flipped).collect()}
    assert before.keys() == after.keys()
    dates = {r["game_id"]: r["gameday"] for r in sched.select("game_id", "gameday").collect()}
    t_id, t_date = target["game_id"], target["gameday"]
    changed_later = 0
    for gid, row in before.items():
        same = all(row[f] == pytest.approx(after[gid][f]) for f in KEY_FEATURES)
        iso = dates[gid] is not None and dates[gid][:4].isdigit()
        if gid == t_id or (iso and dates[gid] < t_date):
            assert same, gid
        elif not same:
            changed_later += 1
    assert after[t_id]["home_win"] == 1
    assert changed_later > 0  # later games of both teams do see the new result


def test_independent_of_shuffle_partitions(spark, data_root):
    base = sorted(tuple(r) for r in _frame(spark, data_root).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    aqe = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        other = sorted(tuple(r) for r in _frame(spark, data_root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.adaptive.enabled", aqe)
    assert len(base) == len(other)
    for a, b in zip(base, other):
        assert a[:6] == b[:6]
        assert a[6:] == pytest.approx(b[6:], abs=1e-9)


def test_one_row_per_game_and_no_null_features(spark, data_root):
    frame = _frame(spark, data_root)
    assert frame.count() == frame.select("game_id").distinct().count()
    nulls = frame.select([F.sum(F.col(f).isNull().cast("int")).alias(f) for f in FEATURES]).first()
    assert all(v == 0 for v in nulls)


def test_training_and_weekly_frames_agree_under_one_scope(spark, data_root):
    d = f"{data_root}/sf0.01"
    tables = [spark.read.parquet(f"{d}/{t}.parquet") for t in ("schedules", "betting_lines", "teams")]
    weekly = feat.inference_frame(*tables, 2023, None)
    train = feat.training_frame(*tables, 2022, 2023, scope="season").where("season = 2023").select(weekly.columns)
    assert weekly.count() > 0
    assert weekly.exceptAll(train).isEmpty() and train.exceptAll(weekly).isEmpty()
    every, played = (feat.training_frame(*tables, 2022, 2025, played_only=p).select("game_id") for p in (False, True))
    scored = tables[0].where("nanvl(home_score, NULL) IS NOT NULL AND nanvl(away_score, NULL) IS NOT NULL").select("game_id")
    assert played.count() == every.join(scored, "game_id", "left_semi").count() < every.count()
