"""Inputs with other column names resolve to the same canonical columns."""

from datetime import date

import pytest

from matchline.sources import canonical


def test_team_aliases_first_present_wins(spark):
    # Both 'abbr' and 'team_short' present: 'abbr' comes first in the alias list.
    raw = spark.createDataFrame(
        [("AAA", "zzz", "East", "East-1", "40.5", -70.25), ("AAA", "zzz", "East", "East-1", "40.5", -70.25)],
        "abbr string, team_short string, conference string, div string, lat string, longitude double",
    )
    rows = canonical.team_dimension(raw).collect()
    assert [tuple(r) for r in rows] == [("AAA", "East", "East-1", 40.5, -70.25)]


def test_missing_team_columns_are_null(spark):
    raw = spark.createDataFrame([("AAA",)], "team string")
    assert [tuple(r) for r in canonical.team_dimension(raw).collect()] == [("AAA", None, None, None, None)]
    empty = spark.createDataFrame([], "team_abbr string, team_conf string")
    assert canonical.team_dimension(empty).count() == 0


@pytest.mark.parametrize("name", ["spread", "spread_open", "spread_line_close"])
def test_spread_alias(spark, name):
    raw = spark.createDataFrame([(101, "-3.5"), (102, "pk")], f"game_id int, {name} string")
    got = {r["game_id"]: r["spread_line"] for r in canonical.betting_lines(raw).collect()}
    assert got == {"101": -3.5, "102": None}


def test_spread_line_wins_over_close(spark):
    raw = spark.createDataFrame([("g", 1.0, 2.0)], "game_id string, spread_close double, spread_line double")
    assert canonical.betting_lines(raw).first()["spread_line"] == 2.0


def test_date_column_aliases_and_types(spark):
    typed = spark.createDataFrame(
        [("g1", 2024, 1, "REG", date(2024, 9, 8), "A", "B", 1.0, 0.0)],
        "game_id string, season int, week int, game_type string, game_date date, home_team string, "
        "away_team string, home_score double, away_score double",
    )
    assert str(canonical.schedule(typed).first()["game_dt"]) == "2024-09-08 00:00:00"
    text = typed.withColumnRenamed("game_date", "x")
    text = text.withColumn("start_time", text["x"].cast("string")).drop("x")
    assert str(canonical.schedule(text).first()["game_dt"]) == "2024-09-08 00:00:00"
    assert canonical.has_date_column(typed) and not canonical.has_date_column(typed.drop("game_date"))


def test_numeric_game_ids_join_as_text(spark):
    sched = spark.createDataFrame([(7, 2024, 1, "REG", "2024-09-08", "A", "B", 1.0, 0.0)],
                                  "game_id bigint, season int, week int, game_type string, gameday string, "
                                  "home_team string, away_team string, home_score double, away_score double")
    lines = spark.createDataFrame([("7", -2.0)], "game_id string, spread double")
    from matchline.operators import features
    one = canonical.lines_one_per_game(canonical.betting_lines(lines))
    g = features.attach_lines(canonical.schedule(sched), one).first()
    assert g["game_id"] == "7" and g["spread_line"] == -2.0


def test_team_source_fallback(spark):
    from pyspark.sql.utils import AnalysisException

    def missing():
        return spark.read.parquet("/no/such/table")

    def empty():
        return spark.createDataFrame([], "team_abbr string")

    def second():
        return spark.createDataFrame([("AAA", "X")], "abbr string, conf string")
    rows = canonical.first_team_source(spark, [missing, empty, second]).collect()
    assert [tuple(r) for r in rows] == [("AAA", "X", None, None, None)]
    none = canonical.first_team_source(spark, [missing, empty])
    assert none.count() == 0 and none.columns == ["team", "conference", "division", "latitude", "longitude"]
    assert canonical.team_dimension(none).count() == 0

    def broken():
        raise OSError("storage fault")
    with pytest.raises(OSError):
        canonical.first_team_source(spark, [broken, second])


def test_conform_fills_and_orders_features(spark):
    from matchline.operators import features

    df = spark.createDataFrame(
        [(2024, 1, "g", "A", "B", 1, "2.5", None)],
        "season int, week int, game_id string, home_team string, away_team string, home_win int, "
        "spread_line string, rest_diff double",
    )
    out = features.conform(df)
    assert out.columns == [*features.KEYS, "home_win", *features.FEATURES]
    row = out.first()
    assert row["spread_line"] == 2.5 and row["rest_diff"] == 0.0 and row["away_travel_km"] == 0.0
    assert features.conform(df.drop("home_win"), with_label=False).columns[5] == "spread_line"
