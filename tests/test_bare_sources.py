"""Sources without game types, and lines without game ids, are accepted."""

from pyspark.sql import functions as F

from matchline.operators import features
from matchline.plans.context import Tables


def test_every_game_counts_and_the_schedule_gives_the_spread(spark, sf):
    t = Tables(spark, sf)
    frame = features.training_frame(t.schedules.drop("game_type"), t.betting_lines.drop("game_id"), t.teams, 2010, 2024)
    games = t.schedules.where(F.col("season").between(2010, 2024)).select(
        "game_id", F.coalesce(F.nanvl("spread_line", F.lit(None).cast("double")), F.lit(0.0)).alias("own")
    )
    rows = frame.join(games, "game_id", "full").collect()
    assert len(rows) == games.count() > 0
    assert all(r.spread_line == r.own and r.home_favorite == float(r.own < 0) for r in rows)
