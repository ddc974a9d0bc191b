"""Salted per-group top-k equals a plain ranking, even when one group holds most rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from matchline.operators.topk import top_k, top_k_per_group


def test_top_k_per_group_matches_plain_ranking(spark):
    # Made-up rows: group 0 holds about two thirds of them; scores repeat so ties need the id.
    rnd = random.Random(11)
    rows = [(0 if rnd.random() < 0.66 else rnd.randrange(1, 20), i, rnd.randrange(0, 50)) for i in range(5000)]
    df = spark.createDataFrame(rows, "g int, id int, score int")
    order = [F.desc("score"), F.asc("id")]
    got = top_k_per_group(df, ["g"], order, 5, rank_col="r")
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order))).where("r <= 5")
    assert sorted(tuple(r) for r in got.select("g", "r", "id").collect()) == sorted(
        tuple(r) for r in want.select("g", "r", "id").collect()
    )


def test_global_top_k(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(100)], "id int, n int")
    got = [(r["rank"], r["id"]) for r in top_k(df, [F.desc("n"), F.asc("id")], 3).orderBy("rank").collect()]
    assert got == [(1, 6), (2, 13), (3, 20)]
